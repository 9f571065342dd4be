"""Incremental jobs on Structured Streaming.

Every job reads arriving files of one table as a stream and keeps its progress
and aggregation state in a checkpoint folder.  A job that keeps an aggregate
current publishes it whole after every micro-batch, as a new release: readers
find the previous one until the next is complete, and a batch replayed after a
stop publishes the same result again.  A job that appends rows uses Spark's
Parquet sink, whose own log counts every batch exactly once; read its tables
with Spark.  No watermark is set where late rows must still count.

Jobs run with ``Trigger.AvailableNow``: they process everything that has
arrived and stop, which is how a scheduled incremental run works.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens import schemas
from fraglens.functions.columns import file_name
from fraglens.operators.iterative import cut_lineage
from fraglens.operators.relational import lookup
from fraglens.plans import catalogue, events, kills, landing, rosters
from fraglens.plans import duels as duel_plans
from fraglens.plans.duels import DEFAULT_DUEL_WEAPONS
from fraglens.session import scratch_path
from fraglens.sources import feeds
from fraglens.sources.sinks import Releases, write_table
from fraglens.sources.tables import MatchTables


@dataclass
class StreamPaths:
    """Where a streaming job keeps its progress and publishes its result."""

    checkpoint: str
    output: str

    def table(self, name: str) -> str:
        return f"{self.output}/{name}"


def read_arrivals(spark: SparkSession, source_dir: str, name: str, name_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` arriving in ``source_dir``."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def kept_current(spark: SparkSession, state: DataFrame, result: Callable[[DataFrame], DataFrame], paths: StreamPaths,
                 name: str) -> DataFrame:
    """Process every arrived file once, publishing ``result(state)`` after each micro-batch; return the latest.

    Before anything has arrived, the result of an empty state is published.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        release = Releases(batch.sparkSession, paths.table(name))
        release.add(name, result(batch))
        release.publish()

    (state.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", paths.checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    published = Releases(spark, paths.table(name))
    if published.manifest() is None:
        publish(spark.createDataFrame([], state.schema), 0)
    return published.read(name)


def appended(tables: dict[str, DataFrame], paths: StreamPaths) -> None:
    """Add the rows of every stream that have not been written yet to the table of its name."""
    running = [rows.writeStream.format("parquet").option("checkpointLocation", f"{paths.checkpoint}/{name}")
               .trigger(availableNow=True).start(paths.table(name)) for name, rows in tables.items()]
    for query in running:
        query.awaitTermination()


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that plans know its real size.

    A stream is planned before it runs, from size estimates alone.  Of a
    checkpointed join it only knows the product of its inputs' sizes, so even a
    few rows would look too large to broadcast.
    """
    path = scratch_path(df.sparkSession, purpose)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ----------------------------------------------------------------- landing listing

def landing_status(spark: SparkSession, listing: DataFrame, paths: StreamPaths) -> DataFrame:
    """Running status of every landing directory as listing rows arrive."""
    state = listing.groupBy("series_dir").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.count("file_name").alias("files"),
        F.sum("bytes").alias("bytes"),
        F.max((F.col("file_name") == "kill.csv") & (F.col("bytes") > 0)).alias("has_kill"))

    def status(current: DataFrame) -> DataFrame:
        return current.select("series_dir", "first_landed_at", "last_landed_at", "files",
                              F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
                              F.coalesce("has_kill", F.lit(False)).alias("has_kill"))

    return kept_current(spark, state, status, paths, "landing_status")


def daily_landing_counts(spark: SparkSession, listing: DataFrame, paths: StreamPaths) -> DataFrame:
    """Files, bytes and directories landed per UTC day; late rows count toward their own day."""
    state = listing.groupBy(landing.utc_day("landed_at"), "series_dir").agg(
        F.count("file_name").alias("files"), F.sum("bytes").alias("bytes"))

    def per_day(current: DataFrame) -> DataFrame:
        return current.groupBy("day").agg(
            F.count(F.lit(1)).alias("dirs"), F.sum("files").cast("bigint").alias("files"),
            F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"))

    return kept_current(spark, state, per_day, paths, "daily_landing_counts")


def pending_series(spark: SparkSession, listing: DataFrame, catalogue_df: DataFrame, paths: StreamPaths,
                   url_template: str = landing.DEFAULT_URL_TEMPLATE) -> DataFrame:
    """Catalogue series still waiting for collection, kept current as landings arrive."""
    dirs = listing.groupBy("series_dir").agg(F.count(F.lit(1)).alias("rows"))

    def pending(landed: DataFrame) -> DataFrame:
        return landing.pending_series(catalogue_df, landed.select("series_dir"), url_template)

    return kept_current(spark, dirs, pending, paths, "pending_series")


# ----------------------------------------------------------------- kill lines

def kill_feed_ingest(spark: SparkSession, kill_lines: DataFrame, paths: StreamPaths) -> DataFrame:
    """Parse arriving kill lines into the typed table, bad lines into the quarantine."""
    parsed = feeds.kill_feed(kill_lines)
    appended({"kill_feed": parsed.good, "kill_quarantine": parsed.quarantine}, paths)
    return spark.read.schema(parsed.good.schema).parquet(paths.table("kill_feed"))


def duels(spark: SparkSession, kill_lines: DataFrame, econ_lines: DataFrame, paths: StreamPaths,
          weapons=DEFAULT_DUEL_WEAPONS) -> DataFrame:
    """Append every duel once both of its lines have arrived: the kill, and the victim's purchase of that round.

    Either line may come first and the other at any later time, so both wait in
    the join's state, which lies on disk.  Only kills and purchases of the
    chosen ``weapons`` can make a duel; the others are dropped before they
    would have to wait.
    """
    chosen = list(weapons)
    fought = kills.csv_weapon_kills(kill_lines.where(file_name("file_path").contains("kill.csv"))).where(
        F.col("killer_weapon").isin(chosen))
    bought = kills.csv_purchases(econ_lines.where(file_name("file_path").contains("econ.csv"))).where(F.col("weapon").isin(chosen))
    met = fought.join(bought.withColumnRenamed("round_id", "bought_in"), F.col("round_id").eqNullSafe(F.col("bought_in"))
                      & F.col("victim_id").eqNullSafe(F.col("player_id"))).select(
        "match_id", fought["round_id"], "round_number", "kill_id", "killer_id", "victim_id", "killer_weapon",
        F.col("weapon").alias("victim_weapon"))
    appended({"duels": met}, paths)
    return spark.read.schema(met.schema).parquet(paths.table("duels"))


def _rate_state(spark: SparkSession, kill_lines: DataFrame, econ_lines: DataFrame, t: MatchTables,
                paths: StreamPaths) -> tuple[DataFrame, StreamPaths]:
    """Wins and duels per player, counted from the duels of the season as they are matched.

    The duels are appended to a table of their own first, and only its new rows
    are counted, so no batch reads lines that arrived earlier.  Returns the
    counts and where their own progress is kept.
    """
    # Lines meet the scope where they are read, unless it is too large to broadcast; then both are shuffled.
    scope_ids = _stored(catalogue.scope_ids(catalogue.season_scope(t.series, t.tournaments, t.regions)), "season_scope")
    matched = duels(spark, kills.lines_in_scope(kill_lines, scope_ids, "kill.csv"),
                    kills.lines_in_scope(econ_lines, scope_ids, "econ.csv"), paths)
    new = spark.readStream.schema(matched.schema).parquet(paths.table("duels"))
    # As in the kill facts, a match listed by several series counts its duels once for each.
    facts = lookup(new, cut_lineage(rosters.series_matches(t.series_docs, scope_ids)), ["match_id"], {"series_id": "series_id"})
    for side in ("killer", "victim"):
        facts = lookup(facts, t.players, [(f"{side}_id", "id")], {f"{side}_ign": "ign"})
        facts = lookup(facts, t.weapons, [(f"{side}_weapon", "weaponName")], {f"{side}_weapon_category": "weaponCategory"})
    sides = F.array(
        F.struct(F.col("killer_id").alias("player_id"), F.col("killer_ign").alias("ign"), F.lit(1).alias("won")),
        F.struct(F.col("victim_id").alias("player_id"), F.col("victim_ign").alias("ign"), F.lit(0).alias("won")))
    counts = facts.select(F.inline(sides)).groupBy("player_id", "ign").agg(
        F.sum("won").cast("bigint").alias("n"), F.count(F.lit(1)).alias("total"))
    return counts, StreamPaths(f"{paths.checkpoint}/rates", paths.output)


def _rates(state: DataFrame) -> DataFrame:
    return (state.where(F.col("n") > 0).withColumn("prop", F.col("n") / F.col("total"))
            .select("player_id", "ign", "n", "total", "prop"))


def duel_win_rates(spark: SparkSession, kill_lines: DataFrame, econ_lines: DataFrame, t: MatchTables,
                   paths: StreamPaths) -> DataFrame:
    """Player duel win rates kept current as kill and purchase lines arrive, in either order."""
    state, progress = _rate_state(spark, kill_lines, econ_lines, t, paths)
    return kept_current(spark, state, _rates, progress, "duel_win_rates")


def duel_leaderboard(spark: SparkSession, kill_lines: DataFrame, econ_lines: DataFrame, t: MatchTables, paths: StreamPaths,
                     min_total: int = duel_plans.DEFAULT_MIN_TOTAL, limit: int = duel_plans.DEFAULT_LIMIT) -> DataFrame:
    """The duel leaderboard, republished whole after every micro-batch."""
    scope_ids = catalogue.scope_ids(catalogue.season_scope(t.series, t.tournaments, t.regions))
    last = cut_lineage(rosters.last_team(rosters.series_roster(t.series_docs, scope_ids), t.players, t.teams))

    def board(state: DataFrame) -> DataFrame:
        return duel_plans.duel_leaderboard(_rates(state), last, min_total, limit)

    state, progress = _rate_state(spark, kill_lines, econ_lines, t, paths)
    return kept_current(spark, state, board, progress, "duel_leaderboard")


# ----------------------------------------------------------------- match documents

def match_events(spark: SparkSession, match_docs: DataFrame, paths: StreamPaths) -> DataFrame:
    """Flatten arriving match documents into the actions, purchases and samples tables.

    Each table is a stream of its own that reads only its part of the documents.
    """
    actions = events.actions_table(match_docs)
    appended({"actions": actions, "purchases": events.purchases_table(match_docs),
              "samples": events.samples_table(match_docs)}, paths)
    return spark.read.schema(actions.schema).parquet(paths.table("actions"))
