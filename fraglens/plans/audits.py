"""Audits of the two feeds and of the landed files, and the kill-table merge.

These jobs compare what the nested documents and the landed CSV files say
about the same matches, and report spellings, teams and players that do not
line up with the lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.operators.relational import (
    anti_join,
    join_on,
    last_per_key,
)

KILL_FILE = "kill.csv"


def exact_kill_files(kill_feed_rows: DataFrame) -> DataFrame:
    """Typed kill lines of files named exactly ``kill.csv`` (not backups or look-alikes)."""
    return kill_feed_rows.where(F.col("file_name") == KILL_FILE)


def normalized_weapon(raw: F.Column) -> F.Column:
    """Trimmed, lower-cased weapon text; empty text and any case of ``na`` are missing."""
    t = F.lower(F.trim(raw))
    return F.when((t == "") | (t == "na"), F.lit(None).cast("string")).otherwise(t)


def weapon_spellings(kill_lines: DataFrame, econ_lines: DataFrame, weapons: DataFrame) -> DataFrame:
    """Every raw weapon spelling per file kind, its normal form and whether the lookup knows it."""
    raw = (kill_lines.select(F.lit("kill").alias("source"), F.col("weapon").alias("raw"))
           .unionByName(econ_lines.select(F.lit("econ").alias("source"), F.col("weapon").alias("raw"))))
    counted = raw.groupBy("source", "raw").agg(F.count(F.lit(1)).alias("n"))
    counted = counted.withColumn("normalized", normalized_weapon(F.col("raw")))
    names = weapons.select(F.col("weaponName").alias("__known")).distinct()
    known = counted.join(names, counted["normalized"] == names["__known"], "left")
    return known.select("source", "raw", "normalized", "n",
                        F.coalesce(F.col("__known").isNotNull(), F.lit(False)).alias("known"))


def csv_weapon_mismatch(kill_feed_rows: DataFrame, econ_feed_rows: DataFrame) -> DataFrame:
    """Per weapon used, CSV kills made with a weapon other than the killer's purchase that round."""
    kills = exact_kill_files(kill_feed_rows).select(
        "round_id", "killer_id", F.lower("weapon").alias("weapon"))
    buys = econ_feed_rows.select("round_id", F.col("player_id").alias("killer_id"),
                                 F.lower("weapon").alias("bought"))
    pairs = join_on(kills, buys, ["round_id", "killer_id"], "inner", null_safe=False, both_grow=True)
    return (pairs.where(F.col("weapon") != F.col("bought"))
            .groupBy("weapon").agg(F.count(F.lit(1)).alias("n")))


def kill_team_conflicts(kill_feed_rows: DataFrame, roster: DataFrame) -> DataFrame:
    """CSV kill lines whose file names a killer team the series roster does not give the player."""
    lines = exact_kill_files(kill_feed_rows).where(
        F.col("series_id").isNotNull() & F.col("killer_id").isNotNull() & F.col("killer_team_id").isNotNull())
    teams = roster.groupBy("series_id", F.col("player_id").alias("killer_id")).agg(
        F.array_sort(F.collect_set("team_id")).alias("roster_team_ids"))
    joined = join_on(lines, teams, ["series_id", "killer_id"], "inner", null_safe=False)
    conflict = ~F.array_contains(F.col("roster_team_ids"), F.col("killer_team_id"))
    return joined.where(conflict).select("series_id", "kill_id", "killer_id",
                                         F.col("killer_team_id").alias("file_team_id"), "roster_team_ids")


def unknown_players(events: DataFrame, kill_feed_rows: DataFrame, players: DataFrame) -> DataFrame:
    """Player ids named by kills of either feed that the players table does not know."""
    nested = (events.where(F.col("eventType") == "kill")
              .select(F.lit("nested").alias("source"),
                      F.explode(F.array_distinct(F.array("playerId", "referencePlayerId"))).alias("player_id")))
    csv = kill_feed_rows.select(F.lit("csv").alias("source"),
                                F.explode(F.array_distinct(F.array("killer_id", "victim_id"))).alias("player_id"))
    named = nested.unionByName(csv).where(F.col("player_id").isNotNull())
    unknown = anti_join(named, players.select(F.col("id").alias("player_id")), ["player_id"], null_safe=False)
    return unknown.groupBy("player_id", "source").agg(F.count(F.lit(1)).alias("kills"))


def feed_kill_differences(events: DataFrame, kill_feed_rows: DataFrame) -> DataFrame:
    """Per kill id: which feeds carry it and whether they agree on killer and victim.

    Agreement is tested by comparing the smallest and largest (killer, victim)
    pair of the id, which aggregates partially instead of collecting the rows.
    """
    nested = (events.where(F.col("killId").isNotNull() & (F.col("eventType") == "kill"))
              .select(F.col("killId").alias("kill_id"),
                      F.struct(F.col("playerId").alias("k"), F.col("referencePlayerId").alias("v")).alias("pair"),
                      F.lit(True).alias("n"), F.lit(False).alias("c")))
    csv = (exact_kill_files(kill_feed_rows).where(F.col("kill_id").isNotNull())
           .select("kill_id", F.struct(F.col("killer_id").alias("k"), F.col("victim_id").alias("v")).alias("pair"),
                   F.lit(False).alias("n"), F.lit(True).alias("c")))
    per_kill = nested.unionByName(csv).groupBy("kill_id").agg(
        F.max("n").alias("in_nested"), F.max("c").alias("in_csv"),
        F.min("pair").alias("__lo"), F.max("pair").alias("__hi"))
    agree = F.when(F.col("in_nested") & F.col("in_csv"), F.col("__lo").eqNullSafe(F.col("__hi")))
    return per_kill.select("kill_id", "in_nested", "in_csv", agree.alias("agree"))


def match_round_summary(events: DataFrame, kill_feed_rows: DataFrame) -> DataFrame:
    """Per round: nested kills, CSV kills, plants and defuses, side by side."""
    of_kind = {"kill": F.col("killId"), "plant": F.col("bombId"), "defuse": F.col("bombId")}
    value = F.coalesce(*(F.when(F.col("eventType") == kind, column) for kind, column in of_kind.items()))
    nested = events.select("match_id", F.col("roundId").alias("round_id"), F.col("eventType").alias("kind"), value.alias("value"))
    csv = exact_kill_files(kill_feed_rows).select("match_id", "round_id", F.lit("line").alias("kind"), F.col("kill_id").alias("value"))
    found = nested.unionByName(csv).where(F.col("match_id").isNotNull() & F.col("round_id").isNotNull()).distinct()
    counts = {"nested_kills": "kill", "csv_kills": "line", "plants": "plant", "defuses": "defuse"}
    return found.groupBy("match_id", "round_id").agg(
        *(F.count(F.when(F.col("kind") == kind, F.col("value"))).alias(name) for name, kind in counts.items()))


KILL_TABLE_COLUMNS = ["kill_id", "match_id", "round_id", "round_number", "killer_id", "victim_id", "weapon",
                      "damage_type", "killer_team_id", "victim_team_id", "landed_at"]


def kill_lines_with_landing(kill_feed_with_path: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Typed kill lines with a kill id and the latest arrival time of their file.

    Lines of files the listing does not know are dropped.
    """
    arrivals = (landed_files
                .select(F.concat(F.lit("data/"), F.col("series_dir"), F.lit("/"), F.col("file_name")).alias("file_path"),
                        "landed_at")
                .where(F.col("file_path").isNotNull())
                .groupBy("file_path").agg(F.max("landed_at").alias("landed_at")))
    lines = kill_feed_with_path.where(F.col("kill_id").isNotNull())
    return join_on(lines, arrivals, ["file_path"], "inner", null_safe=False)


def kill_table_order() -> list:
    """Latest arrival wins, then the largest path, then largest killer and victim (missing first)."""
    def desc_nulls_first(c: str):
        return [F.col(c).isNull(), F.col(c)]
    rest = ["match_id", "round_id", "round_number", "weapon", "damage_type", "killer_team_id", "victim_team_id"]
    return [F.col("landed_at"), F.col("file_path"), *desc_nulls_first("killer_id"), *desc_nulls_first("victim_id"),
            *[F.col(c) for c in rest]]


def latest_kill_lines(lines_with_landing: DataFrame) -> DataFrame:
    """One line per kill id: the winner of :func:`kill_table_order`."""
    return last_per_key(lines_with_landing, ["kill_id"], kill_table_order())

