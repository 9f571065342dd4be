"""What was collected: one kill table from both feeds, and the gaps that remain per series.

Kills reach us twice, as lines of landed files and as events of match documents.
Either feed can lack a kill or a value that the other has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.functions.columns import id_text
from fraglens.operators.relational import join_on, lookup

MERGED_EVENT_FIELDS = ["roundId", "roundNumber", "roundTimeMillis", "playerId", "referencePlayerId", "killId",
                       "eventType", "damageType", "weaponId"]
AUDITED_EVENT_FIELDS = ["roundId", "eventType"]

SHARED_KILL_COLUMNS = ["match_id", "round_id", "round_number", "killer_id", "victim_id", "weapon", "damage_type"]


def merged_kills(kill_feed_rows: DataFrame, match_events: DataFrame, weapons: DataFrame) -> DataFrame:
    """Every kill of either feed once, with the gaps of one filled from the other.

    The value of the landed files counts where they have one.  ``source`` tells
    which feeds know the kill, ``conflicts`` how many columns both fill with
    different values.  Of several rows for one kill in one feed, each column
    takes the smallest value, so repeated or reordered input changes nothing.
    Kills without an id cannot be matched and are left out.

    Both feeds meet in one aggregation by kill, reduced in every task before the shuffle.
    """
    files = kill_feed_rows.select("kill_id", *SHARED_KILL_COLUMNS, F.lit(None).cast("bigint").alias("round_time_millis"),
                                  F.lit(True).alias("__file"))
    kills = match_events.where(F.col("eventType") == "kill").select(
        F.col("killId").alias("kill_id"), "match_id", F.col("roundId").alias("round_id"),
        F.col("roundNumber").cast("int").alias("round_number"), F.col("playerId").alias("killer_id"),
        F.col("referencePlayerId").alias("victim_id"), F.col("damageType").alias("damage_type"),
        F.col("roundTimeMillis").cast("bigint").alias("round_time_millis"), F.col("weaponId").alias("__weapon_id"))
    nested = lookup(kills, weapons, [("__weapon_id", "weaponId")], {"weapon": "weaponName"}, null_safe=False)
    rows = files.unionByName(nested.drop("__weapon_id").withColumn("__file", F.lit(False))).where(
        F.col("kill_id").isNotNull()).withColumns({c: F.lower(c) for c in ("weapon", "damage_type")})

    def smallest(column: str, of_files: bool):
        return F.min(F.when(F.col("__file") == of_files, F.col(column)))

    per_kill = rows.groupBy("kill_id").agg(
        F.max("__file").alias("__in_files"), F.min("__file").alias("__only_files"),
        F.min("round_time_millis").alias("round_time_millis"),
        *[smallest(c, True).alias(f"__file_{c}") for c in SHARED_KILL_COLUMNS],
        *[smallest(c, False).alias(f"__nested_{c}") for c in SHARED_KILL_COLUMNS])
    source = F.when(F.col("__only_files"), "files").when(F.col("__in_files"), "both").otherwise("nested")
    value = {c: F.coalesce(f"__file_{c}", f"__nested_{c}").alias(c) for c in SHARED_KILL_COLUMNS}
    differ = [F.coalesce((F.col(f"__file_{c}") != F.col(f"__nested_{c}")).cast("bigint"), F.lit(0).cast("bigint"))
              for c in SHARED_KILL_COLUMNS]
    return per_kill.select("kill_id", source.alias("source"), value["match_id"], value["round_id"],
                           value["round_number"], "round_time_millis", value["killer_id"], value["victim_id"],
                           value["weapon"], value["damage_type"], sum(differ[1:], differ[0]).alias("conflicts"))


def collection_audit(catalogue: DataFrame, landed_files: DataFrame, series_docs: DataFrame,
                     kill_feed_rows: DataFrame, match_events: DataFrame) -> DataFrame:
    """How completely each catalogue series was collected, judged by the rounds of its matches.

    ``missing_rounds`` have a kill in the match documents and none in the
    series' landed lines, ``extra_rounds`` the reverse.  ``status`` is the first
    that applies:

    * ``pending``: the series has no landing directory.
    * ``failed``: it has one without kill lines.
    * ``unchecked``: no document lists its matches.
    * ``partial``: a round or a whole match is missing.
    * ``complete``: nothing is missing.
    """
    ids = catalogue.select("series_id").distinct()
    # Series outside the catalogue leave with the last join; filtering earlier would plan the catalogue once per input.
    listed = (series_docs.select(F.col("id").alias("series_id"), F.explode("matches.id").alias("match_id"))
              .where(F.col("match_id").isNotNull()).distinct())
    # Rounds are made distinct before they meet the series, since several series may list one match.
    rounds = match_events.where((F.col("eventType") == "kill") & F.col("roundId").isNotNull()).select(
        "match_id", F.col("roundId").alias("round_id")).distinct()
    no_round = F.lit(None).cast("bigint").alias("round_id")

    def marked(df: DataFrame, mark: str) -> DataFrame:
        return df.select("series_id", "match_id", "round_id",
                         *[F.lit(m == mark).alias(m) for m in ("__listed", "__landed", "__played")])

    known = (marked(listed.select("*", no_round), "__listed").unionByName(marked(kill_feed_rows, "__landed"))
             .unionByName(marked(join_on(rounds, listed, ["match_id"], null_safe=False), "__played")))
    per_round = known.groupBy("series_id", "match_id", "round_id").agg(
        *[F.max(m).alias(m) for m in ("__listed", "__landed", "__played")])
    is_round = F.col("match_id").isNotNull() & F.col("round_id").isNotNull()
    per_match = per_round.groupBy("series_id", "match_id").agg(
        F.max("__listed").alias("__listed"), F.max("__landed").alias("__landed"),
        F.count_if(is_round & F.col("__played") & ~F.col("__landed")).alias("missing_rounds"),
        F.count_if(is_round & F.col("__landed") & ~F.col("__played")).alias("extra_rounds"))
    per_series = per_match.groupBy("series_id").agg(
        F.count_if("__listed").alias("matches"), F.max("__landed").alias("__has_lines"),
        F.count_if(F.col("__listed") & ~F.col("__landed")).alias("__missing_matches"),
        F.sum("missing_rounds").alias("missing_rounds"), F.sum("extra_rounds").alias("extra_rounds"))

    dirs = landed_files.select(F.col("series_dir").alias("__dir"), F.lit(True).alias("landed")).distinct()
    judged = join_on(ids.withColumn("__dir", id_text("series_id")), dirs, ["__dir"], "left", null_safe=False)
    counts = ["matches", "missing_rounds", "extra_rounds", "__missing_matches"]
    judged = join_on(judged, per_series, ["series_id"], "left", null_safe=False).fillna(0, counts).fillna(
        False, ["landed", "__has_lines"])
    status = (F.when(~F.col("landed"), "pending").when(~F.col("__has_lines"), "failed")
              .when(F.col("matches") == 0, "unchecked")
              .when((F.col("missing_rounds") > 0) | (F.col("__missing_matches") > 0), "partial").otherwise("complete"))
    return judged.select("series_id", "landed", "matches", "missing_rounds", "extra_rounds", status.alias("status"))
