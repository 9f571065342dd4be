"""Who plays together: agents picked by one side, and players that tournaments share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.operators.iterative import cut_lineage
from fraglens.operators.relational import join_on

SUMMARY_BITS = 12  # a summary keeps up to 2 ** 12 hashes, which estimates shares of all players within 1 % or so


def agent_lineups(series_docs: DataFrame, economies: DataFrame, min_percent: float = 1) -> DataFrame:
    """Sets of two or more agents that at least ``min_percent`` percent of all line-ups contain.

    A line-up is the set of agents that the listed players of one side had in a
    match.  Frequent sets are grown on the executors (FP-growth); only the sets
    themselves, built from a game's few agents, come together.
    """
    from pyspark.ml.fpm import FPGrowth

    listed = (series_docs.select(F.explode("matches").alias("m"), F.array_distinct("playerStats").alias("stats"))
              .select(F.col("m.id").alias("match_id"), F.inline("stats"))
              .where(F.col("teamNumber").isin(1, 2)).dropna().distinct())
    picks = economies.select("match_id", "playerId", "agentId").dropna().distinct()
    lineups = join_on(listed, picks, ["match_id", "playerId"], "inner", null_safe=False).groupBy("match_id", "teamNumber").agg(
        F.collect_set("agentId").alias("items"))
    lineups = cut_lineage(lineups.select("items"))
    total = lineups.count()
    if not total:
        return lineups.sparkSession.createDataFrame([], "agents array<bigint>, lineups bigint, share double")
    # The model rounds its threshold up; a little less keeps sets that lie exactly on it, and the filter decides.
    found = FPGrowth(minSupport=max(min_percent / 100 - 0.5 / total, 0.0)).fit(lineups).freqItemsets
    frequent = (F.size("items") >= 2) & (F.col("freq") * 100 >= F.lit(min_percent) * total)
    return found.where(frequent).select(F.array_sort("items").alias("agents"), F.col("freq").alias("lineups"),
                                        (F.col("freq") / total).alias("share"))


def tournament_summaries(tournament_docs: DataFrame) -> DataFrame:
    """``event_id`` and a small ``summary`` of the distinct players of each tournament.

    ``tournament_docs`` are series documents with their ``event_id``.  Every task
    summarises its own rows, so a tournament of any size is never gathered.
    """
    players = tournament_docs.select("event_id", F.inline("playerStats")).where(
        F.col("event_id").isNotNull() & F.col("playerId").isNotNull())
    return players.groupBy("event_id").agg(F.theta_sketch_agg("playerId", F.lit(SUMMARY_BITS)).alias("summary"))


def merged_summaries(*summaries: DataFrame) -> DataFrame:
    """Summaries of different documents as if they had been made from all of them at once."""
    together = summaries[0]
    for more in summaries[1:]:
        together = together.unionByName(more)
    return together.groupBy("event_id").agg(F.theta_union_agg("summary", F.lit(SUMMARY_BITS)).alias("summary"))


def shared_tournament_players(summaries: DataFrame, blocks: int = 8) -> DataFrame:
    """How many players any two tournaments share, estimated from their stored summaries alone.

    The result has a row for every pair, itself included.  Tournaments are dealt
    into ``blocks``, and every two blocks meet in a task of their own.
    """
    dealt = summaries.withColumn("own", F.pmod(F.xxhash64("event_id"), F.lit(blocks)))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    left = dealt.select(F.col("own").alias("row"), every.alias("column"), F.col("event_id").alias("event_a"), F.col("summary").alias("a"))
    right = dealt.select(every.alias("row"), F.col("own").alias("column"), F.col("event_id").alias("event_b"), F.col("summary").alias("b"))
    pairs = left.join(right, ["row", "column"]).where(F.col("event_a") <= F.col("event_b"))
    return pairs.select("event_a", "event_b", F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("shared"))
