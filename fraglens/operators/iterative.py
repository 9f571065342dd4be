"""Helpers for iterative jobs: lineage cutting and convergence loops.

An iteration is a DataFrame step (joins and aggregations), so every round runs
distributed.  Every few rounds the state is checkpointed to the shared folder
named by ``spark.checkpoint.dir``: this bounds the plan size and lets a lost
executor recompute from the last checkpoint instead of from the inputs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.session import ensure_checkpoint_dir, scratch_path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the reread table."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def bucketed(df: DataFrame, key: str, purpose: str) -> Iterator[DataFrame]:
    """``df`` written to the shared folder bucketed by ``key``, read back as a table.

    A table that every round joins on ``key`` then keeps its layout: the
    bucket count equals the shuffle partition count, so the other side is
    shuffled to match and the bucketed side is read in place.  The catalog
    entry lives for the ``with`` block; the files stay in the shared folder.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"fraglens_{purpose}_{uuid.uuid4().hex}"
    (df.write.bucketBy(buckets, key).sortBy(key)
     .option("path", scratch_path(spark, purpose)).saveAsTable(name))
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class NotConverged(RuntimeError):
    """An iteration used all its rounds without meeting its tolerance."""


def iterate_until(state: DataFrame, step: Callable[[DataFrame], DataFrame],
                  change: Callable[[DataFrame, DataFrame], float], tolerance: float,
                  max_rounds: int, rounds_per_check: int = 5) -> tuple[DataFrame, int]:
    """Apply ``step`` until ``change(old, new) <= tolerance``.

    ``rounds_per_check`` rounds are chained lazily between checkpoints; the
    change is measured between the two last rounds of each batch.  A step that
    reads the state more than once doubles the plan with every chained round,
    so such steps should checkpoint every round (``rounds_per_check=1``).
    Raises :class:`NotConverged` after ``max_rounds`` rounds without meeting
    the tolerance, rather than returning an unfinished answer.
    """
    state = cut_lineage(state)
    done, delta = 0, float("inf")
    while done < max_rounds:
        batch = min(rounds_per_check, max_rounds - done)
        previous = state
        for _ in range(batch - 1):
            previous = step(previous)
        if batch > 1:
            previous = cut_lineage(previous)
        current = cut_lineage(step(previous))
        done += batch
        delta = change(previous, current)
        state = current
        if delta <= tolerance:
            return state, done
    raise NotConverged(f"no convergence after {done} rounds (last change {delta})")


def _both_ways(pairs: DataFrame) -> DataFrame:
    """An undirected edge set stored once in each direction, without repeats."""
    return pairs.union(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest id around that node."""
    low = edges.groupBy("src").agg(F.min("dst").alias("__mn"))
    up = edges.where(F.col("dst") > F.col("src")).join(low, "src")
    return _both_ways(up.select(F.col("dst").alias("src"), F.least("src", "__mn").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of those neighbours."""
    down = edges.where(F.col("dst") < F.col("src"))
    low = down.groupBy("src").agg(F.min("dst").alias("__mn"))
    moved = (down.join(low, "src").select(F.col("dst").alias("src"), F.col("__mn").alias("dst"))
             .where(F.col("src") != F.col("dst")))
    return _both_ways(moved.union(low.select("src", F.col("__mn").alias("dst"))))


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``node`` and ``component`` (the smallest id reachable) of every node linked to another one.

    ``links`` holds undirected pairs (a, b).  Alternating large-star and
    small-star rounds (Kiveris et al., 2014) rewire the edges, keeping every
    component connected, until each component is a star around its smallest
    id; the number of rounds grows with the square of the logarithm of the
    component size, not with its diameter.  A round is two grouped minimums
    and two joins on the edge table, checkpointed between steps.
    """
    edges = _both_ways(links.where(F.col("a") != F.col("b")).select(F.col("a").alias("src"), F.col("b").alias("dst")))

    def step(current: DataFrame) -> DataFrame:
        return _small_star(cut_lineage(_large_star(current)))

    def changed(a: DataFrame, b: DataFrame) -> float:
        return float(not (a.subtract(b).isEmpty() and b.subtract(a).isEmpty()))

    final, _ = iterate_until(edges, step, changed, 0.0, max_rounds, rounds_per_check=1)
    return final.groupBy(F.col("src").alias("node")).agg(F.least(F.col("node"), F.min("dst")).alias("component"))
