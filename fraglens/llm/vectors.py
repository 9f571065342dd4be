"""Exact top-k inner products with MaxScore over posting lists of vector components.

Components are the terms of a query.  In a shard of vectors every term has a
bound on what it can add to a score.  The terms with the largest bounds are
essential: their postings are read in full.  The others are only looked up for
vectors that can still reach the current k-th best score.  Shards are merged
by a ranking of their best rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraglens.llm.storage import stored

SHARD_ROWS = 10_000
QUERY_ROWS = 5_000
STEP = 8  # terms looked up between two checks of the bound


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their components; shorter vectors end in zeros."""
    table = table.sort_by("vec_id")
    vectors = table["vector"].combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(lengths), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return table["vec_id"].to_numpy(), out


def best_rows(query: np.ndarray, own: int, ids: np.ndarray, postings: np.ndarray, lows: np.ndarray, highs: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the ``k`` best vectors for one query; ties go to the smaller id."""
    bounds = np.maximum(query * lows, query * highs)
    terms = np.argsort(-bounds)
    rest = bounds.sum() - np.cumsum(bounds[terms])
    alive, done, least = np.flatnonzero(ids != own), 0, -np.inf
    scores = np.zeros(len(alive))
    while done < len(terms):
        now = terms[done:done + STEP]
        scores += query[now] @ (postings[now] if len(alive) == len(ids) else postings[np.ix_(now, alive)])
        done = min(done + STEP, len(terms))
        if len(alive) > k and done < len(terms):
            if least == -np.inf or done % (2 * STEP) == 0:  # the leaders so far show a score that k vectors reach
                leaders = alive[np.argpartition(-scores, k - 1)[:k]]
                least = max(least, (query @ postings[:, leaders]).min())
            competitive = scores + rest[done - 1] >= least
            alive, scores = alive[competitive], scores[competitive]
    order = np.argsort(-scores, kind="stable")[:k]
    return alive[order], scores[order]


def _search(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(vectors) and len(queries):
            (ids, data), (query_ids, asked) = _matrix(vectors), _matrix(queries)
            width = max(data.shape[1], asked.shape[1])
            data, asked = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (data, asked))
            postings, lows, highs = np.ascontiguousarray(data.T), data.min(axis=0), data.max(axis=0)
            for own, query in zip(query_ids.tolist(), asked):
                rows, scores = best_rows(query, own, ids, postings, lows, highs, k)
                found.append((np.full(len(rows), own), ids[rows], scores.astype(np.int64)))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))
    return run


def top_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Both tables hold ``vec_id`` and ``vector``, an array of whole numbers.  A
    query never finds its own id.  Scores are exact below 2 ** 53.  Each shard of vectors meets
    each block of queries once; their numbers grow with the tables, so a
    task's share does not.
    """
    shards = vectors.count() // SHARD_ROWS + 1
    blocks = queries.count() // QUERY_ROWS + 1
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    spread = lambda df, own, n, other, m: df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n))).withColumn(
        other, numbers(m)).groupBy("shard", "block")
    found = spread(vectors, "shard", shards, "block", blocks).cogroup(
        spread(queries, "block", blocks, "shard", shards)).applyInArrow(
        _search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Vectors that are null or hold a null or non-finite component are left out,
    and so are rows without an id.  An id on several rows keeps its smallest vector.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))
    return stored(rows.groupBy("vec_id").agg(F.min("vector").alias("vector")), "whole_vectors")
