"""Hard negatives: rows of another label that score a little below an anchor's own positives.

Anchors and candidates meet in tiles.  The scores of a tile are one matrix
product, multiplied block by block with Strassen's seven products on 64-bit
integers, so they are exact.  Every tile returns a short heap per anchor: first
its best rows of the same label, then, once these are known over all tiles, the
best rows of other labels in the window below each of them.  Heaps of different
tiles merge by ranking them together.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraglens.llm.storage import stored

LEAF = 32  # matrices with a side up to this are multiplied directly
SHARD_ROWS = 10_000
BLOCK_ROWS = 20_000
ANCHORS_AT_ONCE = 256


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A product of whole numbers, through floating point where that is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float)).astype(np.int64) if largest < 2 ** 53 else a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for 64-bit integers, with seven products of half the size in place of eight."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return _direct(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    m, k, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    out = np.empty((2 * m, 2 * n), np.int64)
    p = strassen(a11 + a22, b11 + b22)
    out[:m, :n] = out[m:, n:] = p
    p = strassen(a21 + a22, b11)
    out[m:, :n] = p
    out[m:, n:] -= p
    p = strassen(a11, b12 - b22)
    out[:m, n:] = p
    out[m:, n:] += p
    p = strassen(a22, b21 - b11)
    out[:m, :n] += p
    out[m:, :n] += p
    p = strassen(a11 + a12, b22)
    out[:m, :n] -= p
    out[:m, n:] += p
    out[m:, n:] += strassen(a21 - a11, b11 + b12)
    out[:m, :n] += strassen(a12 - a22, b21 + b22)
    return out[:rows, :columns]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores among the ``allowed`` ones; ties go to the earlier position."""
    at = np.flatnonzero(allowed)
    if len(at) > k:
        own = scores[at]
        at = at[own >= np.partition(own, len(own) - k)[len(own) - k]]
    return at[np.argsort(-scores[at], kind="stable")[:k]]


def _tiles(heaps: Callable[[dict, np.ndarray, pa.Table, np.ndarray], list[tuple]], names: list[str]):
    """Apply ``heaps(anchor, scores, candidates, labels)`` to every anchor of a tile."""
    def run(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(candidates) and len(anchors):
            candidates = candidates.sort_by("vec_id")
            width = max(max(np.diff(t["vector"].combine_chunks().offsets.to_numpy())) for t in (candidates, anchors))
            data, ids, labels = _matrix(candidates["vector"], width).T, candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
            for first in range(0, len(anchors), ANCHORS_AT_ONCE):
                part = anchors.slice(first, ANCHORS_AT_ONCE)
                for anchor, scores in zip(part.drop_columns("vector").to_pylist(), strassen(_matrix(part["vector"], width), data)):
                    found += heaps(anchor, scores, ids, labels)
        columns = zip(*found) if found else [[]] * len(names)
        return pa.table({name: pa.array(x, pa.int64()) for name, x in zip(names, columns)})
    return run


def _meet(candidates: DataFrame, anchors: DataFrame, heaps, names: list[str]) -> DataFrame:
    """Every shard of candidates with every block of anchors, one task each; their numbers grow with the tables."""
    shards, blocks = candidates.count() // SHARD_ROWS + 1, anchors.count() // BLOCK_ROWS + 1

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int):
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long")))
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n))).withColumn(other, every).groupBy("shard", "block")

    return dealt(candidates, "shard", shards, "block", blocks).cogroup(dealt(anchors, "block", blocks, "shard", shards)).applyInArrow(
        _tiles(heaps, names), ", ".join(f"{name} long" for name in names))


def _merged(heaps: DataFrame, keys: list[str], score: str, tie: str, k: int) -> DataFrame:
    """The ``k`` best rows of every key over all tiles, numbered as ``rank`` from 1."""
    best = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return heaps.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95) -> DataFrame:
    """The hardest negatives of each anchor for each of its positives.

    Both tables hold ``vec_id``, ``label`` and ``vector`` as
    :func:`labelled_vectors` gives them; a score is an inner product.  An
    anchor's positives are its ``positives`` best other rows of its label.  For
    each of them, the ``negatives`` best rows of other labels that score from
    ``low`` to ``high`` percent of the positive are returned: ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.  Ties go to the smaller id.  Anchors without positives,
    and positives with an empty window, give no row.
    """
    def same_label(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        best = _best(scores, (labels == anchor["label"]) & (ids != anchor["vec_id"]), positives)
        return [(anchor["vec_id"], int(ids[i]), int(scores[i])) for i in best]

    def in_windows(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        other, found = labels != anchor["label"], []
        for positive in anchor["positives"]:
            score = positive["score"]
            window = other & (100 * scores >= low * score) & (100 * scores <= high * score)
            found += [(anchor["vec_id"], positive["id"], score, int(ids[i]), int(scores[i]))
                      for i in _best(scores, window, negatives)]
        return found

    near = _merged(_meet(vectors, anchors, same_label, ["anchor_id", "id", "score"]), ["anchor_id"], "score", "id", positives)
    own = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asked = stored(anchors.join(own, "vec_id"), "anchors")
    found = _meet(vectors, asked, in_windows, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return _merged(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def labelled_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``: each component times ``scale``, rounded down.

    Rows without an id or a label, and vectors that are null or hold a null or
    non-finite component, take no part.  An id on several rows keeps its
    smallest label and vector.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    smallest = F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")))
    return stored(rows.groupBy("vec_id").agg(smallest.alias("row")).select("vec_id", "row.*"), "labelled_vectors")
