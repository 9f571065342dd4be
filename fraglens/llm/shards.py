"""Shards of nearly equal bytes that never split a group of equal texts.

Texts are ordered by their hash.  The order is cut into 65,536 units, each
holding whole groups of equal texts, and the units into runs, one per shard,
so that the largest shard is as small as any such cut allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.llm.order import with_total_before

UNITS = 1 << 16
PIECES = 1 << 10


def _steps(ends: np.ndarray, capacity: int, shards: int) -> int | None:
    """How many runs of at most ``capacity`` cover all units, taking each as long as possible."""
    done = 0
    for used in range(shards + 1):
        if done == ends[-1]:
            return used
        done = ends[np.searchsorted(ends, done + capacity, "right") - 1]
    return None


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The smallest possible size of the largest of ``shards`` contiguous runs."""
    ends = np.r_[0, np.cumsum(sizes)]
    low, high = int(max(sizes.max(initial=0), -(-ends[-1] // shards))), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _steps(ends, middle, shards) is not None else (middle + 1, high)
    return low


def cut_points(sizes: np.ndarray, shards: int) -> list[int]:
    """First unit of every shard but the first, no shard over :func:`smallest_capacity`.

    Within that capacity each shard takes its even share of what is left, so
    one heavy unit does not leave other shards empty.
    """
    capacity, ends = smallest_capacity(sizes, shards), np.r_[0, np.cumsum(sizes)]
    latest = [len(sizes)]  # the earliest start from which so many last shards suffice
    for _ in range(shards - 1):
        latest.append(int(np.searchsorted(ends, ends[latest[-1]] - capacity, "left")))
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        even = ends[at] + (ends[-1] - ends[at]) / left
        nearest = int(np.searchsorted(ends, even))
        if nearest > at and even - ends[nearest - 1] < ends[nearest] - even:
            nearest -= 1
        most = int(np.searchsorted(ends, ends[at] + capacity, "right")) - 1
        at = min(max(nearest, latest[left - 1], at), most)
        cuts.append(at)
    return cuts


def sharded(docs: DataFrame, shards: int = 16, carry: list[str] | None = None) -> DataFrame:
    """``row`` (the ``carry`` columns, default all), ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty.
    ``slot`` numbers the rows of a shard from 0 without gaps.  Equal texts
    share a shard, repeated rows get slots of their own.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    facts = docs.select(F.struct(*(docs[c] for c in carry or docs.columns)).alias("row"),
                        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                        F.pmod(F.xxhash64(text), F.lit(UNITS)).alias("unit"), docs["doc_id"].alias("id"))
    sizes = np.zeros(UNITS, np.int64)
    for unit, size in facts.groupBy("unit").agg(F.sum("size")).collect():  # at most UNITS rows
        sizes[unit] = size
    cuts = F.array(*(F.lit(c) for c in cut_points(sizes, shards))) if shards > 1 else F.array().cast("array<int>")
    placed = (facts.withColumn("shard", F.size(F.filter(cuts, lambda c: c <= F.col("unit"))))
              .withColumn("piece", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(PIECES))))
    return with_total_before(placed, "slot", F.lit(1).cast("long"), ["shard"], "piece",
                             ["id", "text_crc32", "size"]).select("row", "size", "text_crc32", "shard", "slot")
