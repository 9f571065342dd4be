"""Drawing documents that resemble a target collection, by importance weights of hashed word runs.

Runs of one to three words fall into buckets by the CRC-32 of their text.  A
run is never spelled out: every distinct word of a slice of texts stands once
in an Aho-Corasick automaton, between spaces, with its CRC and length.  One scan
emits these for all words in order, and the CRC of a run follows from those of
its neighbours.  Bucket counts of the target and of all documents give each
bucket a gain; a document's weight is the sum over its runs.  Random noise from
its id turns the largest scores into a sample without replacement.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraglens.llm.storage import stored
from fraglens.llm.words import slices, text_bytes

SLICE_BYTES = 16_000_000  # text scanned with one automaton; a longer text has its own
_FOLDED = np.full(256, 0x20, np.uint8)  # letters, digits and all bytes beyond ASCII make words
for _kept in (range(0x30, 0x3A), range(0x61, 0x7B), range(0x80, 0x100)):
    _FOLDED[_kept] = _kept
_FOLDED[0x41:0x5B] = range(0x61, 0x7B)


def _append(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """Apply a linear map of 32-bit values, given by its results for each of their four bytes."""
    return (tables[0][crc & 255] ^ tables[1][crc >> 8 & 255]) ^ (tables[2][crc >> 16 & 255] ^ tables[3][crc >> 24])


def _zero_bytes() -> list[np.ndarray]:
    """Maps of a CRC-32 to that of the same bytes followed by 1, 2, 4, ... zero bytes, without their constant."""
    values = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(8):
        values = values >> 1 ^ (values & 1) * np.uint32(0xEDB88320)
    maps = [values]
    while len(maps) < 32:
        maps.append(_append(maps[-1], maps[-1]))
    return maps


_ZEROS = _zero_bytes()


def joined_crc(left: np.ndarray, right: np.ndarray, right_length: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings in a row from the CRC-32 of each and the length of the second."""
    left = left.copy()
    for bit in range(int(right_length.max(initial=0)).bit_length()):
        longer = np.flatnonzero(right_length >> bit & 1)
        left[longer] = _append(_ZEROS[bit], left[longer])
    return left ^ right


def _payloads(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word of a folded text: its CRC, and the CRC and length of a space and the word."""
    from ahocorasick import Automaton

    automaton, words = Automaton(), [word.encode("latin-1") for word in set(text.split(" ")) if word]
    if not words:
        return np.zeros(0, np.uint32), np.zeros(0, np.uint32), np.zeros(0, np.int64)
    for i, word in enumerate(words):
        automaton.add_word(f" {word.decode('latin-1')} ", i)
    automaton.make_automaton()
    found = np.fromiter(chain.from_iterable(automaton.iter(text)), np.int64)[1::2]
    payloads = ([zlib.crc32(word) for word in words], [zlib.crc32(b" " + word) for word in words])
    lengths = np.array([len(word) + 1 for word in words])
    return *(np.array(x, np.uint32)[found] for x in payloads), lengths[found]


def _runs(texts: pa.Array, buckets: int, longest: int = 3) -> Iterator[tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """Slices of texts: the first word of each text, and per run length the first words of runs and their buckets."""
    data, offsets = text_bytes(texts)
    for first, last in slices(offsets, SLICE_BYTES):
        bounds = offsets[first:last + 1] - offsets[first] + np.arange(last - first + 1)
        folded = np.full(bounds[-1] + 1, 0x20, np.uint8)  # a space before each text and after the last
        inside = np.ones(len(folded), bool)
        inside[bounds] = False
        folded[inside] = _FOLDED[data[offsets[first]:offsets[last]]]
        begins = np.flatnonzero((folded[1:] != 0x20) & (folded[:-1] == 0x20))
        words = np.searchsorted(begins, bounds)
        text_of = np.repeat(np.arange(last - first), np.diff(words))
        crc, spaced, lengths = _payloads(folded.tobytes().decode("latin-1"))
        runs, own = [], crc
        for more in range(longest):
            if more:
                own = joined_crc(own[:-1], spaced[more:], lengths[more:])
            whole = np.flatnonzero(text_of[:len(own)] == text_of[more:])
            runs.append((whole, own[whole] % np.uint32(buckets)))
        yield words, runs


def _counts(buckets: int):
    """All texts of a task to one row per bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, runs in _runs(batch.column("text"), buckets):
                for _, found in runs:
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])
    return run


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """What one word run of each bucket adds to a weight, in thousandths.

    The logarithm of how much more often the bucket occurs in the ``target``
    texts than in ``docs``, each count raised by one.
    """
    counted = [texts.select("text").mapInArrow(_counts(buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias(name))
               for texts, name in ((docs, "own"), (target, "wanted"))]
    joined = docs.sparkSession.range(buckets).withColumnRenamed("id", "bucket")
    for counts in counted:
        joined = joined.join(counts, "bucket", "left")
    found = np.zeros((buckets, 2))
    for bucket, *n in joined.na.fill(0).collect():  # as many rows as buckets, whatever the corpus
        found[bucket] = n
    (own, wanted), (all_own, all_wanted) = found.T, found.sum(axis=0)
    return np.floor(1000 * np.log((wanted + 1) * (all_own + buckets) / ((own + 1) * (all_wanted + buckets)))).astype(np.int64)


def _weighed(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[np.zeros(0, np.int64)] for _ in range(3)]
            for words, runs in _runs(batch.column("text"), len(gains)):
                sums, starts = np.zeros(words[-1] + 1, np.int64), np.zeros(words[-1] + 1, np.int64)
                for whole, found in runs:
                    sums[whole + 1] += gains[found]
                    starts[whole + 1] += 1
                for column, values in zip(columns, (np.diff(words), np.diff(np.cumsum(starts)[words]), np.diff(np.cumsum(sums)[words]))):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(np.concatenate(x), pa.int64()) for x in columns)],
                                             ["row", "n_words", "n_features", "weight"])
    return run


def resampled(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
              buckets: int = 10_000, carry: list[str] | None = None) -> DataFrame:
    """Every document with its weight, and the ``rank`` of those drawn.

    Returns ``row`` (the ``carry`` columns, default all), ``n_words``,
    ``n_features`` (word runs), ``weight``, ``score`` and ``rank``.  Of the
    documents with at least ``min_words`` words, the ``percent`` with the
    highest scores are drawn and numbered from 1; ties go to the smaller
    ``doc_id``.  Null and empty texts weigh 0.  Rows that share an id share
    their noise; rows without one draw as if their id were empty.
    """
    gains = bucket_gains(docs, target, buckets)
    rows = docs.select(F.struct(*(docs[c] for c in carry or docs.columns)).alias("row"), docs["doc_id"].alias("id"), docs["text"].alias("text"))
    inner = rows.select(F.struct("row", "id").alias("row"), "text")
    fields = [T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")]
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row.id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296)))
    scored = stored(inner.mapInArrow(_weighed(gains), T.StructType([inner.schema["row"], *fields]))
                    .withColumn("score", F.col("weight") + noise).withColumn("open", F.col("n_words") >= min_words), "importance")

    # Sorted ranges, numbered within each range first, so no task sees all rows.
    order = [F.desc("open"), F.desc("score"), F.col("row.id").asc()]
    ranged = stored(scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id()), "importance_order")
    part = F.shiftright("place", 33)
    sizes = sorted(ranged.groupBy(part.alias("part")).agg(F.count(F.lit(1)), F.count_if("open")).collect())  # a row per range
    ends = np.cumsum([0] + [n for _, n, _ in sizes])
    drawn_rows = percent * sum(n for *_, n in sizes) // 100
    before = F.create_map(*(F.lit(int(x)).cast("long") for (p, *_), end in zip(sizes, ends) for x in (p, end))) if sizes else F.lit(None)
    rank = (before[part] if sizes else F.lit(0)) + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return ranged.select("row.row", "n_words", "n_features", "weight", "score",
                         F.when(F.col("open") & (rank <= drawn_rows), rank).alias("rank"))
