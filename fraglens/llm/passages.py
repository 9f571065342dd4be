"""Passages that repeat across documents, found by counting 50-word windows in super-k-mer buckets.

1. Each window of a text has a minimiser: the smallest hash among its short
   word groups.  Equal windows have equal minimisers, wherever they stand.
   Neighbouring windows mostly share theirs, so a run of them travels as one
   packed string to the minimiser's bucket instead of as fifty-word rows.
2. In its bucket, the windows of all strings are sorted.  A window that also
   starts in a document with a smaller id is a repeat there.
3. Strings that are equal within one batch of documents travel once.  A
   bucket with more text than a task should hold is worked off in parts, and
   only windows these parts leave undecided are grouped by themselves.
4. Repeated runs return to their document, which loses the words they cover.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraglens.llm.storage import stored
from fraglens.llm.words import window_hashes, word_tables

GROUP = 4  # words hashed together for the minimiser
PART_BYTES = 16_000_000  # packed text that a task sorts at once
PARTS = 8
LEVEL = 5  # of packet compression: packets are an eighth smaller than at level 1, higher levels save little more
_NO_ID = np.iinfo(np.int64).max
_SECOND = np.uint64(0xD1B54A32D192ED03)


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, by doubling."""
    done = 1
    while done * 2 <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    rest = width - done
    return np.minimum(x[:len(x) - rest], x[rest:]) if rest else x


def runs_of(minimisers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the runs of equal values."""
    cuts = np.flatnonzero(minimisers[1:] != minimisers[:-1]) + 1
    return np.r_[0, cuts], np.r_[cuts, len(minimisers)]


STRING = {"doc_id": pa.int64(), "text_hash": pa.int64(), "begin": pa.int32(), "n": pa.int32(), "packed": pa.binary()}


@dataclass(frozen=True)
class Dealing:
    """How strings travel: by their minimiser to one of many groups, one packet per group and batch.

    A group is as much as a task holds at once.  It comes in ``PARTS`` buckets,
    which are sorted one after the other.
    """

    groups: int
    part_bytes: int
    columns: dict[str, pa.DataType]

    @classmethod
    def of(cls, docs: DataFrame, part_bytes: int, columns: dict[str, pa.DataType]) -> Dealing:
        """Groups of about twice ``part_bytes`` of text, which their strings repeat three times."""
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return cls(max(tasks, size // (2 * part_bytes) + 1), part_bytes, columns)

    @property
    def schema(self) -> pa.Schema:
        return pa.schema({"bucket": pa.int64(), **self.columns})

    def packets(self, rows: list[tuple]) -> pa.RecordBatch:
        """One compressed packet per group of rows that hold a minimiser and then the columns."""
        bucket = (np.fromiter((r[0] for r in rows), np.uint64, len(rows)) % np.uint64(self.groups * PARTS)).astype(np.int64)
        group = bucket // PARTS
        order = np.argsort(group, kind="stable")
        columns = [pa.array(x, kind) for x, kind in zip(list(zip(*rows))[1:], self.columns.values())]
        table = pa.RecordBatch.from_arrays([pa.array(bucket), *columns], schema=self.schema).take(pa.array(order))
        begins, ends = runs_of(group[order])
        codec = pa.Codec("zstd", compression_level=LEVEL)
        written = [table.slice(x, y - x).serialize() for x, y in zip(begins.tolist(), ends.tolist())]
        return pa.RecordBatch.from_arrays(
            [pa.array(group[order][begins]), pa.array([x.size for x in written], pa.int64()),
             pa.array([codec.compress(x, asbytes=True) for x in written], pa.binary())], ["group", "size", "packet"])

    def worked_off(self, packets: DataFrame, work, result: str) -> DataFrame:
        """Apply ``work(strings, split)`` to the buckets of every group; a group too large to hold comes in parts, marked as ``split``."""
        return packets.repartition("group").sortWithinPartitions("group").mapInArrow(self._in_parts(work), result)

    def _in_parts(self, work):
        def settled(parts: list[pa.RecordBatch], split: bool) -> Iterator[pa.RecordBatch]:
            strings = pa.Table.from_batches(parts)
            buckets = strings["bucket"].to_numpy()
            order = np.argsort(buckets, kind="stable")
            for begin, end in zip(*(x.tolist() for x in runs_of(buckets[order]))):
                yield work(strings.take(pa.array(order[begin:end])), split)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            now, parts, held, split = None, [], 0, False
            for batch in batches:
                for group, size, packet in zip(batch.column("group").to_pylist(), batch.column("size").to_pylist(), batch.column("packet")):
                    if parts and (now != group or held > 8 * self.part_bytes):
                        split |= now == group
                        yield from settled(parts, split)
                        parts, held = [], 0
                    split &= now == group
                    now = group
                    parts.append(pa.ipc.read_record_batch(pa.decompress(packet.as_buffer(), size, "zstd"), self.schema))
                    held += size
            if parts:
                yield from settled(parts, split)
        return run


def _super_kmers(window: int, dealing: Dealing):
    """Documents to packets of packed strings; ``packed`` is null where an earlier equal string decides it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = (batch.column(c).to_pylist() for c in ("doc_id", "text_hash"))
            smallest: dict[bytes, int] = {}
            rows, held = [], 0
            for t in word_tables(batch.column("text")):
                data, groups = t.data.tobytes(), window_hashes(t.hashes, GROUP)
                for i in np.flatnonzero(np.diff(t.offsets) >= window).tolist():
                    a, b = t.offsets[i], t.offsets[i + 1]
                    lows = sliding_min(groups[a:b - GROUP + 1], window - GROUP + 1)
                    begins, ends = runs_of(lows)
                    spans = zip(lows[begins].tolist(), begins.tolist(), (ends - begins).tolist(),
                                t.begin[a + begins].tolist(), t.end[a + ends + window - 2].tolist())
                    doc, text_hash = ids[t.first_text + i], hashes[t.first_text + i]
                    for low, begin, n, x, y in spans:
                        packed = b" ".join(data[x:y].split())
                        if smallest.setdefault(packed, doc) < doc:
                            packed = None
                        else:
                            smallest[packed] = doc
                            held += len(packed)
                        rows.append((low, doc, text_hash, begin, n, packed))
                if held > PART_BYTES:
                    yield dealing.packets(rows)
                    smallest, rows, held = {}, [], 0
            if rows:
                yield dealing.packets(rows)
    return run


def _repeats(strings: pa.Table, window: int, undecided: bool) -> pa.RecordBatch:
    """Word runs covered by windows that also start in a smaller document of ``strings``.

    With ``undecided``, the other windows follow one by one with their
    128-bit hash, to be compared with those of other parts.
    """
    known = strings.filter(strings["packed"].is_null())
    strings = strings.filter(strings["packed"].is_valid())
    counts, prints, seconds = strings["n"].to_numpy().astype(np.int64), [], []
    string_of = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(string_of)) - np.repeat(np.cumsum(counts) - counts, counts)
    done = 0
    for t in word_tables(strings["packed"].combine_chunks().cast(pa.string())):
        own = slice(done, done + int(counts[t.first_text:t.first_text + len(t)].sum()))
        at = t.offsets[string_of[own] - t.first_text] + within[own]
        prints.append(window_hashes(t.hashes, window)[at])
        seconds.append(window_hashes(t.hashes ^ _SECOND, window)[at])
        done = own.stop
    columns = [known[c].to_numpy() for c in ("doc_id", "text_hash", "begin", "n")]
    found = [[columns[0], columns[1], columns[2], columns[2] + columns[3] - 1 + window]]
    hashes = [None] * len(known)
    if done:
        prints, seconds = np.concatenate(prints), np.concatenate(seconds)
        docs, texts, begins = (strings[c].to_numpy()[string_of] for c in ("doc_id", "text_hash", "begin"))
        order = np.argsort(prints)
        new = np.r_[True, (prints[order][1:] != prints[order][:-1]) | (seconds[order][1:] != seconds[order][:-1])]
        starts = np.flatnonzero(new)
        repeated = np.zeros(done, bool)
        repeated[order] = docs[order] > np.minimum.reduceat(docs[order], starts)[np.cumsum(new) - 1]
        edge = np.r_[True, string_of[1:] != string_of[:-1]]
        heads = np.flatnonzero(repeated & (edge | ~np.r_[False, repeated[:-1]]))
        tails = np.flatnonzero(repeated & (np.r_[edge[1:], True] | ~np.r_[repeated[1:], False]))
        first = begins + within
        found.append([docs[heads], texts[heads], first[heads], first[tails] + window])
        hashes += [None] * len(heads)
        if undecided:
            left = np.flatnonzero(~repeated)
            found.append([docs[left], texts[left], first[left], first[left] + window])
            both = np.stack([prints[left], seconds[left]], axis=1).tobytes()
            hashes += [both[i:i + 16] for i in range(0, len(both), 16)]
    return pa.RecordBatch.from_arrays([*(pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found)),
                                       pa.array(hashes, pa.binary())], ["doc_id", "text_hash", "first", "last", "window"])


def repeated_runs(docs: DataFrame, window: int = 50, part_bytes: int = PART_BYTES) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``runs`` (first word, word after the last) of what repeats earlier documents.

    ``docs`` has a non-null ``doc_id``, ``text_hash`` and ``text``.
    """
    dealing = Dealing.of(docs, part_bytes, STRING)
    found = dealing.worked_off(
        docs.where(F.length("text") >= 2 * window - 1).mapInArrow(_super_kmers(window, dealing), "group long, size long, packet binary"),
        lambda strings, split: _repeats(strings, window, split),
        "doc_id long, text_hash long, first long, last long, window binary")
    found = stored(found, "repeated_runs")
    open_windows = found.where("window IS NOT NULL")
    earliest = open_windows.groupBy("window").agg(F.min("doc_id").alias("earliest"))
    late = open_windows.join(earliest, "window").where("earliest < doc_id")
    columns = ["doc_id", "text_hash", "first", "last"]
    return (found.where("window IS NULL").select(columns).union(late.select(columns)).groupBy("doc_id", "text_hash")
            .agg(F.collect_list(F.struct("first", "last")).alias("runs")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, runs = batch.column("row"), batch.column("runs")
        names = [field.name for field in row.type]
        texts, n_words, n_removed = row.field("text").to_pylist(), [], []
        for t in word_tables(row.field("text")):
            n_words += np.diff(t.offsets).tolist()
            for i in range(len(t)):
                gone = np.zeros(t.offsets[i + 1] - t.offsets[i], bool)
                for run in runs[t.first_text + i].as_py() or ():
                    gone[run["first"]:run["last"]] = True
                n_removed.append(int(gone.sum()))
                if n_removed[-1]:
                    begins = np.r_[t.bounds[i], t.begin[t.offsets[i] + 1:t.offsets[i + 1]], t.bounds[i + 1]]
                    heads, tails = runs_of(gone)
                    texts[t.first_text + i] = b"".join(t.data[begins[x]:begins[y]].tobytes() for x, y in zip(heads, tails)
                                                       if not gone[x]).decode()
        columns = [pa.array(texts, row.type.field(name).type) if name == "text" else row.field(name) for name in names]
        yield pa.RecordBatch.from_arrays([pa.StructArray.from_arrays(columns, fields=list(row.type)),
                                          pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                                         ["row", "n_words", "n_removed"])


def cut_repeated_passages(docs: DataFrame, window: int = 50, part_bytes: int = PART_BYTES) -> DataFrame:
    """``row`` (the document's columns, its text cut), ``n_words`` before the cut and ``n_removed``.

    A word goes if any run of ``window`` words that covers it also starts in a
    document with a smaller ``doc_id``; what is left keeps its layout.  Null
    and short texts stay as they are.  Rows that share a ``doc_id`` never cut
    each other; rows without one count as later than all others.
    """
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"),
                       F.coalesce(docs["doc_id"], F.lit(int(_NO_ID))).alias("doc_id"),
                       F.coalesce(F.crc32(docs["text"]), F.lit(0)).alias("text_hash"))
    runs = repeated_runs(rows.select("doc_id", "text_hash", F.col("row.text").alias("text")), window, part_bytes)
    joined = rows.join(runs, ["doc_id", "text_hash"], "left").select("row", "runs")
    return joined.mapInArrow(_cut, T.StructType([joined.schema["row"], T.StructField("n_words", T.LongType()),
                                                 T.StructField("n_removed", T.LongType())]))


def without_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """The documents without the passages that earlier documents hold already."""
    return cut_repeated_passages(docs, window).select("row.*")
