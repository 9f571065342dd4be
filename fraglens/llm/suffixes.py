"""Byte strings that occur more than once anywhere, found by suffix sorting with a difference cover.

Equal strings of ``length`` bytes have equal minimisers, so the text is dealt
to buckets as runs of neighbouring strings with a common minimiser, and every
bucket can be suffix-sorted by itself.  Runs that are equal as a whole are
repeats at once; only the different runs of one minimiser are sorted:

1. suffixes at two of every three places are sorted by their first three
   symbols and named by rank; if names repeat, the names are sorted alike;
2. the remaining suffixes are sorted by their first symbol and the rank of
   what follows, and merged with the others;
3. neighbours in the order that agree on their first ``length`` bytes repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraglens.llm.passages import PART_BYTES, STRING, Dealing, runs_of, sliding_min
from fraglens.llm.storage import stored
from fraglens.llm.words import slices, text_bytes, window_hashes

GROUP = 24  # bytes hashed together for the minimiser
SORT_BYTES = 1 << 20  # text suffix-sorted at once, where minimisers allow
_COLUMNS = {"minimiser": pa.int64(), **STRING, "copied": pa.bool_()}
_SECOND = np.uint64(0xD1B54A32D192ED03)


def _names(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows by their columns, and each row's rank from 1, equal rows sharing one."""
    bits = [int(c.max(initial=0)).bit_length() for c in columns]
    if sum(bits) <= 63:
        key = np.zeros(len(columns[0]), np.int64)
        for c, width in zip(columns, bits):
            key = key << width | c
        order = np.argsort(key)
        new = key[order][1:] != key[order][:-1]
    else:
        order = np.lexsort(columns[::-1])
        new = np.any([c[order][1:] != c[order][:-1] for c in columns], axis=0)
    names = np.empty(len(order), np.int64)
    names[order] = np.cumsum(np.r_[True, new]) if len(order) else 0
    return order, names


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The start of every suffix of ``text`` (positive integers) in sorted order."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    s = np.r_[text.astype(np.int64), 0, 0, 0]
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sampled = np.r_[ones, twos]
    order, names = _names(s[sampled], s[sampled + 1], s[sampled + 2])
    if names.max() < len(names):
        order = suffix_array(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sampled[order]] = np.arange(1, len(order) + 1)
    sampled = sampled[order]
    sampled = sampled[sampled < n]

    zeros = np.arange(0, n, 3)
    ones, twos = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    # A suffix at a multiple of three compares with either kind by one or two symbols and a known rank.
    _, near = _names(np.r_[s[zeros], s[ones]], np.r_[rank[zeros + 1], rank[ones + 1]])
    _, far = _names(*(np.r_[x[zeros + i], x[twos + i]] for i, x in enumerate((s, s, rank))))
    near_zeros, near_ones = near[:len(zeros)], near[len(zeros):]
    far_zeros, far_twos = far[:len(zeros)], far[len(zeros):]
    first = np.argsort(near_zeros)
    smaller = np.searchsorted(near_ones, near_zeros[first]) + np.searchsorted(far_twos, far_zeros[first])
    out = np.full(n, -1)
    out[smaller + np.arange(len(zeros))] = zeros[first]
    out[out < 0] = sampled
    return out


def _repeated_starts(strings: list[bytes], length: int) -> list[np.ndarray]:
    """Per string, whether each of its windows occurs at another place in ``strings``."""
    sizes = np.array([len(x) for x in strings])
    begins = np.cumsum(sizes + 1) - sizes - 1
    text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.int64) + 2
    text[begins + sizes] = 1
    order = suffix_array(text)
    fits = np.zeros(len(text), bool)
    for a, size in zip(begins.tolist(), sizes.tolist()):
        fits[a:a + size - length + 1] = True
    order = order[fits[order]]
    prefixes = window_hashes(text.astype(np.uint64), length)[order]
    same = prefixes[1:] == prefixes[:-1]
    repeated = np.zeros(len(text), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return [repeated[a:a + size - length + 1] for a, size in zip(begins.tolist(), sizes.tolist())]


def _strings(length: int, dealing: Dealing):
    """Documents to packets of byte runs whose windows share a minimiser; equal runs of a batch travel once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = (batch.column(c).to_pylist() for c in ("doc_id", "text_hash"))
            data, offsets = text_bytes(batch.column("text"))
            seen: dict[bytes, int] = {}
            rows, held = [], 0
            for first, last in slices(offsets):
                part = data[offsets[first]:offsets[last]]
                groups, whole = window_hashes(part.astype(np.uint64) + np.uint64(1), GROUP), part.tobytes()
                for i in range(first, last):
                    a, b = (int(offsets[k] - offsets[first]) for k in (i, i + 1))
                    if b - a < length:
                        continue
                    lows = sliding_min(groups[a:b - GROUP + 1], length - GROUP + 1)
                    begins, ends = runs_of(lows)
                    for low, begin, end in zip(lows[begins].tolist(), begins.tolist(), ends.tolist()):
                        packed = whole[a + begin:a + end + length - 1]
                        known = seen.setdefault(packed, len(rows))
                        copied = known < len(rows)
                        if copied:
                            rows[known][-1] = True
                        held += 0 if copied else len(packed)
                        rows.append([low, low >> 1, ids[i], hashes[i], begin, end - begin, None if copied else packed, copied])
                if held > PART_BYTES:
                    yield dealing.packets(rows)
                    seen, rows, held = {}, [], 0
            if rows:
                yield dealing.packets(rows)
    return run


def _repeats(strings: pa.Table, split: bool, length: int) -> pa.RecordBatch:
    """Byte runs of ``strings`` covered by repeated windows.

    Of a ``split`` bucket every distinct window also follows with its 128-bit
    hash, so that equal ones in other parts are found.
    """
    minimisers, docs, hashes, begins, counts, packed, copied = (strings[c].to_pylist() for c in _COLUMNS)
    found: list[tuple] = []
    owners: dict[int, dict[bytes, list[int]]] = {}
    for i, text in enumerate(packed):
        if text is None:
            found.append((docs[i], hashes[i], begins[i], begins[i] + counts[i] - 1 + length, None))
        else:
            owners.setdefault(minimisers[i], {}).setdefault(text, []).append(i)

    def repeats_itself(text: bytes) -> bool:
        """Whether a window may occur twice in ``text``: then the start of its last window occurs again."""
        last = len(text) - length
        return last > length - GROUP or text.find(text[last:last + GROUP], last + 1) >= 0

    def settle(group: list[tuple[bytes, list[int]]], flags: list[np.ndarray]) -> None:
        for (text, rows), repeated in zip(group, flags):
            if len(rows) > 1 or copied[rows[0]]:
                repeated = np.ones(len(text) - length + 1, bool)
            if repeated.any():
                heads, tails = runs_of(repeated)
                spans = [(x, y) for x, y in zip(heads.tolist(), tails.tolist()) if repeated[x]]
                found.extend((docs[i], hashes[i], begins[i] + x, begins[i] + y - 1 + length, None) for i in rows for x, y in spans)
            if split:
                values = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
                both = np.stack([window_hashes(values, length), window_hashes(values ^ _SECOND, length)], axis=1).tobytes()
                found.extend((docs[i], hashes[i], begins[i] + x, begins[i] + x + length, both[16 * x:16 * x + 16])
                             for i in rows[:1] for x in range(len(repeated)))

    group, held = [], 0
    for texts in owners.values():
        if len(texts) > 1 or any(map(repeats_itself, texts)):
            group += texts.items()
            held += sum(map(len, texts))
            if held > SORT_BYTES:
                settle(group, _repeated_starts([x for x, _ in group], length))
                group, held = [], 0
        else:
            settle(list(texts.items()), [np.zeros(len(x) - length + 1, bool) for x in texts])
    if group:
        settle(group, _repeated_starts([x for x, _ in group], length))
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*found) if found else [[]] * 5, kinds)],
                                      ["doc_id", "text_hash", "first", "last", "window"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [[], [], [], []]
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
            data, kept, at, removed, spans = (text or "").encode(), [], 0, 0, 0
            end = -1
            for run in sorted(runs or (), key=lambda r: (r["first"], r["last"])):
                spans += run["first"] > end
                end = max(end, run["last"])
                if run["first"] > at:
                    kept.append(data[at:run["first"]])
                removed += max(0, run["last"] - max(at, run["first"]))
                at = max(at, run["last"])
            for column, value in zip(columns, (len(data), removed, spans, b"".join([*kept, data[at:]]))):
                column.append(value)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), *(pa.array(x, pa.int64()) for x in columns[:3]), pa.array(columns[3], pa.binary())],
            ["row", "n_bytes", "n_removed", "n_spans", "kept"])


def cut_repeated_strings(docs: DataFrame, length: int = 400, part_bytes: int = PART_BYTES,
                         carry: list[str] | None = None) -> DataFrame:
    """``row`` (the ``carry`` columns, default all), ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    A byte goes if any string of ``length`` bytes that covers it also starts
    at another place, in the same text or any other; no copy is spared.
    Strings never reach across texts.  A null text is empty.  Repeated rows
    are copies of each other and lose every string of that length.
    """
    rows = docs.select(F.struct(*(docs[c] for c in carry or docs.columns)).alias("row"), docs["text"].alias("text"),
                       F.coalesce(docs["doc_id"], F.lit((1 << 63) - 1)).alias("doc_id"),
                       F.coalesce(F.crc32(docs["text"]), F.lit(0)).alias("text_hash"))
    long = rows.where(F.octet_length("text") >= length).select("doc_id", "text_hash", "text")
    dealing = Dealing.of(long, part_bytes, _COLUMNS)
    found = dealing.worked_off(
        long.mapInArrow(_strings(length, dealing), "group long, size long, packet binary"),
        lambda strings, split: _repeats(strings, split, length),
        "doc_id long, text_hash long, first long, last long, window binary")
    found = stored(found, "repeated_strings")
    windows = found.where("window IS NOT NULL")
    repeated = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    columns = ["doc_id", "text_hash", "first", "last"]
    runs = (found.where("window IS NULL").select(columns).union(windows.join(repeated, "window").select(columns))
            .groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("first", "last")).alias("runs")))
    joined = rows.join(runs, ["doc_id", "text_hash"], "left").select("row", "text", "runs")
    fields = [T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")]
    return joined.mapInArrow(_cut, T.StructType([joined.schema["row"], *fields, T.StructField("kept", T.BinaryType())]))
