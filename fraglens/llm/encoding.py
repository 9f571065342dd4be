"""Byte-level BPE encoding that encodes every distinct pre-token once, and decoding by the token table.

1. Documents are cut into pre-tokens.  A block of documents becomes one row: its
   distinct pre-tokens, and for every place in its texts the number of the
   pre-token that stands there.
2. The distinct pre-tokens of all blocks are dealt out by a hash of their text,
   so equal ones meet in one task, which encodes them once.
3. Their ids return to the blocks, where they are laid out place by place.

Blocks are written bucketed, so only pre-tokens and their ids are shuffled, many
to a row.  A pre-token found everywhere is sent once by each block, not for each
place.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraglens.llm.words import slices, text_bytes
from fraglens.operators.iterative import bucketed

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 8_000_000  # text of one block; a longer text is a block of its own


class PreTokens(dict):
    """Packed numbers of the pre-tokens in `` chunk``, where ``chunk`` is text between two spaces.

    The split pattern always cuts before a single space between two words, so
    the pre-tokens of a text are those of its chunks in a row.  A chunk that
    touches other white space has no numbers; texts with one are split whole.
    """

    def __init__(self, pattern: str = SPLIT):
        import regex

        self.split = regex.compile(pattern).findall
        self.numbers: dict[str, int] = {}

    def __missing__(self, chunk: str) -> bytes | None:
        inside = chunk and not chunk[0].isspace() and not chunk[-1].isspace()
        found = self[chunk] = self.packed(" " + chunk) if inside else None
        return found

    def packed(self, text: str) -> bytes:
        numbers = self.numbers
        return np.array([numbers.setdefault(x, len(numbers)) for x in self.split(text)], "<u4").tobytes()

    def of(self, text: str) -> bytes:
        first, *chunks = text.split(" ")
        found = [None] if chunks and first[-1:].isspace() else list(map(self.__getitem__, chunks))
        return self.packed(text) if None in found else b"".join([self.packed(first), *found])


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit numbers: equal bytes of neighbours stand together."""
    return pa.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, count: int) -> np.ndarray:
    planes = pa.decompress(packed, 4 * count, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4")[:, 0].astype(np.int64)


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


_PACKET = {"bucket": pa.int32(), "n": pa.int32(), "numbers": pa.binary(), "lengths": pa.binary(), "bytes": pa.int32(),
           "text": pa.binary()}


def _packets(words: list[bytes], buckets: int) -> pa.StructArray:
    """The words, one packet for each bucket of their hashes, with their numbers."""
    bucket = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % buckets
    order = np.argsort(bucket, kind="stable")
    rows = []
    for numbers in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if words else ():
        own = [words[i] for i in numbers.tolist()]
        text = b"".join(own)
        rows.append((bucket[numbers[0]], len(own), _pack(np.diff(numbers, prepend=0)), _pack(np.array(list(map(len, own)))),
                     len(text), pa.compress(text, "zstd", asbytes=True)))
    columns = zip(*rows) if rows else [[]] * len(_PACKET)
    return pa.StructArray.from_arrays([pa.array(x, kind) for x, kind in zip(columns, _PACKET.values())], list(_PACKET))


def _blocks(buckets: int):
    """Documents to blocks of many, each one row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for first, last in slices(text_bytes(texts)[1], BLOCK_BYTES):
                found = PreTokens()
                packed = [found.of(text or "") for text in texts[first:last].to_pylist()]
                places = np.frombuffer(b"".join(packed), "<u4")
                frequent_first = np.argsort(-np.bincount(places, minlength=len(found.numbers)), kind="stable")
                number = np.empty_like(frequent_first)
                number[frequent_first] = np.arange(len(number))
                words = list(found.numbers)
                packets = _packets([words[i].encode() for i in frequent_first.tolist()], buckets)
                sizes = pa.array([len(x) // 4 for x in packed], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [_one_list(batch.column("row")[first:last]), _one_list(sizes), pa.array([_pack(number[places])], pa.binary()),
                     _one_list(packets)], ["rows", "sizes", "places", "packets"])
    return run


def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class WordIds(dict):
    """The ids of every word met so far."""

    def __init__(self, path: str):
        import tiktoken

        self.encode = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=_ranks(path), special_tokens={}).encode_ordinary

    def __missing__(self, word: bytes) -> list[int]:
        ids = self[word] = self.encode(word.decode())
        return ids


@cache
def _encoder(path: str) -> WordIds:
    return WordIds(path)


def _encoded_words(path: str):
    """Packets of words, bucket by bucket, to packets of ids; a word of a bucket is encoded when it first comes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, now = _encoder(path), None
        for batch in batches:
            counts, all_ids, totals = [], [], []
            for bucket, n, lengths, size, text in zip(*(batch.column(c).to_pylist() for c in ("bucket", "n", "lengths", "bytes", "text"))):
                if bucket != now:
                    known.clear()
                    now = bucket
                text = pa.decompress(text, size, "zstd", asbytes=True)
                ends = np.cumsum(_unpack(lengths, n)).tolist()
                ids = [known[text[a:b]] for a, b in zip([0, *ends], ends)]
                counts.append(_pack(np.array(list(map(len, ids)))))
                flat = np.array(list(chain.from_iterable(ids)))
                all_ids.append(_pack(flat))
                totals.append(len(flat))
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("n"), batch.column("numbers"), pa.array(counts, pa.binary()),
                 pa.array(totals, pa.int32()), pa.array(all_ids, pa.binary())], ["block", "n", "numbers", "counts", "total", "ids"])
        known.clear()
    return run


def _laid_out(blocks: pa.Table, packets: pa.Table) -> pa.Table:
    """The documents of one block with their ids."""
    numbers, counts, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for p in packets.to_pylist():
        numbers.append(np.cumsum(_unpack(p["numbers"], p["n"])))
        counts.append(_unpack(p["counts"], p["n"]))
        ids.append(_unpack(p["ids"], p["total"]))
    numbers, counts, ids = (np.concatenate(x) for x in (numbers, counts, ids))
    begin, length = np.zeros_like(numbers), np.zeros_like(numbers)  # of each word's ids, by its number
    begin[numbers], length[numbers] = np.cumsum(counts) - counts, counts
    rows, sizes = (blocks[c].combine_chunks().flatten() for c in ("rows", "sizes"))
    places = _unpack(blocks["places"][0].as_py(), int(np.sum(sizes.to_numpy())))
    ends = np.r_[0, np.cumsum(length[places])]
    source = np.repeat(begin[places] - ends[:-1], length[places]) + np.arange(ends[-1])
    offsets = ends[np.r_[0, np.cumsum(sizes.to_numpy())]]
    return pa.table({"row": rows, "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids[source], pa.int32()))})


def encoded(docs: DataFrame, vocabulary: str, carry: list[str] | None = None) -> DataFrame:
    """``row`` (the ``carry`` columns, default all but ``text``) and the token ``ids`` of every whole text.

    ``vocabulary`` is the path of a rank file that every machine can open.
    Special tokens in a text are ordinary text.  Null and empty texts have no
    ids; repeated rows are encoded as often as they occur; an empty table
    gives an empty result.  A text of any length stays whole, in one row.
    """
    columns = [c for c in docs.columns if c != "text"] if carry is None else carry
    rows = docs.select(F.struct(*(docs[c] for c in columns)).alias("row"), docs["text"].alias("text"))
    row, binary, number = rows.schema["row"].dataType, T.BinaryType(), T.IntegerType()
    kinds = {pa.int32(): number, pa.binary(): binary}
    packet = T.StructType([T.StructField(name, kinds[kind]) for name, kind in _PACKET.items()])
    # One packet for each shuffle partition: however large the corpus, a block sends no more rows than it has readers.
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = rows.mapInArrow(_blocks(buckets), T.StructType([
        T.StructField("rows", T.ArrayType(row)), T.StructField("sizes", T.ArrayType(T.LongType())),
        T.StructField("places", binary), T.StructField("packets", T.ArrayType(packet))]))
    with bucketed(blocks.withColumn("block", F.monotonically_increasing_id()), "block", "token_blocks") as table:
        words = (table.select("block", F.inline("packets")).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
            _encoded_words(vocabulary), "block long, n int, numbers binary, counts binary, total int, ids binary"))
        return table.select("block", "rows", "sizes", "places").groupBy("block").cogroup(words.groupBy("block")).applyInArrow(
            _laid_out, T.StructType([T.StructField("row", row), T.StructField("ids", T.ArrayType(number))]))


@cache
def _token_bytes(path: str) -> pa.Array:
    """The token table: the bytes of every id, null where an id is not in use."""
    ranks = _ranks(path)
    table = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return pa.array(table, pa.large_binary())


def _decoded(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_bytes(path)
        for batch in batches:
            ids = batch.column("ids")
            found = table.take(ids.flatten())
            if found.null_count:
                raise ValueError("a token id is missing from the vocabulary")
            ends = np.frombuffer(found.buffers()[1], np.int64)[found.offset:found.offset + len(found) + 1]
            at = ids.offsets.to_numpy() - ids.offsets[0].as_py()
            texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends[at].tobytes()),
                                                                                   found.buffers()[2]])
            yield pa.RecordBatch.from_arrays([*batch.columns, texts.cast(pa.binary())], [*batch.schema.names, "decoded"])
    return run


def decoded(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """``tokens`` with the bytes that its ``ids`` stand for as ``decoded``.

    Ids meet the token table of the ``vocabulary`` where they are: it holds one
    row per token, whatever the corpus, so every task joins with its own copy.
    Null ``ids`` decode to no bytes; an id outside the table is an error.
    """
    rows = tokens.withColumn("ids", F.coalesce("ids", F.array().cast("array<int>")))
    return rows.mapInArrow(_decoded(vocabulary), T.StructType([*rows.schema.fields, T.StructField("decoded", T.BinaryType())]))
