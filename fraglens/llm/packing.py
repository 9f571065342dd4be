"""Packing documents into full training sequences whose sources keep target token proportions.

Deficit round-robin: every source is a queue of documents, cut into pieces.
One round fills one sequence.  In each round a source earns credit, its share
of the sequence; its next piece is sent once its credit covers it, and credit
that is left over is carried on.  The round of a piece follows from the
tokens queued before it, so no task has to play the rounds through: running
totals give every piece its round, and then its place in the stream that is
cut into sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraglens.llm.order import with_total_before
from fraglens.llm.storage import stored
from fraglens.llm.tokens import word_ids

END = b"\0\0"  # id 0 ends a document
BUCKET_TOKENS = 20_000_000  # tokens whose pieces one task puts in order
_PART = "array<struct<start:long,length:long,sequence_id:long,offset:long>>"


def _tokenized(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(path)
        for batch in batches:
            ids = [words.of(text or "") + END for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([len(x) // 2 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["row", "doc_tokens", "packed"])
    return run


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = batch.column("parts")
        owner = np.repeat(np.arange(batch.num_rows), np.diff(parts.offsets.to_numpy()))
        starts, lengths, *places = (parts.flatten().field(i) for i in range(4))
        packed = batch.column("packed").to_pylist()
        ids = [np.frombuffer(packed[i], "<u2", n, 2 * at).astype("<u4").tobytes()
               for i, at, n in zip(owner.tolist(), starts.to_pylist(), lengths.to_pylist())]
        own = batch.select(["row", "doc_tokens"]).take(pa.array(owner))
        yield pa.RecordBatch.from_arrays([*own.columns, starts, lengths, *places, pa.array(ids, pa.binary())],
                                         ["row", "doc_tokens", "start", "length", "sequence_id", "offset", "ids"])


def packed_pieces(docs: DataFrame, vocabulary: str, sequence: int = 1024, piece: int = 256,
                  weights: dict[str, float] | None = None, carry: list[str] | None = None) -> DataFrame:
    """Every document's tokens, piece by piece, each with its place in a sequence.

    Returns ``row`` (the ``carry`` columns, default all), ``doc_tokens``,
    ``start`` in the document, ``length``, ``sequence_id``, ``offset`` in the
    sequence and ``ids`` (little-endian 32-bit).  All sequences but the last
    are full.  ``weights`` are relative target shares of the sources; without
    them a source's share is that of its tokens, so that all queues end
    together.  Null texts are empty documents, null sources form one queue,
    and repeated rows are packed as often as they occur.
    """
    rows = docs.select(F.struct(*(docs[c] for c in carry or docs.columns)).alias("row"), docs["text"].alias("text"),
                       docs["source"].alias("source"), docs["doc_id"].alias("id"))
    schema = T.StructType([T.StructField("row", T.StructType([rows.schema["row"], *rows.schema.fields[2:]])),
                           T.StructField("doc_tokens", T.LongType()), T.StructField("packed", T.BinaryType())])
    tokens = stored(rows.select(F.struct("row", "source", "id").alias("row"), "text").mapInArrow(
        _tokenized(vocabulary), schema).withColumn("key", F.monotonically_increasing_id()), "tokens")

    queue = tokens.select("key", "doc_tokens", "row.source", F.xxhash64("row.id").alias("turn"))
    totals = queue.groupBy("source").agg(F.sum("doc_tokens").alias("queued"))
    share = F.col("queued").cast("double")
    if weights is not None:
        named = F.create_map(*(F.lit(x) for kv in weights.items() for x in kv)) if weights else None
        share = F.coalesce(named[F.col("source")] if weights else F.lit(None), F.lit(0.0)).cast("double")
    # A source without weight still has to be packed: it trickles in at a thousandth of an even share.
    totals = totals.withColumn("share", share)
    whole = totals.agg(F.sum("queued"), F.sum("share"), F.count(F.lit(1))).first()
    all_tokens, all_shares, sources = whole[0] or 0, whole[1] or 1.0, whole[2] or 1
    earned = F.greatest(F.col("share") / all_shares, F.lit(1e-3 / sources)) * sequence
    credit = stored(totals.select(F.col("source").alias("of"), earned.alias("credit")), "source_credit")
    buckets = all_tokens // BUCKET_TOKENS + 16

    queue = queue.withColumn("bucket", F.pmod("turn", F.lit(buckets)))
    queue = with_total_before(queue, "before", F.col("doc_tokens"), ["source"], "bucket", ["turn", "key"])
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(piece).cast("long")))
    pieces = (queue.select("key", "source", "before", "doc_tokens", start.alias("start"))
              .withColumn("length", F.least(F.lit(piece).cast("long"), F.col("doc_tokens") - F.col("start")))
              .join(credit, F.col("source").eqNullSafe(F.col("of")))
              .withColumn("round", F.ceil((F.col("before") + F.col("start") + F.col("length")) / F.col("credit")))
              .select("key", "start", "length", "round", F.xxhash64("source", "round").alias("order")))
    if weights is None:  # all queues end together, so every round holds equally many tokens
        pieces = pieces.withColumn("bucket", F.floor(F.col("round") * buckets / (all_tokens / sequence + 2)))
    else:  # ranges of equally many pieces: rounds are nearly empty once only a source of little weight is left
        pieces = stored(pieces.repartitionByRange(buckets, "round", "order").withColumn("bucket", F.spark_partition_id()), "piece_order")
    pieces = with_total_before(pieces, "at", F.col("length"), [], "bucket", ["round", "order", "key", "start"])

    first, last = F.col("at"), F.col("at") + F.col("length")
    cut = pieces.select("key", "start", first.alias("at"), last.alias("end"), F.explode(F.sequence(
        F.floor(first / sequence), F.floor((last - 1) / sequence))).alias("sequence_id"))
    begin = F.greatest(F.col("at"), F.col("sequence_id") * sequence)
    end = F.least(F.col("end"), (F.col("sequence_id") + 1) * sequence)
    parts = cut.groupBy("key").agg(F.collect_list(F.struct(
        (F.col("start") + begin - F.col("at")).alias("start"), (end - begin).alias("length"), "sequence_id",
        (begin - F.col("sequence_id") * sequence).alias("offset"))).cast(_PART).alias("parts"))
    placed = tokens.select("key", "row.row", "doc_tokens", "packed").join(parts, "key").drop("key")
    fields = [*(T.StructField(c, T.LongType()) for c in ("doc_tokens", "start", "length", "sequence_id", "offset")),
              T.StructField("ids", T.BinaryType())]
    return placed.mapInArrow(_pieces, T.StructType([placed.schema["row"], *fields]))
