"""Near-duplicate documents: a Hamming join over short MinHash signatures, confirmed on full shingle sets.

1. Every document becomes a set of word shingles and a signature of 64
   16-bit MinHash symbols.  Two sets of Jaccard similarity s differ in about
   ``64 * (1 - s)`` symbols.
2. Signatures are split into chunks.  If two of them differ in fewer than
   ``chunks * (errors + 1)`` symbols, then by the pigeonhole principle some
   chunk differs in at most ``errors`` symbols, so the two agree on one of the
   chunk's subsets with that many symbols left out.  Each such subset is an
   index key, hence no pair within the distance is missed.
3. Equal sets travel as one.  Within a key, every set is compared with one
   member only: the one that meets the most sets over all its keys, which is
   mostly the text that others were copied from.
4. Sets of one key that still lie in different components might have a link
   that no such member showed.  They meet on their rarest shingles: two
   similar sets must share one near the front of that order, while edited
   copies of one text begin with what is theirs alone.  So a group of
   thousands of copies costs thousands of comparisons, not millions, and no
   link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraglens.llm.storage import stored
from fraglens.llm.words import WordTable, mix, window_hashes, word_tables
from fraglens.operators.iterative import connected_components

SYMBOLS = 64
PART_PAIRS = 256  # pairs that share one copy of a text
_FACTORS = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)


@dataclass(frozen=True)
class Index:
    """How signatures are split: ``chunks`` parts, each with up to ``errors`` differing symbols."""

    chunks: int = 15
    errors: int = 1

    @property
    def distance(self) -> int:
        """The largest number of differing symbols at which every pair is found."""
        return self.chunks * (self.errors + 1) - 1

    def subsets(self) -> list[tuple[int, ...]]:
        """The symbol positions of every index key."""
        return [kept for chunk in np.array_split(range(SYMBOLS), self.chunks)
                for kept in combinations(chunk.tolist(), len(chunk) - self.errors)]


def shingle_sets(table: WordTable, size: int) -> list[np.ndarray]:
    """Per text, the sorted hashes of its distinct runs of ``size`` words; a shorter text is one run."""
    windows, out = window_hashes(table.hashes, size), []
    for a, b in zip(table.offsets[:-1].tolist(), table.offsets[1:].tolist()):
        if b - a >= size:
            own = np.sort(windows[a:b - size + 1])
            out.append(own[np.r_[True, own[1:] != own[:-1]]])
        else:
            out.append(window_hashes(table.hashes[a:b], b - a) if b > a else table.hashes[:0])
    return out


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit symbols per non-empty set."""
    values, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    lows = np.stack([np.minimum.reduceat(values * factor, starts) for factor in _FACTORS], axis=1)
    return (mix(lows) >> np.uint64(48)).astype("<u2")


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, prints, signatures = [], [], []
            for table in word_tables(batch.column("text"), lower=True):
                sets = shingle_sets(table, size)
                filled = [x for x in sets if len(x)]
                rows = iter(_signatures(filled)) if filled else iter(())
                for x in sets:
                    counts.append(len(x))
                    prints.append(np.array([mix(x).sum(), mix(x ^ _FACTORS[0]).sum()], "<u8").tobytes())
                    signatures.append(next(rows).tobytes() if len(x) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "set_print", "signature"])
    return run


def _keys(index: Index):
    subsets = index.subsets()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                symbols = np.frombuffer(b"".join(batch.column("signature").to_pylist()), "<u2").astype(np.uint64)
                symbols = symbols.reshape(-1, SYMBOLS)
                for i, kept in enumerate(subsets):
                    key = np.full(len(symbols), i, np.uint64)
                    for k in kept:
                        key = mix(key ^ symbols[:, k]) + np.uint64(k)
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column("doc_id")],
                                                     ["key", "doc_id"])
    return run


def _similar(size: int, percent: int):
    """Compare each row's text with those of its hub, which stand first in every part; only these are held."""
    def alike(x: np.ndarray, y: np.ndarray) -> bool:
        common = len(np.intersect1d(x, y, assume_unique=True))
        return common > 0 and 100 * common >= percent * (len(x) + len(y) - common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, hub_sets = None, []
        for batch in batches:
            parts = zip(batch.column("a").to_pylist(), batch.column("part").to_pylist())
            sets = (x for table in word_tables(batch.column("text"), lower=True) for x in shingle_sets(table, size))
            found = []
            for now, other, own in zip(parts, batch.column("b").to_pylist(), sets):
                if now != part:
                    part, hub_sets = now, []
                if other is None:
                    hub_sets.append(own)
                found.append(other is not None and any(alike(own, x) for x in hub_sets))
            yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))
    return run


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar.

    The document of a pair that stands in more pairs is its hub.  The pairs of
    a hub are dealt to parts of about ``PART_PAIRS``; its text travels once to
    each part, so thousands of near copies do not copy it thousands of times.
    """
    pairs = stored(pairs, "near_pairs")
    degrees = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(F.count(F.lit(1)).alias("pairs"))
    side = lambda name: degrees.select(F.col("doc_id").alias(name), F.struct("pairs", "doc_id").alias(f"{name}_rank"))
    ranked = pairs.join(side("a"), "a").join(side("b"), "b")
    hub, other = F.greatest("a_rank", "b_rank"), F.least("a_rank", "b_rank")
    part = F.pmod(F.xxhash64(other["doc_id"]), F.ceil(hub["pairs"] / PART_PAIRS))
    dealt = stored(ranked.select(hub["doc_id"].alias("a"), part.alias("part"), other["doc_id"].alias("b")), "dealt_pairs")
    hubs = dealt.select("a", "part", F.lit(None).cast("long").alias("b"), F.col("a").alias("doc_id")).distinct()
    texts = hubs.union(dealt.select("a", "part", "b", F.col("b").alias("doc_id"))).join(docs.select("doc_id", "text"), "doc_id")
    ordered = texts.select("a", "part", "b", "text").repartition("a", "part").sortWithinPartitions("a", "part", "b")
    return ordered.mapInArrow(_similar(size, percent), "a long, b long").distinct()


def _within_distance(pairs: DataFrame, sets: DataFrame, distance: int) -> DataFrame:
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("signature").alias(f"{name}_signature"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_within(distance), "a long, b long").distinct()


def _within(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(f"{x}_signature").to_pylist()), "<u2").reshape(-1, SYMBOLS)
                    for x in "ab")
            yield batch.select(["a", "b"]).filter(pa.array((a != b).sum(axis=1) <= distance))
    return run


def _shingles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for table in word_tables(batch.column("text"), lower=True):
                sets = shingle_sets(table, size)
                counts = np.array([len(x) for x in sets])
                ids = batch.column("doc_id").slice(first, len(sets)).take(pa.array(np.repeat(np.arange(len(sets)), counts)))
                first += len(sets)
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.concatenate(sets).view(np.int64))], ["doc_id", "shingle"])
    return run


def _rare_shingle_pairs(docs: DataFrame, labels: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that can be similar, by their rarest shingles.

    Order every set from its rarest to its most frequent shingle.  If two sets
    are similar, their first common shingle stands so early in both that the
    rest of either set still has room for the overlap they need.
    """
    shingles = docs.join(labels, "doc_id", "left_semi").mapInArrow(_shingles(size), "doc_id long, shingle long")
    shingles = stored(shingles, "open_shingles")
    shared = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("documents")).where("documents > 1")
    # Shingles of one document come first in its order and match nothing: places are counted from the end.
    from_end = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("documents"), F.desc("shingle")))
    placed = shingles.join(shared, "shingle").select("doc_id", "shingle", from_end.alias("rest"))
    front = stored(placed.join(labels, "doc_id").where(100 * F.col("rest") >= percent * F.col("n")), "rare_shingles")
    x, y = front.alias("x"), front.alias("y")
    room = (100 + percent) * F.least("x.rest", "y.rest") >= percent * (F.col("x.n") + F.col("y.n"))
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.doc_id") < F.col("y.doc_id"))
                   & (F.col("x.component") != F.col("y.component")) & room)
    return pairs.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, index: Index = Index()) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked where their sets of ``size``-word shingles (A-Z in
    lower case) have a Jaccard similarity of at least ``percent`` / 100;
    ``component_id`` is the smallest id reachable over links, and the document
    of that id is the one to keep.  A document without words is linked with
    nothing.  Rows of one ``doc_id`` are one document, linked by any of its
    texts.  Rows without an id are kept, outside every component.
    """
    described = docs.select("doc_id", "text").mapInArrow(
        _describe(size), "doc_id long, n_shingles long, set_print binary, signature binary")
    described = stored(described, "shingle_signatures")
    linkable = described.where("doc_id IS NOT NULL AND n_shingles > 0")
    # Equal sets are one node, named by their smallest id.
    sets = linkable.groupBy("set_print").agg(F.min("doc_id").alias("doc_id"), F.min("signature").alias("signature"))
    sets = stored(sets, "shingle_sets")
    texts = linkable.join(sets.select("set_print", F.col("doc_id").alias("text_node")), "set_print")
    texts = stored(texts.select("doc_id", "text_node").distinct(), "shingle_nodes")
    nodes = texts.groupBy("doc_id").agg(F.min("text_node").alias("node"))

    keys = sets.mapInArrow(_keys(index), "key long, doc_id long")
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    keys = stored(keys.join(shared, "key"), "shared_keys")
    company = keys.groupBy("doc_id").agg(F.sum("n").alias("company"))
    centres = keys.join(company, "doc_id").groupBy("key").agg(
        F.max_by("doc_id", F.struct("company", -F.col("doc_id"))).alias("a"))
    # Only sets that share a key are ever compared, so later joins read this smaller table of texts.
    docs = stored(docs.select("doc_id", "text").join(keys.select("doc_id").distinct(), "doc_id", "left_semi"),
                  "compared_texts")
    first = keys.join(centres, "key").where("a <> doc_id").select(F.least("a", "doc_id").alias("a"), F.greatest("a", "doc_id").alias("b"))
    same_id = texts.join(nodes, "doc_id").where("node < text_node").select(
        F.col("node").alias("a"), F.col("text_node").alias("b"))
    near = _within_distance(first.distinct(), sets, index.distance)
    groups = stored(connected_components(_confirmed(near, docs, size, percent).union(same_id)), "first_components")

    larger = keys.where("n > 2").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    split = larger.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_labels = larger.join(split.where("low < high").select("key"), "key").select("doc_id", "component").distinct()
    lengths = linkable.groupBy("doc_id").agg(F.min("n_shingles").alias("n"))
    open_labels = stored(open_labels.join(lengths, "doc_id"), "open_sets")
    more = _confirmed(_rare_shingle_pairs(docs, open_labels, size, percent), docs, size, percent)
    stars = groups.where("node <> component").select(F.col("component").alias("a"), F.col("node").alias("b"))
    groups = connected_components(stars.union(more))

    labels = nodes.join(groups, "node", "left").select("doc_id", F.coalesce("component", "node").alias("component"))
    return described.join(labels, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component").isNull() | (F.col("doc_id") == F.col("component")), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one document of each group of near-duplicates, repeated rows included."""
    verdicts = near_duplicates(docs, size, percent)
    copies = stored(verdicts.where(~F.col("kept")).select("doc_id").distinct(), "near_copies")
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)
