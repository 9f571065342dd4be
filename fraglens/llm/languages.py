"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed byte n-grams, weighted by how rare they are and
scaled to length 1.  The labelled texts of each language are clustered, as one
language holds several kinds of text, and a new text gets the language of the
centroid with the largest cosine.  A text farther from it than nearly all of
that language's own is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraglens.llm.storage import stored
from fraglens.llm.words import slices, text_bytes

UNKNOWN = "und"
DIMENSIONS = 1 << 12
_LETTERS = r"\p{L}"
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[*range(0, 65), *range(91, 97), *range(123, 128)]] = 32  # digits, marks and spaces part words alike


def ngram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed 2- and 3-byte groups, one row per text, in slices of texts."""
    data, offsets = text_bytes(texts)
    for first, last in slices(offsets):
        part, bounds = _FOLD[data[offsets[first]:offsets[last]]], offsets[first:last + 1] - offsets[first]
        out = np.zeros((last - first, DIMENSIONS), np.float32)
        pairs = part[:-1] << 8 | part[1:]
        triples = part[:-2] << 16 | pairs[1:]
        for size, groups in ((2, pairs), (3, triples)):
            dims = (groups * np.uint32(0x9E3779B1) + np.uint32(size * 0x05EBCA6B)) >> np.uint32(20)
            for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                if b - a >= size:
                    out[i] += np.bincount(dims[a:b - size + 1], minlength=DIMENSIONS)
        yield out


@dataclass(frozen=True)
class LanguageModel:
    """Unit ``centroids`` with their ``languages``, the weight of every dimension and each centroid's ``reach``."""

    languages: np.ndarray
    centroids: np.ndarray
    weights: np.ndarray
    reach: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.weights)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


def _clusters(x: np.ndarray, n: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means, started from texts far from each other."""
    centres = _unit(x.mean(axis=0, keepdims=True))
    while len(centres) < min(n, len(x)):
        centres = np.vstack([centres, x[np.argmin((x @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = np.argmax(x @ centres.T, axis=1)
        centres = np.stack([_unit(x[nearest == i].mean(axis=0)) if (nearest == i).any() else centres[i]
                            for i in range(len(centres))])
    return centres


def _sample(texts: DataFrame, per_language: int) -> DataFrame:
    """``lang``, ``hash`` and ``text`` of the ``per_language`` texts of each language with the smallest hashes.

    A bound on the hash, twice as wide as the number of different texts asks
    for, leaves few rows to rank, however many there are.  The bounds are one
    row per language, as few as the model holds, so they are broadcast.
    """
    hashed = texts.select("lang", "text", F.xxhash64("text").alias("hash"))
    share = F.least(F.lit(1.0), F.lit(2.0 * per_language) / F.approx_count_distinct("hash"))
    bounds = hashed.groupBy(F.col("lang").alias("of")).agg((share * 2.0 ** 64 - 2.0 ** 63).alias("bound"))
    few = hashed.join(F.broadcast(bounds), (F.col("lang") == F.col("of")) & (F.col("hash") <= F.col("bound")))
    ranked = few.groupBy("lang", "hash").agg(F.min("text").alias("text")).withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy("hash")))
    return ranked.where(F.col("place") <= per_language).drop("place")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = 0
        for counts in ngram_counts(batch.column("text")):
            own = batch.slice(first, len(counts))
            first += len(counts)
            yield pa.RecordBatch.from_arrays([own.column("lang"), own.column("hash"), pa.array(
                [row.tobytes() for row in counts], pa.binary())], ["lang", "hash", "counts"])


def _matrix(rows: pa.Table) -> np.ndarray:
    """The counts of one language's texts in order of their hashes, so that a repeated run learns the same."""
    return np.frombuffer(b"".join(rows.sort_by("hash")["counts"].to_pylist()), np.float32).reshape(-1, DIMENSIONS)


def _frequencies(rows: pa.Table) -> pa.Table:
    seen = (_matrix(rows) > 0).sum(axis=0)
    return pa.table({"texts": [len(rows)], "seen": [seen.tolist()]})


def _centroids(weights: np.ndarray, clusters: int, reach: float):
    def run(rows: pa.Table) -> pa.Table:
        x = _unit(np.log1p(_matrix(rows)) * weights)
        centres = _clusters(x, clusters)
        cosines = x @ centres.T
        nearest = cosines.argmax(axis=1)
        limits = [float(np.quantile(cosines[nearest == i, i], reach)) if (nearest == i).any() else 0.0
                  for i in range(len(centres))]
        return pa.table({"lang": [rows["lang"][0].as_py()] * len(centres), "place": list(range(len(centres))),
                         "centroid": pa.array(centres.tolist(), pa.list_(pa.float32())), "reach": limits})
    return run


def fit(labelled: DataFrame, per_language: int = 1000, clusters: int = 4, reach: float = 0.01) -> LanguageModel:
    """Learn from up to ``per_language`` different texts of every non-null ``lang``, those with the smallest hashes.

    Texts without letters teach nothing.  The sample is counted and clustered
    on the executors, one language a task, which holds ``per_language`` vectors
    at most; the driver receives the centroids.  ``reach`` is the share of a
    centroid's own texts that count as too far from it.
    """
    chosen = _sample(labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTERS)), per_language)
    counted = stored(chosen.select("lang", "hash", "text").mapInArrow(_counted, "lang string, hash long, counts binary"),
                     "ngram_counts").groupBy("lang")
    total = counted.applyInArrow(_frequencies, "texts long, seen array<long>").select("texts", F.posexplode("seen")).groupBy(
        "pos").agg(F.sum("texts").alias("texts"), F.sum("col").alias("seen")).orderBy("pos").collect()
    if not total:
        empty = np.zeros(0)
        return LanguageModel(empty.astype(str), np.zeros((0, DIMENSIONS)), np.ones(DIMENSIONS), empty)
    weights = np.array([np.log((1 + r["texts"]) / (1 + r["seen"])) + 1 for r in total], np.float32)
    found = counted.applyInArrow(_centroids(weights, clusters, reach),
                                 "lang string, place long, centroid array<float>, reach double").collect()
    found.sort(key=lambda r: (r["lang"], r["place"]))
    return LanguageModel(np.array([r["lang"] for r in found]), np.array([r["centroid"] for r in found], np.float32), weights,
                         np.array([r["reach"] for r in found]))


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, found = batch.column("text"), []
            for counts in ngram_counts(text):
                cosines = model.vectors(counts) @ model.centroids.T
                nearest = cosines.argmax(axis=1)
                found.append((nearest, cosines[np.arange(len(nearest)), nearest]))
            nearest, score = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0))
            known = pc.fill_null(pc.match_substring_regex(text, _LETTERS), False)
            names = pa.array(model.languages[nearest].tolist(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pc.if_else(known, names, UNKNOWN),
                 pc.if_else(known, pa.array(np.clip(score, 0, 1).astype(float)), 0.0),
                 pc.or_(pc.invert(known), pa.array(score < model.reach[nearest]))],
                ["row", "lang_pred", "score", "rejected"])
    return run


def with_language(docs: DataFrame, model: LanguageModel, carry: list[str] | None = None) -> DataFrame:
    """``row`` (the ``carry`` columns, default all), ``lang_pred``, ``score`` (the cosine) and ``rejected``.

    Only the text decides.  A null text or one without letters is ``und`` with
    score 0.  A rejected text still names its nearest language.
    """
    rows = docs.select(F.struct(*(docs[c] for c in carry or docs.columns)).alias("row"), docs["text"].alias("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())])
    if not len(model.languages):
        return rows.select("row", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    return rows.mapInArrow(_predict(model), schema)


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id as text falls in ``fold``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))
