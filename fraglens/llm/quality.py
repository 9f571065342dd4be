"""Quality rules whose limits follow each language and source.

Fixed cutoffs punish sources that are merely unusual: a source of tables is
full of bars, German words are long.  Here every measure of a document is
compared with what is usual among the documents of the same language and
source.  What is usual comes from quantile sketches, which every task builds
over its own rows and Spark merges, so no group is ever gathered.

No limit is a constant.  Bad documents lie above the usual, so only the lower
half of a group tells what is usual and how far the group spreads; and a group
shows only as much as its number of documents proves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraglens.llm.storage import stored
from fraglens.llm.words import WordTable, window_hashes, mix, word_tables

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


@dataclass(frozen=True)
class Rule:
    """Compare how much of ``measure`` a document has for each ``per``.

    Chance is left out of account: a count of n may stand for anything within
    ``3 * sqrt(n)`` of it.  So a document breaks the rule only if the least that
    its count may stand for is more than the most that is usual.
    """

    measure: str
    per: str

    def _share(self, deviations: int) -> Column:
        n = F.col(self.measure)
        return F.greatest(n + deviations * F.sqrt(n), F.lit(0.0)) / F.greatest(F.col(self.per), F.lit(1))

    @property
    def least(self) -> Column:
        return self._share(-3)

    @property
    def most(self) -> Column:
        return self._share(3)


RULES = (Rule("n_symbols", "n_words"), Rule("n_dup_lines", "n_lines"), Rule("word_chars", "n_words"))
STEPS = 40  # quantiles are sketched at every 40th up to the median
SPREADS = 8  # a limit lies so many times as far above the usual as the half of it lies below


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CHAR_IN_WORD = np.array([b > 0x20 and b & 0xC0 != 0x80 or b < 9 or 13 < b < 0x20 for b in range(256)])


def _repeat_words(t: WordTable) -> np.ndarray:
    """Per text, its words inside a 3-word window that occurs at least twice in the text."""
    text_of = np.repeat(np.arange(len(t)), np.diff(t.offsets))
    covered = np.zeros(len(text_of), bool)
    windows = window_hashes(t.hashes, 3)
    whole = np.flatnonzero(text_of[:len(windows)] == text_of[2:]) if len(windows) else np.zeros(0, int)
    keys = windows[whole] ^ mix(text_of[whole].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = whole[order[np.flatnonzero(np.r_[same, False] | np.r_[False, same])]] if len(order) else whole
    for i in range(3):
        covered[repeated + i] = True
    return _sums(covered, t.offsets)


def _lines(t: WordTable) -> tuple[list[int], list[int]]:
    """Per text, its lines that hold a word, and how many of them equal an earlier line."""
    data, lines, repeated = t.data.tobytes(), [], []
    for a, b in zip(t.bounds[:-1], t.bounds[1:]):
        own = [x for x in data[a:b].split(b"\n") if x and not x.isspace()]
        lines.append(len(own))
        repeated.append(len(own) - len(set(own)))
    return lines, repeated


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = {name: [] for name in MEASURES}
        for t in word_tables(batch.column("text")):
            lines, repeated = _lines(t)
            for name, values in (("n_words", np.diff(t.offsets)), ("word_chars", _sums(_CHAR_IN_WORD[t.data], t.bounds)),
                                 ("n_symbols", _sums(_SYMBOL[t.data], t.bounds)), ("n_dup_lines", repeated),
                                 ("n_repeat_words", _repeat_words(t)), ("n_lines", lines)):
                found[name].append(values)
        columns = [np.concatenate(found[name] or [np.zeros(0)]).astype(np.int64) for name in MEASURES]
        yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, columns)], ["row", *MEASURES])


def measured(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Each document's ``carry`` columns (default: all) as struct ``row``, beside its :data:`MEASURES`.

    Whole texts are measured; a null text has no words.
    """
    rows = docs.select(F.struct(*(docs[c] for c in carry or docs.columns)).alias("row"), docs["text"].alias("text"))
    schema = T.StructType([rows.schema["row"], *(T.StructField(name, T.LongType()) for name in MEASURES)])
    return rows.mapInArrow(_measure, schema)


def _limits(facts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The ``limits`` of every language and source, one for each rule.

    The usual share of n documents is their quantile at ``1/2 - 1/sqrt(n)``:
    all but surely, their true median is no smaller.  Up to four documents thus
    show nothing, a few little more than their smallest share, and many their
    median.  A source may be looser than its language, and a language looser
    than all documents, as far as it shows so.
    """
    steps = [i / STEPS for i in range(STEPS // 2 + 1)]
    at = F.floor((0.5 - 1 / F.sqrt("documents")) * STEPS).cast("int")

    def limit(sketch: Column) -> Column:
        usual, half = F.get(sketch, at), F.get(sketch, F.floor(at / 2).cast("int"))
        return F.when(at >= 0, usual + SPREADS * (usual - half))

    levels = facts.select("row.lang", "row.source", *MEASURES).rollup("lang", "source").agg(
        F.grouping_id().alias("level"), F.count(F.lit(1)).alias("documents"),
        *(F.percentile_approx(rule.most, steps, 1000).alias(f"sketch{i}") for i, rule in enumerate(rules)))
    levels = stored(levels.select("lang", "source", "level", F.array(*(limit(F.col(f"sketch{i}")) for i in range(len(rules))))
                                  .alias("limits")), "quality_limits")
    groups = levels.where("level = 0").select(F.col("lang").alias("group_lang"), F.col("source").alias("group_source"),
                                              F.col("limits").alias("own"))
    languages = levels.where("level = 1").select("lang", F.col("limits").alias("of_language"))
    everything = levels.where("level = 3").select(F.col("limits").alias("of_all"))
    loosest = F.array(*(F.greatest(F.col("own")[i], F.col("of_language")[i], F.col("of_all")[i]) for i in range(len(rules))))
    return (groups.join(languages, F.col("group_lang").eqNullSafe(F.col("lang"))).crossJoin(everything)
            .select("group_lang", "group_source", loosest.alias("limits")))


def quality_verdicts(docs: DataFrame, carry: list[str] | None = None, rules: tuple[Rule, ...] = RULES,
                     min_words: int = 50, max_repeat_share: float = 0.5) -> DataFrame:
    """``row`` (the ``carry`` columns, with ``lang`` and ``source``), the measures, ``base_failed`` and ``kept``.

    Too short or too repetitive documents fail whatever their source
    (``base_failed``).  The others set the limits of their language and source
    and are then held against them; a table of up to four such documents sets
    none and keeps them.  Null languages and sources are groups of their own;
    repeated rows count once each and get the same verdict; an empty table
    gives an empty result.
    """
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words"))
    facts = stored(measured(docs, carry).withColumn("base_failed", failed), "quality_measures")
    usual = _limits(facts.where(~F.col("base_failed")), rules)
    within = F.lit(True)
    for i, rule in enumerate(rules):
        within &= F.coalesce(rule.least <= F.col("limits")[i], F.lit(True))
    joined = facts.join(usual, facts["row.lang"].eqNullSafe(usual["group_lang"])
                        & facts["row.source"].eqNullSafe(usual["group_source"]), "left")
    return joined.select("row", *MEASURES, "base_failed", (~F.col("base_failed") & within).alias("kept"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their own columns."""
    return quality_verdicts(docs).where("kept").select("row.*")
