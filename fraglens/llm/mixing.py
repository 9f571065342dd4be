"""Mixing sources to target weights by repeating every document a Poisson number of times.

Each source has a mean repetition rate: its target share of the bytes over its
present share.  A document's count comes from the Poisson distribution of
that mean, inverted at a uniform number hashed from the document itself.  So
every task decides alone and a repeated run gives the same mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraglens.llm.storage import stored

MEAN_AT_ONCE = 16  # larger means are sums of several draws, as exp(-mean) would vanish


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.7) -> DataFrame:
    """``group_source``, its number of ``draws`` per document and their common ``limits``.

    ``weights`` are relative target shares by source, 0 for those not named;
    without them each share grows as the source's bytes to the power ``exponent``, which lifts small sources.
    The expected total stays that of the input.  Limit k of a draw is the
    chance of at most k repetitions.
    """
    sizes = docs.groupBy(F.col("source").alias("group_source")).agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("double").alias("bytes"))
    target = F.pow("bytes", F.lit(exponent))
    if weights is not None:
        target = F.coalesce(F.create_map(*(F.lit(x) for kv in weights.items() for x in kv))[F.col("group_source")]
                            if weights else F.lit(None), F.lit(0.0)).cast("double")
    sizes = sizes.withColumn("target", target)
    totals = sizes.agg(F.sum("bytes").alias("all_bytes"), F.sum("target").alias("all_targets"))
    rate = F.coalesce(F.try_divide(F.col("target") * F.col("all_bytes"), F.col("all_targets") * F.col("bytes")), F.lit(0.0))
    draws = F.greatest(F.ceil(F.col("rate") / MEAN_AT_ONCE), F.lit(1)).cast("int")
    mean = F.col("rate") / F.col("draws")
    first = F.exp(-mean)
    steps = F.sequence(F.lit(1), F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int"))
    start = F.struct(first.alias("chance"), first.alias("upto"), F.array(first).alias("limits"))

    def add(state: Column, k: Column) -> Column:
        chance = state["chance"] * mean / k
        upto = state["upto"] + chance
        return F.struct(chance.alias("chance"), upto.alias("upto"), F.concat(state["limits"], F.array(upto)).alias("limits"))

    return (sizes.join(F.broadcast(totals)).withColumn("rate", rate).withColumn("draws", draws)
            .select("group_source", "rate", "draws", F.aggregate(steps, start, add)["limits"].alias("limits")))


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.7, seed: int = 0) -> DataFrame:
    """``row`` (the document's columns) once per repetition, with its number ``copy`` from 0, in random order.

    Rows spread over the partitions by a random key and are sorted by it
    inside, so any run of output rows is a fair sample of the mixture.  Null
    sources mix as one source; repeated rows are repeated alike.
    """
    rates = stored(repetition_rates(docs, weights, exponent), "repetition_rates")  # its size is known when documents meet it
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"),
                       F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]).alias("key"))
    uniform = lambda i: F.shiftrightunsigned(F.xxhash64("key", i), 11) / F.lit(float(1 << 53))
    count = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda total, i: total + F.size(
        F.filter("limits", lambda limit: limit <= uniform(i))))
    copies = (rows.join(rates, F.col("row.source").eqNullSafe(rates["group_source"])).withColumn("count", count)
              .where("count > 0").select("row", "key", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("copy")))
    place = F.xxhash64("key", "copy", F.lit("place"))
    return copies.withColumn("place", place).repartition("place").sortWithinPartitions("place").select("row", "copy")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixture with the documents' own columns only."""
    return mixed(docs).select("row.*")
