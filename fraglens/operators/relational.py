"""Table operators shared by the analyses.

Design rules:

* Joins compare keys with ``<=>`` when missing keys must match each other; Spark
  still plans them as hash or sort-merge equi-joins.
* "First" and "latest" per key are aggregations of a struct, not windows, so
  they aggregate partially before the shuffle and a hot key (one team in 40% of
  the series) never lands whole in one task.
* Spark chooses between broadcast and shuffle by its size estimates, and
  adaptive execution splits skewed partitions.  Only joins of two feeds are
  told to shuffle: a feed's files are packed so tightly that millions of rows
  look small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KeySpec = Sequence[str | tuple[str, str]]


def _pairs(keys: KeySpec) -> list[tuple[str, str]]:
    return [(k, k) if isinstance(k, str) else (k[0], k[1]) for k in keys]


def join_on(left: DataFrame, right: DataFrame, keys: KeySpec, how: str = "inner",
            null_safe: bool = True, both_grow: bool = False) -> DataFrame:
    """Equi-join on named keys, keeping the left key columns only.

    ``keys`` holds names common to both sides or ``(left, right)`` pairs.  With
    ``null_safe`` a missing key matches a missing key.  Duplicate right keys
    multiply rows, as in any relational join.  With ``both_grow`` both sides are
    shuffled and sorted by the keys, so no task holds a whole side.
    """
    pairs = _pairs(keys)
    tag = "__rk_"
    renamed = right
    for i, (_, rk) in enumerate(pairs):
        renamed = renamed.withColumnRenamed(rk, f"{tag}{i}")
    if both_grow:
        renamed = renamed.hint("merge")
    conds = []
    for i, (lk, _) in enumerate(pairs):
        lc, rc = left[lk], renamed[f"{tag}{i}"]
        conds.append(lc.eqNullSafe(rc) if null_safe else lc == rc)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"{tag}{i}" for i in range(len(pairs))])


def lookup(df: DataFrame, dim: DataFrame, keys: KeySpec, columns: dict[str, str],
           null_safe: bool = True, both_grow: bool = False) -> DataFrame:
    """Left-join columns of a dimension, renamed as ``{new: dim_column}``."""
    pairs = _pairs(keys)
    right = dim.select(*[F.col(rk) for _, rk in pairs],
                       *[F.col(src).alias(new) for new, src in columns.items()])
    return join_on(df, right, pairs, "left", null_safe, both_grow)


def semi_join(df: DataFrame, keys_df: DataFrame, keys: KeySpec, null_safe: bool = True) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys_df``; never multiplies rows."""
    return join_on(df, keys_df, keys, "left_semi", null_safe)


def anti_join(df: DataFrame, keys_df: DataFrame, keys: KeySpec, null_safe: bool = True) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``keys_df``."""
    return join_on(df, keys_df, keys, "left_anti", null_safe)


def _extreme_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], pick) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.lit(True)
    agg = df.groupBy(*keys).agg(pick(row, F.struct(*order)).alias("__row"))
    return agg.select(*keys, *[F.col("__row").getField(c).alias(c) for c in others])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The whole row with the smallest ``order`` per key (NULL keys form a group).

    Aggregates partially before the shuffle, so a key that holds a third of all
    rows is reduced in every task first.
    """
    return _extreme_per_key(df, keys, order, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The whole row with the largest ``order`` per key."""
    return _extreme_per_key(df, keys, order, F.max_by)


def descending(col: Column | str) -> Column:
    """An order key that sorts an integer column descending under ``min``.

    ``~x`` reverses the order of 64-bit integers without overflow.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.bitwise_not(c)


def nulls_last(col: Column | str) -> list[Column]:
    """Order keys placing NULL after every value under ``min``."""
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNull(), c]


def win_shares(facts: DataFrame, winner: dict[str, Column], loser: dict[str, Column]) -> DataFrame:
    """Wins, appearances and win share per party of two-party outcomes.

    Each fact row credits a win to the ``winner`` party and a loss to the
    ``loser`` party (both maps name the same grouping columns).  A party that is
    both winner and loser of one row gets both.  Parties with no win are left
    out.  Result: the grouping columns, ``n``, ``total``, ``prop``.
    """
    names = list(winner)
    sides = F.array(
        F.struct(*[winner[k].alias(k) for k in names], F.lit(True).alias("won")),
        F.struct(*[loser[k].alias(k) for k in names], F.lit(False).alias("won")),
    )
    parties = facts.select(F.inline(sides))
    counted = parties.groupBy(*names).agg(
        F.count_if(F.col("won")).alias("n"),
        F.count(F.lit(1)).alias("total"),
    )
    return (counted.where(F.col("n") > 0)
            .withColumn("prop", F.col("n") / F.col("total")))


def share_of_group(df: DataFrame, count_col: str, group: Sequence[str], total_name: str = "total",
                   share_name: str = "prop") -> DataFrame:
    """Add the group total of ``count_col`` and each row's share of it.

    The totals are aggregated separately and joined back on the group keys (NULL
    matching NULL), which aggregates partially instead of sorting a hot group.
    With no group keys the grand total is a scalar subquery.
    """
    if not group:
        grand = df.agg(F.sum(count_col)).scalar()
        return (df.withColumn(total_name, grand)
                .withColumn(share_name, F.col(count_col) / F.col(total_name)))
    totals = df.groupBy(*group).agg(F.sum(count_col).alias(total_name))
    out = join_on(df, totals, list(group), "inner")
    return out.withColumn(share_name, F.col(count_col) / F.col(total_name))


def top_ranked(df: DataFrame, order: Sequence[Column], limit: int, rank_name: str = "rank") -> DataFrame:
    """The first ``limit`` rows in ``order``, numbered 1..n without gaps.

    The limit runs first as a distributed top-k, so only ``limit`` rows reach
    the single task that numbers them.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def dense_index(df: DataFrame, key: str, index_name: str = "idx") -> DataFrame:
    """``key`` with a number 0..n-1 per row, numbered on the executors.

    ``df`` must be materialised (checkpointed) so its partitions are stable.
    Rows are numbered within their partition, and each partition's offset is
    the running total of the partition sizes: one row per partition, so that
    small table is the only one ordered in a single task and broadcast.
    """
    staged = df.select(key, F.spark_partition_id().alias("__part"))
    sizes = staged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select("__part", (F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")).alias("__offset"))
    within = F.row_number().over(Window.partitionBy("__part").orderBy(key)) - 1
    return (staged.join(F.broadcast(offsets), "__part")
            .select(key, (F.col("__offset") + within).alias(index_name)))


def key_set_difference(a: DataFrame, b: DataFrame, keys: Sequence[str], a_label: str, b_label: str,
                       label_name: str = "only_in") -> DataFrame:
    """Distinct keys present in exactly one of two tables, labelled by side.

    Each side is reduced to its distinct keys first, which lets Spark drop the
    joins and columns that only its other columns need.  NULL keys group
    together, so missing values compare equal.
    """
    tagged = (a.select(*keys).distinct().withColumn("__side", F.lit(a_label))
              .unionByName(b.select(*keys).distinct().withColumn("__side", F.lit(b_label))))
    per_key = tagged.groupBy(*keys).agg(F.min("__side").alias("__lo"), F.max("__side").alias("__hi"))
    return (per_key.where(F.col("__lo") == F.col("__hi"))
            .select(*keys, F.col("__lo").alias(label_name)))
