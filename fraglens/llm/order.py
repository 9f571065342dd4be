"""Running totals over tables of any size, for numbering rows and laying documents end to end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_total_before(df: DataFrame, name: str, value: Column, groups: list[str], bucket: str,
                      order: list[str]) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same ``groups``.

    Rows stand in the order of ``bucket`` (an integer column that cuts a group
    into pieces a task can sort) and then of ``order``.  Sums per piece are
    added up first, so a group of any size is spread over many tasks.
    """
    df = df.withColumn("_value", value)
    upto = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*groups, bucket).agg(F.sum("_value").alias("_sum"))
    starts = sums.withColumn("_start", F.coalesce(F.sum("_sum").over(upto.partitionBy(*groups)), F.lit(0))).select(
        *(F.col(c).alias(f"_{c}") for c in [*groups, bucket]), "_start")
    same = F.lit(True)
    for c in [*groups, bucket]:
        same &= df[c].eqNullSafe(starts[f"_{c}"])
    own = Window.partitionBy(*groups, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_start") + F.coalesce(F.sum("_value").over(own), F.lit(0))
    return df.join(starts, same).withColumn(name, before).select(*(c for c in df.columns if c != "_value"), name)
