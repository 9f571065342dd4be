"""Reading the tables of this package and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraglens.session import scratch_path


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps, and tasks repeated after an executor is lost, read the files
    instead of computing the rows again, so every reader sees the same rows.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
