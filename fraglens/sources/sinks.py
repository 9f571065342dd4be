"""Writing results: plain tables, releases of several tables, and merges by key.

Nothing here replaces or removes files that are already there.  Every write
goes to a folder of its own.  A release adds one small manifest afterwards that
makes it the latest, so a reader finds either the old or the new tables.
Former folders stay for their readers until the owner of the storage expires them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraglens.operators.relational import last_per_key


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Write a result as Parquet to a new folder, optionally partitioned by columns; an existing folder is an error."""
    if partition_by:
        # Few files per partition value; adaptive execution splits a hot value.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_if_there(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, None if nothing is there."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class Releases:
    """Sets of tables published together under one folder.

    The tables of a release are written to a folder of their own that no
    reader knows yet.  One manifest file, added last, publishes them all; a
    run that fails before leaves the previous release as the latest.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._draft = f"tables/{uuid.uuid4().hex}"
        self._rows: dict[str, int] = {}

    def manifest(self) -> DataFrame | None:
        """``table_name``, ``rows`` and ``folder`` of the latest release, None before the first."""
        manifests = read_if_there(self.spark, f"{self.path}/manifests")
        if manifests is None:
            return None
        latest = manifests.agg(F.max("release")).first()[0]
        return manifests.where(F.col("release") == latest).select("table_name", "rows", "folder")

    def read(self, name: str) -> DataFrame:
        """A table of the latest release."""
        folder = self.manifest().where(F.col("table_name") == name).first()["folder"]
        return self.spark.read.parquet(f"{self.path}/{folder}/{name}")

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table of the next release and read it back."""
        path = f"{self.path}/{self._draft}/{name}"
        write_table(df, path)
        written = self.spark.read.schema(df.schema).parquet(path)
        self._rows[name] = written.count()
        return written

    def publish(self) -> DataFrame:
        """Make all added tables the latest release and return its manifest."""
        manifests = read_if_there(self.spark, f"{self.path}/manifests")
        number = 0 if manifests is None else manifests.agg(F.max("release")).first()[0] + 1
        # Literals, as rows made in Python would start a Python worker for every release.
        rows = F.array(*[F.struct(F.lit(name), F.lit(n)) for name, n in self._rows.items()]).cast(
            "array<struct<table_name:string,rows:bigint>>")
        manifest = self.spark.range(0, 1, 1, numPartitions=1).select(
            F.lit(number).cast("bigint").alias("release"), F.inline(rows), F.lit(self._draft).alias("folder"))
        manifest.write.mode("append").parquet(f"{self.path}/manifests")
        return self.manifest()


def merged(current: DataFrame | None, updates: DataFrame, keys: Sequence[str], order: Sequence[Column],
           updates_first: bool = False) -> DataFrame:
    """The ``current`` table with ``updates`` applied: per key the row largest in ``order`` stays.

    With ``updates_first`` any update replaces the current row of its key
    (later deliveries win), ``order`` then only ranks rows within the update.
    Otherwise ``order`` decides across both, and an update wins a tie; so
    applying the same updates again changes nothing either way.
    """
    rows = updates.withColumn("__update", F.lit(True))
    if current is not None:
        rows = current.withColumn("__update", F.lit(False)).unionByName(rows)
    ranking = [F.col("__update"), *order] if updates_first else [*order, F.col("__update")]
    return last_per_key(rows, list(keys), ranking).select(*updates.columns)
