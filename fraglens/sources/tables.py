"""Loading the input tables from a folder of Parquet datasets.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of part
files) and is read with its declared schema.  Lookup tables are joined without
hints: Spark broadcasts a scan whose size estimate is under
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-plans from
real sizes, so a lookup that grows large falls back to a shuffled join.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraglens import schemas
from fraglens.sources.landing import read_csv_by_header

# Columns that record where a row sits in its source: file, then row in file.
SOURCE_FILE = "_source_file"
SOURCE_ROW = "_source_row"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one dataset with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


def _narrow(element: T.StructType, names) -> T.StructType:
    wanted = set(names)
    return T.StructType([f for f in element.fields if f.name in wanted])


def match_docs_schema(events=None, economies=None, locations=None) -> T.StructType:
    """Schema of match documents keeping only the listed fields of each child table."""
    fields = [T.StructField("id", T.LongType(), True)]
    for name, element, names in (("events", schemas.EVENT, events), ("economies", schemas.ECONOMY, economies),
                                 ("locations", schemas.LOCATION, locations)):
        if names is not None:
            chosen = element if names == "*" else _narrow(element, names)
            fields.append(T.StructField(name, T.ArrayType(chosen), True))
    return T.StructType(fields)


def with_source_order(df: DataFrame) -> DataFrame:
    """Add the file path and row index of every row, the table's delivery order.

    Spark keeps no row order; these two columns restore "first row in the file"
    as an explicit, deterministic key.
    """
    return df.select("*", F.col("_metadata.file_path").alias(SOURCE_FILE),
                     F.col("_metadata.row_index").alias(SOURCE_ROW))


def source_order() -> list:
    """Order keys for :func:`with_source_order` columns."""
    return [F.col(SOURCE_FILE), F.col(SOURCE_ROW)]


class MatchTables:
    """The input tables under one folder, read lazily and at most once each.

    With ``landing_root`` the kill and purchase lines come from the CSV files
    landed there, each read by its own header, instead of from tables.
    """

    def __init__(self, spark: SparkSession, root: str, landing_root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.landing_root = landing_root

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    def dimension(self, name: str) -> DataFrame:
        """A lookup table; Spark's size threshold decides whether it is broadcast."""
        return self.table(name)

    @cached_property
    def regions(self) -> DataFrame:
        return self.dimension("regions")

    @cached_property
    def weapons(self) -> DataFrame:
        return self.dimension("weapons")

    @cached_property
    def teams(self) -> DataFrame:
        return self.dimension("teams")

    @cached_property
    def players(self) -> DataFrame:
        return self.dimension("players")

    @cached_property
    def tournaments(self) -> DataFrame:
        return self.dimension("tournaments")

    @property
    def series(self) -> DataFrame:
        """The catalogue with its delivery order (``_source_file``, ``_source_row``)."""
        return with_source_order(self.table("series"))

    @property
    def series_docs(self) -> DataFrame:
        return self.table("series_docs")

    @property
    def match_docs(self) -> DataFrame:
        return self.table("match_docs")

    def match_docs_with(self, events=None, economies=None, locations=None, name: str = "match_docs") -> DataFrame:
        """Match documents (or the practice matches of ``scrim_docs``) read with only the named child fields.

        Passing the narrow schema to the reader keeps the Parquet scan to the
        leaf columns a job uses, even when it explodes an array and reads
        several of its fields.
        """
        return self.spark.read.schema(match_docs_schema(events, economies, locations)).parquet(
            self.path(name))

    def _lines(self, name: str, files: str, columns: list[str]) -> DataFrame:
        if self.landing_root is None:
            return self.table(name)
        return read_csv_by_header(self.spark, self.landing_root, files, columns)

    @property
    def kill_rows(self) -> DataFrame:
        return self._lines("kill_rows", "*kill.csv*", schemas.KILL_CSV_COLUMNS)

    @property
    def econ_rows(self) -> DataFrame:
        return self._lines("econ_rows", "*econ.csv*", schemas.ECON_CSV_COLUMNS)

    @property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")
