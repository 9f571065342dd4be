"""The landing area: ``<root>/<series_id>/<file>`` as collected per series.

* :func:`list_landing` lists it as a table without reading file contents.
* :func:`read_csv_by_header` reads every CSV whose name matches a glob, binding
  cells to columns by each file's own header, so files with reordered or
  missing columns line up by name instead of silently by position.
* :func:`land_series` writes collected series under their ids, skipping those
  already landed; a rerun or a restart after a stop lands nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.functions.columns import file_name, parent_dir
from fraglens.operators.iterative import cut_lineage
from fraglens.operators.relational import anti_join
from fraglens.sources.sinks import read_if_there


def list_landing(spark: SparkSession, root: str, name_glob: str = "*") -> DataFrame:
    """One row per landed file: series_dir, file_name, bytes, landed_at, path.

    The binary-file source is asked only for path, length and modification time,
    so no file content is read.  Empty directories and zero-byte files do not
    appear; keep a listing table or manifest where they matter.
    """
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true")
             .option("pathGlobFilter", name_glob)
             .load(root)
             .select("path", "length", "modificationTime"))
    return files.select(
        parent_dir("path").alias("series_dir"),
        file_name("path").alias("file_name"),
        F.col("length").alias("bytes"),
        F.col("modificationTime").alias("landed_at"),
        F.col("path"),
    )


def _cells(line: F.Column, width: int) -> F.Column:
    ddl = ", ".join(f"c{i} STRING" for i in range(width))
    parsed = F.from_csv(line, ddl, {"mode": "PERMISSIVE"})
    return F.array(*[parsed.getField(f"c{i}") for i in range(width)])


def read_csv_by_header(spark: SparkSession, root: str, name_glob: str, columns: list[str]) -> DataFrame:
    """Lines of every matching CSV under ``root`` as ``file_path`` plus text cells.

    Each file's first line is its header.  One pass finds the headers and keeps
    them in the shared checkpoint folder; the next parses every data line once
    and picks its cells by the position of each wanted name in its own file's
    header.  A column a file lacks comes out NULL, and cells beyond the widest
    header are ignored.
    """
    text = (spark.read.option("recursiveFileLookup", "true")
            .option("pathGlobFilter", name_glob)
            .text(root)
            .select(F.col("value"),
                    F.col("_metadata.file_path").alias("file_path"),
                    F.col("_metadata.file_block_start").alias("__block"),
                    F.monotonically_increasing_id().alias("__pos")))
    # The first line of a file is the first row read from the block at offset 0.
    first_lines = cut_lineage(text.where(F.col("__block") == 0).groupBy("file_path").agg(
        F.min("__pos").alias("__hpos"), F.min_by("value", "__pos").alias("__header")))
    # Commas bound the number of names, whatever their quoting.
    width = first_lines.agg(F.max(F.size(F.split("__header", ",")))).first()[0] or 1
    headers = first_lines.select(F.col("file_path").alias("__hpath"), "__hpos",
                                 F.transform(_cells(F.col("__header"), width), lambda c: F.trim(c)).alias("__names"))
    joined = text.join(headers, text["file_path"] == headers["__hpath"], "inner")
    data = joined.where(F.col("__pos") != F.col("__hpos"))
    data = data.withColumn("__cells", _cells(F.col("value"), width))
    picked = []
    for name in columns:
        pos = F.array_position(F.col("__names"), F.lit(name))
        picked.append(F.when(pos > 0, F.try_element_at(F.col("__cells"), pos.cast("int"))).alias(name))
    return data.select("file_path", *picked)


def land_series(collected: DataFrame, landing_root: str, key: str = "series_id") -> DataFrame:
    """Write collected rows of series not yet landed under ``<landing_root>/series_id=<id>``.

    A series counts as landed when its directory is there.  Dynamic partition
    overwrite makes each directory appear whole and only when the job commits,
    so a rerun after a stop lands exactly the series that were not finished;
    directories already there are never written.  Returns the rows that were
    landed.
    """
    landed = read_if_there(collected.sparkSession, landing_root, collected.schema)
    pending = collected if landed is None else anti_join(collected, landed.select(key).distinct(), [key])
    # Rebalancing by the series id gathers each series into few files, while
    # adaptive execution splits a series too large for one task and merges
    # small ones.
    (pending.hint("rebalance", key).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(key)
     .parquet(landing_root))
    return pending
