"""The landing area: what is collected, what is pending, what failed.

Series are collected one directory per series id.  A directory counts as
landed once it exists, whatever it holds, so a failed collection is not
retried automatically; :func:`empty_landings` reports those directories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.functions.columns import id_text, parent_dir
from fraglens.operators.relational import anti_join, join_on

DEFAULT_URL_TEMPLATE = "https://example.org/series/%s"


def series_url(template: str, series_id: F.Column) -> F.Column:
    """``template`` with its ``%s`` replaced by the decimal series id."""
    prefix, _, suffix = template.partition("%s")
    return F.concat(F.lit(prefix), id_text(series_id), F.lit(suffix))


def pending_series(catalogue: DataFrame, landed_files: DataFrame,
                   url_template: str = DEFAULT_URL_TEMPLATE) -> DataFrame:
    """Catalogue series with no landing directory yet, each with its collection address."""
    ids = catalogue.select("series_id").distinct().withColumn("__dir", id_text("series_id"))
    dirs = landed_files.select(F.col("series_dir").alias("__dir")).distinct()
    pending = anti_join(ids, dirs, ["__dir"], null_safe=False)
    return pending.select("series_id", series_url(url_template, F.col("series_id")).alias("url"))


def empty_landings(landed_files: DataFrame, kill_lines: DataFrame) -> DataFrame:
    """Landing directories that hold no kill lines: failed or empty collections."""
    dirs = landed_files.select("series_dir").distinct()
    with_lines = kill_lines.select(parent_dir("file_path").alias("series_dir")).distinct()
    return anti_join(dirs, with_lines, ["series_dir"], null_safe=False)


_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def parse_start(col: F.Column) -> F.Column:
    """UTC instant of an ISO ``YYYY-MM-DDTHH:MM:SSZ`` text or bare ``YYYY-MM-DD`` date."""
    instant = F.when(col.rlike(_ISO_INSTANT), col).when(col.rlike(_ISO_DATE), F.concat(col, F.lit("T00:00:00Z")))
    return F.try_to_timestamp(instant, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def landing_delays(catalogue: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Hours from each catalogue series' start to its first landed file."""
    starts = (catalogue.select("series_id", parse_start(F.col("start_date")).alias("start_ts"))
              .where(F.col("start_ts").isNotNull())
              .withColumn("__dir", id_text("series_id")))
    first = landed_files.groupBy(F.col("series_dir").alias("__dir")).agg(F.min("landed_at").alias("first_landed_at"))
    joined = join_on(starts, first, ["__dir"], "inner", null_safe=False)
    delay = (F.unix_micros("first_landed_at") - F.unix_micros("start_ts")) / F.lit(3_600_000_000.0)
    return joined.select("series_id", "start_ts", "first_landed_at", delay.alias("delay_hours"))


def kill_lines_per_directory(kill_lines: DataFrame) -> DataFrame:
    """Per directory: kill lines, distinct lines (cells compared as text) and files."""
    cells = [c for c in kill_lines.columns if c != "file_path"]
    return (kill_lines.groupBy(parent_dir("file_path").alias("series_dir"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct(F.struct(*cells)).alias("distinct_lines"),
                 F.count_distinct("file_path").alias("files")))


def landing_status(landed_files: DataFrame) -> DataFrame:
    """Per landing directory: first and last arrival, files, bytes, whether a kill file holds data."""
    return landed_files.groupBy("series_dir").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.count("file_name").alias("files"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce(F.max((F.col("file_name") == "kill.csv") & (F.col("bytes") > 0)), F.lit(False)).alias("has_kill"))


def daily_landing_counts(landed_files: DataFrame) -> DataFrame:
    """Per UTC day of arrival: distinct directories, files and bytes."""
    return landed_files.groupBy(utc_day("landed_at")).agg(
        F.count_distinct("series_dir").alias("dirs"),
        F.count("file_name").alias("files"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"))


def utc_day(col: str) -> F.Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(F.col(col), F.current_timezone())).alias("day")

