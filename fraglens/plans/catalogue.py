"""The series catalogue: deduplicated views, scopes and catalogue audits.

The catalogue holds one row per scrape of a series, so an id can repeat with
stale versions listed before the current one.  "First row" means first in
delivery order, carried by the ``_source_file`` / ``_source_row`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraglens.functions.columns import in_set, lacks_text
from fraglens.operators.relational import first_per_key
from fraglens.sources.tables import SOURCE_FILE, SOURCE_ROW, source_order

DEFAULT_REGION = "North America"
DEFAULT_SEASON_EXCLUDE = "2021"
DEFAULT_MAIN_EVENT_EXCLUDE = "Open"
DEFAULT_EXCLUDED_REGIONS = ("Europe", "North America", "International")


def first_series_rows(series: DataFrame) -> DataFrame:
    """The first catalogue row of every series id, in delivery order."""
    return first_per_key(series, ["id"], source_order())


def _team_fields(prefix: str = "") -> list:
    return [F.col("team1.id").alias(f"{prefix}team1_id"), F.col("team1.name").alias(f"{prefix}team1_name"),
            F.col("team2.id").alias(f"{prefix}team2_id"), F.col("team2.name").alias(f"{prefix}team2_name")]


def main_event_catalogue(series: DataFrame, tournaments: DataFrame,
                         exclude: str = DEFAULT_MAIN_EVENT_EXCLUDE) -> DataFrame:
    """Deduplicated series of labelled tournaments whose short name lacks ``exclude``.

    A tournament qualifies with a child label and a short name that does not
    contain ``exclude`` (case-sensitive); a missing short name does not qualify.
    """
    events = (tournaments
              .where(F.col("childLabel").isNotNull()
                     & F.coalesce(~F.col("shortName").contains(exclude), F.lit(False)))
              .select(F.col("id").alias("event_id"), F.col("regionId").alias("region_id"))
              .distinct())
    firsts = first_series_rows(series)
    joined = firsts.join(events, firsts["eventId"] == events["event_id"], "inner")
    return joined.select(
        F.col("id"), F.col("eventId").alias("event_id"), F.col("region_id"),
        F.col("eventName").alias("event_name"),
        F.col("team1.name").alias("team1_name"), F.col("team2.name").alias("team2_name"),
        F.col("startDate").alias("start_date"))


def regional_catalogue(series: DataFrame, tournaments: DataFrame, regions: DataFrame,
                       series_ids: list[int] | None = None) -> DataFrame:
    """Deduplicated series with tournament name, region name and team names.

    Tournaments with a missing or unknown region drop out.  ``series_ids``
    restricts the result to chosen series for spot checks.
    """
    events = (tournaments.join(regions, "regionId", "inner")
              .select(F.col("id").alias("event_id"), F.col("regionName").alias("region_name"),
                      F.col("name").alias("event_name"))
              .distinct())
    firsts = first_series_rows(series)
    if series_ids is not None:
        firsts = firsts.where(in_set("id", series_ids))
    joined = firsts.join(events, firsts["eventId"] == events["event_id"], "inner")
    return joined.select(
        F.col("id").alias("series_id"), F.col("eventId").alias("event_id"), F.col("event_name"),
        F.col("region_name"), F.col("startDate").alias("start_date"),
        F.col("team1.name").alias("team1_name"), F.col("team2.name").alias("team2_name"))


def catalogue_outside_regions(series: DataFrame, tournaments: DataFrame, regions: DataFrame,
                              exclude_regions=DEFAULT_EXCLUDED_REGIONS) -> DataFrame:
    """The regional catalogue without series of tournaments in ``exclude_regions``."""
    cat = regional_catalogue(series, tournaments, regions)
    excluded = list(exclude_regions)
    if not excluded:
        return cat
    return cat.where(~in_set("region_name", excluded))


def season_scope(series: DataFrame, tournaments: DataFrame, regions: DataFrame,
                 region: str = DEFAULT_REGION, exclude: str = DEFAULT_SEASON_EXCLUDE) -> DataFrame:
    """Every catalogue row of series in one region's tournaments whose name lacks ``exclude``.

    Not deduplicated: repeated and stale catalogue rows each give a row.  A
    tournament with no name qualifies.  Use :func:`scope_ids` for the id set.
    """
    events = (tournaments.join(regions, "regionId", "inner")
              .where((F.col("regionName") == F.lit(region)) & lacks_text("name", exclude, missing=True))
              .select(F.col("id").alias("event_id"), F.col("name").alias("event_name"))
              .distinct())
    joined = series.join(events, series["eventId"] == events["event_id"], "inner")
    return joined.select(F.col("id").alias("series_id"), F.col("eventId").alias("event_id"), *_team_fields())


def scope_ids(scope: DataFrame) -> DataFrame:
    """Distinct series ids of a scope, for semi joins."""
    return scope.select("series_id").distinct()


def series_per_region(catalogue: DataFrame) -> DataFrame:
    """Number of catalogue series per region, largest first."""
    return (catalogue.groupBy("region_name").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc_nulls_last("region_name")))


def duplicate_series_ids(series: DataFrame) -> DataFrame:
    """Series ids on more than one catalogue row, with the number of distinct versions.

    Whole rows are compared with NULL equal to NULL; grouping on the row value
    does exactly that.
    """
    fields = [c for c in series.columns if c not in (SOURCE_FILE, SOURCE_ROW)]
    versions = (series.groupBy("id", F.struct(*[F.col(c) for c in fields]).alias("__v"))
                .agg(F.count(F.lit(1)).alias("__rows")))
    per_id = versions.groupBy("id").agg(F.sum("__rows").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return per_id.where(F.col("rows") >= 2)


def catalogue_history(series: DataFrame) -> DataFrame:
    """Every version that the catalogue held of each series, with the scrapes from and to which it was valid.

    A version is a longest run of scrapes that agree in all fields, so a
    repeated scrape adds none and a return to earlier values is a new one.
    Scrapes of an id are numbered from 1 in delivery order.
    """
    scrapes = series.select("id", F.col("eventId").alias("event_id"), F.col("eventName").alias("event_name"),
                            F.col("startDate").alias("start_date"), *_team_fields(), *source_order())
    fields = [c for c in scrapes.columns if c not in ("id", SOURCE_FILE, SOURCE_ROW)]
    delivered = Window.partitionBy("id").orderBy(*source_order())
    values = F.struct(*fields)
    numbered = scrapes.select("id", values.alias("values"), F.row_number().over(delivered).cast("bigint").alias("scrape"),
                              F.lag(values).over(delivered).eqNullSafe(values).alias("same"))
    versions = numbered.withColumn("version", F.count_if(~F.col("same")).over(Window.partitionBy("id").orderBy("scrape")))
    history = versions.groupBy("id", "version").agg(F.min("scrape").alias("first_scrape"), F.max("scrape").alias("last_scrape"),
                                                    F.first("values").alias("values"))
    is_last = F.col("version") == F.max("version").over(Window.partitionBy("id"))
    return history.select("id", "version", "first_scrape", "last_scrape", is_last.alias("is_current"), "values.*")


def team_pair_meetings(series: DataFrame) -> DataFrame:
    """How many distinct series each unordered pair of different teams played."""
    firsts = first_series_rows(series).select("id", F.col("team1.id").alias("t1"), F.col("team2.id").alias("t2"))
    pairs = firsts.where(F.col("t1").isNotNull() & F.col("t2").isNotNull() & (F.col("t1") != F.col("t2")))
    return (pairs.select("id", F.least("t1", "t2").alias("team_a"), F.greatest("t1", "t2").alias("team_b"))
            .groupBy("team_a", "team_b").agg(F.count_distinct("id").alias("series")))


def catalogue_document_team_conflicts(series: DataFrame, series_docs: DataFrame) -> DataFrame:
    """Series whose first catalogue row names other teams than their documents.

    The two team ids are compared as sets, NULL counting as a value.
    """
    firsts = first_series_rows(series).select(
        "id", F.col("team1.id").alias("catalogue_team1_id"), F.col("team2.id").alias("catalogue_team2_id"))
    docs = series_docs.select(F.col("id").alias("doc_id"), F.col("team1Id").alias("doc_team1_id"),
                              F.col("team2Id").alias("doc_team2_id"))
    pairs = firsts.join(docs, firsts["id"] == docs["doc_id"], "inner")

    def as_set(a: str, b: str):
        return F.array_sort(F.array(F.struct(F.col(a).isNull().alias("n"), F.col(a).alias("v")),
                                    F.struct(F.col(b).isNull().alias("n"), F.col(b).alias("v"))))
    same = as_set("catalogue_team1_id", "catalogue_team2_id").eqNullSafe(as_set("doc_team1_id", "doc_team2_id"))
    return pairs.where(~same).select("id", "catalogue_team1_id", "catalogue_team2_id",
                                     "doc_team1_id", "doc_team2_id")


def series_region_of_first_row(series: DataFrame, tournaments: DataFrame, regions: DataFrame) -> DataFrame:
    """Region name of every series from its first catalogue row (series_id, region_name)."""
    events = (tournaments.join(regions, "regionId", "inner")
              .select(F.col("id").alias("event_id"), F.col("regionName").alias("region_name")))
    firsts = first_series_rows(series).select(F.col("id").alias("series_id"), "eventId")
    return (firsts.join(events, firsts["eventId"] == events["event_id"], "inner")
            .select("series_id", "region_name"))


def any_region_scope(series: DataFrame, tournaments: DataFrame, regions: DataFrame) -> DataFrame:
    """Series ids with some catalogue row in a tournament of a known region."""
    events = tournaments.join(regions, "regionId", "inner").select(F.col("id").alias("event_id")).distinct()
    return (series.join(events, series["eventId"] == events["event_id"], "left_semi")
            .select(F.col("id").alias("series_id")).distinct())


__all__ = [
    "any_region_scope", "catalogue_history", "catalogue_document_team_conflicts",
    "catalogue_outside_regions", "duplicate_series_ids", "first_series_rows",
    "main_event_catalogue", "regional_catalogue", "scope_ids", "season_scope",
    "series_per_region", "series_region_of_first_row", "team_pair_meetings",
]
