"""Typed tables from landed CSV lines, with a quarantine for unparseable lines.

A line arrives as its file path and its cells as text, named by the file's own
header.  Cells are trimmed; empty text and ``NA`` are missing; integer cells may
end in ``.0``.  A line with an integer cell that holds anything else is moved
whole and unchanged to the quarantine, so bad input is kept for inspection
instead of silently becoming NULL.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraglens.functions.columns import (
    bad_integer_cell,
    clean_cell,
    file_name,
    lenient_long,
    parent_dir,
)


class FeedTables(NamedTuple):
    """Lines that parsed, typed; and lines that did not, as they arrived."""

    good: DataFrame
    quarantine: DataFrame


# Kill file: header name -> (typed name, type).  Integer cells are parsed
# leniently; text cells are trimmed and keep their case.
KILL_FIELDS: list[tuple[str, str, str]] = [
    ("matchId", "match_id", "bigint"),
    ("roundId", "round_id", "bigint"),
    ("roundNumber", "round_number", "int"),
    ("killId", "kill_id", "bigint"),
    ("killerId", "killer_id", "bigint"),
    ("victimId", "victim_id", "bigint"),
    ("weapon", "weapon", "string"),
    ("damageType", "damage_type", "string"),
    ("killerTeamId", "killer_team_id", "bigint"),
    ("victimTeamId", "victim_team_id", "bigint"),
]

ECON_FIELDS: list[tuple[str, str, str]] = [
    ("roundId", "round_id", "bigint"),
    ("playerId", "player_id", "bigint"),
    ("weapon", "weapon", "string"),
]


def series_of_path(path: Column | str) -> Column:
    """Series id named by a file's parent directory, NULL when it is not an integer."""
    return parent_dir(path).try_cast("bigint")


def _typed(raw: str, dtype: str) -> Column:
    cell = clean_cell(raw)
    if dtype == "string":
        return cell
    value = lenient_long(cell)
    return value if dtype == "bigint" else value.try_cast(dtype)


def _is_bad(fields: list[tuple[str, str, str]]) -> Column:
    """True when some integer cell holds text that does not parse as its type."""
    tests = [bad_integer_cell(raw, dtype) for raw, _, dtype in fields if dtype != "string"]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def parse_feed(lines: DataFrame, fields: list[tuple[str, str, str]], with_file_name: bool) -> FeedTables:
    """Split raw lines into typed good lines and quarantined bad lines."""
    flagged = lines.withColumn("__bad", _is_bad(fields))
    keep = [series_of_path("file_path").alias("series_id")]
    if with_file_name:
        keep.append(file_name("file_path").alias("file_name"))
    good = flagged.where(~F.col("__bad")).select(
        *keep, *[_typed(raw, dtype).alias(name) for raw, name, dtype in fields])
    quarantine = flagged.where(F.col("__bad")).drop("__bad")
    return FeedTables(good, quarantine)


def kill_feed(kill_lines: DataFrame) -> FeedTables:
    """Typed kill lines: series_id, file_name, then the kill columns in snake case."""
    return parse_feed(kill_lines, KILL_FIELDS, with_file_name=True)


def econ_feed(econ_lines: DataFrame) -> FeedTables:
    """Typed purchase lines: series_id, round_id, player_id, weapon."""
    return parse_feed(econ_lines, ECON_FIELDS, with_file_name=False)


def kill_feed_with_path(kill_lines: DataFrame) -> DataFrame:
    """Good kill lines keeping their ``file_path``, for jobs that relate lines to files."""
    flagged = kill_lines.withColumn("__bad", _is_bad(KILL_FIELDS))
    return flagged.where(~F.col("__bad")).select(
        "file_path",
        series_of_path("file_path").alias("series_id"),
        file_name("file_path").alias("file_name"),
        *[_typed(raw, dtype).alias(name) for raw, name, dtype in KILL_FIELDS])
