"""Declared schemas of the input tables, with the field names as delivered.

Reading with a declared schema keeps type inference out of the jobs, lets the
Parquet reader prune nested fields, and fails fast on incompatible files.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


REGIONS = _struct(("regionId", L), ("regionName", S))
WEAPONS = _struct(("weaponId", L), ("weaponName", S), ("weaponCategory", S))
TEAMS = _struct(("id", L), ("name", S))
PLAYERS = _struct(("id", L), ("ign", S))
TOURNAMENTS = _struct(("id", L), ("name", S), ("regionId", L), ("shortName", S), ("childLabel", S))

TEAM_REF = _struct(("id", L), ("name", S))
SERIES = _struct(
    ("id", L), ("eventId", L), ("eventName", S), ("startDate", S),
    ("team1", TEAM_REF), ("team2", TEAM_REF),
)

MATCH_REF = _struct(("id", L))
PLAYER_STAT = _struct(("playerId", L), ("teamNumber", I))
SERIES_DOCS = _struct(
    ("id", L), ("team1Id", L), ("team2Id", L),
    ("matches", T.ArrayType(MATCH_REF)),
    ("playerStats", T.ArrayType(PLAYER_STAT)),
)

EVENT = _struct(
    ("roundId", L), ("roundNumber", I), ("roundTimeMillis", L), ("playerId", L),
    ("referencePlayerId", L), ("killId", L), ("bombId", L), ("eventType", S),
    ("damageType", S), ("weaponId", L), ("ability", S), ("impact", S),
    ("attackingWinProbabilityBefore", D), ("attackingWinProbabilityAfter", D),
)
ECONOMY = _struct(
    ("roundId", L), ("roundNumber", I), ("playerId", L), ("agentId", L), ("score", I),
    ("weaponId", L), ("armorId", L), ("loadoutValue", I),
)
LOCATION = _struct(
    ("roundNumber", I), ("roundTimeMillis", L), ("playerId", L),
    ("locationX", D), ("locationY", D), ("viewRadians", D),
)
MATCH_DOCS = _struct(
    ("id", L),
    ("events", T.ArrayType(EVENT)),
    ("economies", T.ArrayType(ECONOMY)),
    ("locations", T.ArrayType(LOCATION)),
)

# Landed CSV lines: the file's path, then its cells as text, by header name.
KILL_ROWS = _struct(
    ("file_path", S), ("matchId", S), ("roundId", S), ("roundNumber", S), ("killId", S),
    ("killerId", S), ("victimId", S), ("weapon", S), ("damageType", S),
    ("killerTeamId", S), ("victimTeamId", S),
)
ECON_ROWS = _struct(("file_path", S), ("roundId", S), ("playerId", S), ("weapon", S))

LANDED_FILES = _struct(
    ("series_dir", S), ("file_name", S), ("bytes", L), ("landed_at", T.TimestampType()),
)

TABLES: dict[str, T.StructType] = {
    "regions": REGIONS,
    "weapons": WEAPONS,
    "teams": TEAMS,
    "players": PLAYERS,
    "tournaments": TOURNAMENTS,
    "series": SERIES,
    "series_docs": SERIES_DOCS,
    "match_docs": MATCH_DOCS,
    "kill_rows": KILL_ROWS,
    "econ_rows": ECON_ROWS,
    "landed_files": LANDED_FILES,
}

# Header names of the two landed CSV files, in the order the typed tables use.
KILL_CSV_COLUMNS = [f.name for f in KILL_ROWS.fields if f.name != "file_path"]
ECON_CSV_COLUMNS = [f.name for f in ECON_ROWS.fields if f.name != "file_path"]
