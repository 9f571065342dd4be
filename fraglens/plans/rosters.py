"""Series documents: sides, rosters, the series-to-match bridge and last teams.

A series document lists its two team ids, its matches, and one playerStats
entry per player per match with the side (1 or 2) the player was on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraglens.operators.relational import (
    descending,
    first_per_key,
    join_on,
    lookup,
    nulls_last,
    semi_join,
)


def scoped_documents(series_docs: DataFrame, scope_ids: DataFrame) -> DataFrame:
    """Series documents whose id is in scope; each document row once."""
    return semi_join(series_docs, scope_ids, [("id", "series_id")])


def series_teams(series_docs: DataFrame) -> DataFrame:
    """The two sides of every document row: series_id, team_number, team_id."""
    sides = F.array(
        F.struct(F.lit(1).alias("team_number"), F.col("team1Id").alias("team_id")),
        F.struct(F.lit(2).alias("team_number"), F.col("team2Id").alias("team_id")),
    )
    return series_docs.select(F.col("id").alias("series_id"), F.inline(sides))


def series_teams_wide(series_docs: DataFrame) -> DataFrame:
    """Both team ids of every document row: series_id, team_1_id, team_2_id."""
    return series_docs.select(F.col("id").alias("series_id"), F.col("team1Id").alias("team_1_id"),
                              F.col("team2Id").alias("team_2_id"))


def player_sides(series_docs: DataFrame) -> DataFrame:
    """Every playerStats entry: series_id, team_number, player_id (repeats kept)."""
    return series_docs.select(F.col("id").alias("series_id"), F.inline("playerStats")).select(
        "series_id", F.col("teamNumber").alias("team_number"), F.col("playerId").alias("player_id"))


def series_roster(series_docs: DataFrame, scope_ids: DataFrame) -> DataFrame:
    """Each player's team in each in-scope series: series_id, player_id, team_id.

    Distinct (series, side, player) entries are joined to the sides of the same
    documents, missing keys matching; a repeated document repeats its rows and a
    player listed on both sides gets a row per side.
    """
    docs = scoped_documents(series_docs, scope_ids)
    entries = player_sides(docs).distinct()
    joined = join_on(entries, series_teams(docs), ["series_id", "team_number"], "inner")
    return joined.select("series_id", "player_id", "team_id")


def series_matches(series_docs: DataFrame, scope_ids: DataFrame) -> DataFrame:
    """Bridge from in-scope series to their matches: series_id, match_id."""
    docs = scoped_documents(series_docs, scope_ids)
    return docs.select(F.col("id").alias("series_id"), F.explode("matches").alias("m")).select(
        "series_id", F.col("m.id").alias("match_id"))


def last_team(roster: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Each rostered player's team in their highest-numbered series.

    Ties at that series go to the smallest team id, a missing team id last.
    The pick is an aggregation per player, so a player on thousands of series
    is reduced in every task before the shuffle.
    """
    order = [descending("series_id"), *nulls_last("team_id")]
    latest = first_per_key(roster.select("player_id", "series_id", "team_id"), ["player_id"], order)
    named = lookup(latest.select("player_id", "team_id"), players, [("player_id", "id")], {"ign": "ign"})
    return lookup(named, teams, [("team_id", "id")], {"last_team": "name"})


def latest_team_rosters(series_docs: DataFrame) -> DataFrame:
    """Each team's players in the team's highest-numbered series, over all documents."""
    sides = series_teams(series_docs).where(F.col("team_id").isNotNull())
    latest = sides.groupBy("team_id").agg(F.max("series_id").alias("series_id"))
    # A player's side is read against the teams of the same document: two documents of one series may differ.
    team = F.when(F.col("p.teamNumber") == 1, F.col("team1Id")).when(F.col("p.teamNumber") == 2, F.col("team2Id"))
    on_team = series_docs.select("id", "team1Id", "team2Id", F.explode("playerStats").alias("p")).select(
        team.alias("team_id"), F.col("id").alias("series_id"), F.col("p.playerId").alias("player_id"))
    return (join_on(on_team.where(F.col("player_id").isNotNull()), latest, ["team_id", "series_id"], "left_semi",
                    null_safe=False).distinct())


def players_on_both_sides(series_docs: DataFrame) -> DataFrame:
    """Players listed with side 1 and with side 2 in documents of one series id."""
    entries = player_sides(series_docs).where(F.col("player_id").isNotNull())
    per_player = entries.groupBy("series_id", "player_id").agg(
        F.max(F.col("team_number") == 1).alias("one"), F.max(F.col("team_number") == 2).alias("two"))
    return per_player.where(F.col("one") & F.col("two")).select("series_id", "player_id")


def player_series_counts(roster: DataFrame) -> DataFrame:
    """How many in-scope series each player played, and for how many teams."""
    return roster.groupBy("player_id").agg(F.count_distinct("series_id").alias("series"),
                                           F.count_distinct("team_id").alias("teams"))


def tournament_of_documents(series_docs: DataFrame, first_rows: DataFrame) -> DataFrame:
    """Documents tagged with the tournament of their series' first catalogue row."""
    events = first_rows.select(F.col("id").alias("__sid"), F.col("eventId").alias("event_id"))
    return series_docs.join(events, series_docs["id"] == events["__sid"], "inner").drop("__sid")


def approx_distinct_players_per_tournament(series_docs: DataFrame, first_rows: DataFrame) -> DataFrame:
    """Number of distinct players per tournament, counted exactly.

    Players are made distinct before they are counted, so the work spreads by
    tournament and player and a large tournament is no hot key.
    """
    docs = tournament_of_documents(series_docs, first_rows)
    players = docs.select("event_id", F.inline("playerStats")).select("event_id", F.col("playerId").alias("player_id"))
    return players.distinct().groupBy("event_id").agg(F.count("player_id").alias("players"))


__all__ = [
    "approx_distinct_players_per_tournament", "last_team", "latest_team_rosters",
    "player_series_counts", "player_sides", "players_on_both_sides", "scoped_documents",
    "series_matches", "series_roster", "series_teams", "series_teams_wide", "tournament_of_documents",
]


def player_team_history(series_docs: DataFrame) -> DataFrame:
    """Each player's stays with teams, in the order of series ids.

    A stay is a longest run of series with one team; series the player missed,
    or without a team for them, do not end it.  If documents of one series
    disagree, the smallest team id counts.
    """
    sides = F.array(F.struct(F.lit(1).alias("side"), F.col("team1Id").alias("team_id")),
                    F.struct(F.lit(2).alias("side"), F.col("team2Id").alias("team_id")))
    entries = series_docs.select(F.col("id").alias("series_id"), sides.alias("sides"),
                                 F.explode(F.array_distinct("playerStats")).alias("p")).select(
        "series_id", F.col("p.playerId").alias("player_id"),
        F.filter("sides", lambda s: s["side"] == F.col("p.teamNumber"))[0]["team_id"].alias("team_id"))
    played = entries.dropna().groupBy("player_id", "series_id").agg(F.min("team_id").alias("team_id"))
    career = Window.partitionBy("player_id").orderBy("series_id")
    moved = played.withColumn("moved", F.coalesce(F.lag("team_id").over(career) != F.col("team_id"), F.lit(True)))
    stays = moved.withColumn("stay", F.sum(F.col("moved").cast("int")).over(career).cast("int"))
    return stays.groupBy("player_id", "stay", "team_id").agg(
        F.min("series_id").alias("first_series_id"), F.max("series_id").alias("last_series_id"),
        F.count(F.lit(1)).alias("series"))
