"""Duel statistics over kill facts.

A duel is a kill fact whose two weapons qualify (by name or by category).  The
killer wins it and the victim loses it; team kills and self-kills count, a
self-kill giving the player both.  Win shares keep players with at least one
win, as a ranking of winners.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraglens.operators.relational import (
    first_per_key,
    join_on,
    lookup,
    share_of_group,
    top_ranked,
    win_shares,
)

DEFAULT_DUEL_WEAPONS = ("phantom", "vandal")
DEFAULT_DUEL_CATEGORY = "rifle"
DEFAULT_MIN_TOTAL = 200
DEFAULT_LIMIT = 20


def duels_by_weapon(facts: DataFrame, weapons: Iterable[str] = DEFAULT_DUEL_WEAPONS,
                    killer_col: str = "killer_weapon", victim_col: str = "victim_weapon") -> DataFrame:
    """Facts whose killer and victim weapons are both in ``weapons`` (NULL never is)."""
    chosen = list(weapons)
    return facts.where(F.col(killer_col).isin(chosen) & F.col(victim_col).isin(chosen))


def duels_by_category(facts: DataFrame, category: str = DEFAULT_DUEL_CATEGORY) -> DataFrame:
    """Facts whose two weapons both belong to ``category``."""
    return facts.where((F.col("killer_weapon_category") == category) & (F.col("victim_weapon_category") == category))


def player_win_rates(duels: DataFrame) -> DataFrame:
    """Per (player_id, ign): wins ``n``, duels ``total`` and ``prop``; winless players left out."""
    return win_shares(
        duels,
        winner={"player_id": F.col("killer_id"), "ign": F.col("killer_ign")},
        loser={"player_id": F.col("victim_id"), "ign": F.col("victim_ign")},
    ).select("player_id", "ign", "n", "total", "prop")


def duel_win_rates(facts: DataFrame, weapons: Iterable[str] = DEFAULT_DUEL_WEAPONS) -> DataFrame:
    """Each player's wins, duels and win share over duels fought with ``weapons``."""
    return player_win_rates(duels_by_weapon(facts, weapons))


def rifle_duel_win_rates(facts: DataFrame, category: str = DEFAULT_DUEL_CATEGORY) -> DataFrame:
    """Win rates over duels where both weapons belong to one category."""
    return player_win_rates(duels_by_category(facts, category))


def team_duel_win_rates(facts: DataFrame, weapons: Iterable[str] = DEFAULT_DUEL_WEAPONS) -> DataFrame:
    """Each team's wins, duels and win share; a team kill gives its team both."""
    return win_shares(
        duels_by_weapon(facts, weapons),
        winner={"team_id": F.col("killer_team_id"), "team_name": F.col("killer_team_name")},
        loser={"team_id": F.col("victim_team_id"), "team_name": F.col("victim_team_name")},
    ).select("team_id", "team_name", "n", "total", "prop")


def duel_win_rates_by_region(facts_with_source: DataFrame, series_regions: DataFrame,
                             weapons: Iterable[str] = DEFAULT_DUEL_WEAPONS) -> DataFrame:
    """Player win rates per region of the series whose directory each kill line came from."""
    regions = series_regions.select(F.col("series_id").cast("string").alias("source_dir"), "region_name")
    duels = duels_by_weapon(facts_with_source, weapons)
    placed = join_on(duels, regions, ["source_dir"], "inner", null_safe=False)
    return win_shares(
        placed,
        winner={"region_name": F.col("region_name"), "player_id": F.col("killer_id"), "ign": F.col("killer_ign")},
        loser={"region_name": F.col("region_name"), "player_id": F.col("victim_id"), "ign": F.col("victim_ign")},
    ).select("region_name", "player_id", "ign", "n", "total", "prop")


def leaderboard_order() -> list:
    """Win share, then wins, then player id and name with missing values last."""
    return [F.desc("prop"), F.desc("n"), F.asc_nulls_last("player_id"), F.asc_nulls_last("ign")]


def duel_leaderboard(rates: DataFrame, last_teams: DataFrame, min_total: int = DEFAULT_MIN_TOTAL,
                     limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Top players by duel win share with at least ``min_total`` duels, with their last team.

    The threshold and the roster join come before ranking, so unrostered
    players never take a rank.  Ranks are 1..n without gaps or ties.
    """
    eligible = rates.where(F.col("total") >= min_total)
    named = join_on(eligible, last_teams.select("player_id", "last_team"), ["player_id"], "inner")
    ranked = top_ranked(named, leaderboard_order(), limit)
    return ranked.select("rank", "ign", "last_team", "n", "total", "prop")


def weapon_category_duel_leaderboard(facts: DataFrame, last_teams: DataFrame,
                                     category: str = DEFAULT_DUEL_CATEGORY, min_total: int = DEFAULT_MIN_TOTAL,
                                     limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The duel leaderboard over duels whose two weapons share a category.

    Choosing duels by category instead of a named weapon set keeps the board
    meaningful when new weapons of the category appear.
    """
    return duel_leaderboard(rifle_duel_win_rates(facts, category), last_teams, min_total, limit)


def player_distance_win_rates(nested_facts: DataFrame, distances: DataFrame,
                              weapons: Iterable[str] = DEFAULT_DUEL_WEAPONS, band_width: float = 1000) -> DataFrame:
    """Each player's duel wins, duels and win share per distance band.

    Duels are nested-feed kills with both weapons in ``weapons``, joined on
    match and kill id to every distance row with a known distance; the band is
    ``floor(distance / band_width)``.  Winless (player, band) groups are left
    out.
    """
    chosen = duels_by_weapon(nested_facts, weapons).select(
        "match_id", "kill_id", "killer_id", "victim_id", "killer_ign", "victim_ign")
    dist = distances.where(F.col("distance").isNotNull()).select("match_id", "kill_id", "distance")
    banded = join_on(chosen, dist, ["match_id", "kill_id"], "inner", null_safe=False).withColumn(
        "band", F.floor(F.col("distance") / F.lit(band_width)).cast("bigint"))
    return win_shares(
        banded,
        winner={"player_id": F.col("killer_id"), "ign": F.col("killer_ign"), "band": F.col("band")},
        loser={"player_id": F.col("victim_id"), "ign": F.col("victim_ign"), "band": F.col("band")},
    ).select("player_id", "ign", "band", "n", "total", "prop")


def head_to_head_duels(facts: DataFrame, weapons: Iterable[str] = DEFAULT_DUEL_WEAPONS) -> DataFrame:
    """Per unordered pair of players who met in duels, how many each won."""
    duels = duels_by_weapon(facts, weapons).where(
        F.col("killer_id").isNotNull() & F.col("victim_id").isNotNull() & (F.col("killer_id") != F.col("victim_id")))
    pairs = duels.select(F.least("killer_id", "victim_id").alias("player_a"),
                         F.greatest("killer_id", "victim_id").alias("player_b"), "killer_id")
    out = pairs.groupBy("player_a", "player_b").agg(
        F.count_if(F.col("killer_id") == F.col("player_a")).alias("a_wins"),
        F.count_if(F.col("killer_id") == F.col("player_b")).alias("b_wins"))
    return out.withColumn("total", F.col("a_wins") + F.col("b_wins"))


def _armed(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("killer_weapon").isNotNull() & F.col("victim_weapon").isNotNull())


def weapon_matchup_rates(facts: DataFrame) -> DataFrame:
    """Global weapon-against-weapon wins, losses and win share, both roles of every kill."""
    sides = F.array(
        F.struct(F.col("killer_weapon").alias("weapon"), F.col("victim_weapon").alias("opponent_weapon"),
                 F.lit(1).alias("w"), F.lit(0).alias("l")),
        F.struct(F.col("victim_weapon").alias("weapon"), F.col("killer_weapon").alias("opponent_weapon"),
                 F.lit(0).alias("w"), F.lit(1).alias("l")),
    )
    out = (_armed(facts).select(F.inline(sides)).groupBy("weapon", "opponent_weapon")
           .agg(F.sum("w").cast("bigint").alias("wins"), F.sum("l").cast("bigint").alias("losses")))
    return (out.withColumn("total", F.col("wins") + F.col("losses"))
            .withColumn("prop", F.col("wins") / F.col("total")))


def kills_above_expected(facts: DataFrame, players: DataFrame) -> DataFrame:
    """Each player's duel wins minus the wins expected from weapon matchup rates.

    Duels are counted once per player and pair of weapons; the rate of a pair
    is a total over these counts, so the facts are read and joined only once.
    """
    roles = F.array(
        F.struct(F.col("killer_id").alias("player_id"), F.col("killer_weapon").alias("weapon"),
                 F.col("victim_weapon").alias("opponent_weapon"), F.lit(1).alias("won")),
        F.struct(F.col("victim_id").alias("player_id"), F.col("victim_weapon").alias("weapon"),
                 F.col("killer_weapon").alias("opponent_weapon"), F.lit(0).alias("won")),
    )
    counted = _armed(facts).select(F.inline(roles)).groupBy("player_id", "weapon", "opponent_weapon").agg(
        F.count(F.lit(1)).alias("duels"), F.sum("won").alias("wins"))
    matchup = Window.partitionBy("weapon", "opponent_weapon")
    expected = F.col("duels") * F.sum("wins").over(matchup) / F.sum("duels").over(matchup)
    per_player = counted.withColumn("expected", expected).groupBy("player_id").agg(
        F.sum("duels").alias("duels"), F.sum("wins").alias("wins"), F.sum("expected").alias("expected_wins"))
    per_player = per_player.withColumn("kills_above_expected", F.col("wins") - F.col("expected_wins"))
    named = lookup(per_player, players, [("player_id", "id")], {"ign": "ign"})
    return named.select("player_id", "ign", "duels", "wins", "expected_wins", "kills_above_expected")


def player_weapon_usage(facts: DataFrame) -> DataFrame:
    """Each player's kills per weapon used and that weapon's share of their kills."""
    counts = facts.groupBy("killer_id", "killer_weapon").agg(F.count(F.lit(1)).alias("n"))
    return share_of_group(counts, "n", ["killer_id"]).select("killer_id", "killer_weapon", "n", "total", "prop")


def weapon_kill_counts(facts: DataFrame) -> DataFrame:
    """Kills per weapon used and their share of all kills, largest first."""
    counts = facts.groupBy("killer_weapon").agg(F.count(F.lit(1)).alias("n"))
    shared = share_of_group(counts, "n", [])
    return (shared.select("killer_weapon", "n", "prop")
            .orderBy(F.desc("n"), F.asc_nulls_last("killer_weapon")))


def opening_duels(events: DataFrame) -> DataFrame:
    """Each player's record in the first weapon kill of every round.

    ``events`` are flattened match events with ``match_id``; identical events
    count once.  The opening kill of a round has the smallest round time, then
    the smallest kill id; it is picked by an aggregation per round.
    """
    kills = (events.select("match_id", "roundId", "roundTimeMillis", "killId", "playerId", "referencePlayerId",
                           "damageType")
             .where(F.col("killId").isNotNull() & (F.col("damageType") == "weapon")
                    & F.col("roundTimeMillis").isNotNull())
             .distinct())
    order = [F.col("roundTimeMillis"), F.col("killId"), F.col("playerId"), F.col("referencePlayerId")]
    openings = first_per_key(kills.drop("damageType"), ["match_id", "roundId"], order)
    roles = F.array(
        F.struct(F.col("playerId").alias("player_id"), F.lit(1).alias("k"), F.lit(0).alias("d")),
        F.struct(F.col("referencePlayerId").alias("player_id"), F.lit(0).alias("k"), F.lit(1).alias("d")),
    )
    per_player = (openings.select(F.inline(roles)).where(F.col("player_id").isNotNull())
                  .groupBy("player_id").agg(F.sum("k").cast("bigint").alias("opening_kills"),
                                            F.sum("d").cast("bigint").alias("opening_deaths")))
    return per_player.withColumn(
        "prop", F.col("opening_kills") / (F.col("opening_kills") + F.col("opening_deaths")))


def heavy_killers(kill_feed_rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Killers who make at least ``share`` of all weapon kills of the CSV feed.

    Counts are exact: one partial aggregation per killer, and the total is a
    scalar subquery, so no row or group passes through a single task.
    """
    kills = kill_feed_rows.where(F.col("kill_id").isNotNull() & (F.col("damage_type") == "weapon")
                                 & F.col("killer_id").isNotNull())
    total = kills.agg(F.count(F.lit(1))).scalar()
    per_killer = kills.groupBy("killer_id").agg(F.count(F.lit(1)).alias("kills"))
    return per_killer.where(F.col("kills") >= F.lit(share) * total)
