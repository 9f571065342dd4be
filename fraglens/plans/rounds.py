"""What happens within a round: players left on each side, revenge, survival and shifts of the odds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraglens.functions.columns import columns_matching, lenient_double
from fraglens.operators.iterative import cut_lineage
from fraglens.operators.relational import first_per_key, join_on, last_per_key, lookup, semi_join

REMAINING_EVENT_FIELDS = ["roundId", "roundNumber", "roundTimeMillis", "eventType", "playerId", "referencePlayerId",
                          "killId", "bombId"]
TRADE_EVENT_FIELDS = ["roundId", "roundTimeMillis", "eventType", "playerId", "referencePlayerId"]
ODDS_EVENT_FIELDS = "*"  # repeated actions are told apart from different ones by all of their fields


def match_sides(series_docs: DataFrame, purchases: DataFrame) -> DataFrame:
    """Distinct match_id, side (1 or 2) and player_id of listed players who bought anything in the match."""
    listed = (series_docs.select(F.explode("matches").alias("m"), F.array_distinct("playerStats").alias("stats"))
              .select(F.col("m.id").alias("match_id"), F.inline("stats"))
              .where(F.col("teamNumber").isin(1, 2))
              .select("match_id", F.col("teamNumber").alias("side"), F.col("playerId").alias("player_id")).distinct())
    return semi_join(listed, purchases, ["match_id", ("player_id", "playerId")], null_safe=False)


def players_remaining(events: DataFrame, sides: DataFrame) -> DataFrame:
    """Every action with the players each side still had just before it.

    A player is out after their first timed death of the round; actions at one
    instant see equal counts.  A side without players, or an action without a
    round or time, has NULL counts.  A round's deaths travel as one short
    list, at most one entry per player and side.
    """
    squads = sides.groupBy("match_id").agg(*(F.count_if(F.col("side") == s).alias(f"__squad{s}") for s in (1, 2)))
    first_deaths = (events.where((F.col("eventType") == "kill") & F.col("roundTimeMillis").isNotNull())
                    .groupBy("match_id", "roundId", F.col("referencePlayerId").alias("player_id"))
                    .agg(F.min("roundTimeMillis").alias("at")))
    deaths = join_on(first_deaths, sides, ["match_id", "player_id"], "inner", null_safe=False).groupBy(
        "match_id", "roundId").agg(F.collect_list(F.struct("side", "at")).alias("__deaths"))
    placed = join_on(join_on(events, squads, ["match_id"], "left", null_safe=False), deaths, ["match_id", "roundId"], "left",
                     null_safe=False)

    def left(side: int):
        squad = F.when(F.col(f"__squad{side}") > 0, F.col(f"__squad{side}"))
        out = F.size(F.filter(F.coalesce("__deaths", F.array()),
                              lambda d: (d["side"] == side) & (d["at"] < F.col("roundTimeMillis"))))
        return F.when(F.col("roundId").isNotNull() & F.col("roundTimeMillis").isNotNull(), squad - out).cast("bigint")

    return placed.select(
        "match_id", F.col("roundId").alias("round_id"), F.col("roundNumber").alias("round_number"),
        F.col("roundTimeMillis").alias("round_time_millis"), F.col("eventType").alias("event_type"),
        F.col("playerId").alias("player_id"), F.col("referencePlayerId").alias("reference_player_id"),
        F.col("killId").alias("kill_id"), F.col("bombId").alias("bomb_id"), left(1).alias("team1_remaining"),
        left(2).alias("team2_remaining")).withColumn("differential", F.col("team1_remaining") - F.col("team2_remaining"))


def _kills_of_others(events: DataFrame) -> DataFrame:
    """Distinct kills with a known round, time, killer and victim, without self-kills."""
    kill = ["match_id", "roundId", "roundTimeMillis", "playerId", "referencePlayerId"]
    return (events.where(F.col("eventType") == "kill").select(*kill).dropna()
            .where(F.col("playerId") != F.col("referencePlayerId")).distinct())


def trade_kills(events: DataFrame, window_millis: int = 5000) -> DataFrame:
    """Per player: deaths, those avenged within ``window_millis``, and own kills that avenged one.

    A kill is avenged when its killer dies in the same round, later but within
    the window.  Each player's kills and deaths of a round stand in one
    timeline, so a range window finds both without joining kills to kills.
    """
    kills = _kills_of_others(events)
    sides = F.array(F.struct(F.col("playerId").alias("who"), F.col("referencePlayerId").alias("player_id"), F.lit(True).alias("killed")),
                    F.struct(F.col("referencePlayerId").alias("who"), F.col("playerId").alias("player_id"), F.lit(False).alias("killed")))
    timeline = Window.partitionBy("match_id", "roundId", "who").orderBy("roundTimeMillis")
    dies_after = F.coalesce(F.bool_or(~F.col("killed")).over(timeline.rangeBetween(1, window_millis)), F.lit(False))
    killed_before = F.coalesce(F.bool_or("killed").over(timeline.rangeBetween(-window_millis, -1)), F.lit(False))
    seen = kills.select("match_id", "roundId", "roundTimeMillis", F.inline(sides)).select(
        "player_id", "killed", dies_after.alias("dies_after"), killed_before.alias("killed_before"))
    return seen.groupBy("player_id").agg(
        F.count_if("killed").alias("deaths"), F.count_if(F.col("killed") & F.col("dies_after")).alias("traded_deaths"),
        F.count_if(~F.col("killed") & F.col("killed_before")).alias("trade_kills")).withColumn(
        "traded_share", F.try_divide("traded_deaths", "deaths"))


def revenge_chains(events: DataFrame) -> DataFrame:
    """The longest chain of every round in which each killer is the next victim, later in the round.

    Step n finds the kills that end a chain of n.  Such a kill lets every later
    killer of its own killer go on, and of a killer's several kills the first
    leaves most room; so each step is one minimum and one join, and there are as
    many steps as the longest chain has kills.  Per round, the end of a longest
    chain is given: the earliest one, then the one with the smallest killer id.
    """
    kills = cut_lineage(_kills_of_others(events))
    found, ends, length = [], kills, 0
    while not length or not ends.isEmpty():
        length += 1
        found.append(first_per_key(ends, ["match_id", "roundId"], [F.col("roundTimeMillis"), F.col("playerId")])
                     .withColumn("kills", F.lit(length).cast("bigint")))
        since = ends.groupBy("match_id", "roundId", F.col("playerId").alias("referencePlayerId")).agg(
            F.min("roundTimeMillis").alias("since"))
        ends = cut_lineage(kills.join(since, ["match_id", "roundId", "referencePlayerId"])
                           .where(F.col("roundTimeMillis") > F.col("since")).select(*kills.columns))
    longest = found[0]
    for more in found[1:]:
        longest = longest.unionByName(more)
    return last_per_key(longest, ["match_id", "roundId"], [F.col("kills")]).select(
        "match_id", F.col("roundId").alias("round_id"), "kills", F.col("roundTimeMillis").alias("ended_at_millis"),
        F.col("playerId").alias("last_killer_id"))


def player_survival_curves(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each player's Kaplan-Meier curve: the chance of being alive after every time at which they ever died.

    A player takes part in the rounds they bought in.  A round that they
    survive counts as observed until its last timed action; rounds in which
    neither death nor end has a time are left out.  Player-rounds are first
    counted per player and time, so a curve is computed over distinct times.
    """
    rounds = ["match_id", "roundId"]
    played = purchases.select(*rounds, "playerId").dropna().distinct()
    deaths = events.where(F.col("eventType") == "kill").groupBy(*rounds, F.col("referencePlayerId").alias("playerId")).agg(
        F.min("roundTimeMillis").alias("died"), F.lit(True).alias("dead"))
    ends = events.groupBy(*rounds).agg(F.max("roundTimeMillis").alias("over"))
    seen = played.join(deaths, [*rounds, "playerId"], "left").join(ends, rounds, "left")
    until = F.when(F.col("dead"), F.col("died")).otherwise(F.col("over"))
    per_time = (seen.select(F.col("playerId").alias("player_id"), until.alias("round_time_millis"), "dead")
                .where(F.col("round_time_millis").isNotNull()).groupBy("player_id", "round_time_millis")
                .agg(F.count("dead").alias("deaths"), F.count(F.lit(1)).alias("leaving")))
    later = Window.partitionBy("player_id").orderBy(F.desc("round_time_millis"))
    earlier = Window.partitionBy("player_id").orderBy("round_time_millis")
    at_risk = per_time.withColumn("at_risk", F.sum("leaving").over(later)).where(F.col("deaths") > 0)
    return at_risk.select("player_id", "round_time_millis", "at_risk", "deaths",
                          F.product(1 - F.col("deaths") / F.col("at_risk")).over(earlier).alias("survival"))


def listed_sides(series_docs: DataFrame) -> DataFrame:
    """match_id, player_id and side (1 or 2) of all players that series documents list on one side only."""
    listed = (series_docs.select(F.explode("matches").alias("m"), F.array_distinct("playerStats").alias("stats"))
              .select(F.col("m.id").alias("match_id"), F.inline("stats")).where(F.col("teamNumber").isin(1, 2)))
    return listed.groupBy("match_id", F.col("playerId").alias("player_id")).agg(
        F.min("teamNumber").alias("side"), F.max("teamNumber").alias("other")).where("side = other").drop("other")


def _swapped(round_number: Column) -> Column:
    """Whether the sides have changed places since the first round: at half-time, and then in every odd extra round."""
    return F.when(round_number <= 12, False).when(round_number <= 24, True).otherwise(round_number % 2 == 1)


def win_probability_added(events: DataFrame, series_docs: DataFrame, players: DataFrame) -> DataFrame:
    """How much each player's actions raised their own side's chance to win the round, summed over all actions.

    The odds are those of the attackers, but nothing says who attacks.  Bombs do:
    only attackers plant and only defenders defuse.  Every bomb action of a match
    votes on who attacked first, and the rounds in which sides change places do
    the rest; a match without a bomb follows the majority of all matches.  An
    action counts if its player, round number and both odds are known and its
    player is listed on one side.  Odds may arrive as text.  Repeated actions count once.  A player's own
    side also loses: team kills, and trades that leave it worse off, are negative.
    """
    sides = listed_sides(series_docs)
    events = events.withColumns({odds: lenient_double(odds) for odds in columns_matching(events, "probability")})
    actions = join_on(events.distinct().where(F.col("roundNumber").isNotNull()), sides, ["match_id", ("playerId", "player_id")],
                      "inner", null_safe=False)
    swapped = _swapped(F.col("roundNumber"))
    attacks = F.when(F.col("eventType") == "plant", True).when(F.col("eventType") == "defuse", False)
    first_side_began = ((F.col("side") == 1) == attacks) != swapped
    votes = actions.where(attacks.isNotNull()).select("match_id", F.when(first_side_began, 1).otherwise(-1).alias("vote"))
    per_match = votes.groupBy("match_id").agg(F.sum("vote").alias("votes"))
    decided = lookup(actions, per_match, ["match_id"], {"votes": "votes"}, null_safe=False)
    decided = decided.withColumn("votes", F.when(F.coalesce("votes", F.lit(0)) != 0, F.col("votes")).otherwise(
        votes.agg(F.sum("vote")).scalar()))
    attacking = ((F.col("side") == 1) == (F.col("votes") > 0)) != swapped
    change = F.col("attackingWinProbabilityAfter") - F.col("attackingWinProbabilityBefore")
    added = decided.where((F.col("votes") != 0) & change.isNotNull()).groupBy(F.col("playerId").alias("player_id")).agg(
        F.count(F.lit(1)).alias("actions"), F.sum(F.when(attacking, change).otherwise(-change)).alias("win_probability_added"))
    return lookup(added, players, [("player_id", "id")], {"ign": "ign"}).select(
        "player_id", "ign", "actions", "win_probability_added")
