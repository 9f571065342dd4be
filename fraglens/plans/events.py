"""Match documents: flat action, purchase and position tables and their analyses.

A match document holds three child tables: in-round actions (kills, plants,
defuses), each player's purchase per round, and position samples taken at the
instants of actions.  Flattening tags every child row with the document id; a
repeated document repeats its rows, and a missing or empty child list gives no
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraglens.functions.columns import clean_names, snake_case_type
from fraglens.operators.relational import first_per_key, join_on, lookup, nulls_last, semi_join, share_of_group


# ----------------------------------------------------------------- flat tables

def _require_ids(match_docs: DataFrame) -> DataFrame:
    """Fail the whole run on a document without an id instead of dropping it."""
    return match_docs.withColumn(
        "id", F.when(F.col("id").isNull(), F.raise_error(F.lit("match document without id")))
        .otherwise(F.col("id")))


def _flatten_snake(match_docs: DataFrame, child: str) -> DataFrame:
    """One row per element of ``child`` with ``match_id`` and snake-cased field names.

    The rename is a cast of the array to the same element type with new field
    names, applied by position, so it works for any subset of fields read.
    """
    element = match_docs.schema[child].dataType.elementType
    renamed = snake_case_type(element)
    names = clean_names(f.name for f in element.fields)
    return (match_docs.select(F.col("id").alias("match_id"), F.col(child).cast(T.ArrayType(renamed)).alias("__c"))
            .select("match_id", F.inline("__c"))
            .select("match_id", *names))


def actions_table(match_docs: DataFrame) -> DataFrame:
    """Every action of every document, with snake-case names; a document without id fails."""
    return _flatten_snake(_require_ids(match_docs), "events")


def purchases_table(match_docs: DataFrame) -> DataFrame:
    """Every purchase (economy entry) of every document, with snake-case names."""
    return _flatten_snake(_require_ids(match_docs), "economies")


def samples_table(match_docs: DataFrame) -> DataFrame:
    """Every position sample of every document, with snake-case names."""
    return _flatten_snake(_require_ids(match_docs), "locations")


# ----------------------------------------------------------------- enrichment

ENRICHED_COLUMNS = [
    "match_id", "round_id", "round_number", "round_time_millis", "player_id", "reference_player_id", "kill_id",
    "bomb_id", "event_type", "weapon_id", "ability", "agent_id", "score", "economy_weapon_id", "armor_id",
    "loadout_value", "location_x", "location_y", "view_radians",
]

ENRICH_EVENT_FIELDS = ["roundId", "roundNumber", "roundTimeMillis", "playerId", "referencePlayerId", "killId",
                       "bombId", "eventType", "weaponId", "ability"]
ENRICH_ECONOMY_FIELDS = ["roundId", "roundNumber", "playerId", "agentId", "score", "weaponId", "armorId",
                         "loadoutValue"]
ENRICH_LOCATION_FIELDS = ["roundNumber", "roundTimeMillis", "playerId", "locationX", "locationY", "viewRadians"]


def enriched_events(match_docs: DataFrame) -> DataFrame:
    """Every action with its actor's loadout that round and position at that instant.

    Two left joins on the flattened children, missing keys matching; the
    position must be taken at exactly the action's instant.  Each matching
    purchase or sample gives its own row.
    """
    actions = actions_table(match_docs).select(*[c for c in ENRICHED_COLUMNS[:11]])
    purchases = purchases_table(match_docs).select(
        "match_id", "round_id", "round_number", "player_id", "agent_id", "score",
        F.col("weapon_id").alias("economy_weapon_id"), "armor_id", "loadout_value")
    samples = samples_table(match_docs).select(
        "match_id", "round_number", "round_time_millis", "player_id", "location_x", "location_y", "view_radians")
    with_loadout = join_on(actions, purchases, ["match_id", "round_id", "round_number", "player_id"], "left")
    placed = join_on(with_loadout, samples, ["match_id", "round_number", "round_time_millis", "player_id"], "left")
    return placed.select(*ENRICHED_COLUMNS)


NEAREST_EVENT_FIELDS = ["roundId", "roundNumber", "roundTimeMillis", "eventType", "playerId", "killId", "bombId"]


def nearest_position_samples(match_docs: DataFrame) -> DataFrame:
    """Every action with its actor's position at the nearest moment of the round at which they were sampled.

    Actions and samples of a player's round stand in one timeline, where the last
    sample up to an action and the first one after it are carried along; no
    action is paired with all samples.  Of several samples at one instant the
    smallest position counts, and of two equally near ones the earlier.

    The timeline is shuffled once, by the player's round, and sorted once:
    the choice among samples of an instant and the search use the same order.
    """
    keys = ["match_id", "round_number", "player_id"]
    actions = actions_table(match_docs)
    placeable = F.lit(True)
    for c in (*keys, "round_time_millis"):
        placeable &= F.col(c).isNotNull()
    position = ["location_x", "location_y", "view_radians"]
    samples = samples_table(match_docs).where(placeable).select(*keys, "round_time_millis", *position)
    # A number of its own keeps every action; samples have none, so those of an instant form one group, ahead of its actions.
    events = actions.where(placeable).withColumn("action", F.monotonically_increasing_id()).unionByName(
        samples, allowMissingColumns=True).repartition(*keys)
    timeline = first_per_key(events, [*keys, "round_time_millis", "action"], [x for c in position for x in nulls_last(c)])
    timeline = timeline.withColumn("sample", F.when(F.col("action").isNull(), F.struct(F.col("round_time_millis").alias("at"), *position)))
    order = Window.partitionBy(*keys).orderBy("round_time_millis", "action")
    before = F.last("sample", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first("sample", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    now = F.col("round_time_millis")
    earlier = F.col("after").isNull() | (now - F.col("before.at") <= F.col("after.at") - now)
    nearest = F.when(F.col("before").isNotNull() & earlier, F.col("before")).otherwise(F.col("after"))
    placed = timeline.withColumns({"before": before, "after": after}).where(F.col("action").isNotNull()).withColumn("nearest", nearest)
    rest = actions.where(~placeable).withColumn("nearest", F.lit(None).cast(placed.schema["nearest"].dataType))
    return placed.select(*actions.columns, "nearest").unionByName(rest).select(
        "match_id", "round_id", "round_number", "round_time_millis", "event_type", "player_id", "kill_id", "bomb_id",
        *(F.col(f"nearest.{c}").alias(c) for c in position), (F.col("nearest.at") - now).alias("gap_millis"))


def scoped_documents(match_docs: DataFrame, bridge: DataFrame) -> DataFrame:
    """Documents of matches some in-scope series lists, each once, so that only these are flattened."""
    return semi_join(match_docs, bridge.select("match_id"), [("id", "match_id")], null_safe=False)


def weapon_mismatch(enriched: DataFrame) -> DataFrame:
    """Per action type, actions whose weapon differs from the weapon bought that round.

    A missing weapon on either side is not a mismatch.
    """
    return (enriched.where(F.col("weapon_id") != F.col("economy_weapon_id"))
            .groupBy("event_type").agg(F.count(F.lit(1)).alias("n")))


# ----------------------------------------------------------------- per-match stats

def player_match_box_scores(events: DataFrame) -> DataFrame:
    """Per match and player: kills, deaths, plants and defuses over distinct events.

    ``events`` are flattened actions with raw field names and ``match_id``.
    """
    distinct = events.distinct()
    roles = F.array(
        F.struct(F.col("playerId").alias("player_id"),
                 (F.col("eventType") == "kill").cast("int").alias("k"), F.lit(0).alias("d"),
                 (F.col("eventType") == "plant").cast("int").alias("p"),
                 (F.col("eventType") == "defuse").cast("int").alias("f")),
        F.struct(F.col("referencePlayerId").alias("player_id"), F.lit(0).alias("k"),
                 (F.col("eventType") == "kill").cast("int").alias("d"), F.lit(0).alias("p"), F.lit(0).alias("f")),
    )
    parts = distinct.select("match_id", F.inline(roles)).where(F.col("player_id").isNotNull())
    return parts.groupBy("match_id", "player_id").agg(
        F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("kills"),
        F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("deaths"),
        F.coalesce(F.sum("p"), F.lit(0)).cast("bigint").alias("plants"),
        F.coalesce(F.sum("f"), F.lit(0)).cast("bigint").alias("defuses"))


def round_team_economy(economies: DataFrame, series_docs: DataFrame) -> DataFrame:
    """Per round and side: players who bought and the summed loadout value.

    A match belongs to every series whose document lists it; a player's side
    in that series is each side the series' documents list them on.
    """
    purchases = economies.select("match_id", "roundId", "playerId", "loadoutValue", "agentId", "roundNumber",
                                 "score", "weaponId", "armorId").distinct()
    bridge = (series_docs.select(F.col("id").alias("series_id"), F.explode("matches").alias("m"))
              .select("series_id", F.col("m.id").alias("match_id")).where(F.col("match_id").isNotNull()).distinct())
    sides = (series_docs.select(F.col("id").alias("series_id"), F.inline("playerStats"))
             .select("series_id", F.col("playerId").alias("playerId"), F.col("teamNumber").alias("team_number"))
             .where(F.col("team_number").isNotNull()).distinct())
    placed = join_on(purchases, bridge, ["match_id"], "inner", null_safe=False)
    placed = join_on(placed, sides, ["series_id", "playerId"], "inner")
    return placed.groupBy(F.col("match_id"), F.col("roundId").alias("round_id"), "series_id", "team_number").agg(
        F.count_distinct("playerId").alias("players"),
        F.coalesce(F.sum("loadoutValue"), F.lit(0)).cast("bigint").alias("loadout_value"))


def agent_usage(economies: DataFrame) -> DataFrame:
    """How often each agent is played: player-rounds, distinct players, distinct matches."""
    return economies.groupBy(F.col("agentId").alias("agent_id")).agg(
        F.count(F.lit(1)).alias("player_rounds"),
        F.count_distinct("playerId").alias("players"),
        F.count_distinct("match_id").alias("matches"))


def weapon_buy_shares(economies: DataFrame, weapons: DataFrame) -> DataFrame:
    """How often each weapon is the one bought, with its share of all purchases."""
    counts = economies.groupBy(F.col("weaponId").alias("weapon_id")).agg(F.count(F.lit(1)).alias("n"))
    shared = share_of_group(counts, "n", [])
    named = lookup(shared, weapons, [("weapon_id", "weaponId")], {"weapon": "weaponName"}, null_safe=False)
    return named.select("weapon_id", "weapon", "n", "prop")


def location_grid_counts(samples: DataFrame, cell: float = 500) -> DataFrame:
    """Position samples per square cell of side ``cell``, with distinct players."""
    placed = samples.where(F.col("locationX").isNotNull() & F.col("locationY").isNotNull()).select(
        F.floor(F.col("locationX") / F.lit(cell)).cast("bigint").alias("cell_x"),
        F.floor(F.col("locationY") / F.lit(cell)).cast("bigint").alias("cell_y"), "playerId")
    return placed.groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("n"),
                                                    F.count_distinct("playerId").alias("players"))


# ----------------------------------------------------------------- distances

def _distance(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    return F.sqrt(F.pow(ax - bx, 2) + F.pow(ay - by, 2))


def duel_distances(events: DataFrame, samples: DataFrame) -> DataFrame:
    """Killer-to-victim distance at the instant of every weapon kill.

    Samples join on match, round number, instant and player with ordinary
    equality (missing keys never match); a kill without a sample keeps a row
    with that side missing.
    """
    kills = (events.where(F.col("killId").isNotNull() & (F.col("damageType") == "weapon"))
             .select("match_id", F.col("roundId").alias("round_id"), F.col("roundNumber").alias("round_number"),
                     F.col("roundTimeMillis").alias("round_time_millis"), F.col("killId").alias("kill_id"),
                     F.col("playerId").alias("killer_id"), F.col("referencePlayerId").alias("victim_id"),
                     F.col("weaponId").alias("weapon_id")))
    pos = samples.select("match_id", F.col("roundNumber").alias("round_number"),
                         F.col("roundTimeMillis").alias("round_time_millis"), F.col("playerId").alias("player_id"),
                         F.col("locationX").alias("x"), F.col("locationY").alias("y"))
    killer = pos.select("match_id", "round_number", "round_time_millis", F.col("player_id").alias("killer_id"),
                        F.col("x").alias("killer_x"), F.col("y").alias("killer_y"))
    victim = pos.select("match_id", "round_number", "round_time_millis", F.col("player_id").alias("victim_id"),
                        F.col("x").alias("victim_x"), F.col("y").alias("victim_y"))
    keyed = ["match_id", "round_number", "round_time_millis"]
    out = join_on(kills, killer, [*keyed, "killer_id"], "left", null_safe=False)
    out = join_on(out, victim, [*keyed, "victim_id"], "left", null_safe=False)
    out = out.withColumn("distance", _distance(F.col("killer_x"), F.col("killer_y"),
                                               F.col("victim_x"), F.col("victim_y")))
    return out.select("match_id", "round_id", "kill_id", "killer_id", "victim_id", "round_time_millis",
                      "killer_x", "killer_y", "victim_x", "victim_y", "distance", "weapon_id")


def distance_band_duel_rates(nested_facts: DataFrame, distances: DataFrame, weapons=("phantom", "vandal"),
                             band_width: float = 1000) -> DataFrame:
    """Win share of each chosen weapon per distance band of rifle-against-rifle duels."""
    chosen = list(weapons)
    duels = nested_facts.where(F.col("killer_weapon").isin(chosen) & F.col("victim_weapon").isin(chosen)).select(
        "match_id", "kill_id", "killer_weapon", "victim_weapon")
    dist = distances.where(F.col("distance").isNotNull()).select("match_id", "kill_id", "distance")
    banded = join_on(duels, dist, ["match_id", "kill_id"], "inner", null_safe=False).withColumn(
        "band", F.floor(F.col("distance") / F.lit(band_width)).cast("bigint"))
    roles = F.array(F.struct(F.col("killer_weapon").alias("weapon"), F.lit(1).alias("w")),
                    F.struct(F.col("victim_weapon").alias("weapon"), F.lit(0).alias("w")))
    out = banded.select("band", F.inline(roles)).groupBy("band", "weapon").agg(
        F.sum("w").cast("bigint").alias("wins"), F.count(F.lit(1)).alias("total"))
    return out.where(F.col("total") > 0).withColumn("prop", F.col("wins") / F.col("total"))


QUANTILE_ACCURACY = 10_000


def _quartiles(df: DataFrame, group: Column, value: str, cast: str) -> DataFrame:
    q = F.percentile_approx(F.col(value), [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    out = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return out.select(out.columns[0], "n", *[F.col("__q")[i].cast(cast).alias(name)
                                              for i, name in enumerate(["q25", "q50", "q75"])])


def approx_duel_distance_quantiles(distances: DataFrame) -> DataFrame:
    """Approximate quartiles of killer-to-victim distance per weapon used."""
    return _quartiles(distances.where(F.col("distance").isNotNull()), F.col("weapon_id"), "distance", "double")


def approx_kill_time_quantiles(events: DataFrame) -> DataFrame:
    """Approximate quartiles of kill time within the round, per damage type."""
    kills = events.where((F.col("eventType") == "kill") & F.col("roundTimeMillis").isNotNull())
    return _quartiles(kills, F.col("damageType").alias("damage_type"), "roundTimeMillis", "bigint")
