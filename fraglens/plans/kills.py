"""Kill facts from the two feeds, their reconciliation and feed audits.

* The nested feed: kill events inside match documents, with the victim's
  bought weapon from the same documents' economies.
* The CSV feed: lines of ``kill.csv`` files landed per series, with the
  victim's bought weapon from ``econ.csv`` lines.

Both get the series, both players' teams and names and the weapon lookups by
left joins in which a missing key matches a missing key and duplicate keys
multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.functions.columns import clean_cell, file_name, id_text, lenient_int, lenient_long, parent_dir
from fraglens.operators.relational import key_set_difference, lookup, semi_join

WEAPON_DAMAGE = "weapon"


# ----------------------------------------------------------------- CSV feed

def lines_in_scope(lines: DataFrame, scope_ids: DataFrame, name_part: str) -> DataFrame:
    """Lines of files named like ``*name_part*`` whose parent directory is an in-scope id.

    Directory names are compared with the decimal text of the ids.
    """
    dirs = scope_ids.select(id_text("series_id").alias("__dir")).distinct()
    named = lines.where(file_name("file_path").contains(name_part)).withColumn("__dir", parent_dir("file_path"))
    return semi_join(named, dirs, ["__dir"], null_safe=False)


def csv_weapon_kills(kill_lines: DataFrame) -> DataFrame:
    """Typed weapon kills of raw kill lines (killId present, damage type exactly ``weapon``)."""
    typed = kill_lines.select(
        lenient_long(clean_cell("matchId")).alias("match_id"),
        lenient_long(clean_cell("roundId")).alias("round_id"),
        lenient_int(clean_cell("roundNumber")).alias("round_number"),
        lenient_long(clean_cell("killId")).alias("kill_id"),
        lenient_long(clean_cell("killerId")).alias("killer_id"),
        lenient_long(clean_cell("victimId")).alias("victim_id"),
        F.lower(clean_cell("weapon")).alias("killer_weapon"),
        lenient_long(clean_cell("killerTeamId")).alias("killer_team_id"),
        lenient_long(clean_cell("victimTeamId")).alias("victim_team_id"),
        clean_cell("damageType").alias("__damage"),
        parent_dir("file_path").alias("source_dir"),
    )
    return (typed.where(F.col("kill_id").isNotNull() & (F.col("__damage") == F.lit(WEAPON_DAMAGE)))
            .drop("__damage"))


def csv_purchases(econ_lines: DataFrame) -> DataFrame:
    """Typed purchases of raw economy lines: round_id, player_id, weapon (lower case)."""
    return econ_lines.select(
        lenient_long(clean_cell("roundId")).alias("round_id"),
        lenient_long(clean_cell("playerId")).alias("player_id"),
        F.lower(clean_cell("weapon")).alias("weapon"),
    )


def _name_players_and_teams(facts: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    facts = lookup(facts, players, [("killer_id", "id")], {"killer_ign": "ign"})
    facts = lookup(facts, players, [("victim_id", "id")], {"victim_ign": "ign"})
    facts = lookup(facts, teams, [("killer_team_id", "id")], {"killer_team_name": "name"})
    return lookup(facts, teams, [("victim_team_id", "id")], {"victim_team_name": "name"})


CSV_FACT_COLUMNS = [
    "match_id", "round_id", "round_number", "kill_id", "killer_id", "victim_id", "killer_weapon",
    "killer_team_id", "victim_team_id", "victim_weapon", "series_id", "killer_ign", "victim_ign",
    "killer_team_name", "victim_team_name", "killer_weapon_category", "victim_weapon_category",
]


def csv_kill_facts_with_source(kill_lines: DataFrame, econ_lines: DataFrame, scope_ids: DataFrame,
                               bridge: DataFrame, players: DataFrame, teams: DataFrame,
                               weapons: DataFrame) -> DataFrame:
    """:func:`csv_kill_facts` plus ``source_dir``, the directory each line came from."""
    kills = csv_weapon_kills(lines_in_scope(kill_lines, scope_ids, "kill.csv"))
    purchases = csv_purchases(lines_in_scope(econ_lines, scope_ids, "econ.csv"))
    # The victim's weapon is the one bought that round; round ids are unique
    # across matches, so the round and the player identify the purchase.
    facts = lookup(kills, purchases, [("round_id", "round_id"), ("victim_id", "player_id")],
                   {"victim_weapon": "weapon"}, both_grow=True)
    facts = lookup(facts, bridge, ["match_id"], {"series_id": "series_id"})
    facts = _name_players_and_teams(facts, players, teams)
    facts = lookup(facts, weapons, [("killer_weapon", "weaponName")], {"killer_weapon_category": "weaponCategory"})
    facts = lookup(facts, weapons, [("victim_weapon", "weaponName")], {"victim_weapon_category": "weaponCategory"})
    return facts.select(*CSV_FACT_COLUMNS, "source_dir")


def csv_kill_facts(kill_lines: DataFrame, econ_lines: DataFrame, scope_ids: DataFrame, bridge: DataFrame,
                   players: DataFrame, teams: DataFrame, weapons: DataFrame) -> DataFrame:
    """In-scope weapon kills of the CSV feed with victim weapon, series, names and categories."""
    return csv_kill_facts_with_source(kill_lines, econ_lines, scope_ids, bridge, players, teams,
                                      weapons).drop("source_dir")


# ----------------------------------------------------------------- nested feed

def match_events(match_docs: DataFrame) -> DataFrame:
    """Every event of every document row, with ``match_id`` and the raw field names."""
    return match_docs.select(F.col("id").alias("match_id"), F.inline("events"))


def match_economies(match_docs: DataFrame) -> DataFrame:
    """Every economy entry of every document row, with ``match_id``."""
    return match_docs.select(F.col("id").alias("match_id"), F.inline("economies"))


def match_locations(match_docs: DataFrame) -> DataFrame:
    """Every position sample of every document row, with ``match_id``."""
    return match_docs.select(F.col("id").alias("match_id"), F.inline("locations"))


NESTED_FACT_COLUMNS = [
    "match_id", "round_id", "round_number", "kill_id", "killer_id", "victim_id", "killer_weapon_id",
    "victim_weapon_id", "series_id", "killer_team_id", "victim_team_id", "killer_ign", "victim_ign",
    "killer_team_name", "victim_team_name", "killer_weapon", "killer_weapon_category", "victim_weapon",
    "victim_weapon_category",
]

NESTED_EVENT_FIELDS = ["roundId", "roundNumber", "playerId", "referencePlayerId", "killId", "damageType", "weaponId"]
NESTED_ECONOMY_FIELDS = ["roundId", "playerId", "weaponId"]


def nested_kill_facts(match_docs: DataFrame, bridge: DataFrame, roster: DataFrame, players: DataFrame,
                      teams: DataFrame, weapons: DataFrame) -> DataFrame:
    """In-scope weapon kills of the nested feed with both weapons, teams and names.

    Documents are reduced to the bridged matches before anything is flattened.
    """
    docs = semi_join(match_docs, bridge.select("match_id"), [("id", "match_id")], null_safe=False)
    kills = (match_events(docs)
             .where(F.col("killId").isNotNull() & (F.col("damageType") == F.lit(WEAPON_DAMAGE)))
             .select("match_id", F.col("roundId").alias("round_id"), F.col("roundNumber").alias("round_number"),
                     F.col("killId").alias("kill_id"), F.col("playerId").alias("killer_id"),
                     F.col("referencePlayerId").alias("victim_id"), F.col("weaponId").alias("killer_weapon_id")))
    purchases = match_economies(docs).select("match_id", F.col("roundId").alias("round_id"),
                                             F.col("playerId").alias("player_id"), F.col("weaponId").alias("weapon_id"))
    facts = lookup(kills, purchases, ["match_id", "round_id", ("victim_id", "player_id")],
                   {"victim_weapon_id": "weapon_id"})
    facts = lookup(facts, bridge, ["match_id"], {"series_id": "series_id"})
    facts = lookup(facts, roster, ["series_id", ("killer_id", "player_id")], {"killer_team_id": "team_id"})
    facts = lookup(facts, roster, ["series_id", ("victim_id", "player_id")], {"victim_team_id": "team_id"})
    facts = _name_players_and_teams(facts, players, teams)
    facts = lookup(facts, weapons, [("killer_weapon_id", "weaponId")],
                   {"killer_weapon": "weaponName", "killer_weapon_category": "weaponCategory"})
    facts = lookup(facts, weapons, [("victim_weapon_id", "weaponId")],
                   {"victim_weapon": "weaponName", "victim_weapon_category": "weaponCategory"})
    return facts.select(*NESTED_FACT_COLUMNS)


def reconcile_rounds(csv_facts: DataFrame, nested_facts: DataFrame) -> DataFrame:
    """Rounds with a weapon kill in one feed and none in the other, labelled by feed."""
    return key_set_difference(csv_facts.select("match_id", "round_id"), nested_facts.select("match_id", "round_id"),
                              ["match_id", "round_id"], "csv", "nested")


__all__ = [
    "csv_kill_facts", "csv_kill_facts_with_source", "csv_purchases", "csv_weapon_kills",
    "lines_in_scope", "match_economies", "match_events", "match_locations", "nested_kill_facts",
    "reconcile_rounds",
]
