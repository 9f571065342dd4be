"""Every analysis as a job: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the input tables as ``<name>.parquet``.  A job reads what
it needs with declared schemas and returns a lazy DataFrame; the caller shows,
collects or writes it.  Parameters keep the defaults of the analyses; call the
plan functions in :mod:`fraglens.plans` directly to change them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.functions.columns import file_name
from fraglens.plans import (
    audits,
    catalogue,
    collection,
    duels,
    events,
    kills,
    landing,
    lineups,
    ratings,
    rosters,
    rounds,
)
from fraglens.operators.relational import key_set_difference
from fraglens.sources import feeds
from fraglens.session import scratch_path
from fraglens.sources.landing import land_series
from fraglens.sources.sinks import Releases, merged, write_table
from fraglens.sources.tables import MatchTables, source_order
from fraglens.streaming import jobs as streaming


class Season:
    """Shared pieces of the season analyses over one set of tables.

    Scope, bridge, roster and kill facts are built once per job, so a job that
    needs several of them plans each exactly once.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, scope: DataFrame | None = None,
                 landing_root: str | None = None):
        self.t = MatchTables(spark, tables_dir, landing_root)
        self._scope = scope

    @cached_property
    def scope(self) -> DataFrame:
        if self._scope is not None:
            return self._scope
        return catalogue.season_scope(self.t.series, self.t.tournaments, self.t.regions)

    @cached_property
    def scope_ids(self) -> DataFrame:
        return catalogue.scope_ids(self.scope)

    @cached_property
    def bridge(self) -> DataFrame:
        return rosters.series_matches(self.t.series_docs, self.scope_ids)

    @cached_property
    def roster(self) -> DataFrame:
        return rosters.series_roster(self.t.series_docs, self.scope_ids)

    @cached_property
    def csv_facts_with_source(self) -> DataFrame:
        return kills.csv_kill_facts_with_source(self.t.kill_rows, self.t.econ_rows, self.scope_ids, self.bridge,
                                                self.t.players, self.t.teams, self.t.weapons)

    @cached_property
    def csv_facts(self) -> DataFrame:
        return self.csv_facts_with_source.drop("source_dir")

    @cached_property
    def nested_facts(self) -> DataFrame:
        docs = self.t.match_docs_with(events=kills.NESTED_EVENT_FIELDS, economies=kills.NESTED_ECONOMY_FIELDS)
        return kills.nested_kill_facts(docs, self.bridge, self.roster, self.t.players, self.t.teams, self.t.weapons)


def _events(t: MatchTables, fields) -> DataFrame:
    return kills.match_events(t.match_docs_with(events=fields))


def _economies(t: MatchTables, fields) -> DataFrame:
    return kills.match_economies(t.match_docs_with(economies=fields))


def _kill_feed(t: MatchTables) -> DataFrame:
    return feeds.kill_feed(t.kill_rows).good


def _written(df: DataFrame, purpose: str, output: str | None, partition_by: list[str] | None = None) -> DataFrame:
    """``df`` written to the new folder ``output`` (default: one in the shared checkpoint folder) and read back."""
    path = output or scratch_path(df.sparkSession, purpose)
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def _split_feed(tables: feeds.FeedTables, purpose: str, output: str | None, partition_by: list[str] | None) -> DataFrame:
    """Write a feed's typed lines to ``<output>/lines`` and its unparseable ones to ``<output>/quarantine``."""
    root = output or scratch_path(tables.good.sparkSession, purpose)
    _written(tables.quarantine, purpose, f"{root}/quarantine")
    return _written(tables.good, purpose, f"{root}/lines", partition_by)


# ----------------------------------------------------------------- catalogue

def main_event_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MatchTables(spark, tables_dir)
    return catalogue.main_event_catalogue(t.series, t.tournaments)


def regional_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MatchTables(spark, tables_dir)
    return catalogue.regional_catalogue(t.series, t.tournaments, t.regions)


def catalogue_outside_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MatchTables(spark, tables_dir)
    return catalogue.catalogue_outside_regions(t.series, t.tournaments, t.regions)


def season_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MatchTables(spark, tables_dir)
    return catalogue.season_scope(t.series, t.tournaments, t.regions)


def series_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MatchTables(spark, tables_dir)
    return catalogue.series_per_region(catalogue.regional_catalogue(t.series, t.tournaments, t.regions))


def duplicate_series_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue.duplicate_series_ids(MatchTables(spark, tables_dir).series)


def catalogue_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version the catalogue has held of each series, and when it was valid."""
    return catalogue.catalogue_history(MatchTables(spark, tables_dir).series)


def team_pair_meetings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue.team_pair_meetings(MatchTables(spark, tables_dir).series)


def catalogue_document_team_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MatchTables(spark, tables_dir)
    return catalogue.catalogue_document_team_conflicts(t.series, t.series_docs)


# ----------------------------------------------------------------- series documents

def series_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rosters.series_teams(MatchTables(spark, tables_dir).series_docs)


def series_teams_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rosters.series_teams_wide(MatchTables(spark, tables_dir).series_docs)


def series_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Season(spark, tables_dir).roster


def series_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Season(spark, tables_dir).bridge


def last_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Season(spark, tables_dir)
    return rosters.last_team(s.roster, s.t.players, s.t.teams)


def latest_team_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rosters.latest_team_rosters(MatchTables(spark, tables_dir).series_docs)


def player_team_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's career as a sequence of stays with teams."""
    return rosters.player_team_history(MatchTables(spark, tables_dir).series_docs)


def players_on_both_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rosters.players_on_both_sides(MatchTables(spark, tables_dir).series_docs)


def player_series_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rosters.player_series_counts(Season(spark, tables_dir).roster)


def approx_distinct_players_per_tournament(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MatchTables(spark, tables_dir)
    return rosters.approx_distinct_players_per_tournament(t.series_docs, catalogue.first_series_rows(t.series))


def shared_tournament_players(spark: SparkSession, tables_dir: str, output: str | None = None,
                              earlier: str | None = None) -> DataFrame:
    """How many players any two tournaments share, estimated from one stored summary per tournament.

    The summaries of the documents under ``tables_dir`` are written to the new
    folder ``output``, merged with those that a former run left in ``earlier``;
    documents summarised then are not read again.
    """
    t = MatchTables(spark, tables_dir)
    found = lineups.tournament_summaries(rosters.tournament_of_documents(t.series_docs, catalogue.first_series_rows(t.series)))
    if earlier:
        found = lineups.merged_summaries(found, spark.read.parquet(earlier))
    return lineups.shared_tournament_players(_written(found, "tournament_summaries", output))


# ----------------------------------------------------------------- kill facts and duels

def csv_kill_facts(spark: SparkSession, tables_dir: str, output: str | None = None,
                   landing_root: str | None = None) -> DataFrame:
    """Kill facts from the tables of landed lines, or straight from the CSV files under ``landing_root``."""
    return _written(Season(spark, tables_dir, landing_root=landing_root).csv_facts, "csv_kill_facts", output)


def nested_kill_facts(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    return _written(Season(spark, tables_dir).nested_facts, "nested_kill_facts", output)


def reconcile_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Season(spark, tables_dir)
    return kills.reconcile_rounds(s.csv_facts, s.nested_facts)


def duel_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duels.duel_win_rates(Season(spark, tables_dir).csv_facts)


def ranked_duelists(spark: SparkSession, tables_dir: str, min_total: int = duels.DEFAULT_MIN_TOTAL,
                    limit: int = duels.DEFAULT_LIMIT) -> DataFrame:
    """The duel leaderboard, computed but not written."""
    s = Season(spark, tables_dir)
    rates = duels.duel_win_rates(s.csv_facts)
    return duels.duel_leaderboard(rates, rosters.last_team(s.roster, s.t.players, s.t.teams), min_total, limit)


def duel_leaderboard(spark: SparkSession, tables_dir: str, min_total: int = duels.DEFAULT_MIN_TOTAL,
                     limit: int = duels.DEFAULT_LIMIT, output: str | None = None) -> DataFrame:
    return _written(ranked_duelists(spark, tables_dir, min_total, limit), "duel_leaderboard", output)


def weapon_category_duel_leaderboard(spark: SparkSession, tables_dir: str, category: str = duels.DEFAULT_DUEL_CATEGORY,
                                     min_total: int = duels.DEFAULT_MIN_TOTAL,
                                     limit: int = duels.DEFAULT_LIMIT) -> DataFrame:
    s = Season(spark, tables_dir)
    return duels.weapon_category_duel_leaderboard(
        s.csv_facts, rosters.last_team(s.roster, s.t.players, s.t.teams), category, min_total, limit)


def rifle_duel_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duels.rifle_duel_win_rates(Season(spark, tables_dir).csv_facts)


def nested_duel_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duels.player_win_rates(duels.duels_by_weapon(Season(spark, tables_dir).nested_facts))


def team_duel_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duels.team_duel_win_rates(Season(spark, tables_dir).csv_facts)


def head_to_head_duels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duels.head_to_head_duels(Season(spark, tables_dir).csv_facts)


def weapon_matchup_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duels.weapon_matchup_rates(Season(spark, tables_dir).csv_facts)


def kills_above_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Season(spark, tables_dir)
    return duels.kills_above_expected(s.csv_facts, s.t.players)


def player_weapon_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duels.player_weapon_usage(Season(spark, tables_dir).csv_facts)


def weapon_kill_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duels.weapon_kill_counts(Season(spark, tables_dir).csv_facts)


def duel_win_rates_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MatchTables(spark, tables_dir)
    ids = catalogue.any_region_scope(t.series, t.tournaments, t.regions)
    s = Season(spark, tables_dir, scope=ids)
    regions = catalogue.series_region_of_first_row(t.series, t.tournaments, t.regions)
    return duels.duel_win_rates_by_region(s.csv_facts_with_source, regions)


def opening_duels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MatchTables(spark, tables_dir)
    fields = ["roundId", "roundTimeMillis", "killId", "playerId", "referencePlayerId", "damageType"]
    return duels.opening_duels(_events(t, fields))


def approx_heavy_killers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duels.heavy_killers(_kill_feed(MatchTables(spark, tables_dir)))


# ----------------------------------------------------------------- match documents

def match_events_table(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The flat actions; purchases and position samples are written beside them."""
    docs = MatchTables(spark, tables_dir).match_docs
    root = output or scratch_path(spark, "match_events")
    _written(kills.match_economies(docs), "match_events", f"{root}/purchases")
    _written(kills.match_locations(docs), "match_events", f"{root}/samples")
    return _written(events.actions_table(docs), "match_events", f"{root}/actions")


def _enrichable(t: MatchTables) -> DataFrame:
    return t.match_docs_with(events=events.ENRICH_EVENT_FIELDS, economies=events.ENRICH_ECONOMY_FIELDS,
                             locations=events.ENRICH_LOCATION_FIELDS)


def enriched_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.enriched_events(_enrichable(MatchTables(spark, tables_dir)))


def scoped_enriched_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Season(spark, tables_dir)
    return events.enriched_events(events.scoped_documents(_enrichable(s.t), s.bridge))


def weapon_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.weapon_mismatch(enriched_events(spark, tables_dir))


def player_match_box_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.player_match_box_scores(_events(MatchTables(spark, tables_dir), "*"))


def round_team_economy(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MatchTables(spark, tables_dir)
    return events.round_team_economy(_economies(t, "*"), t.series_docs)


def players_remaining(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every in-round action with the players each side still had at that moment."""
    t = MatchTables(spark, tables_dir)
    sides = rounds.match_sides(t.series_docs, _economies(t, ["playerId"]))
    return rounds.players_remaining(_events(t, rounds.REMAINING_EVENT_FIELDS), sides)


def trade_kills(spark: SparkSession, tables_dir: str, window_millis: int = 5000) -> DataFrame:
    """How often each player's death is avenged within seconds, and how often they avenge others."""
    return rounds.trade_kills(_events(MatchTables(spark, tables_dir), rounds.TRADE_EVENT_FIELDS), window_millis)


def revenge_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest chain of revenge in every round."""
    return rounds.revenge_chains(_events(MatchTables(spark, tables_dir), rounds.TRADE_EVENT_FIELDS))


def player_survival_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's chance of still being alive at any moment of a round."""
    t = MatchTables(spark, tables_dir)
    return rounds.player_survival_curves(_events(t, ["roundId", "roundTimeMillis", "eventType", "referencePlayerId"]),
                                         _economies(t, ["roundId", "playerId"]))


def player_win_probability_added(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each player's actions raised their own side's chance of winning the round."""
    t = MatchTables(spark, tables_dir)
    return rounds.win_probability_added(_events(t, rounds.ODDS_EVENT_FIELDS), t.series_docs, t.players)


def nearest_position_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every in-round action with its actor's position at the nearest sampled moment."""
    return events.nearest_position_samples(MatchTables(spark, tables_dir).match_docs_with(
        events=events.NEAREST_EVENT_FIELDS, locations=events.ENRICH_LOCATION_FIELDS))


def agent_lineups(spark: SparkSession, tables_dir: str, min_percent: float = 1) -> DataFrame:
    """Which agents teams pick together."""
    t = MatchTables(spark, tables_dir)
    return lineups.agent_lineups(t.series_docs, _economies(t, ["playerId", "agentId"]), min_percent)


def agent_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.agent_usage(_economies(MatchTables(spark, tables_dir), ["agentId", "playerId"]))


def weapon_buy_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MatchTables(spark, tables_dir)
    return events.weapon_buy_shares(_economies(t, ["weaponId"]), t.weapons)


def location_grid_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MatchTables(spark, tables_dir)
    samples = kills.match_locations(t.match_docs_with(locations=["locationX", "locationY", "playerId"]))
    return events.location_grid_counts(samples)


def _distances(t: MatchTables, bridge: DataFrame | None = None) -> DataFrame:
    """Duel distances, of the matches in ``bridge`` only if it is given."""
    docs = t.match_docs_with(
        events=["roundId", "roundNumber", "roundTimeMillis", "killId", "playerId", "referencePlayerId",
                "damageType", "weaponId"],
        locations=["roundNumber", "roundTimeMillis", "playerId", "locationX", "locationY"])
    if bridge is not None:
        docs = events.scoped_documents(docs, bridge)
    return events.duel_distances(kills.match_events(docs), kills.match_locations(docs))


def duel_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _distances(MatchTables(spark, tables_dir)).drop("weapon_id")


def distance_band_duel_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Season(spark, tables_dir)
    return events.distance_band_duel_rates(s.nested_facts, _distances(s.t, s.bridge))


def player_distance_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Season(spark, tables_dir)
    return duels.player_distance_win_rates(s.nested_facts, _distances(s.t, s.bridge))


def approx_duel_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.approx_duel_distance_quantiles(_distances(MatchTables(spark, tables_dir)))


def approx_kill_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MatchTables(spark, tables_dir)
    return events.approx_kill_time_quantiles(_events(t, ["eventType", "roundTimeMillis", "damageType"]))


# ----------------------------------------------------------------- feeds and audits

def kill_feed_table(spark: SparkSession, tables_dir: str, output: str | None = None,
                    landing_root: str | None = None) -> DataFrame:
    lines = MatchTables(spark, tables_dir, landing_root).kill_rows
    return _split_feed(feeds.kill_feed(lines), "kill_feed", output, ["series_id"])


def econ_feed_table(spark: SparkSession, tables_dir: str, output: str | None = None,
                    landing_root: str | None = None) -> DataFrame:
    lines = MatchTables(spark, tables_dir, landing_root).econ_rows
    return _split_feed(feeds.econ_feed(lines), "econ_feed", output, None)


def weapon_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MatchTables(spark, tables_dir)
    return audits.weapon_spellings(t.kill_rows, t.econ_rows, t.weapons)


def csv_weapon_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MatchTables(spark, tables_dir)
    return audits.csv_weapon_mismatch(_kill_feed(t), feeds.econ_feed(t.econ_rows).good)


def kill_team_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Season(spark, tables_dir)
    return audits.kill_team_conflicts(_kill_feed(s.t), s.roster)


def unknown_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MatchTables(spark, tables_dir)
    return audits.unknown_players(_events(t, ["eventType", "playerId", "referencePlayerId"]), _kill_feed(t),
                                  t.players)


def feed_kill_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MatchTables(spark, tables_dir)
    return audits.feed_kill_differences(_events(t, ["eventType", "killId", "playerId", "referencePlayerId"]),
                                        _kill_feed(t))


def merged_kill_table(spark: SparkSession, tables_dir: str, output: str | None = None,
                      landing_root: str | None = None) -> DataFrame:
    """Write both feeds' kills as one table to ``<output>/kills``; lines that do not parse go to ``<output>/quarantine``."""
    t = MatchTables(spark, tables_dir, landing_root)
    feed = feeds.kill_feed(t.kill_rows)
    merged_kills = collection.merged_kills(feed.good, _events(t, collection.MERGED_EVENT_FIELDS), t.weapons)
    root = output or scratch_path(spark, "merged_kills")
    _written(feed.quarantine, "merged_kills", f"{root}/quarantine")
    return _written(merged_kills, "merged_kills", f"{root}/kills")


def match_round_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MatchTables(spark, tables_dir)
    return audits.match_round_summary(_events(t, ["roundId", "eventType", "killId", "bombId"]), _kill_feed(t))


def orphan_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MatchTables(spark, tables_dir)
    listed = (t.series_docs.select(F.explode("matches").alias("m")).select(F.col("m.id").alias("match_id"))
              .where(F.col("match_id").isNotNull()))
    docs = t.match_docs_with().select(F.col("id").alias("match_id"))
    return key_set_difference(listed, docs, ["match_id"], "no_document", "no_series", "problem")


# ----------------------------------------------------------------- landing area

def pending_series(spark: SparkSession, tables_dir: str,
                   url_template: str = landing.DEFAULT_URL_TEMPLATE) -> DataFrame:
    t = MatchTables(spark, tables_dir)
    cat = catalogue.regional_catalogue(t.series, t.tournaments, t.regions)
    return landing.pending_series(cat, t.landed_files, url_template)


def empty_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MatchTables(spark, tables_dir)
    return landing.empty_landings(t.landed_files, t.kill_rows)


def collection_audit(spark: SparkSession, tables_dir: str, landing_root: str | None = None) -> DataFrame:
    """Every catalogue series with what its collection lacks, to choose what to collect again."""
    t = MatchTables(spark, tables_dir, landing_root)
    cat = catalogue.regional_catalogue(t.series, t.tournaments, t.regions)
    return collection.collection_audit(cat, t.landed_files, t.series_docs, _kill_feed(t),
                                       _events(t, collection.AUDITED_EVENT_FIELDS))


def landing_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MatchTables(spark, tables_dir)
    cat = catalogue.regional_catalogue(t.series, t.tournaments, t.regions)
    return landing.landing_delays(cat, t.landed_files)


def kill_lines_per_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.kill_lines_per_directory(MatchTables(spark, tables_dir).kill_rows)


# ----------------------------------------------------------------- graphs and ratings

def duel_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.duel_pagerank(ratings.distinct_player_duels(Season(spark, tables_dir).csv_facts))


def duel_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.duel_graph_components(ratings.kill_links(Season(spark, tables_dir).csv_facts))


def duel_strength_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.duel_strength_ratings(ratings.distinct_player_duels(Season(spark, tables_dir).csv_facts))


def expected_kill_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kills above expected from a model of duel wins on weapons, distance and loadout edge."""
    s = Season(spark, tables_dir)
    contexts = ratings.duel_contexts(s.nested_facts, _distances(s.t, s.bridge),
                                     _economies(s.t, ["roundId", "playerId", "loadoutValue"]))
    return ratings.expected_kill_model(contexts, s.t.players)


def expected_kill_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every practice duel with its predicted outcome; every fifth match is kept from training."""
    docs = MatchTables(spark, tables_dir).match_docs_with(
        events=["roundId", "roundNumber", "roundTimeMillis", "killId", "playerId", "referencePlayerId", "damageType",
                "weaponId"],
        economies=["roundId", "playerId", "weaponId", "loadoutValue"],
        locations=["roundNumber", "roundTimeMillis", "playerId", "locationX", "locationY"], name="scrim_docs")
    practice = ratings.practice_duels(events.duel_distances(kills.match_events(docs), kills.match_locations(docs)),
                                      kills.match_economies(docs))
    return ratings.scored_duels(_written(practice, "practice_duels", None))


# ----------------------------------------------------------------- merges and landing

def season_release(spark: SparkSession, tables_dir: str, region: str = catalogue.DEFAULT_REGION,
                   exclude: str = catalogue.DEFAULT_SEASON_EXCLUDE, output: str | None = None) -> DataFrame:
    """Build a season's tables, each from those written before it, publish them together and return the manifest."""
    release = Releases(spark, output or scratch_path(spark, "season_release"))
    t = MatchTables(spark, tables_dir)
    s = Season(spark, tables_dir, release.add("season_scope", catalogue.season_scope(t.series, t.tournaments, t.regions,
                                                                                     region, exclude)))
    s.roster = release.add("series_roster", s.roster)
    s.bridge = release.add("series_matches", s.bridge)
    last_teams = release.add("last_team", rosters.last_team(s.roster, t.players, t.teams))
    nested = release.add("nested_kill_facts", s.nested_facts)
    facts = release.add("csv_kill_facts", s.csv_facts)
    release.add("reconcile_rounds", kills.reconcile_rounds(facts, nested))
    rates = release.add("duel_win_rates", duels.duel_win_rates(facts))
    release.add("duel_leaderboard", duels.duel_leaderboard(rates, last_teams))
    return release.publish().select("table_name", "rows")


def _merged_into(current: str | None, updates: DataFrame, keys: list[str], order: list, purpose: str, output: str | None,
                 updates_first: bool = False) -> DataFrame:
    """Write the table in the folder ``current``, if any, with ``updates`` applied to the new folder ``output``."""
    before = updates.sparkSession.read.schema(updates.schema).parquet(current) if current else None
    return _written(merged(before, updates, keys, order, updates_first), purpose, output)


def catalogue_upsert(spark: SparkSession, tables_dir: str, current: str | None = None, output: str | None = None) -> DataFrame:
    """Merge the catalogue scrapes into the series dimension in the folder ``current``.

    Rows apply in delivery order, a later row replacing the whole earlier row
    of its id.  The merged dimension is written to the new folder ``output``,
    which the next merge takes as ``current``.
    """
    t = MatchTables(spark, tables_dir)
    rows = t.series.select("id", F.col("eventId").alias("event_id"), F.col("eventName").alias("event_name"),
                           F.col("startDate").alias("start_date"), F.col("team1.id").alias("team1_id"),
                           F.col("team1.name").alias("team1_name"), F.col("team2.id").alias("team2_id"),
                           F.col("team2.name").alias("team2_name"), "_source_file", "_source_row")
    return _merged_into(current, rows, ["id"], source_order(), "series_dimension", output, updates_first=True).drop(
        "_source_file", "_source_row")


def upsert_kill_facts(spark: SparkSession, tables_dir: str, current: str | None = None, output: str | None = None) -> DataFrame:
    """Merge landed kill lines into the kill table in the folder ``current``; the latest landed file wins."""
    t = MatchTables(spark, tables_dir)
    lines = audits.kill_lines_with_landing(feeds.kill_feed_with_path(t.kill_rows), t.landed_files)
    latest = audits.latest_kill_lines(lines).select(*audits.KILL_TABLE_COLUMNS, "file_path")
    return _merged_into(current, latest, ["kill_id"], audits.kill_table_order(), "kill_table", output).select(
        *audits.KILL_TABLE_COLUMNS)


def land_series_incremental(spark: SparkSession, tables_dir: str, landing_root: str | None = None) -> DataFrame:
    """Land the collected kill and purchase lines of catalogue series, as they are, under their series ids.

    Series already present under ``landing_root`` are skipped, so reruns and
    restarts land nothing twice.  Returns a manifest of the landing area:
    series_id, files and lines.
    """
    t = MatchTables(spark, tables_dir)
    root = landing_root or scratch_path(spark, "landing")
    catalogue_ids = catalogue.regional_catalogue(t.series, t.tournaments, t.regions).select("series_id").distinct()
    lines = t.kill_rows.unionByName(t.econ_rows, allowMissingColumns=True)
    lines = lines.withColumns({"series_id": feeds.series_of_path("file_path"), "file_name": file_name("file_path")})
    land_series(lines.join(catalogue_ids, "series_id", "left_semi"), root)
    return (spark.read.schema(lines.schema).parquet(root).groupBy("series_id")
            .agg(F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("lines")))


# ----------------------------------------------------------------- streaming

# ``state`` names the folder of a job's progress and results; a call with the same one goes on where the last stopped.

def _stream_paths(spark: SparkSession, purpose: str, state: str | None) -> streaming.StreamPaths:
    root = state or scratch_path(spark, purpose)
    return streaming.StreamPaths(checkpoint=f"{root}/checkpoint", output=f"{root}/tables")


def _arrivals(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    # As a pattern the path may be one file or a folder of part files.
    return streaming.read_arrivals(spark, f"{tables_dir.rstrip('/')}/{name}.parque[t]", name)


def streaming_landing_status(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    return streaming.landing_status(spark, _arrivals(spark, tables_dir, "landed_files"),
                                    _stream_paths(spark, "landing_status", state))


def daily_landing_counts(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    return streaming.daily_landing_counts(spark, _arrivals(spark, tables_dir, "landed_files"),
                                          _stream_paths(spark, "daily_landing_counts", state))


def streaming_pending_series(spark: SparkSession, tables_dir: str,
                             url_template: str = landing.DEFAULT_URL_TEMPLATE, state: str | None = None) -> DataFrame:
    t = MatchTables(spark, tables_dir)
    cat = catalogue.regional_catalogue(t.series, t.tournaments, t.regions)
    return streaming.pending_series(spark, _arrivals(spark, tables_dir, "landed_files"), cat,
                                    _stream_paths(spark, "pending_series", state), url_template)


def streaming_kill_feed_ingest(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    return streaming.kill_feed_ingest(spark, _arrivals(spark, tables_dir, "kill_rows"),
                                      _stream_paths(spark, "kill_feed_ingest", state))


def streaming_duels(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Kill lines matched with the victims' purchase lines, both feeds arriving live."""
    return streaming.duels(spark, _arrivals(spark, tables_dir, "kill_rows"), _arrivals(spark, tables_dir, "econ_rows"),
                           _stream_paths(spark, "duels", state))


def streaming_duel_win_rates(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    return streaming.duel_win_rates(spark, _arrivals(spark, tables_dir, "kill_rows"), _arrivals(spark, tables_dir, "econ_rows"),
                                    MatchTables(spark, tables_dir), _stream_paths(spark, "duel_win_rates", state))


def streaming_duel_leaderboard(spark: SparkSession, tables_dir: str, min_total: int = duels.DEFAULT_MIN_TOTAL,
                               limit: int = duels.DEFAULT_LIMIT, state: str | None = None) -> DataFrame:
    return streaming.duel_leaderboard(spark, _arrivals(spark, tables_dir, "kill_rows"),
                                      _arrivals(spark, tables_dir, "econ_rows"), MatchTables(spark, tables_dir),
                                      _stream_paths(spark, "duel_leaderboard", state), min_total, limit)


def streaming_match_events(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    return streaming.match_events(spark, _arrivals(spark, tables_dir, "match_docs"),
                                  _stream_paths(spark, "match_events", state))
