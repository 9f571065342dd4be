"""Match analyses against answers worked out by hand or by plain Python over small made-up tables."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fraglens import jobs, schemas
from fraglens.plans import audits, collection, duels, events, landing, lineups, rosters, rounds
from fraglens.sources.tables import MatchTables
from fraglens.streaming import jobs as streaming

SIDES = [(1, 100, 200, [(7,), (8,)], [(1, 1), (1, 1), (2, 1), (3, 2), (4, 2), (5, 1), (5, 2), (None, 1), (6, None)])]


def _event(round_id, number, at, actor, other=None, kind="kill", odds=(None, None), kill=None, bomb=None, damage="weapon"):
    return (round_id, number, at, actor, other, kill, bomb, kind, damage, None, None, None, *odds)


def _matches(spark, docs):
    """``docs`` maps a match id to its events, purchases and position samples."""
    return spark.createDataFrame([(i, *parts) for i, parts in docs], schemas.MATCH_DOCS)


def _events(df):
    return df.select(F.col("id").alias("match_id"), F.inline("events"))


def _series(spark, rows=SIDES):
    return spark.createDataFrame(rows, schemas.SERIES_DOCS)


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


def test_win_probability_goes_to_the_side_that_gains(spark):
    first = [
        _event(1, 1, 10, 1, 3, odds=(0.5, 0.6)), _event(1, 1, 10, 1, 3, odds=(0.5, 0.6)),  # repeated: counts once
        _event(1, 1, 20, 1, kind="plant", odds=(0.6, 0.8)), _event(1, 1, 30, 3, kind="defuse", odds=(0.8, 0.0)),
        _event(2, 2, 10, 3, 1, odds=(0.5, 0.4)),  # no bomb in this round
        _event(13, 13, 10, 1, 3, odds=(0.5, 0.25)),  # sides have changed: player 1 defends
        _event(25, 25, 10, 1, 3, odds=(0.5, 0.25)), _event(26, 26, 10, 1, 3, odds=(0.5, 0.75)),  # extra time
        _event(26, 26, 20, 1, 3, odds=(0.75, None)), _event(26, None, 20, 1, 3, odds=(0.1, 0.9)),
        _event(26, 26, 30, 5, 3, odds=(0.1, 0.9)), _event(26, 26, 30, 9, 3, odds=(0.1, 0.9))]  # on both sides; on none
    second = [_event(50, 1, 5, 4, 2, odds=(0.5, 0.375))]  # no bomb in the match: side 1 attacks first, as elsewhere
    docs = _matches(spark, [(7, (first, [], [])), (7, (first, [], [])), (8, (second, None, None))])
    players = spark.createDataFrame([(1, "ash"), (3, "cedar")], schemas.PLAYERS)
    got = {r["player_id"]: (r["ign"], r["actions"], r["win_probability_added"])
           for r in rounds.win_probability_added(_events(docs), _series(spark), players).collect()}
    assert got == {1: ("ash", 5, pytest.approx(0.1 + 0.2 + 0.25 + 0.25 + 0.25)), 3: ("cedar", 2, pytest.approx(0.8 + 0.1)),
                   4: (None, 1, pytest.approx(0.125))}
    # The side that attacks first follows from the bombs, whichever it is.
    turned = _matches(spark, [(7, ([_event(1, 1, 20, 3, kind="plant", odds=(0.5, 0.75)), _event(2, 2, 5, 1, 3, odds=(0.5, 0.25))], [], []))])
    got = {r["player_id"]: r["win_probability_added"] for r in rounds.win_probability_added(_events(turned), _series(spark), players).collect()}
    assert got == {3: 0.25, 1: 0.25}
    # Odds that arrive as text count alike, and are missing where they are no number.
    as_text = _events(turned).withColumns({c: F.concat(F.lit(" "), F.col(c).cast("string")) for c in (
        "attackingWinProbabilityBefore", "attackingWinProbabilityAfter")}).withColumn(
        "attackingWinProbabilityAfter", F.when(F.col("playerId") == 1, "NA").otherwise(F.col("attackingWinProbabilityAfter")))
    got = {r["player_id"]: r["win_probability_added"] for r in rounds.win_probability_added(as_text, _series(spark), players).collect()}
    assert got == {3: 0.25}


def _random_kills(seed):
    pick = random.Random(seed)
    return [(m, r, pick.randrange(8) * 100, *pick.sample(range(5), 2)) for m in range(4) for r in range(8) for _ in range(pick.randrange(1, 9))]


def test_longest_revenge_chains(spark):
    kills = _random_kills(3)
    docs = defaultdict(list)
    for m, r, at, killer, victim in kills:
        docs[m].append(_event(r, r, at, killer, victim))
    docs[0] += [_event(50, 1, 5, 1, 1), _event(51, 1, None, 1, 2), _event(52, 1, 5, 1, None)]
    got = {(r["match_id"], r["round_id"]): (r["kills"], r["ended_at_millis"], r["last_killer_id"])
           for r in rounds.revenge_chains(_events(_matches(spark, [(m, (e, [], [])) for m, e in docs.items()]))).collect()}
    best = {}
    for m, r in {k[:2] for k in kills}:
        own = sorted({k[2:] for k in kills if k[:2] == (m, r)})
        longest = {}
        for kill in own:
            longest[kill] = 1 + max((longest[k] for k in own if k[0] < kill[0] and k[1] == kill[2]), default=0)
        best[m, r] = min((-n, at, killer) for (at, killer, _), n in longest.items())
    assert got == {k: (-n, at, killer) for k, (n, at, killer) in best.items()}
    assert max(n for n, *_ in got.values()) > 2
    assert rounds.revenge_chains(_events(_matches(spark, []))).count() == 0


def test_survival_curves(spark):
    pick = random.Random(6)
    docs, spans = [], defaultdict(list)
    for match in range(3):
        actions, bought = [], []
        for r in range(20):
            over = pick.randrange(50, 80)
            actions.append(_event(r, r, over, None, kind="plant"))
            for player in range(3):
                bought += [(r, r, player, 1, None, 1, None, None)] * 2
                died = pick.choice([None, *range(10, 50, 5)])
                if died is not None:
                    actions += [_event(r, r, died, None, player), _event(r, r, died + 1, None, player)]
                spans[player].append((over if died is None else died, died is not None))
        docs.append((match, (actions, bought, [])))
    docs.append((9, ([_event(1, 1, None, None, 0)], [(1, 1, 0, 1, None, 1, None, None)], [])))  # a death without a time
    table = _matches(spark, docs + docs[:1])
    purchases = table.select(F.col("id").alias("match_id"), F.inline("economies"))
    got = {(r["player_id"], r["round_time_millis"]): (r["at_risk"], r["deaths"], r["survival"])
           for r in rounds.player_survival_curves(_events(table), purchases).collect()}
    expected = {}
    for player, own in spans.items():
        alive = 1.0
        for t in sorted({end for end, dead in own if dead}):
            risk, deaths = sum(end >= t for end, _ in own), sum(end == t and dead for end, dead in own)
            alive *= 1 - deaths / risk
            expected[player, t] = (risk, deaths, pytest.approx(alive))
    assert got == expected


def test_nearest_samples(spark):
    pick = random.Random(9)
    docs = []
    for match in (7, 7, 8):
        samples = [(pick.choice([1, 2, None]), pick.choice([None, *range(0, 100, 7)]), pick.choice([1, 2, None]),
                    pick.choice([1.0, 2.0, math.nan, None]), pick.choice([3.0, None]), 0.5) for _ in range(25)]
        actions = [_event(1, pick.choice([1, 2, 3, None]), pick.choice([None, *range(0, 100, 5)]), pick.choice([1, 2, None])) for _ in range(30)]
        docs.append((match, (actions, [], samples)))
    key = lambda v: (v is None, v is not None and math.isnan(v), 0 if v is None or math.isnan(v) else v)
    expected = []
    for match, (actions, _, _) in docs:
        for _, number, at, player, *_ in actions:
            near = [(abs(t - at), t, *map(key, place), t - at, place) for m, (_, _, own) in docs if m == match
                    for n, t, p, *place in own if None not in (n, t, p, number, at, player) and (n, p) == (number, player)]
            gap, place = min(near, key=lambda x: x[:5])[5:] if near else (None, [None] * 3)
            expected.append((match, number, at, player, *place, gap))
    got = events.nearest_position_samples(_matches(spark, docs)).select(
        "match_id", "round_number", "round_time_millis", "player_id", "location_x", "location_y", "view_radians", "gap_millis").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_nearest_samples_keep_repeated_actions(spark):
    act = _event(1, 1, 10, 5)
    docs = [(7, ([act, act], [], [(1, 4, 5, 2.0, 0.0, 0.0), (1, 16, 5, 1.0, 0.0, 0.0)])), (7, ([act], [], [(1, 4, 5, 1.5, 0.0, 0.0)])),
            (8, ([act], [], [])), (9, ([], [], [(1, 10, 5, 1.0, 0.0, 0.0)]))]
    nearest = events.nearest_position_samples(_matches(spark, docs))
    assert _rows(nearest, "match_id", "location_x", "gap_millis") == [(7, 1.5, -6)] * 3 + [(8, None, None)]
    plan = nearest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.count("Sort [") == 1


def test_catalogue_versions_cover_all_scrapes(spark, odd):
    t = MatchTables(spark, odd)
    history = jobs.catalogue_history(spark, odd).orderBy("id", "version").collect()
    scrapes = {r["id"]: r["count"] for r in t.series.groupBy("id").count().collect()}
    ends = defaultdict(int)
    for r in history:
        assert r["first_scrape"] == ends[r["id"]] + 1 and r["last_scrape"] >= r["first_scrape"]
        ends[r["id"]] = r["last_scrape"]
    assert dict(ends) == scrapes
    current = [tuple(r)[:1] + tuple(r)[5:] for r in history if r["is_current"]]
    merged = jobs.catalogue_upsert(spark, odd).select("id", *history[0].asDict().keys() - {"id", "version", "first_scrape", "last_scrape", "is_current"})
    names = [c for c in history[0].asDict() if c not in ("version", "first_scrape", "last_scrape", "is_current")]
    assert sorted(current, key=str) == _rows(merged, *names)


def test_agent_sets_have_their_exact_support(spark):
    pick = random.Random(2)
    series, docs, sides = [], [], []
    for match in range(50):
        series.append((match, None, None, [(match,)], [(p, 1 + p // 5) for p in range(10)] + [(None, 1)]))
        picks = {p: pick.randrange(7) for p in range(10)}
        docs.append((match, ([], [(1, 1, p, a, None, None, None, None) for p, a in picks.items()] * 2, [])))
        sides += [{a for p, a in picks.items() if p // 5 == side} for side in (0, 1)]
    bought = _matches(spark, docs).select(F.col("id").alias("match_id"), F.inline("economies"))
    for percent in (7, 29):
        got = {tuple(r["agents"]): (r["lineups"], r["share"]) for r in lineups.agent_lineups(_series(spark, series), bought, percent).collect()}
        support = {c: sum(set(c) <= s for s in sides) for n in range(2, 6) for c in combinations(range(7), n)}
        assert got == {c: (n, n / 100) for c, n in support.items() if n >= percent}
    assert lineups.agent_lineups(_series(spark), bought.limit(0)).count() == 0


def test_shared_players_from_merged_summaries(spark):
    groups = {1: range(0, 30_000), 2: range(20_000, 60_000), 3: range(100_000, 100_050), 4: range(100_025, 100_100)}
    rows = [(event, [(p, 1) for p in list(own)[part::2]]) for event, own in groups.items() for part in (0, 1)] + [(None, [(5, 1)]), (1, [(None, 1)])]
    docs = spark.createDataFrame(rows, "event_id long, playerStats array<struct<playerId:long,teamNumber:int>>")
    both = lineups.tournament_summaries(docs)
    halves = [lineups.tournament_summaries(spark.createDataFrame(rows[i::2], docs.schema)) for i in (0, 1)]
    for summaries in (both, lineups.merged_summaries(*halves)):
        got = {(r["event_a"], r["event_b"]): r["shared"] for r in lineups.shared_tournament_players(summaries).collect()}
        assert got.keys() == {(a, b) for a in groups for b in groups if a <= b}
        for (a, b), shared in got.items():
            assert abs(shared - len(set(groups[a]) & set(groups[b]))) <= 0.05 * len(set(groups[a]) | set(groups[b]))


def test_stored_summaries_take_later_series(spark, sf001, scratch):
    first = jobs.shared_tournament_players(spark, sf001, output=f"{scratch}/first")
    again = jobs.shared_tournament_players(spark, sf001, output=f"{scratch}/second", earlier=f"{scratch}/first")
    assert _rows(first) == _rows(again)


def _arriving_in_parts(spark, t, folder, order, job):
    """``job``'s result after lines arrived in four parts, the tables in ``order``; each part is a run of its own."""
    tables = {"kill_rows": t.kill_rows, "econ_rows": t.econ_rows}
    paths = streaming.StreamPaths(f"{folder}/checkpoint", f"{folder}/out")
    for name in tables:
        tables[name].limit(0).write.parquet(f"{folder}/{name}/none")
    for name in order:
        for part, rows in enumerate(tables[name].randomSplit([0.4, 0.6], seed=4)):
            rows.coalesce(1).write.parquet(f"{folder}/{name}/part{part}")
            # A new query each time, going on from the checkpoint.
            got = job(*(spark.readStream.schema(schemas.TABLES[n]).option("recursiveFileLookup", "true").parquet(
                f"{folder}/{n}") for n in tables), paths)
    return got


EITHER_FIRST = pytest.mark.parametrize("order", [("kill_rows", "econ_rows"), ("econ_rows", "kill_rows")])


@EITHER_FIRST
def test_duels_count_whichever_feed_comes_first(spark, sf001, scratch, order):
    got = _arriving_in_parts(spark, MatchTables(spark, sf001), scratch, order,
                             lambda kills, econ, paths: streaming.duels(spark, kills, econ, paths))
    assert _rows(got) == _rows(jobs.streaming_duels(spark, sf001)) and got.count() > 100


@EITHER_FIRST
def test_live_win_rates_equal_those_of_all_lines(spark, sf001, scratch, order):
    t = MatchTables(spark, sf001)
    got = _arriving_in_parts(spark, t, scratch, order,
                             lambda kills, econ, paths: streaming.duel_win_rates(spark, kills, econ, t, paths))
    assert _rows(got) == _rows(jobs.duel_win_rates(spark, sf001)) and got.count() > 10


def test_kills_of_a_round_by_hand(spark):
    # Player 1 kills 3; 4 avenges 3 after 4 s; 2 avenges 1 after 6 s, too late to be a trade.
    actions = [_event(1, 1, 1000, 1, 3, kill=11), _event(1, 1, 5000, 4, 1, kill=12), _event(1, 1, 11000, 2, 4, kill=13),
               _event(1, 1, 12000, 2, kind="plant", bomb=5), _event(1, 1, 500, 3, 3, kill=14, damage="fall")]
    bought = [(1, 1, p, 1, None, None, None, 1000 * p) for p in (1, 2, 3, 4)]
    table = _matches(spark, [(7, (actions, bought, [])), (7, (actions, bought, []))])
    found, purchases = _events(table), table.select(F.col("id").alias("match_id"), F.inline("economies"))

    trades = {r["player_id"]: (r["deaths"], r["traded_deaths"], r["trade_kills"]) for r in rounds.trade_kills(found).collect()}
    assert trades == {1: (1, 0, 0), 2: (0, 0, 0), 3: (1, 1, 0), 4: (1, 0, 1)}

    openings = {r["player_id"]: (r["opening_kills"], r["opening_deaths"]) for r in duels.opening_duels(found).collect()}
    assert openings == {1: (1, 0), 3: (0, 1)}

    left = rounds.players_remaining(found, rounds.match_sides(_series(spark), purchases)).distinct()
    assert {(r["round_time_millis"], r["team1_remaining"], r["team2_remaining"], r["differential"]) for r in left.collect()} == {
        (500, 2, 2, 0), (1000, 2, 1, 1), (5000, 2, 1, 1), (11000, 1, 1, 0), (12000, 1, 0, 1)}

    money = {r["team_number"]: (r["players"], r["loadout_value"]) for r in events.round_team_economy(purchases, _series(spark)).collect()}
    assert money == {1: (2, 3000), 2: (2, 7000)}

    lines = spark.createDataFrame([(1, "kill.csv", 7, 1, 11), (1, "kill.csv", 7, 1, 99), (1, "kill.csv", 7, 1, 11), (1, "kill.csv", 7, 2, 20)],
                                  "series_id long, file_name string, match_id long, round_id long, kill_id long")
    assert _rows(audits.match_round_summary(found, lines)) == [(7, 1, 4, 2, 1, 0), (7, 2, 0, 1, 0, 0)]


def test_stays_with_teams_by_hand(spark):
    rows = [(1, 100, 200, [], [(1, 1)]), (2, 100, 200, [], [(1, 1), (1, 1)]), (3, 300, 200, [], [(9, 1)]), (4, 100, 200, [], [(1, 2)]),
            (5, 100, None, [], [(1, 2)]), (6, 200, 100, [], [(1, 1)]), (7, 200, 100, [], [(1, 2)])]
    got = rosters.player_team_history(_series(spark, rows)).where("player_id = 1")
    assert _rows(got, "stay", "team_id", "first_series_id", "last_series_id", "series") == [(1, 100, 1, 2, 2), (2, 200, 4, 6, 2), (3, 100, 7, 7, 1)]


def test_empty_landings_by_hand(spark):
    listing = spark.createDataFrame([("1", "kill.csv", 10, None), ("2", "kill.csv", 0, None), ("3", None, None, None), ("tmp", "x", 1, None)],
                                    schemas.LANDED_FILES)
    lines = spark.createDataFrame([("data/1/kill.csv", *["1"] * 10), ("data/9/kill.csv", *["1"] * 10)], schemas.KILL_ROWS)
    assert sorted(r["series_dir"] for r in landing.empty_landings(listing, lines).collect()) == ["2", "3", "tmp"]


def test_teams_that_contradict_the_roster_by_hand(spark):
    roster = spark.createDataFrame([(1, 5, 100), (1, 6, 200)], "series_id long, player_id long, team_id long")
    columns = "series_id long, file_name string, kill_id long, killer_id long, killer_team_id long, match_id long, round_id long"
    lines = spark.createDataFrame([(1, "kill.csv", 1, 5, 100, 7, 1), (1, "kill.csv", 2, 5, 200, 7, 1), (1, "kill.csv", 3, 6, 100, 7, 1),
                                   (1, "kill.csv", 4, 6, None, 7, 1), (2, "kill.csv", 5, 5, 200, 7, 1)], columns)
    assert sorted(r["kill_id"] for r in audits.kill_team_conflicts(lines, roster).collect()) == [2, 3]


def test_distance_quartiles_within_rank_error(spark, sf001):
    exact = defaultdict(list)
    for r in jobs.duel_distances(spark, sf001).join(
            _events(MatchTables(spark, sf001).match_docs).select("match_id", F.col("killId").alias("kill_id"), "weaponId").distinct(),
            ["match_id", "kill_id"]).where("distance IS NOT NULL").collect():
        exact[r["weaponId"]].append(r["distance"])
    rows = jobs.approx_duel_distance_quantiles(spark, sf001).collect()
    assert {r["weapon_id"] for r in rows} == exact.keys()
    for r in rows:
        own = exact[r["weapon_id"]]
        for share, value in zip((0.25, 0.5, 0.75), (r["q25"], r["q50"], r["q75"])):
            assert sum(x < value for x in own) - 0.01 * len(own) - 1 <= share * len(own) <= sum(x <= value for x in own) + 0.01 * len(own) + 1


def _kill_lines(spark, rows):
    """Rows of series, match, round, round number, kill, killer, victim, weapon and damage type."""
    return spark.createDataFrame(rows, "series_id long, match_id long, round_id long, round_number int, kill_id long, "
                                       "killer_id long, victim_id long, weapon string, damage_type string")


def test_kills_of_both_feeds_fill_each_other(spark):
    lines = [(1, 7, 70, 1, 1, 11, None, "Vandal", "weapon"),    # victim known to the documents only
             (1, 7, 70, 1, 2, 12, 13, "phantom", "weapon"),     # another killer and round number there
             (1, 7, 71, 2, 3, 11, 12, None, None),              # unknown to the documents
             (1, 7, 72, 3, 5, 15, 12, "b", "weapon"), (1, 7, 72, 3, 5, 14, None, "A", "weapon"),  # two lines of one kill
             (1, 7, 72, 3, None, 14, 12, "a", "weapon")]        # no kill id
    docs = _matches(spark, [(7, ([
        _event(70, 1, 100, 11, 13, kill=1), _event(70, 9, 200, 99, 13, kill=2), _event(73, 4, 300, 12, 11, kill=4, damage="Bomb"),
        _event(72, 3, 400, 14, 12, kill=5), _event(73, 4, 500, 12, 11), _event(73, 4, 600, 12, kind="plant", kill=6)], [], []))])
    docs = docs.withColumn("events", F.transform("events", lambda e: e.withField(
        "weaponId", F.when(e["killId"] == 1, 2).when(e["killId"] == 4, 3).cast("long"))))
    weapons = spark.createDataFrame([(2, "vandal", "rifle")], schemas.WEAPONS)
    expected = [(1, "both", 7, 70, 1, 100, 11, 13, "vandal", "weapon", 0), (2, "both", 7, 70, 1, 200, 12, 13, "phantom", "weapon", 2),
                (3, "files", 7, 71, 2, None, 11, 12, None, None, 0), (4, "nested", 7, 73, 4, 300, 12, 11, None, "bomb", 0),
                (5, "both", 7, 72, 3, 400, 14, 12, "a", "weapon", 0)]
    assert _rows(collection.merged_kills(_kill_lines(spark, lines), _events(docs), weapons)) == expected
    again = collection.merged_kills(_kill_lines(spark, lines[::-1] + lines), _events(docs.union(docs)), weapons)
    assert _rows(again) == expected
    assert collection.merged_kills(_kill_lines(spark, []), _events(_matches(spark, [])), weapons).count() == 0


def test_collection_audit_names_what_is_missing(spark):
    def line(series, match, round_id):
        return (series, match, round_id, 1, 1, 1, 2, "a", "weapon")

    lines = [line(2, 20, 1), line(3, 30, 1), line(3, 30, 2), line(3, 30, 2), line(4, 40, 1), line(4, 40, 9), line(4, None, 1),
             line(5, 50, 1), line(6, 60, None), line(99, 40, 2), line(None, 40, 2), line(8, 80, 1)]
    docs = [(40, [1, 2, 2, 3]), (30, [1, 2, None]), (50, [1]), (60, [1]), (70, [1]), (80, [1])]
    matches = _matches(spark, [(m, ([_event(r, 1, 5, 1, 2) for r in own] + [_event(8, 1, 5, 1, kind="plant")], [], []))
                               for m, own in docs])
    listed = {1: [], 3: [30, None], 4: [40], 5: [50, 51], 6: [60], 7: [70], 8: [80], 99: [40]}
    series = _series(spark, [(s, 1, 2, [(m,) for m in own], []) for s, own in listed.items()])
    catalogue = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 6, 7, 8, 8)], "series_id long")
    landed = spark.createDataFrame([(str(i),) for i in (2, 3, 4, 4, 5, 6, 7, 99)] + [("x",)], "series_dir string")
    expected = [(1, False, 0, 0, 0, "pending"), (2, True, 0, 0, 1, "unchecked"), (3, True, 1, 0, 0, "complete"),
                (4, True, 1, 2, 1, "partial"), (5, True, 2, 0, 0, "partial"),  # one of two matches is nowhere
                (6, True, 1, 1, 0, "partial"), (7, True, 1, 1, 0, "failed"), (8, False, 1, 0, 0, "pending")]
    args = _kill_lines(spark, lines), _events(matches)
    assert _rows(collection.collection_audit(catalogue, landed, series, *args)) == expected
    repeated = _kill_lines(spark, lines + lines), _events(matches.union(matches))
    assert _rows(collection.collection_audit(catalogue, landed, series.union(series), *repeated)) == expected
