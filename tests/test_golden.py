"""Hand-worked tables small enough to check every answer by hand.

The rows are made up for the test.  They cover first-row deduplication, NULL
names and short names, repeated roster entries, out-of-scope series, ability
kills, missing kill ids, a picked-up weapon, an instant that misses its sample
by one millisecond, and an unrostered killer.
"""

from __future__ import annotations

import pytest

from fraglens import jobs, schemas


def _write(spark, folder: str, name: str, rows: list) -> None:
    spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def _kill(dir_, match, round_, kill, killer, victim, weapon, damage):
    cell = (lambda v: "NA" if v is None else str(v))
    return (f"data/{dir_}/kill.csv", cell(match), cell(round_), "1", cell(kill), cell(killer), cell(victim),
            weapon, damage, "NA", "NA")


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("golden"))
    _write(spark, folder, "regions", [(1, "North America"), (2, "Europe")])
    _write(spark, folder, "tournaments", [
        (1, "NA Stage 2022", 1, "NA Stage", "Playoffs"), (2, "NA Stage 2021", 1, "NA Old", "Groups"),
        (3, "EU Open 2022", 2, "EU Open", "Groups"), (4, None, 1, None, "Groups"),
        (5, "NA Cup 2023", 1, "NA Cup", None), (6, "Lost open", 9, "Lost open", "Groups")])
    t = (lambda i, n: (i, n))
    _write(spark, folder, "series", [
        (10, 1, "e", None, t(100, "Red"), t(200, "Blue")), (10, 1, "e", None, t(100, "Red"), t(300, "Green")),
        (11, 4, "e", None, t(200, "Blue"), t(300, "Green")), (12, 2, "e", None, t(100, "Red"), t(200, "Blue")),
        (13, 3, "e", None, t(100, "Red"), t(200, "Blue")), (14, 5, "e", None, t(100, "Red"), t(200, "Blue")),
        (15, 6, "e", None, t(100, "Red"), t(200, "Blue"))])
    _write(spark, folder, "series_docs", [
        (10, 100, 200, [(1000,)], [(1, 1), (1, 1), (2, 1), (3, 2), (4, 2)]),
        (11, 200, 300, [(1100,)], [(3, 1), (4, 1), (1, 2), (5, 2)]),
        (12, 100, 200, [(1200,)], [(1, 1), (3, 2)])])
    _write(spark, folder, "players", [(1, "ash"), (2, "birch"), (3, "cedar"), (4, "dune"), (5, "elm")])
    _write(spark, folder, "teams", [(100, "Red"), (200, "Blue"), (300, "Green")])
    _write(spark, folder, "weapons", [(1, "vandal", "rifle"), (2, "phantom", "rifle"), (3, "sheriff", "sidearm")])
    _write(spark, folder, "kill_rows", [
        _kill(10, 1000, 1, 1, 1, 3, "Vandal", "weapon"), _kill(10, 1000, 1, 2, 1, 4, "Vandal", "weapon"),
        _kill(10, 1000, 2, 3, 3, 1, "Phantom", "weapon"), _kill(10, 1000, 2, 4, 3, 2, "Phantom", "weapon"),
        _kill(10, 1000, 3, 5, 2, 3, "PHANTOM", "weapon"), _kill(10, 1000, 3, 6, 2, 4, "Phantom", "weapon"),
        _kill(10, 1000, 4, 7, 4, 1, "Vandal", "ability"), _kill(10, 1000, 4, None, 4, 2, "Vandal", "weapon"),
        _kill(11, 1100, 5, 8, 6, 5, "Vandal", "weapon"), _kill(11, 1100, 5, 9, 1, 4, "Vandal", "weapon"),
        _kill(12, 1200, 7, 10, 3, 1, "Vandal", "weapon")])
    econ = [(10, 1, 3, "Phantom"), (10, 1, 4, "Vandal"), (10, 2, 1, "Vandal"), (10, 2, 2, "Phantom"),
            (10, 3, 3, "Vandal"), (10, 3, 4, "Sheriff"), (10, 4, 1, "Vandal"), (10, 4, 2, "Vandal"),
            (11, 5, 5, "Vandal"), (12, 7, 1, "Vandal")]
    _write(spark, folder, "econ_rows", [(f"data/{d}/econ.csv", str(r), str(p), w) for d, r, p, w in econ])

    def ev(r, rn, ms, p, ref, k, et, dmg, w):
        return (r, rn, ms, p, ref, k, None, et, dmg, w, None, None, None, None)

    def ec(r, rn, p, w):
        return (r, rn, p, None, None, w, None, None)
    _write(spark, folder, "match_docs", [
        (1000, [ev(1, 1, 5000, 1, 3, 1, "kill", "weapon", 1), ev(2, 2, 7000, 3, 1, 3, "kill", "weapon", 2),
                ev(2, 2, 9000, 3, None, None, "plant", None, None)],
         [ec(1, 1, 1, 1), ec(1, 1, 3, 2), ec(2, 2, 1, 1), ec(2, 2, 3, 3)],
         [(1, 5000, 1, 10.0, 20.0, None), (2, 6999, 3, 30.0, 40.0, None)]),
        (1100, [ev(6, 2, 4000, 5, 3, 11, "kill", "weapon", 1)], [], [])])
    _write(spark, folder, "landed_files", [("10", "kill.csv", 10, None), ("11", "kill.csv", 10, None),
                                           ("12", "kill.csv", 10, None)])
    return folder


def _ids(df, col):
    return sorted(r[col] for r in df.collect())


def test_catalogues(spark, golden):
    assert _ids(jobs.season_scope(spark, golden), "series_id") == [10, 10, 11, 14]
    main = {r["id"]: r for r in jobs.main_event_catalogue(spark, golden).collect()}
    assert sorted(main) == [10, 12, 15]
    assert main[10]["team2_name"] == "Blue"
    assert _ids(jobs.regional_catalogue(spark, golden), "series_id") == [10, 11, 12, 13, 14]
    assert _ids(jobs.pending_series(spark, golden), "series_id") == [13, 14]


def test_rosters_and_bridge(spark, golden):
    roster = jobs.series_roster(spark, golden).collect()
    assert len(roster) == 8
    assert {(r["series_id"], r["team_id"]) for r in roster if r["player_id"] == 1} == {(10, 100), (11, 300)}
    assert sorted(tuple(r) for r in jobs.series_matches(spark, golden).collect()) == [(10, 1000), (11, 1100)]
    last = {r["player_id"]: r["last_team"] for r in jobs.last_team(spark, golden).collect()}
    assert last == {1: "Green", 2: "Red", 3: "Blue", 4: "Blue", 5: "Green"}


def test_feeds_and_reconciliation(spark, golden):
    assert _ids(jobs.csv_kill_facts(spark, golden), "kill_id") == [1, 2, 3, 4, 5, 6, 8, 9]
    nested = {r["kill_id"]: r["victim_weapon"] for r in jobs.nested_kill_facts(spark, golden).collect()}
    assert nested == {1: "phantom", 3: "vandal", 11: None}
    rounds = {(r["match_id"], r["round_id"], r["only_in"]) for r in jobs.reconcile_rounds(spark, golden).collect()}
    assert rounds == {(1000, 3, "csv"), (1100, 5, "csv"), (1100, 6, "nested")}


def test_enrichment(spark, golden):
    rows = jobs.enriched_events(spark, golden).collect()
    assert len(rows) == 4
    placed = [(r["kill_id"], r["location_x"], r["location_y"]) for r in rows if r["location_x"] is not None]
    assert placed == [(1, 10.0, 20.0)]
    assert [tuple(r) for r in jobs.weapon_mismatch(spark, golden).collect()] == [("kill", 1)]


def test_win_rates_and_leaderboard(spark, golden):
    rates = {(r["player_id"], r["n"], r["total"]) for r in jobs.duel_win_rates(spark, golden).collect()}
    assert rates == {(6, 1, 1), (1, 2, 3), (3, 2, 4), (2, 1, 2)}
    board = [tuple(r) for r in jobs.duel_leaderboard(spark, golden, min_total=1).orderBy("rank").collect()]
    assert board == [(1, "ash", "Green", 2, 3, pytest.approx(2 / 3)), (2, "cedar", "Blue", 2, 4, 0.5),
                     (3, "birch", "Red", 1, 2, 0.5)]
    top = [r["ign"] for r in jobs.duel_leaderboard(spark, golden, min_total=3).orderBy("rank").collect()]
    assert top == ["ash", "cedar"]
