"""Streaming resume, approximate answers and plan shapes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fraglens import jobs, schemas
from fraglens.plans import landing
from fraglens.plans.reference_sql import reference_sql
from fraglens.sources.tables import MatchTables
from fraglens.streaming import jobs as streaming


def _arrive(spark, df, folder: str, part: int) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{part}")


def test_landing_status_resumes_without_double_counting(spark, sf001, scratch):
    listing = MatchTables(spark, sf001).landed_files
    halves = listing.randomSplit([0.5, 0.5], seed=11)
    source = f"{scratch}/source"
    paths = streaming.StreamPaths(f"{scratch}/checkpoint", f"{scratch}/out")
    _arrive(spark, halves[0], source, 0)
    stream = spark.readStream.schema(schemas.LANDED_FILES).option("recursiveFileLookup", "true").parquet(source)
    streaming.landing_status(spark, stream, paths)
    _arrive(spark, halves[1], source, 1)
    # A fresh query on the same checkpoint picks up only the new arrival.
    stream = spark.readStream.schema(schemas.LANDED_FILES).option("recursiveFileLookup", "true").parquet(source)
    got = streaming.landing_status(spark, stream, paths)
    want = landing.landing_status(listing)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_kill_feed_ingest_writes_each_line_once(spark, sf001, scratch):
    lines = MatchTables(spark, sf001).kill_rows
    source = f"{scratch}/source"
    paths = streaming.StreamPaths(f"{scratch}/checkpoint", f"{scratch}/out")
    parts = lines.randomSplit([0.3, 0.7], seed=5)
    _arrive(spark, parts[0], source, 0)
    read = (lambda: spark.readStream.schema(schemas.KILL_ROWS).option("recursiveFileLookup", "true").parquet(source))
    streaming.kill_feed_ingest(spark, read(), paths)
    streaming.kill_feed_ingest(spark, read(), paths)
    _arrive(spark, parts[1], source, 1)
    got = streaming.kill_feed_ingest(spark, read(), paths)
    assert got.count() == jobs.kill_feed_table(spark, sf001).count()
    assert os.path.isdir(f"{scratch}/out/kill_quarantine")


def test_approximate_distinct_players(spark, sf001):
    got = {r["event_id"]: r["players"] for r in jobs.approx_distinct_players_per_tournament(spark, sf001).collect()}
    t = MatchTables(spark, sf001)
    from fraglens.plans import catalogue, rosters
    docs = rosters.tournament_of_documents(t.series_docs, catalogue.first_series_rows(t.series))
    exact = {r["event_id"]: r["n"] for r in docs.select("event_id", F.inline("playerStats"))
             .groupBy("event_id").agg(F.count_distinct("playerId").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] == n if n <= 100 else abs(got[k] - n) <= 0.05 * n


def test_approximate_quartiles_within_rank_error(spark, sf001):
    from fraglens.plans import kills
    t = MatchTables(spark, sf001)
    kt = (kills.match_events(t.match_docs).where((F.col("eventType") == "kill") & F.col("roundTimeMillis").isNotNull())
          .groupBy("damageType").agg(F.sort_array(F.collect_list("roundTimeMillis")).alias("v")).collect())
    values = {r["damageType"]: r["v"] for r in kt}
    for r in jobs.approx_kill_time_quantiles(spark, sf001).collect():
        v = values[r["damage_type"]]
        n = len(v)
        assert r["n"] == n and r["q25"] <= r["q50"] <= r["q75"]
        for q, x in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            lo = sum(1 for y in v if y < x)
            hi = sum(1 for y in v if y <= x)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_killers_respect_the_share(spark, sf001):
    feed = jobs.kill_feed_table(spark, sf001).where(
        F.col("kill_id").isNotNull() & (F.col("damage_type") == "weapon") & F.col("killer_id").isNotNull())
    total = feed.count()
    exact = {r["killer_id"]: r["count"] for r in feed.groupBy("killer_id").count().collect()}
    got = {r["killer_id"]: r["kills"] for r in jobs.approx_heavy_killers(spark, sf001).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * total} <= got.keys()
    assert all(exact[k] >= 0.009 * total and abs(got[k] - exact[k]) <= 0.001 * total for k in got)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_leaderboard_plan_is_jvm_only_and_broadcasts_lookups(spark, sf001):
    plan = _plan(jobs.ranked_duelists(spark, sf001, min_total=20))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan


def test_purchases_are_never_broadcast_to_kills(spark, scratch):
    """However small the purchase files look, no task holds all purchases."""
    path = "data/1/{}.csv"
    kills = [(path.format("kill"), "1", str(r), "1", str(r), "7", "8", "Vandal", "weapon", "1", "2") for r in range(4)]
    buys = [(path.format("econ"), str(r), p, w) for r in range(4) for p, w in (("7", "Phantom"), ("8", "vandal"))]
    spark.createDataFrame(kills, schemas.KILL_ROWS).write.parquet(f"{scratch}/kill_rows.parquet")
    spark.createDataFrame(buys, schemas.ECON_ROWS).write.parquet(f"{scratch}/econ_rows.parquet")
    mismatch = jobs.csv_weapon_mismatch(spark, scratch)
    assert "BroadcastHashJoin" not in _plan(mismatch)
    assert [tuple(r) for r in mismatch.collect()] == [("vandal", 4)]


def test_live_lines_meet_a_small_scope_without_a_shuffle(spark, sf0001, scratch, monkeypatch, capsys):
    """Only the match of kills with purchases shuffles the lines of a stream."""
    written = streaming.appended

    def shown(tables, paths):
        tables["duels"].explain()
        written(tables, paths)

    monkeypatch.setattr(streaming, "appended", shown)
    rates = jobs.streaming_duel_win_rates(spark, sf0001, state=f"{scratch}/state")
    plan = capsys.readouterr().out
    assert "StreamingSymmetricHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted(map(str, rates.collect())) == sorted(map(str, jobs.duel_win_rates(spark, sf0001).select(rates.columns).collect()))


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.agent_usage(spark, sf001))
    assert "locations" not in plan and "events" not in plan


# Jobs that are one declarative plan: no streaming query, write or iteration
# runs while they are built, so their plans can be read without running them.
PLANNED_JOBS = sorted(name for name in reference_sql() if not name.startswith("streaming_")
                      and name not in ("daily_landing_counts", "catalogue_upsert", "upsert_kill_facts"))


@pytest.mark.parametrize("name", PLANNED_JOBS)
def test_every_plan_is_jvm_only_without_pair_products(spark, sf001, name):
    # A job that writes its table returns the written files; what it computed is looked at here.
    computed = {"csv_kill_facts": lambda: jobs.Season(spark, sf001).csv_facts,
                "nested_kill_facts": lambda: jobs.Season(spark, sf001).nested_facts,
                "duel_leaderboard": lambda: jobs.ranked_duelists(spark, sf001)}
    plan = _plan(computed.get(name, lambda: getattr(jobs, name)(spark, sf001))())
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_streams_before_anything_has_arrived(spark, scratch):
    spark.createDataFrame([], schemas.LANDED_FILES).write.parquet(f"{scratch}/landed_files.parquet")
    spark.createDataFrame([], schemas.KILL_ROWS).write.parquet(f"{scratch}/kill_rows.parquet")
    for job in (jobs.streaming_landing_status, jobs.daily_landing_counts, jobs.streaming_kill_feed_ingest):
        assert job(spark, scratch, state=f"{scratch}/{job.__name__}").isEmpty()
