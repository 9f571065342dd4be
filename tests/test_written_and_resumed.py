"""Written outputs, quarantines, resumed streams and wide headers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fraglens import jobs
from fraglens.plans.rosters import latest_team_rosters
from fraglens.sources.feeds import kill_feed
from fraglens.sources.landing import read_csv_by_header
from fraglens.sources.sinks import Releases


def test_header_of_any_width(spark, scratch):
    names = [f"c{i}" for i in range(100)]
    with open(os.path.join(scratch, "wide.csv"), "w") as out:
        out.write(",".join(names) + "\n" + ",".join(map(str, range(100))) + "\n")
    assert [tuple(r) for r in read_csv_by_header(spark, scratch, "*.csv", ["c7", "c99"]).select("c7", "c99").collect()] == [
        ("7", "99")]


def test_only_whole_numbers_pass_the_feed(spark, sf0001):
    line = spark.read.parquet(f"{sf0001}/kill_rows.parquet").limit(1)
    cells = ["12.0", " 12 ", "3.7", "1e3", "x"]
    lines = line.drop("killId").crossJoin(spark.createDataFrame([(c,) for c in cells], "killId string"))
    tables = kill_feed(lines.select(line.columns))
    assert [r["kill_id"] for r in tables.good.collect()] == [12, 12]
    assert {r["killId"] for r in tables.quarantine.collect()} == {"3.7", "1e3", "x"}


def test_feed_is_written_with_its_quarantine(spark, sf0001, scratch):
    table = jobs.kill_feed_table(spark, sf0001, output=f"{scratch}/feed")
    assert spark.read.parquet(f"{scratch}/feed/lines").count() == table.count() > 0
    total = spark.read.parquet(f"{sf0001}/kill_rows.parquet").count()
    assert spark.read.parquet(f"{scratch}/feed/quarantine").count() == total - table.count()


@pytest.mark.parametrize("job", [jobs.streaming_kill_feed_ingest, jobs.daily_landing_counts])
def test_stream_resumes_without_loss_or_repeats(spark, sf0001, scratch, job):
    name = "kill_rows" if job is jobs.streaming_kill_feed_ingest else "landed_files"
    rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
    half = F.pmod(F.xxhash64(*rows.columns), F.lit(2))
    folder = f"{scratch}/{name}.parquet"
    rows.where(half == 0).write.parquet(folder)
    job(spark, scratch, state=f"{scratch}/state").count()
    rows.where(half == 1).write.mode("append").parquet(folder)
    resumed = job(spark, scratch, state=f"{scratch}/state")
    whole = job(spark, sf0001)
    assert sorted(map(str, resumed.collect())) == sorted(map(str, whole.select(resumed.columns).collect()))


def test_landing_twice_adds_nothing(spark, sf0001, scratch):
    first = jobs.land_series_incremental(spark, sf0001, f"{scratch}/landing").collect()
    again = jobs.land_series_incremental(spark, sf0001, f"{scratch}/landing").collect()
    assert sorted(first) == sorted(again) and first


def test_rosters_read_sides_inside_each_document(spark):
    docs = spark.createDataFrame([(1, 10, 20, [(5, 1), (6, 2)]), (1, 30, 40, [(7, 1), (8, 2)])],
                                 "id long, team1Id long, team2Id long, playerStats array<struct<playerId:long,teamNumber:int>>")
    assert {(r["team_id"], r["player_id"]) for r in latest_team_rosters(docs).collect()} == {(10, 5), (20, 6), (30, 7), (40, 8)}


def test_season_release_holds_every_table_and_repeats_its_manifest(spark, sf001, scratch):
    first = {r["table_name"]: r["rows"] for r in jobs.season_release(spark, sf001, output=scratch).collect()}
    assert len(first) == 9
    release = Releases(spark, scratch)
    for name, rows in first.items():
        alone, published = getattr(jobs, name)(spark, sf001), release.read(name)
        assert published.columns == alone.columns
        assert published.count() == rows and published.exceptAll(alone).isEmpty() and alone.count() == rows, name
    assert {r["table_name"]: r["rows"] for r in jobs.season_release(spark, sf001, output=scratch).collect()} == first


def test_failed_release_leaves_the_previous_one(spark, scratch):
    release = Releases(spark, scratch)
    assert release.manifest() is None
    release.add("numbers", spark.range(3))
    release.add("none", spark.range(0))
    assert {(r["table_name"], r["rows"]) for r in release.publish().collect()} == {("numbers", 3), ("none", 0)}
    broken = Releases(spark, scratch)
    broken.add("numbers", spark.range(9))
    with pytest.raises(Exception, match="made to fail"):
        broken.add("none", spark.range(1).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")))
    assert Releases(spark, scratch).read("numbers").count() == 3
    assert Releases(spark, scratch).read("none").count() == 0


def test_releases_start_no_python_workers(spark, scratch, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "parallelize", lambda *_: pytest.fail("rows made in Python"))
    for rows in (2, 5):
        release = Releases(spark, scratch)
        release.add("numbers", spark.range(rows))
        assert [tuple(r)[:2] for r in release.publish().collect()] == [("numbers", rows)]
    assert Releases(spark, scratch).publish().count() == 1  # without tables there is no new release


def test_facts_straight_from_landed_files(spark, sf0001, scratch):
    for name in ("kill_rows", "econ_rows"):
        for path, lines in spark.read.parquet(f"{sf0001}/{name}.parquet").toPandas().groupby("file_path"):
            os.makedirs(os.path.dirname(f"{scratch}/{path}"), exist_ok=True)
            # Columns in another order than the tables have them.
            lines[sorted(lines.columns.drop("file_path"))].to_csv(f"{scratch}/{path}", index=False)
    for job in (jobs.csv_kill_facts, jobs.kill_feed_table, jobs.econ_feed_table):
        landed, table = job(spark, sf0001, landing_root=f"{scratch}/data"), job(spark, sf0001)
        assert table.count() > 0 and landed.count() == table.count(), job.__name__
        assert landed.exceptAll(table).isEmpty(), job.__name__
