"""Real files on disk: CSV reading by header, landing, merges and quarantine."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fraglens import jobs
from fraglens.functions.columns import bad_integer_cell
from fraglens.schemas import KILL_CSV_COLUMNS, KILL_ROWS
from fraglens.sources.feeds import kill_feed
from fraglens.sources.landing import land_series, list_landing, read_csv_by_header
from fraglens.sources.sinks import merged, write_table


def _put(root: str, rel: str, text: str) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_csv_read_by_each_files_header(spark, scratch):
    # Made-up landed files: reordered and missing columns, NA and padded cells,
    # look-alike names, a nested directory and a header-only file.
    _put(scratch, "1/kill.csv", "killId,weapon,matchId\n5, Vandal ,7\n6,NA,\n")
    _put(scratch, "1/kill.csv.bak", "matchId,weapon,killId\n7,Phantom,8\n")
    _put(scratch, "1/overkill.csv", 'weapon,killId\n"",9\n')
    _put(scratch, "1/sub/kill.csv", "killId\n10\n")
    _put(scratch, "2/kill.csv", "killId,weapon\n")
    _put(scratch, "2/econ.csv", "roundId,playerId,weapon\n1,2,x\n")
    lines = read_csv_by_header(spark, scratch, "*kill.csv*", ["matchId", "killId", "weapon"])
    rows = sorted(((r["file_path"].split(scratch)[-1], r["matchId"], r["killId"], r["weapon"]) for r in lines.collect()),
                  key=lambda t: tuple("" if v is None else v for v in t))
    assert rows == [
        ("/1/kill.csv", None, "6", "NA"),
        ("/1/kill.csv", "7", "5", " Vandal "),
        ("/1/kill.csv.bak", "7", "8", "Phantom"),
        ("/1/overkill.csv", None, "9", None),
        ("/1/sub/kill.csv", None, "10", None),
    ]


def test_csv_lines_longer_or_shorter_than_their_header(spark, scratch):
    # Made-up lines: one cell too many, one too few, one that repeats the header.
    _put(scratch, "1/kill.csv", 'killId,weapon\n1,"a,b",extra\n2\nkillId,weapon\n')
    lines = read_csv_by_header(spark, scratch, "*.csv", ["weapon", "killId"])
    assert sorted((r["killId"], r["weapon"]) for r in lines.collect()) == [("1", "a,b"), ("2", None), ("killId", "weapon")]


def test_list_landing_reads_no_contents(spark, scratch):
    _put(scratch, "5/kill.csv", "killId\n1\n")
    _put(scratch, "5/econ.csv", "")
    listed = {(r["series_dir"], r["file_name"], r["bytes"]) for r in list_landing(spark, scratch).collect()}
    # Zero-byte files and empty directories do not show in a content-free listing.
    assert listed == {("5", "kill.csv", 9)}


def test_quarantine_keeps_bad_lines_whole(spark):
    raw = spark.createDataFrame(
        [("data/3/kill.csv", "1", "2", "3.0", "4", "5", "6", " Vandal", "weapon", "7", "8"),
         ("data/3/kill.csv", "1", "x", "3", "4", "5", "6", "Vandal", "weapon", "7", "8"),
         ("data/tmp/kill.csv", "NA", "", "3", "4", "5", "6", "Vandal", "weapon", "7", "8")],
        ["file_path", *KILL_CSV_COLUMNS])
    feed = kill_feed(raw)
    good = feed.good.orderBy(F.col("series_id").asc_nulls_last()).collect()
    assert [(r["series_id"], r["match_id"], r["round_id"], r["round_number"], r["weapon"]) for r in good] == [
        (3, 1, 2, 3, "Vandal"), (None, None, None, 3, "Vandal")]
    bad = feed.quarantine.collect()
    assert len(bad) == 1 and bad[0]["roundId"] == "x"


def test_cells_that_hold_no_whole_number_of_their_size(spark):
    cells = {None: False, "": False, " NA ": False, "+7.": False, "-12.00 ": False, "007": False, "na": True, "3.7": True, "1e3": True,
             "\t7": True, "7 7": True, "2147483648": False, "9223372036854775807": False, "9223372036854775808": True}
    df = spark.createDataFrame([(c,) for c in cells], "c string").select("c", bad_integer_cell("c"), bad_integer_cell("c", "int"))
    assert [tuple(r) for r in df.collect()] == [
        (c, bad, bad or c in ("2147483648", "9223372036854775807")) for c, bad in cells.items()]


def test_feed_parsing_stays_small_enough_to_be_compiled(spark):
    """The JVM runs generated methods of more than 8,000 bytes uncompiled, many times slower."""
    for lines in kill_feed(spark.createDataFrame([("data/3/kill.csv", *"1" * 10)], KILL_ROWS)):
        code = spark._jvm.PythonSQLUtils.explainString(lines._jdf.queryExecution(), "codegen")
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
        assert sizes and max(sizes) < 8000


def test_landing_twice_lands_nothing_new(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "series_id long, v string")
    root = f"{scratch}/landing"
    land_series(rows, root)
    again = land_series(rows.union(spark.createDataFrame([(3, "d")], "series_id long, v string")), root)
    assert {r["series_id"] for r in again.collect()} == {3}
    assert spark.read.parquet(root).count() == 4


def test_merge_is_rerunnable(spark):
    first = spark.createDataFrame([(1, "a", 0), (1, "b", 1), (2, "c", 0)], "id long, v string, o long")
    table = merged(None, first, ["id"], [F.col("o")], updates_first=True)
    assert {r["id"]: r["v"] for r in table.collect()} == {1: "b", 2: "c"}
    again = merged(table, first, ["id"], [F.col("o")], updates_first=True)
    assert sorted(again.collect()) == sorted(table.collect())
    later = spark.createDataFrame([(2, "z", 0)], "id long, v string, o long")
    assert {r["id"]: r["v"] for r in merged(again, later, ["id"], [F.col("o")], updates_first=True).collect()} == {1: "b", 2: "z"}


def test_merge_changes_only_the_keys_of_its_updates(spark):
    rows = spark.range(1000).select("id", F.lit("old").alias("v"), F.lit(1).alias("o"))
    change = spark.createDataFrame([(7, "new", 1), (8, "stale", 0), (None, "new", 1)], "id long, v string, o int")
    table = merged(rows, change, ["id"], [F.col("o")])
    assert table.count() == 1001 and {r["id"] for r in table.where("v <> 'old'").collect()} == {7, None}
    assert merged(table, change.limit(0), ["id"], [F.col("o")]).count() == 1001
    assert merged(None, change.limit(0), ["id"], [F.col("o")]).isEmpty()


@pytest.mark.parametrize("job", [jobs.catalogue_upsert, jobs.upsert_kill_facts])
def test_merged_tables_go_on_from_the_former_one(spark, odd, scratch, job):
    first = job(spark, odd, output=f"{scratch}/first")
    again = job(spark, odd, current=f"{scratch}/first", output=f"{scratch}/second")
    assert first.count() == again.count() > 0 and again.exceptAll(first).isEmpty()


def test_writing_never_replaces_a_folder(spark, scratch):
    write_table(spark.range(3), f"{scratch}/t")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(9), f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 3
