"""Column helpers and table operators on rows the tests build."""

from __future__ import annotations

from pyspark.sql import functions as F

from fraglens.functions.columns import (
    clean_cell,
    clean_names,
    in_set,
    lacks_text,
    lenient_long,
    parent_dir,
    snake_case,
    snake_case_columns,
)
from fraglens.operators.relational import (
    first_per_key,
    join_on,
    key_set_difference,
    last_per_key,
    top_ranked,
    win_shares,
)


def test_snake_case_names():
    assert snake_case("roundTimeMillis") == "round_time_millis"
    assert snake_case("team1Id") == "team1_id"
    assert snake_case("locationX") == "location_x"
    assert clean_names(["a", "A", "a"]) == ["a", "a_2", "a_3"]


def test_snake_case_nested(spark):
    df = spark.createDataFrame([(1, [(2, 3)])], "matchId long, events array<struct<roundId:long, playerId:long>>")
    out = snake_case_columns(df)
    assert out.columns == ["match_id", "events"]
    assert out.schema["events"].dataType.elementType.names == ["round_id", "player_id"]
    assert out.select(F.inline("events")).first()["player_id"] == 3


def test_lenient_integers_and_cells(spark):
    df = spark.createDataFrame([("12",), (" 3.7 ",), ("x",), (None,), ("12.0",), ("NA",), ("",), ("-2.5",)], "c string")
    got = [r[0] for r in df.select(lenient_long(clean_cell("c"))).collect()]
    assert got == [12, 3, None, None, 12, None, None, -2]


def test_paths_and_predicates(spark):
    df = spark.createDataFrame([("data/12/kill.csv", None), ("kill.csv", "NA 2021")], "p string, name string")
    rows = df.select(parent_dir("p").alias("d"), lacks_text("name", "2021", missing=True).alias("keep"),
                     in_set("name", [None, "x"]).alias("member")).collect()
    assert [tuple(r) for r in rows] == [("12", True, True), (None, False, False)]


def test_null_keys_match_in_joins(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b")], "k long, v string")
    right = spark.createDataFrame([(None, "x"), (None, "y"), (2, "z")], "k long, w string")
    joined = join_on(left, right, ["k"], "left")
    assert sorted((r["v"], r["w"]) for r in joined.collect()) == [("a", None), ("b", "x"), ("b", "y")]
    assert join_on(left, right, ["k"], "left_anti").count() == 1
    assert join_on(left, right, ["k"], "left", null_safe=False).count() == 2


def test_first_and_last_per_key(spark):
    df = spark.createDataFrame([(1, 0, "old"), (1, 1, "new"), (None, 5, "n5"), (None, 2, "n2")],
                               "k long, o long, v string")
    first = {r["k"]: r["v"] for r in first_per_key(df, ["k"], [F.col("o")]).collect()}
    last = {r["k"]: r["v"] for r in last_per_key(df, ["k"], [F.col("o")]).collect()}
    assert first == {1: "old", None: "n2"}
    assert last == {1: "new", None: "n5"}


def test_win_shares_self_kill_and_winless(spark):
    facts = spark.createDataFrame([(1, 2), (1, 1), (3, 1)], "w long, l long")
    out = {r["p"]: (r["n"], r["total"]) for r in
           win_shares(facts, {"p": F.col("w")}, {"p": F.col("l")}).collect()}
    assert out == {1: (2, 4), 3: (1, 1)}


def test_key_set_difference_null_keys(spark):
    a = spark.createDataFrame([(1, None), (2, 2), (2, 2)], "x long, y long")
    b = spark.createDataFrame([(1, None), (3, 3)], "x long, y long")
    out = {tuple(r) for r in key_set_difference(a, b, ["x", "y"], "a", "b").collect()}
    assert out == {(2, 2, "a"), (3, 3, "b")}


def test_top_ranked_is_gapless(spark):
    df = spark.createDataFrame([(i, float(i % 3)) for i in range(10)], "id long, s double")
    out = top_ranked(df, [F.desc("s"), F.asc("id")], 4).orderBy("rank").collect()
    assert [r["rank"] for r in out] == [1, 2, 3, 4]
    assert [r["id"] for r in out] == [2, 5, 8, 1]


def test_bucketed_table_reads_in_place_and_leaves_no_catalog_entry(spark):
    from fraglens.operators.iterative import bucketed
    df = spark.createDataFrame([(i % 5, i) for i in range(40)], "k long, v long")
    with bucketed(df, "k", "test_bucketed") as table:
        assert sorted(map(tuple, table.collect())) == sorted(map(tuple, df.collect()))
        # Grouping by the bucket key needs no shuffle: the layout is read in place.
        grouped = table.groupBy("k").agg(F.sum("v"))
        assert "Exchange" not in grouped._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, grouped.collect())) == [(k, sum(range(k, 40, 5))) for k in range(5)]
    assert not any(t.name.startswith("fraglens_test_bucketed") for t in spark.catalog.listTables())
