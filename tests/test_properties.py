"""Properties of the shared operators on generated tables, NULLs and repeats included."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fraglens.operators.relational import (
    dense_index,
    first_per_key,
    join_on,
    key_set_difference,
    share_of_group,
    top_ranked,
    win_shares,
)
from fraglens.plans import duels

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

ids = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
weapons = st.sampled_from(["vandal", "phantom", "sheriff", None])

FACTS = "killer_id long, victim_id long, killer_ign string, victim_ign string, killer_weapon string, victim_weapon string"


def _facts(spark, rows):
    named = [(k, v, None if k is None else f"p{k}", None if v is None else f"p{v}", kw, vw) for k, v, kw, vw in rows]
    return spark.createDataFrame(named, FACTS)


fact_rows = st.lists(st.tuples(ids, ids, weapons, weapons), max_size=40)


@SETTINGS
@given(rows=fact_rows)
def test_wins_sum_to_duels_and_shares_are_proper(spark, rows):
    facts = _facts(spark, rows)
    rates = duels.duel_win_rates(facts).collect()
    chosen = [r for r in rows if r[2] in ("phantom", "vandal") and r[3] in ("phantom", "vandal")]
    assert sum(r["n"] for r in rates) == len(chosen)
    assert all(0 < r["prop"] <= 1 and r["n"] <= r["total"] for r in rates)


@SETTINGS
@given(rows=fact_rows, parts=st.integers(min_value=1, max_value=7))
def test_repartitioning_changes_nothing(spark, rows, parts):
    facts = _facts(spark, rows)
    once = Counter(map(tuple, duels.duel_win_rates(facts).collect()))
    again = Counter(map(tuple, duels.duel_win_rates(facts.repartition(parts)).collect()))
    assert once == again


@SETTINGS
@given(values=st.lists(st.tuples(ids, st.integers(min_value=0, max_value=3)), max_size=40),
       limit=st.integers(min_value=1, max_value=10))
def test_ranks_run_without_gaps(spark, values, limit):
    df = spark.createDataFrame(values, "player_id long, n long")
    ranked = top_ranked(df, [F.desc("n"), F.asc_nulls_last("player_id")], limit).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, min(limit, len(values)) + 1))
    ordered = [r["n"] for r in sorted(ranked, key=lambda r: r["rank"])]
    assert ordered == sorted(ordered, reverse=True)


@SETTINGS
@given(keys=st.lists(st.tuples(ids, ids), max_size=30))
def test_a_table_reconciled_with_itself_is_empty(spark, keys):
    df = spark.createDataFrame(keys, "match_id long, round_id long")
    assert key_set_difference(df, df, ["match_id", "round_id"], "a", "b").count() == 0


@SETTINGS
@given(left=st.lists(ids, max_size=30), right=st.lists(ids, unique=True, max_size=8))
def test_unique_key_left_join_keeps_the_row_count(spark, left, right):
    lhs = spark.createDataFrame([(k,) for k in left], "k long")
    rhs = spark.createDataFrame([(k, f"v{k}") for k in right], "k long, v string")
    out = join_on(lhs, rhs, ["k"], "left").collect()
    assert len(out) == len(left)
    # Missing keys match each other, so a NULL key finds the NULL row when there is one.
    assert all(r["v"] == (f"v{r['k']}" if r["k"] in right else None) for r in out)


@SETTINGS
@given(rows=st.lists(st.tuples(ids, st.integers(min_value=0, max_value=5), st.integers(min_value=0, max_value=99)),
                     max_size=30, unique_by=lambda r: (r[0], r[1])))
def test_first_per_key_picks_the_smallest_order(spark, rows):
    df = spark.createDataFrame(rows, "k long, pos long, v long")
    got = {r["k"]: (r["pos"], r["v"]) for r in first_per_key(df, ["k"], [F.col("pos")]).collect()}
    want = {}
    for k, pos, v in rows:
        if k not in want or pos < want[k][0]:
            want[k] = (pos, v)
    assert got == want


@SETTINGS
@given(rows=fact_rows)
def test_win_shares_keep_only_winners(spark, rows):
    facts = _facts(spark, rows)
    shares = win_shares(facts, {"player_id": F.col("killer_id")}, {"player_id": F.col("victim_id")}).collect()
    winners = Counter(r[0] for r in rows)
    appearances = Counter(r[0] for r in rows) + Counter(r[1] for r in rows)
    assert {r["player_id"]: (r["n"], r["total"]) for r in shares} == {
        p: (winners[p], appearances[p]) for p in winners}


@SETTINGS
@given(keys=st.lists(st.integers(min_value=-50, max_value=50), unique=True, max_size=40),
       parts=st.integers(min_value=1, max_value=6))
def test_dense_index_numbers_every_row_once(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts).checkpoint()
    got = {r["k"]: r["idx"] for r in dense_index(df, "k").collect()}
    assert set(got) == set(keys)
    assert sorted(got.values()) == list(range(len(keys)))


@SETTINGS
@given(a=st.lists(st.tuples(ids, ids), max_size=25), b=st.lists(st.tuples(ids, ids), max_size=25))
def test_key_set_difference_matches_set_arithmetic(spark, a, b):
    left = spark.createDataFrame(a, "match_id long, round_id long")
    right = spark.createDataFrame(b, "match_id long, round_id long")
    got = {(r["match_id"], r["round_id"], r["only_in"])
           for r in key_set_difference(left, right, ["match_id", "round_id"], "a", "b").collect()}
    want = {(*k, "a") for k in set(a) - set(b)} | {(*k, "b") for k in set(b) - set(a)}
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(ids, st.integers(min_value=1, max_value=9)), min_size=1, max_size=30))
def test_group_shares_sum_to_one_per_group(spark, rows):
    df = spark.createDataFrame([(g, i, n) for i, (g, n) in enumerate(rows)], "g long, i long, n long")
    out = share_of_group(df, "n", ["g"]).collect()
    assert len(out) == len(rows)
    totals = Counter()
    for g, n in rows:
        totals[g] += n
    for r in out:
        assert r["total"] == totals[r["g"]]
    per_group = Counter()
    for r in out:
        per_group[r["g"]] += r["prop"]
    assert all(abs(v - 1.0) < 1e-9 for v in per_group.values())
