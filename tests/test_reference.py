"""Every job against its reference SQL in DuckDB, on generated and on odd tables."""

from __future__ import annotations

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from fraglens import jobs
from fraglens.plans.reference_sql import reference_sql

NAMES = sorted(reference_sql())


@pytest.fixture(scope="module")
def connections(sf001, odd):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, connections, name, tables):
    folder, con = connections[tables]
    cols, got = rows_of_spark(getattr(jobs, name)(spark, folder))
    want = rows_of_duck(con, reference_sql()[name], cols)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", ["duel_leaderboard", "weapon_category_duel_leaderboard", "streaming_duel_leaderboard"])
def test_leaderboards_match_reference_sql_where_players_reach_the_threshold(spark, sf01, name):
    cols, got = rows_of_spark(getattr(jobs, name)(spark, sf01))
    want = rows_of_duck(duck(sf01), reference_sql()[name], cols)
    assert sum(got.values()) > 0
    assert got == want, diff(got, want)
