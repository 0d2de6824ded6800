"""Each job with reference SQL gives the same rows as that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from ballotlake.plans import modeling, municipal, outcomes, presidential, results, stations, warehouse
from ballotlake.plans.oracles import oracle_queries
from compare import assert_same_rows

JOBS = {}
for module in (stations, presidential, municipal, results, warehouse, outcomes, modeling):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__:
            JOBS.setdefault(name, fn)

SQL = oracle_queries()
# Jobs that load a warehouse first are slower; the odd-rows copy runs the quick ones.
WAREHOUSE_BASED = {
    "election_facts", "election_facts_full", "split_by_round", "party_results", "final_round",
    "district_winners", "last_two_years", "party_share_swing",
}


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_small(spark, small, name):
    assert_same_rows(JOBS[name](spark, small), small, SQL[name])


@pytest.mark.parametrize("name", sorted(set(SQL) - WAREHOUSE_BASED))
def test_matches_reference_sql_odd_rows(spark, odd, name):
    assert_same_rows(JOBS[name](spark, odd), odd, SQL[name])
