"""Warehouse loads: idempotent, order-independent, with stable collision-checked contest ids."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ballotlake.operators import warehouse as wh
from ballotlake.plans.municipal import clean_municipal
from ballotlake.plans.presidential import clean_presidential
from ballotlake.plans.warehouse import load_into
from ballotlake.sources.tables import Tables
from ballotlake.sources.warehouse_store import WarehouseStore

FACT_COLUMNS = ["election_type", "election_year", "election_round", "district_code", "last_name", "first_name",
                "party_label", "votes", "registered", "abstentions", "voters", "valid", "blank_null"]


def facts(df):
    return sorted(tuple(r) for r in df.select(*FACT_COLUMNS).collect())


@pytest.fixture(scope="module")
def inputs(spark, small):
    pres = clean_presidential(spark, small).cache()
    muni = clean_municipal(spark, small).cache()
    return pres, muni, Tables(spark, small).prior_candidates


def test_loading_twice_equals_loading_once(spark, inputs, scratch):
    pres, muni, prior = inputs
    store = WarehouseStore(spark, scratch)
    long = pres.unionByName(muni)
    once = facts(load_into(store, long, prior))
    counts = {t: store.read(t).count() for t in ["parties", "elections", "districts", "candidates", "contests", "votes"]}
    twice = facts(load_into(store, long, prior))
    assert once == twice
    assert counts == {t: store.read(t).count() for t in counts}
    assert store.read("votes").groupBy("candidate_id", "contest_id").count().filter("count > 1").count() == 0


def test_load_order_does_not_matter(spark, inputs, scratch):
    pres, muni, prior = inputs
    together = facts(load_into(WarehouseStore(spark, scratch + "/a"), pres.unionByName(muni), prior))
    split = WarehouseStore(spark, scratch + "/b")
    load_into(split, muni, prior)
    apart = facts(load_into(split, pres, prior))
    assert together == apart


def test_rejected_votes_are_kept_apart(spark, inputs, scratch):
    pres, muni, prior = inputs
    long = pres.unionByName(muni)
    store = WarehouseStore(spark, scratch)
    loaded = load_into(store, long, prior)
    rejected = store.read("rejected_votes")
    total_in = long.agg(F.sum("votes")).first()[0]
    total_out = loaded.agg(F.sum("votes")).first()[0] + (rejected.agg(F.sum("votes")).first()[0] or 0)
    assert total_in == total_out


def test_contest_ids_are_stable_and_collisions_fail(spark, inputs):
    pres, muni, _ = inputs
    keys = pres.unionByName(muni).select(*wh.CONTEST_KEY)
    a = {tuple(r[:4]): r[4] for r in wh.contest_ids(keys).collect()}
    b = {tuple(r[:4]): r[4] for r in wh.contest_ids(keys.repartition(5).limit(10**9).filter("district_code < 10")).collect()}
    assert all(a[k] == v for k, v in b.items())
    assert len(set(a.values())) == len(a)
    with pytest.raises(Exception, match="collision"):
        wh.contest_ids(keys, id_expr=F.lit(1).cast("long")).collect()


def test_resolution_ignores_case_accents_and_trailing_spaces(spark):
    # Made-up candidates for the test.
    prior = spark.createDataFrame(
        [(1, "LÉGER", "Jo", "C", 2001), (2, "ROC", "Ana", "G", 2001), (3, "Roc", "ana", "D", 2002)],
        "candidate_id long, last_name string, first_name string, party_label string, first_year int",
    )
    incoming = spark.createDataFrame([("LEGER ", "Jo"), ("roc", "Ana"), ("NEW", "One")], "last_name string, first_name string")
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in wh.resolve_candidate_ids(incoming, prior).collect()}
    assert got == {("LEGER ", "Jo"): (1, 1, "matched"), ("roc", "Ana"): (2, None, "ambiguous"), ("NEW", "One"): (0, None, "new")}
