"""Audit sample, approximate turnout quantiles and the candidate upsert, against brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ballotlake.operators import stations as st
from ballotlake.plans.warehouse import upsert_candidates
from ballotlake.sources.tables import Tables

STRATUM = ["election_year", "election_round", "code_departement"]
KEY = [*STRATUM, "code_commune", "code_bvote"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_audit_sample_takes_the_quota_of_every_stratum_whatever_the_partitioning(spark, folder):
    stations = Tables(spark, folder).pres_stations
    current = st.current_rows(stations)
    sizes = current.groupBy(*STRATUM).count().toPandas()
    sample = st.sample_stations_for_audit(current).toPandas()
    assert not sample.duplicated(KEY).any()
    got = sample.groupby(STRATUM, dropna=False).agg(n=("code_bvote", "size"), s=("stratum_stations", "max"))
    for _, row in sizes.iterrows():
        k = tuple(row[c] for c in STRATUM)
        assert got.loc[k, "s"] == row["count"]
        assert got.loc[k, "n"] == math.ceil(0.01 * row["count"])
    # The same draw from the same rows split and ordered differently.
    reshuffled = st.current_rows(stations.repartition(7, "source_file").orderBy(F.rand(3)))
    again = st.sample_stations_for_audit(reshuffled).toPandas()
    as_set = lambda df: set(map(tuple, df[KEY].astype(str).values))
    assert as_set(again) == as_set(sample)
    keys = set(map(tuple, current.select(*KEY).toPandas().astype(str).values))
    assert as_set(sample) <= keys


def test_turnout_quantiles_are_group_values_at_the_right_rank(spark, folder):
    current = st.current_rows(Tables(spark, folder).pres_stations)
    result = st.approx_turnout_quantiles(current).toPandas()
    turnouts = st.station_turnouts(current).select(*STRATUM, "turnout").toPandas()
    groups = turnouts.groupby(STRATUM, dropna=False)
    assert len(result) == groups.ngroups
    for _, row in result.iterrows():
        values = sorted(groups.get_group(tuple(row[c] for c in STRATUM))["turnout"])
        n = len(values)
        assert row["stations"] == n
        for p, col in [(0.1, "q10"), (0.5, "q50"), (0.9, "q90")]:
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, f"{col} is not a turnout of its group"
            # One rank of rounding on top of the sketch's 1 % rank error: even
            # the exact quantile of a small group sits up to one rank from p x n.
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_upsert_keeps_existing_rows_and_adds_new_ids_reproducibly(spark, data_root):
    base = f"{data_root}/sf0.001"
    prior = Tables(spark, base).prior_candidates.toPandas()
    merged = upsert_candidates(spark, base).toPandas()
    existing = merged[merged["source"] == "existing"]
    added = merged[merged["source"] == "added"]
    cols = ["candidate_id", "last_name", "first_name", "party_label", "first_year"]
    key = lambda df: sorted(map(tuple, df[cols].astype(str).values))
    assert key(existing) == key(prior)
    assert added["party_label"].notna().all()
    assert added["candidate_id"].is_unique
    assert (added["candidate_id"] > prior["candidate_id"].max()).all()
    assert not merged.duplicated(["last_name", "first_name"]).any()
    assert key(upsert_candidates(spark, base).toPandas()) == key(merged)
