"""Forecasts and tests over time on election results made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ballotlake.operators import learning as ml
from ballotlake.operators import training as tr
from ballotlake.plans import modeling

SETTINGS = ml.ModelSettings(lr_max_iter=20, rf_trees=5, rf_max_depth=3, gbt_rounds=3, gbt_depth=2, max_bins=16)
YEARS = {"Presidentielle": (2007, 2012, 2017, 2022), "Municipales": (2001, 2008, 2014, 2020)}


@pytest.fixture(scope="module")
def facts(spark):
    dice, rows = random.Random(8), []
    for kind, years in YEARS.items():
        for year in years:
            for district in range(1, 13):
                for r, parties in ((1, "ABCD"), (2, "AB" if district % 2 else "BC")):
                    votes = [dice.randint(10, 90) for _ in parties]
                    rows += [(kind, year, r, district, p, v, 500, sum(votes) + 9, sum(votes)) for p, v in zip(parties, votes, strict=True)]
    schema = "election_type string, election_year int, election_round int, district_code int, party_label string, votes long, registered long, voters long, valid long"
    return spark.createDataFrame(rows, schema).cache()


def rows_by_key(table, *key):
    return {tuple(r[k] for k in key): r.asDict() for r in table.collect()}


def test_each_year_knows_only_earlier_elections(facts):
    results = tr.party_results(facts)
    key = ("election_year", "district_code", "party_label")
    rows = rows_by_key(tr.rows_of_all_years(results), *key)
    assert {k[0] for k in rows} == {2012, 2017, 2022} and len(rows) == 3 * 48
    told = {(r.election_type, r.election_year, r.election_round, r.district_code, r.party_label): r for r in results.collect()}
    for (year, district, party), row in rows.items():
        before = [max(y for y in YEARS["Presidentielle"] if y < year), *[y for y in YEARS["Municipales"] if y < year][-2:]]
        for name, kind, then in zip(("target_share_year_1", "secondary_share_year_1", "secondary_share_year_2"), ("Presidentielle", "Municipales", "Municipales"), before, strict=True):
            for r in (1, 2):
                past = told.get((kind, then, r, district, party))
                assert row[f"{name}_tour_{r}"] == (past.vote_share if past else 0.0)
                assert row[f"{name}_turnout_tour_{r}"] == told[kind, then, r, district, "B"].turnout


def test_results_of_the_test_year_change_no_feature_and_no_fit(spark, facts, monkeypatch):
    def predictions(table):
        monkeypatch.setattr(modeling, "load_warehouse", lambda *_: table)
        found, ranking, confusion = modeling.run_temporal_validation(spark, "", settings=SETTINGS)
        assert ranking.count() == 3 and confusion.agg(F.sum("count")).first()[0] == 3 * 48
        return rows_by_key(found, "model", *ml.KEY)

    latest = F.col("election_year") == 2022
    changed = facts.withColumn("votes", F.when(latest, 100 - F.col("votes")).otherwise(F.col("votes")))
    one, other = predictions(facts), predictions(changed)
    assert len(one) == 3 * 48 and {r["election_year"] for r in one.values()} == {2022}
    assert {k: r["probability"] for k, r in one.items()} == {k: r["probability"] for k, r in other.items()}
    assert any(one[k]["label"] != other[k]["label"] for k in one)
    assert all(0 <= r["probability"] <= 1 and r["prediction"] in ("Won", "Lost") for r in one.values())


def test_a_single_usable_year_is_an_error(facts):
    with pytest.raises(ValueError):
        tr.rows_of_all_years(tr.party_results(facts.filter("election_year > 2007")).filter("election_year != 2008"))


def test_forecast_moves_on_by_one_election_and_names_one_winner_per_district(spark, facts, monkeypatch):
    results = tr.party_results(facts)
    coming = rows_by_key(tr.rows_to_forecast(results, tr.plan_training(results)), *ml.KEY)
    told = results.filter("election_type = 'Presidentielle' AND election_year = 2022 AND election_round = 1").collect()
    assert {k: r["target_share_year_1_tour_1"] for k, r in coming.items()} == {(r.district_code, r.party_label): r.vote_share for r in told}
    monkeypatch.setattr(modeling, "load_warehouse", lambda *_: facts)
    one, other = (rows_by_key(modeling.forecast_next_election(spark, "", settings=SETTINGS), *ml.KEY) for _ in range(2))
    assert one == other and set(one) == set(coming)
    for district in range(1, 13):
        own = [r for r in one.values() if r["district_code"] == district]
        best = min(own, key=lambda r: (-r["probability"], r["party_label"]))
        assert [r["party_label"] for r in own if r["forecast_winner"]] == [best["party_label"]]
