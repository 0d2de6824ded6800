"""No votes are lost: in the wide export, and between loaded and rejected votes of a warehouse."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ballotlake.operators.results import candidate_totals
from ballotlake.plans.presidential import clean_presidential, export_district_wide
from ballotlake.plans.warehouse import REJECTS, load_into, split_by_round
from ballotlake.operators import warehouse as wh
from ballotlake.sources import warehouse_store
from ballotlake.sources.warehouse_store import WarehouseStore


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_wide_export_holds_all_votes(spark, data_root, folder):
    wide = export_district_wide(spark, f"{data_root}/{folder}")
    slots = [F.coalesce(F.col(c), F.lit(0)) for c in wide.columns if c.startswith("votes_")]
    got = wide.agg(F.sum(sum(slots[1:], slots[0]))).first()[0]
    assert got == clean_presidential(spark, f"{data_root}/{folder}").agg(F.sum("votes")).first()[0]


def long_results(spark, like, rows):
    """Made-up results: (round, family name, given name, party, votes)."""
    common = {"election_type": "presidential", "election_year": 2022, "district_code": 1, "registered": 100,
              "abstentions": 10, "voters": 90, "valid": 80, "blank_null": 10}
    names = ["election_round", "last_name", "first_name", "party_label", "votes"]
    data = [common | dict(zip(names, r, strict=True)) for r in rows]
    return spark.createDataFrame([tuple(d.get(f.name) for f in like.fields) for d in data], like)


def test_candidates_without_given_name_are_loaded_or_rejected_and_rejects_stay(spark, small, scratch):
    schema = clean_presidential(spark, small).schema
    store = WarehouseStore(spark, scratch)
    first = long_results(spark, schema, [(1, "ALBE", None, "G", 30), (1, "BORN", None, None, 20), (1, "CARO", "Ann", "D", 30)])
    loaded = load_into(store, first)
    assert loaded.agg(F.sum("votes")).first()[0] == 60
    second = long_results(spark, schema, [(2, "CARO", "Ann", "D", 80)])
    assert load_into(store, second).agg(F.sum("votes")).first()[0] == 140
    rejected = store.read(REJECTS).collect()
    assert [(r.last_name, r.votes, r.reason) for r in rejected] == [("BORN", 20, "no_party")]


def test_rejected_votes_are_loaded_once_a_later_load_brings_the_party(spark, small, scratch):
    schema = clean_presidential(spark, small).schema
    store = WarehouseStore(spark, scratch)
    load_into(store, long_results(spark, schema, [(1, "BORN", "Bo", None, 20), (1, "CARO", "Ann", "D", 30)]))
    loaded = load_into(store, long_results(spark, schema, [(2, "BORN", "Bo", "G", 50)]))
    assert sorted((r.election_round, r.last_name, r.party_label, r.votes) for r in loaded.collect()) == [
        (1, "BORN", "G", 20), (1, "CARO", "D", 30), (2, "BORN", "G", 50)]
    assert store.read(REJECTS).count() == 0


def test_a_candidates_party_is_that_of_the_earliest_election_in_either_load_order(spark, small, scratch):
    schema = clean_presidential(spark, small).schema
    loads = [long_results(spark, schema, [(1, "Léger", "Jo", "G", 30), (1, "CARO", "Ann", "D", 5)]),
             long_results(spark, schema, [(2, "LEGER", "Jo", "C", 50), (2, "DUNE", "Al", "D", 1)])]
    for number, order in enumerate((loads, loads[::-1])):
        store = WarehouseStore(spark, f"{scratch}/{number}")
        for load in order:
            loaded = load_into(store, load)
        assert sorted((r.election_round, r.last_name, r.party_label, r.votes) for r in loaded.collect()) == [
            (1, "CARO", "D", 5), (1, "Léger", "G", 30), (2, "DUNE", "D", 1), (2, "Léger", "G", 50)]


@pytest.mark.parametrize("step", ["load_dimensions", "load_contests", "load_candidates", "load_votes", "unresolved_votes", "warehouse_violations"])
def test_a_load_stopped_at_any_step_loses_nothing_and_runs_again(spark, small, scratch, monkeypatch, step):
    schema = clean_presidential(spark, small).schema
    loads = [long_results(spark, schema, [(1, "BORN", "Bo", None, 20), (1, "CARO", "Ann", "D", 30)]),
             long_results(spark, schema, [(2, "EDER", "Eva", None, 7), (2, "CARO", "Ann", "D", 50)])]
    load_into(WarehouseStore(spark, scratch), loads[0])

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(wh, step, stop)
        with pytest.raises(KeyboardInterrupt):
            load_into(WarehouseStore(spark, scratch), loads[1])
    after_stop = WarehouseStore(spark, scratch)
    assert [r.last_name for r in after_stop.read(REJECTS).collect()] == ["BORN"] and after_stop.read("votes").count() == 1
    loaded = load_into(WarehouseStore(spark, scratch), loads[1])
    assert sorted((r.election_round, r.last_name, r.votes) for r in loaded.collect()) == [(1, "CARO", 30), (2, "CARO", 50)]
    assert sorted((r.last_name, r.votes) for r in WarehouseStore(spark, scratch).read(REJECTS).collect()) == [("BORN", 20), ("EDER", 7)]


def test_tables_stay_whole_over_many_appends_and_for_earlier_readers(spark, scratch, monkeypatch):
    monkeypatch.setattr(warehouse_store, "MOST_FOLDERS", 3)
    store = WarehouseStore(spark, scratch)
    store.create()
    for i in range(8):
        store.append("parties", spark.createDataFrame([(f"P{i}", i)], "party_label string, party_id int"))
        if i == 4:
            earlier = store.read("parties")
    store.replace_all({"parties": store.read("parties").filter("party_id > 5")})
    assert earlier.count() == 5 and WarehouseStore(spark, scratch).read("parties").count() == 2
    store.clear()
    assert store.read("parties").isEmpty() and earlier.count() == 5


def test_two_jobs_cannot_change_a_warehouse_at_once(spark, scratch):
    one, other = WarehouseStore(spark, scratch), WarehouseStore(spark, scratch)
    party = spark.createDataFrame([(1, "G")], "party_id int, party_label string")
    with pytest.raises(RuntimeError, match="meanwhile"), one.transaction():
        other.append("parties", party)
        one.append("parties", party)
    assert one.read("parties").count() == 1


def test_totals_apply_any_number_of_spelling_fixes(spark, small):
    stations = spark.read.parquet(f"{small}/pres_stations.parquet")
    aliases = spark.read.parquet(f"{small}/name_aliases.parquet").select("variant", "canonical")
    # Made-up fixes that match no name.
    more = aliases.unionByName(spark.range(20_000).select(F.concat(F.lit("NO"), "id").alias("variant"), F.lit("X").alias("canonical")))
    few, many = (sorted(map(tuple, candidate_totals(stations, a).collect()), key=repr) for a in (aliases, more))
    assert few == many


def test_split_by_round_gives_each_round_its_table(spark, small):
    first, second = (split_by_round(spark, small, n) for n in (1, 2))
    assert "election_round" not in first.columns
    assert first.count() > second.count() > 0
