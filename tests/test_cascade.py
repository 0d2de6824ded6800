"""Deletions and id changes on a small hand-built warehouse with a known outcome."""

from __future__ import annotations

from ballotlake.operators.cascade import apply_deletions, remap_ids
from ballotlake.sources.warehouse_store import TABLE_ORDER, WarehouseStore


def build(spark, root):
    store = WarehouseStore(spark, root)
    store.create()
    rows = {
        "parties": [(1, "A"), (2, "B"), (3, "C")],
        "elections": [(10, "Presidentielle", 2022, 1), (11, "Presidentielle", 2022, 2)],
        "districts": [(100, 1), (101, 2)],
        "candidates": [(1000, 1, "ROC", "Jo", 2022, 1), (1001, 2, "LE BRUN", "Marie", 2022, 1), (1002, 1, "DUPONT", "Jean", 2022, 1)],
        "contests": [(500, 10, 100, 80, 20, 60, 50, 10), (501, 11, 101, 10, 10, 0, 0, 0)],
        "votes": [(1000, 500, 30), (1001, 500, 20), (1002, 501, 0)],
    }
    for name in TABLE_ORDER:
        store.append(name, spark.createDataFrame(rows[name], store.schemas[name]))
    return store


def ids(store, name, col):
    return sorted(r[0] for r in store.read(name).select(col).collect())


def test_votes_follow_deleted_contests_and_referenced_parents_block(spark, scratch):
    store = build(spark, scratch)
    id_frame = lambda name, col, values: spark.createDataFrame([(v,) for v in values], f"{col} bigint")
    requested = {
        "contests": id_frame("contests", "contest_id", [501]),
        "parties": id_frame("parties", "party_id", [1, 2, 3]),
        "elections": id_frame("elections", "election_id", [10, 11]),
        "districts": id_frame("districts", "district_id", [100, 101]),
    }
    report = {r["table"]: tuple(r)[1:] for r in apply_deletions(store, requested, delete_unvoted_candidates=True).collect()}
    assert report == {
        "parties": (3, 1, 2, 2),
        "elections": (2, 1, 1, 1),
        "districts": (2, 1, 1, 1),
        "candidates": (3, 1, 2, 0),
        "contests": (2, 1, 1, 0),
        "votes": (3, 1, 2, 0),
    }
    assert ids(store, "contests", "contest_id") == [500]
    assert ids(store, "candidates", "candidate_id") == [1000, 1001]
    assert ids(store, "parties", "party_id") == [1, 2]
    assert sorted(tuple(r)[:2] for r in store.read("votes").collect()) == [(1000, 500), (1001, 500)]


def test_id_changes_reach_every_referencing_table(spark, scratch):
    store = build(spark, scratch)
    tables = {name: store.read(name) for name in TABLE_ORDER}
    mapping = spark.createDataFrame([(1, 7)], "old_id bigint, new_id bigint")
    after = remap_ids(tables, "parties", mapping)
    assert sorted(r[0] for r in after["parties"].select("party_id").collect()) == [2, 3, 7]
    assert sorted(tuple(r) for r in after["candidates"].select("candidate_id", "party_id").collect()) == [
        (1000, 7), (1001, 2), (1002, 7)]
    mapping = spark.createDataFrame([(500, 900)], "old_id bigint, new_id bigint")
    after = remap_ids(tables, "contests", mapping)
    assert sorted(tuple(r)[:2] for r in after["votes"].collect()) == [(1000, 900), (1001, 900), (1002, 501)]
