"""Corrections carried into a loaded warehouse leave it as a load of everything at once does."""

from __future__ import annotations

from ballotlake.operators import corrections as cor
from ballotlake.operators import presidential as pres
from ballotlake.operators import warehouse as wh
from ballotlake.plans import warehouse as jobs
from ballotlake.plans.municipal import clean_municipal
from ballotlake.schemas import CONTEST_KEY
from ballotlake.sources.tables import Tables
from ballotlake.sources.warehouse_store import WarehouseStore

COUNTS = ["registered", "abstentions", "voters", "valid", "blank_null"]


def facts(table):
    rows = table.select(*CONTEST_KEY, "last_name", "first_name", "votes", "voters", "valid").collect()
    return {tuple(r)[:6]: tuple(r)[6:] for r in rows}


def contests(store):
    return sorted(map(tuple, wh.contest_view(store).select(*CONTEST_KEY, *COUNTS).collect()))


def test_corrected_warehouse_equals_one_loaded_at_once(spark, odd, scratch):
    t, store = Tables(spark, odd), WarehouseStore(spark, f"{scratch}/corrected")
    first = pres.clean_presidential(t.pres_stations.filter(~cor.is_correction()), t.name_aliases, t.surname_parties)
    before = facts(jobs.load_into(store, first.unionByName(clean_municipal(spark, odd)), t.prior_candidates))
    candidates = sorted(map(tuple, store.read("candidates").collect()))
    report = jobs.correct_warehouse(store, odd).collect()

    whole = WarehouseStore(spark, f"{scratch}/whole")
    expected = facts(jobs.run_load_warehouse(spark, odd, whole.root))
    assert facts(wh.loaded_facts(store)) == expected and contests(store) == contests(whole)
    assert set(candidates) <= set(map(tuple, store.read("candidates").collect()))

    changed = {k: (before.get(k), expected.get(k)) for k in before.keys() | expected.keys() if before.get(k) != expected.get(k)}
    nothing = (None, None, None)
    assert changed and len(report) == len(changed)
    for r in report:
        old, new = changed[tuple(r)[:6]]
        assert r.change == ("added" if old is None else "removed" if new is None else "updated")
        assert (r.votes_before, r.voters_before, r.valid_before) == (old or nothing)
        assert (r.votes_after, r.voters_after, r.valid_after) == (new or nothing)
    assert jobs.correct_warehouse(store, odd).isEmpty()
