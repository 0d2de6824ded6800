"""National totals and station gaps where a candidate fills two slots, under two spellings; all rows are made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest

from ballotlake.operators.bellwethers import station_gaps
from ballotlake.operators.results import candidate_totals
from ballotlake.operators.stations import candidate_codes, coded_slots
from ballotlake.operators.transfers import station_choices
from ballotlake.schemas import NAME_ALIASES, PRES_STATIONS


@pytest.fixture()
def tables(spark):
    stations = [("1", 2, 10, [("ROY ", None, 4), ("ROI", None, 2), ("LE", "A", 4)]), ("1", 1, 10, [("LE", "A", 10)]), ("2", 1, 10, [("LE", "A", 10)]), ("3", 1, 0, [])]
    rows = []
    for code, day, valid, slots in stations:
        told = {"election_year": 2022, "election_round": 1, "code_departement": "01", "code_commune": "x", "code_bvote": code, "source_file": f"{day}.csv",
                "received_at": datetime(2022, 4, day), "exprimes": valid, "inscrits": 20}
        for i, (last, first, votes) in enumerate(slots):
            end = str(i + 1) if i else ""
            told |= {f"nom{end}": last, f"prenom{end}": first, f"voix{end}": votes}
        rows.append(tuple(told.get(c) for c in PRES_STATIONS.fieldNames()))
    return spark.createDataFrame(rows, PRES_STATIONS), spark.createDataFrame([("ROI", "ROY")], NAME_ALIASES)


def test_spellings_of_a_candidate_count_once_in_a_station(tables):
    totals = candidate_totals(*tables)
    assert {(r.last_name, r.first_name, r.votes, r.stations, r.share) for r in totals.collect()} == {("ROY", None, 6, 1, 0.3), ("LE", "A", 14, 2, 0.7)}
    assert {r.code_bvote: round(r.gap, 9) for r in station_gaps(*tables, totals).collect()} == {"1": 0.3, "2": 0.3}


def test_stations_are_shuffled_once_and_without_names(tables):
    rows = coded_slots(tables[0], candidate_codes(*tables), ["exprimes"])
    assert [f.dataType.simpleString() for f in rows.schema if f.name in ("codes", "votes")] == ["array<bigint>", "array<bigint>"]
    plan = station_choices(*tables)._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning" in line and "code_departement" in line for line in plan.splitlines()) == 1
