"""Jobs that write tables: what they leave behind is what their query returns."""

from __future__ import annotations

from collections import Counter

import pytest

from ballotlake.operators import learning as ml
from ballotlake.plans import modeling, municipal, presidential, results, stations, warehouse
from ballotlake.sources.tables import Tables


def rows(df, columns=None):
    return Counter(map(repr, map(tuple, df.select(*(columns or df.columns)).collect())))


@pytest.mark.parametrize(("write", "query"), [
    (presidential.run_clean_presidential, presidential.clean_presidential),
    (presidential.write_national_district_results, presidential.national_district_results),
    (municipal.run_clean_municipal, municipal.clean_municipal),
    (results.write_union_results, results.union_results),
    (results.write_constraint_violations, results.check_constraints),
    (stations.write_current_stations, stations.latest_station_rows),
])
def test_a_written_table_holds_the_rows_of_its_query(spark, odd, scratch, write, query):
    expected = query(spark, odd)
    for _ in range(2):  # writing again replaces the rows
        write(spark, odd, f"{scratch}/table")
    found = spark.read.schema(expected.schema).parquet(f"{scratch}/table")
    assert rows(found, expected.columns) == rows(expected) and found.count()


@pytest.mark.parametrize(("write", "query"), [
    (municipal.write_candidate_roster, municipal.candidate_roster),
    (municipal.write_roster_names, municipal.roster_names),
])
def test_name_lists_are_written_in_order(spark, odd, scratch, write, query):
    write(spark, odd, f"{scratch}/names")
    files = sorted(spark.read.text(f"{scratch}/names").inputFiles())
    found = [r.value for f in files for r in spark.read.text(f).collect()]
    assert found == sorted(r.name for r in query(spark, odd).collect())


@pytest.mark.parametrize(("write", "check", "table"), [
    (stations.quarantine_station_balances, stations.check_station_balances, None),
    (municipal.quarantine_municipal_balances, municipal.municipal_station_balances, "muni_stations"),
])
def test_failing_rows_are_set_apart_and_none_is_lost(spark, odd, scratch, write, check, table):
    write(spark, odd, f"{scratch}/passed", f"{scratch}/failed")
    passed, failed = (spark.read.parquet(f"{scratch}/{name}") for name in ("passed", "failed"))
    flagged = check(spark, odd)
    common = [c for c in flagged.columns if c in failed.columns]
    assert rows(failed, common) == rows(flagged, common) and failed.count()
    whole = getattr(Tables(spark, odd), table).dropDuplicates(["workbook", "sheet_row"]) if table else stations.latest_station_rows(spark, odd)
    assert passed.count() + failed.count() == whole.count()


def test_merging_candidates_again_adds_none(spark, small, scratch):
    Tables(spark, small).prior_candidates.write.parquet(f"{scratch}/candidates")
    expected = warehouse.upsert_candidates(spark, small).drop("source")
    for _ in range(2):
        warehouse.run_upsert_candidates(spark, small, f"{scratch}/candidates")
        assert rows(spark.read.parquet(f"{scratch}/candidates"), expected.columns) == rows(expected)


def test_model_comparison_writes_ranking_and_confusion(spark, small, scratch):
    settings = ml.ModelSettings(rf_trees=5, gbt_rounds=2)
    ranking, confusion = modeling.run_compare_models(spark, small, test_size="0.25", settings=settings, output=scratch)
    assert rows(spark.read.parquet(f"{scratch}/ranking"), ranking.columns) == rows(ranking)
    assert rows(spark.read.parquet(f"{scratch}/confusion"), confusion.columns) == rows(confusion)
    assert {r.model for r in ranking.collect()} == set(ml.MODEL_NAMES)
