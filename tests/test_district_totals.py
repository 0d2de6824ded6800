"""Running district totals over batches of station contributions made up for the test."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotlake.plans import municipal, stations
from ballotlake.schemas import PRES_STATIONS
from ballotlake.streaming.district_totals import CONTRIBUTION_SCHEMA, read_district_totals, update_totals
from ballotlake.streaming.upserts import changed_areas, read_latest


def test_totals_follow_moves_repeats_and_lost_districts(spark, scratch):
    batches = [
        [("01", "a", 1, 10), ("01", "b", 1, 20), ("01", "c", 2, 5), ("02", "a", 1, 7)],
        [("01", "c", 1, 6)],
        [("01", "c", 1, 6)],
        [("02", "a", None, 7), ("03", "a", 4, 1)],
        [],
    ]
    current = {}
    for batch, rows in enumerate(batches):
        told = [(2022, 1, dep, "x", station, district, n, n, n, 0, f"2022-1-{dep}") for dep, station, district, n in rows]
        changed = spark.createDataFrame(told, CONTRIBUTION_SCHEMA)
        for _ in range(2):  # a batch may run again after a failure
            update_totals(spark, scratch, changed, batch)
        current |= {(dep, station): (district, n) for dep, station, district, n in rows}
        expected, counts = Counter(), Counter()
        for (dep, _), (district, n) in current.items():
            if district is not None:
                expected[dep, district] += n
                counts[dep, district] += 1
        found = {(r.code_departement, r.district_code): (r.stations, r.valid) for r in read_district_totals(spark, scratch).collect()}
        assert found == {k: (counts[k], n) for k, n in expected.items()}
    assert changed_areas(spark, f"{scratch}/stations", 3, "area") in (["2022-1-02", "2022-1-03"], ["2022-1-03", "2022-1-02"])


def test_a_late_version_does_not_replace_a_later_one(spark, scratch):
    schema = T.StructType([*CONTRIBUTION_SCHEMA.fields, PRES_STATIONS["received_at"], PRES_STATIONS["source_file"]])
    for batch, (day, n) in enumerate([(2, 10), (1, 7), (3, 12)]):
        row = (2022, 1, "01", "x", "a", 1, n, n, n, 0, "2022-1-01", datetime(2022, 4, day), "a.csv")
        update_totals(spark, scratch, spark.createDataFrame([row], schema), batch)
        assert [r.valid for r in read_district_totals(spark, scratch).collect()] == [max(n, 10)]


def test_a_batch_reads_only_the_areas_that_it_changes(spark, scratch):
    rows = [(2022, 1, dep, "x", "a", 1, 1, 1, 1, 0, f"2022-1-{dep}") for dep in ("01", "02", "03")]
    update_totals(spark, scratch, spark.createDataFrame(rows, CONTRIBUTION_SCHEMA), 0)
    one = read_latest(spark, f"{scratch}/stations", CONTRIBUTION_SCHEMA, ["code_departement"], F.col("area").isin(["2022-1-02"]))
    plan = one._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "area" in filters and one.count() == 1


def test_reports_scan_only_the_columns_that_they_need(spark, small):
    for job, most in ((municipal.harmonize_last_names, 12), (stations.recode_presidential_party, 14), (stations.station_revisions, 21), (stations.suggest_name_aliases, 24)):
        leaves = job(spark, small)._jdf.queryExecution().sparkPlan().collectLeaves()
        widths = [leaves.apply(i).output().size() for i in range(leaves.size())]
        assert max(widths) <= most, (job.__name__, widths)
