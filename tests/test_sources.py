"""Year/round folder reads that skip absent folders, and the ordered preview."""

from __future__ import annotations

from ballotlake.operators.results import preview
from ballotlake.sources.folders import election_folders, read_election_folders


def test_reads_existing_year_round_folders_and_skips_absent_ones(spark, scratch):
    schema = "election_year int, election_round int, district_code int, votes long"
    # Made-up deliveries: 2017 has both rounds, 2022 only the first, 2012 none.
    parts = {(2017, 1): [(2017, 1, 1, 10), (2017, 1, 2, 20)], (2017, 2): [(2017, 2, 1, 5)],
             (2022, 1): [(2022, 1, 1, 7), (2022, 1, 3, None)]}
    for (y, r), rows in parts.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{y}/{r}")
    found = election_folders(spark, scratch, [2012, 2017, 2022])
    assert found == [f"{scratch}/2017/1", f"{scratch}/2017/2", f"{scratch}/2022/1"]
    df = read_election_folders(spark, scratch, [2012, 2017, 2022], lambda paths: spark.read.schema(schema).parquet(*paths))
    got = sorted((tuple(r) for r in df.collect()), key=str)
    want = sorted((row for rows in parts.values() for row in rows), key=str)
    assert got == want
    assert read_election_folders(spark, scratch, [1995], lambda paths: spark.read.parquet(*paths)) is None


def test_preview_is_the_first_rows_in_key_order(spark):
    rows = [(d, r) for d in range(20, 0, -1) for r in (2, 1)] + [(None, 1)]
    df = spark.createDataFrame(rows, "district_code int, election_round int").repartition(4)
    got = [tuple(r) for r in preview(df, ["district_code", "election_round"]).collect()]
    assert got == [(None, 1), (1, 1), (1, 2), (2, 1), (2, 2)]
    assert preview(df, ["district_code"], n=100).count() == len(rows)
