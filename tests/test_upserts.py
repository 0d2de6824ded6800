"""Upserted streaming tables: the latest row per key, through merges, repeated batches and unfinished writes."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T
from ballotlake.streaming.upserts import newest_batch, read_latest, upsert_batch, write_batch

SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()), T.StructField("value", T.IntegerType())])


@pytest.mark.parametrize("merge_every", [1, 3, 100])
def test_latest_rows_are_read_whatever_the_merges(spark, scratch, merge_every):
    table, expected = f"{scratch}/rows", {}
    assert read_latest(spark, table, SCHEMA, ["id"]).count() == 0
    for batch in (0, 1, 2, 2, 5, 6, 6, 7):  # repeated batches ran again after a failure
        rows = [(None if i == 0 else i, f"batch {batch}", None if i % 2 else batch) for i in range(batch % 3, 6, 2)]
        upsert_batch(spark.createDataFrame(rows, SCHEMA), table, batch, ["id"], merge_every)
        expected |= {r[0]: r for r in rows}
    assert {r.id: tuple(r) for r in read_latest(spark, table, SCHEMA, ["id"]).collect()} == expected
    assert newest_batch(spark, f"{table}/merged") == {1: 7, 3: 7, 100: None}[merge_every]


def test_an_unfinished_merge_is_passed_over(spark, scratch):
    table = f"{scratch}/rows"
    upsert_batch(spark.createDataFrame([(1, "a", 1)], SCHEMA), table, 0, ["id"])
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        write_batch(spark.createDataFrame([], SCHEMA), f"{table}/merged", 0)
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert [tuple(r) for r in read_latest(spark, table, SCHEMA, ["id"]).collect()] == [(1, "a", 1)]
