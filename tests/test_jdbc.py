"""JDBC reads and writes against an in-memory Derby database that lives inside the test's JVM."""

from __future__ import annotations

import uuid

import pytest

from ballotlake.sources.jdbc import EmptySourceError, append_jdbc, merge_jdbc, read_jdbc

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


@pytest.fixture()
def derby_url(spark):
    url = f"jdbc:derby:memory:votes{uuid.uuid4().hex[:8]};create=true"
    rows = [(i, f"district {i % 7}", i * 10) for i in range(1, 101)]
    df = spark.createDataFrame(rows, "ID int, DISTRICT string, VOTES int")
    df.write.format("jdbc").option("url", url).option("dbtable", "VOTES").options(**DRIVER).save()
    return url


def test_reads_query_and_table(spark, derby_url):
    q = read_jdbc(spark, derby_url, query="SELECT id, votes FROM VOTES WHERE votes > 500", properties=DRIVER)
    assert q.count() == 50
    t = read_jdbc(spark, derby_url, table="VOTES", properties=DRIVER)
    assert t.count() == 100
    assert sorted(c.upper() for c in t.columns) == ["DISTRICT", "ID", "VOTES"]


def test_ranged_read_splits_into_tasks_and_keeps_every_row(spark, derby_url):
    df = read_jdbc(spark, derby_url, query="SELECT id, votes FROM VOTES", properties=DRIVER,
                   partition_column="ID", lower_bound=1, upper_bound=100, num_partitions=4)
    assert df.rdd.getNumPartitions() == 4
    got = sorted(r[0] for r in df.collect())
    assert got == list(range(1, 101))


def test_empty_result_is_an_error_unless_allowed(spark, derby_url):
    with pytest.raises(EmptySourceError):
        read_jdbc(spark, derby_url, query="SELECT id FROM VOTES WHERE votes < 0", properties=DRIVER)
    empty = read_jdbc(spark, derby_url, query="SELECT id FROM VOTES WHERE votes < 0", properties=DRIVER,
                      require_rows=False)
    assert empty.count() == 0


def test_appended_rows_join_those_of_the_table(spark, derby_url):
    more = spark.createDataFrame([(f"district {i}", i, None) for i in range(101, 151)], "DISTRICT string, ID int, VOTES int")
    append_jdbc(more, derby_url, "VOTES", DRIVER, connections=2)
    append_jdbc(more, derby_url, "NEW_VOTES", DRIVER)
    assert sorted(r.ID for r in read_jdbc(spark, derby_url, table="VOTES", properties=DRIVER).collect()) == list(range(1, 151))
    assert sorted(map(tuple, read_jdbc(spark, derby_url, table="NEW_VOTES", properties=DRIVER).collect())) == sorted(map(tuple, more.collect()))


def test_merged_rows_are_added_once_though_a_task_runs_twice(spark, derby_url):
    rows = spark.createDataFrame([(i, f"district {i}", i) for i in range(91, 121)], "ID int, DISTRICT string, VOTES int")
    repeated = rows.unionAll(rows.filter("ID % 3 = 0"))  # what two runs of one task leave in the staging table
    types = "DISTRICT VARCHAR(100)"
    assert merge_jdbc(repeated, derby_url, "VOTES", ["ID"], DRIVER, 2, types) == 20
    assert merge_jdbc(rows, derby_url, "VOTES", ["ID"], DRIVER, 2, types) == 0
    found = {r.ID: r.VOTES for r in read_jdbc(spark, derby_url, table="VOTES", properties=DRIVER).collect()}
    assert found == {i: i * 10 if i <= 100 else i for i in range(1, 121)}
    assert merge_jdbc(rows, derby_url, "OTHER_VOTES", ["ID"], DRIVER, 2, types) == 30


def test_arguments_are_checked(spark):
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:derby:memory:none", properties=DRIVER)
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:derby:memory:none", table="T", query="SELECT 1", properties=DRIVER)
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:derby:memory:none", table="T", partition_column="ID", properties=DRIVER)
