"""Exact in-group ranks without hot tasks agree with a plain row_number window."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from ballotlake.operators.common import rank_within, seeded_hash


def test_rank_within_matches_row_number_on_a_skewed_group(spark):
    # One group holds most rows; a null group and a one-row group are included.
    rows = [("hot", i) for i in range(3000)] + [("cold", i) for i in range(7)] + [(None, 1), (None, 2), ("one", 5)]
    df = spark.createDataFrame(rows, "g string, k int").withColumn("h", seeded_hash(42, ["k"]))
    ours = rank_within(df.repartition(7), ["g"], "h", ["k"], bucket_bits=4).select("g", "k", "rank")
    brute = df.select("g", "k", F.row_number().over(Window.partitionBy("g").orderBy("h", "k")).alias("rank"))
    assert sorted(map(tuple, ours.collect()), key=str) == sorted(map(tuple, brute.collect()), key=str)
