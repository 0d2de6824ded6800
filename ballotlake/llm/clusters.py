"""Candidate groups: rows that share index keys, dealt out so that every task compares two bounded blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.llm.components import connected_components
from ballotlake.llm.tables import not_too_large, small, stored

#: Tasks among which the rows of one large group are spread while they get their blocks.
SPREAD = 32


def candidate_clusters(keys: DataFrame) -> DataFrame:
    """(id, cluster) for rows of keys (id, key) whose id shares a key, directly or through others.

    All pairs that share a key end up in the same cluster, though each id is only tied to the first one of its key.
    """
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    ties = keys.join(shared, "key").select("id", "first").distinct()
    return stored(connected_components(ties), "clusters").toDF("id", "cluster")


def candidate_groups(keys: DataFrame, most_rows: int) -> DataFrame:
    """(id, cluster) for rows of keys (id, key) whose id shares a key: all ids of a key are together in some group.

    A key with more than `most_rows` ids is a group of its own; the others are dealt into groups of a quarter of that on
    average. Ids that only a chain of keys connects are not brought together.
    """
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n")).filter("first < last")
    members = stored(keys.join(shared.select("key", "n"), "key").select("id", "key", "n"), "shared-keys")
    groups = F.lit(4 * members.count() // most_rows + 1)
    group = F.when(F.col("n") > most_rows, F.col("key")).otherwise(F.pmod(F.xxhash64("key"), groups))
    return stored(members.select("id", group.alias("cluster")).distinct(), "groups")


def dealt_in_blocks(rows: DataFrame, clusters: DataFrame, weights: DataFrame | None, most_rows: int, most_weight: int) -> DataFrame:
    """Rows (id, ...) in clusters, once for every pair of blocks (one <= two) that their own `block` is part of.

    A cluster has so many blocks that each holds `most_rows` rows and a weight of `most_weight` on average;
    `weights` has the columns id and weight; without it, each row weighs 1. Rows outside the clusters are left out.
    """
    weighed = clusters.withColumn("weight", F.lit(1)) if weights is None else not_too_large(clusters, clusters.count()).join(weights, "id")
    blocks = weighed.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count("*") / most_rows, F.sum("weight") / most_weight)).cast("int").alias("blocks")
    )
    several = blocks.filter("blocks > 1").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    placed = clusters.withColumn("part", F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(SPREAD)).cast("int")).join(several, ["cluster", "part"], "left")
    placed = placed.select("id", "cluster", F.coalesce("blocks", F.lit(1)).alias("blocks")).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    dealt = rows.join(small(stored(placed, "placed")), "id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select(*rows.columns, "cluster", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
