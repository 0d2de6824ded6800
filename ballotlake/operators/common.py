"""Shared building blocks: seeded order keys and exact ranks without hot tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotlake.session import checkpoint_root


def seeded_hash(seed: int, cols: Sequence[str | Column]) -> Column:
    """A 64-bit pseudo-random ordering key that depends only on the seed and the row's key."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_key: str,
    tie_cols: Sequence[str],
    bucket_bits: int = 8,
    rank_col: str = "rank",
) -> DataFrame:
    """Exact 1-based rank of each row inside its group, ordered by ``order_key`` then ``tie_cols``.

    A plain ``row_number()`` window sends a whole group to one task. Here the
    order key (a signed 64-bit value) is cut into ``2**bucket_bits`` ordered
    buckets by its top bits: rows are numbered inside (group, bucket), and each
    bucket adds the row count of all earlier buckets of its group. The bucket
    counts are a small table (groups x buckets), so no task ever holds more
    than one bucket of one group.
    """
    group_cols = list(group_cols)
    bucket = F.shiftright(F.col(order_key), 64 - bucket_bits)
    with_bucket = df.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(c).alias(f"_o_{c}") for c in group_cols],
        F.col("_bucket").alias("_o_bucket"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    inside = Window.partitionBy(*group_cols, "_bucket").orderBy(order_key, *tie_cols)
    numbered = with_bucket.withColumn("_local", F.row_number().over(inside))
    cond = numbered["_bucket"] == offsets["_o_bucket"]
    for c in group_cols:
        cond = cond & numbered[c].eqNullSafe(offsets[f"_o_{c}"])
    return (
        numbered.join(offsets, cond, "inner")
        .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_bucket", "_local", "_offset", "_o_bucket", *[f"_o_{c}" for c in group_cols])
    )


def place_in_order(df: DataFrame, order: Sequence[str | Column], rank_col: str = "rank") -> DataFrame:
    """Place of every row (from 1) in the order of the whole table, which no single task holds.

    The sorted rows are checkpointed, so that their partitions stay as they are; each partition then starts after the row
    counts of those before it.
    """
    checkpoint_root(df.sparkSession)
    row_bits = 33  # monotonically_increasing_id: partition number above, row number below
    rows = df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    rows = rows.withColumn("_part", F.shiftright("_row", row_bits))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per partition
    starts = rows.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_row").bitwiseAND(F.lit(2**row_bits - 1)) + 1
    return rows.join(F.broadcast(starts), "_part").withColumn(rank_col, place.cast("long")).drop("_row", "_part", "_start")


def null_safe_join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition that treats two nulls in a key column as equal."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
