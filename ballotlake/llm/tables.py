"""Reading corpus tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.session import checkpoint_root

#: Most rows of two or three fixed-width columns that a join may ship to every executor (about 25 MB).
BROADCAST_ROWS = 500_000


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `name` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_path(spark: SparkSession, purpose: str) -> str:
    """A path of its own below the shared folder, not yet made."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that later steps neither recompute nor lose it."""
    path = shared_path(df.sparkSession, purpose)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """A stored copy of a table with a number of its own for each row, and the name of that column."""
    key = "row_number"
    while key in df.columns:
        key += "_"
    return stored(df.withColumn(key, F.monotonically_increasing_id()), purpose), key


def not_too_large(df: DataFrame, rows: int) -> DataFrame:
    """Keep Spark from shipping a table of more than BROADCAST_ROWS rows to every executor, through its own driver.

    Spark judges a stored table by the size of its files, and ids compress so well that millions of rows pass for a small one.
    """
    return df if rows <= BROADCAST_ROWS else df.hint("merge")


def small(df: DataFrame) -> DataFrame:
    """Ask for a broadcast if a count shows that this stored table of a few narrow columns is small enough for one."""
    rows = df.count()
    return F.broadcast(df) if rows <= BROADCAST_ROWS else not_too_large(df, rows)
