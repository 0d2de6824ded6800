"""Plain-text name lists: one UTF-8 name per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.functions.names import strip_spaces


def read_name_list(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file, stripped of surrounding white space, blank lines removed."""
    return (
        spark.read.text(path)
        .select(strip_spaces(F.col("value")).alias("name"))
        .filter(F.col("name") != "")
    )


def write_name_list(df: DataFrame, column: str, path: str) -> None:
    """Write one value per line in code-point order.

    The sort is a range-partitioned ``orderBy``; part files are numbered in
    range order, so reading them in name order gives the sorted list without
    funnelling all names through one task.
    """
    df.select(F.col(column).alias("value")).orderBy("value").write.mode("overwrite").text(path)
