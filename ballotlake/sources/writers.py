"""Writers for the canonical tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ballotlake.session import fresh_folder


def written_once(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to a new shared folder and read it back, so that a job using it several times computes it once."""
    path = fresh_folder(df.sparkSession, purpose) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_long_results(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write long results partitioned by election type and year.

    With ``mode='overwrite'`` only the (type, year) partitions present in
    ``df`` are replaced (dynamic partition overwrite), so loading one election
    never deletes another.
    """
    (
        df.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("election_type", "election_year")
        .parquet(path)
    )
