"""Result files laid out as one folder per election year and round.

Deliveries arrive as ``<root>/<year>/<round>/`` folders, and a year or round
that was not held (or not delivered yet) simply has no folder. The rows carry
their own year and round columns, so the folder names only select what to
read; they never become values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from ballotlake.sources.warehouse_store import path_exists


def election_folders(spark: SparkSession, root: str, years: Iterable[int], rounds: Iterable[int] = (1, 2)) -> list[str]:
    """The existing ``<root>/<year>/<round>`` folders, in year then round order."""
    base = root.rstrip("/")
    wanted = [f"{base}/{y}/{r}" for y in years for r in rounds]
    return [p for p in wanted if path_exists(spark, p)]


def read_election_folders(
    spark: SparkSession,
    root: str,
    years: Iterable[int],
    read: Callable[[list[str]], DataFrame],
    rounds: Iterable[int] = (1, 2),
) -> DataFrame | None:
    """Read every existing year/round folder in one scan; absent folders are skipped.

    ``read`` receives the list of folders and returns one DataFrame over all
    of them (for example ``lambda paths: spark.read.schema(s).parquet(*paths)``),
    so Spark plans a single scan whose splits cover every file. Returns None
    when no folder exists.
    """
    paths = election_folders(spark, root, years, rounds)
    return read(paths) if paths else None
