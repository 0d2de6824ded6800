"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

RAW_TABLES = [
    "pres_stations", "muni_stations", "party_lookup", "surname_parties", "name_aliases", "roster_lines",
    "prior_candidates",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    return v


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, folder: str, sql: str, digits: int = 9) -> None:
    """The Spark DataFrame and the SQL give the same multiset of rows (doubles rounded)."""
    cols, expected = duckdb_rows(folder, sql)
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    a, b = normalized(got, digits), normalized(expected, digits)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_sql = list((b - a).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(expected)}\nonly spark: {only_spark}\nonly sql: {only_sql}"
        )
