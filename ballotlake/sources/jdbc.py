"""Reading from and appending to a relational database over JDBC.

Given a numeric column and its bounds, a read is split into ranges read by
separate tasks; otherwise one task reads the whole result, which only suits
small tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


class EmptySourceError(ValueError):
    """The database returned no rows where the job needs some."""


def read_jdbc(
    spark: SparkSession,
    url: str,
    query: str | None = None,
    table: str | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    require_rows: bool = True,
) -> DataFrame:
    """Read a table or the result of ``query`` from ``url``.

    Exactly one of ``query`` and ``table`` is given. ``partition_column`` with
    both bounds and ``num_partitions`` splits the read into ranges; Spark
    only allows that with ``table``, so a query is wrapped as a derived table
    in that case. With ``require_rows`` an empty result raises
    ``EmptySourceError``; the check reads at most one row.
    """
    if (query is None) == (table is None):
        raise ValueError("give exactly one of query and table")
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    ranged = partition_column is not None
    if ranged:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        source = table if table is not None else f"({query}) AS source_query"
        reader = (
            reader.option("dbtable", source)
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    elif table is not None:
        reader = reader.option("dbtable", table)
    else:
        reader = reader.option("query", query)
    df = reader.load()
    if require_rows and df.isEmpty():
        raise EmptySourceError("the database returned no rows")
    return df


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, connections: int = 8) -> None:
    """Append rows to a table of a relational database, making the table if it is missing.

    Columns are matched by name. At most ``connections`` tasks write at a time. Each task commits its own rows, and a
    task that runs again after a failure may repeat them: where that matters, use ``merge_jdbc``.
    """
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table).option("numPartitions", connections)
    writer.options(**(properties or {})).save()


def merge_jdbc(df: DataFrame, url: str, table: str, key: Sequence[str], properties: dict[str, str] | None = None,
               connections: int = 8, column_types: str | None = None) -> int:
    """Add the rows whose key the table lacks, each once, and return how many these were.

    Spark's tasks write to a staging table of this run. A single statement of the database then moves the new rows over,
    so a task that ran twice adds nothing twice, a job that fails adds nothing at all, and running it again is safe. The
    key must be unique in ``df`` and not null. ``column_types`` sets types of the staging columns (as Spark's
    ``createTableColumnTypes``) where the database cannot compare its default text type.
    """
    spark, settings = df.sparkSession, properties or {}
    jvm, staging = spark.sparkContext._jvm, f"{table}_{uuid.uuid4().hex[:12]}"
    append_jdbc(df.limit(0), url, table, settings)  # makes the table if it is missing
    append_jdbc(df, url, staging, settings | ({"createTableColumnTypes": column_types} if column_types else {}), connections)
    quote = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier
    columns, same = ", ".join(map(quote, df.columns)), " AND ".join(f"t.{quote(c)} = s.{quote(c)}" for c in key)
    login = jvm.java.util.Properties()
    for name, value in settings.items():
        login.setProperty(name, value)
    connection = jvm.java.sql.DriverManager.getConnection(url, login)
    try:
        statement = connection.createStatement()
        added = statement.executeUpdate(
            f"INSERT INTO {table} ({columns}) SELECT DISTINCT {columns} FROM {staging} s WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {same})"
        )
        statement.executeUpdate(f"DROP TABLE {staging}")
    finally:
        connection.close()
    return added
