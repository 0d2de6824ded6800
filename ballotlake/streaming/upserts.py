"""Tables that streaming sinks keep up to date, one micro-batch at a time.

Each batch writes its rows to a folder of its own, ``batch_id=<N>``, replacing
that folder if the batch runs again after a failure, so a batch lands exactly
once. For an upserted table these are the changed rows (``changes/``). Every
``MERGE_EVERY`` batches the whole table is written as well (``merged/``), and
readers start from the newest of these: what they read does not grow with the
number of batches. A folder counts once it has the marker that Spark leaves
after a complete write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotlake.sources.warehouse_store import path_exists

MERGE_EVERY = 16


def _folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={int(batch_id)}"


def landed_batches(spark: SparkSession, table: str) -> list[int]:
    """Ids of the batches below a folder, newest first, from the folder names alone."""
    if not path_exists(spark, table):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    names = [s.getPath().getName() for s in path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)]
    return sorted((int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id=")), reverse=True)


def newest_batch(spark: SparkSession, table: str) -> int | None:
    """The newest batch that was written completely."""
    return next((b for b in landed_batches(spark, table) if path_exists(spark, f"{_folder(table, b)}/_SUCCESS")), None)


def write_batch(df: DataFrame, table: str, batch_id: int, area: str | None = None) -> None:
    """Write one micro-batch's rows (idempotent for a repeated batch id), in a folder for each value of the column ``area``."""
    rows = df.repartition(area).write.partitionBy(area) if area else df.write
    rows.mode("overwrite").parquet(_folder(table, batch_id))


def read_newest(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """A table that every batch writes as a whole, as of its newest batch (empty when nothing landed)."""
    newest = newest_batch(spark, table)
    return spark.createDataFrame([], schema) if newest is None else spark.read.schema(schema).parquet(_folder(table, newest))


def changed_areas(spark: SparkSession, table: str, batch_id: int, area: str) -> list[str]:
    """The values of ``area`` among the rows that a batch of an upserted table changed."""
    changed = spark.read.schema(f"{area} string").option("basePath", _folder(f"{table}/changes", batch_id))
    return [r[0] for r in changed.parquet(_folder(f"{table}/changes", batch_id)).distinct().collect()]


def upsert_batch(df: DataFrame, table: str, batch_id: int, key: Sequence[str], merge_every: int = MERGE_EVERY, area: str | None = None,
                 order: Sequence[str] = (), sets: Sequence[str] = ()) -> None:
    """Write the rows that a micro-batch changed, and from time to time the merged table (``order`` and ``sets`` as in ``read_latest``)."""
    spark = df.sparkSession
    write_batch(df, f"{table}/changes", batch_id, area)
    merged = newest_batch(spark, f"{table}/merged")
    if sum(merged is None or b > merged for b in landed_batches(spark, f"{table}/changes")) >= merge_every:
        write_batch(read_latest(spark, table, df.schema, key, order=order, sets=sets), f"{table}/merged", batch_id, area)


def read_latest(spark: SparkSession, table: str, schema: T.StructType, key: Sequence[str], where: Column | None = None,
                order: Sequence[str] = (), sets: Sequence[str] = ()) -> DataFrame:
    """Per key, the row that is greatest by the columns ``order``, then by its batch (an empty typed table when nothing landed).

    Columns named in ``sets`` hold arrays; they get the distinct entries of all rows of the key.
    ``where`` is a condition on the column by which the table is cut into areas: only the folders of these are read.
    """
    merged = newest_batch(spark, f"{table}/merged")
    rows = read_newest(spark, f"{table}/merged", schema).withColumn("batch_id", F.lit(-1).cast("long"))
    changes = [_folder(f"{table}/changes", b) for b in landed_batches(spark, f"{table}/changes") if merged is None or b > merged]
    if changes:
        full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        rows = rows.unionByName(spark.read.schema(full).option("basePath", f"{table}/changes").parquet(*changes))
    rows = rows if where is None else rows.filter(where)
    others = [c for c in schema.fieldNames() if c not in key and c not in sets]
    latest = rows.groupBy(*key).agg(
        F.max_by(F.struct(*others), F.struct(*order, "batch_id")).alias("_row"), *[F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in sets]
    )
    return latest.select(*key, *[F.col(f"_row.{c}").alias(c) for c in others], *sets).select(*schema.fieldNames())
