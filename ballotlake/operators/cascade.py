"""Deletions and id changes that respect the warehouse's foreign keys.

Votes follow their candidate or contest (cascade); a party referenced by a
candidate, or an election or district referenced by a contest, cannot be
deleted (restrict). Id changes propagate to every referencing table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.sources.warehouse_store import TABLE_ORDER, WarehouseStore

# Parent table -> (child table, key column) pairs of the declared foreign keys.
RESTRICT = {
    "parties": [("candidates", "party_id")],
    "elections": [("contests", "election_id")],
    "districts": [("contests", "district_id")],
}
CASCADE = {
    "candidates": [("votes", "candidate_id")],
    "contests": [("votes", "contest_id")],
}
ID_COLUMN = {
    "parties": "party_id",
    "elections": "election_id",
    "districts": "district_id",
    "candidates": "candidate_id",
    "contests": "contest_id",
}


def plan_deletions(tables: dict[str, DataFrame], requested: dict[str, DataFrame], delete_unvoted_candidates: bool = False):
    """New table contents after the requested deletions, and the blocked requests.

    ``requested`` maps a table name to a one-column DataFrame of ids. Returns
    ``(tables_after, blocked)`` where ``blocked`` lists (table, id) pairs
    refused because a row still references them.
    """
    after = dict(tables)
    for name in ("contests", "candidates"):
        if name in requested:
            key = ID_COLUMN[name]
            ids = requested[name].select(key).distinct()
            after[name] = after[name].join(ids, key, "left_anti")
            for child, ckey in CASCADE[name]:
                after[child] = after[child].join(ids.withColumnRenamed(key, ckey), ckey, "left_anti")
    if delete_unvoted_candidates:
        voted = after["votes"].select("candidate_id").distinct()
        after["candidates"] = after["candidates"].join(voted, "candidate_id", "left_semi")
    blocked_parts = []
    for name in ("parties", "elections", "districts"):
        if name not in requested:
            continue
        key = ID_COLUMN[name]
        ids = requested[name].select(key).distinct()
        referenced = None
        for child, ckey in RESTRICT[name]:
            refs = after[child].select(F.col(ckey).alias(key)).distinct()
            referenced = refs if referenced is None else referenced.unionByName(refs).distinct()
        blocked = ids.join(referenced, key, "left_semi")
        allowed = ids.join(referenced, key, "left_anti")
        after[name] = after[name].join(allowed, key, "left_anti")
        blocked_parts.append(blocked.select(F.lit(name).alias("table"), F.col(key).alias("id")))
    blocked_all = None
    for b in blocked_parts:
        blocked_all = b if blocked_all is None else blocked_all.unionByName(b)
    return after, blocked_all


def remap_ids(tables: dict[str, DataFrame], table: str, mapping: DataFrame) -> dict[str, DataFrame]:
    """Change ids of one table (``mapping``: old_id, new_id) and propagate them to its children."""
    key = ID_COLUMN[table]
    after = dict(tables)
    children = [(table, key)] + RESTRICT.get(table, []) + CASCADE.get(table, [])
    for name, ckey in children:
        m = mapping.select(F.col("old_id").alias(ckey), F.col("new_id").alias("_new"))
        cols = after[name].columns
        after[name] = after[name].join(m, ckey, "left").withColumn(ckey, F.coalesce(F.col("_new"), F.col(ckey))).select(*cols)
    return after


def apply_deletions(store: WarehouseStore, requested: dict[str, DataFrame], delete_unvoted_candidates: bool = False) -> DataFrame:
    """Apply deletions to a stored warehouse and report rows before, deleted, after and blocked.

    New contents are staged to new folders before they replace the tables, so
    no write overwrites a path its own plan reads.
    """
    spark = store.spark
    before = {name: store.read(name) for name in TABLE_ORDER}
    counts_before = {name: df.count() for name, df in before.items()}
    after, blocked = plan_deletions(before, requested, delete_unvoted_candidates)
    blocked_counts = {}
    if blocked is not None:
        for row in blocked.groupBy("table").count().collect():
            blocked_counts[row["table"]] = row["count"]
    store.replace_all({name: after[name] for name in TABLE_ORDER})
    rows = []
    for name in TABLE_ORDER:
        n_after = store.read(name).count()
        rows.append((name, counts_before[name], counts_before[name] - n_after, n_after, blocked_counts.get(name, 0)))
    return spark.createDataFrame(
        rows, "table string, rows_before bigint, rows_deleted bigint, rows_after bigint, blocked bigint"
    )
