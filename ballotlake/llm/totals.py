"""Summing long arrays of counts that tasks gather from their share of a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Numbers in one row, and how many groups of tasks are summed first.
BLOCK, FIRST_GROUPS = 8192, 64
SCHEMA = "name string, block int, numbers binary"


def total_rows(name: str, totals: np.ndarray) -> pa.RecordBatch:
    """One task's array as rows of SCHEMA; blocks of zeros are left out."""
    parts = totals.astype(np.float64).reshape(-1, BLOCK)
    kept = np.flatnonzero(parts.any(1))
    return pa.RecordBatch.from_arrays(
        [pa.array([name] * len(kept), pa.string()), pa.array(kept, pa.int32()), pa.array([parts[i].tobytes() for i in kept], pa.binary())],
        ["name", "block", "numbers"],
    )


def _add(table: pa.Table) -> pa.Table:
    total = np.zeros(BLOCK)
    for numbers in table["numbers"]:
        total += np.frombuffer(numbers.as_buffer(), dtype=np.float64)
    return table.select(["name", "block"]).slice(0, 1).append_column("numbers", pa.array([total.tobytes()], pa.binary()))


def summed(parts: DataFrame, length: int) -> dict[str, np.ndarray]:
    """The sum of all tasks' arrays for each name: as many numbers as `length` says, however large the corpus is."""
    parts = parts.withColumn("part", F.spark_partition_id() % FIRST_GROUPS)
    first = parts.groupBy("name", "block", "part").applyInArrow(_add, SCHEMA)
    totals: dict[str, np.ndarray] = {}
    for name, block, numbers in first.groupBy("name", "block").applyInArrow(_add, SCHEMA).toLocalIterator():
        totals.setdefault(name, np.zeros(length))[block * BLOCK : (block + 1) * BLOCK] = np.frombuffer(numbers, np.float64)
    return totals
