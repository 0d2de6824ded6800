"""The six warehouse tables stored as typed Parquet tables under one root folder."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ballotlake.schemas import WAREHOUSE

# Parents first: a load writes tables in this order.
TABLE_ORDER = ["parties", "elections", "districts", "candidates", "contests", "votes"]
#: Folders that a table may have before an append merges them.
MOST_FOLDERS = 32


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def run_together(tasks: Iterable[Callable[[], object]], max_workers: int = 8) -> None:
    """Run independent writes from threads so that their small Spark jobs share the executors.

    Each task writes its own table. All tasks run to the end; the first
    failure (in task order) is then raised.
    """
    tasks = list(tasks)
    if len(tasks) <= 1:
        for task in tasks:
            task()
        return
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
    for future in futures:
        future.result()


class WarehouseStore:
    """Typed Parquet tables under one root folder, changed all at once or not at all.

    Every write goes to a new folder, ``<root>/<table>/<id>``. Which folders make up each table is said by the newest of the
    small numbered files in ``<root>/versions``, written after the tables. A load that stops at any step therefore leaves
    the warehouse as it was and can simply run again, and a DataFrame that was read earlier keeps its rows. Folders that the
    newest version does not name can be deleted by hand while no job uses the warehouse.
    """

    def __init__(self, spark: SparkSession, root: str, extra: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(WAREHOUSE)
        if extra:
            self.schemas.update(extra)
        self._lock, self._open, self._number, self._tables = RLock(), 0, 0, {}

    def _files(self):
        """The file system that holds the warehouse, and the folder of its versions."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/versions")
        return folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), folder

    def _refresh(self) -> None:
        """Take over the newest version unless a transaction is open."""
        if self._open:
            return
        fs, folder = self._files()
        numbers = [int(n[:-5]) for f in (fs.listStatus(folder) if fs.exists(folder) else []) if (n := f.getPath().getName())[:-5].isdigit()]
        if (newest := max(numbers, default=0)) != self._number:
            jvm = self.spark.sparkContext._jvm
            stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, f"{newest:012}.json"))
            self._number, self._tables = newest, json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            stream.close()

    def _publish(self) -> None:
        """Write the next version: under another name first, so that it appears whole."""
        fs, folder = self._files()
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        draft, final = path(folder, f"draft-{uuid.uuid4().hex}"), path(folder, f"{self._number + 1:012}.json")
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps(self._tables, indent=1).encode()))
        stream.close()
        if fs.exists(final) or not fs.rename(draft, final):
            self._number, self._tables = 0, {}
            raise RuntimeError(f"another job has changed the warehouse in {self.root} meanwhile: run this one again")
        self._number += 1

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Changes made inside count from its end on, all together; after an error none of them does."""
        with self._lock:
            self._refresh()
            self._open += 1
        try:
            yield
        except BaseException:
            with self._lock:
                self._open -= 1
                if not self._open:
                    self._number, self._tables = 0, {}
            raise
        with self._lock:
            self._open -= 1
            if not self._open:
                self._publish()

    def holds(self, name: str) -> bool:
        """Whether a table exists."""
        with self._lock:
            self._refresh()
            return name in self._tables

    def create(self, names: list[str] | None = None) -> None:
        """Create each typed table that does not exist yet, without rows."""
        missing = [n for n in names or TABLE_ORDER if not self.holds(n)]
        if missing:
            with self.transaction():
                self._set({n: ([], self.schemas[n]) for n in missing})

    def _set(self, tables: dict[str, tuple[list[str], StructType]]) -> None:
        with self._lock:
            self._tables |= {name: {"folders": folders, "schema": schema.jsonValue()} for name, (folders, schema) in tables.items()}

    def read(self, name: str) -> DataFrame:
        """The rows of a table as of now."""
        with self._lock:
            self._refresh()
            table = self._tables.get(name)
        schema = self.schemas.get(name) or StructType.fromJson(table["schema"])
        folders = [f"{self.root}/{f}" for f in table["folders"]] if table else []
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _written(self, name: str, df: DataFrame) -> tuple[str, StructType]:
        """Write rows, cast to the table's declared columns and types if it has any, to a folder that no version names yet."""
        schema, folder = self.schemas.get(name, df.schema), f"{name}/{uuid.uuid4().hex}"
        df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]).write.parquet(f"{self.root}/{folder}")
        return folder, schema

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to a table. One that has come to many folders is written anew as a single one."""
        with self.transaction():
            with self._lock:
                before = self._tables[name]["folders"] if name in self._tables else []
            if len(before) >= MOST_FOLDERS:
                df, before = self.read(name).unionByName(df.select(*self.schemas[name].fieldNames())), []
            folder, schema = self._written(name, df)
            self._set({name: ([*before, folder], schema)})

    def replace_all(self, tables: dict[str, DataFrame]) -> None:
        """Replace the rows of several tables; the new ones may be derived from the old ones."""
        with self.transaction():
            for name, df in tables.items():
                folder, schema = self._written(name, df)
                self._set({name: ([folder], schema)})

    def clear(self) -> None:
        """Empty all six tables."""
        with self.transaction():
            self._set({name: ([], self.schemas[name]) for name in TABLE_ORDER})
