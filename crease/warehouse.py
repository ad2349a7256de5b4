"""Warehouse tables stored as Parquet snapshots.

Plain Parquet has no transactions, and overwriting a folder that the same
plan reads destroys it.  So every write of a table goes to a new snapshot
folder ``root/<table>/v<n>-<attempt>``, and only after the data is written does
a one-row pointer naming that snapshot get appended to the table's pointer
folder ``root/_current/<table>``.  Tables never share a folder, so loads of
different tables may run concurrently.  A
crash mid-write therefore leaves the previous snapshot current, and a rerun
starts from it.  When a database name is given, each table is also
registered in the session catalog over its current snapshot.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crease.session import read_if_present

_POINTER_SCHEMA = "table string, version int, path string, notes array<string>"


class Warehouse:
    """A set of tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._current: dict[str, tuple[int, str]] = {}
        self._notes: dict[str, list[str]] = {}
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_catalog'")

    def path(self, name: str) -> str:
        """Folder that holds every snapshot of a table."""
        return f"{self.root}/{name}"

    def _pointers(self, name: str) -> DataFrame | None:
        return read_if_present(self.spark, f"{self.root}/_current/{name}", _POINTER_SCHEMA)

    def current(self, name: str) -> tuple[int, str] | None:
        """(version, path) of the table's current snapshot, if any."""
        if name in self._current:
            return self._current[name]
        pointers = self._pointers(name)
        if pointers is None:
            return None
        row = (pointers.where(F.col("path").isNotNull()).orderBy(F.col("version").desc()).limit(1).collect())
        if not row:
            return None
        self._current[name] = (row[0]["version"], row[0]["path"])
        return self._current[name]

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Current snapshot of a table; an empty typed frame if it has none."""
        cur = self.current(name)
        if cur is None:
            if schema is None:
                raise KeyError(f"table {name} has no snapshot")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(cur[1])

    def notes(self, name: str) -> list[str]:
        """Notes recorded with the table's snapshots and marks, oldest first."""
        if name not in self._notes:
            pointers = self._pointers(name)
            rows = [] if pointers is None else pointers.orderBy("version").collect()
            self._notes[name] = [note for r in rows for note in r["notes"]]
        return list(self._notes[name])

    def mark(self, name: str, notes: Sequence[str]) -> None:
        """Record notes against the current snapshot without writing data,
        such as a slice that was looked at and rejected."""
        version, path = self.current(name) or (0, None)
        self._append_pointer(name, version, path, notes)

    def _append_pointer(self, name: str, version: int, path: str | None, notes: Sequence[str]) -> None:
        known = self.notes(name)
        (self.spark.createDataFrame([(name, version, path, list(notes))], _POINTER_SCHEMA)
         .coalesce(1).write.mode("append").parquet(f"{self.root}/_current/{name}"))
        self._notes[name] = [*known, *notes]

    def is_empty(self, name: str) -> bool:
        cur = self.current(name)
        return cur is None or self.spark.read.parquet(cur[1]).limit(1).count() == 0

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] = (),
              notes: Sequence[str] = ()) -> DataFrame:
        """Write a new snapshot, make it current and return it read back.

        ``notes`` are kept with the snapshot's pointer, e.g. the slices it
        applied.  Every attempt has a folder of its own, so what a stopped run
        left behind is never in the way.  No rows are moved for ``partition_by``:
        each task writes a file for each partition it has rows of.
        """
        cur = self.current(name)
        version = 1 if cur is None else cur[0] + 1
        path = f"{self.path(name)}/v{version:05d}-{uuid.uuid4().hex[:8]}"
        df.write.option("compression", "zstd").partitionBy(*partition_by).parquet(path)
        self._append_pointer(name, version, path, notes)
        self._current[name] = (version, path)
        self.register(name, path, df.schema, partition_by)
        return self.spark.read.schema(df.schema).parquet(path)

    def register(self, name: str, path: str, schema: StructType, partition_by: Sequence[str] = ()) -> None:
        """Let the table's name in the catalog mean the files in ``path``.

        A table that is there keeps its comment and properties."""
        if not self.database:
            return
        qualified = f"`{self.database}`.`{name}`"
        if self.spark.catalog.tableExists(qualified) and not partition_by:
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
        else:
            partitioned = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            self.spark.sql(f"CREATE TABLE {qualified} ({columns}) USING parquet {partitioned} LOCATION '{path}'")
        self.refresh(name, bool(partition_by))

    def refresh(self, name: str, partitioned: bool = False) -> None:
        """Let the catalog see files and partitions added to a table's folder."""
        if not self.database:
            return
        if partitioned:
            self.spark.catalog.recoverPartitions(f"`{self.database}`.`{name}`")
        self.spark.catalog.refreshTable(f"`{self.database}`.`{name}`")
