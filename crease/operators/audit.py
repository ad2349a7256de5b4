"""Audit log of failed load steps.

Each failure becomes one typed row ``id, process, error, message,
createtimestamp`` appended to a Parquet table.  Error text is passed as data,
never pasted into SQL text, and the failure is re-raised after it is logged.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.session import read_if_present

AUDIT_SCHEMA = "id bigint, process string, error string, message string, createtimestamp timestamp"

# Appends to one folder must not overlap: they share the committer's
# temporary folder.  Loads running in parallel threads take turns here.
_APPEND_LOCK = threading.Lock()


class AuditLog:
    """Append-only audit table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._last_id: int | None = None

    def read(self) -> DataFrame:
        logged = read_if_present(self.spark, self.path, AUDIT_SCHEMA)
        return self.spark.createDataFrame([], AUDIT_SCHEMA) if logged is None else logged

    def record(self, process: str, error: str, message: str) -> None:
        """Append one failure row with the next id and the current time."""
        with _APPEND_LOCK:
            if self._last_id is None:
                self._last_id = self.read().agg(F.max("id")).first()[0] or 0
            row = (self.spark.createDataFrame([(process, error, message)],
                                              "process string, error string, message string")
                   .select(F.lit(self._last_id + 1).cast("bigint").alias("id"), "process", "error", "message",
                           F.current_timestamp().alias("createtimestamp")))
            row.coalesce(1).write.mode("append").parquet(self.path)
            self._last_id += 1

    @contextmanager
    def step(self, process: str) -> Iterator[None]:
        """Run a step; on failure log it, then re-raise."""
        try:
            yield
        except Exception as exc:
            self.record(process, type(exc).__name__, str(exc))
            raise
