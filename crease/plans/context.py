"""Run context of the league loads: where tables live and where feeds land."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.audit import AuditLog
from crease.session import new_run_dir
from crease.sources.feeds import FEEDS, LandedFeed, is_landed, land_feed, slices_in_order
from crease.sources.files import read_table
from crease.warehouse import Warehouse


@dataclass
class LeagueRun:
    """One run of the warehouse over the feed tables in ``feed_dir``.

    Tables are written under ``root`` (:meth:`fresh` takes a new folder of
    the shared folder).  Feeds are landed once in their delivery formats
    (CSV, JSON lines, Parquet) and read back slice by slice, as the loads
    receive them.  A run built over the root of an earlier, stopped run
    reuses its landed feeds and tables and continues where it stopped.
    """

    spark: SparkSession
    feed_dir: str
    root: str
    database: str | None = None
    wh: Warehouse = field(init=False)
    audit: AuditLog = field(init=False)
    _feeds: dict = field(default_factory=dict, init=False)
    _memo: dict = field(default_factory=dict, init=False)
    _locks: dict = field(default_factory=dict, init=False)
    _guard: threading.Lock = field(default_factory=threading.Lock, init=False)

    def __post_init__(self) -> None:
        self.wh = Warehouse(self.spark, f"{self.root}/tables", self.database)
        self.audit = AuditLog(self.spark, f"{self.root}/tables/batch_audit_table")

    @classmethod
    def fresh(cls, spark: SparkSession, feed_dir: str, label: str = "league",
              database: str | None = None) -> LeagueRun:
        return cls(spark, feed_dir, new_run_dir(spark, label), database)

    def table(self, name: str) -> DataFrame:
        """A raw input table of the feed folder."""
        return read_table(self.spark, self.feed_dir, name)

    def _lock(self, key: str) -> threading.Lock:
        with self._guard:
            return self._locks.setdefault(key, threading.Lock())

    def feed(self, name: str) -> LandedFeed:
        """The feed landed in its delivery format, one folder per slice.

        Slices that arrived since an earlier run are landed next to the others."""
        with self._lock(f"feed:{name}"):
            if name not in self._feeds:
                spec = FEEDS[name]
                landing = f"{self.root}/landing"
                table = self.table(name)
                slices = slices_in_order(table)
                new = [s for s in slices if not is_landed(self.spark, landing, spec, s)]
                if new:
                    land_feed(table.where(F.col("load_slice").isin(new)), landing, spec)
                self._feeds[name] = LandedFeed(self.spark, landing, spec, slices)
            return self._feeds[name]

    def once(self, key: str, build: Callable[[], object]):
        """Build a table once per run, even when several threads ask for it."""
        with self._lock(key):
            if key not in self._memo:
                self._memo[key] = build()
            return self._memo[key]

    def in_parallel(self, builds: Sequence[Callable[[], DataFrame]]) -> list[DataFrame]:
        """Run independent builds as concurrent Spark jobs from driver threads.

        Each load runs many small jobs in sequence; independent loads overlap
        so the cluster's slots stay busy.
        """
        if len(builds) <= 1:
            return [b() for b in builds]
        with ThreadPoolExecutor(max_workers=len(builds)) as pool:
            return [f.result() for f in [pool.submit(b) for b in builds]]
