"""Row expectations for streams: named rules that drop rows or only count them.

A rule holds when its condition is true; a NULL result counts as broken.
Every rule is counted on all rows of a batch before any row is dropped, in
one aggregation per micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Expectation:
    name: str
    condition: Column | str
    action: str  # "drop" or "warn"

    @property
    def holds(self) -> Column:
        cond = F.expr(self.condition) if isinstance(self.condition, str) else self.condition
        return F.coalesce(cond, F.lit(False))


def expect_or_drop(name: str, condition: Column | str) -> Expectation:
    return Expectation(name, condition, "drop")


def expect(name: str, condition: Column | str) -> Expectation:
    return Expectation(name, condition, "warn")


def expectation_counts(batch: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """``rule, action, rows, violations, dropped`` for one batch, one scan."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(~r.holds).alias(f"v{i}") for i, r in enumerate(rules)]
    entries = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"),
                                 F.col(f"v{i}").alias("violations")) for i, r in enumerate(rules)])
    return (batch.agg(*aggs).select("rows", F.inline(entries))
            .select("rule", "action", "rows", "violations",
                    F.when(F.col("action") == "drop", F.col("violations")).otherwise(F.lit(0))
                    .cast("bigint").alias("dropped")))


COUNTS_SCHEMA = "rule string, action string, rows bigint, violations bigint, dropped bigint"


def observe_rules(batch: DataFrame, rules: Sequence[Expectation],
                  name: str) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """Attach rule counts to ``batch`` so they are taken by its next action.

    Returns the observed frame and a function that, once that action has run,
    gives the counts as ``rule, action, rows, violations, dropped``.
    """
    obs = Observation(name)
    observed = batch.observe(obs, F.count(F.lit(1)).alias("rows"),
                             *[F.count_if(~r.holds).alias(f"v{i}") for i, r in enumerate(rules)])

    def counts() -> DataFrame:
        got = obs.get
        rows = [(r.name, r.action, int(got["rows"]), int(got[f"v{i}"]),
                 int(got[f"v{i}"]) if r.action == "drop" else 0) for i, r in enumerate(rules)]
        return batch.sparkSession.createDataFrame(rows, COUNTS_SCHEMA)
    return observed, counts


def broken_rule(rules: Sequence[Expectation]) -> Column:
    """The first drop rule that a row breaks; NULL for a row that stays."""
    return F.coalesce(F.lit(None).cast("string"), *[F.when(~r.holds, F.lit(r.name)) for r in rules if r.action == "drop"])


def total_counts(log: DataFrame) -> DataFrame:
    """Totals of per-batch counts, one row per rule."""
    return (log.groupBy("rule", "action")
            .agg(F.sum("rows").cast("bigint").alias("rows"), F.sum("violations").cast("bigint").alias("violations"),
                 F.sum("dropped").cast("bigint").alias("dropped")))
