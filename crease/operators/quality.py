"""Data-quality gates.

A gate passes or rejects a whole batch and never drops rows.  All checks of
a batch are computed in one aggregation (one scan, partial aggregation on the
map side) and returned as a report DataFrame with the columns
``check, column, rows, violations, passed``; :func:`enforce` turns a failing
report into an exception.  NULL handling differs per check and is part of
its definition:

``not_null``          NULL violates.
``allowed``           a value outside the list violates, compared exactly; NULL violates.
``greater``           ``value <= v`` violates; NULL passes.
``not_less_than``     ``value < v`` violates (equal passes); NULL passes.
``range``             ``value <= lo`` or ``value >= hi`` violates; NULL passes.
``date_range``        as ``range`` on a date or timestamp; NULL passes.
``min_age``           NULL birth date or an age under the minimum violates.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.dates import age_in_years


class GateFailed(Exception):
    """A batch broke at least one quality check."""

    def __init__(self, failures: list[dict]):
        self.failures = failures
        text = "; ".join(f"{f['check']} on {f['column']}: {f['violations']} of {f['rows']} rows" for f in failures)
        super().__init__(f"quality gate failed: {text}")


@dataclass(frozen=True)
class Check:
    """One named rule over one column; ``violated`` is true for a bad row."""

    name: str
    column: str
    violated: Column


def _num(c: str) -> Column:
    col = F.col(c)
    return col.try_cast("double")


def not_null(column: str) -> Check:
    return Check("not_null", column, F.col(column).isNull())


def allowed_values(column: str, values: Sequence[str], name: str = "allowed_values") -> Check:
    ok = F.coalesce(F.col(column).isin(list(values)), F.lit(False))
    return Check(name, column, ~ok)


def greater_than(column: str, v: float, name: str = "greater") -> Check:
    return Check(name, column, _num(column) <= F.lit(v))


def not_less_than(column: str, v: float, name: str = "not_less_than") -> Check:
    return Check(name, column, _num(column) < F.lit(v))


def in_range(column: str, lo: float | None, hi: float | None, name: str = "range") -> Check:
    c = _num(column)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (c <= F.lit(lo))
    if hi is not None:
        bad = bad | (c >= F.lit(hi))
    return Check(name, column, bad)


def date_in_range(column: str, value: Column, lo: _dt.date, hi: _dt.date, name: str = "date_range") -> Check:
    """Both bounds fail; NULL passes.  ``value`` is the parsed date of ``column``."""
    return Check(name, column, (value <= F.lit(lo)) | (value >= F.lit(hi)))


def min_age(column: str, birth: Column, as_of: _dt.date, years: int = 16, name: str = "min_age") -> Check:
    """A NULL birth date or an age under ``years`` on ``as_of`` violates."""
    ok = F.coalesce(age_in_years(birth, F.lit(as_of)) >= F.lit(years), F.lit(False))
    return Check(name, column, ~ok)


def parse_check(column: str, text: str) -> Check:
    """Build a check from its declared text.

    ``not_null``, ``allowed:v1,v2``, ``range:lo,hi``, ``not_less_than:v`` and
    ``greater:v``.  The check keeps its declared text as its name.
    """
    kind, _, arg = text.partition(":")
    kind = kind.strip()
    if kind == "not_null":
        return Check(text, column, F.col(column).isNull())
    if kind == "allowed":
        return allowed_values(column, arg.split(","), name=text)
    if kind == "range":
        lo, hi = (a.strip() for a in arg.split(","))
        return in_range(column, float(lo) if lo else None, float(hi) if hi else None, name=text)
    if kind == "not_less_than":
        return not_less_than(column, float(arg), name=text)
    if kind == "greater":
        return greater_than(column, float(arg), name=text)
    raise ValueError(f"unknown check {text!r}")


def quality_report(df: DataFrame, checks: Sequence[Check], group_by: Sequence[str] = (),
                   rows_where: Column | None = None) -> DataFrame:
    """One row per (group, check): ``check, column, rows, violations, passed``.

    Every check is evaluated in the same aggregation, so the data is scanned
    once whatever the number of checks.  ``rows_where`` restricts the checked
    rows without losing a group: a group with no such rows reports rows 0 and
    passes, as does empty input when there is no grouping.
    """
    keep = F.lit(True) if rows_where is None else F.coalesce(rows_where, F.lit(False))
    aggs = [F.count_if(keep).alias("__rows")]
    aggs += [F.count_if(keep & F.coalesce(c.violated, F.lit(False))).alias(f"__v{i}")
             for i, c in enumerate(checks)]
    counted = df.groupBy(*group_by).agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c.name).alias("check"), F.lit(c.column).alias("column"),
                 F.col(f"__v{i}").alias("violations"))
        for i, c in enumerate(checks)
    ])
    return (counted
            .select(*group_by, F.col("__rows").alias("rows"), F.inline(entries))
            .select(*group_by, "check", "column", "rows", "violations",
                    (F.col("violations") == 0).alias("passed")))


def any_violation(df: DataFrame, check: Check) -> DataFrame:
    """One row: whether any row breaks ``check``; NULL for empty input."""
    return df.agg(F.bool_or(F.coalesce(check.violated, F.lit(False))).alias("any_violation"))


def violation_count(df: DataFrame, check: Check) -> DataFrame:
    """One row: the number of rows for which ``check`` is broken (NULL results
    are not counted)."""
    return df.agg(F.count_if(check.violated).alias("violations"))


def failures(report: DataFrame) -> list[dict]:
    """Failing rows of a report, collected (a report is small)."""
    return [r.asDict() for r in report.where(~F.col("passed")).collect()]


def enforce(report: DataFrame) -> None:
    """Raise :class:`GateFailed` when any check in the report failed."""
    bad = failures(report)
    if bad:
        raise GateFailed(bad)
