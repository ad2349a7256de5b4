"""Type-2 slowly changing dimension.

Periods are inclusive ``[start, end]``; an open row ends on 9999-12-31.  One
column is tracked: a change of it closes the open row and opens a new one.
NULL equals NULL when values are compared.

Both operators partition by the business key only, and a key holds a handful
of versions, so no window or join ever gathers an unbounded group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.dates import OPEN_END, validity_end_date
from crease.operators.keys import max_key, with_surrogate_keys
from crease.session import written


class HistoryConflict(Exception):
    """A late row contradicts the dimension's history on its date."""


def scd2_initial(rows: DataFrame, key: str, tracked: str, start: str = "effc_start_dt",
                 end: str = "effc_end_dt") -> DataFrame:
    """Collapse dated rows into validity periods.

    Per key, rows in ascending ``start`` form runs of consecutive rows with an
    equal ``tracked`` value.  Each run gives one row with the other columns of
    its first row, ending the day before the next run starts (open if last).
    """
    order = Window.partitionBy(key).orderBy(start)
    first = F.lag(F.lit(1)).over(order).isNull()
    changed = ~F.col(tracked).eqNullSafe(F.lag(tracked).over(order))
    starts = rows.withColumn("__run", first | changed).where(F.col("__run")).drop("__run")
    return starts.withColumn(end, validity_end_date(F.lead(start).over(order)))


def scd2_merge(dim: DataFrame, batch: DataFrame, key: str, tracked: str, surrogate_key: str,
               start: str = "effc_start_dt", end: str = "effc_end_dt") -> DataFrame:
    """Apply one batch (one row per key, with ``start``) to the dimension.

    Against the key's open row:

    * no open row: insert an open row;
    * same tracked value: no change, even if other columns differ;
    * different value, later start: close the open row the day before and
      insert an open row with a new surrogate key;
    * different value, same start: correct the open row in place;
    * earlier start: no change if the row valid on that date has the value,
      otherwise :class:`HistoryConflict` is raised.

    Hand in a written or cached batch: several joins read it.
    """
    attrs = [c for c in dim.columns if c not in (surrogate_key, start, end)]
    b = batch.select(*attrs, start)

    # Dimension rows of the keys in the batch.
    # A NULL key is a key like any other, or each replay would add its row again.
    sent = b.select(F.col(key).alias("__b_key"))
    touched = dim.join(sent, F.col(key).eqNullSafe(F.col("__b_key")), "left_semi")
    opened = touched.where(F.col(end) == F.lit(OPEN_END)).select(
        F.col(key).alias("__o_key"), F.col(surrogate_key).alias("__o_sk"), F.col(tracked).alias("__o_val"),
        F.col(start).alias("__o_start"))
    met = b.join(opened, F.col(key).eqNullSafe(F.col("__o_key")), "left").drop("__o_key")
    action = (F.when(F.col("__o_sk").isNull(), "insert")
              .when(F.col(tracked).eqNullSafe(F.col("__o_val")), "none")
              .when(F.col(start) > F.col("__o_start"), "close_insert")
              .when(F.col(start) == F.col("__o_start"), "correct")
              .otherwise("check"))
    # Written, as the check and the result read it and the caller writes that later.
    met = written(met.withColumn("__action", action), "dimension-changes")
    late = met.where(F.col("__action") == "check").select(key, F.col(start).alias("__d"),
                                                         F.col(tracked).alias("__v"))
    on_date = touched.select(F.col(key).alias("__k"), F.col(start).alias("__s"),
                             F.col(end).alias("__e"), F.col(tracked).alias("__h"))
    valid_then = F.col(key).eqNullSafe(F.col("__k")) & (F.col("__s") <= F.col("__d")) & (F.col("__d") <= F.col("__e"))
    disagree = (late.join(on_date, valid_then, "left")
                .where(F.col("__s").isNull() | ~F.col("__v").eqNullSafe(F.col("__h"))))
    conflicts = disagree.count()
    if conflicts:
        raise HistoryConflict(f"{conflicts} late rows disagree with the history of their date")

    changes = met.where(F.col("__action").isin("close_insert", "correct")).select(
        F.col("__o_sk").alias(surrogate_key), "__action", F.col(start).alias("__b_start"),
        *[F.col(c).alias(f"__b_{c}") for c in attrs])
    applied = dim.join(changes, surrogate_key, "left")
    is_close = F.col("__action") == "close_insert"
    is_fix = F.col("__action") == "correct"
    kept = applied.select(*[
        (F.when(is_close, F.date_sub(F.col("__b_start"), 1)).otherwise(F.col(end)).alias(end) if c == end
         else F.when(is_fix, F.col(f"__b_{c}")).otherwise(F.col(c)).alias(c) if c in attrs
         else F.col(c))
        for c in dim.columns
    ])
    inserts = (met.where(F.col("__action").isin("insert", "close_insert"))
               .select(*attrs, start, F.lit(OPEN_END).alias(end)))
    inserts = with_surrogate_keys(inserts, surrogate_key, max_key(dim, surrogate_key))
    return kept.unionByName(inserts.select(*dim.columns))
