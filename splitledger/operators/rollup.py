"""Roll-ups: invoice x recruiter credit totals and skew-safe running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitledger.operators.joins import null_safe_join


def collect_notes(item: str, order: str, sep: str = " | "):
    """Aggregate: a group's ``item`` texts joined by ``sep`` in ``order`` order."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(item).alias("t"))))
    return F.array_join(F.transform(ordered, lambda s: s["t"]), sep)


def running_totals(df: DataFrame, by: str, order: str, sums: dict[str, str],
                   reset: Sequence[str] = ()) -> DataFrame:
    """Add running sums per ``by`` ordered by ``order`` with RANGE semantics.

    Rows with equal ``order`` values share one total, and NULL orders sort
    first (so every dated row includes them).  ``sums`` maps output column to
    the summed input column.  ``reset`` adds partition columns (such as the
    year) that restart the totals.

    One recruiter may own a large share of all rows, so the window does not
    run over the rows themselves: rows are first summed per (by, order) with
    map-side partial aggregation, the window runs over those daily sums, and
    the totals join back null-safely on (by, order).  Under RANGE framing the
    result is the same, and no task holds more than one recruiter's distinct
    dates.
    """
    keys = [by, *reset, order]
    daily = df.groupBy(*keys).agg(*[F.sum(src).alias(f"_day_{out}") for out, src in sums.items()])
    w = (Window.partitionBy(by, *reset).orderBy(F.col(order).asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = daily.select(*keys, *[F.sum(f"_day_{out}").over(w).alias(out) for out in sums])
    return null_safe_join(df, totals, keys)
