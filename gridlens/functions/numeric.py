"""Numeric helpers: guarded ratios, clipping, bands and percentile ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL so that aggregates skip it."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when den is 0 or either side is NULL."""
    return F.try_divide(_c(num), _c(den))


def sum_or_zero(col: Column | str) -> Column:
    """Sum skipping NULLs, 0 when every value is NULL (an aggregate expression)."""
    return F.coalesce(F.sum(_c(col)), F.lit(0.0))


def clipped_outage_pct(out_mw: Column | str, monitored_mw: Column | str) -> Column:
    """100 * out / monitored clipped to 0..100.

    A positive outage over zero capacity is 100, a negative one 0; 0 over 0 or
    a NULL on either side is NULL.
    """
    out, mon = _c(out_mw), _c(monitored_mw)
    pct = (F.when(out.isNull() | mon.isNull(), F.lit(None).cast("double"))
            .when(mon != 0, F.lit(100.0) * out / mon)
            .when(out > 0, F.lit(100.0))
            .when(out < 0, F.lit(0.0)))
    return F.when(pct.isNotNull(), F.least(F.greatest(pct, F.lit(0.0)), F.lit(100.0)))


def band(col: Column | str, rules: Sequence[tuple[str, float, str]], default: str,
         null_label: str | None | bool = True) -> Column:
    """Class label from the first matching strict threshold, else ``default``.

    ``rules`` holds (op, threshold, label) with op '>' or '<'. A NULL input
    falls through to ``default`` like any failed comparison; pass
    ``null_label=None`` to keep NULL as NULL instead.
    """
    c = _c(col)
    expr = None
    for op, threshold, label in rules:
        cond = c > F.lit(threshold) if op == ">" else c < F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(F.lit(default))
    return expr if null_label is True else F.when(c.isNotNull(), expr)


def pct_rank(col: Column | str, partition: Sequence[str] = ()) -> Column:
    """Percentile rank with ties given their average 1-based rank, over the non-NULL count.

    Applied to already-aggregated rows (one per entity); NULL inputs give NULL.
    """
    c = _c(col)
    order = Window.partitionBy(*partition).orderBy(c.asc_nulls_last())
    ties = Window.partitionBy(*partition, c)
    n = F.count(c).over(Window.partitionBy(*partition))
    avg_rank = F.rank().over(order) + (F.count(F.lit(1)).over(ties) - F.lit(1)) / F.lit(2.0)
    return F.when(c.isNotNull(), avg_rank / n)
