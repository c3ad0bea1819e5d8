"""Ordered-series building blocks: running totals, peak scaling, interpolation,
matrix layout, scenario grids and merging forecasts with history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(col: str, order: Sequence[str], keys: Sequence[str] = ()) -> Column:
    """Cumulative sum of ``col`` up to and including the current row, per ``keys`` in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return F.sum(col).over(w)


def preceding_total(col: str, order: Sequence[str], keys: Sequence[str] = ()) -> Column:
    """Sum of ``col`` over the rows before the current one (0 for the first), per ``keys`` in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(col).over(w), F.lit(0.0))


def normalize_to_peak(col: str, keys: Sequence[str] = ()) -> Column:
    """``col`` divided by its maximum within ``keys``; NULL when the maximum is 0."""
    return F.try_divide(F.col(col), F.max(col).over(Window.partitionBy(*keys)))


def on_line(value: str, at: str, keys: Sequence[str]) -> Column:
    """``value`` where it is given, else on the line between its nearest given values before and after ``at``.

    Beyond the first or last given value that value holds; without any it is
    NULL. The next value is sought in descending order, because a running value
    costs one step a row where a frame reaching to the end costs all of them.
    """
    given = F.when(F.col(value).isNotNull(), F.struct(F.col(at).alias("at"), F.col(value).alias("value")))
    nearest = lambda order: F.last(given, ignorenulls=True).over(Window.partitionBy(*keys).orderBy(order))
    before, after = nearest(F.col(at).asc()), nearest(F.col(at).desc())
    part = F.try_divide(F.col(at) - before["at"], after["at"] - before["at"])
    return F.coalesce(F.col(value), before["value"] + part * (after["value"] - before["value"]), before["value"], after["value"])


def interpolate(curve: DataFrame, points: DataFrame, keys: Sequence[str], x: str = "x", y: str = "y") -> DataFrame:
    """``points`` (keys, x, ...) with ``<y>_interp``: linear between the knots of ``curve`` (keys, x, y), constant beyond the ends.

    Points travel with all their columns among the knots of their key, in the
    order of ``x``, so nothing is joined back and repeated points are kept.
    """
    keys = list(keys)
    asked = points.select(*keys, F.col(x).cast("double").alias("_x"), F.struct(*points.columns).alias("_point"))
    both = curve.select(*keys, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")).unionByName(
        asked, allowMissingColumns=True)
    return both.withColumn("_y", on_line("_y", "_x", keys)).where("_point IS NOT NULL").select("_point.*", F.col("_y").alias(f"{y}_interp"))


def to_matrix(df: DataFrame, row: Sequence[str], col: str, value: str, values: Sequence) -> DataFrame:
    """Lay ``value`` out with one row per ``row`` keys and one column per listed ``values`` of ``col``."""
    return df.groupBy(*row).pivot(col, list(values)).agg(F.first(value))


def scenario_grid(df: DataFrame, **axes: Sequence) -> DataFrame:
    """Repeat each row for every combination of the given parameter values (one column per axis).

    Each axis is a literal array exploded in place, so the grid needs no join.
    """
    for name, values in axes.items():
        df = df.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))
    return df


def append_forecast(history: DataFrame, forecast: DataFrame, kind_col: str = "kind") -> DataFrame:
    """History and forecast rows together, tagged 'actual' and 'forecast', missing columns padded with NULL."""
    return (history.withColumn(kind_col, F.lit("actual"))
            .unionByName(forecast.withColumn(kind_col, F.lit("forecast")), allowMissingColumns=True))
