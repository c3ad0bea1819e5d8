"""Profiles of the numeric columns of the landed feeds, to spot broken figures before analysis."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.sources import load
from gridlens.sources.landing import select_matching

FEEDS = ("outage_reports", "generation_reports", "coal_stocks", "grid_readings", "renewable_generation", "installed_capacity", "energy_balance")
QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.50, "p75": 0.75, "p99": 0.99}
# Sketches of this accuracy miss a wanted rank by at most a thousandth of the values.
ACCURACY = 1000


def profile_columns(table: DataFrame, name: str, matching: str = "") -> DataFrame:
    """One row per numeric column of ``table`` whose name contains ``matching`` (any case).

    NULL and NaN count as missing; the range, mean and approximate quantiles
    describe the other values. All columns are profiled in one scan: each task
    sends one sketch per column, however many rows it read.
    """
    chosen = select_matching(table, [matching] if matching else [], numeric_only=True)
    if not chosen.columns:
        return table.sparkSession.createDataFrame([], "table_name string, column_name string, rows bigint, missing_pct double, " + ", ".join(
            f"{c} double" for c in ("min_value", "max_value", "mean_value", *QUANTILES)))

    def figures(field: T.StructField) -> Column:
        value = F.col(f"`{field.name}`").cast("double")
        value = F.when(~F.isnan(value), value)
        sketch = F.percentile_approx(value, list(QUANTILES.values()), ACCURACY)
        return F.struct(
            F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), F.count("*").alias("rows"),
            (100.0 * F.try_divide(F.count("*") - F.count(value), F.count("*"))).alias("missing_pct"),
            F.min(value).alias("min_value"), F.max(value).alias("max_value"), F.avg(value).alias("mean_value"),
            *[F.get(sketch, F.lit(k)).alias(q) for k, q in enumerate(QUANTILES)])

    return chosen.agg(F.array(*map(figures, chosen.schema.fields)).alias("columns")).select(F.inline("columns"))


def profile_columns_job(spark: SparkSession, data_dir: str, matching: str = "") -> DataFrame:
    """Profile the seven report feeds, or only their columns with ``matching`` in the name."""
    return reduce(DataFrame.unionByName, [profile_columns(load(spark, data_dir, name), name, matching) for name in FEEDS])
