"""Renewable generation analyses: seasonality, yearly totals, leading states,
monthly national totals (with outages attached) and reconciliation of the
national total rows against the state rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import is_total_label, nan_to_null, sum_or_zero, tidy_label
from gridlens.functions.text import tidy_label_sql
from gridlens.operators.ranking import top_k_per_group
from gridlens.plans.outages import outage_monthly
from gridlens.sources import load

MEASURES = ("wind_energy", "solar_energy", "other_renewable_energy", "total_renewable_energy")
MONTHLY_MEASURES = ("solar_energy", "wind_energy", "other_renewable_energy", "total_renewable_energy")


def clean_renewables(ren: DataFrame) -> DataFrame:
    """NaN measures become NULL and national total rows are marked in ``is_total``."""
    return ren.select("date", "region", "state_name", "state_code",
                      *[nan_to_null(m).alias(m) for m in MEASURES],
                      is_total_label("state_name").alias("is_total"))


def state_rows(ren: DataFrame) -> DataFrame:
    return clean_renewables(ren).filter(~F.col("is_total"))


def total_rows(ren: DataFrame) -> DataFrame:
    return clean_renewables(ren).filter(F.col("is_total"))


def renewable_seasonality(ren: DataFrame, basis: str = "daily_total") -> DataFrame:
    """Mean daily national solar and wind MU for each calendar month, from state rows.

    ``basis='daily_total'`` averages national daily totals; ``basis='row'``
    averages the state rows themselves (a per-state daily mean).
    """
    if basis == "row":
        rows = state_rows(ren)
        return (rows.groupBy(F.month("date").alias("month_of_year"))
                .agg(F.avg("solar_energy").alias("avg_daily_solar_mu"), F.avg("wind_energy").alias("avg_daily_wind_mu"),
                     F.count_distinct("date").alias("days")))
    daily = state_rows(ren).groupBy("date").agg(sum_or_zero("solar_energy").alias("solar"),
                                                sum_or_zero("wind_energy").alias("wind"))
    return (daily.groupBy(F.month("date").alias("month_of_year"))
                 .agg(F.avg("solar").alias("avg_daily_solar_mu"), F.avg("wind").alias("avg_daily_wind_mu"),
                      F.count(F.lit(1)).alias("days")))


def renewable_annual(ren: DataFrame) -> DataFrame:
    """Yearly national solar and wind generation in BU, from state rows."""
    return (state_rows(ren).groupBy(F.year("date").alias("year"))
            .agg((sum_or_zero("solar_energy") / 1000.0).alias("solar_bu"),
                 (sum_or_zero("wind_energy") / 1000.0).alias("wind_bu")))


def top_generators(ren: DataFrame, k: int = 12) -> DataFrame:
    """Per source (solar, wind), the ``k`` states with the largest cumulative generation."""
    rows = state_rows(ren).withColumn("state_name", tidy_label("state_name"))
    long = rows.select("state_name", F.col("solar_energy").alias("solar"),
                       F.col("wind_energy").alias("wind")).unpivot(
        "state_name", ["solar", "wind"], "source", "mu")
    totals = long.groupBy("source", "state_name").agg(sum_or_zero("mu").alias("total_mu"))
    best = top_k_per_group(totals, k, ["source"], [F.col("total_mu").desc(), F.col("state_name").asc()])
    return best.select("source", "rank", "state_name", "total_mu")


def renewable_monthly(ren: DataFrame) -> DataFrame:
    """Monthly national generation by source from the 'All India' rows, totals summed as reported."""
    return (total_rows(ren).groupBy(F.trunc("date", "month").alias("month"))
            .agg(*[sum_or_zero(m).alias(m) for m in MONTHLY_MEASURES]))


def master_monthly(ren: DataFrame, outages: DataFrame) -> DataFrame:
    """Monthly national renewable generation with the month's mean MW out per outage report."""
    out = outage_monthly(outages).select("month", "avg_outage_mw")
    return renewable_monthly(ren).join(out, "month", "left")


def renewable_total_reconciliation(ren: DataFrame, abs_tol: float = 0.01,
                                   rel_tol: float = 0.001) -> DataFrame:
    """Per day, the reported national total against the sum of state rows, flagging mismatches."""
    rows = clean_renewables(ren)
    t = F.col("total_renewable_energy")
    per_day = rows.groupBy("date").agg(
        F.sum(F.when(F.col("is_total"), t)).alias("reported_total_mu"),
        sum_or_zero(F.when(~F.col("is_total"), t)).alias("state_sum_mu"),
        F.count_if("is_total").alias("total_rows"),
        F.count_if(~F.col("is_total")).alias("state_rows"))
    diff = F.col("reported_total_mu") - F.col("state_sum_mu")
    tol = F.lit(abs_tol) + F.lit(rel_tol) * F.abs(F.col("state_sum_mu"))
    return per_day.select("date", "reported_total_mu", "state_sum_mu", "total_rows", "state_rows",
                          diff.alias("diff_mu"),
                          (diff.isNull() | (F.abs(diff) > tol)).alias("mismatch"))


def curated_renewables(ren: DataFrame) -> DataFrame:
    """Every row kept, NaN as NULL, state label tidied and total rows marked."""
    rows = clean_renewables(ren).withColumn("state_name", tidy_label("state_name"))
    return rows.select("date", "region", "state_name", "state_code", *MEASURES,
                       (F.col("state_name") == F.lit("All India")).alias("is_total"))


# Jobs over the landed tables ------------------------------------------------

def _ren(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "renewable_generation")


def renewable_seasonality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return renewable_seasonality(_ren(spark, data_dir))


def renewable_annual_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return renewable_annual(_ren(spark, data_dir))


def top_generators_job(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    return top_generators(_ren(spark, data_dir), k)


def renewable_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return renewable_monthly(_ren(spark, data_dir))


def master_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return master_monthly(_ren(spark, data_dir), load(spark, data_dir, "outage_reports"))


def renewable_total_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return renewable_total_reconciliation(_ren(spark, data_dir))


def load_renewable_generation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated_renewables(_ren(spark, data_dir))


# Reference SQL (DuckDB, tables as views under their names) -----------------

_CLEAN = ("(SELECT date, region, state_name, state_code, "
          + ", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in MEASURES)
          + ", lower(trim(state_name)) = 'all india' AS is_total FROM renewable_generation)")

RENEWABLE_SEASONALITY_SQL = f"""
WITH d AS (SELECT date, coalesce(sum(solar_energy), 0) AS solar, coalesce(sum(wind_energy), 0) AS wind
           FROM {_CLEAN} WHERE NOT is_total GROUP BY date)
SELECT CAST(month(date) AS INTEGER) AS month_of_year, avg(solar) AS avg_daily_solar_mu, avg(wind) AS avg_daily_wind_mu,
       count(*) AS days FROM d GROUP BY 1
"""

RENEWABLE_ANNUAL_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, coalesce(sum(solar_energy), 0) / 1000 AS solar_bu,
       coalesce(sum(wind_energy), 0) / 1000 AS wind_bu
FROM {_CLEAN} WHERE NOT is_total GROUP BY 1
"""

TOP_GENERATORS_SQL = f"""
WITH s AS (SELECT {tidy_label_sql("state_name")} AS state_name, solar_energy AS solar, wind_energy AS wind
           FROM {_CLEAN} WHERE NOT is_total),
t AS (SELECT source, state_name, coalesce(sum(mu), 0) AS total_mu
      FROM s UNPIVOT INCLUDE NULLS (mu FOR source IN (solar, wind)) GROUP BY 1, 2)
SELECT source, CAST(r AS INTEGER) AS rank, state_name, total_mu FROM
  (SELECT *, row_number() OVER (PARTITION BY source ORDER BY total_mu DESC, state_name) AS r FROM t) WHERE r <= 12
"""

RENEWABLE_MONTHLY_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month,
       {", ".join(f"coalesce(sum({m}), 0) AS {m}" for m in MONTHLY_MEASURES)}
FROM {_CLEAN} WHERE is_total GROUP BY 1
"""

MASTER_MONTHLY_SQL = f"""
WITH r AS ({RENEWABLE_MONTHLY_SQL}),
o AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, avg(cap_under_outage) AS avg_outage_mw
      FROM (SELECT * FROM (SELECT DISTINCT * FROM outage_reports)
            QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY reported_at DESC) = 1)
      WHERE date IS NOT NULL GROUP BY 1)
SELECT r.*, o.avg_outage_mw FROM r LEFT JOIN o USING (month)
"""

RENEWABLE_TOTAL_RECONCILIATION_SQL = f"""
WITH d AS (SELECT date, sum(total_renewable_energy) FILTER (WHERE is_total) AS reported_total_mu,
                  coalesce(sum(total_renewable_energy) FILTER (WHERE NOT is_total), 0) AS state_sum_mu,
                  count(*) FILTER (WHERE is_total) AS total_rows, count(*) FILTER (WHERE NOT is_total) AS state_rows
           FROM {_CLEAN} GROUP BY date)
SELECT *, reported_total_mu - state_sum_mu AS diff_mu,
       coalesce(abs(reported_total_mu - state_sum_mu) > 0.01 + 0.001 * abs(state_sum_mu), true) AS mismatch
FROM d
"""

LOAD_RENEWABLE_GENERATION_SQL = f"""
SELECT date, region, {tidy_label_sql("state_name")} AS state_name, state_code, {", ".join(MEASURES)},
       {tidy_label_sql("state_name")} = 'All India' AS is_total
FROM {_CLEAN}
"""
