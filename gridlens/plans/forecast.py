"""Demand forecasts per state: a quadratic trend on yearly peaks, its implied
growth, and an ARIMA(2,1,1) forecast of daily peaks with 95% intervals."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.operators import arima
from gridlens.operators.arima import expected_levels
from gridlens.operators.fits import quadratic_fit
from gridlens.plans.demand import annual_peak_demand, state_hourly
from gridlens.sources import load

# The grouped pandas functions below are shipped to Python workers by value,
# so workers need numpy and pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(arima)


def quadratic_forecast(series: DataFrame, keys: Sequence[str], year: str = "year",
                       value: str = "value", horizon: int = 5, min_points: int = 3) -> DataFrame:
    """History plus a rounded quadratic-trend forecast per series.

    Fits value = a + b x + c x^2 with x = year - first year per key by least
    squares, and returns (keys, year, kind, value) with kind 'actual' for the
    history and 'forecast' for the next ``horizon`` years (values rounded half
    to even). Series with fewer than ``min_points`` years get no forecast.
    """
    if not keys:
        out = quadratic_forecast(series.withColumn("_series", F.lit(1)), ["_series"], year, value,
                                 horizon, min_points)
        return out.drop("_series")
    keys = list(keys)
    own = Window.partitionBy(*keys)
    points = series.withColumn("_first", F.min(year).over(own)).withColumn("_x", F.col(year) - F.col("_first"))
    # A series has one value a year, so its history fits beside its sums in one row.
    fit = quadratic_fit(points, keys, "_x", value, F.min("_first").alias("_first"), F.max(year).alias("_last"),
                        F.collect_list(F.struct(F.col(year).cast("int").alias(year), F.lit("actual").alias("kind"),
                                                F.col(value).cast("double").alias(value))).alias("_history"))

    def forecast(at: Column) -> Column:
        x = (at - F.col("_first")).cast("double")
        return F.struct(at.cast("int").alias(year), F.lit("forecast").alias("kind"),
                        F.bround(F.col("a") + F.col("b") * x + F.col("c") * x * x, 0).alias(value))

    future = F.when((F.col("points") >= min_points) & F.col("c").isNotNull(),
                    F.transform(F.sequence(F.col("_last") + 1, F.col("_last") + horizon), forecast))
    return fit.select(*keys, F.inline(F.concat("_history", F.coalesce(future, F.slice("_history", 1, 0)))))


def peak_demand_forecast(readings: DataFrame, horizon: int = 5) -> DataFrame:
    """Yearly state peak demand with a quadratic-trend forecast of the next ``horizon`` years."""
    peaks = annual_peak_demand(readings).select("state_name", "year", "peak_demand_mw")
    return quadratic_forecast(peaks, ["state_name"], "year", "peak_demand_mw", horizon)


def forecast_growth(forecast: DataFrame, keys: Sequence[str] = ("state_name",),
                    value: str = "peak_demand_mw", horizon: int = 5) -> DataFrame:
    """Compound annual growth and absolute increase from the last actual to the last forecast year."""
    keys = list(keys)
    is_actual = F.col("kind") == "actual"
    is_fc = F.col("kind") == "forecast"
    per = forecast.groupBy(*keys).agg(
        F.max(F.when(is_actual, F.col("year"))).alias("last_actual_year"),
        F.max_by(value, F.when(is_actual, F.col("year"))).alias("last_actual_mw"),
        F.max(F.when(is_fc, F.col("year"))).alias("last_forecast_year"),
        F.max_by(value, F.when(is_fc, F.col("year"))).alias("last_forecast_mw"))
    per = per.filter(F.col("last_forecast_year").isNotNull())
    ratio = F.col("last_forecast_mw") / F.col("last_actual_mw")
    cagr = F.when((F.col("last_actual_mw") > 0) & (ratio >= 0),
                  F.pow(ratio, F.lit(1.0 / horizon)) - F.lit(1.0))
    return per.select(*keys, "last_actual_year", "last_actual_mw", "last_forecast_year", "last_forecast_mw",
                      cagr.alias("cagr"), (F.col("last_forecast_mw") - F.col("last_actual_mw")).alias("increase_mw"))


# ARIMA(2,1,1) with a constant ------------------------------------------------

ARIMA_SCHEMA = T.StructType([
    T.StructField("state_name", T.StringType()), T.StructField("step", T.IntegerType()),
    T.StructField("date", T.DateType()), T.StructField("forecast_mw", T.DoubleType()),
    T.StructField("lower_95_mw", T.DoubleType()), T.StructField("upper_95_mw", T.DoubleType()),
    T.StructField("observations", T.IntegerType()), T.StructField("status", T.StringType())])


LEAST_DAYS = 20


def on_calendar(pdf: pd.DataFrame) -> pd.Series:
    """The daily peaks of one state by date, with NaN on days without one."""
    peaks = pdf.assign(date=pd.to_datetime(pdf["date"])).set_index("date")["peak_mw"].astype("float64").sort_index()
    return peaks.asfreq("D")


def _arima_group(pdf: pd.DataFrame, horizon: int) -> pd.DataFrame:
    peaks = on_calendar(pdf)
    ahead = np.full((horizon, 2), np.nan)
    if len(pdf) >= LEAST_DAYS:
        ahead = np.hstack(expected_levels(np.append(peaks.to_numpy(), ahead[:, 0])[:, None]))[-horizon:]
    return pd.DataFrame({
        "state_name": pdf["state_name"].iloc[0], "step": np.arange(1, horizon + 1, dtype="int32"),
        "date": (peaks.index[-1] + pd.to_timedelta(np.arange(1, horizon + 1), "D")).date,
        "forecast_mw": ahead[:, 0], "lower_95_mw": ahead[:, 0] - ahead[:, 1], "upper_95_mw": ahead[:, 0] + ahead[:, 1],
        "observations": np.int32(len(pdf)), "status": "ok" if len(pdf) >= LEAST_DAYS else "too_short"})


def daily_peaks(readings: DataFrame) -> DataFrame:
    """(state_name, date, peak_mw): each state's highest hourly demand of the day."""
    return state_hourly(readings).groupBy("state_name", F.to_date("ts").alias("date")).agg(F.max("demand_mw").alias("peak_mw"))


def arima_demand_forecast(readings: DataFrame, horizon: int = 5) -> DataFrame:
    """ARIMA(2,1,1) forecast with constant of each state's daily peak demand, ``horizon`` days ahead.

    Spark reduces the readings to one daily peak per state; each state's
    series (one value per day) is then fitted in a grouped pandas function, by
    exact likelihood. Days without a reading are stepped over, so a gap counts
    as the time it lasts. States with under 20 observed days have status ``too_short``.
    """
    return daily_peaks(readings).groupBy("state_name").applyInPandas(lambda pdf: _arima_group(pdf, horizon), ARIMA_SCHEMA)


def _past_forecasts(pdf: pd.DataFrame, horizon: int, least_days: int) -> pd.DataFrame:
    """What the model would have forecast at the end of every month, beside what came."""
    peaks = on_calendar(pdf)
    observed = peaks.dropna()
    ends = observed.groupby(observed.index.to_period("M")).tail(1).index
    origins = [end for end in ends if (observed.index <= end).sum() >= least_days and end < observed.index[-1]]
    rows = []
    if origins:
        day = np.arange(len(peaks))[:, None]
        place = peaks.index.get_indexer(origins)
        known = np.where(day <= place, peaks.to_numpy()[:, None], np.nan)
        level, half = expected_levels(known)
        for k, at in enumerate(place.tolist()):
            for step in range(1, min(horizon, len(peaks) - 1 - at) + 1):
                came = peaks.iloc[at + step]
                if not np.isnan(came):
                    rows.append((pdf["state_name"].iloc[0], step, abs(level[at + step, k] - came), abs(peaks.iloc[at] - came),
                                 abs(level[at + step, k] - came) <= half[at + step, k]))
    return pd.DataFrame(rows, columns=["state_name", "step", "model_error", "naive_error", "inside"])


def forecast_backtest(readings: DataFrame, horizon: int = 5, least_days: int = 60) -> DataFrame:
    """How far forecasts made at the end of each month would have missed, per state and step.

    At each origin the model is fitted anew to the days up to it. The errors
    stand beside those of repeating the origin's peak, with the share of observed
    peaks inside the 95% interval. Origins need ``least_days`` observed days.
    """
    past = daily_peaks(readings).groupBy("state_name").applyInPandas(
        lambda pdf: _past_forecasts(pdf, horizon, least_days),
        "state_name string, step int, model_error double, naive_error double, inside boolean")
    return past.groupBy("state_name", "step").agg(
        F.count("*").alias("forecasts"), F.avg("model_error").alias("model_error_mw"), F.avg("naive_error").alias("naive_error_mw"),
        (100 * F.avg(F.col("inside").cast("double"))).alias("inside_pct"))


# Jobs over the landed tables ------------------------------------------------

def peak_demand_forecast_job(spark: SparkSession, data_dir: str, horizon: int = 5) -> DataFrame:
    return peak_demand_forecast(load(spark, data_dir, "grid_readings"), horizon)


def forecast_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_growth(peak_demand_forecast(load(spark, data_dir, "grid_readings")))


def arima_demand_forecast_job(spark: SparkSession, data_dir: str, horizon: int = 5) -> DataFrame:
    return arima_demand_forecast(load(spark, data_dir, "grid_readings"), horizon)


def forecast_backtest_job(spark: SparkSession, data_dir: str, horizon: int = 5) -> DataFrame:
    return forecast_backtest(load(spark, data_dir, "grid_readings"), horizon)


# Reference SQL (DuckDB, tables as views under their names) -----------------

def _det3(a11, a12, a13, a21, a22, a23, a31, a32, a33) -> str:
    return (f"(({a11}) * (({a22}) * ({a33}) - ({a23}) * ({a32})) - ({a12}) * (({a21}) * ({a33}) - ({a23}) * ({a31}))"
            f" + ({a13}) * (({a21}) * ({a32}) - ({a22}) * ({a31})))")


_DET = _det3("n", "s1", "s2", "s1", "s2", "s3", "s2", "s3", "s4")

PEAK_DEMAND_FORECAST_SQL = f"""
WITH h AS (SELECT state_name, ts, sum(demand_mw) AS d FROM
             (SELECT * FROM (SELECT DISTINCT * FROM grid_readings)
              QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY received_at DESC) = 1)
           GROUP BY 1, 2 HAVING sum(demand_mw) IS NOT NULL),
y AS (SELECT state_name, CAST(year(ts) AS INTEGER) AS year, max(d) AS peak FROM h GROUP BY 1, 2),
x AS (SELECT *, CAST(year - min(year) OVER (PARTITION BY state_name) AS DOUBLE) AS x FROM y),
s AS (SELECT state_name, CAST(count(*) AS DOUBLE) AS n, sum(x) AS s1, sum(x * x) AS s2, sum(x * x * x) AS s3,
             sum(x * x * x * x) AS s4, sum(peak) AS t0, sum(x * peak) AS t1, sum(x * x * peak) AS t2,
             min(year) AS first, max(year) AS last FROM x GROUP BY 1),
c AS (SELECT state_name, first, last,
             {_det3("t0", "s1", "s2", "t1", "s2", "s3", "t2", "s3", "s4")} / {_DET} AS a,
             {_det3("n", "t0", "s2", "s1", "t1", "s3", "s2", "t2", "s4")} / {_DET} AS b,
             {_det3("n", "s1", "t0", "s1", "s2", "t1", "s2", "s3", "t2")} / {_DET} AS c
      FROM s WHERE n >= 3 AND abs({_DET}) > 1e-9)
SELECT state_name, year, 'actual' AS kind, peak AS peak_demand_mw FROM y
UNION ALL
SELECT state_name, CAST(last + k AS INTEGER), 'forecast',
       round_even(a + b * (last + k - first) + c * (last + k - first) * (last + k - first), 0)
FROM c, range(1, 6) r(k)
"""

FORECAST_GROWTH_SQL = f"""
WITH f AS ({PEAK_DEMAND_FORECAST_SQL}),
g AS (SELECT state_name, max(year) FILTER (WHERE kind = 'actual') AS last_actual_year,
             arg_max(peak_demand_mw, year) FILTER (WHERE kind = 'actual') AS last_actual_mw,
             max(year) FILTER (WHERE kind = 'forecast') AS last_forecast_year,
             arg_max(peak_demand_mw, year) FILTER (WHERE kind = 'forecast') AS last_forecast_mw
      FROM f GROUP BY 1)
SELECT *, CASE WHEN last_actual_mw > 0 AND last_forecast_mw / last_actual_mw >= 0
               THEN pow(last_forecast_mw / last_actual_mw, 1.0 / 5) - 1 END AS cagr,
       last_forecast_mw - last_actual_mw AS increase_mw
FROM g WHERE last_forecast_year IS NOT NULL
"""
