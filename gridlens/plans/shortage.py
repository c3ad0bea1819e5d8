"""Warn a week ahead which coal stations will run short, and measure how good the warnings are."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions import nan_to_null
from gridlens.plans.coal import station_days
from gridlens.session import feed_key, work_dir
from gridlens.sources import load
from gridlens.sources.store import write_version

SHORT_DAYS = 7.0
AHEAD = 7
TEST_DAYS = 365
# Stock beyond this many days makes no difference to the week ahead.
AMPLE_DAYS = 30.0
FEATURES = ("today", "week_mean", "month_mean", "month_spread", "month_short")


def stock_history(coal: DataFrame) -> DataFrame:
    """Per station and day with a known stock: days of stock, what its past month was like, and whether it ran short.

    ``ran_short`` tells whether any of the next seven days was below seven days
    of stock; null if none of them has a figure.
    """
    requirement = nan_to_null("daily_requirement")
    rows = station_days(coal, "total_stock", "daily_requirement").where("date IS NOT NULL").select(
        "power_station_name", "date",
        F.when(requirement > 0, nan_to_null("total_stock") / requirement).alias("stock_days_now"))
    by_day = Window.partitionBy("power_station_name").orderBy(F.unix_date("date"))
    week, month, ahead = by_day.rangeBetween(-6, 0), by_day.rangeBetween(-29, 0), by_day.rangeBetween(1, AHEAD)
    now, short = F.least("stock_days_now", F.lit(AMPLE_DAYS)), F.col("stock_days_now") < SHORT_DAYS
    return rows.select(
        "*", F.bool_or(short).over(ahead).alias("ran_short"), now.alias("today"), F.avg(now).over(week).alias("week_mean"),
        F.avg(now).over(month).alias("month_mean"), F.stddev_pop(now).over(month).alias("month_spread"),
        F.avg(short.cast("double")).over(month).alias("month_short")).where("stock_days_now IS NOT NULL")


def shortage_warnings(coal: DataFrame) -> tuple[DataFrame, float]:
    """(probability of running short for each station and day of the latest year, share that ran short before it).

    A logistic regression learns from days whose following week ended before the
    latest year began. Without such days every probability is 0.5.
    """
    history = stock_history(coal).withColumn("features", array_to_vector(F.array(*FEATURES)))
    last = coal.agg(F.max("date")).first()[0]
    columns = ["power_station_name", "date", "stock_days_now"]
    if last is None:
        return history.select(*columns, F.lit(0.5).alias("probability"), "ran_short"), 0.5
    start = F.date_sub(F.lit(last), TEST_DAYS - 1)
    known = history.where((F.col("date") < F.date_sub(start, AHEAD)) & F.col("ran_short").isNotNull()).select(
        "features", F.col("ran_short").cast("double").alias("label")).persist()
    share = known.agg(F.avg("label")).first()[0]
    latest = history.where(F.col("date") >= start)
    if share in (None, 0.0, 1.0):
        share = 0.5 if share is None else share
        scored = latest.withColumn("probability", F.lit(share))
    else:
        model = LogisticRegression(regParam=1e-4, probabilityCol="classes").fit(known)
        scored = model.transform(latest).withColumn("probability", vector_to_array("classes")[1])
    known.unpersist()
    return scored.select(*columns, "probability", "ran_short"), share


def warning_errors(warnings: DataFrame, share: float) -> DataFrame:
    """Mean squared error of the warnings beside that of always saying ``share``, per station and over all of them."""
    truth = F.col("ran_short").cast("double")
    return warnings.where("ran_short IS NOT NULL").rollup("power_station_name").agg(
        F.grouping("power_station_name").alias("overall"), F.count("*").alias("days"), F.avg(truth).alias("short_share"),
        F.avg((F.col("probability") - truth) ** 2).alias("model_error"), F.avg((F.lit(share) - truth) ** 2).alias("constant_error")
    ).select(F.when(F.col("overall") == 1, "All stations").otherwise(F.col("power_station_name")).alias("power_station_name"),
             "days", "short_share", "model_error", "constant_error")


# Jobs over the landed tables ------------------------------------------------

def coal_shortage_warning_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Warnings for the latest year; their errors are written below ``out_dir`` as ``coal_warning_errors``."""
    warnings, share = shortage_warnings(load(spark, data_dir, "coal_stocks"))
    write_version(warning_errors(warnings, share), out_dir or work_dir(spark, "reports", feed_key(data_dir)), "coal_warning_errors")
    return warnings


def coal_warning_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return warning_errors(*shortage_warnings(load(spark, data_dir, "coal_stocks")))
