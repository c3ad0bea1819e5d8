"""Streaming jobs over the submission feeds.

* Daily outage totals by state, kept current as late and corrected reports arrive.
* Hourly demand and solar by state, kept current as meter readings are resent.
* Coal stock alerts for station-days below seven days of stock, appended once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import plain_decimal, tidy_label
from gridlens.session import feed_key, work_dir
from gridlens.sources.tables import read_stream
from gridlens.streaming.changelog import latest_version_changes, read_current, run_to_end, start_with_disk_state


def _micros(col: str) -> F.Column:
    return F.unix_micros(F.col(col).cast("timestamp"))


def _current(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The stream's current result; an empty table while nothing has arrived."""
    found = read_current(spark, table)
    return spark.createDataFrame([], schema) if found is None else found


# Reports whose ids fall in one block of this many consecutive ids share a
# state entry, so the state step runs once per block rather than per report.
REPORT_BLOCK = 4096


def stream_outage_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily MW under outage and report count per state over the current version of each report.

    The state store holds each report's current version; corrections retract
    the old figures from their own day before adding the new ones.
    """
    table = out_dir or work_dir(spark, "streams", "outage_daily", feed_key(data_dir))
    feed = (read_stream(spark, data_dir, "outage_reports")
            .select("report_id", F.floor(F.col("report_id") / F.lit(REPORT_BLOCK)).alias("id_block"),
                    _micros("reported_at").alias("version"), "date",
                    tidy_label("state_name").alias("state_name"), "cap_under_outage"))
    changes = latest_version_changes(feed, ["report_id"], "version", ["date", "state_name"], ["cap_under_outage"],
                                     bucket=["id_block"])
    run_to_end(spark, changes, table, ["date", "state_name"], ["cap_under_outage"])
    cur = _current(spark, table, "date date, state_name string, d_cap_under_outage double, d_count bigint")
    return (cur.filter(F.col("date").isNotNull() & (F.col("d_count") > 0))
               .select("date", "state_name", F.col("d_cap_under_outage").alias("outage_mw"),
                       F.col("d_count").alias("reports")))


def stream_meter_hourly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly state demand and solar over the latest received reading of each meter and hour."""
    table = out_dir or work_dir(spark, "streams", "meter_hourly", feed_key(data_dir))
    feed = (read_stream(spark, data_dir, "grid_readings")
            .select("meter_id", "ts", F.trunc("ts", "month").alias("month"), _micros("received_at").alias("version"),
                    "state_name", "demand_mw", "solar_mw"))
    # One state entry per meter and month holds that month's hours.
    changes = latest_version_changes(feed, ["meter_id", "ts"], "version", ["state_name", "ts"],
                                     ["demand_mw", "solar_mw"], bucket=["meter_id", "month"])
    run_to_end(spark, changes, table, ["state_name", "ts"], ["demand_mw", "solar_mw"])
    cur = _current(spark, table, "state_name string, ts timestamp_ntz, d_demand_mw double, d_solar_mw double, d_count bigint")
    return (cur.filter(F.col("d_count") > 0)
               .select("state_name", "ts", F.col("d_demand_mw").alias("demand_mw"),
                       F.col("d_solar_mw").alias("solar_mw"), F.col("d_count").alias("meters")))


# Stock below this many days raises an alert; below the second it is super critical.
ALERT_DAYS = 7.0
SUPER_CRITICAL_DAYS = 4.0


def coal_alerts(stream: DataFrame) -> DataFrame:
    """Alert rows for station-days with usable stock days below seven; repeats collapse to one.

    Deduplication keeps one key per alert in the state store, so state grows
    with the alerts raised, not with the feed.
    """
    days = plain_decimal("stock_days")
    rows = (stream.select("date", "power_station_name", "state_name", days.alias("stock_days"),
                          "normative_stock_days")
            .filter(F.col("stock_days") < ALERT_DAYS)
            .dropDuplicates(["date", "power_station_name"]))
    return rows.withColumn("level", F.when(F.col("stock_days") < SUPER_CRITICAL_DAYS, F.lit("super critical"))
                           .otherwise(F.lit("critical")))


def stream_coal_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append coal stock alerts to a Parquet alert table exactly once (file sink with a checkpoint)."""
    base = (out_dir or work_dir(spark, "streams", "coal_alerts", feed_key(data_dir))).rstrip("/")
    alerts = coal_alerts(read_stream(spark, data_dir, "coal_stocks"))
    writer = (alerts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{base}/_checkpoint").trigger(availableNow=True))
    start_with_disk_state(spark, lambda: writer.start(f"{base}/alerts")).awaitTermination()
    return spark.read.parquet(f"{base}/alerts")
