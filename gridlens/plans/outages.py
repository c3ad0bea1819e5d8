"""Outage analyses over the submission feed: reliability by station type and
state, monthly means, the worst stations per state, approximate dashboard
counts and quantiles, and the curated outage table with its quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions import band, clipped_outage_pct, sum_or_zero, tidy_label
from gridlens.functions.text import tidy_label_sql
from gridlens.operators.ranking import top_k, top_k_per_group
from gridlens.operators.versions import latest_version
from gridlens.sources import load
from gridlens.sources.store import write_version

REPORT_KEY = "report_id"
VERSION = "reported_at"

# log2 of the HyperLogLog sketch size used for distinct-station counts:
# 2^14 buckets, about 0.8% relative standard error, exact in its small-set modes.
STATION_SKETCH_LG_K = 14
# Rank accuracy of the approximate quantiles: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def current_reports(outages: DataFrame, *cols: str) -> DataFrame:
    """The current version of each report (latest ``reported_at``), holding ``cols``.

    Copies share report id and time, so taking the latest row per report both
    drops repeats and resolves corrections. Most reports come once, so rows are
    dealt by report before they are sorted: a task then holds a part of the
    shuffle, where combining before it would sort a whole input split in memory.
    """
    keep = [c for c in cols if c not in (REPORT_KEY, VERSION)]
    return latest_version(outages.select(REPORT_KEY, VERSION, *keep).repartition(REPORT_KEY), [REPORT_KEY], VERSION)


def outage_by_type(outages: DataFrame) -> DataFrame:
    """Mean clipped outage percent, total MW out and report count per station type, banded."""
    rows = (current_reports(outages, "station_type", "cap_under_outage", "monitored_capacity")
            .filter(F.col("station_type").isNotNull())
            .withColumn("pct", clipped_outage_pct("cap_under_outage", "monitored_capacity")))
    per_type = rows.groupBy("station_type").agg(
        F.avg("pct").alias("avg_outage_pct"), sum_or_zero("cap_under_outage").alias("total_outage_mw"),
        F.count(F.lit(1)).alias("reports"))
    return per_type.withColumn(
        "band", band("avg_outage_pct", [("<", 15, "low"), ("<", 25, "medium")], "high"))


def outage_by_state(outages: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` states with the highest mean clipped outage percent."""
    rows = (current_reports(outages, "state_name", "cap_under_outage", "monitored_capacity")
            .withColumn("state_name", tidy_label("state_name"))
            .filter(F.col("state_name").isNotNull())
            .withColumn("pct", clipped_outage_pct("cap_under_outage", "monitored_capacity")))
    per_state = (rows.groupBy("state_name")
                 .agg(F.avg("pct").alias("avg_outage_pct"), F.count("pct").alias("reports"))
                 .filter(F.col("avg_outage_pct").isNotNull()))
    best = top_k(per_state, k, [F.col("avg_outage_pct").desc(), F.col("state_name").asc()])
    return best.select("rank", "state_name", "avg_outage_pct", "reports")


def outage_monthly(outages: DataFrame) -> DataFrame:
    """Mean MW under outage per report, by month of the outage date."""
    rows = current_reports(outages, "date", "cap_under_outage").filter(F.col("date").isNotNull())
    return (rows.groupBy(F.trunc("date", "month").alias("month"))
                .agg(F.avg("cap_under_outage").alias("avg_outage_mw"),
                     F.count(F.lit(1)).alias("reports")))


def top_outage_stations(outages: DataFrame, k: int = 5) -> DataFrame:
    """Per state, the ``k`` stations with the most MW under outage over the whole span."""
    rows = (current_reports(outages, "state_name", "power_station", "cap_under_outage")
            .filter(F.col("power_station").isNotNull())
            .withColumn("state_name", tidy_label("state_name")))
    per_station = rows.groupBy("state_name", "power_station").agg(
        sum_or_zero("cap_under_outage").alias("outage_mw"), F.count(F.lit(1)).alias("reports"))
    best = top_k_per_group(per_station, k, ["state_name"],
                           [F.col("outage_mw").desc(), F.col("power_station").asc()])
    return best.select("state_name", "rank", "power_station", "outage_mw", "reports")


def outage_spells(outages: DataFrame) -> DataFrame:
    """Continuous outages of each generating unit: runs of days that each have a report of capacity out.

    Reports are first reduced to one row per unit and day; numbering a unit's
    days then leaves the same difference between date and number all through a run.
    """
    reports = current_reports(outages, "date", "power_station", "unit_no", "cap_under_outage").where(
        "date IS NOT NULL AND power_station IS NOT NULL AND unit_no IS NOT NULL AND cap_under_outage > 0")
    unit = ["power_station", "unit_no"]
    days = reports.groupBy(*unit, "date").agg(F.count("*").alias("reports"), F.max("cap_under_outage").alias("peak_mw"))
    run = F.date_sub("date", F.row_number().over(Window.partitionBy(*unit).orderBy("date")))
    spells = days.withColumn("run", run).groupBy(*unit, "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").cast("int").alias("days"),
        F.sum("reports").alias("reports"), F.max("peak_mw").alias("peak_mw"))
    latest = reports.select(F.max("date")).scalar()
    return spells.select(*unit, "start_date", "end_date", "days", "reports", "peak_mw", (F.col("end_date") == latest).alias("ongoing"))


def approx_station_counts(outages: DataFrame, lg_k: int = STATION_SKETCH_LG_K) -> DataFrame:
    """Per state and month: exact distinct reports and a sketch estimate of distinct stations.

    The sketch is mergeable, so partial sketches combine map-side and the
    estimate never needs the set of station names in one place. Reports are
    counted apart: in one aggregate Spark would keep a sketch for each report.
    """
    rows = (outages.select("date", "state_name", "power_station", "report_id")
            .filter(F.col("date").isNotNull() & F.col("power_station").isNotNull())
            .select(tidy_label("state_name").alias("state_name"), F.trunc("date", "month").alias("month"), "power_station", "report_id"))
    reports = rows.groupBy("state_name", "month").agg(F.count_distinct("report_id").alias("reports")).alias("r")
    stations = rows.groupBy("state_name", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("power_station", lg_k)).alias("stations")).alias("s")
    same = F.col("r.state_name").eqNullSafe(F.col("s.state_name")) & (F.col("r.month") == F.col("s.month"))
    return reports.join(stations, same).select("r.state_name", "r.month", "reports", "stations")


def approx_outage_quantiles(outages: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of MW under outage per station type and year."""
    rows = (current_reports(outages, "date", "station_type", "cap_under_outage")
            .filter(F.col("date").isNotNull() & F.col("station_type").isNotNull()
                    & F.col("cap_under_outage").isNotNull()))
    q = F.percentile_approx("cap_under_outage", [0.50, 0.90, 0.99], accuracy)
    per_group = rows.groupBy("station_type", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("reports"), q.alias("_q"))
    return per_group.select("station_type", "year", "reports", F.col("_q")[0].alias("p50_mw"),
                            F.col("_q")[1].alias("p90_mw"), F.col("_q")[2].alias("p99_mw"))


CURATED_COLUMNS = ("report_id", "date", "region", "state_name", "sector", "station_type",
                   "outage_type", "power_station", "unit_no", "monitored_capacity",
                   "cap_under_outage", "reported_at", "remarks")


def _tidied_current(outages: DataFrame) -> DataFrame:
    cur = current_reports(outages, *CURATED_COLUMNS)
    return (cur.withColumn("state_name", tidy_label("state_name"))
               .withColumn("sector", tidy_label("sector"))
               .select(*CURATED_COLUMNS))


def quarantine_reason() -> F.Column:
    """Why a current report cannot be used; NULL when it is usable."""
    return (F.when(F.col("date").isNull(), F.lit("missing date"))
             .when(F.col("cap_under_outage").isNull(), F.lit("missing outage capacity"))
             .when(F.col("cap_under_outage") < 0, F.lit("negative outage capacity")))


def curated_outages(outages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable current reports, unusable current reports with a reason)."""
    cur = _tidied_current(outages).withColumn("reason", quarantine_reason())
    good = cur.filter(F.col("reason").isNull()).drop("reason")
    bad = cur.filter(F.col("reason").isNotNull())
    return good, bad


# Jobs over the landed tables ------------------------------------------------

def _outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "outage_reports")


def outage_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return outage_by_type(_outages(spark, data_dir))


def outage_by_state_job(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    return outage_by_state(_outages(spark, data_dir), k)


def outage_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return outage_monthly(_outages(spark, data_dir))


def top_outage_stations_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return top_outage_stations(_outages(spark, data_dir), k)


def approx_station_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_station_counts(_outages(spark, data_dir))


def approx_outage_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_outage_quantiles(_outages(spark, data_dir))


def load_outage_reports_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the current version of each report as a curated table and set unusable ones aside.

    Both tables are written as new versions below ``out_dir`` (default: the
    session's shared work folder); the curated table is returned as stored.
    """
    from gridlens.session import feed_key, work_dir
    out_dir = out_dir or work_dir(spark, "curated", feed_key(data_dir))
    # The current versions feed both outputs; keep them for the second write
    # (recomputed from the source if an executor holding them is lost).
    cur = _tidied_current(_outages(spark, data_dir)).withColumn("reason", quarantine_reason()).persist()
    try:
        path = write_version(cur.filter(F.col("reason").isNull()).drop("reason"), out_dir, "outage_reports")
        write_version(cur.filter(F.col("reason").isNotNull()), out_dir, "outage_reports_quarantine")
    finally:
        cur.unpersist()
    return spark.read.parquet(path)


def outage_spells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return outage_spells(load(spark, data_dir, "outage_reports"))


# Reference SQL (DuckDB, tables as views under their names) -----------------

CURRENT_REPORTS_SQL = """(SELECT * FROM (SELECT DISTINCT * FROM outage_reports)
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY reported_at DESC) = 1)"""

_PCT = """(CASE WHEN cap_under_outage IS NULL OR monitored_capacity IS NULL THEN NULL
          WHEN monitored_capacity <> 0 THEN least(greatest(100 * cap_under_outage / monitored_capacity, 0), 100)
          WHEN cap_under_outage > 0 THEN 100.0 WHEN cap_under_outage < 0 THEN 0.0 END)"""

OUTAGE_BY_TYPE_SQL = f"""
WITH per AS (SELECT station_type, avg({_PCT}) AS avg_outage_pct, coalesce(sum(cap_under_outage), 0) AS total_outage_mw,
                    count(*) AS reports FROM {CURRENT_REPORTS_SQL} WHERE station_type IS NOT NULL GROUP BY 1)
SELECT *, CASE WHEN avg_outage_pct < 15 THEN 'low' WHEN avg_outage_pct < 25 THEN 'medium' ELSE 'high' END AS band
FROM per
"""

OUTAGE_BY_STATE_SQL = f"""
WITH per AS (SELECT {tidy_label_sql("state_name")} AS state_name, avg({_PCT}) AS avg_outage_pct,
                    count({_PCT}) AS reports
             FROM {CURRENT_REPORTS_SQL} WHERE state_name IS NOT NULL GROUP BY 1 HAVING avg({_PCT}) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY avg_outage_pct DESC, state_name) AS INTEGER) AS rank, state_name,
       avg_outage_pct, reports FROM per ORDER BY rank LIMIT 15
"""

OUTAGE_MONTHLY_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, avg(cap_under_outage) AS avg_outage_mw, count(*) AS reports
FROM {CURRENT_REPORTS_SQL} WHERE date IS NOT NULL GROUP BY 1
"""

TOP_OUTAGE_STATIONS_SQL = f"""
WITH per AS (SELECT {tidy_label_sql("state_name")} AS state_name, power_station,
                    coalesce(sum(cap_under_outage), 0) AS outage_mw, count(*) AS reports
             FROM {CURRENT_REPORTS_SQL} WHERE power_station IS NOT NULL GROUP BY 1, 2)
SELECT state_name, CAST(r AS INTEGER) AS rank, power_station, outage_mw, reports FROM
  (SELECT *, row_number() OVER (PARTITION BY state_name ORDER BY outage_mw DESC, power_station) AS r FROM per)
WHERE r <= 5
"""

LOAD_OUTAGE_REPORTS_SQL = f"""
SELECT report_id, date, region, {tidy_label_sql("state_name")} AS state_name, {tidy_label_sql("sector")} AS sector,
       station_type, outage_type, power_station, unit_no, monitored_capacity, cap_under_outage, reported_at, remarks
FROM {CURRENT_REPORTS_SQL} WHERE date IS NOT NULL AND cap_under_outage >= 0
"""

# Final state of the continuously maintained daily totals, stated over the whole feed.
STREAM_OUTAGE_DAILY_SQL = f"""
SELECT date, {tidy_label_sql("state_name")} AS state_name, coalesce(sum(cap_under_outage), 0) AS outage_mw,
       count(*) AS reports
FROM {CURRENT_REPORTS_SQL} WHERE date IS NOT NULL GROUP BY 1, 2
"""

# Result of merging every daily batch, stated over the whole feed.
MERGE_OUTAGE_SUBMISSIONS_SQL = f"""
WITH v AS (SELECT report_id, CAST(count(DISTINCT reported_at) AS INTEGER) AS versions FROM outage_reports GROUP BY 1)
SELECT c.report_id, date, power_station, cap_under_outage, monitored_capacity, reported_at, versions
FROM {CURRENT_REPORTS_SQL} c JOIN v USING (report_id)
"""

OUTAGE_SPELLS_SQL = """
WITH r AS (SELECT * FROM (SELECT DISTINCT ON (report_id) * FROM outage_reports ORDER BY report_id, reported_at DESC)
           WHERE date IS NOT NULL AND power_station IS NOT NULL AND unit_no IS NOT NULL AND cap_under_outage > 0),
s AS (SELECT *, date - CAST(dense_rank() OVER (PARTITION BY power_station, unit_no ORDER BY date) AS INTEGER) AS run FROM r)
SELECT power_station, unit_no, min(date) AS start_date, max(date) AS end_date, CAST(count(DISTINCT date) AS INTEGER) AS days,
       count(*) AS reports, max(cap_under_outage) AS peak_mw, max(date) = (SELECT max(date) FROM r) AS ongoing
FROM s GROUP BY power_station, unit_no, run
"""
