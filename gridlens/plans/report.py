"""The batch report: dataset summary, headline metrics, and the job that
computes and writes the report's result tables and returns a manifest."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions import sum_or_zero
from gridlens.operators.snapshot import latest_snapshot
from gridlens.plans import balance, capacity, coal, dispatch, economics, forecast, renewables
from gridlens.session import feed_key, work_dir
from gridlens.sources import load
from gridlens.sources.tables import SCHEMAS, require_columns, table_path
from gridlens.sources.store import write_text, write_version

# Datasets described by the summary: display name, table and its date column.
SUMMARY_DATASETS = (("Energy requirement", "energy_balance", "month"),
                    ("Renewable generation", "renewable_generation", "date"),
                    ("Installed capacity", "installed_capacity", "date"),
                    ("Coal stocks", "coal_stocks", "date"),
                    ("Power outage", "outage_reports", "date"))


def dataset_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, columns and first and last date of each landed dataset (one small aggregate each)."""
    parts = [tables[name].agg(F.lit(label).alias("dataset"), F.count(F.lit(1)).alias("rows"),
                              F.lit(len(tables[name].columns)).cast("int").alias("columns"),
                              F.min(date_col).alias("start"), F.max(date_col).alias("end"))
             for label, name, date_col in SUMMARY_DATASETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _latest(df: DataFrame, period: str, value: str, metric: str, unit: str) -> DataFrame:
    return df.agg(F.lit(metric).alias("metric"), F.max(period).alias("as_of"),
                  F.max_by(value, period).cast("double").alias("value"), F.lit(unit).alias("unit"))


def headline_metrics(installed: DataFrame, ren: DataFrame, bal: DataFrame, coal_df: DataFrame) -> DataFrame:
    """The report's headline figures as (metric, as_of, value, unit) rows."""
    snap = latest_snapshot(installed)
    cap = snap.agg(F.max("date").alias("as_of"), (sum_or_zero("res_cap") / 1000.0).alias("res_capacity_gw"),
                   ((sum_or_zero("coal_cap") + sum_or_zero("lignite_cap")) / 1000.0).alias("coal_lignite_capacity_gw"))
    cap_rows = (cap.unpivot("as_of", ["res_capacity_gw", "coal_lignite_capacity_gw"], "metric", "value")
                .select("metric", "as_of", "value", F.lit("GW").alias("unit")))
    gap = balance.energy_gap_monthly(bal)
    parts = [cap_rows,
             _latest(renewables.renewable_monthly(ren), "month", "total_renewable_energy", "renewable_total_mu", "MU"),
             _latest(gap, "month", "deficit", "deficit_mu", "MU"),
             _latest(gap, "month", "deficit_pct", "deficit_pct", "percent"),
             _latest(coal.coal_stress_monthly(coal_df), "month", "avg_stock_days", "coal_avg_stock_days", "days")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REPORT_INPUTS = ("energy_balance", "renewable_generation", "installed_capacity", "coal_stocks",
                 "outage_reports", "grid_readings", "dispatch_offers", "dispatch_demand", "storage_projects")


def report_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The report's thirteen result tables, built lazily from the landed inputs.

    Every input is bound to its declared schema first, so a missing column
    fails here, before anything is written.
    """
    raw = {name: spark.read.parquet(table_path(data_dir, name)) for name in REPORT_INPUTS}
    t = {name: require_columns(df, SCHEMAS[name], name) for name, df in raw.items()}
    return {
        "dataset_summary": dataset_summary(raw),
        "renewable_monthly": renewables.renewable_monthly(t["renewable_generation"]),
        "capacity_mix": capacity.capacity_mix(t["installed_capacity"]),
        "state_capacity": capacity.state_capacity(t["installed_capacity"]),
        "coal_stress_monthly": coal.coal_stress_monthly(t["coal_stocks"]),
        "energy_gap_monthly": balance.energy_gap_monthly(t["energy_balance"]),
        "peak_demand_forecast": forecast.peak_demand_forecast(t["grid_readings"]),
        "station_eoq": coal.station_eoq(t["coal_stocks"]),
        "carbon_capped_dispatch": dispatch.carbon_capped_dispatch(t["dispatch_offers"], t["dispatch_demand"]),
        "readiness_score": capacity.readiness_score(t["installed_capacity"]),
        "npv_matrix": economics.npv_matrix(t["storage_projects"]),
        "capacity_roadmap": capacity.capacity_roadmap(t["installed_capacity"]),
        "headline_metrics": headline_metrics(t["installed_capacity"], t["renewable_generation"],
                                             t["energy_balance"], t["coal_stocks"]),
    }


def _csv_ready(df: DataFrame) -> DataFrame:
    """Maps and arrays become JSON text so that every table can be written as CSV."""
    return df.select([F.to_json(f.name).alias(f.name)
                      if isinstance(f.dataType, (T.MapType, T.ArrayType, T.StructType)) else F.col(f.name)
                      for f in df.schema.fields])


def write_summary(headline: DataFrame, out_dir: str) -> None:
    """Write the headline metrics as a short text next to the report tables."""
    lines = ["# Report summary", ""] + [
        f"- {r['metric']}: {float(r['value']):.2f} {r['unit']} (as of {r['as_of']})"
        if r["value"] is not None else f"- {r['metric']}: n/a"
        for r in headline.collect()]
    write_text(headline.sparkSession, lines, out_dir, "summary")


def analysis_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Compute and write the report tables (CSV with header) plus a summary document; return the manifest.

    Each table is written as a new version under ``out_dir``, so a rerun
    replaces the report without touching earlier files; ``store.read_latest``
    reads a table of the latest run. The writes are independent jobs and run
    concurrently.
    """
    tables = report_tables(spark, data_dir)

    def write(item):
        name, df = item
        path = write_version(_csv_ready(df), out_dir, name, fmt="csv")
        rows = spark.read.option("header", "true").csv(path).count()
        return name, path, rows

    with ThreadPoolExecutor(max_workers=4) as pool:
        written = list(pool.map(write, tables.items()))
    headline = spark.read.option("header", "true").csv(dict((n, p) for n, p, _ in written)["headline_metrics"])
    write_summary(headline, out_dir)
    return spark.createDataFrame([(n, int(c)) for n, _, c in written], "table_name string, rows bigint")


# Jobs over the landed tables ------------------------------------------------

def dataset_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset_summary({name: spark.read.parquet(table_path(data_dir, name))
                            for _, name, _ in SUMMARY_DATASETS})


def headline_metrics_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The headline metrics, also written with their summary next to the report tables."""
    metrics = headline_metrics(load(spark, data_dir, "installed_capacity"), load(spark, data_dir, "renewable_generation"),
                               load(spark, data_dir, "energy_balance"), load(spark, data_dir, "coal_stocks"))
    folder = out_dir or work_dir(spark, "report", feed_key(data_dir))
    write_version(_csv_ready(metrics), folder, "headline_metrics", fmt="csv")
    write_summary(metrics, folder)
    return metrics


def analysis_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return analysis_report(spark, data_dir, out_dir or work_dir(spark, "report", feed_key(data_dir)))


# Reference SQL (DuckDB, tables as views under their names) -----------------

DATASET_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{label}' AS dataset, count(*) AS rows, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {name})) AS INTEGER) AS columns, "
    f"min({col}) AS start, max({col}) AS \"end\" FROM {name}"
    for label, name, col in SUMMARY_DATASETS)

HEADLINE_METRICS_SQL = f"""
WITH snap AS (SELECT * FROM installed_capacity WHERE date = (SELECT max(date) FROM installed_capacity)),
r AS ({renewables.RENEWABLE_MONTHLY_SQL}), g AS ({balance.ENERGY_GAP_MONTHLY_SQL}), c AS ({coal.COAL_STRESS_MONTHLY_SQL})
SELECT 'res_capacity_gw' AS metric, max(date) AS as_of, coalesce(sum(res_cap), 0) / 1000 AS value, 'GW' AS unit FROM snap
UNION ALL SELECT 'coal_lignite_capacity_gw', max(date),
                 (coalesce(sum(coal_cap), 0) + coalesce(sum(lignite_cap), 0)) / 1000, 'GW' FROM snap
UNION ALL SELECT 'renewable_total_mu', max(month), arg_max(total_renewable_energy, month), 'MU' FROM r
UNION ALL SELECT 'deficit_mu', max(month), arg_max(deficit, month), 'MU' FROM g
UNION ALL SELECT 'deficit_pct', max(month), arg_max(deficit_pct, month), 'percent' FROM g
UNION ALL SELECT 'coal_avg_stock_days', max(month), arg_max(avg_stock_days, month), 'days' FROM c
"""
