"""Coal stock analyses: stress by month and day, crisis rows, load factor,
order quantities, reorder policy, inventory cost curves and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.text import plain_decimal_sql, tidy_label_sql
from gridlens.functions import (band, critical_exact, critical_mentioned, plain_decimal,
                                sum_or_zero, tidy_label)
from gridlens.operators.ranking import rank_all, top_k
from gridlens.operators.snapshot import latest_year_rows
from gridlens.operators.versions import distinct_rows
from gridlens.session import feed_key, use_checkpoint_dir, work_dir
from gridlens.sources import load
from gridlens.sources.store import write_version

# Rows equal on this key are resent copies of one station-day report.
COAL_KEY = ("date", "power_station_name")

# Economic order quantity defaults: ordering cost S (Rs Cr per order) and
# holding cost H (Rs Cr per kt per day) of the station screen.
EOQ_ORDER_COST = 0.08
EOQ_HOLDING_COST = 0.002
EOQ_REORDER_DAYS = 14.0

# Reorder policy defaults: S, H and supplier lead time in days.
POLICY_ORDER_COST = 3.0
POLICY_HOLDING_COST = 0.00015
POLICY_LEAD_DAYS = 7


def station_days(coal: DataFrame, *cols: str) -> DataFrame:
    """Deduplicated station-days holding ``cols``, with ``stock_days`` parsed to a number.

    Rows equal on (date, station) are copies, so the distinct is taken over the
    key and the needed columns only: a hash aggregate on a pruned scan.
    Unusable stock-days text becomes NULL.
    """
    rows = distinct_rows(coal.select(*COAL_KEY, *[c for c in cols if c not in COAL_KEY]))
    if "stock_days" in cols:
        rows = rows.withColumn("stock_days", plain_decimal("stock_days"))
    return rows


def _critical(mode: str) -> F.Column:
    if mode not in ("exact", "substring"):
        raise ValueError(f"unknown critical-flag mode {mode!r}")
    return critical_exact("is_critical") if mode == "exact" else critical_mentioned("is_critical")


def coal_stress_monthly(coal: DataFrame, mode: str = "exact") -> DataFrame:
    """Per month: mean stock days, rows flagged critical and reporting stations.

    Rows without usable stock days are dropped first. ``mode='exact'`` counts
    flags equal to yes/true/1/critical; ``mode='substring'`` any mention of 'critical'.
    """
    rows = station_days(coal, "stock_days", "is_critical").filter(F.col("stock_days").isNotNull())
    return (rows.groupBy(F.trunc("date", "month").alias("month"))
                .agg(F.avg("stock_days").alias("avg_stock_days"),
                     F.count_if(_critical(mode)).alias("critical_units"),
                     F.count_distinct("power_station_name").alias("stations")))


def coal_stress_daily(coal: DataFrame, mode: str = "substring") -> DataFrame:
    """Per day: mean stock days and load factor, total stock, and rows whose flag mentions 'critical'.

    ``mean_n_critical`` is the average daily count over all days, repeated on each row.
    """
    daily = (station_days(coal, "stock_days", "total_stock", "plf_prcnt", "is_critical")
             .groupBy("date")
             .agg(F.avg("stock_days").alias("avg_stock_days"),
                  sum_or_zero("total_stock").alias("total_stock_kt"),
                  F.avg("plf_prcnt").alias("avg_plf"),
                  F.count_if(_critical(mode)).alias("n_critical")))
    mean_critical = daily.select(F.avg(F.col("n_critical").cast("double"))).scalar()
    return daily.withColumn("mean_n_critical", mean_critical)


def stock_crisis_rows(coal: DataFrame, low_share: float = 0.35,
                      critical_share: float = 0.30) -> DataFrame:
    """Station-days with stock days below ``low_share`` of the table-wide exact median.

    Spark's median counts rows per distinct value. Stock days are reported with
    one or two decimals, so these are few however many rows there are.
    """
    rows = station_days(coal, "stock_days").filter(F.col("stock_days").isNotNull())
    median = rows.select(F.median("stock_days")).scalar()
    return (rows.filter(F.col("stock_days") < F.lit(low_share) * median)
                .select("date", "power_station_name", "stock_days", median.alias("median"),
                        F.when(F.col("stock_days") < F.lit(critical_share) * median,
                               F.lit("critical")).otherwise(F.lit("low")).alias("level")))


def state_load_factor(coal: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` states with the highest mean plant load factor in the latest year, banded."""
    rows = latest_year_rows(station_days(coal, "state_name", "plf_prcnt"))
    per_state = (rows.withColumn("state_name", tidy_label("state_name"))
                 .filter(F.col("state_name").isNotNull())
                 .groupBy("state_name")
                 .agg(F.avg("plf_prcnt").alias("avg_plf"),
                      F.max(F.year("date")).alias("year"))
                 .filter(F.col("avg_plf").isNotNull()))
    best = top_k(per_state, k, [F.col("avg_plf").desc(), F.col("state_name").asc()])
    return best.select("rank", "state_name", "year", "avg_plf",
                       band("avg_plf", [(">", 65, "high"), (">", 50, "medium")], "low").alias("band"))


# Yearly load-factor slope (percentage points per year) beyond which a
# station's trend counts as rising or falling rather than flat.
PLF_TREND_STEP = 1.0


def coal_receipt_balance(coal: DataFrame) -> DataFrame:
    """Per station and month: coal received against coal burnt, and the stock change.

    ``net_receipt_kt`` sums receipt minus consumption over the days reporting
    both; opening and closing stock are the first and last reported total stock
    of the month (ties on a day broken by the smaller, then larger, figure).
    ``drawing_down`` marks months that burnt more than they received, the
    stations living off their stock.
    """
    rows = station_days(coal, "daily_receipt", "daily_consumption", "total_stock")
    dated_stock = F.when(F.col("total_stock").isNotNull(), F.struct("date", "total_stock"))
    monthly = (rows.groupBy("power_station_name", F.trunc("date", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("days"),
                    F.sum("daily_receipt").alias("receipt_kt"),
                    F.sum("daily_consumption").alias("consumption_kt"),
                    F.sum(F.col("daily_receipt") - F.col("daily_consumption")).alias("net_receipt_kt"),
                    F.min(dated_stock).alias("_open"),
                    F.max(dated_stock).alias("_close")))
    return monthly.select(
        "power_station_name", "month", F.col("days").cast("int").alias("days"), "receipt_kt",
        "consumption_kt", "net_receipt_kt",
        F.col("_open.total_stock").alias("opening_stock_kt"),
        F.col("_close.total_stock").alias("closing_stock_kt"),
        (F.col("_close.total_stock") - F.col("_open.total_stock")).alias("stock_change_kt"),
        (F.col("net_receipt_kt") < 0).alias("drawing_down"))


def plf_trend(coal: DataFrame, step: float = PLF_TREND_STEP) -> DataFrame:
    """Per station: mean plant load factor of each year and its least-squares trend.

    The slope is in percentage points per year over the station's yearly means
    (NULL with fewer than two years); ``trend`` is 'rising' above ``step``,
    'falling' below ``-step`` and 'flat' between.
    """
    yearly = (station_days(coal, "plf_prcnt").filter(F.col("plf_prcnt").isNotNull())
              .groupBy("power_station_name", F.year("date").alias("year"))
              .agg(F.avg("plf_prcnt").alias("avg_plf")))
    x = F.col("year").cast("double")
    per = (yearly.groupBy("power_station_name")
           .agg(F.count(F.lit(1)).cast("int").alias("years"),
                F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                F.min_by("avg_plf", "year").alias("first_avg_plf"),
                F.max_by("avg_plf", "year").alias("last_avg_plf"),
                F.regr_slope("avg_plf", x).alias("slope_pct_per_year")))
    trend = (F.when(F.col("slope_pct_per_year") > step, F.lit("rising"))
              .when(F.col("slope_pct_per_year") < -step, F.lit("falling"))
              .when(F.col("slope_pct_per_year").isNotNull(), F.lit("flat")))
    return per.withColumn("trend", trend)


def station_eoq(coal: DataFrame, order_cost: float = EOQ_ORDER_COST,
                holding_cost: float = EOQ_HOLDING_COST, k: int = 15) -> DataFrame:
    """Economic order quantity and cycle per station; the ``k`` most urgent to reorder.

    D = max(mean daily requirement, 0.001) kt/day, Q = sqrt(2 D S / H), cycle = Q / D.
    """
    rows = (station_days(coal, "stock_days", "daily_requirement", "capacity")
            .filter(F.col("stock_days").isNotNull()))
    per_station = (rows.groupBy("power_station_name")
                   .agg(F.avg("daily_requirement").alias("daily_requirement"),
                        F.avg("stock_days").alias("avg_stock_days"),
                        F.avg("capacity").alias("capacity_mw"))
                   .filter(F.col("daily_requirement").isNotNull()))
    d = F.greatest(F.col("daily_requirement"), F.lit(0.001))
    eoq = F.sqrt(F.lit(2.0) * d * F.lit(order_cost) / F.lit(holding_cost))
    scored = (per_station.withColumn("eoq_thousand_tonne", eoq)
              .withColumn("cycle_days", F.col("eoq_thousand_tonne") / d)
              .withColumn("reorder_needed", F.col("avg_stock_days") < F.lit(EOQ_REORDER_DAYS)))
    best = top_k(scored, k, [F.col("reorder_needed").desc(), F.col("avg_stock_days").asc(),
                             F.col("power_station_name").asc()])
    return best.select("rank", "power_station_name", "daily_requirement", "avg_stock_days",
                       "capacity_mw", "eoq_thousand_tonne", "cycle_days", "reorder_needed")


def station_demand(coal: DataFrame) -> DataFrame:
    """Per station: mean daily requirement, stock days and stock norm over all its days."""
    return (station_days(coal, "daily_requirement", "stock_days", "normative_stock_days")
            .groupBy("power_station_name")
            .agg(F.avg("daily_requirement").alias("d_mean"),
                 F.avg("stock_days").alias("stock_days_avg"),
                 F.avg("normative_stock_days").alias("norm_days"))
            .filter(F.col("d_mean") > 0))


def reorder_policy(coal: DataFrame, order_cost: float = POLICY_ORDER_COST,
                   holding_cost: float = POLICY_HOLDING_COST,
                   lead_days: int = POLICY_LEAD_DAYS) -> DataFrame:
    """Order quantity, cycle, safety stock, reorder point and buffer against the stock norm per station."""
    d = F.col("d_mean")
    q = F.bround(F.sqrt(F.lit(2.0) * d * F.lit(order_cost) / F.lit(holding_cost)), 2)
    gap = F.col("stock_days_avg") - F.col("norm_days")
    use_checkpoint_dir(coal.sparkSession, work_dir(coal.sparkSession, "checkpoints"))
    policy = (station_demand(coal).checkpoint()
              .withColumn("q_star", q)
              .withColumn("cycle_days", F.bround(F.col("q_star") / d, 1))
              .withColumn("safety_stock", F.col("norm_days") * d)
              .withColumn("reorder_point", F.col("safety_stock") + F.lit(lead_days) * d)
              .withColumn("buffer_gap", gap)
              .withColumn("band", band("buffer_gap", [("<", -3, "short"), ("<", 3, "near")], "ample",
                                       null_label=None)))
    return rank_all(policy, "d_mean", "power_station_name").select(
        "power_station_name", "rank", "d_mean", "stock_days_avg", "norm_days", "q_star", "cycle_days",
        "safety_stock", "reorder_point", "buffer_gap", "band")


def inventory_cost_curve(coal: DataFrame, points: int = 300,
                         order_cost: float = POLICY_ORDER_COST,
                         holding_cost: float = POLICY_HOLDING_COST) -> DataFrame:
    """Annual holding, ordering and total cost per station over an even grid of order sizes.

    The grid runs from 0.5 kt to 60 days of mean requirement; ``is_optimum`` marks
    the cheapest point (lowest index on ties).
    """
    d = F.col("d_mean")
    grid = (station_demand(coal).select("power_station_name", "d_mean")
            .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))))
    q = F.lit(0.5) + F.col("point") * (F.lit(60.0) * d - F.lit(0.5)) / F.lit(points - 1)
    curve = (grid.withColumn("q", q)
             .withColumn("holding_cr", F.lit(holding_cost) * F.col("q") / 2 * 365)
             .withColumn("ordering_cr", F.lit(order_cost) * d * 365 / F.col("q"))
             .withColumn("total_cr", F.col("holding_cr") + F.col("ordering_cr")))
    best = Window.partitionBy("power_station_name").orderBy("total_cr", "point")
    return curve.select("power_station_name", F.col("point").cast("int").alias("point"), "q",
                        "holding_cr", "ordering_cr", "total_cr",
                        (F.row_number().over(best) == 1).alias("is_optimum"))


def stock_days_quality(coal: DataFrame) -> DataFrame:
    """Per month: rows whose stock days are usable numbers, unusable text or missing, and the commonest bad text."""
    text = F.col("stock_days")
    usable = plain_decimal(text).isNotNull()
    per_text = coal.groupBy(F.trunc("date", "month").alias("month"), text).agg(F.count("*").alias("n"))
    unusable = text.isNotNull() & ~usable
    rows_where = lambda test: F.sum(F.when(test, F.col("n")).otherwise(0))
    return (per_text.groupBy("month")
            .agg(F.sum("n").alias("rows"), rows_where(usable).alias("usable"), rows_where(unusable).alias("unusable_text"),
                 rows_where(text.isNull()).alias("missing"),
                 F.min_by(text, F.when(unusable, F.struct(-F.col("n"), text))).alias("top_bad_value"))
            .select("month", "rows", "usable", "unusable_text", "missing",
                    (F.lit(100.0) * F.col("usable") / F.col("rows")).alias("usable_pct"),
                    "top_bad_value"))


def curated_coal_stocks(coal: DataFrame) -> DataFrame:
    """One row per station-day with stock days as a number, a boolean critical flag and tidy state names."""
    return (station_days(coal, *coal.columns)
            .select("date", tidy_label("state_name").alias("state_name"), "power_station_name",
                    "capacity", "daily_requirement", "daily_receipt", "daily_consumption",
                    "normative_stock_days", "total_stock", "stock_days", "plf_prcnt",
                    "is_critical", critical_exact("is_critical").alias("critical_flag")))


# Jobs over the landed tables ------------------------------------------------

def _coal(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "coal_stocks")


def coal_stress_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coal_stress_monthly(_coal(spark, data_dir))


def coal_stress_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coal_stress_daily(_coal(spark, data_dir))


def stock_crisis_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_crisis_rows(_coal(spark, data_dir))


def state_load_factor_job(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    return state_load_factor(_coal(spark, data_dir), k)


def station_eoq_job(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    return station_eoq(_coal(spark, data_dir), k=k)


def reorder_policy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reorder_policy(_coal(spark, data_dir))


def inventory_cost_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory_cost_curve(_coal(spark, data_dir))


def stock_days_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_days_quality(_coal(spark, data_dir))


def coal_receipt_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coal_receipt_balance(_coal(spark, data_dir))


def plf_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plf_trend(_coal(spark, data_dir))


def load_coal_stocks_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land coal stocks as a curated table plus a monthly stock-days quality report.

    Writes both below ``out_dir`` (default: the session's shared work folder)
    and returns the curated table as read back from storage.
    """
    out_dir = out_dir or work_dir(spark, "curated", feed_key(data_dir))
    coal = _coal(spark, data_dir)
    path = write_version(curated_coal_stocks(coal), out_dir, "coal_stocks")
    write_version(stock_days_quality(coal), out_dir, "coal_stock_days_quality")
    return spark.read.parquet(path)


# Reference SQL (DuckDB, tables as views under their names) -----------------

_DAYS = plain_decimal_sql("stock_days")

COAL_STRESS_MONTHLY_SQL = f"""
WITH rows AS (SELECT DISTINCT date, power_station_name, stock_days, is_critical FROM coal_stocks),
kept AS (SELECT date, power_station_name, {_DAYS} AS sd, is_critical FROM rows)
SELECT CAST(date_trunc('month', date) AS DATE) AS month, avg(sd) AS avg_stock_days,
       count(*) FILTER (WHERE lower(trim(is_critical)) IN ('yes', 'true', '1', 'critical')) AS critical_units,
       count(DISTINCT power_station_name) AS stations
FROM kept WHERE sd IS NOT NULL GROUP BY 1
"""

COAL_STRESS_DAILY_SQL = f"""
WITH rows AS (SELECT DISTINCT date, power_station_name, stock_days, total_stock, plf_prcnt, is_critical
              FROM coal_stocks),
daily AS (SELECT date, avg({_DAYS}) AS avg_stock_days, coalesce(sum(total_stock), 0) AS total_stock_kt,
                 avg(plf_prcnt) AS avg_plf,
                 count(*) FILTER (WHERE coalesce(contains(lower(is_critical), 'critical'), false)) AS n_critical
          FROM rows GROUP BY date)
SELECT *, avg(n_critical) OVER () AS mean_n_critical FROM daily
"""

STOCK_CRISIS_ROWS_SQL = f"""
WITH rows AS (SELECT DISTINCT date, power_station_name, {_DAYS} AS stock_days FROM coal_stocks),
m AS (SELECT median(stock_days) AS median FROM rows WHERE stock_days IS NOT NULL)
SELECT date, power_station_name, stock_days, median,
       CASE WHEN stock_days < 0.30 * median THEN 'critical' ELSE 'low' END AS level
FROM rows, m WHERE stock_days < 0.35 * median
"""

STATE_LOAD_FACTOR_SQL = f"""
WITH rows AS (SELECT DISTINCT date, power_station_name, state_name, plf_prcnt FROM coal_stocks),
latest AS (SELECT * FROM rows WHERE year(date) = (SELECT max(year(date)) FROM rows)),
per AS (SELECT {tidy_label_sql("state_name")} AS state_name, max(year(date)) AS year, avg(plf_prcnt) AS avg_plf
        FROM latest WHERE state_name IS NOT NULL GROUP BY 1 HAVING avg(plf_prcnt) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY avg_plf DESC, state_name) AS INTEGER) AS rank, state_name,
       CAST(year AS INTEGER) AS year, avg_plf,
       CASE WHEN avg_plf > 65 THEN 'high' WHEN avg_plf > 50 THEN 'medium' ELSE 'low' END AS band
FROM per ORDER BY rank LIMIT 15
"""

COAL_RECEIPT_BALANCE_SQL = """
WITH rows AS (SELECT DISTINCT date, power_station_name, daily_receipt, daily_consumption, total_stock
              FROM coal_stocks),
m AS (SELECT power_station_name, CAST(date_trunc('month', date) AS DATE) AS month, CAST(count(*) AS INTEGER) AS days,
             sum(daily_receipt) AS receipt_kt, sum(daily_consumption) AS consumption_kt,
             sum(daily_receipt - daily_consumption) AS net_receipt_kt,
             min((date, total_stock)) FILTER (WHERE total_stock IS NOT NULL) AS o,
             max((date, total_stock)) FILTER (WHERE total_stock IS NOT NULL) AS c
      FROM rows GROUP BY 1, 2)
SELECT power_station_name, month, days, receipt_kt, consumption_kt, net_receipt_kt,
       o[2] AS opening_stock_kt, c[2] AS closing_stock_kt, c[2] - o[2] AS stock_change_kt,
       net_receipt_kt < 0 AS drawing_down
FROM m
"""

PLF_TREND_SQL = """
WITH rows AS (SELECT DISTINCT date, power_station_name, plf_prcnt FROM coal_stocks),
y AS (SELECT power_station_name, year(date) AS year, avg(plf_prcnt) AS avg_plf
      FROM rows WHERE plf_prcnt IS NOT NULL GROUP BY 1, 2),
p AS (SELECT power_station_name, CAST(count(*) AS INTEGER) AS years, min(year) AS first_year, max(year) AS last_year,
             arg_min(avg_plf, year) AS first_avg_plf, arg_max(avg_plf, year) AS last_avg_plf,
             regr_slope(avg_plf, CAST(year AS DOUBLE)) AS slope_pct_per_year
      FROM y GROUP BY 1)
SELECT *, CASE WHEN slope_pct_per_year > 1.0 THEN 'rising' WHEN slope_pct_per_year < -1.0 THEN 'falling'
               WHEN slope_pct_per_year IS NOT NULL THEN 'flat' END AS trend
FROM p
"""

STATION_EOQ_SQL = f"""
WITH rows AS (SELECT DISTINCT date, power_station_name, stock_days, daily_requirement, capacity FROM coal_stocks),
per AS (SELECT power_station_name, avg(daily_requirement) AS daily_requirement,
               avg({_DAYS}) AS avg_stock_days, avg(capacity) AS capacity_mw
        FROM rows WHERE {_DAYS} IS NOT NULL GROUP BY 1 HAVING avg(daily_requirement) IS NOT NULL),
s AS (SELECT *, sqrt(2 * greatest(daily_requirement, 0.001) * 0.08 / 0.002) AS eoq_thousand_tonne,
             avg_stock_days < 14 AS reorder_needed FROM per)
SELECT CAST(row_number() OVER (ORDER BY reorder_needed DESC, avg_stock_days, power_station_name) AS INTEGER) AS rank,
       power_station_name, daily_requirement, avg_stock_days, capacity_mw, eoq_thousand_tonne,
       eoq_thousand_tonne / greatest(daily_requirement, 0.001) AS cycle_days, reorder_needed
FROM s ORDER BY rank LIMIT 15
"""

_STATION_DEMAND = f"""
WITH rows AS (SELECT DISTINCT date, power_station_name, daily_requirement, stock_days, normative_stock_days
              FROM coal_stocks),
st AS (SELECT power_station_name, avg(daily_requirement) AS d_mean, avg({_DAYS}) AS stock_days_avg,
              avg(normative_stock_days) AS norm_days
       FROM rows GROUP BY 1 HAVING avg(daily_requirement) > 0)"""

REORDER_POLICY_SQL = _STATION_DEMAND + """,
q AS (SELECT *, round_even(sqrt(2 * d_mean * 3.0 / 0.00015), 2) AS q_star FROM st)
SELECT power_station_name, CAST(row_number() OVER (ORDER BY d_mean DESC, power_station_name) AS INTEGER) AS rank,
       d_mean, stock_days_avg, norm_days, q_star, round_even(q_star / d_mean, 1) AS cycle_days,
       norm_days * d_mean AS safety_stock, norm_days * d_mean + 7 * d_mean AS reorder_point,
       stock_days_avg - norm_days AS buffer_gap,
       CASE WHEN stock_days_avg - norm_days < -3 THEN 'short' WHEN stock_days_avg - norm_days < 3 THEN 'near'
            WHEN stock_days_avg - norm_days IS NOT NULL THEN 'ample' END AS band
FROM q
"""

INVENTORY_COST_CURVE_SQL = _STATION_DEMAND + """,
g AS (SELECT power_station_name, d_mean, CAST(i AS INTEGER) AS point,
             0.5 + i * (60 * d_mean - 0.5) / 299 AS q
      FROM st, range(0, 300) t(i)),
c AS (SELECT *, 0.00015 * q / 2 * 365 AS holding_cr, 3.0 * d_mean * 365 / q AS ordering_cr FROM g)
SELECT power_station_name, point, q, holding_cr, ordering_cr, holding_cr + ordering_cr AS total_cr,
       row_number() OVER (PARTITION BY power_station_name ORDER BY holding_cr + ordering_cr, point) = 1 AS is_optimum
FROM c
"""

STOCK_DAYS_QUALITY_SQL = f"""
WITH rows AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, stock_days,
                     {_DAYS} IS NOT NULL AS usable FROM coal_stocks),
t AS (SELECT month, count(*) AS rows, count(*) FILTER (WHERE usable) AS usable,
             count(*) FILTER (WHERE stock_days IS NOT NULL AND NOT usable) AS unusable_text,
             count(*) FILTER (WHERE stock_days IS NULL) AS missing FROM rows GROUP BY 1),
b AS (SELECT month, stock_days, count(*) AS n FROM rows WHERE stock_days IS NOT NULL AND NOT usable GROUP BY 1, 2),
top AS (SELECT month, stock_days AS top_bad_value FROM
        (SELECT month, stock_days, row_number() OVER (PARTITION BY month ORDER BY n DESC, stock_days) AS r FROM b)
        WHERE r = 1)
SELECT t.month, rows, usable, unusable_text, missing, 100.0 * usable / rows AS usable_pct, top_bad_value
FROM t LEFT JOIN top USING (month)
"""

LOAD_COAL_STOCKS_SQL = f"""
SELECT DISTINCT date, {tidy_label_sql("state_name")} AS state_name, power_station_name, capacity, daily_requirement,
       daily_receipt, daily_consumption, normative_stock_days, total_stock, {_DAYS} AS stock_days, plf_prcnt,
       is_critical, coalesce(lower(trim(is_critical)) IN ('yes', 'true', '1', 'critical'), false) AS critical_flag
FROM coal_stocks
"""

# Final content of the alert table, stated over the whole feed.
STREAM_COAL_ALERTS_SQL = f"""
SELECT DISTINCT date, power_station_name, state_name, {_DAYS} AS stock_days, normative_stock_days,
       CASE WHEN {_DAYS} < 4 THEN 'super critical' ELSE 'critical' END AS level
FROM coal_stocks WHERE {_DAYS} < 7
"""
