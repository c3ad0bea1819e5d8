"""Quality and planning work on single meters and evenings: spike repair, and
the solar build-out that would carry the evening peaks."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.operators.series import on_line
from gridlens.plans.demand import ROUND_TRIP, STORE_SHARE, current_readings
from gridlens.session import feed_key, work_dir
from gridlens.sources import load
from gridlens.sources.store import write_version

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A reading this many times its meter's median of the month is a spike.
SPIKE_FACTOR = 5.0
# One evening in this many may stay partly uncovered.
EVENINGS_PER_MISS = 20
FIRST_HOUR, LAST_HOUR = 18, 21


def _seconds(ts: Column) -> Column:
    """Seconds since 1970 of a timestamp without time zone."""
    return F.unix_date(ts.cast("date")).cast("double") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.extract(
        F.lit("SECOND"), ts).cast("double")


def repaired_readings(readings: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """The current reading of every meter and hour, with demand spikes replaced.

    ``demand_mw`` of a spike lies on the line between the meter's nearest
    readings before and after it that are no spikes; with one of them it takes
    that value, with neither it is NULL. ``spike_mw`` holds the value replaced
    and ``median_mw`` the median it was judged by; both are NULL elsewhere.

    All windows run inside one meter, whose rows are bounded by its hours. The
    next good reading is sought in descending order, because a running value
    costs one step a row where a frame reaching to the end costs all of them.
    """
    rows = current_readings(readings, "state_name", "demand_mw", "solar_mw", "wind_mw").repartition("meter_id")
    median = F.median("demand_mw").over(Window.partitionBy("meter_id", F.trunc("ts", "month")))
    rows = rows.withColumn("median_mw", median).withColumn(
        "spike", F.coalesce(F.col("demand_mw") > F.lit(factor) * F.col("median_mw"), F.lit(False)))
    good = F.when(~F.col("spike") & F.col("demand_mw").isNotNull(),
                  F.struct(_seconds(F.col("ts")).alias("at"), F.col("demand_mw").alias("mw")))
    seen = lambda order: F.last("good", ignorenulls=True).over(
        Window.partitionBy("meter_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("good", good).withColumn("before", seen(F.col("ts").asc())).withColumn("after", seen(F.col("ts").desc()))
    part = (_seconds(F.col("ts")) - F.col("before.at")) / (F.col("after.at") - F.col("before.at"))
    between = F.col("before.mw") + part * (F.col("after.mw") - F.col("before.mw"))
    return rows.select(
        "meter_id", "state_name", "ts",
        F.when(F.col("spike"), F.coalesce(between, "before.mw", "after.mw")).otherwise(F.col("demand_mw")).alias("demand_mw"),
        "solar_mw", "wind_mw", "received_at", F.when(F.col("spike"), F.col("demand_mw")).alias("spike_mw"),
        F.when(F.col("spike"), F.col("median_mw")).alias("median_mw"))


def evening_solar_multiple(readings: DataFrame) -> DataFrame:
    """Per state and year: evening energy need, the part today's stored solar covers, and the solar multiple that covers nearly all.

    An evening needs a multiple of need / storable; the answer is the smallest
    one that leaves at most one evening in twenty short. A year has at most 366
    evenings, so sorting them in an array stays small.
    """
    hourly = (current_readings(readings, "state_name", "demand_mw", "solar_mw", "wind_mw").groupBy("state_name", "ts")
              .agg(F.sum("demand_mw").alias("demand"), F.coalesce(F.sum("solar_mw"), F.lit(0.0)).alias("solar"),
                   F.coalesce(F.sum("wind_mw"), F.lit(0.0)).alias("wind")).where("demand IS NOT NULL"))
    evening = F.hour("ts").between(FIRST_HOUR, LAST_HOUR)
    short = F.greatest(F.lit(0.0), F.col("demand") - F.col("solar") - F.col("wind"))
    days = (hourly.groupBy("state_name", F.to_date("ts").alias("day"))
            .agg(F.sum(F.when(evening, short)).alias("need"), (F.lit(STORE_SHARE * ROUND_TRIP) * F.sum("solar")).alias("storable"))
            .where("need IS NOT NULL"))
    multiple = F.when(F.col("need") == 0, F.lit(0.0)).when(F.col("storable") > 0, F.col("need") / F.col("storable")).otherwise(
        F.lit(float("inf")))
    years = days.groupBy("state_name", F.year("day").alias("year")).agg(
        F.count("*").alias("evenings"), F.sum("need").alias("need_mwh"), F.sum(F.least("need", "storable")).alias("covered_mwh"),
        F.sort_array(F.collect_list(multiple)).alias("multiples"))
    wanted = F.get("multiples", (F.col("evenings") - 1 - F.floor(F.col("evenings") / EVENINGS_PER_MISS)).cast("int"))
    return years.select("state_name", "year", "evenings", "need_mwh", "covered_mwh",
                        (F.lit(100.0) * F.try_divide("covered_mwh", "need_mwh")).alias("coverage_pct"),
                        F.when(wanted < float("inf"), wanted).alias("solar_multiple"))


MEASURES = ("demand_mw", "solar_mw", "wind_mw")
# Readings that a task sorts, in several orders at once, to fill gaps; a single meter's readings stay together.
READINGS_PER_TASK = 100_000


def fill_meter_gaps(readings: DataFrame) -> DataFrame:
    """Every meter's readings as an unbroken hourly series, from its first reading to its last.

    A missing hour or value lies on the line between the meter's nearest values
    of that measure before and after it; beyond them it equals the nearest one.
    Readings off the hour count as neighbours but have no row. ``read`` says
    whether the hour was read, ``filled`` whether any value was filled in.

    A meter's calendar is made from its first and last hour and laid beside its
    readings by the time itself, so working a stage out again can't change it.
    """
    current = current_readings(readings, "state_name", *MEASURES)
    hour = F.to_date("ts").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour("ts"))
    one = F.make_dt_interval(hours=F.lit(1))
    span = current.groupBy("meter_id").agg(
        F.min(F.when(F.col("ts") == hour, hour).otherwise(hour + one)).alias("first"), F.max(hour).alias("last"))
    calendar = span.where("first <= last").select(
        "meter_id", F.explode(F.sequence("first", "last", one)).alias("ts"), F.lit(True).alias("wanted"))
    tasks = max(1, -(-readings.count() // READINGS_PER_TASK))
    both = calendar.unionByName(current.withColumn("read", F.lit(True)), allowMissingColumns=True).repartition(tasks, "meter_id")
    rows = both.groupBy("meter_id", "ts").agg(
        F.first("state_name", ignorenulls=True).alias("state_name"), *[F.first(m, ignorenulls=True).alias(m) for m in MEASURES],
        F.count("wanted").alias("wanted"), (F.count("read") > 0).alias("read")).withColumn("at", _seconds(F.col("ts")))
    filled = rows.select(
        "meter_id", "ts", "wanted", "read",
        F.last("state_name", ignorenulls=True).over(Window.partitionBy("meter_id").orderBy("at")).alias("state_name"),
        *[on_line(m, "at", ["meter_id"]).alias(m) for m in MEASURES], *[F.col(m).isNull().alias(f"no_{m}") for m in MEASURES])
    anew = [F.col(f"no_{m}") & F.col(m).isNotNull() for m in MEASURES]
    return filled.where("wanted > 0").select("meter_id", "ts", "state_name", *MEASURES, "read", (anew[0] | anew[1] | anew[2]).alias("filled"))


# A state's battery: power as a share of its highest demand, hours at that power, and the evening share of solar.
BATTERY_POWER_SHARE, BATTERY_HOURS = 0.20, 4.0
FULL_SHARE = 0.999


def _battery_days(hours: pd.DataFrame) -> pd.DataFrame:
    """Charge one state's battery through all its hours in order and add up its days."""
    hours = hours.sort_values("ts")
    power = BATTERY_POWER_SHARE * hours["demand"].max()
    evening = hours["ts"].dt.hour.between(FIRST_HOUR, LAST_HOUR)
    need = (hours["demand"] - hours["solar"] - hours["wind"]).clip(0.0, max(power, 0.0)).where(evening, 0.0)
    stored = ROUND_TRIP * (STORE_SHARE * hours["solar"]).clip(0.0, max(power, 0.0)).where(~evening, 0.0)
    charge, charges, delivered = 0.0, [], []
    for wanted, gained in zip(need.tolist(), stored.tolist(), strict=True):
        given = min(wanted, charge)
        charge = min(charge - given + gained, BATTERY_HOURS * max(power, 0.0))
        charges.append(charge)
        delivered.append(given)
    days = pd.DataFrame({"date": hours["ts"].dt.date, "need_mwh": need, "delivered_mwh": np.array(delivered), "charge_mwh": np.array(charges)})
    days = days.groupby("date", as_index=False).agg({"need_mwh": "sum", "delivered_mwh": "sum", "charge_mwh": "last"})
    return days.assign(state_name=hours["state_name"].iloc[0], power_mw=power, carried=days["delivered_mwh"] >= FULL_SHARE * days["need_mwh"])


def run_state_batteries(readings: DataFrame) -> DataFrame:
    """Per state and day: what its evening peak needs from a battery charged with solar, and what the battery delivers.

    Charge carries over from hour to hour, so a state's hours are taken in order
    in one task; Spark first reduces all meters to one row per state and hour.
    """
    hours = repaired_readings(readings).groupBy("state_name", "ts").agg(
        F.sum("demand_mw").alias("demand"), F.coalesce(F.sum("solar_mw"), F.lit(0.0)).alias("solar"),
        F.coalesce(F.sum("wind_mw"), F.lit(0.0)).alias("wind")).where("demand IS NOT NULL")
    return hours.groupBy("state_name").applyInPandas(
        _battery_days, "state_name string, date date, power_mw double, need_mwh double, delivered_mwh double, charge_mwh double, carried boolean")


# Jobs over the landed tables ------------------------------------------------

def repair_meter_spikes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the readings with spikes replaced, and return one row per spike."""
    readings = repaired_readings(load(spark, data_dir, "grid_readings"))
    path = write_version(readings, out_dir or work_dir(spark, "curated", feed_key(data_dir)), "repaired_readings")
    return spark.read.schema(readings.schema).parquet(path).where("spike_mw IS NOT NULL").select(
        "meter_id", "ts", "state_name", F.col("spike_mw").alias("demand_mw"), "median_mw", F.col("demand_mw").alias("repaired_mw"))


def evening_solar_multiple_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evening_solar_multiple(load(spark, data_dir, "grid_readings"))


def fill_meter_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_meter_gaps(load(spark, data_dir, "grid_readings"))


def run_state_batteries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_state_batteries(load(spark, data_dir, "grid_readings"))


# Reference SQL (DuckDB, tables as views under their names) -----------------

_CURRENT = "(SELECT DISTINCT ON (meter_id, ts) * FROM grid_readings ORDER BY meter_id, ts, received_at DESC)"

REPAIR_METER_SPIKES_SQL = f"""
WITH m AS (SELECT *, median(demand_mw) OVER (PARTITION BY meter_id, date_trunc('month', ts)) AS median_mw
           FROM {_CURRENT} WHERE demand_mw IS NOT NULL),
good AS (SELECT meter_id, ts, demand_mw FROM m WHERE demand_mw <= 5 * median_mw),
s AS (SELECT * FROM m WHERE demand_mw > 5 * median_mw),
b AS (SELECT s.*, g.ts AS ts0, g.demand_mw AS mw0 FROM s ASOF LEFT JOIN good g ON s.meter_id = g.meter_id AND s.ts > g.ts),
n AS (SELECT b.*, g.ts AS ts1, g.demand_mw AS mw1 FROM b ASOF LEFT JOIN good g ON b.meter_id = g.meter_id AND b.ts < g.ts)
SELECT meter_id, ts, state_name, demand_mw, median_mw,
       coalesce(mw0 + (mw1 - mw0) * (epoch(ts) - epoch(ts0)) / (epoch(ts1) - epoch(ts0)), mw0, mw1) AS repaired_mw
FROM n
"""

EVENING_SOLAR_MULTIPLE_SQL = f"""
WITH h AS (SELECT state_name, ts, sum(demand_mw) AS d, coalesce(sum(solar_mw), 0) AS s, coalesce(sum(wind_mw), 0) AS w
           FROM {_CURRENT} GROUP BY 1, 2 HAVING sum(demand_mw) IS NOT NULL),
e AS (SELECT state_name, CAST(ts AS DATE) AS day, 0.44 * sum(s) AS storable,
             sum(greatest(0, d - s - w)) FILTER (hour(ts) BETWEEN 18 AND 21) AS need
      FROM h GROUP BY 1, 2 HAVING count(*) FILTER (hour(ts) BETWEEN 18 AND 21) > 0),
y AS (SELECT *, CAST(year(day) AS INTEGER) AS year,
             CASE WHEN need = 0 THEN 0 WHEN storable > 0 THEN need / storable END AS factor FROM e),
t AS (SELECT state_name, year, count(*) AS evenings, sum(need) AS need_mwh, sum(least(need, storable)) AS covered_mwh
      FROM y GROUP BY 1, 2),
f AS (SELECT c.state_name, c.year, min(c.factor) AS solar_multiple
      FROM (SELECT DISTINCT state_name, year, factor FROM y WHERE factor IS NOT NULL) c JOIN t USING (state_name, year)
      WHERE 20 * (SELECT count(*) FROM y WHERE y.state_name = c.state_name AND y.year = c.year
                  AND (y.factor IS NULL OR y.factor > c.factor)) <= t.evenings GROUP BY 1, 2)
SELECT state_name, year, evenings, need_mwh, covered_mwh, 100 * covered_mwh / nullif(need_mwh, 0) AS coverage_pct, solar_multiple
FROM t LEFT JOIN f USING (state_name, year)
"""


def _line_sql(m: str) -> str:
    return f"""(SELECT c.meter_id, c.ts, coalesce(a.{m} + (b.{m} - a.{m}) * coalesce((epoch(c.ts) - epoch(a.ts)) / nullif(epoch(b.ts) - epoch(a.ts), 0), 0),
                                                  a.{m}, b.{m}) AS {m}
         FROM hours c ASOF LEFT JOIN (SELECT * FROM r WHERE {m} IS NOT NULL) a ON c.meter_id = a.meter_id AND c.ts >= a.ts
                      ASOF LEFT JOIN (SELECT * FROM r WHERE {m} IS NOT NULL) b ON c.meter_id = b.meter_id AND c.ts <= b.ts)"""


FILL_METER_GAPS_SQL = f"""
WITH r AS {_CURRENT},
hours AS (SELECT meter_id, unnest(generate_series(date_trunc('hour', min(ts) + INTERVAL '59 minutes 59.999999 seconds'),
                                                  date_trunc('hour', max(ts)), INTERVAL 1 HOUR)) AS ts FROM r GROUP BY 1)
SELECT h.meter_id, h.ts, s.state_name, d.demand_mw, o.solar_mw, w.wind_mw, r.ts IS NOT NULL AS read,
       (r.demand_mw IS NULL AND d.demand_mw IS NOT NULL) OR (r.solar_mw IS NULL AND o.solar_mw IS NOT NULL)
       OR (r.wind_mw IS NULL AND w.wind_mw IS NOT NULL) AS filled
FROM hours h ASOF LEFT JOIN r s ON h.meter_id = s.meter_id AND h.ts >= s.ts LEFT JOIN r ON h.meter_id = r.meter_id AND h.ts = r.ts
JOIN {_line_sql("demand_mw")} d ON h.meter_id = d.meter_id AND h.ts = d.ts JOIN {_line_sql("solar_mw")} o ON h.meter_id = o.meter_id AND h.ts = o.ts
JOIN {_line_sql("wind_mw")} w ON h.meter_id = w.meter_id AND h.ts = w.ts
"""
