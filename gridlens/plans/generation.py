"""Generation analyses: monthly output by station type, shortfall against the
programme, external costs of generation, the station reliability scorecard and
the curated generation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import plain_decimal, safe_ratio, sum_or_zero, tidy_label
from gridlens.functions.numeric import nan_to_null
from gridlens.functions.text import is_total_label, plain_decimal_sql, tidy_label_sql
from gridlens.operators.versions import distinct_rows
from gridlens.plans.outages import current_reports
from gridlens.sources import load
from gridlens.sources.store import write_version

# Carbon price: 51 USD per tonne at 83 Rs per USD.
CARBON_USD_PER_T = 51.0
RS_PER_USD = 83.0

# Emission factor (t CO2/MWh) and other external costs (Rs/MWh) by station type;
# coal and lignite carry health, water and land costs of 120 + 30 + 45 Rs/MWh.
EXTERNALITY_FACTORS = {
    "COAL": (0.95, 120.0 + 30.0 + 45.0),
    "LIGNITE": (0.95, 120.0 + 30.0 + 45.0),
    "GAS": (0.45, 0.0),
}

# Market and external cost in Rs/MWh. Coal: carbon, health, water and land; solar
# spares emissions, health damage, fuel imports and water, which counts as a benefit.
SOURCE_COSTS = {
    "coal": (4500.0, 0.95 * CARBON_USD_PER_T * RS_PER_USD + 120.0 + 30.0 + 45.0),
    "solar": (2500.0, -(40.0 + 25.0 + 80.0 + 30.0)),
}


def records(gen: DataFrame, *cols: str) -> DataFrame:
    """One row per generation record holding ``cols`` (rows sharing record_id are copies)."""
    return distinct_rows(gen.select("record_id", *[c for c in cols if c != "record_id"]))


def generation_monthly(gen: DataFrame) -> DataFrame:
    """Actual generation (MU) and record count per month and station type."""
    rows = records(gen, "date", "station_type", "todays_gen_act").filter(
        F.col("station_type").isNotNull())
    return (rows.groupBy(F.trunc("date", "month").alias("month"), "station_type")
                .agg(sum_or_zero("todays_gen_act").alias("todays_gen_act"),
                     F.count(F.lit(1)).alias("records")))


def generation_shortfall(gen: DataFrame) -> DataFrame:
    """Programme against actual per station and month, the shortfall and its share of programme.

    The station type shown is the month's most frequent one (smallest on ties).
    """
    rows = (records(gen, "date", "power_station", "station_type", "todays_gen_prgm", "todays_gen_act")
            .filter(F.col("power_station").isNotNull())
            .withColumn("month", F.trunc("date", "month")))
    # One bit per day of the month, so that days can be counted after a second grouping.
    day = F.expr("shiftleft(1L, day(date))")
    per_type = rows.groupBy("power_station", "month", "station_type").agg(
        F.sum("todays_gen_prgm").alias("programme"), F.sum("todays_gen_act").alias("actual"),
        F.bit_or(day).alias("days"), F.count("*").alias("n"))
    commonest = F.when(F.col("station_type").isNotNull(), F.struct(-F.col("n"), "station_type"))
    totals = per_type.groupBy("power_station", "month").agg(
        F.min_by("station_type", commonest).alias("station_type"),
        sum_or_zero("programme").alias("programme_mu"), sum_or_zero("actual").alias("actual_mu"),
        F.coalesce(F.bit_count(F.bit_or("days")), F.lit(0)).cast("long").alias("days"))
    short = F.col("programme_mu") - F.col("actual_mu")
    return (totals
            .select("power_station", "month", "station_type", "programme_mu", "actual_mu",
                    short.alias("shortfall_mu"),
                    (F.lit(100.0) * safe_ratio(short, F.col("programme_mu"))).alias("shortfall_pct"),
                    "days"))


def _factor_lookup(station_type: F.Column, index: int) -> F.Column:
    pairs = [x for k, v in EXTERNALITY_FACTORS.items() for x in (F.lit(k), F.lit(v[index]))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), F.upper(station_type)), F.lit(0.0))


def price_externalities(gen: DataFrame) -> DataFrame:
    """Carbon tax and other external costs of actual generation per year and station type."""
    rows = (records(gen, "date", "station_type", "todays_gen_act")
            .filter(F.col("date").isNotNull() & F.col("station_type").isNotNull()))
    per = rows.groupBy(F.year("date").alias("year"), "station_type").agg(
        (F.lit(1000.0) * sum_or_zero("todays_gen_act")).alias("generation_mwh"))
    ef = _factor_lookup(F.col("station_type"), 0)
    other = _factor_lookup(F.col("station_type"), 1)
    price = F.lit(CARBON_USD_PER_T * RS_PER_USD)
    return per.select("year", "station_type", "generation_mwh",
                      (F.col("generation_mwh") * ef).alias("emissions_t"),
                      (price * ef / 1000.0).alias("carbon_tax_rs_kwh"),
                      (F.col("generation_mwh") * ef * price / 1e7).alias("carbon_cost_cr"),
                      (F.col("generation_mwh") * other / 1e7).alias("other_cost_cr"))


def social_cost_by_source(gen: DataFrame, renewables: DataFrame) -> DataFrame:
    """Market, external and social cost of coal and solar generation per state and year; solar's external cost is a benefit."""
    coal = records(gen, "date", "state_name", "station_type", "todays_gen_act").where(
        F.upper("station_type").isin("COAL", "LIGNITE")).select("state_name", "date", F.col("todays_gen_act").alias("mu"))
    solar = renewables.where(~is_total_label("state_name")).select("state_name", "date", nan_to_null("solar_energy").alias("mu"))
    costs = []
    for source, rows in (("coal", coal), ("solar", solar)):
        market, external = SOURCE_COSTS[source]
        mwh = F.lit(1000.0) * sum_or_zero("mu")
        costs.append(rows.where(F.col("state_name").isNotNull())
                     .groupBy(tidy_label("state_name").alias("state_name"), F.year("date").alias("year")).agg(mwh.alias("generation_mwh"))
                     .select("state_name", "year", F.lit(source).alias("source"), "generation_mwh",
                             (F.col("generation_mwh") * market / 1e7).alias("market_cost_cr"),
                             (F.col("generation_mwh") * external / 1e7).alias("external_cost_cr")))
    return costs[0].union(costs[1]).withColumn("social_cost_cr", F.col("market_cost_cr") + F.col("external_cost_cr"))


def station_reliability_scorecard(gen: DataFrame, outages: DataFrame, coal: DataFrame) -> DataFrame:
    """Per station and month: actual and programmed MU, outage reports and MW, and mean coal stock days.

    Each source is aggregated to (station, month) before the joins, so only
    one small row per station-month crosses each join.
    """
    g = (records(gen, "date", "power_station", "todays_gen_act", "todays_gen_prgm")
         .filter(F.col("power_station").isNotNull())
         .groupBy(F.col("power_station").alias("station"), F.trunc("date", "month").alias("month"))
         .agg(sum_or_zero("todays_gen_act").alias("actual_mu"),
              sum_or_zero("todays_gen_prgm").alias("programme_mu")))
    o = (current_reports(outages, "date", "power_station", "cap_under_outage")
         .filter(F.col("date").isNotNull() & F.col("power_station").isNotNull())
         .groupBy(F.col("power_station").alias("station"), F.trunc("date", "month").alias("month"))
         .agg(F.count(F.lit(1)).alias("outage_reports"),
              sum_or_zero("cap_under_outage").alias("outage_mw")))
    c = (distinct_rows(coal.select("date", "power_station_name", "stock_days"))
         .groupBy(F.col("power_station_name").alias("station"), F.trunc("date", "month").alias("month"))
         .agg(F.avg(plain_decimal("stock_days")).alias("avg_stock_days")))
    out = g.join(o, ["station", "month"], "left").join(c, ["station", "month"], "left")
    return out.select("station", "month", "actual_mu", "programme_mu",
                      F.coalesce("outage_reports", F.lit(0)).cast("long").alias("outage_reports"),
                      F.coalesce("outage_mw", F.lit(0.0)).alias("outage_mw"), "avg_stock_days")


CURATED_COLUMNS = ("record_id", "date", "region", "state_name", "sector", "station_type",
                   "power_station", "monitored_capacity", "todays_gen_prgm", "todays_gen_act",
                   "reported_at")


def curated_generation(gen: DataFrame) -> DataFrame:
    """One row per record with state and sector labels tidied; nothing dropped for NULL measures."""
    return (records(gen, *CURATED_COLUMNS)
            .withColumn("state_name", tidy_label("state_name"))
            .withColumn("sector", tidy_label("sector"))
            .select(*CURATED_COLUMNS))


def capacity_factors(gen: DataFrame, ren: DataFrame, installed: DataFrame) -> DataFrame:
    """Energy generated per state, month and source as a percentage of what the capacity could give.

    Stations count the days they reported, renewables the days with a state
    total, so missing days lower neither side alone.
    """
    month = F.trunc("date", "month").alias("month")
    stations = records(gen, "date", "state_name", "station_type", "todays_gen_act", "monitored_capacity").where(
        "station_type IS NOT NULL AND todays_gen_act IS NOT NULL AND monitored_capacity IS NOT NULL AND state_name IS NOT NULL").groupBy(
        tidy_label("state_name").alias("state_name"), month, F.lower(F.trim("station_type")).alias("source")).agg(
        F.sum("todays_gen_act").alias("energy_mu"), F.sum(F.col("monitored_capacity") * 24.0 / 1000.0).alias("possible_mu"))
    capacity = distinct_rows(installed).where("state_name IS NOT NULL").groupBy(tidy_label("state_name").alias("state_name"), month).agg(
        sum_or_zero("res_cap").alias("capacity_mw"))
    total = nan_to_null("total_renewable_energy")
    renewable = ren.where(F.col("state_name").isNotNull() & ~is_total_label("state_name") & total.isNotNull()).groupBy(
        tidy_label("state_name").alias("state_name"), month).agg(F.sum(total).alias("energy_mu"), F.count("*").alias("days")).join(
        capacity, ["state_name", "month"]).select("state_name", "month", F.lit("renewable").alias("source"), "energy_mu",
                                                  (F.col("days") * F.col("capacity_mw") * 24.0 / 1000.0).alias("possible_mu"))
    return stations.unionByName(renewable).where("possible_mu > 0").withColumn(
        "factor_pct", 100.0 * F.col("energy_mu") / F.col("possible_mu"))


# Jobs over the landed tables ------------------------------------------------

def _gen(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "generation_reports")


def generation_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return generation_monthly(_gen(spark, data_dir))


def generation_shortfall_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return generation_shortfall(_gen(spark, data_dir))


def price_externalities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_externalities(_gen(spark, data_dir))


def station_reliability_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_reliability_scorecard(_gen(spark, data_dir), load(spark, data_dir, "outage_reports"),
                                         load(spark, data_dir, "coal_stocks"))


def load_generation_reports_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land generation records as a curated table partitioned by year of date; return it as stored."""
    from gridlens.session import feed_key, work_dir
    out_dir = out_dir or work_dir(spark, "curated", feed_key(data_dir))
    cur = curated_generation(_gen(spark, data_dir)).withColumn("year", F.year("date"))
    cur = cur.repartitionByRange("year", "date", "record_id")
    path = write_version(cur, out_dir, "generation_reports", partition_by=["year"])
    return spark.read.parquet(path).select(*CURATED_COLUMNS)


def social_cost_by_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return social_cost_by_source(load(spark, data_dir, "generation_reports"), load(spark, data_dir, "renewable_generation"))


def capacity_factors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity_factors(*[load(spark, data_dir, t) for t in ("generation_reports", "renewable_generation", "installed_capacity")])


# Reference SQL (DuckDB, tables as views under their names) -----------------

RECORDS_SQL = "(SELECT DISTINCT * FROM generation_reports)"

GENERATION_MONTHLY_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, station_type,
       coalesce(sum(todays_gen_act), 0) AS todays_gen_act, count(*) AS records
FROM {RECORDS_SQL} WHERE station_type IS NOT NULL GROUP BY 1, 2
"""

GENERATION_SHORTFALL_SQL = f"""
WITH r AS (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM {RECORDS_SQL} WHERE power_station IS NOT NULL),
t AS (SELECT power_station, month, coalesce(sum(todays_gen_prgm), 0) AS programme_mu,
             coalesce(sum(todays_gen_act), 0) AS actual_mu, count(DISTINCT date) AS days FROM r GROUP BY 1, 2),
ty AS (SELECT power_station, month, station_type FROM
         (SELECT power_station, month, station_type,
                 row_number() OVER (PARTITION BY power_station, month ORDER BY count(*) DESC, station_type) AS k
          FROM r WHERE station_type IS NOT NULL GROUP BY 1, 2, 3) WHERE k = 1)
SELECT t.power_station, t.month, station_type, programme_mu, actual_mu, programme_mu - actual_mu AS shortfall_mu,
       100 * (programme_mu - actual_mu) / nullif(programme_mu, 0) AS shortfall_pct, days
FROM t LEFT JOIN ty USING (power_station, month)
"""

PRICE_EXTERNALITIES_SQL = f"""
WITH p AS (SELECT CAST(year(date) AS INTEGER) AS year, station_type, 1000 * coalesce(sum(todays_gen_act), 0) AS generation_mwh
           FROM {RECORDS_SQL} WHERE date IS NOT NULL AND station_type IS NOT NULL GROUP BY 1, 2),
f AS (SELECT *, CASE WHEN upper(station_type) IN ('COAL', 'LIGNITE') THEN 0.95
                     WHEN upper(station_type) = 'GAS' THEN 0.45 ELSE 0.0 END AS ef,
                CASE WHEN upper(station_type) IN ('COAL', 'LIGNITE') THEN 195.0 ELSE 0.0 END AS other FROM p)
SELECT year, station_type, generation_mwh, generation_mwh * ef AS emissions_t, 51 * 83 * ef / 1000 AS carbon_tax_rs_kwh,
       generation_mwh * ef * 51 * 83 / 1e7 AS carbon_cost_cr, generation_mwh * other / 1e7 AS other_cost_cr
FROM f
"""

STATION_RELIABILITY_SCORECARD_SQL = f"""
WITH g AS (SELECT power_station AS station, CAST(date_trunc('month', date) AS DATE) AS month,
                  coalesce(sum(todays_gen_act), 0) AS actual_mu, coalesce(sum(todays_gen_prgm), 0) AS programme_mu
           FROM {RECORDS_SQL} WHERE power_station IS NOT NULL GROUP BY 1, 2),
o AS (SELECT power_station AS station, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS outage_reports,
             coalesce(sum(cap_under_outage), 0) AS outage_mw
      FROM (SELECT * FROM (SELECT DISTINCT * FROM outage_reports)
            QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY reported_at DESC) = 1)
      WHERE date IS NOT NULL AND power_station IS NOT NULL GROUP BY 1, 2),
c AS (SELECT power_station_name AS station, CAST(date_trunc('month', date) AS DATE) AS month,
             avg({plain_decimal_sql("stock_days")}) AS avg_stock_days
      FROM (SELECT DISTINCT date, power_station_name, stock_days FROM coal_stocks) GROUP BY 1, 2)
SELECT g.station, g.month, actual_mu, programme_mu, coalesce(outage_reports, 0) AS outage_reports,
       coalesce(outage_mw, 0) AS outage_mw, avg_stock_days
FROM g LEFT JOIN o USING (station, month) LEFT JOIN c USING (station, month)
"""

LOAD_GENERATION_REPORTS_SQL = f"""
SELECT record_id, date, region, {tidy_label_sql("state_name")} AS state_name, {tidy_label_sql("sector")} AS sector,
       station_type, power_station, monitored_capacity, todays_gen_prgm, todays_gen_act, reported_at
FROM {RECORDS_SQL}
"""

SOCIAL_COST_BY_SOURCE_SQL = f"""
WITH u AS (SELECT state_name, date, 'coal' AS source, todays_gen_act AS mu, 4500 AS market, 0.95 * 51 * 83 + 195 AS external
           FROM (SELECT DISTINCT ON (record_id) * FROM generation_reports) WHERE upper(station_type) IN ('COAL', 'LIGNITE')
           UNION ALL
           SELECT state_name, date, 'solar', CASE WHEN NOT isnan(solar_energy) THEN solar_energy END, 2500, -175
           FROM renewable_generation WHERE lower(trim(state_name)) <> 'all india'),
g AS (SELECT {tidy_label_sql('state_name')} AS state_name, CAST(year(date) AS INTEGER) AS year, source, market, external,
             1000 * coalesce(sum(mu), 0) AS generation_mwh
      FROM u WHERE state_name IS NOT NULL GROUP BY ALL)
SELECT state_name, year, source, generation_mwh, generation_mwh * market / 1e7 AS market_cost_cr,
       generation_mwh * external / 1e7 AS external_cost_cr, generation_mwh * (market + external) / 1e7 AS social_cost_cr
FROM g
"""

CAPACITY_FACTORS_SQL = f"""
WITH s AS (SELECT {tidy_label_sql("state_name")} AS state_name, CAST(date_trunc('month', date) AS DATE) AS month,
                  lower(trim(station_type)) AS source, sum(todays_gen_act) AS energy_mu, sum(monitored_capacity * 24 / 1000) AS possible_mu
           FROM (SELECT DISTINCT ON (record_id) * FROM generation_reports)
           WHERE station_type IS NOT NULL AND todays_gen_act IS NOT NULL AND monitored_capacity IS NOT NULL AND state_name IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT {tidy_label_sql("state_name")} AS state_name, CAST(date_trunc('month', date) AS DATE) AS month, sum(coalesce(res_cap, 0)) AS mw
      FROM (SELECT DISTINCT * FROM installed_capacity) GROUP BY 1, 2),
r AS (SELECT {tidy_label_sql("state_name")} AS state_name, CAST(date_trunc('month', date) AS DATE) AS month,
             sum(total_renewable_energy) AS energy_mu, count(*) AS days FROM renewable_generation
      WHERE lower(trim(state_name)) <> 'all india' AND total_renewable_energy IS NOT NULL AND NOT isnan(total_renewable_energy) GROUP BY 1, 2)
SELECT *, 100 * energy_mu / possible_mu AS factor_pct FROM
  (FROM s UNION ALL SELECT state_name, month, 'renewable', energy_mu, days * mw * 24 / 1000 FROM r JOIN c USING (state_name, month))
WHERE possible_mu > 0
"""
