"""National capacity from the paged feed: monthly mix and renewable share,
growth per source, the 8 PM evening gap and storage needed to shift solar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.text import plain_decimal_sql
from gridlens.sources import load
from gridlens.sources.pages import national_monthly

RENEWABLE_SOURCES = ("solar", "wind", "small_hydro", "biomass")
CONVENTIONAL_SOURCES = ("coal_lignite", "gas", "nuclear", "hydro")
GROWTH_SOURCES = ("hydro", "coal_lignite", "gas", "nuclear", "small_hydro", "wind", "biomass", "solar")

# National peak demand history in MW by year.
PEAK_DEMAND_MW = {2017: 164066.0, 2018: 177022.0, 2019: 183804.0, 2020: 190198.0,
                  2021: 200539.0, 2022: 215888.0, 2023: 224101.0, 2024: 232600.0,
                  2025: 241000.0}

# At 8 PM solar gives nothing and wind a quarter of its capacity.
WIND_AT_8PM = 0.25
# Storage sizing: solar capacity factor, sun hours, share shifted to the evening, installed GWh.
SOLAR_CUF = 0.20
SUN_HOURS = 8
SHIFT_SHARE = 0.50
INSTALLED_STORAGE_GWH = 4.0


def _sum0(names) -> F.Column:
    cols = [F.coalesce(F.col(n), F.lit(0.0)) for n in names]
    return sum(cols[1:], cols[0])


def capacity_share_trend(monthly: DataFrame) -> DataFrame:
    """Monthly national GW by source, renewable and total GW, and renewable percent."""
    gw = {f"{n}_gw": F.col(n) / 1000.0 for n in RENEWABLE_SOURCES + CONVENTIONAL_SOURCES}
    ren = _sum0(RENEWABLE_SOURCES) / 1000.0
    total = ren + _sum0(CONVENTIONAL_SOURCES) / 1000.0
    out = monthly.select("month", *[v.alias(k) for k, v in gw.items()],
                         ren.alias("renewable_gw"), total.alias("total_gw"))
    pct = F.bround(F.lit(100.0) * F.try_divide(F.col("renewable_gw"), F.col("total_gw")), 1)
    return out.withColumn("renewable_pct", pct)


def capacity_growth(monthly: DataFrame, start=None, end=None) -> DataFrame:
    """First and latest non-NULL monthly figure per source within [start, end], and the growth multiple."""
    long = monthly.unpivot("month", list(GROWTH_SOURCES), "source", "mw")
    known = F.col("mw").isNotNull()
    if start is not None:
        known &= F.col("month") >= F.lit(start)
    if end is not None:
        known &= F.col("month") <= F.lit(end)
    when_known = F.when(known, F.col("month"))
    per_source = long.groupBy("source").agg(
        F.min(when_known).alias("first_month"), F.min_by("mw", when_known).alias("first_mw"),
        F.max(when_known).alias("latest_month"), F.max_by("mw", when_known).alias("latest_mw"))
    return per_source.select("source", "first_month", "first_mw", "latest_month", "latest_mw",
                             F.try_divide(F.col("latest_mw"), F.col("first_mw")).alias("growth_multiple"))


def _peak_lookup(year: F.Column) -> F.Column:
    pairs = [x for y, mw in sorted(PEAK_DEMAND_MW.items()) for x in (F.lit(y), F.lit(mw))]
    return F.try_element_at(F.create_map(*pairs), year)


def evening_peak_gap(monthly: DataFrame, from_year: int = 2017) -> DataFrame:
    """Per year: mean solar, wind, renewable and total MW, the peak, and the gap left at 8 PM."""
    rows = monthly.filter(F.year("month") >= from_year)
    yearly = rows.groupBy(F.year("month").alias("year")).agg(
        F.avg("solar").alias("solar_mw"), F.avg("wind").alias("wind_mw"),
        F.avg(_sum0(RENEWABLE_SOURCES)).alias("ren_mw"),
        F.avg(_sum0(RENEWABLE_SOURCES + CONVENTIONAL_SOURCES)).alias("total_mw"))
    wind8 = F.lit(WIND_AT_8PM) * F.col("wind_mw")
    return yearly.select("year", "solar_mw", "wind_mw", "ren_mw", "total_mw",
                         _peak_lookup(F.col("year")).alias("peak_demand_mw"),
                         F.lit(0.0).alias("solar_at_8pm_mw"), wind8.alias("wind_at_8pm_mw"),
                         (_peak_lookup(F.col("year")) - wind8).alias("gap_mw"))


def storage_shift_need(monthly: DataFrame, from_year: int = 2017) -> DataFrame:
    """Per year: GWh of storage to shift half of a day's solar output, against the installed 4 GWh."""
    rows = monthly.filter(F.year("month") >= from_year)
    yearly = rows.groupBy(F.year("month").alias("year")).agg((F.avg("solar") / 1000.0).alias("solar_gw"))
    daily = F.col("solar_gw") * SOLAR_CUF * SUN_HOURS
    return yearly.select("year", "solar_gw", daily.alias("solar_daily_gwh"),
                         (daily * SHIFT_SHARE).alias("storage_needed_gwh"),
                         (daily * SHIFT_SHARE / INSTALLED_STORAGE_GWH).alias("gap_factor"))


# Jobs over the landed tables ------------------------------------------------

def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return national_monthly(load(spark, data_dir, "capacity_pages"))


def load_national_capacity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _monthly(spark, data_dir)


def capacity_share_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity_share_trend(_monthly(spark, data_dir))


def capacity_growth_job(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return capacity_growth(_monthly(spark, data_dir), start, end)


def evening_peak_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evening_peak_gap(_monthly(spark, data_dir))


def storage_shift_need_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage_shift_need(_monthly(spark, data_dir))


# Reference SQL (DuckDB, tables as views under their names) -----------------

_FIG = lambda n: (f"(CASE WHEN json_type(r, '$.{n}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(r->>'$.{n}' AS DOUBLE) "
                  f"WHEN json_type(r, '$.{n}') = 'VARCHAR' THEN {plain_decimal_sql(chr(40) + 'r->>' + repr('$.' + n) + chr(41))} END)")

NATIONAL_MONTHLY_SQL = f"""
WITH recs AS (SELECT fetched_at, unnest(CAST(json_extract(body, '$.result.records') AS JSON[])) AS r FROM capacity_pages),
latest AS (SELECT r->>'$.yyyymm' AS ym, arg_max(r, fetched_at) AS r FROM recs
           WHERE r->>'$.yyyymm' IS NOT NULL GROUP BY 1)
SELECT CAST(strptime(trim(ym) || '01', '%Y%m%d') AS DATE) AS month,
       {", ".join(f"{_FIG(n)} AS {n}" for n in ("hydro", "coal_lignite", "gas", "nuclear", "small_hydro", "wind", "biomass", "solar", "diesel", "res", "waste"))}
FROM latest WHERE regexp_full_match(trim(ym), '[0-9]{{4}}(0[1-9]|1[0-2])')
"""

_R = "coalesce(solar, 0) + coalesce(wind, 0) + coalesce(small_hydro, 0) + coalesce(biomass, 0)"
_C = "coalesce(coal_lignite, 0) + coalesce(gas, 0) + coalesce(nuclear, 0) + coalesce(hydro, 0)"

CAPACITY_SHARE_TREND_SQL = f"""
WITH m AS ({NATIONAL_MONTHLY_SQL})
SELECT month, solar / 1000 AS solar_gw, wind / 1000 AS wind_gw, small_hydro / 1000 AS small_hydro_gw,
       biomass / 1000 AS biomass_gw, coal_lignite / 1000 AS coal_lignite_gw, gas / 1000 AS gas_gw,
       nuclear / 1000 AS nuclear_gw, hydro / 1000 AS hydro_gw, ({_R}) / 1000 AS renewable_gw,
       ({_R}) / 1000 + ({_C}) / 1000 AS total_gw,
       round_even(100 * (({_R}) / 1000) / nullif(({_R}) / 1000 + ({_C}) / 1000, 0), 1) AS renewable_pct
FROM m
"""

CAPACITY_GROWTH_SQL = f"""
WITH m AS ({NATIONAL_MONTHLY_SQL}),
l AS (SELECT month, source, mw FROM m UNPIVOT INCLUDE NULLS (mw FOR source IN
      (hydro, coal_lignite, gas, nuclear, small_hydro, wind, biomass, solar)))
SELECT source, min(month) FILTER (WHERE mw IS NOT NULL) AS first_month,
       arg_min(mw, month) FILTER (WHERE mw IS NOT NULL) AS first_mw,
       max(month) FILTER (WHERE mw IS NOT NULL) AS latest_month,
       arg_max(mw, month) FILTER (WHERE mw IS NOT NULL) AS latest_mw,
       arg_max(mw, month) FILTER (WHERE mw IS NOT NULL) / nullif(arg_min(mw, month) FILTER (WHERE mw IS NOT NULL), 0)
         AS growth_multiple
FROM l GROUP BY source
"""

EVENING_PEAK_GAP_SQL = f"""
WITH m AS ({NATIONAL_MONTHLY_SQL}),
y AS (SELECT CAST(year(month) AS INTEGER) AS year, avg(solar) AS solar_mw, avg(wind) AS wind_mw, avg({_R}) AS ren_mw,
             avg({_R} + {_C}) AS total_mw FROM m WHERE year(month) >= 2017 GROUP BY 1),
p AS (SELECT * FROM (VALUES {", ".join(f"({y}, {mw})" for y, mw in sorted(PEAK_DEMAND_MW.items()))}) t(year, peak))
SELECT y.year, solar_mw, wind_mw, ren_mw, total_mw, CAST(p.peak AS DOUBLE) AS peak_demand_mw, CAST(0.0 AS DOUBLE) AS solar_at_8pm_mw,
       0.25 * wind_mw AS wind_at_8pm_mw, p.peak - 0.25 * wind_mw AS gap_mw
FROM y LEFT JOIN p ON y.year = p.year
"""

STORAGE_SHIFT_NEED_SQL = f"""
WITH m AS ({NATIONAL_MONTHLY_SQL}),
y AS (SELECT CAST(year(month) AS INTEGER) AS year, avg(solar) / 1000 AS solar_gw FROM m
      WHERE year(month) >= 2017 GROUP BY 1)
SELECT year, solar_gw, solar_gw * 0.20 * 8 AS solar_daily_gwh, solar_gw * 0.20 * 8 * 0.50 AS storage_needed_gwh,
       solar_gw * 0.20 * 8 * 0.50 / 4 AS gap_factor FROM y
"""
