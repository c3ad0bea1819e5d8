"""State and month panel: the energy deficit beside what may drive it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import safe_ratio, tidy_label
from gridlens.functions.numeric import nan_to_null
from gridlens.functions.text import plain_decimal_sql, tidy_label_sql
from gridlens.plans.coal import station_days
from gridlens.plans.generation import records
from gridlens.plans.outages import current_reports
from gridlens.sources import load


def _by_state_month(rows: DataFrame, *aggregates: F.Column, date: str = "date") -> DataFrame:
    return rows.groupBy(tidy_label("state_name").alias("state_name"), F.trunc(date, "month").alias("month")).agg(*aggregates)


def _gap_pct(wanted: str, got: str) -> F.Column:
    """100 * (wanted - got) / wanted, from the sums of rows that hold both."""
    both = F.col(wanted).isNotNull() & F.col(got).isNotNull()
    total, reached = F.sum(F.when(both, F.col(wanted))), F.sum(F.when(both, F.col(got)))
    return F.lit(100.0) * safe_ratio(total - reached, total)


def state_month_panel(balance: DataFrame, gen: DataFrame, outages: DataFrame, coal: DataFrame,
                      renewables: DataFrame) -> DataFrame:
    """One row per state and month of the energy balance: deficit, generation shortfall, outages, coal stock days, renewables.

    Every feed is reduced to one row per state and month before the joins, so
    only small tables meet. A measure without a usable value is NULL.
    """
    panel = _by_state_month(balance, _gap_pct("energy_requirement", "energy_availability").alias("deficit_pct"), date="month")
    drivers = (
        _by_state_month(records(gen, "date", "state_name", "todays_gen_prgm", "todays_gen_act"),
                        _gap_pct("todays_gen_prgm", "todays_gen_act").alias("shortfall_pct")),
        _by_state_month(current_reports(outages, "date", "state_name", "cap_under_outage"),
                        F.sum("cap_under_outage").alias("outage_mw")),
        _by_state_month(station_days(coal, "state_name", "stock_days"), F.avg("stock_days").alias("avg_stock_days")),
        _by_state_month(renewables, F.sum(nan_to_null("total_renewable_energy")).alias("renewable_mu")),
    )
    for driver in drivers:
        panel = panel.join(driver, ["state_name", "month"], "left")
    return panel


def state_month_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_month_panel(*[load(spark, data_dir, name) for name in (
        "energy_balance", "generation_reports", "outage_reports", "coal_stocks", "renewable_generation")])


# Reference SQL (DuckDB, tables as views under their names) -----------------

_KEY = f"{tidy_label_sql('state_name')} AS state_name, CAST(date_trunc('month', date) AS DATE) AS month"

STATE_MONTH_PANEL_SQL = f"""
WITH b AS (SELECT {_KEY.replace("'month', date", "'month', month")},
                  100 * sum(energy_requirement - energy_availability)
                    / nullif(sum(energy_requirement) FILTER (energy_availability IS NOT NULL), 0) AS deficit_pct
           FROM energy_balance GROUP BY 1, 2),
g AS (SELECT {_KEY}, 100 * sum(todays_gen_prgm - todays_gen_act)
                    / nullif(sum(todays_gen_prgm) FILTER (todays_gen_act IS NOT NULL), 0) AS shortfall_pct
      FROM (SELECT DISTINCT ON (record_id) * FROM generation_reports) GROUP BY 1, 2),
o AS (SELECT {_KEY}, sum(cap_under_outage) AS outage_mw
      FROM (SELECT DISTINCT ON (report_id) * FROM outage_reports ORDER BY report_id, reported_at DESC) GROUP BY 1, 2),
c AS (SELECT {_KEY}, avg({plain_decimal_sql('stock_days')}) AS avg_stock_days
      FROM (SELECT DISTINCT * FROM coal_stocks) GROUP BY 1, 2),
r AS (SELECT {_KEY}, sum(CASE WHEN NOT isnan(total_renewable_energy) THEN total_renewable_energy END) AS renewable_mu
      FROM renewable_generation GROUP BY 1, 2)
SELECT state_name, month, deficit_pct, shortfall_pct, outage_mw, avg_stock_days, renewable_mu
FROM b LEFT JOIN g USING (state_name, month) LEFT JOIN o USING (state_name, month)
LEFT JOIN c USING (state_name, month) LEFT JOIN r USING (state_name, month)
"""
