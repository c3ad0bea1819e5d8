"""Declared schemas of the landed tables.

Each table is read by column name and cast to these types; a missing column is
an error rather than a silent NULL column.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, DT, TS, L, I = (T.StringType(), T.DoubleType(), T.DateType(),
                      T.TimestampNTZType(), T.LongType(), T.IntegerType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


OUTAGE_REPORTS = _schema(
    ("report_id", L), ("date", DT), ("region", S), ("state_name", S), ("sector", S),
    ("station_type", S), ("outage_type", S), ("power_station", S), ("unit_no", I),
    ("monitored_capacity", D), ("cap_under_outage", D), ("reported_at", TS), ("remarks", S))

GENERATION_REPORTS = _schema(
    ("record_id", L), ("date", DT), ("region", S), ("state_name", S), ("sector", S),
    ("station_type", S), ("power_station", S), ("monitored_capacity", D),
    ("todays_gen_prgm", D), ("todays_gen_act", D), ("reported_at", TS))

COAL_STOCKS = _schema(
    ("date", DT), ("state_name", S), ("power_station_name", S), ("capacity", D),
    ("daily_requirement", D), ("daily_receipt", D), ("daily_consumption", D),
    ("normative_stock_days", D), ("total_stock", D), ("stock_days", S), ("plf_prcnt", D),
    ("is_critical", S))

GRID_READINGS = _schema(
    ("meter_id", L), ("state_name", S), ("ts", TS), ("demand_mw", D), ("solar_mw", D),
    ("wind_mw", D), ("received_at", TS))

RENEWABLE_GENERATION = _schema(
    ("date", DT), ("region", S), ("state_name", S), ("state_code", S), ("wind_energy", D),
    ("solar_energy", D), ("other_renewable_energy", D), ("total_renewable_energy", D))

FUEL_COLUMNS = ("coal_cap", "gas_cap", "diesel_cap", "lignite_cap", "nuclear_cap",
                "hydro_cap", "res_cap")

INSTALLED_CAPACITY = _schema(
    ("date", DT), ("state_name", S), ("state_code", S), ("region", S), ("sector", S),
    *[(c, D) for c in FUEL_COLUMNS])

ENERGY_BALANCE = _schema(
    ("month", DT), ("state_name", S), ("state_code", S), ("energy_requirement", D),
    ("energy_availability", D))

CAPACITY_PAGES = _schema(
    ("page_id", L), ("resource", S), ("page_offset", I), ("fetched_at", TS), ("body", S))

DISPATCH_OFFERS = _schema(
    ("scenario_id", L), ("source", S), ("capacity_gw", D), ("availability", D),
    ("cost_rs_kwh", D), ("emission_tco2_mwh", D))

DISPATCH_DEMAND = _schema(
    ("scenario_id", L), ("region", S), ("interval_start", TS), ("demand_gw", D),
    ("emission_cap_t_h", D))

DEMAND_BIDS = _schema(
    ("bid_id", L), ("scenario_id", L), ("buyer", S), ("quantity_gw", D), ("price_rs_kwh", D))

PLAN_PEAKS = _schema(
    ("plan_id", L), ("region", S), ("year", I), ("peak_gw", D), ("firm_gw", D), ("budget_cr", D))

BUILD_OPTIONS = _schema(
    ("plan_id", L), ("year", I), ("source", S), ("cost_cr_gw", D), ("max_gw", D), ("peak_share", D))

STORAGE_PROJECTS = _schema(
    ("project_id", L), ("state_name", S), ("storage_gwh", D), ("capex_cr_mwh", D),
    ("rate", D), ("life_years", I), ("annual_benefit_cr", D), ("opex_share", D),
    ("efficiency", D), ("cycles_per_day", D), ("tariff_rs_kwh", D),
    ("avoided_deficit_cr", D), ("avoided_gas_cr", D))

TECHNOLOGY_COSTS = _schema(
    ("technology", S), ("region", S), ("year", I), ("cum_gw", D), ("lcoe_rs_kwh", D))

# National capacity figures carried by each record of the paged feed (MW).
NATIONAL_SOURCES = ("hydro", "coal_lignite", "gas", "nuclear", "small_hydro", "wind",
                    "biomass", "solar", "diesel", "res", "waste")
