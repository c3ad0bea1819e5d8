"""Expected values worked out from published report figures and by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gridlens.plans import  coal, dispatch, economics, forecast, generation

REL = 1e-9

FUEL_SCHEMA = ("date date, state_name string, state_code string, region string, sector string, coal_cap double, "
               "gas_cap double, diesel_cap double, lignite_cap double, nuclear_cap double, hydro_cap double, "
               "res_cap double")


def test_quadratic_peak_forecast(spark):
    history = [119166, 130006, 135453, 135918, 141160, 148166, 153366, 160752, 170164, 183804, 190198,
               203014, 215888, 243271, 250000, 270000]
    series = spark.createDataFrame([(2010 + i, float(v)) for i, v in enumerate(history)], "year int, value double")
    out = forecast.quadratic_forecast(series, [], "year", "value").filter("kind = 'forecast'").orderBy("year")
    assert [(r.year, r.value) for r in out.collect()] == [
        (2026, 286985.0), (2027, 306363.0), (2028, 326837.0), (2029, 348407.0), (2030, 371072.0)]


def test_economic_order_quantity(spark):
    rows = [(dt.date(2024, 1, d), "S", "Station A", 500.0, 13.07, 10.0, 10.0, 14.0, 100.0, "9.5", 70.0, "No")
            for d in (1, 2)]
    df = spark.createDataFrame(rows, "date date, state_name string, power_station_name string, capacity double, "
                                     "daily_requirement double, daily_receipt double, daily_consumption double, "
                                     "normative_stock_days double, total_stock double, stock_days string, "
                                     "plf_prcnt double, is_critical string")
    r = coal.station_eoq(df).collect()[0]
    assert math.isclose(r.eoq_thousand_tonne, 32.335738742141025, rel_tol=REL)
    assert math.isclose(r.cycle_days, 2.4740427499725346, rel_tol=REL)
    assert r.reorder_needed is True and r.rank == 1


def _national_capacity(spark):
    # Latest snapshot of the report: coal 215.19301, lignite 6.62, gas 24.53326, hydro 47.72816, RES 172.36818 GW.
    d = dt.date(2025, 3, 1)
    rows = [(d, "A", "AA", "Northern", "Central", 215193.01, 24533.26, 0.0, 6620.0, 0.0, 47728.16, 172368.18),
            (dt.date(2025, 2, 1), "A", "AA", "Northern", "Central", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)]
    return spark.createDataFrame(rows, FUEL_SCHEMA)


def _three_sources(spark, caps):
    offers = spark.createDataFrame(
        [(i, s, cap, 1.0, c, e) for i in range(len(caps))
         for s, cap, c, e in (("wind", 20.0, 1.0, 0.0), ("coal", 100.0, 3.0, 1.0), ("gas", 60.0, 5.0, 0.5))],
        "scenario_id long, source string, capacity_gw double, availability double, cost_rs_kwh double, "
        "emission_tco2_mwh double")
    demand_df = spark.createDataFrame([(i, "X", dt.datetime(2030, 1, 1), 100.0, c) for i, c in enumerate(caps)],
                                      "scenario_id long, region string, interval_start timestamp_ntz, "
                                      "demand_gw double, emission_cap_t_h double")
    return offers, demand_df


def test_capped_dispatch_hand_cases(spark):
    offers, demand_df = _three_sources(spark, [90000.0, 65000.0, 40000.0])
    got = {r.scenario_id: r for r in dispatch.carbon_capped_dispatch(offers, demand_df).collect()}
    g0, g1 = got[0].generation_gw, got[1].generation_gw
    assert [round(g0[s], 9) for s in ("wind", "coal", "gas")] == [20.0, 80.0, 0.0]
    assert [round(g1[s], 9) for s in ("wind", "coal", "gas")] == [20.0, 50.0, 30.0]
    assert got[2].status == "cap_infeasible" and got[2].min_cost is None


def test_insufficient_capacity(spark):
    offers, demand_df = _three_sources(spark, [None])
    demand_df = demand_df.withColumn("demand_gw", F.lit(200.0))
    r = dispatch.carbon_capped_dispatch(offers, demand_df).collect()[0]
    assert r.status == "insufficient_capacity" and math.isclose(r.unserved_gw, 20.0)


def test_npv_sensitivity_corners(spark):
    df = spark.createDataFrame([(7, "S", 300.0, 3.0, 0.08, 15, 42000.0, 0.02, 0.9, 1.0, 5.0, 0.0, 0.0)],
                               "project_id long, state_name string, storage_gwh double, capex_cr_mwh double, "
                               "rate double, life_years int, annual_benefit_cr double, opex_share double, "
                               "efficiency double, cycles_per_day double, tariff_rs_kwh double, "
                               "avoided_deficit_cr double, avoided_gas_cr double")
    got = {(round(r.rate, 2), r.capex_cr_mwh): r.npv_cr for r in economics.npv_sensitivity(df).collect()}
    assert math.isclose(got[(0.06, 2.5)], -342085.54251487873, rel_tol=REL)
    assert math.isclose(got[(0.14, 5.5)], -1392028.9446207476, rel_tol=REL)
    row = economics.npv_matrix(df).filter("rate_label = '6%'").collect()[0]
    assert math.isclose(row.c_2_5, -342085.54251487873, rel_tol=REL)


def test_carbon_tax_per_kwh(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 5, 1), "R", "S", "Sector", "COAL", "P", 500.0, 10.0, 10.0,
                                 dt.datetime(2024, 5, 2))],
                               "record_id long, date date, region string, state_name string, sector string, "
                               "station_type string, power_station string, monitored_capacity double, "
                               "todays_gen_prgm double, todays_gen_act double, reported_at timestamp_ntz")
    r = generation.price_externalities(df).collect()[0]
    assert round(r.carbon_tax_rs_kwh, 2) == 4.02
    assert math.isclose(r.emissions_t, 10000 * 0.95)


def test_solar_counterfactual_hand_values(spark):
    df = spark.createDataFrame([(1, "All India", dt.datetime(2025, 5, 1, 20), 270.0, None)],
                               "scenario_id long, region string, interval_start timestamp_ntz, demand_gw double, "
                               "emission_cap_t_h double")
    got = {r.solar_gw: r.coal_needed_gw for r in dispatch.solar_counterfactual(df).collect()}
    assert math.isclose(got[150.0], 189.234, rel_tol=1e-12)
    assert math.isclose(got[500.0], 124.134, rel_tol=1e-12)
