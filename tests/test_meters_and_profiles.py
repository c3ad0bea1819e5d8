"""Gap filling, state batteries and column profiles against laws and brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from gridlens.plans import meters, profile
from gridlens.sources import load
from tests.conftest import data_root

READING = ("meter_id bigint, state_name string, ts timestamp_ntz, demand_mw double, solar_mw double, wind_mw double, "
           "received_at timestamp_ntz")


def _readings(spark, rows):
    """Made-up readings from (meter, minutes after the start, demand, solar)."""
    start = dt.datetime(2024, 3, 1, 22)
    return spark.createDataFrame([(m, f"S{m}", start + dt.timedelta(minutes=t), demand, solar, None, start) for m, t, demand, solar in rows], READING)


def test_gaps_are_filled_in_proportion_to_time(spark):
    rows = [(1, 0, 10.0, None), (1, 60, None, None), (1, 90, 40.0, None), (1, 240, 100.0, 5.0), (1, 300, 1.0, None), (2, 30, 7.0, 1.0), (3, 10, 1.0, 1.0),
            (3, 70, 3.0, 1.0)]
    out = meters.fill_meter_gaps(_readings(spark, rows))
    got = sorted((r.meter_id, r.ts.hour, r.demand_mw, r.solar_mw, r.wind_mw, r.read, r.filled) for r in out.collect())
    assert got == [
        (1, 0, 52.0, 5.0, None, False, True), (1, 1, 76.0, 5.0, None, False, True), (1, 2, 100.0, 5.0, None, True, False),
        (1, 3, 1.0, 5.0, None, True, True), (1, 22, 10.0, 5.0, None, True, True), (1, 23, 30.0, 5.0, None, True, True),
        (3, 23, pytest.approx(1 + 2 * 50 / 60), 1.0, None, False, True)]


def test_filling_again_changes_nothing(spark):
    once = meters.fill_meter_gaps(load(spark, str(data_root() / "odd"), "grid_readings")).checkpoint()
    again = meters.fill_meter_gaps(once.selectExpr("meter_id", "state_name", "ts", "demand_mw", "solar_mw", "wind_mw", "ts AS received_at"))
    values = ["meter_id", "ts", "state_name", "demand_mw", "solar_mw", "wind_mw"]
    assert again.select(values).exceptAll(once.select(values)).isEmpty() and again.count() == once.count()
    assert again.where("filled OR NOT read").isEmpty()


def test_batteries_carry_what_they_stored(spark):
    start = dt.datetime(2024, 3, 1, 10)
    # Two sunny hours, an evening hour, then a dark day: power is 20, capacity 80.
    rows = [(0, 50.0, 30.0), (1, 50.0, 100.0), (8, 100.0, 0.0), (9, 10.0, 0.0), (32, 100.0, 0.0)]
    table = spark.createDataFrame([(1, "S", start + dt.timedelta(hours=h), mw, sun, None, start) for h, mw, sun in rows], READING)
    out = sorted(meters.run_state_batteries(table).collect(), key=lambda r: r.date)
    first = 0.88 * 15 + 0.88 * 20
    assert [(r.need_mwh, r.delivered_mwh, r.charge_mwh, r.carried) for r in out] == [
        (30.0, pytest.approx(30.0), pytest.approx(first - 30), True), (20.0, pytest.approx(first - 30), pytest.approx(0), False)]
    assert {r.power_mw for r in out} == {20.0}


def test_batteries_keep_their_limits(spark):
    out = meters.run_state_batteries(load(spark, str(data_root() / "sf0.01"), "grid_readings")).toPandas()
    assert (out.delivered_mwh <= out.need_mwh + 1e-9).all() and (out.charge_mwh <= 4 * out.power_mw + 1e-9).all()
    assert not out.duplicated(["state_name", "date"]).any() and out.carried.any() and not out.carried.all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles(spark, folder):
    data_dir = str(data_root() / folder)
    rows = profile.profile_columns_job(spark, data_dir).collect()
    assert len({(r.table_name, r.column_name) for r in rows}) == len(rows) > 30
    for r in rows:
        values = pd.read_parquet(f"{data_dir}/{r.table_name}.parquet", columns=[r.column_name])[r.column_name].astype("float64")
        known = np.sort(values.dropna().to_numpy())
        assert (r.rows, r.missing_pct) == (len(values), pytest.approx(100 * (1 - len(known) / len(values))))
        assert (r.min_value, r.max_value, r.mean_value) == (known[0], known[-1], pytest.approx(known.mean()))
        for name, q in profile.QUANTILES.items():
            low, high = (np.searchsorted(known, r[name], side) for side in ("left", "right"))
            room = max(1, 0.005 * len(known))
            assert low < high and low + 1 - room <= q * len(known) <= high + room


def test_profiles_of_chosen_columns_and_empty_tables(spark):
    table = spark.createDataFrame([(1, float("nan"), "3")], "Cap_id int, cap double, cap_text string")
    assert [(r.column_name, r.missing_pct, r.p50) for r in profile.profile_columns(table, "t", "CAP").collect()] == [("Cap_id", 0.0, 1.0), ("cap", 100.0, None)]
    assert [(r.rows, r.missing_pct, r.mean_value) for r in profile.profile_columns(table.limit(0), "t", "_id").collect()] == [(0, None, None)]
    assert profile.profile_columns(table, "t", "none").collect() == []
