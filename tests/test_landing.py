"""Landing raw CSV and JSON downloads, and the ordered-series building blocks."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gridlens.operators.series import (append_forecast, interpolate, normalize_to_peak, preceding_total,
                                       running_total, scenario_grid, to_matrix)
from gridlens.sources.landing import (coerce_date, coerce_numeric, normalize_columns, read_dataset, read_dump,
                                      read_monthly, read_record_pages, select_matching)
from gridlens.sources.pages import RECORD_SCHEMA


def _write(text: str, name: str) -> str:
    d = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    (d / name).write_text(text, encoding="utf-8")
    return str(d / name)


def test_csv_binds_by_header_name_with_dirty_values(spark):
    # Made-up download: byte-order mark, padded mixed-case headers, reordered columns, junk numbers and dates.
    text = ("﻿ Energy Availability ,State_Name,energy-requirement,Month,state code,extra\n"
            "1,200,A,100.5,2021-03-01,AA,x\n"
            "NA,B, 90 ,2021-03-01 10:00:00,BB,x\n"
            "12d,C,NaN,202503,CC,x\n"
            "80,D,85,junk,DD,x\n")
    path = _write(text.replace("1,200,A", '"1,200",A'), "balance.csv")
    rows = {r.state_name: r for r in read_dataset(spark, "energy_balance", path).collect()}
    assert rows["A"].energy_availability is None and rows["A"].energy_requirement == 100.5
    assert rows["B"].energy_availability is None and rows["B"].energy_requirement == 90.0
    assert rows["B"].month == dt.date(2021, 3, 1)
    assert rows["C"].month == dt.date(2025, 3, 1) and rows["C"].energy_requirement is None
    assert rows["D"].month is None and rows["D"].state_code == "DD"


def test_missing_and_colliding_headers(spark):
    path = _write("month,state_name,energy_requirement\n2021-01-01,A,1\n", "short.csv")
    with pytest.raises(ValueError, match="energy_availability"):
        read_dataset(spark, "energy_balance", path)
    df = spark.createDataFrame([(1, 2)], "`State Name` int, `state-name` int")
    with pytest.raises(ValueError, match="state_name"):
        normalize_columns(df)


def test_dates_in_both_orders(spark):
    df = spark.createDataFrame([("3/4/2021",), ("31/2/2021",), ("2021-03-04T08:00:00",), ("",)], "s string")
    us = [r[0] for r in df.select(coerce_date("s")).collect()]
    eu = [r[0] for r in df.select(coerce_date("s", dayfirst=True)).collect()]
    assert us == [dt.date(2021, 3, 4), None, dt.date(2021, 3, 4), None]
    assert eu == [dt.date(2021, 4, 3), None, dt.date(2021, 3, 4), None]


def test_numeric_coercion(spark):
    df = spark.createDataFrame([(v,) for v in ["1e3", " -2.5 ", "1,200", "12d", "NaN", "", None]], "s string")
    assert [r[0] for r in df.select(coerce_numeric("s")).collect()] == [1000.0, -2.5, None, None, None, None, None]


def test_dump_drops_old_and_bad_dates(spark):
    text = "month,state_name,state_code,energy_requirement,energy_availability\n" \
           "2014-12-01,A,AA,1,1\n2015-01-01,A,AA,2,2\nbad,A,AA,3,3\n"
    df = read_dump(spark, "energy_balance", _write(text, "dump.csv"), "month", 2015)
    assert [r.energy_requirement for r in df.collect()] == [2.0]


def test_monthly_csv(spark):
    df = read_monthly(spark, _write("YYYYMM,Solar,Wind\n202304,100,NA\n202313,1,1\n", "m.csv"))
    rows = df.collect()
    assert rows[0].month == dt.date(2023, 4, 1) and rows[0].solar == 100.0 and rows[0].wind is None
    assert rows[1].month is None


def test_record_pages_from_files(spark):
    # Made-up page files in the feed's envelope; the second page is empty.
    d = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    (d / "p0.json").write_text(json.dumps({"success": True, "result": {"records": [
        {"yyyymm": "202401", "solar": 10.5}, {"yyyymm": "202402", "solar": "11"}]}}))
    (d / "p1.json").write_text(json.dumps({"success": True, "result": {"records": []}}))
    rows = read_record_pages(spark, str(d), RECORD_SCHEMA).collect()
    assert sorted((r.yyyymm, r.solar) for r in rows) == [("202401", "10.5"), ("202402", "11")]


def test_select_matching(spark):
    df = spark.createDataFrame([(1.0, 2.0, "x", 3.0)], "coal_cap double, res_cap double, cap_note string, year double")
    assert select_matching(df, ["cap"], numeric_only=True).columns == ["coal_cap", "res_cap"]
    assert select_matching(df, ["cap"], exclude=["res"]).columns == ["coal_cap", "cap_note"]


def test_running_totals_and_peak(spark):
    df = spark.createDataFrame([("a", 1, 5.0), ("a", 2, 3.0), ("a", 3, 2.0), ("b", 1, 4.0)], "k string, t int, v double")
    got = {(r.k, r.t): r for r in df.select("k", "t", running_total("v", ["t"], ["k"]).alias("run"),
                                            preceding_total("v", ["t"], ["k"]).alias("pre"),
                                            normalize_to_peak("v", ["k"]).alias("idx")).collect()}
    assert [got[("a", t)].run for t in (1, 2, 3)] == [5.0, 8.0, 10.0]
    assert [got[("a", t)].pre for t in (1, 2, 3)] == [0.0, 5.0, 8.0]
    assert got[("a", 3)].idx == 0.4 and got[("b", 1)].idx == 1.0


def test_interpolation_constant_beyond_ends(spark):
    curve = spark.createDataFrame([("s", 0.0, 0.0), ("s", 10.0, 100.0), ("s", 20.0, 50.0)], "k string, x double, y double")
    pts = spark.createDataFrame([("s", -5.0), ("s", 5.0), ("s", 10.0), ("s", 15.0), ("s", 25.0), ("t", 1.0)],
                                "k string, x double")
    got = {(r.k, r.x): r.y_interp for r in interpolate(curve, pts, ["k"]).collect()}
    assert got == {("s", -5.0): 0.0, ("s", 5.0): 50.0, ("s", 10.0): 100.0, ("s", 15.0): 75.0, ("s", 25.0): 50.0,
                   ("t", 1.0): None}


def test_matrix_grid_and_forecast_append(spark):
    base = spark.createDataFrame([(1,)], "p int")
    grid = scenario_grid(base, rate=[0.06, 0.07], cost=[2.5, 3.0, 3.5])
    assert grid.count() == 6
    m = to_matrix(grid.withColumn("v", F.col("rate") * F.col("cost")), ["p", "rate"], "cost", "v", [2.5, 3.0, 3.5])
    assert m.count() == 2 and len(m.columns) == 5
    hist = spark.createDataFrame([(2024, 1.0)], "year int, mw double")
    fc = spark.createDataFrame([(2025, 2.0, 0.5)], "year int, mw double, lower double")
    out = append_forecast(hist, fc).orderBy("year").collect()
    assert [(r.kind, r.lower) for r in out] == [("actual", None), ("forecast", 0.5)]
