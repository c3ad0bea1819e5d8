"""Coal shortage warnings: what counts as running short, and how good the warnings are."""

from __future__ import annotations

import datetime as dt

from gridlens.plans import shortage
from gridlens.sources import load
from gridlens.sources.schemas import COAL_STOCKS

START = dt.date(2024, 1, 1)


def _stocks(spark, rows):
    """Coal stock rows of (station, day number, stock, requirement); made up, other columns null."""
    named = [{"power_station_name": s, "date": START + dt.timedelta(d), "total_stock": stock, "daily_requirement": need}
             for s, d, stock, need in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in COAL_STOCKS.fields) for r in named], COAL_STOCKS)


def test_running_short_looks_at_the_next_seven_days(spark):
    rows = [("a", 0, 100.0, 10.0), ("a", 7, 60.0, 10.0), ("a", 7, 60.0, 10.0), ("a", 8, 90.0, 0.0), ("a", 15, 80.0, 10.0),
            ("b", 0, 50.0, 5.0), ("b", 8, 10.0, 5.0), ("b", 9, None, 5.0)]
    found = {(r.power_station_name, (r.date - START).days): (r.stock_days_now, r.ran_short)
             for r in shortage.stock_history(_stocks(spark, rows)).collect()}
    assert found == {("a", 0): (10.0, True), ("a", 7): (6.0, None), ("a", 15): (8.0, None), ("b", 0): (10.0, None), ("b", 8): (2.0, None)}


def test_warnings_beat_a_constant_guess(spark, sf001):
    warnings, share = shortage.shortage_warnings(load(spark, sf001, "coal_stocks"))
    total = shortage.warning_errors(warnings, share).where("power_station_name = 'All stations'").first()
    assert total.days >= 500 and total.model_error <= total.constant_error / 2
    assert warnings.where("probability IS NULL OR probability NOT BETWEEN 0 AND 1").isEmpty()


def test_without_earlier_days_nothing_is_known(spark):
    warnings, _ = shortage.shortage_warnings(_stocks(spark, [("a", d, 100.0, 10.0) for d in range(5)]))
    assert {r.probability for r in warnings.collect()} == {0.5}
    assert shortage.shortage_warnings(_stocks(spark, []))[0].isEmpty()
