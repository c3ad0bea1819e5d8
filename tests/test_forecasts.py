"""The state-space demand model against exact likelihoods, and forecasts over series with gaps."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from gridlens.operators import arima
from gridlens.plans import forecast
from tests.conftest import data_root


def _series(days, mean, phi1, phi2, theta, seed=1):
    """A made-up series whose daily changes follow the model."""
    shocks = np.random.default_rng(seed).normal(0, 1, days + 52)
    change = np.zeros(days + 52)
    for t in range(2, len(change)):
        change[t] = phi1 * change[t - 1] + phi2 * change[t - 2] + shocks[t] + theta * shocks[t - 1]
    return 1000 + np.cumsum(mean + change[52:])


def _exact(values, x):
    """Weighted squares and log determinant from the full covariance matrix of the observed days."""
    mean, phi1, phi2, theta = (float(c.squeeze()) for c in arima.coefficients(x))
    weights = [1.0, phi1 + theta]
    while len(weights) < 600:
        weights.append(phi1 * weights[-1] + phi2 * weights[-2])
    weights, n = np.array(weights), len(values) - 1
    lags = np.array([weights[:600 - k] @ weights[k:] for k in range(n)])
    sums = np.tril(np.ones((n, n)))
    levels = sums @ lags[np.abs(np.subtract.outer(np.arange(n), np.arange(n)))] @ sums.T
    seen = ~np.isnan(values[1:])
    off = (values[1:] - values[0] - mean * np.arange(1, n + 1))[seen]
    levels = levels[np.ix_(seen, seen)]
    return off @ np.linalg.solve(levels, off) / seen.sum(), np.linalg.slogdet(levels)[1]


def test_filter_gives_the_exact_likelihood():
    rng = np.random.default_rng(4)
    for share in (0.0, 0.3, 0.7):
        values = _series(50, 0.1, 0.4, -0.3, 0.5)
        values[1:][rng.random(49) < share] = np.nan
        x = rng.normal(0, 0.5, (4, 1, 1))
        squares, logs, _, _ = arima.follow(values[:, None], x)
        assert (squares.item(), logs.item()) == pytest.approx(_exact(values, x))


def test_planted_coefficients_are_recovered():
    for planted in ((0.5, 0.5, -0.2, 0.3), (0.0, 0.6, -0.3, -0.5), (0.1, 0.3, 0.2, -0.9)):
        values = _series(4000, *planted)
        found = arima.coefficients(arima.fit((values - values[0])[:, None]))
        assert [c.item() for c in found] == pytest.approx(planted, abs=0.1)


def test_missing_days_hardly_change_a_forecast():
    whole = _series(1500, 0.3, 0.4, 0.1, -0.6)
    gappy = whole.copy()
    gappy[1:-3][np.random.default_rng(8).random(1496) < 0.15] = np.nan
    gappy[700:740] = np.nan
    level, half = arima.expected_levels(np.vstack([np.column_stack([whole, gappy]), np.full((5, 2), np.nan)]))
    assert np.abs(level[-5:, 0] - level[-5:, 1]).max() < 0.25
    assert half[-5:, 0] == pytest.approx(half[-5:, 1], rel=0.1) and (np.diff(half[-5:, 0]) > 0).all()


def test_constant_series_stays_constant():
    level, half = arima.expected_levels(np.append(np.full(40, 7.0), np.full(3, np.nan))[:, None])
    assert level[-3:, 0] == pytest.approx([7.0] * 3) and half[-3:, 0] == pytest.approx([0.0] * 3, abs=1e-6)


def _days(values, start=dt.date(2024, 1, 1)):
    frame = pd.DataFrame({"state_name": "S", "date": [start + dt.timedelta(days=i) for i in range(len(values))], "peak_mw": values})
    return frame.dropna()


def test_later_days_never_change_past_forecasts():
    values = _series(200, 0.0, 0.4, 0.1, -0.6)
    values[[20, 35, 36, 95]] = np.nan
    changed = np.where(np.arange(200) > 96, values + 500, values)  # 1 January 2024 + 90 days is the last of March
    first, second = (forecast._past_forecasts(_days(v), 5, 50) for v in (values, changed))
    assert len(first) == len(second)
    early = first.iloc[:9]  # February's and March's origins, but for a missing day
    pd.testing.assert_frame_equal(early, second.iloc[:9])
    assert (first.naive_error.iloc[0], first.step.iloc[0]) == (abs(values[60] - values[59]), 1)


def test_backtest_report(spark):
    rows = forecast.forecast_backtest_job(spark, str(data_root() / "sf0.01")).collect()
    assert {r.step for r in rows} == {1, 2, 3, 4, 5}
    assert all(0 <= r.inside_pct <= 100 and r.forecasts > 0 for r in rows)
    assert sum(r.model_error_mw for r in rows) < sum(r.naive_error_mw for r in rows)


def test_yearly_forecast_reads_the_series_once(spark):
    plan = forecast.peak_demand_forecast_job(spark, str(data_root() / "odd"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1
