"""Build plans against brute force: the best corner of every small programme."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from gridlens.operators.linear_programs import minimise
from gridlens.plans import expansion
from tests.conftest import data_root


def _best_corner(need, budget, cost, most, share, discount):
    """Least cost over all corners of one plan's constraints; None if no corner meets the need."""
    years, sources = cost.shape
    n = years * sources
    rows, limits = [*-np.eye(n), *np.eye(n)], [*np.zeros(n), *most.ravel()]
    for y in range(years):
        until = np.zeros((years, sources))
        until[:y + 1] = share[:y + 1]
        rows.append(-until.ravel())
        limits.append(-need[y])
        if np.isfinite(budget[y]):
            spend = np.zeros((years, sources))
            spend[y] = cost[y]
            rows.append(spend.ravel())
            limits.append(budget[y])
    rows, limits = np.array(rows), np.array(limits)
    best = None
    for own in itertools.combinations(range(len(rows)), n):
        own = list(own)
        if abs(np.linalg.det(rows[own])) > 1e-9:
            x = np.linalg.solve(rows[own], limits[own])
            if (rows @ x <= limits + 1e-7).all():
                total = float((x.reshape(cost.shape) * cost * discount[:, None]).sum())
                best = total if best is None else min(best, total)
    return best


def test_builds_cost_no_more_than_the_best_corner():
    rng = np.random.default_rng(2)
    shape = (60, 2, 2)
    need, cost, most = rng.uniform(-1, 4, shape[:2]), rng.choice([700.0, 900.0, 3000.0], shape), rng.choice([0.0, 2.0, 5.0], shape)
    share = rng.choice([0.0, 0.25, 1.0], shape)
    budget = rng.choice([np.inf, 2000.0, 6000.0, 15000.0], shape[:2])
    discount = np.tile([1.0, 1 / 1.1], (60, 1))
    builds, unmet = expansion.least_cost_builds(need, budget, cost, most, share, discount)
    met = 0
    for k in range(len(need)):
        best = _best_corner(need[k], budget[k], cost[k], most[k], share[k], discount[k])
        assert (best is None) == (unmet[k].sum() > 1e-6)
        if best is not None:
            met += 1
            assert (builds[k] * cost[k] * discount[k][:, None]).sum() == pytest.approx(best, abs=1e-5)
    assert 15 < met < 60


def test_a_later_year_is_bought_early_when_its_budget_binds():
    # The second year can pay for 1 GW only, so the first buys the rest although it costs more.
    builds, unmet = expansion.least_cost_builds(
        np.array([[0.0, 3.0]]), np.array([[np.inf, 1000.0]]), np.array([[[1200.0], [1000.0]]]), np.array([[[5.0], [5.0]]]),
        np.ones((1, 2, 1)), np.array([[1.0, 1 / 1.1]]))
    assert builds[0, :, 0] == pytest.approx([2.0, 1.0]) and unmet.sum() == 0


def test_unbounded_programme_is_an_error():
    with pytest.raises(ValueError):
        minimise([np.array([[-1.0, 0.0]])], np.array([[[-1.0, 1.0]]]), np.array([[1.0]]), np.array([1]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_plans_keep_limits_and_budgets(spark, folder):
    data_dir = str(data_root() / folder)
    plan = expansion.expansion_plan_job(spark, data_dir).toPandas()
    peaks = spark.read.parquet(f"{data_dir}/plan_peaks.parquet").toPandas().set_index(["plan_id", "year"])
    options = spark.read.parquet(f"{data_dir}/build_options.parquet").toPandas()
    assert len(plan) == len(options) and not plan.duplicated(["plan_id", "year", "source"]).any()
    assert (plan.merge(options, on=["plan_id", "year", "source"]).eval("build_gw <= max_gw + 1e-6")).all()
    spend = plan.groupby(["plan_id", "year"]).spend_cr.sum()
    assert (spend <= peaks.budget_cr.reindex(spend.index).fillna(np.inf) + 1e-3).all()
    assert (plan.firm_gw + plan.shortfall_gw >= plan.peak_gw - 1e-6).all()
    assert set(plan.status) == {"met", "short"}


def test_no_plans(spark):
    data_dir = str(data_root() / "odd")
    peaks, options = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("plan_peaks", "build_options"))
    assert expansion.expansion_plan(peaks.limit(0), options).count() == 0
    assert expansion.expansion_plan(peaks, options.limit(0)).count() == 0
