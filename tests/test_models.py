"""Models checked against brute force, planted structure and the laws they must keep."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridlens.plans import dispatch, forecast

OFFER_SCHEMA = ("scenario_id long, source string, capacity_gw double, availability double, cost_rs_kwh double, "
                "emission_tco2_mwh double")
DEMAND_SCHEMA = ("scenario_id long, region string, interval_start timestamp_ntz, demand_gw double, "
                 "emission_cap_t_h double")


def brute_force_lp(u, c, e, demand, cap):
    """Least cost of sum g = demand, sum 1000 e g <= cap, 0 <= g <= u by enumerating basic solutions."""
    n, best = len(u), None
    t = [1000.0 * x for x in e]
    for free_n in (0, 1, 2):
        for free in itertools.combinations(range(n), free_n):
            others = [i for i in range(n) if i not in free]
            for bounds in itertools.product((0, 1), repeat=len(others)):
                g = [0.0] * n
                for i, b in zip(others, bounds):
                    g[i] = u[i] * b
                rest_d = demand - sum(g)
                rest_e = (cap if cap is not None else 0.0) - sum(t[i] * g[i] for i in range(n))
                if free_n == 1:
                    g[free[0]] = rest_d
                elif free_n == 2:
                    if cap is None:
                        continue
                    i, j = free
                    det = t[j] - t[i]
                    if abs(det) < 1e-12:
                        continue
                    g[j] = (rest_e - t[i] * rest_d) / det
                    g[i] = rest_d - g[j]
                ok = (all(-1e-9 <= g[k] <= u[k] + 1e-9 for k in range(n)) and abs(sum(g) - demand) < 1e-7
                      and (cap is None or sum(t[k] * g[k] for k in range(n)) <= cap + 1e-6))
                if ok:
                    cost = sum(c[k] * g[k] for k in range(n))
                    best = cost if best is None else min(best, cost)
    return best


def _random_cases(seed, n_cases):
    rng = np.random.default_rng(seed)
    offers, demands, truth = [], [], {}
    for sid in range(n_cases):
        n = int(rng.integers(2, 6))
        u = [float(x) for x in rng.integers(5, 60, n)]
        c = [float(x) for x in rng.choice([1.0, 2.0, 3.0, 4.0, 5.0, 6.0], n)]  # repeats give equal costs
        e = [float(x) for x in rng.choice([0.0, 0.2, 0.45, 0.95], n)]
        d = float(rng.integers(0, int(sum(u)) + 10))
        lo = sum(sorted(1000 * x for x in e)[:1]) * 0
        cap = None if sid % 5 == 0 else float(rng.uniform(0, 1000 * max(e) * d + 1))
        for k in range(n):
            offers.append((sid, f"s{k}", u[k], 1.0, c[k], e[k]))
        demands.append((sid, "X", dt.datetime(2030, 1, 1), d, cap))
        truth[sid] = (u, c, e, d, cap)
    return offers, demands, truth


def test_capped_dispatch_matches_brute_force(spark):
    offers, demands, truth = _random_cases(7, 120)
    out = dispatch.carbon_capped_dispatch(spark.createDataFrame(offers, OFFER_SCHEMA),
                                          spark.createDataFrame(demands, DEMAND_SCHEMA)).collect()
    assert len(out) == len(truth)
    for r in out:
        u, c, e, d, cap = truth[r.scenario_id]
        if sum(u) < d:
            assert r.status == "insufficient_capacity"
            assert math.isclose(r.unserved_gw, d - sum(u))
            continue
        best = brute_force_lp(u, c, e, d, cap)
        if best is None:
            assert r.status == "cap_infeasible", (r, truth[r.scenario_id])
            continue
        assert r.status == "optimal", (r, truth[r.scenario_id])
        assert math.isclose(r.min_cost, best, rel_tol=1e-7, abs_tol=1e-7), (r, best, truth[r.scenario_id])
        g = [r.generation_gw[f"s{k}"] for k in range(len(u))]
        assert all(-1e-9 <= gk <= uk + 1e-9 for gk, uk in zip(g, u))
        assert math.isclose(sum(g), d, abs_tol=1e-7)
        emissions = sum(1000 * ek * gk for ek, gk in zip(e, g))
        assert cap is None or emissions <= cap * (1 + 1e-9) + 1e-6
        assert math.isclose(emissions, r.emissions_t_h, rel_tol=1e-7, abs_tol=1e-6)
        assert math.isclose(sum(ck * gk for ck, gk in zip(c, g)), r.min_cost, rel_tol=1e-7, abs_tol=1e-7)


def test_merit_order_laws(spark):
    offers, demands, truth = _random_cases(11, 60)
    out = dispatch.merit_order_dispatch(spark.createDataFrame(offers, OFFER_SCHEMA),
                                        spark.createDataFrame(demands, DEMAND_SCHEMA)).toPandas()
    for sid, g in out.groupby("scenario_id"):
        u, c, e, d, _ = truth[sid]
        assert math.isclose(g.generation_gw.sum(), min(d, sum(u)), abs_tol=1e-7)
        g = g.sort_values("merit_rank")
        room = (g.usable_gw - g.generation_gw).to_numpy()
        used = g.generation_gw.to_numpy()
        for i in range(len(g)):
            if used[i] > 0:
                assert all(room[j] <= 1e-9 for j in range(i) if g.cost_rs_kwh.iloc[j] < g.cost_rs_kwh.iloc[i])


def test_tradeoff_cost_never_falls_as_cap_tightens(spark):
    offers, demands, _ = _random_cases(3, 40)
    out = dispatch.carbon_tradeoff(spark.createDataFrame(offers, OFFER_SCHEMA),
                                   spark.createDataFrame(demands, DEMAND_SCHEMA),
                                   caps=(None, 40000.0, 20000.0, 10000.0, 5000.0)).toPandas()
    for _, g in out.groupby("scenario_id"):
        g = g.assign(order=g.cap_t_h.fillna(float("inf"))).sort_values("order", ascending=False)
        costs = [x for x, s in zip(g.min_cost, g.status) if s == "optimal"]
        assert all(b >= a - 1e-7 for a, b in zip(costs, costs[1:]))
        statuses = list(g.status)
        if "cap_infeasible" in statuses:
            first = statuses.index("cap_infeasible")
            assert all(s == "cap_infeasible" for s in statuses[first:])


BID_SCHEMA = "bid_id bigint, scenario_id bigint, buyer string, quantity_gw double, price_rs_kwh double"


def test_market_clearing_hand_case(spark):
    offers = spark.createDataFrame([(1, "solar", 50.0, 1.0, 2.0, 0.0), (1, "coal", 100.0, 1.0, 3.0, 1.0),
                                    (1, "gas", 100.0, 1.0, 5.0, 0.4)], OFFER_SCHEMA)
    demand_df = spark.createDataFrame([(1, "X", dt.datetime(2030, 1, 1), 120.0, None)], DEMAND_SCHEMA)
    clear = lambda *bids: dispatch.market_equilibrium(
        offers, spark.createDataFrame([(i, 1, "x", gw, price) for i, gw, price in bids], BID_SCHEMA), demand_df,
        carbon_rs_per_t=4000.0).collect()[0]
    r = clear((1, 120.0, 10.0))
    # Untaxed: solar then coal, coal is marginal at 3. Taxed: coal costs 7, gas 6.6, so gas is marginal.
    assert (r.marginal_source, r.price_rs_kwh) == ("coal", 3.0)
    assert r.taxed_marginal_source == "gas" and math.isclose(r.taxed_price_rs_kwh, 6.6)
    assert math.isclose(r.external_cost_band_rs_kwh, 3.6) and r.status == "cleared"
    # A buyer who pays 4 leaves the market once carbon is taxed; a repeated bid counts once.
    r = clear((1, 40.0, 10.0), (2, 80.0, 4.0), (2, 80.0, 4.0), (3, None, 9.0), (4, 5.0, None))
    assert (r.quantity_gw, r.price_rs_kwh, r.taxed_quantity_gw, r.taxed_price_rs_kwh) == (120.0, 3.0, 50.0, 4.0)
    # More wanted than offered: the price rises to what the last buyer served pays.
    r = clear((1, 200.0, 10.0), (2, 100.0, 8.0))
    assert (r.quantity_gw, r.price_rs_kwh, r.marginal_source) == (250.0, 8.0, "gas")
    for bids in ([(1, 10.0, 1.0)], []):
        r = clear(*bids)
        assert (r.quantity_gw, r.price_rs_kwh, r.marginal_source, r.status) == (0.0, None, None, "no_trade")


def test_arima_job_marks_short_series(spark):
    ts = [dt.datetime(2024, 1, 1) + dt.timedelta(days=i) for i in range(5)]
    readings = spark.createDataFrame([(1, "Tiny", t, 100.0 + i, 0.0, 0.0, t) for i, t in enumerate(ts)],
                                     "meter_id long, state_name string, ts timestamp_ntz, demand_mw double, "
                                     "solar_mw double, wind_mw double, received_at timestamp_ntz")
    out = forecast.arima_demand_forecast(readings).collect()
    assert len(out) == 5 and {r.status for r in out} == {"too_short"}
    assert [r.date for r in out][0] == dt.date(2024, 1, 6)
