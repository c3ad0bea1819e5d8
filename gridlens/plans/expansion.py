"""Least-cost build plans of solar, wind and storage.

A plan has a peak to meet in every year, existing firm capacity and perhaps a
yearly budget; its options say what can be built each year, at what cost, and
how much of it serves the peak. Capacity built in a year serves every later
year. All years are decided together, at the least discounted cost.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import linear_programs
from gridlens.operators.linear_programs import minimise
from gridlens.sources import load

DISCOUNT_RATE = 0.10
SHORT_GW = 1e-6
PLANS_AT_ONCE = 500
# Costs are solved in thousands, so that all figures of a programme are of similar size.
COST_UNIT = 1000.0
BUILDS = "plan_id bigint, region string, year int, source string, build_gw double, shortfall_gw double"

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(linear_programs)


def least_cost_builds(need: np.ndarray, budget: np.ndarray, cost: np.ndarray, most: np.ndarray, share: np.ndarray,
                      discount: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Builds (plans, years, sources) and the part of each year's need (plans, years) that can't be met.

    The total unmet need is made as small as limits and budgets allow, then the
    discounted cost. ``need`` is above existing capacity; an infinite ``budget`` is no limit.
    """
    plans, years, sources = cost.shape
    builds = years * sources
    # Columns: builds, capacity beyond the need, unmet need, unused part of each limit, unused budget.
    surplus, unmet, unused = builds, builds + years, builds + 2 * years
    rows = np.zeros((plans, 2 * years + builds, 2 * builds + 3 * years))
    year = np.arange(years)
    for y in range(years):
        rows[:, y, :(y + 1) * sources] = share[:, :y + 1].reshape(plans, -1)
        rows[:, years + builds + y, y * sources:(y + 1) * sources] = cost[:, y] / COST_UNIT
    rows[:, year, surplus + year] = -1.0
    limit = np.arange(builds)
    rows[:, years + limit, limit] = 1.0
    basis = np.concatenate([unmet + year, unused + np.arange(builds + years)])
    rows[:, np.arange(len(basis)), basis] = 1.0
    never_reached = (cost * most).sum(axis=2) + 1.0
    limits = np.concatenate([np.maximum(need, 0.0), most.reshape(plans, -1), np.minimum(budget, never_reached) / COST_UNIT], axis=1)
    shortage, spend = np.zeros((2, plans, rows.shape[2]))
    shortage[:, unmet:unused] = 1.0
    spend[:, :builds] = (cost / COST_UNIT * discount[:, :, None]).reshape(plans, -1)
    values = minimise([shortage, spend], rows, limits, basis)
    return values[:, :builds].reshape(cost.shape), values[:, unmet:unused]


def planned_builds(rate: float):
    """A task function from plans (plan_id, region, years, options) to their builds."""

    def planned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), PLANS_AT_ONCE):
                part = batch.iloc[begin:begin + PLANS_AT_ONCE]
                years = [sorted(rows, key=lambda r: r["year"]) for rows in part["years"]]
                sources = sorted({o["source"] for options in part["options"] for o in options})
                shape = (len(part), max(map(len, years)), len(sources))
                need, discount = np.zeros(shape[:2]), np.ones(shape[:2])
                budget = np.full(shape[:2], np.inf)
                cost, most, share = np.zeros((3, *shape))
                for k, (rows, options) in enumerate(zip(years, part["options"], strict=True)):
                    place = {r["year"]: y for y, r in enumerate(rows)}
                    for r, y in zip(rows, place.values(), strict=True):
                        need[k, y] = r["peak_gw"] - r["firm_gw"]
                        discount[k, y] = (1 + rate) ** (rows[0]["year"] - r["year"])
                        if r["budget_cr"] is not None and not np.isnan(r["budget_cr"]):
                            budget[k, y] = max(r["budget_cr"], 0.0)
                    for o in options:
                        if o["year"] in place:
                            at = k, place[o["year"]], sources.index(o["source"])
                            cost[at], most[at], share[at] = o["cost_cr_gw"], o["max_gw"], o["peak_share"]
                builds, unmet = least_cost_builds(need, budget, cost, most, share, discount)
                yield pd.DataFrame(
                    [(plan, region, r["year"], source, builds[k, y, s], unmet[k, y])
                     for k, (plan, region, rows) in enumerate(zip(part["plan_id"], part["region"], years, strict=True))
                     for y, r in enumerate(rows) for s, source in enumerate(sources)],
                    columns=["plan_id", "region", "year", "source", "build_gw", "shortfall_gw"])

    return planned


def expansion_plan(peaks: DataFrame, options: DataFrame, rate: float = DISCOUNT_RATE) -> DataFrame:
    """What each plan builds every year, at the least discounted cost that meets its peaks.

    One row per plan, year and source on offer, with the capacity built so far,
    spend, and the firm capacity of the year after all builds. A plan whose
    peaks can't all be met has status ``short``: it comes as close as limits and
    budgets allow, and ``shortfall_gw`` says by how much each year misses. Options
    in years without a peak are left out; a plan without options has no rows.

    A plan has a few years and sources, so Spark gathers each into one row;
    tasks then solve hundreds of plans together.
    """
    once = lambda df, keys: df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in df.columns if c not in keys])
    peaks, options = once(peaks, ["plan_id", "year"]), once(options, ["plan_id", "year", "source"])
    plans = peaks.groupBy("plan_id").agg(
        F.first("region").alias("region"), F.collect_list(F.struct("year", "peak_gw", "firm_gw", "budget_cr")).alias("years")).join(
        options.groupBy("plan_id").agg(F.collect_list(F.struct("year", "source", "cost_cr_gw", "max_gw", "peak_share")).alias("options")),
        "plan_id")
    builds = plans.mapInPandas(planned_builds(rate), BUILDS)
    offered = builds.join(options, ["plan_id", "year", "source"]).join(
        peaks.select("plan_id", "year", "peak_gw", F.col("firm_gw").alias("existing_gw")), ["plan_id", "year"])
    # Windows stay within one plan.
    plan = "PARTITION BY plan_id"
    return offered.select(
        "plan_id", "region", "year", "source", "build_gw",
        F.expr(f"sum(build_gw) OVER ({plan}, source ORDER BY year)").alias("cumulative_gw"),
        (F.col("build_gw") * F.col("cost_cr_gw")).alias("spend_cr"),
        F.expr(f"build_gw * cost_cr_gw / power({1 + rate}D, year - min(year) OVER ({plan}))").alias("discounted_cr"), "peak_gw",
        F.expr(f"existing_gw + sum(build_gw * peak_share) OVER ({plan} ORDER BY year)").alias("firm_gw"), "shortfall_gw",
        F.expr(f"if(max(shortfall_gw) OVER ({plan}) > {SHORT_GW}, 'short', 'met')").alias("status"))


def expansion_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return expansion_plan(load(spark, data_dir, "plan_peaks"), load(spark, data_dir, "build_options"))
