"""Dispatch analyses per scenario: merit-order fill, least-cost dispatch under
an emission cap (exact), the cost of tightening caps, the evening coal need
under solar build-out, and market clearing with and without a carbon tax."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.operators.versions import distinct_rows
from gridlens.sources import load

# Ladder of emission caps (t CO2/h) for the trade-off report; NULL means no cap.
CAP_LADDER_T_H = (None, 180000.0, 140000.0, 100000.0)

# Solar counterfactual: solar build levels (GW), evening wind (56 GW at 25%,
# plus 1% of extra solar), solar-charged storage (20% CUF, 8 h, half stored,
# 88% round trip, over 4 h), must-run hydro (51 GW at 65%) and nuclear (8.8 GW
# at 82%), and coal emissions of 900 t/h per GW.
SOLAR_LEVELS_GW = (150.0, 200.0, 250.0, 300.0, 400.0, 500.0)
WIND_BASE_GW, WIND_AT_8PM, WIND_PER_SOLAR = 56.0, 0.25, 0.01
SOLAR_BASE_GW = 150.0
STORAGE_PER_SOLAR_GW = 0.20 * 8 * 0.50 * 0.88 / 4
HYDRO_NUCLEAR_GW = 51.0 * 0.65 + 8.8 * 0.82
COAL_T_H_PER_GW = 900.0

# Carbon price for market clearing: 51 USD/t at 83 Rs/USD, in Rs/kWh per t/MWh.
CARBON_RS_PER_T = 51.0 * 83.0

# Relative slack when testing emissions against a cap.
CAP_TOLERANCE = 1e-9


def usable_offers(offers: DataFrame) -> DataFrame:
    """Offers with a capacity, with usable GW = capacity x availability and emissions in t/h per GW."""
    return (offers.filter(F.col("capacity_gw").isNotNull())
            .select("scenario_id", "source", "cost_rs_kwh", "emission_tco2_mwh",
                    (F.col("capacity_gw") * F.col("availability")).alias("usable_gw"),
                    (F.lit(1000.0) * F.col("emission_tco2_mwh")).alias("t_h_per_gw")))


def _fill(order: list[Column], keys: list[str]) -> Column:
    """Generation of each offer when demand is filled in ``order`` within ``keys``."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("usable_gw").over(w), F.lit(0.0))
    return F.greatest(F.lit(0.0), F.least(F.col("usable_gw"), F.col("demand_gw") - before))


def merit_order_dispatch(offers: DataFrame, demand: DataFrame) -> DataFrame:
    """Fill each scenario's demand from its cheapest offers upward (ties by source name)."""
    rows = usable_offers(offers).join(demand.select("scenario_id", "demand_gw"), "scenario_id")
    order = [F.col("cost_rs_kwh").asc(), F.col("source").asc()]
    rank = F.row_number().over(Window.partitionBy("scenario_id").orderBy(*order)).cast("int")
    gen = _fill(order, ["scenario_id"])
    return rows.select("scenario_id", "source", rank.alias("merit_rank"), "usable_gw",
                       gen.alias("generation_gw"),
                       (F.lit(100.0) * F.try_divide(gen, F.col("demand_gw"))).alias("share_pct"),
                       "cost_rs_kwh", "emission_tco2_mwh")


def _carbon_prices(arr: Column) -> Column:
    """Sorted carbon prices (Rs/kWh per t/MWh) at which two offers of a scenario swap merit places.

    A swap happens at (c_j - c_i) / (e_i - e_j) > 0 for e_i > e_j and c_j > c_i.
    The array holds one entry per offer; a scenario has one offer per source
    type, so it stays as small as the set of technologies.
    """
    pairs = F.flatten(F.transform(arr, lambda a: F.transform(arr, lambda b: F.when(
        (a["e"] > b["e"]) & (b["c"] > a["c"]), (b["c"] - a["c"]) / (a["e"] - b["e"])))))
    return F.array_sort(F.array_distinct(F.filter(pairs, lambda x: x.isNotNull())))


def lagrangian_mixes(offers: DataFrame, demand: DataFrame) -> DataFrame:
    """Every distinct least-cost mix under a carbon price, per scenario, in order of falling emissions.

    With one demand equation and one emission limit, the optimum under a cap is
    the merit order on cost + lambda x emission for some price lambda, or a
    blend of the two orders on either side of a swap price. The merit order
    only changes at swap prices, so evaluating it once inside each interval
    between them (midpoints, and beyond the last) yields every candidate mix.

    Returns one row per (scenario_id, idx) with emissions_t_h, cost, the mix as
    a map, the swap price ``lam`` at its left edge, and the previous mix.
    """
    o = usable_offers(offers)
    prices = (o.groupBy("scenario_id")
              .agg(_carbon_prices(F.collect_list(F.struct(F.col("cost_rs_kwh").alias("c"),
                                                          F.col("emission_tco2_mwh").alias("e")))).alias("lams")))
    edges = F.concat(F.array(F.lit(0.0)), F.col("lams"))
    n = F.size(edges)
    mids = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(
        i.alias("idx"), F.element_at(edges, i + 1).alias("lam"),
        F.when(i + 1 < n, (F.element_at(edges, i + 1) + F.element_at(edges, i + 2)) / 2)
         .otherwise(F.element_at(edges, i + 1) * 2 + 1).alias("mu")))
    cand = prices.select("scenario_id", F.inline(mids))
    rows = (o.join(cand, "scenario_id").join(demand.select("scenario_id", "demand_gw"), "scenario_id"))
    order = [(F.col("cost_rs_kwh") + F.col("mu") * F.col("emission_tco2_mwh")).asc(),
             F.col("emission_tco2_mwh").asc(), F.col("source").asc()]
    rows = rows.withColumn("g", _fill(order, ["scenario_id", "idx"]))
    mixes = rows.groupBy("scenario_id", "idx").agg(
        F.first("lam").alias("lam"), F.first("demand_gw").alias("demand_gw"),
        F.sum("usable_gw").alias("usable_total_gw"),
        F.sum(F.col("g") * F.col("t_h_per_gw")).alias("emissions_t_h"),
        F.sum(F.col("g") * F.col("cost_rs_kwh")).alias("cost"),
        F.map_from_entries(F.collect_list(F.struct("source", "g"))).alias("mix"))
    w = Window.partitionBy("scenario_id").orderBy("idx")
    return (mixes.withColumn("prev_emissions_t_h", F.lag("emissions_t_h").over(w))
                 .withColumn("prev_cost", F.lag("cost").over(w))
                 .withColumn("prev_mix", F.lag("mix").over(w)))


def _within(emissions: Column, cap: Column) -> Column:
    return cap.isNull() | (emissions <= cap + F.lit(CAP_TOLERANCE) * F.greatest(F.abs(cap), F.lit(1.0)))


def capped_optimum(mixes: DataFrame, cap: Column, keys: list[str]) -> DataFrame:
    """Least-cost dispatch per ``keys`` under emission cap ``cap`` from the candidate mixes.

    Takes the first mix (lowest carbon price) within the cap; if a costlier
    mix precedes it, blends the two so emissions equal the cap exactly.
    """
    rows = mixes.withColumn("_cap", cap)
    ok = _within(F.col("emissions_t_h"), F.col("_cap"))
    pick = rows.groupBy(*keys).agg(
        F.first("demand_gw").alias("demand_gw"), F.first("usable_total_gw").alias("usable_total_gw"),
        F.first("_cap").alias("cap"),
        F.min_by(F.struct("idx", "emissions_t_h", "cost", "mix", "prev_emissions_t_h", "prev_cost", "prev_mix"),
                 F.when(ok, F.col("idx"))).alias("m"))
    m = F.col("m")
    blend = m["idx"] > 0
    t = F.when(blend, (F.col("cap") - m["emissions_t_h"]) / (m["prev_emissions_t_h"] - m["emissions_t_h"]))
    short = F.col("usable_total_gw") < F.col("demand_gw")
    status = (F.when(short, F.lit("insufficient_capacity"))
               .when(m.isNull(), F.lit("cap_infeasible")).otherwise(F.lit("optimal")))
    optimal = status == "optimal"
    cost = F.when(blend, t * m["prev_cost"] + (1 - t) * m["cost"]).otherwise(m["cost"])
    emissions = F.when(blend, t * m["prev_emissions_t_h"] + (1 - t) * m["emissions_t_h"]).otherwise(m["emissions_t_h"])
    mix = F.when(blend, F.map_zip_with(m["prev_mix"], m["mix"],
                                       lambda k, a, b: t * a + (1 - t) * b)).otherwise(m["mix"])
    return pick.select(*keys, status.alias("status"), F.when(optimal, cost).alias("min_cost"),
                       F.when(short, F.col("demand_gw") - F.col("usable_total_gw"))
                        .otherwise(F.lit(0.0)).alias("unserved_gw"),
                       F.when(optimal, emissions).alias("emissions_t_h"),
                       F.when(optimal, mix).alias("generation_gw"))


def carbon_capped_dispatch(offers: DataFrame, demand: DataFrame) -> DataFrame:
    """Least-cost mix per scenario meeting demand within usable capacity and under its emission cap."""
    mixes = lagrangian_mixes(offers, demand).join(
        demand.select("scenario_id", "emission_cap_t_h"), "scenario_id")
    best = capped_optimum(mixes, F.col("emission_cap_t_h"), ["scenario_id"])
    return _with_unoffered(demand.select("scenario_id", "demand_gw"), best, ["scenario_id"])


def _with_unoffered(cases: DataFrame, best: DataFrame, keys: list[str]) -> DataFrame:
    """``best`` for every row of ``cases``: a scenario without a usable offer serves only a demand of zero."""
    found = best.withColumn("_found", F.lit(True)).withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    nothing = F.when(F.col("demand_gw") <= 0, F.lit(0.0))
    missing = {"status": F.when(F.col("demand_gw") > 0, "insufficient_capacity").otherwise("optimal"), "min_cost": nothing,
               "unserved_gw": F.greatest("demand_gw", F.lit(0.0)), "emissions_t_h": nothing,
               "generation_gw": F.when(F.col("demand_gw") <= 0, F.create_map().cast("map<string,double>"))}
    return cases.join(found, same, "left").select(*keys, *[
        F.when(F.col("_found"), F.col(c)).otherwise(v).alias(c) for c, v in missing.items()])


def carbon_tradeoff(offers: DataFrame, demand: DataFrame, caps=CAP_LADDER_T_H) -> DataFrame:
    """Least cost per scenario for each cap of a ladder, and the cost increase over no cap.

    The candidate mixes do not depend on the cap, so they are computed once and
    every cap picks from them.
    """
    ladder = F.array(*[F.lit(c).cast("double") for c in caps])
    mixes = lagrangian_mixes(offers, demand).withColumn("cap_t_h", F.explode(ladder))
    cases = demand.select("scenario_id", "demand_gw", F.explode(ladder).alias("cap_t_h"))
    best = _with_unoffered(cases, capped_optimum(mixes, F.col("cap_t_h"), ["scenario_id", "cap_t_h"]), ["scenario_id", "cap_t_h"])
    base = F.first(F.when(F.col("cap_t_h").isNull(), F.col("min_cost")), ignorenulls=True).over(
        Window.partitionBy("scenario_id"))
    inc = F.lit(100.0) * (F.try_divide(F.col("min_cost"), base) - F.lit(1.0))
    return best.select("scenario_id", "cap_t_h", "status", "min_cost", inc.alias("cost_increase_pct"))


def solar_counterfactual(demand: DataFrame, levels=SOLAR_LEVELS_GW) -> DataFrame:
    """Per demand case and solar build level: evening coal still needed after wind, storage and must-run plants."""
    s = F.col("solar_gw")
    rows = demand.select("scenario_id", "demand_gw",
                         F.explode(F.array(*[F.lit(float(v)) for v in levels])).alias("solar_gw"))
    wind = F.lit(WIND_BASE_GW * WIND_AT_8PM) + (s - F.lit(SOLAR_BASE_GW)) * WIND_PER_SOLAR
    storage = s * STORAGE_PER_SOLAR_GW
    coal = F.greatest(F.lit(0.0), F.col("demand_gw") - wind - storage - F.lit(HYDRO_NUCLEAR_GW))
    return rows.select("scenario_id", "solar_gw", wind.alias("wind_at_8pm_gw"), storage.alias("storage_gw"),
                       F.lit(HYDRO_NUCLEAR_GW).alias("hydro_nuclear_gw"), coal.alias("coal_needed_gw"),
                       F.lit(0.0).alias("deficit_gw"), (coal * COAL_T_H_PER_GW).alias("co2_t_h"))


def market_equilibrium(offers: DataFrame, bids: DataFrame, demand: DataFrame,
                       carbon_rs_per_t: float = CARBON_RS_PER_T) -> DataFrame:
    """Quantity and price per scenario where offers meet demand bids, without and with a carbon tax, and the band between.

    The price is the lowest one at which the offers it pays for cover all bids
    above it; the marginal source is the dearest one running. Where nothing is
    traded the price is NULL and, without tax, the status 'no_trade'. A scenario
    has one offer per source and a handful of bids, so its curves are short arrays.
    """
    tax = F.lit(carbon_rs_per_t / 1000.0) * F.col("emission_tco2_mwh")
    supply = usable_offers(offers).where("usable_gw > 0").groupBy("scenario_id").agg(F.collect_list(F.struct(
        F.col("cost_rs_kwh").alias("price"), (F.col("cost_rs_kwh") + tax).alias("taxed_price"), F.col("usable_gw").alias("gw"),
        "source")).alias("offers"))
    wanted = distinct_rows(bids).where("quantity_gw > 0 AND price_rs_kwh IS NOT NULL").groupBy("scenario_id").agg(
        F.collect_list(F.struct(F.col("price_rs_kwh").alias("price"), F.col("quantity_gw").alias("gw"))).alias("bids"))
    curves = demand.select("scenario_id").join(supply, "scenario_id", "left").join(wanted, "scenario_id", "left")

    def total(steps: Column) -> Column:
        return F.aggregate(steps, F.lit(0.0), lambda gw, step: gw + step["gw"])

    def cleared(rows: DataFrame, cost: str, prefix: str) -> DataFrame:
        running = lambda p: F.filter("offers", lambda o: o[cost] <= p)
        prices = F.array_sort(F.concat(F.transform("offers", lambda o: o[cost]), F.transform("bids", lambda b: b["price"])))
        level, quantity = F.col(f"{prefix}level"), F.col(f"{prefix}quantity_gw")
        rows = rows.withColumn(f"{prefix}level", F.get(F.filter(prices, lambda p: total(running(p)) >= total(
            F.filter("bids", lambda b: b["price"] > p))), F.lit(0)))
        rows = rows.withColumn(f"{prefix}quantity_gw", F.coalesce(F.least(
            total(running(level)), total(F.filter("bids", lambda b: b["price"] >= level))), F.lit(0.0)))
        dearest = F.array_min(F.transform(running(level), lambda o: F.struct((-o[cost]).alias("order"), o["source"].alias("source"))))
        return rows.withColumn(f"{prefix}price_rs_kwh", F.when(quantity > 0, level)).withColumn(
            f"{prefix}marginal_source", F.when(quantity > 0, dearest["source"]))

    rows = cleared(cleared(curves, "price", ""), "taxed_price", "taxed_")
    return rows.select("scenario_id", "quantity_gw", "price_rs_kwh", "marginal_source", "taxed_quantity_gw", "taxed_price_rs_kwh",
                       "taxed_marginal_source", (F.col("taxed_price_rs_kwh") - F.col("price_rs_kwh")).alias("external_cost_band_rs_kwh"),
                       F.lit(carbon_rs_per_t).alias("carbon_rs_per_t"),
                       F.when(F.col("quantity_gw") > 0, F.lit("cleared")).otherwise(F.lit("no_trade")).alias("status"))


# Jobs over the landed tables ------------------------------------------------

def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "dispatch_offers"), load(spark, data_dir, "dispatch_demand")


def merit_order_dispatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merit_order_dispatch(*_tables(spark, data_dir))


def carbon_capped_dispatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return carbon_capped_dispatch(*_tables(spark, data_dir))


def carbon_tradeoff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return carbon_tradeoff(*_tables(spark, data_dir))


def solar_counterfactual_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return solar_counterfactual(load(spark, data_dir, "dispatch_demand"))


def market_equilibrium_job(spark: SparkSession, data_dir: str) -> DataFrame:
    offers, demand = _tables(spark, data_dir)
    return market_equilibrium(offers, load(spark, data_dir, "demand_bids"), demand)


# Reference SQL (DuckDB, tables as views under their names) -----------------

MERIT_ORDER_DISPATCH_SQL = """
WITH o AS (SELECT o.scenario_id, source, capacity_gw * availability AS usable_gw, cost_rs_kwh, emission_tco2_mwh,
                  demand_gw FROM dispatch_offers o JOIN dispatch_demand d USING (scenario_id)
           WHERE capacity_gw IS NOT NULL),
f AS (SELECT *, CAST(row_number() OVER w AS INTEGER) AS merit_rank,
             coalesce(sum(usable_gw) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
      FROM o WINDOW w AS (PARTITION BY scenario_id ORDER BY cost_rs_kwh, source))
SELECT scenario_id, source, merit_rank, usable_gw, greatest(0, least(usable_gw, demand_gw - before)) AS generation_gw,
       100 * greatest(0, least(usable_gw, demand_gw - before)) / nullif(demand_gw, 0) AS share_pct,
       cost_rs_kwh, emission_tco2_mwh
FROM f
"""

SOLAR_COUNTERFACTUAL_SQL = f"""
WITH s AS (SELECT scenario_id, demand_gw, unnest([{", ".join(str(v) for v in SOLAR_LEVELS_GW)}]::DOUBLE[]) AS solar_gw
           FROM dispatch_demand),
c AS (SELECT *, 56 * 0.25 + (solar_gw - 150) * 0.01 AS wind_at_8pm_gw, solar_gw * 0.20 * 8 * 0.50 * 0.88 / 4 AS storage_gw,
             CAST(51 * 0.65 + 8.8 * 0.82 AS DOUBLE) AS hydro_nuclear_gw FROM s)
SELECT scenario_id, solar_gw, wind_at_8pm_gw, storage_gw, hydro_nuclear_gw,
       greatest(0, demand_gw - wind_at_8pm_gw - storage_gw - hydro_nuclear_gw) AS coal_needed_gw,
       CAST(0 AS DOUBLE) AS deficit_gw,
       900 * greatest(0, demand_gw - wind_at_8pm_gw - storage_gw - hydro_nuclear_gw) AS co2_t_h
FROM c
"""
