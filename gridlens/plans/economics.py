"""Investment analyses: battery project appraisal, NPV sensitivity and its
matrix, break-even capital cost, discounted cash flow schedules, and learning
curves with projected costs along deployment paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.operators.fits import linear_fit
from gridlens.operators.versions import distinct_rows
from gridlens.operators.series import scenario_grid
from gridlens.sources import load
from gridlens.sources.store import write_version

# Sensitivity grid: discount rates 6% to 14% and capital costs 2.5 to 5.5 Rs Cr/MWh.
SENSITIVITY_RATES = (0.06, 0.07, 0.08, 0.09, 0.10, 0.11, 0.12, 0.13, 0.14)
SENSITIVITY_COSTS = (2.5, 3.0, 3.5, 4.0, 4.5, 5.0, 5.5)

# Break-even search: 50 even costs from 15 to 60 Rs Cr/MWh; costs fall 15% a year.
BREAKEVEN_LOW, BREAKEVEN_HIGH, BREAKEVEN_POINTS = 15.0, 60.0, 50
COST_DECLINE = 0.15

# Share of avoided deficit cost counted as benefit.
DEFICIT_BENEFIT_SHARE = 0.3

# Deployment paths: from 100 GW in 2024 to each target by 2030; saving split
# between learning, scale and policy.
PATH_START_GW, PATH_START_YEAR, PATH_END_YEAR = 100.0, 2024, 2030
PATH_TARGETS_GW = (300, 400, 500)
SAVING_SPLIT = (("learning_part", 0.60), ("scale_part", 0.25), ("policy_part", 0.15))

# Payback grid: 50 even yearly benefits from 3,000 to 25,000 Rs Cr.
BENEFIT_LOW, BENEFIT_HIGH, BENEFIT_POINTS = 3000.0, 25000.0, 50

# Share of the cost saved by each doubling of capacity, where none is fitted.
ASSUMED_LEARNING_RATE, DOUBLINGS = 0.28, 6


def projects(storage: DataFrame) -> DataFrame:
    """One row per project (rows sharing project_id are copies)."""
    return distinct_rows(storage)


def annuity(rate: Column, years: Column) -> Column:
    """Present value of 1 a year for ``years`` years at ``rate``; ``years`` itself at rate 0."""
    return F.when(rate == 0, years.cast("double")).otherwise(
        (F.lit(1.0) - F.pow(F.lit(1.0) + rate, -years)) / rate)


def discounted_sum(amount: Column, rate: Column, years: Column) -> Column:
    """Sum over t = 1..years of amount / (1 + rate)^t, term by term."""
    return F.aggregate(F.sequence(F.lit(1), years), F.lit(0.0),
                       lambda acc, t: acc + amount / F.pow(F.lit(1.0) + rate, t))


def appraise_projects(storage: DataFrame) -> DataFrame:
    """Annual benefit, operating cost, NPV, payback, approximate return and invest flag per project."""
    p = projects(storage)
    capex = F.col("storage_gwh") * 1000.0 * F.col("capex_cr_mwh")
    annual_gwh = F.col("storage_gwh") * F.col("cycles_per_day") * 365.0 * F.col("efficiency")
    revenue = annual_gwh * 1e6 * F.coalesce("tariff_rs_kwh", F.lit(0.0)) / 1e7
    benefit = (revenue + F.lit(DEFICIT_BENEFIT_SHARE) * F.coalesce("avoided_deficit_cr", F.lit(0.0))
               + F.coalesce("avoided_gas_cr", F.lit(0.0)))
    rows = (p.withColumn("capex_cr", capex).withColumn("benefit_cr", benefit)
             .withColumn("opex_cr", F.col("capex_cr") * F.col("opex_share"))
             .withColumn("net_cr", F.col("benefit_cr") - F.col("opex_cr"))
             .withColumn("npv_cr", -F.col("capex_cr")
                         + F.col("net_cr") * annuity(F.col("rate"), F.col("life_years"))))
    life = F.col("life_years").cast("double")
    return rows.select(
        "project_id", "capex_cr", "benefit_cr", "opex_cr", "net_cr", "npv_cr",
        F.when(F.col("net_cr") > 0, F.col("capex_cr") / F.col("net_cr")).alias("payback_years"),
        F.try_divide(F.col("net_cr") * life - F.col("capex_cr"),
                     F.col("capex_cr") * life / 2).alias("irr_approx"),
        (F.col("npv_cr") > 0).alias("invest"))


def npv_sensitivity(storage: DataFrame, rates=SENSITIVITY_RATES, costs=SENSITIVITY_COSTS) -> DataFrame:
    """NPV of each project's flat annual benefit over a grid of discount rates and capital costs (no opex)."""
    p = projects(storage).select("project_id", "storage_gwh", "annual_benefit_cr", "life_years")
    # The present value depends on the rate only, so it is worked out before costs multiply the rows.
    by_rate = scenario_grid(p, rate=[float(r) for r in rates]).withColumn(
        "pv", discounted_sum(F.col("annual_benefit_cr"), F.col("rate"), F.col("life_years")))
    return scenario_grid(by_rate, capex_cr_mwh=[float(c) for c in costs]).select(
        "project_id", "rate", "capex_cr_mwh", (F.col("pv") - F.col("storage_gwh") * 1000.0 * F.col("capex_cr_mwh")).alias("npv_cr"))


def cost_column(cost: float) -> str:
    """Matrix column name of a capital cost, e.g. 2.5 -> 'c_2_5'."""
    return "c_" + f"{cost:.1f}".replace(".", "_")


def npv_matrix(storage: DataFrame, rates=SENSITIVITY_RATES, costs=SENSITIVITY_COSTS) -> DataFrame:
    """The sensitivity results laid out per project and rate, one column per capital cost.

    The present value of benefits depends only on the rate, so each cost column
    is computed in place; no pivot shuffle is needed.
    """
    p = projects(storage).select("project_id", "storage_gwh", "annual_benefit_cr", "life_years")
    rows = p.withColumn("rate", F.explode(F.array(*[F.lit(float(r)) for r in rates])))
    pv = discounted_sum(F.col("annual_benefit_cr"), F.col("rate"), F.col("life_years"))
    rows = rows.withColumn("_pv", pv)
    label = F.format_string("%d%%", F.bround(F.col("rate") * 100, 0).cast("int"))
    return rows.select("project_id", "rate", label.alias("rate_label"),
                       *[(F.col("_pv") - F.col("storage_gwh") * 1000.0 * F.lit(float(c))).alias(cost_column(c))
                         for c in costs])


def breakeven(storage: DataFrame, low: float = BREAKEVEN_LOW, high: float = BREAKEVEN_HIGH,
              points: int = BREAKEVEN_POINTS, decline: float = COST_DECLINE) -> DataFrame:
    """Grid capital cost with the NPV nearest zero per project, and years for costs to fall there."""
    p = projects(storage).filter(F.col("opex_share").isNotNull())
    ann = annuity(F.col("rate"), F.col("life_years"))

    def candidate(i):
        c = F.lit(low) + i.cast("double") * F.lit((high - low) / (points - 1))
        cap = F.col("storage_gwh") * 1000.0 * c
        npv = -cap + (F.col("annual_benefit_cr") - cap * F.col("opex_share")) * ann
        return F.struct(F.abs(npv).alias("gap"), c.alias("cost"), npv.alias("npv"))

    best = F.array_min(F.transform(F.sequence(F.lit(0), F.lit(points - 1)), candidate))
    rows = p.select("project_id", "capex_cr_mwh", best.alias("_b"))
    be = F.col("_b.cost")
    years = (F.when(F.col("capex_cr_mwh").isNull(), F.lit(None).cast("double"))
              .when(F.col("capex_cr_mwh") > be,
                    F.log(be / F.col("capex_cr_mwh")) / F.log(F.lit(1.0 - decline)))
              .otherwise(F.lit(0.0)))
    return rows.select("project_id", be.alias("breakeven_cost"), F.col("_b.npv").alias("breakeven_npv"),
                       years.alias("years_to_breakeven"))


def cashflow_schedule(storage: DataFrame) -> DataFrame:
    """Per project and year 0..life: cash flow, discounted value, cumulative NPV and payback reached."""
    p = (projects(storage).filter(F.col("capex_cr_mwh").isNotNull() & F.col("opex_share").isNotNull())
         .withColumn("capex_cr", F.col("storage_gwh") * 1000.0 * F.col("capex_cr_mwh"))
         .withColumn("net_cr", F.col("annual_benefit_cr") - F.col("capex_cr") * F.col("opex_share")))
    years = p.withColumn("year", F.explode(F.sequence(F.lit(0), F.col("life_years"))))
    flow = F.when(F.col("year") == 0, -F.col("capex_cr")).otherwise(F.col("net_cr"))
    disc = F.when(F.col("year") == 0, -F.col("capex_cr")).otherwise(
        F.col("net_cr") / F.pow(F.lit(1.0) + F.col("rate"), F.col("year")))
    w = Window.partitionBy("project_id").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    rows = years.select("project_id", F.col("year").cast("int").alias("year"), flow.alias("cash_flow_cr"),
                        disc.alias("discounted_cr"))
    rows = rows.withColumn("cumulative_npv_cr", F.sum("discounted_cr").over(w))
    return rows.withColumn("paid_back", F.max(F.col("cumulative_npv_cr") >= 0).over(w))


def fit_learning_curve(costs: DataFrame) -> DataFrame:
    """Per technology and region: cost = a * cumulative GW^b by log-log least squares, and 1 - 2^b."""
    rows = (costs.filter((F.col("cum_gw") > 0) & (F.col("lcoe_rs_kwh") > 0))
            .select("technology", "region", F.log("cum_gw").alias("lx"), F.log("lcoe_rs_kwh").alias("ly")))
    fit = linear_fit(rows, ["technology", "region"], "lx", "ly")
    return fit.select("technology", "region", "points", F.col("slope").alias("b"),
                      F.exp("intercept").alias("a"),
                      (F.lit(1.0) - F.pow(F.lit(2.0), F.col("slope"))).alias("learning_rate"))


def project_costs(costs: DataFrame, targets=PATH_TARGETS_GW) -> DataFrame:
    """Cost per kWh along linear deployment paths to 2030 from each fitted curve, with the saving split."""
    fits = fit_learning_curve(costs).filter(F.col("b").isNotNull())
    span = PATH_END_YEAR - PATH_START_YEAR
    rows = (fits.withColumn("target_gw", F.explode(F.array(*[F.lit(int(t)) for t in targets])))
                .withColumn("year", F.explode(F.sequence(F.lit(PATH_START_YEAR), F.lit(PATH_END_YEAR)))))
    gw = F.lit(PATH_START_GW) + (F.col("year") - PATH_START_YEAR) * (F.col("target_gw") - PATH_START_GW) / span
    rows = (rows.withColumn("gw", gw)
                .withColumn("lcoe_rs_kwh", F.col("a") * F.pow(F.col("gw"), F.col("b")))
                .withColumn("saving", F.col("a") * F.pow(F.lit(PATH_START_GW), F.col("b")) - F.col("lcoe_rs_kwh")))
    return rows.select("technology", "region", "target_gw", F.col("year").cast("int").alias("year"), "gw",
                       "lcoe_rs_kwh", "saving",
                       *[(F.lit(share) * F.col("saving")).alias(name) for name, share in SAVING_SPLIT])


def npv_waterfall(storage: DataFrame) -> DataFrame:
    """Present value of each project's capital cost, revenue, avoided costs and operating cost, with running totals.

    The last running total is the project's net present value in :func:`appraise_projects`.
    """
    p = projects(storage).dropna(subset=["capex_cr_mwh", "opex_share", "efficiency", "cycles_per_day"])
    capex = F.col("storage_gwh") * 1000.0 * F.col("capex_cr_mwh")
    revenue = F.col("storage_gwh") * F.col("cycles_per_day") * 365.0 * F.col("efficiency") * 1e6 * F.col("tariff_rs_kwh") / 1e7
    p = p.select("project_id", capex.alias("capex"), revenue.alias("revenue"), "opex_share", "avoided_deficit_cr", "avoided_gas_cr",
                 annuity(F.col("rate"), F.col("life_years")).alias("annuity"))
    parts = (("capex", -F.col("capex")),
             ("energy_revenue", F.col("revenue") * F.col("annuity")),
             ("avoided_deficit", F.lit(DEFICIT_BENEFIT_SHARE) * F.col("avoided_deficit_cr") * F.col("annuity")),
             ("avoided_gas", F.col("avoided_gas_cr") * F.col("annuity")),
             ("opex", -F.col("capex") * F.col("opex_share") * F.col("annuity")))
    rows, running = [], F.lit(0.0)
    for position, (component, value) in enumerate(parts, 1):
        value = F.coalesce(value, F.lit(0.0))
        running = running + value
        rows.append(F.struct(F.lit(position).alias("position"), F.lit(component).alias("component"),
                             value.alias("value_cr"), running.alias("running_cr")))
    return p.select("project_id", F.inline(F.array(*rows)))


def payback_by_benefit(storage: DataFrame, low: float = BENEFIT_LOW, high: float = BENEFIT_HIGH,
                       points: int = BENEFIT_POINTS) -> DataFrame:
    """Payback time of each project over evenly spaced yearly benefits; NULL where they don't exceed the operating cost."""
    p = projects(storage).dropna(subset=["capex_cr_mwh", "opex_share"]).select(
        "project_id", "opex_share", (F.col("storage_gwh") * 1000.0 * F.col("capex_cr_mwh")).alias("capex"),
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("step"))
    benefit = F.lit(low) + F.col("step") * F.lit(high - low) / F.lit(points - 1)
    net = F.col("benefit_cr") - F.col("capex") * F.col("opex_share")
    return p.withColumn("benefit_cr", benefit).select(
        "project_id", "step", "benefit_cr", F.when(net > 0, F.col("capex") / net).alias("payback_years"))


def cost_at_given_learning_rate(costs: DataFrame, learning_rate: float = ASSUMED_LEARNING_RATE,
                                doublings: int = DOUBLINGS) -> DataFrame:
    """Cost of each technology and region after each doubling of capacity, from its latest known cost."""
    start = (costs.where("cum_gw > 0 AND lcoe_rs_kwh > 0").groupBy("technology", "region")
             .agg(F.max_by(F.struct("cum_gw", "lcoe_rs_kwh"), "year").alias("start")))
    n = F.col("doublings")
    return start.withColumn("doublings", F.explode(F.sequence(F.lit(0), F.lit(doublings)))).select(
        "technology", "region", "doublings", (F.col("start.cum_gw") * F.pow(F.lit(2.0), n)).alias("cum_gw"),
        (F.col("start.lcoe_rs_kwh") * F.pow(F.lit(1.0 - learning_rate), n)).alias("lcoe_rs_kwh"))


NPV_MATRIX_SCHEMA = T.StructType(
    [T.StructField("project_id", T.LongType()), T.StructField("rate", T.DoubleType()),
     T.StructField("rate_label", T.StringType())]
    + [T.StructField(cost_column(c), T.DoubleType()) for c in SENSITIVITY_COSTS])


# Jobs over the landed tables ------------------------------------------------

def _storage(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "storage_projects")


def appraise_projects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return appraise_projects(_storage(spark, data_dir))


def npv_sensitivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return npv_sensitivity(_storage(spark, data_dir))


def npv_matrix_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the NPV matrix as CSV with a header row and return it as read back."""
    from gridlens.session import feed_key, work_dir
    out_dir = out_dir or work_dir(spark, "reports", feed_key(data_dir))
    path = write_version(npv_matrix(_storage(spark, data_dir)), out_dir, "npv_matrix", fmt="csv")
    return spark.read.schema(NPV_MATRIX_SCHEMA).option("header", "true").csv(path)


def breakeven_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakeven(_storage(spark, data_dir))


def cashflow_schedule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cashflow_schedule(_storage(spark, data_dir))


def fit_learning_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_learning_curve(load(spark, data_dir, "technology_costs"))


def project_costs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_costs(load(spark, data_dir, "technology_costs"))


def npv_waterfall_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return npv_waterfall(_storage(spark, data_dir))


def payback_by_benefit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payback_by_benefit(_storage(spark, data_dir))


def cost_at_given_learning_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost_at_given_learning_rate(load(spark, data_dir, "technology_costs"))


# Reference SQL (DuckDB, tables as views under their names) -----------------

_P = "(SELECT DISTINCT * FROM storage_projects)"
_ANN = "(CASE WHEN rate = 0 THEN CAST(life_years AS DOUBLE) ELSE (1 - pow(1 + rate, -life_years)) / rate END)"
_RATES = ", ".join(str(r) for r in SENSITIVITY_RATES)
_COSTS = ", ".join(str(c) for c in SENSITIVITY_COSTS)

APPRAISE_PROJECTS_SQL = f"""
WITH a AS (SELECT project_id, rate, life_years, storage_gwh * 1000 * capex_cr_mwh AS capex_cr,
                  storage_gwh * cycles_per_day * 365 * efficiency * 1e6 * coalesce(tariff_rs_kwh, 0) / 1e7
                    + 0.3 * coalesce(avoided_deficit_cr, 0) + coalesce(avoided_gas_cr, 0) AS benefit_cr,
                  opex_share FROM {_P}),
b AS (SELECT *, capex_cr * opex_share AS opex_cr, benefit_cr - capex_cr * opex_share AS net_cr FROM a),
c AS (SELECT *, -capex_cr + net_cr * {_ANN} AS npv_cr FROM b)
SELECT project_id, capex_cr, benefit_cr, opex_cr, net_cr, npv_cr,
       CASE WHEN net_cr > 0 THEN capex_cr / net_cr END AS payback_years,
       (net_cr * life_years - capex_cr) / nullif(capex_cr * life_years / 2, 0) AS irr_approx, npv_cr > 0 AS invest
FROM c
"""

_PV = f"""(SELECT p.project_id, p.storage_gwh, r.rate, sum(p.annual_benefit_cr / pow(1 + r.rate, t.t)) AS pv
    FROM {_P} p CROSS JOIN (SELECT unnest([{_RATES}]::DOUBLE[]) AS rate) r CROSS JOIN range(1, 1000) t(t)
    WHERE t.t <= p.life_years GROUP BY 1, 2, 3)"""

NPV_SENSITIVITY_SQL = f"""
SELECT project_id, rate, capex_cr_mwh, pv - storage_gwh * 1000 * capex_cr_mwh AS npv_cr
FROM {_PV} v CROSS JOIN (SELECT unnest([{_COSTS}]::DOUBLE[]) AS capex_cr_mwh) c
"""

NPV_MATRIX_SQL = f"""
SELECT project_id, rate, CAST(CAST(round_even(rate * 100, 0) AS INTEGER) AS VARCHAR) || '%' AS rate_label,
       {", ".join(f"pv - storage_gwh * 1000 * {c} AS {cost_column(c)}" for c in SENSITIVITY_COSTS)}
FROM {_PV} v
"""

BREAKEVEN_SQL = f"""
WITH g AS (SELECT project_id, capex_cr_mwh, 15 + i * 45.0 / 49 AS cost,
                  -(storage_gwh * 1000 * (15 + i * 45.0 / 49))
                  + (annual_benefit_cr - storage_gwh * 1000 * (15 + i * 45.0 / 49) * opex_share) * {_ANN} AS npv
           FROM {_P}, range(0, 50) r(i) WHERE opex_share IS NOT NULL),
b AS (SELECT project_id, any_value(capex_cr_mwh) AS capex_cr_mwh, arg_min(cost, [abs(npv), cost]) AS breakeven_cost,
             arg_min(npv, [abs(npv), cost]) AS breakeven_npv FROM g GROUP BY 1)
SELECT project_id, breakeven_cost, breakeven_npv,
       CASE WHEN capex_cr_mwh IS NULL THEN NULL WHEN capex_cr_mwh > breakeven_cost
            THEN ln(breakeven_cost / capex_cr_mwh) / ln(0.85) ELSE 0.0 END AS years_to_breakeven
FROM b
"""

CASHFLOW_SCHEDULE_SQL = f"""
WITH p AS (SELECT project_id, rate, life_years, storage_gwh * 1000 * capex_cr_mwh AS capex_cr,
                  annual_benefit_cr - storage_gwh * 1000 * capex_cr_mwh * opex_share AS net_cr
           FROM {_P} WHERE capex_cr_mwh IS NOT NULL AND opex_share IS NOT NULL),
y AS (SELECT project_id, CAST(t AS INTEGER) AS year,
             CASE WHEN t = 0 THEN -capex_cr ELSE net_cr END AS cash_flow_cr,
             CASE WHEN t = 0 THEN -capex_cr ELSE net_cr / pow(1 + rate, t) END AS discounted_cr
      FROM p, range(0, 1000) r(t) WHERE t <= life_years),
c AS (SELECT *, sum(discounted_cr) OVER (PARTITION BY project_id ORDER BY year) AS cumulative_npv_cr FROM y)
SELECT *, bool_or(cumulative_npv_cr >= 0) OVER (PARTITION BY project_id ORDER BY year) AS paid_back FROM c
"""

FIT_LEARNING_CURVE_SQL = """
WITH f AS (SELECT technology, region, CAST(count(*) AS INTEGER) AS points,
                  regr_slope(ln(lcoe_rs_kwh), ln(cum_gw)) AS b, regr_intercept(ln(lcoe_rs_kwh), ln(cum_gw)) AS i,
                  var_pop(ln(cum_gw)) AS vx
           FROM technology_costs WHERE cum_gw > 0 AND lcoe_rs_kwh > 0 GROUP BY 1, 2)
SELECT technology, region, points, CASE WHEN points >= 2 AND vx > 0 THEN b END AS b,
       CASE WHEN points >= 2 AND vx > 0 THEN exp(i) END AS a,
       CASE WHEN points >= 2 AND vx > 0 THEN 1 - pow(2, b) END AS learning_rate
FROM f
"""

PROJECT_COSTS_SQL = f"""
WITH f AS ({FIT_LEARNING_CURVE_SQL}),
p AS (SELECT technology, region, a, b, CAST(t AS INTEGER) AS target_gw, CAST(y AS INTEGER) AS year,
             100 + (y - 2024) * (t - 100) / 6.0 AS gw
      FROM f, (SELECT unnest([300, 400, 500]) AS t) tt, range(2024, 2031) r(y) WHERE b IS NOT NULL),
c AS (SELECT *, a * pow(gw, b) AS lcoe_rs_kwh, a * pow(100, b) - a * pow(gw, b) AS saving FROM p)
SELECT technology, region, target_gw, year, gw, lcoe_rs_kwh, saving, 0.60 * saving AS learning_part,
       0.25 * saving AS scale_part, 0.15 * saving AS policy_part FROM c
"""

NPV_WATERFALL_SQL = f"""
WITH p AS (SELECT *, storage_gwh * 1000 * capex_cr_mwh AS capex, {_ANN} AS ann FROM {_P}
           WHERE capex_cr_mwh IS NOT NULL AND opex_share IS NOT NULL AND efficiency IS NOT NULL AND cycles_per_day IS NOT NULL),
v AS (SELECT project_id, 1 AS position, 'capex' AS component, -capex AS value_cr FROM p
      UNION ALL SELECT project_id, 2, 'energy_revenue',
        coalesce(storage_gwh * cycles_per_day * 365 * efficiency * 1e6 * tariff_rs_kwh / 1e7 * ann, 0) FROM p
      UNION ALL SELECT project_id, 3, 'avoided_deficit', coalesce(0.3 * avoided_deficit_cr * ann, 0) FROM p
      UNION ALL SELECT project_id, 4, 'avoided_gas', coalesce(avoided_gas_cr * ann, 0) FROM p
      UNION ALL SELECT project_id, 5, 'opex', -capex * opex_share * ann FROM p)
SELECT *, sum(value_cr) OVER (PARTITION BY project_id ORDER BY position) AS running_cr FROM v
"""

PAYBACK_BY_BENEFIT_SQL = f"""
WITH b AS (SELECT project_id, CAST(i AS INTEGER) AS step, 3000 + i * 22000.0::DOUBLE / 49 AS benefit_cr,
                  storage_gwh * 1000 * capex_cr_mwh AS capex, opex_share
           FROM {_P}, range(0, 50) r(i) WHERE capex_cr_mwh IS NOT NULL AND opex_share IS NOT NULL)
SELECT project_id, step, benefit_cr,
       CASE WHEN benefit_cr > capex * opex_share THEN capex / (benefit_cr - capex * opex_share) END AS payback_years
FROM b
"""

COST_AT_GIVEN_LEARNING_RATE_SQL = """
SELECT technology, region, CAST(i AS INTEGER) AS doublings, arg_max(cum_gw, year) * pow(2, i) AS cum_gw,
       arg_max(lcoe_rs_kwh, year) * pow(0.72, i) AS lcoe_rs_kwh
FROM technology_costs, range(0, 7) r(i) WHERE cum_gw > 0 AND lcoe_rs_kwh > 0 GROUP BY technology, region, i
"""
