"""Plant generation and revenue reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gridloom.analytics.prices import get_non_null_prices
from gridloom.operators.entities import IS_CONNECTED
from gridloom.operators.joins import skew_safe_join
from gridloom.operators.ordering import with_running_sum
from gridloom.operators.simplify import simplify_series
from gridloom.operators.versions import get_latest_results, get_latest_series
from gridloom.sources.case import Case, CaseSource, open_case
from gridloom.sources.layouts import BUS, PLANT

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def generation_mix(spark: SparkSession, source: CaseSource) -> DataFrame:
    """Aggregate the energy of connected plants by scenario and technology, with both subtotals and a grand total.

    `energy_share` is relative to the scenario total for (scenario, technology) rows and to the grand total otherwise.
    """
    level = "array('hydro_tipo', 'hydro', 'tipo', 'total')[int(grouping_id())] AS level"
    total_energy = (
        "sum(energy) OVER (PARTITION BY level, if(level = 'hydro_tipo', hydro, NULL))"
    )
    return (
        get_latest_series(open_case(spark, source), PLANT, "tipo", "bus_id", "cenegen")
        .where(f"cenegen > 0 AND {IS_CONNECTED}")
        .groupBy("id", "hydro", "tipo")
        .agg(expr("sum(cenegen) AS plant_energy"))
        .cube("hydro", "tipo")
        .agg(
            expr(level),
            expr("sum(plant_energy) AS energy"),
            expr("count(DISTINCT id) AS n_plants"),
        )
        .selectExpr(
            "level",
            "hydro",
            "tipo",
            "energy",
            "n_plants",
            f"energy / {total_energy} AS energy_share",
        )
    )


def plant_operation(spark: SparkSession, source: CaseSource) -> DataFrame:
    """Compute each plant's capacity factor, running blocks, start count and maximum ramp by scenario.

    Starts and ramps are only measured between consecutive blocks, never across gaps.
    """
    window = "OVER (PARTITION BY id, hydro ORDER BY time)"
    capacity_filter = "FILTER (WHERE cenpmax > 0)"
    return (
        get_latest_series(open_case(spark, source), PLANT, "cenpgen", "cenpmax")
        .where("cenpgen IS NOT NULL")
        .withColumn(
            "before",
            expr(f"if(lag(time) {window} + 1 = time, lag(cenpgen) {window}, NULL)"),
        )
        .groupBy("hydro", "id")
        .agg(
            expr("count(*) AS n_blocks"),
            expr("count_if(cenpgen > 0) AS running_blocks"),
            expr(
                f"sum(cenpgen) {capacity_filter} / sum(cenpmax) {capacity_filter} AS capacity_factor"
            ),
            expr("count_if(before <= 0 AND cenpgen > 0) AS n_starts"),
            expr("max(abs(cenpgen - before)) AS max_ramp"),
        )
    )


def _join_bus_prices(case: Case, *columns: str) -> DataFrame:
    """Left join the latest plant results to bus prices. `price` is null where there is no match."""
    prices = (
        get_non_null_prices(case)
        .where("id <> 0")
        .withColumnRenamed("id", "bus_id")
        .hint("merge")
    )
    return skew_safe_join(
        get_latest_results(case, PLANT, "bus_id", *columns),
        prices,
        ["bus_id", "time", "hydro"],
        "left",
    )


def plant_margin(spark: SparkSession, source: CaseSource) -> DataFrame:
    """Compute each plant's revenue at its bus price, variable cost and margin over each scenario's priced blocks."""
    return (
        _join_bus_prices(open_case(spark, source), "cenegen", "cencvar")
        .withColumn("sold", expr("if(price IS NULL, NULL, cenegen)"))
        .groupBy("hydro", "id")
        .agg(
            expr("count(sold) AS n_blocks"),
            expr("count(*) - count(sold) AS n_unpriced"),
            expr("round(sum(sold), 4) AS energy"),
            expr("round(sum(sold * price), 4) AS revenue"),
            expr("round(sum(sold * coalesce(cencvar, 0)), 4) AS cost"),
            expr(
                "round(sum(sold * price) - sum(sold * coalesce(cencvar, 0)), 4) AS margin"
            ),
        )
        .where("n_blocks > 0")
    )


def hydrological_revenue_risk(spark: SparkSession, source: CaseSource) -> DataFrame:
    """Compute each plant's mean, minimum and maximum revenue across scenarios, and the mean of the bottom quartile.

    A scenario in which the plant has no sales counts as zero revenue.
    """
    case = open_case(spark, source)
    n_scenarios = case.results(BUS).selectExpr("int(count(DISTINCT hydro))").scalar()
    return (
        _join_bus_prices(case, "cenegen")
        .where("cenegen IS NOT NULL AND price IS NOT NULL")
        .groupBy("id", "hydro")
        .agg(expr("sum(cenegen * price) AS revenue"))
        .groupBy("id")
        .agg(expr("collect_list(revenue) AS earned"), expr("sum(revenue) AS total"))
        .withColumn("n_scenarios", n_scenarios)
        .selectExpr(
            "*",
            "sort_array(concat(earned, array_repeat(0D, n_scenarios - size(earned)))) AS revenues",
            "int(ceil(n_scenarios / 4)) AS n_worst",
        )
        .selectExpr(
            "id",
            "total / n_scenarios AS mean_revenue",
            "revenues[0] AS worst_revenue",
            "element_at(revenues, -1) AS best_revenue",
            "aggregate(slice(revenues, 1, n_worst), 0D, (sum, revenue) -> sum + revenue) / n_worst AS tail_revenue",
        )
    )


def merit_order_curve(spark: SparkSession, source: CaseSource) -> DataFrame:
    """Build the supply curve for each scenario and block as cumulative capacity ordered by cost.

    The highest-cost dispatched step is flagged as marginal.
    """
    curve_keys = ["time", "hydro"]
    steps = (
        get_latest_results(
            open_case(spark, source), PLANT, "bus_id", "cencvar", "cenpmax", "cenpgen"
        )
        .where(f"cencvar IS NOT NULL AND cenpmax > 0 AND {IS_CONNECTED}")
        .withColumnRenamed("cencvar", "cost")
        .groupBy("cost", *curve_keys)
        .agg(
            expr("count(*) AS n_plants"),
            expr("sum(cenpmax) AS offered"),
            expr("sum(greatest(cenpgen, 0)) AS dispatched"),
        )
    )
    curves = with_running_sum(
        steps, curve_keys, "cost", "offered", "cumulative_offered"
    )
    marginal_costs = (
        curves.where("dispatched > 0")
        .groupBy(*curve_keys)
        .agg(expr("max(cost) AS marginal_cost"))
    )
    return skew_safe_join(curves, marginal_costs, curve_keys, "left").selectExpr(
        "hydro",
        "time",
        "cost",
        "n_plants",
        "offered",
        "dispatched",
        "cumulative_offered",
        "cost <=> marginal_cost AS is_marginal",
    )


def approx_running_plants(spark: SparkSession, source: CaseSource) -> DataFrame:
    """Estimate distinct counts of running plants and their buses by scenario and technology, over all result rows.

    Rows with a null `hydro` roll up all scenarios by merging the per-scenario sketches, which avoids a second scan.
    """
    estimates = (
        f"hll_sketch_estimate(hll_union_agg({name})) AS n_{name}"
        for name in ("plants", "buses")
    )
    return (
        open_case(spark, source)
        .results(PLANT)
        .where(
            f"hidro IS NOT NULL AND id IS NOT NULL AND {IS_CONNECTED} AND cenpgen > 0"
        )
        .groupBy("hydro", "tipo")
        .agg(
            expr("count(*) AS n"),
            expr(f"hll_sketch_agg(id, {_SKETCH_BITS}) AS plants"),
            expr(f"hll_sketch_agg(bus_id, {_SKETCH_BITS}) AS buses"),
        )
        .groupingSets([["hydro", "tipo"], ["tipo"]], "hydro", "tipo")
        .agg(expr("sum(n) AS n_rows"), *map(expr, estimates))
    )


def simplify_generation_series(
    spark: SparkSession, source: CaseSource, tolerance_mw: float = 1.0
) -> DataFrame:
    """Downsample each plant's output series for charts. Dropped points lie within tolerance of the simplified line."""
    outputs = get_latest_series(open_case(spark, source), PLANT, "cenpgen").where(
        "cenpgen IS NOT NULL"
    )
    simplified = simplify_series(
        outputs, ["id", "hydro"], "time", "cenpgen", tolerance_mw
    )
    return simplified.select("hydro", "id", "time", "cenpgen")
