"""Regression and imputation models for bus marginal costs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from gridloom.analytics.prices import get_non_null_prices
from gridloom.functions.numbers import finite
from gridloom.operators.axes import compute_axes
from gridloom.operators.joins import skew_safe_join, union_by_name
from gridloom.operators.versions import HAS_RESULT_KEY, deduplicate_results, latest
from gridloom.sources.case import Case, CaseSource, open_case
from gridloom.sources.layouts import BUS, BUS_RESULTS, LINE_RESULTS, PLANT, Layout
from gridloom.storage import materialize

# A fit requires at least _MIN_POINTS observations and a hydro share range greater than _MIN_SPAN.
_MIN_POINTS = 3
_MIN_SPAN = 1e-6


def price_hydro_sensitivity(spark: SparkSession, source: CaseSource) -> DataFrame:
    """Regress each bus's price on the hydro share of system-wide generation, using ordinary least squares."""
    case = open_case(spark, source)
    hydro_shares = (
        deduplicate_results(
            case.results(PLANT).withColumn("is_hydro", expr("tipo = 'H'")),
            "cenpgen",
            "is_hydro",
        )
        .where("cenpgen > 0")
        .groupBy("time", "hydro")
        .agg(expr("sum(if(is_hydro, cenpgen, 0)) / sum(cenpgen) AS share"))
    )
    return (
        skew_safe_join(
            get_non_null_prices(case), materialize(hydro_shares), ["time", "hydro"]
        )
        .groupBy("id")
        .agg(
            expr("count(*) AS n_points"),
            expr("max(share) - min(share) AS span"),
            expr("max(price) = min(price) AS is_flat"),
            expr("avg(share) AS mean_share"),
            expr("avg(price) AS mean_price"),
            expr("var_pop(share) AS share_variance"),
            expr("var_pop(price) AS price_variance"),
            expr("covar_pop(share, price) AS covariance"),
        )
        .where(f"n_points >= {_MIN_POINTS} AND span > {_MIN_SPAN}")
        .withColumn("slope", expr("if(is_flat, 0, covariance / share_variance)"))
        .selectExpr(
            "id",
            "n_points",
            "slope",
            "mean_price - slope * mean_share AS intercept",
            "if(is_flat, NULL, try_divide(slope * covariance, price_variance)) AS r_squared",
        )
    )


def estimate_prices(
    targets: DataFrame, observed: DataFrame, links: DataFrame
) -> DataFrame:
    """Add a finite `estimate` to each row of `targets` (`id`, `time`, `scenario`), based on `price` in `observed`.

    A bus's baseline (`level`) is its mean observed price. For each scenario and block, the baseline is scaled
    by the price-to-baseline ratio of the bus's neighbours in `links` (`bus_a`, `bus_b`), falling back to the
    system-wide ratio. A bus without a baseline uses its neighbours' mean price, or else the system-wide mean.
    """
    cell_keys = ["id", "time", "scenario"]
    snapshot_keys = ["time", "scenario"]
    baselines = materialize(observed.groupBy("id").agg(expr("avg(price) AS level")))
    with_baseline = observed.join(baselines, "id")

    def build_price_aggs(prefix: str) -> list[Column]:
        ratio = expr(f"try_divide(sum(price), sum(level)) AS {prefix}_ratio")
        return [ratio, expr(f"avg(price) AS {prefix}_price")]

    neighbours = links.where("bus_a <> bus_b").selectExpr(
        "stack(2, bus_a, bus_b, bus_b, bus_a) AS (id, neighbour)"
    )
    target_neighbours = skew_safe_join(
        targets.select(*cell_keys), neighbours.distinct(), ["id"]
    )
    neighbour_prices = skew_safe_join(
        target_neighbours,
        with_baseline.withColumnRenamed("id", "neighbour"),
        ["neighbour", *snapshot_keys],
    )
    enriched = targets.join(baselines, "id", "left").join(
        neighbour_prices.groupBy(*cell_keys).agg(*build_price_aggs("local")),
        cell_keys,
        "left",
    )
    enriched = skew_safe_join(
        enriched,
        with_baseline.groupBy(*snapshot_keys).agg(*build_price_aggs("system")),
        snapshot_keys,
        "left",
    )
    estimate_exprs = (
        "level * local_ratio",
        "level * system_ratio",
        "level",
        "local_price",
        "system_price",
    )
    return enriched.select(
        *targets.columns,
        coalesce(*map(finite, estimate_exprs), lit(0.0)).alias("estimate"),
    )


def impute_bus_prices(
    spark: SparkSession, source: CaseSource, holdout_every: int = 23
) -> DataFrame:
    """Impute every missing price within the horizon, so that charts have no gaps.

    To evaluate accuracy, prices whose row number is a multiple of `holdout_every` are held out from the model
    and estimated too; their `actual` value is returned alongside the estimate.
    """
    raw_case = open_case(spark, source)

    def load_filtered_table(layout: Layout) -> DataFrame:
        return (
            raw_case.table(layout).where(HAS_RESULT_KEY)
            if layout is BUS_RESULTS
            else raw_case.table(layout)
        )

    case = Case(spark, load_filtered_table)
    axes = compute_axes(case)
    cell_keys = ["id", "time", "scenario"]
    grid = axes.grid(case.table(BUS_RESULTS).select("id").distinct())
    bus_results = axes.locate(case.results(BUS)).where("time BETWEEN 1 AND horizon")
    padded_prices = union_by_name(
        [
            grid.select(*cell_keys),
            bus_results.selectExpr(*cell_keys, "row_no", "cmgbar AS price"),
        ]
    )
    cells = latest(padded_prices, cell_keys, ["price", "row_no"])
    cells = materialize(
        cells.selectExpr(
            *cell_keys,
            "price",
            f"price IS NULL OR row_no % {holdout_every} = 0 AS is_wanted",
        )
    )
    estimated = estimate_prices(
        cells.where("is_wanted").withColumnRenamed("price", "actual"),
        cells.where("NOT is_wanted").drop("is_wanted"),
        case.table(LINE_RESULTS).select("bus_a", "bus_b").distinct(),
    )
    return axes.scenarios.label(estimated).select(
        "hydro", "id", "time", "actual", "estimate"
    )
