"""Bus-level marginal cost and demand reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from gridloom.functions.arrays import quantile
from gridloom.operators.entities import get_bus_coordinates
from gridloom.operators.joins import skew_safe_join
from gridloom.operators.ordering import with_median, with_previous, with_running_sum
from gridloom.operators.versions import (
    get_latest_results,
    get_latest_series,
    top_n_per_key,
    has_hot_entity,
    latest,
)
from gridloom.sources.case import Case, CaseSource, open_case
from gridloom.sources.layouts import BUS, BUS_RESULTS
from gridloom.sources.lines import LineSource
from gridloom.sources.loaders import load_files
from gridloom.storage import materialize

# Scale factor and outlier threshold for the modified z-score (Iglewicz and Hoaglin).
_MAD_SCALE = 0.6745
OUTLIER_SCORE = 3.5


def get_non_null_prices(case: Case, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest bus results with a non-null `price`, optionally partitioned `by` the downstream keys."""
    latest_df = (
        get_latest_series(case, BUS, "cmgbar", by=by)
        if by
        else get_latest_results(case, BUS, "cmgbar")
    )
    return latest_df.where("cmgbar IS NOT NULL").withColumnRenamed("cmgbar", "price")


def bus_price_bands(spark: SparkSession, source: CaseSource) -> DataFrame:
    """Summarize prices across scenarios per bus and time block, with exact quantiles for fan charts."""
    return (
        get_non_null_prices(open_case(spark, source), by=["id"])
        .groupBy("id", "time")
        .agg(
            expr("sort_array(collect_list(price)) AS prices"),
            expr("avg(price) AS mean_price"),
        )
        .withColumns(
            {
                "p10": quantile("prices", 0.1),
                "p50": quantile("prices", 0.5),
                "p90": quantile("prices", 0.9),
            }
        )
        .selectExpr(
            "id",
            "time",
            "bigint(size(prices)) AS n_scenarios",
            "mean_price",
            "prices[0] AS min_price",
            "p10",
            "p50",
            "p90",
            "element_at(prices, -1) AS max_price",
        )
    )


def system_price(
    spark: SparkSession, source: CaseSource, moving_blocks: int = 4
) -> DataFrame:
    """Compute system demand, demand-weighted price and its moving average per scenario and time block."""
    trailing_window = (
        f"PARTITION BY hydro ORDER BY bigint(time) RANGE {moving_blocks - 1} PRECEDING"
    )
    return (
        get_latest_results(open_case(spark, source), BUS, "cmgbar", "dembarp")
        .where("cmgbar IS NOT NULL AND dembarp > 0")
        .groupBy("hydro", "time")
        .agg(
            expr("count(*) AS n_buses"),
            expr("sum(dembarp) AS demand"),
            expr("sum(cmgbar * dembarp) / sum(dembarp) AS price"),
            expr("min(cmgbar) AS min_price"),
            expr("max(cmgbar) AS max_price"),
        )
        .withColumn("moving_price", expr(f"avg(price) OVER ({trailing_window})"))
    )


def price_duration_curve(spark: SparkSession, source: CaseSource) -> DataFrame:
    """Compute, per bus and distinct price, the fraction of all scenarios and time blocks at or above that price."""
    case = open_case(spark, source)
    counts = (
        get_non_null_prices(case, by=["id"])
        .groupBy("id", "price")
        .agg(expr("count(*) AS n_blocks"))
    )
    if has_hot_entity(case, BUS):
        totals = with_running_sum(
            counts.withColumn("fall", -col("price")),
            ["id"],
            "fall",
            "n_blocks",
            "reached",
        )
        totals = skew_safe_join(
            totals, totals.groupBy("id").agg(expr("sum(n_blocks) AS total")), ["id"]
        )
        return totals.selectExpr(*counts.columns, "reached / total AS exceedance")
    cumulative_count = "sum(n_blocks) OVER (PARTITION BY id ORDER BY price DESC ROWS UNBOUNDED PRECEDING)"
    return counts.withColumn(
        "exceedance", expr(f"{cumulative_count} / sum(n_blocks) OVER (PARTITION BY id)")
    )


def top_price_buses(
    spark: SparkSession, source: CaseSource, count: int = 10
) -> DataFrame:
    """Return the highest-priced buses per scenario and time block, breaking ties by lowest id."""
    prices = get_latest_results(open_case(spark, source), BUS, "cmgbar", "name").where(
        "cmgbar IS NOT NULL"
    )
    top_buses = top_n_per_key(
        prices, ["time", "hydro"], ["cmgbar DESC", "id"], count, "place"
    )
    return top_buses.selectExpr(
        "hydro", "time", "place", "id", "name", "cmgbar AS price"
    )


def price_outliers(
    spark: SparkSession, source: CaseSource, threshold: float = OUTLIER_SCORE
) -> DataFrame:
    """Find high and low price outliers per bus by modified z-score, based on the median absolute deviation."""
    case = open_case(spark, source)
    prices = get_non_null_prices(case, by=["id"])
    for output_col, value_expr in (
        ("median_price", "price"),
        ("mad", "abs(price - median_price)"),
    ):
        if has_hot_entity(case, BUS):
            prices = with_median(materialize(prices), ["id"], value_expr, output_col)
        else:
            prices = prices.withColumn(
                output_col, expr(f"median({value_expr}) OVER (PARTITION BY id)")
            )
    score = f"try_divide({_MAD_SCALE}D * (price - median_price), mad) AS score"
    return prices.selectExpr(
        "hydro", "id", "time", "price", "median_price", score
    ).where(F.abs("score") > threshold)


def approx_price_quantiles(
    spark: SparkSession, source: CaseSource, accuracy: int = 5000
) -> DataFrame:
    """Compute approximate price quantiles per scenario and for the whole case in a single pass over all rows.

    The whole-case rollup row has a null scenario label. The relative rank error is at most 1/`accuracy`.
    """
    return (
        open_case(spark, source)
        .results(BUS)
        .where("hidro IS NOT NULL AND cmgbar IS NOT NULL")
        .rollup("hydro")
        .agg(
            expr("count(*) AS n_values"),
            expr(
                f"percentile_approx(cmgbar, array(0.05, 0.5, 0.95, 0.99), {accuracy}) AS levels"
            ),
        )
        .selectExpr(
            "hydro",
            "n_values",
            "levels[0] AS p05",
            "levels[1] AS p50",
            "levels[2] AS p95",
            "levels[3] AS p99",
        )
    )


def price_map_cells(
    spark: SparkSession, source: CaseSource, cells_per_degree: int = 4
) -> DataFrame:
    """Compute mean and maximum price per scenario and latitude-longitude grid cell, for buses with coordinates."""
    case = open_case(spark, source)
    cells = get_bus_coordinates(case).selectExpr(
        "id",
        f"int(floor(lat * {cells_per_degree})) AS cell_lat",
        f"int(floor(lon * {cells_per_degree})) AS cell_lon",
    )
    return (
        get_non_null_prices(case, by=["id"])
        .groupBy("id", "hydro")
        .agg(
            expr("sum(price) AS total"),
            expr("count(*) AS n_prices"),
            expr("max(price) AS highest"),
        )
        .join(cells, "id")
        .groupBy("hydro", "cell_lat", "cell_lon")
        .agg(
            expr("count(*) AS n_buses"),
            expr("sum(total) / sum(n_prices) AS mean_price"),
            expr("max(highest) AS max_price"),
        )
    )


def coincident_peak_demand(spark: SparkSession, source: CaseSource) -> DataFrame:
    """Compute each bus's peak demand per scenario and its share of demand at the system peak."""
    demands = get_latest_results(open_case(spark, source), BUS, "dembarp").where(
        "dembarp IS NOT NULL"
    )
    # Round totals to four decimals so floating-point summation order does not affect tie-breaking.
    system_peaks = (
        demands.groupBy("hydro", "time")
        .agg(expr("round(sum(dembarp), 4) AS total"))
        .groupBy("hydro")
        .agg(
            expr("min(struct(-total, time)).time AS system_peak_time"),
            expr("max(total) AS system_peak"),
        )
    )
    return (
        skew_safe_join(demands, system_peaks, ["hydro"])
        .groupBy("id", "hydro", "system_peak_time", "system_peak")
        .agg(
            expr("min(struct(-dembarp AS negated, time)) AS own"),
            expr(
                "max(dembarp) FILTER (WHERE time = system_peak_time) AS demand_at_peak"
            ),
        )
        .selectExpr(
            "hydro",
            "id",
            "-own.negated AS own_peak",
            "own.time AS own_peak_time",
            "system_peak_time",
            "demand_at_peak",
            "try_divide(demand_at_peak, system_peak) AS peak_share",
        )
    )


def compare_case_prices(spark: SparkSession, source: LineSource) -> DataFrame:
    """Compare each bus's mean price against the previous case containing that bus, matching buses by name."""
    results = load_files(spark, source, [BUS_RESULTS])[BUS_RESULTS].rows
    key_cols = ["case_id", "time", "barname", "hidro"]
    mean_prices = (
        latest(results.dropna(subset=key_cols), key_cols, ["cmgbar"], "line_no")
        .where("cmgbar IS NOT NULL")
        .groupBy("barname", "case_id")
        .agg(expr("count(*) AS n_values"), expr("avg(cmgbar) AS mean_price"))
    )
    return with_previous(
        mean_prices, ["barname"], "case_id", ["case_id", "mean_price"], "previous"
    ).selectExpr(
        *mean_prices.columns,
        "previous.case_id AS previous_case_id",
        "previous.mean_price AS previous_mean_price",
        "try_divide(mean_price, previous.mean_price) AS price_ratio",
    )
