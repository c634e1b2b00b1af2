"""Bus demand clustering and forecasting models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from gridloom.models.kmeans import kmeans
from gridloom.operators.axes import get_last_block, time_horizon
from gridloom.operators.versions import get_latest_series
from gridloom.sources.case import CaseSource, open_case
from gridloom.sources.layouts import BUS
from gridloom.storage import materialize

BLOCKS_PER_CYCLE = 4

# The forecast trend is the last cycle's growth ratio, clamped to the bounds and raised to the damping exponent.
_TREND_DAMPING = 0.8
_GROWTH_BOUNDS = (0.8, 1.25)


def cluster_demand_profiles(
    spark: SparkSession, source: CaseSource, n_clusters: int = 4
) -> DataFrame:
    """Cluster buses by demand profile: the mean demand per block across scenarios, normalized to a mean of 1.

    Excludes buses that are missing a block of the horizon or whose mean demand is not positive.
    """
    case = open_case(spark, source)
    horizon = time_horizon(case)
    # Round off floating-point noise so that proportional demands produce identical profiles.
    normalize_expr = "rint(part / whole * 1e13) / 1e13"
    profiles = (
        get_latest_series(case, BUS, "dembarp", by=["id"])
        .where(f"time BETWEEN 1 AND {horizon} AND dembarp IS NOT NULL")
        .groupBy("id", "time")
        .agg(F.expr("avg(dembarp) AS demand"))
        .groupBy("id")
        .agg(F.expr("sort_array(collect_list(struct(time, demand))).demand AS demands"))
        .withColumn(
            "level",
            F.expr(
                "aggregate(demands, 0D, (sum, demand) -> sum + demand) / size(demands)"
            ),
        )
        .where(f"size(demands) = {horizon} AND level > 0")
        .selectExpr(
            "id",
            f"zip_with(demands, array_repeat(level, {horizon}), (part, whole) -> {normalize_expr}) AS profile",
        )
    )
    return kmeans(materialize(profiles), "profile", n_clusters)


def forecast_bus_demand(
    spark: SparkSession, source: CaseSource, cycle: int = BLOCKS_PER_CYCLE
) -> DataFrame:
    """Backtest a seasonal demand forecast for each series, holding out the horizon's last cycle of blocks.

    Each block's forecast is the latest known demand at the same phase of the cycle, scaled by the damped growth
    between the two preceding cycles. Series with less than two cycles of history are excluded.
    """
    case = open_case(spark, source)
    blocks_back = lit(get_last_block(case)).cast("bigint") - col("time")
    phase_stats = (
        get_latest_series(case, BUS, "dembarp")
        .withColumn("cycles_back", floor(blocks_back / cycle))
        .where("cycles_back >= 0 AND dembarp IS NOT NULL")
        .groupBy("id", "hydro", F.expr(f"pmod(time, {cycle}) AS phase"))
        .agg(
            F.expr("max(time) FILTER (WHERE cycles_back = 0) AS target_time"),
            F.expr("max(dembarp) FILTER (WHERE cycles_back = 0) AS actual"),
            F.expr("count_if(cycles_back > 0) AS n_history"),
            F.expr("sum(dembarp) FILTER (WHERE cycles_back > 0) AS history_total"),
            F.expr("max_by(dembarp, time) FILTER (WHERE cycles_back > 0) AS latest"),
            F.expr("max(dembarp) FILTER (WHERE cycles_back = 1) AS one_back"),
            F.expr("max(dembarp) FILTER (WHERE cycles_back = 2) AS two_back"),
        )
    )

    def sum_over_series(expr: str) -> str:
        return f"sum({expr}) OVER (PARTITION BY id, hydro)"

    recent_total = sum_over_series("if(one_back > 0 AND two_back > 0, one_back, NULL)")
    prior_total = sum_over_series("if(one_back > 0 AND two_back > 0, two_back, NULL)")
    growth = f"least(greatest(coalesce({recent_total} / {prior_total}, 1), {_GROWTH_BOUNDS[0]}D), {_GROWTH_BOUNDS[1]}D)"
    return (
        phase_stats.selectExpr(
            "*",
            f"{sum_over_series('n_history')} AS n_known",
            f"{sum_over_series('history_total')} AS known_total",
            f"pow({growth}, {_TREND_DAMPING}D) AS trend",
        )
        .where(f"target_time IS NOT NULL AND n_known >= {2 * cycle}")
        .withColumn(
            "forecast", F.expr("coalesce(latest * trend, known_total / n_known)")
        )
        .selectExpr("hydro", "id", "target_time AS time", "actual", "forecast")
    )
