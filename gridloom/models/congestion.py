"""A model for predicting transmission line congestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from gridloom.analytics.transmission import CONGESTED, MEASURED
from gridloom.models.demand import BLOCKS_PER_CYCLE
from gridloom.operators.joins import skew_safe_join
from gridloom.operators.versions import get_latest_results
from gridloom.sources.case import CaseSource, open_case
from gridloom.sources.layouts import LINE
from gridloom.storage import materialize

# The pseudo-count given to a coarser rate when it is used as the prior for the next finer one.
_PRIOR_WEIGHT = 6


def predict_line_congestion(
    spark: SparkSession, source: CaseSource, cycle: int = BLOCKS_PER_CYCLE
) -> DataFrame:
    """Predict the congestion probability per line and block of the first scenario, training on the other scenarios.

    The estimate uses a hierarchy of congestion rates, each shrunk towards the previous level: grid-wide,
    per line, per line and phase of the block cycle, and per line and block.
    """
    outcomes = materialize(
        get_latest_results(
            open_case(spark, source), LINE, "row_no", "linflup", "capacity"
        )
        .where(MEASURED)
        .selectExpr("id", "time", "hydro", "row_no", f"{CONGESTED} AS congested")
    )
    totals = (
        outcomes.groupBy("hydro")
        .agg(
            expr("min(row_no) AS first_row_no"),
            expr("count(*) AS seen"),
            expr("count_if(congested) AS full"),
        )
        .selectExpr(
            "min_by(hydro, first_row_no) AS held_out",
            "coalesce(sum(seen) - min_by(seen, first_row_no), 0) AS seen",
            "coalesce(sum(full) - min_by(full, first_row_no), 0) AS full",
        )
        .first()
    )

    def smooth_rate(prior: str, partition_by: str = "") -> str:
        n_congested, n_observed = (
            f"sum({name}) OVER (PARTITION BY {partition_by})" if partition_by else name
            for name in ("full", "seen")
        )
        return f"(({n_congested} + {_PRIOR_WEIGHT} * {prior}) / ({n_observed} + {_PRIOR_WEIGHT}))"

    grid_rate = f"{(totals.full + 1) / (totals.seen + 2)}D"
    held_out_scenario = lit(totals.held_out).cast("string")
    block_stats = (
        outcomes.withColumn("is_held_out", col("hydro") == held_out_scenario)
        .groupBy("id", "time", expr(f"pmod(time, {cycle}) AS phase"))
        .agg(
            expr("count_if(NOT is_held_out) AS seen"),
            expr("count_if(NOT is_held_out AND congested) AS full"),
            expr("max(congested) FILTER (WHERE is_held_out) AS outcome"),
        )
    )
    phase_rates = (
        block_stats.groupBy("id", "phase")
        .agg(expr("sum(seen) AS seen"), expr("sum(full) AS full"))
        .selectExpr(
            "id", "phase", f"{smooth_rate(smooth_rate(grid_rate, 'id'))} AS phase_rate"
        )
    )
    return (
        skew_safe_join(
            block_stats.where("outcome IS NOT NULL"), phase_rates, ["id", "phase"]
        )
        .withColumn("hydro", held_out_scenario)
        .selectExpr(
            "hydro",
            "id",
            "time",
            "outcome AS congested",
            f"{smooth_rate('phase_rate')} AS probability",
        )
    )
