"""Transmission line loading, congestion and loss reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, try_divide

from gridloom.analytics.prices import get_non_null_prices
from gridloom.operators.entities import (
    get_line_entries,
    get_bus_coordinates,
    join_line_endpoints,
)
from gridloom.operators.joins import skew_safe_join
from gridloom.operators.proximity import find_nearby_pairs
from gridloom.operators.versions import get_latest_results, get_latest_series, latest
from gridloom.sources.case import CaseSource, open_case
from gridloom.sources.layouts import BUS, LINE, LINE_INFO
from gridloom.storage import materialize

# Measured: the line is in service and its flow is non-null. Congested: that flow reaches capacity in either direction.
MEASURED = "linflup IS NOT NULL AND capacity > 0"
CONGESTED = "capacity > 0 AND abs(linflup) >= capacity"
LOADING = "if(capacity > 0, abs(linflup) / capacity, NULL)"


def line_loading_summary(spark: SparkSession, source: CaseSource) -> DataFrame:
    """Summarize each line's loading across all scenarios, with congestion, reverse flow and outage counts."""
    return (
        get_latest_series(
            open_case(spark, source), LINE, "linflup", "capacity", by=["id"]
        )
        .groupBy("id")
        .agg(
            expr(f"count_if({MEASURED}) AS n_measured"),
            expr(f"count_if({CONGESTED}) AS n_congested"),
            expr(
                f"count(DISTINCT if({CONGESTED}, hydro, NULL)) AS congested_scenarios"
            ),
            expr(f"count_if({MEASURED} AND linflup < 0) AS n_reverse"),
            expr("count_if(capacity = 0) AS n_outage"),
            expr(f"avg({LOADING}) AS mean_loading"),
            expr(f"max({LOADING}) AS max_loading"),
        )
    )


def congestion_episodes(spark: SparkSession, source: CaseSource) -> DataFrame:
    """Find runs of consecutive congested time blocks per line and scenario; a missing block or value ends a run."""
    return (
        get_latest_series(open_case(spark, source), LINE, "linflup", "capacity")
        .where(CONGESTED)
        .withColumn(
            "episode",
            expr(
                "bigint(time) - row_number() OVER (PARTITION BY id, hydro ORDER BY time)"
            ),
        )
        .groupBy("hydro", "id", "episode")
        .agg(
            expr("min(time) AS start_time"),
            expr("max(time) AS end_time"),
            expr("count(*) AS n_blocks"),
            expr(f"max({LOADING}) AS peak_loading"),
        )
        .drop("episode")
    )


def congestion_rent(spark: SparkSession, source: CaseSource) -> DataFrame:
    """Compute congestion rent per line and scenario from endpoint price spreads, and count negative-rent blocks."""
    case = open_case(spark, source)
    flows = get_latest_results(case, LINE, "bus_a", "bus_b", "linflue").where(
        "linflue IS NOT NULL"
    )
    return (
        join_line_endpoints(
            flows, get_non_null_prices(case).hint("merge"), "inner", ["time", "hydro"]
        )
        .withColumn("spread", expr("price_b - price_a"))
        .groupBy("hydro", "id")
        .agg(
            expr("count(*) AS n_blocks"),
            expr("round(sum(linflue * spread), 4) AS rent"),
            expr("avg(abs(spread)) AS mean_spread"),
            expr("count_if(linflue * spread < 0) AS n_adverse"),
        )
    )


def losses_by_voltage(spark: SparkSession, source: CaseSource) -> DataFrame:
    """Aggregate transmitted energy and losses by scenario and voltage level, grouping unknown voltages under null."""
    case = open_case(spark, source)
    voltages = latest(get_line_entries(case), ["name"], ["voltage"])
    line_totals = (
        get_latest_series(case, LINE, "name", "linflue", "linpere")
        .where("linflue IS NOT NULL AND linpere IS NOT NULL")
        .groupBy("id", "hydro", "name")
        .agg(expr("sum(abs(linflue)) AS carried"), expr("sum(linpere) AS lost"))
    )
    return (
        skew_safe_join(line_totals, voltages, ["name"], "left")
        .groupBy("hydro", "voltage")
        .agg(
            expr("count(DISTINCT id) AS n_lines"),
            expr("sum(carried) AS energy_carried"),
            expr("sum(lost) AS energy_lost"),
        )
        .withColumn("loss_share", try_divide("energy_lost", "energy_carried"))
    )


def interconnection_candidates(
    spark: SparkSession, source: CaseSource, radius_km: float = 10.0
) -> DataFrame:
    """Find nearby bus pairs with no connecting line in the catalog, along with their mean prices over all rows."""
    case = open_case(spark, source)
    lines = case.table(LINE_INFO).where("bus_a <> bus_b")
    linked_pairs = lines.selectExpr(
        "least(bus_a, bus_b) AS bus_a", "greatest(bus_a, bus_b) AS bus_b"
    ).distinct()
    unlinked_pairs = (
        find_nearby_pairs(materialize(get_bus_coordinates(case)), radius_km)
        .withColumnsRenamed({"id_a": "bus_a", "id_b": "bus_b"})
        .join(linked_pairs, ["bus_a", "bus_b"], "left_anti")
    )
    mean_prices = case.results(BUS).groupBy("id").agg(expr("avg(cmgbar) AS mean_price"))
    return join_line_endpoints(unlinked_pairs, mean_prices, "inner").select(
        "bus_a", "bus_b", "distance_km", "mean_price_a", "mean_price_b"
    )
