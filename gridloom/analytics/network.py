"""Graph analytics for the power grid and hydro cascades.

`piece_rows` limits the size of each graph partition and does not affect results; see `gridloom.graph`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from gridloom.graph.bridges import find_bridges
from gridloom.graph.chains import chain_sums
from gridloom.graph.components import connected_components
from gridloom.graph.distances import shortest_distances
from gridloom.graph.mixing import proportional_shares
from gridloom.graph.pieces import ROWS_PER_PARTITION, between
from gridloom.graph.reachability import transitive_closure
from gridloom.operators.entities import IS_CONNECTED, get_bus_ids
from gridloom.operators.joins import skew_safe_join, union_by_name
from gridloom.operators.versions import (
    HAS_RESULT_KEY,
    RESULT_KEY,
    deduplicate_results,
    get_latest_results,
    latest,
)
from gridloom.sources.case import Case, CaseSource, open_case
from gridloom.sources.layouts import BUS, LINE, LINE_INFO, PLANT, PLANT_INFO
from gridloom.storage import materialize, materialize_measuring

_SNAPSHOT = ["time", "hydro"]


def _catalogued_lines(case: Case, buses: DataFrame) -> DataFrame:
    """Return each line's latest catalog row as an `edge` with reactance `x`, if it connects two distinct buses."""
    entries = latest(
        case.cleaned(LINE_INFO).where("id IS NOT NULL"), ["id"], ["bus_a", "bus_b", "x"]
    )
    edges = entries.where("bus_a <> bus_b").selectExpr(
        "id AS edge", "bus_a AS node", "bus_b AS other", "x"
    )
    return between(edges, buses, ())


def _buses(case: Case) -> DataFrame:
    return get_bus_ids(case).withColumnRenamed("id", "node")


def network_islands(
    spark: SparkSession, source: CaseSource, piece_rows: int = ROWS_PER_PARTITION
) -> DataFrame:
    """Find the catalog grid's islands (connected components), labelled by lowest bus id, with bus and line counts."""
    case = open_case(spark, source)
    buses = materialize(_buses(case))
    lines = materialize(_catalogued_lines(case, buses))
    nodes = (
        union_by_name([buses, lines])
        .groupBy("node")
        .agg(expr("1L AS n_buses"), expr("count(edge) AS n_lines"))
    )
    islands = connected_components(
        nodes, lines.select("node", "other"), piece_rows=piece_rows
    )
    return islands.selectExpr("node AS id", "component AS island", "n_buses", "n_lines")


def congestion_zones(
    spark: SparkSession, source: CaseSource, piece_rows: int = ROWS_PER_PARTITION
) -> DataFrame:
    """Split the grid into price zones separated by congested or open lines, for each scenario and block."""
    case = open_case(spark, source)
    buses = get_latest_results(case, BUS, "cmgbar").selectExpr(
        *_SNAPSHOT,
        "id AS node",
        "1L AS n_buses",
        "bigint(cmgbar IS NOT NULL) AS n_priced",
        "coalesce(cmgbar, 0) AS prices",
    )
    edges = (
        get_latest_results(case, LINE, "bus_a", "bus_b", "linflup", "capacity")
        .where("abs(linflup) < capacity")
        .selectExpr(*_SNAPSHOT, "bus_a AS node", "bus_b AS other")
    )
    buses = materialize(buses)
    return connected_components(
        buses, between(edges, buses, _SNAPSHOT), _SNAPSHOT, piece_rows
    ).selectExpr(
        "hydro",
        "time",
        "node AS id",
        "component AS zone",
        "n_buses",
        "try_divide(prices, n_priced) AS zone_price",
    )


def electrical_distance(
    spark: SparkSession,
    source: CaseSource,
    origin: int | None = None,
    piece_rows: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Compute the shortest-path distance from `origin` (default: lowest bus id) to each bus, in hops and in reactance.

    Lines with a null or negative reactance only count towards hops. The distance is null for unreachable buses.
    """
    case = open_case(spark, source)
    buses, min_bus_id = materialize_measuring(_buses(case), "min(node)")
    lines = _catalogued_lines(case, buses)
    edges = lines.selectExpr(
        "node", "other", "stack(2, 'hops', 1D, 'reactance', x) AS (metric, length)"
    )
    sources = buses.where(col("node") == (min_bus_id if origin is None else origin))
    sources = sources.selectExpr(
        "node", "explode(array('hops', 'reactance')) AS metric"
    )
    distances = shortest_distances(
        edges.where("length >= 0"), sources, ["metric"], piece_rows
    )
    return (
        union_by_name([buses, distances])
        .groupBy("node")
        .agg(
            expr("int(min(distance) FILTER (WHERE metric = 'hops')) AS hops"),
            expr("min(distance) FILTER (WHERE metric = 'reactance') AS reactance"),
        )
        .withColumnRenamed("node", "id")
    )


def critical_lines(
    spark: SparkSession, source: CaseSource, piece_rows: int = ROWS_PER_PARTITION
) -> DataFrame:
    """Find bridges (lines whose individual outage would split the grid) and the number of buses on each side."""
    case = open_case(spark, source)
    return find_bridges(_catalogued_lines(case, _buses(case)), piece_rows).selectExpr(
        "edge AS id",
        "node AS bus_a",
        "other AS bus_b",
        "node_side AS buses_a",
        "other_side AS buses_b",
    )


def hydro_cascade(spark: SparkSession, source: CaseSource) -> DataFrame:
    """List each plant's downstream plants, with the minimum hop count and whether a turbine-only path exists."""
    catalog = open_case(spark, source).table(PLANT_INFO).where("id <> 0")
    plants = latest(catalog, ["id"], ["serie_hidro_gen", "serie_hidro_ver"])
    # Compute the transitive closure of two graphs at once: all waterways, and turbine outflows only.
    edges = plants.selectExpr(
        "id AS source",
        "stack(3, false, serie_hidro_gen, false, serie_hidro_ver, true, serie_hidro_gen) AS (turbines_only, target)",
    )
    edges = skew_safe_join(
        edges, plants.selectExpr("id AS target"), ["target"], "left_semi"
    )
    return (
        transitive_closure(edges, ["turbines_only"])
        .groupBy("source", "target")
        .agg(
            expr("min(steps) AS n_links"), expr("bool_or(turbines_only) AS by_turbines")
        )
        .withColumnsRenamed({"source": "id", "target": "downstream_id"})
    )


def cascade_water_value(spark: SparkSession, source: CaseSource) -> DataFrame:
    """Compute the total cascade revenue per unit of water released at each hydro plant, by scenario and block.

    The downstream path follows turbine outflows through plants of any type; `n_plants` counts the plants on it.
    A plant is priced if it has an efficiency and its bus has a marginal cost. Over the priced plants, `power_per_unit`
    sums efficiency and `water_value` sums efficiency times price. Blocks with no priced plant on the path are excluded.
    """
    case = open_case(spark, source)
    catalog = (
        case.cleaned(PLANT_INFO)
        .where("id <> 0")
        .withColumn("is_hydro", expr("cen_type = 'H'"))
    )
    plants = latest(
        catalog, ["id"], ["is_hydro", "effinciency", "bus_id", "serie_hidro_gen"]
    )
    plants = materialize(
        plants.withColumnsRenamed({"id": "node", "serie_hidro_gen": "next"})
    )
    edges = skew_safe_join(
        plants.select("node", "next"),
        plants.selectExpr("node AS next"),
        ["next"],
        "left_semi",
    )
    # A plant can only be on a path if it is a hydro plant or has an incoming edge.
    member_ids = union_by_name(
        [plants.where("is_hydro").select("node"), edges.selectExpr("next AS node")]
    ).distinct()
    members = plants.join(member_ids, "node")

    prices = (
        get_latest_results(case, BUS, "cmgbar")
        .where("cmgbar IS NOT NULL")
        .withColumnRenamed("id", "bus_id")
    )
    revenues = skew_safe_join(
        members.where(f"effinciency IS NOT NULL AND {IS_CONNECTED}"), prices, ["bus_id"]
    ).selectExpr(
        *("node", "hydro", "time"),
        *(
            "1L AS n_priced",
            "effinciency AS power_per_unit",
            "effinciency * cmgbar AS water_value",
        ),
    )
    # Add one row per plant with a null scenario and block to compute path lengths in the same passes.
    sums = chain_sums(
        edges,
        union_by_name([revenues, members.selectExpr("node", "1L AS n_priced")]),
        ["hydro", "time"],
    )
    path_lengths = sums.where("hydro IS NULL").selectExpr(
        "node", "n_priced AS n_plants"
    )
    hydro_plants = path_lengths.join(plants.where("is_hydro"), "node", "left_semi")
    return skew_safe_join(
        sums.where("hydro IS NOT NULL"), hydro_plants, ["node"]
    ).selectExpr(
        "node AS id",
        "hydro",
        "time",
        "n_plants",
        "n_priced",
        "power_per_unit",
        "water_value",
    )


def trace_hydro_supply(
    spark: SparkSession, source: CaseSource, piece_rows: int = ROWS_PER_PARTITION
) -> DataFrame:
    """Trace line flows to compute the hydro share of each bus's supply, by scenario and block."""
    case = open_case(spark, source)
    plants = case.results(PLANT).withColumn("is_hydro", expr("tipo <=> 'H'"))
    generation = (
        deduplicate_results(plants, "bus_id", "cenpgen", "is_hydro")
        .where(f"{IS_CONNECTED} AND cenpgen > 0")
        .selectExpr("bus_id AS id", *_SNAPSHOT, "cenpgen", "is_hydro")
    )
    buses = (
        union_by_name(
            [case.results(BUS).where(HAS_RESULT_KEY).select(*RESULT_KEY), generation]
        )
        .groupBy(*RESULT_KEY)
        .agg(
            expr("bool_or(cenpgen IS NULL) AS is_reported"),
            expr("sum(if(is_hydro, cenpgen, 0)) AS tagged"),
            expr("sum(if(NOT is_hydro, cenpgen, 0)) AS untagged"),
        )
        .where("is_reported")
        .selectExpr(*_SNAPSHOT, "id AS node", "tagged", "untagged")
    )
    flows = (
        get_latest_results(case, LINE, "bus_a", "bus_b", "linflup")
        .where("linflup <> 0")
        .selectExpr(
            *_SNAPSHOT,
            "if(linflup > 0, bus_b, bus_a) AS node",
            "if(linflup > 0, bus_a, bus_b) AS other",
            "abs(linflup) AS amount",
        )
    )
    return proportional_shares(buses, flows, _SNAPSHOT, piece_rows).selectExpr(
        "hydro", "time", "node AS id", "supply", "share AS hydro_share"
    )
