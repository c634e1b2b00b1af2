"""Tests comparing network reports with brute-force results, using default and very small graph partitions."""

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from gridloom import storage
from gridloom.analytics import network, network_sql
from gridloom.common_sql import WITH_CASE, decimal_comma
from gridloom.graph import distances, mixing
from tests.cases import write_case
from tests.compare import assert_matches_sql, assert_same_rows, query


def distances_from(source, edges) -> dict:
    dist, changed = {source: 0}, True
    while changed:
        changed = False
        for a, b, length in edges:
            for node, neighbor in ((a, b), (b, a)):
                if node in dist and dist[node] + length < dist.get(
                    neighbor, float("inf")
                ):
                    dist[neighbor], changed = dist[node] + length, True
    return dist


def grid(folder):
    buses = {
        bus
        for (bus,) in query(folder, "SELECT id FROM bus_results WHERE id IS NOT NULL")
    }
    line_rows = query(
        folder,
        f"SELECT id, bus_a, bus_b, {decimal_comma('x')} FROM line_info ORDER BY row_no",
    )
    lines = {line: rest for line, *rest in line_rows if line is not None}
    return buses, {
        line: (a, b, x)
        for line, (a, b, x) in lines.items()
        if a != b and {a, b} <= buses
    }


def load_snapshots(folder, kind, columns) -> dict:
    snapshots = defaultdict(list)
    for hydro, time, *rest in query(
        folder, f"{WITH_CASE} SELECT hydro, time, {columns} FROM {kind}_current"
    ):
        snapshots[hydro, time].append(rest)
    return snapshots


def islands(folder):
    return query(folder, network_sql.ISLANDS)


def electrical_distances(folder):
    buses, lines = grid(folder)
    origin = min(buses, default=None)
    hops = distances_from(origin, [(a, b, 1) for a, b, _ in lines.values()])
    reactance = distances_from(
        origin,
        [line for line in lines.values() if line[2] is not None and line[2] >= 0],
    )
    return [(bus, hops.get(bus), reactance.get(bus)) for bus in buses]


def critical_lines(folder):
    _, lines = grid(folder)
    rows = []
    for line, (a, b, _) in lines.items():
        other_edges = [(*edge[:2], 0) for other, edge in lines.items() if other != line]
        if b not in distances_from(a, other_edges):
            rows.append(
                (
                    line,
                    a,
                    b,
                    len(distances_from(a, other_edges)),
                    len(distances_from(b, other_edges)),
                )
            )
    return rows


def zones(folder):
    lines = load_snapshots(folder, "line", "bus_a, bus_b, abs(linflup) < capacity")
    rows = []
    for snapshot, buses in load_snapshots(folder, "bus", "id, cmgbar").items():
        prices = dict(buses)
        edges = [
            (a, b, 0)
            for a, b, is_uncongested in lines[snapshot]
            if is_uncongested and a in prices and b in prices
        ]
        while prices:
            zone = {bus: prices.pop(bus) for bus in distances_from(min(prices), edges)}
            valid = [price for price in zone.values() if price is not None]
            rows += [
                (
                    *snapshot,
                    bus,
                    min(zone),
                    len(zone),
                    sum(valid) / len(valid) if valid else None,
                )
                for bus in zone
            ]
    return rows


def hydro_shares(folder):
    plants = load_snapshots(folder, "plant", "bus_id, cenpgen, tipo")
    lines = load_snapshots(folder, "line", "bus_a, bus_b, linflup")
    rows = []
    for snapshot, buses in load_snapshots(folder, "bus", "id").items():
        index = {bus: n for n, (bus,) in enumerate(buses)}
        total_gen = np.zeros(len(index))
        hydro_gen = np.zeros(len(index))
        inflows = np.zeros((len(index), len(index)))
        for bus, output, technology in plants[snapshot]:
            if bus and bus in index and (output or 0) > 0:
                total_gen[index[bus]] += output
                hydro_gen[index[bus]] += output * (technology == "H")
        for a, b, flow in lines[snapshot]:
            if flow and a != b and a in index and b in index:
                inflows[
                    (index[b], index[a]) if flow > 0 else (index[a], index[b])
                ] += abs(flow)
        supply = total_gen + inflows.sum(axis=1)
        # Only buses reachable from hydro generation have a share; restricted to them, the system has a unique solution.
        reachable = hydro_gen > 0
        for _ in index:
            reachable |= inflows @ reachable > 0
        shares = np.zeros(len(index))
        shares[reachable] = np.linalg.solve(
            (np.diag(supply) - inflows)[np.ix_(reachable, reachable)],
            hydro_gen[reachable],
        )
        rows += [
            (*snapshot, bus, float(supply[n]), float(shares[n]))
            for bus, n in index.items()
        ]
    return rows


BRUTE_FORCE = {
    network.network_islands: islands,
    network.electrical_distance: electrical_distances,
    network.critical_lines: critical_lines,
    network.congestion_zones: zones,
    network.trace_hydro_supply: hydro_shares,
}
parametrize_reports = pytest.mark.parametrize(
    "job", BRUTE_FORCE, ids=lambda job: job.__name__
)


@pytest.fixture(scope="module")
def tangled_grid(tmp_path_factory):
    """Write a case with a chain, a hub, meshes, a parallel line and isolated buses, using random bus ids.

    It also has a cycle with a large loop flow and very little generation, and a cycle with no input at all.
    """
    rng = random.Random(5)
    bus_ids = rng.sample(range(1, 1000), 44)
    edges = (
        [(n, n + 1) for n in range(16)]
        + [(16, n) for n in range(17, 30)]
        + [(3, 4), (5, 9), (18, 19), (19, 12)]
    )
    flows = [(a, b, rng.choice([-30.0, -2.5, 7.0, 100.0])) for a, b in edges]
    flows += [
        (32, 33, 9e3),
        (33, 34, 9e3),
        (34, 32, 9e3),
        (36, 37, 5.0),
        (37, 36, 5.0),
        (37, 38, 1.0),
        (38, 39, 2.0),
    ]
    outputs = [(n, rng.choice("HT"), rng.uniform(1, 50)) for n in range(0, 30, 2)]
    outputs += [(32, "H", 0.25), (33, "T", 0.5), (38, "H", 1.0)]
    snapshots = [dict(hidro="A", time_block=block) for block in (1, 2)]
    return write_case(
        tmp_path_factory.mktemp("tangled"),
        bus_results=[
            dict(snapshot, id=bus, cmgbar=rng.choice([None, 10.0, 32.5]))
            for snapshot in snapshots
            for bus in bus_ids
        ],
        plant_results=[
            dict(
                snapshot,
                id=n,
                bus_id=bus_ids[bus_index],
                tipo=technology,
                cenpgen=output,
            )
            for snapshot in snapshots
            for n, (bus_index, technology, output) in enumerate(outputs)
        ],
        line_results=[
            dict(
                snapshot,
                id=n,
                bus_a=bus_ids[a],
                bus_b=bus_ids[b],
                linflup=flow * sign,
                capacity=100.0 + sign,
            )
            for snapshot, sign in zip(snapshots, (1, -1))
            for n, (a, b, flow) in enumerate(flows)
        ],
        line_info=[
            dict(
                id=n,
                bus_a=bus_ids[a],
                bus_b=bus_ids[b],
                x=rng.choice(["0", "1,5", "2", "40", "0,25"]) if n != 20 else "-1",
            )
            for n, (a, b, _) in enumerate(flows)
        ],
    )


@parametrize_reports
def test_report_matches_brute_force(on_every_case, job):
    on_every_case(
        lambda spark, folder: assert_same_rows(
            job(spark, folder), BRUTE_FORCE[job](folder)
        )
    )


@parametrize_reports
@pytest.mark.parametrize("piece_rows", [16, 1000])
def test_report_is_independent_of_partition_size(spark, tangled_grid, job, piece_rows):
    assert_same_rows(
        job(spark, tangled_grid, piece_rows=piece_rows), BRUTE_FORCE[job](tangled_grid)
    )


@pytest.mark.parametrize("piece_rows", [16, 1000])
def test_traces_supply_through_dense_mesh(spark, tmp_path, piece_rows):
    rng = random.Random(6)
    snapshot = dict(hidro="A", time_block=1)
    buses = range(1, 13)
    folder = write_case(
        tmp_path,
        bus_results=[dict(snapshot, id=bus) for bus in buses],
        plant_results=[
            dict(snapshot, id=bus, bus_id=bus, tipo=rng.choice("HT"), cenpgen=900.0)
            for bus in buses[1:]
        ],
        line_results=[
            dict(snapshot, id=n, bus_a=a, bus_b=b, linflup=rng.uniform(-2, 2))
            for n, (a, b) in enumerate(combinations(buses, 2))
        ],
    )
    assert_same_rows(
        network.trace_hydro_supply(spark, folder, piece_rows), hydro_shares(folder)
    )


@parametrize_reports
def test_no_step_sends_entire_graph_to_single_python_task(
    spark, tangled_grid, job, monkeypatch
):
    step_dfs, original_store = [], storage._store
    monkeypatch.setattr(
        storage,
        "_store",
        lambda df, path: step_dfs.append(df) or original_store(df, path),
    )
    step_dfs.append(job(spark, tangled_grid))
    plans = [
        plan
        for df in step_dfs
        if "Arrow" in (plan := df._jdf.queryExecution().executedPlan().toString())
    ]
    assert any("rangepartitioning" in plan for plan in plans)
    for plan in plans:
        assert "SinglePartition" not in plan
        assert set(re.findall(r"FlatMapGroupsInArrow \[(\w*)", plan)) <= {
            "piece",
            "block",
        }


def test_reports_converge_on_long_chain_with_random_ids(spark, tmp_path):
    bus_ids = random.Random(7).sample(range(2, 10**6), 5000)
    snapshot = dict(hidro="A", time_block=1)
    bus_ids[0] = 1
    lines = [
        dict(snapshot, id=n, bus_a=a, bus_b=b, x="2", linflup=1.0)
        for n, (a, b) in enumerate(zip(bus_ids, bus_ids[1:]))
    ]
    plants = [dict(snapshot, id=1, bus_id=1, tipo="H", cenpgen=1.0)]
    buses = [dict(snapshot, id=bus) for bus in bus_ids]
    folder = write_case(
        tmp_path,
        bus_results=buses,
        line_info=lines,
        line_results=lines,
        plant_results=plants,
    )
    distances_df, bridges_df, shares_df = (
        job(spark, folder, piece_rows=1500)
        for job in (
            network.electrical_distance,
            network.critical_lines,
            network.trace_hydro_supply,
        )
    )
    assert_same_rows(distances_df, [(bus, n, 2.0 * n) for n, bus in enumerate(bus_ids)])
    assert_same_rows(
        bridges_df,
        [(n, bus_ids[n], bus_ids[n + 1], n + 1, 4999 - n) for n in range(4999)],
    )
    assert_same_rows(shares_df, [("A", 1, bus, 1.0, 1.0) for bus in bus_ids])


def test_hydro_cascade_traverses_long_chain_ending_in_cycle(spark, tmp_path):
    plants = [
        dict(id=n, serie_hidro_gen=n + 1, serie_hidro_ver=n + 1 + n % 5 // 4)
        for n in range(1, 40)
    ]
    plants[8]["serie_hidro_gen"] = None
    folder = write_case(tmp_path, plant_info=[*plants, dict(id=40, serie_hidro_gen=35)])
    assert_matches_sql(
        network.hydro_cascade(spark, folder), folder, network_sql.DOWNSTREAM_PLANTS
    )


def test_long_chain_with_cycles_and_spurs_converges_in_few_sweeps(spark, monkeypatch):
    sweep_calls = []
    original_sweep = distances._sweep
    rng = random.Random(3)
    monkeypatch.setattr(
        distances,
        "_sweep",
        lambda *args: sweep_calls.append(1) or original_sweep(*args),
    )
    pairs = [(n, n + 1) for n in range(3000)] + [
        pair for n in range(0, 2990, 9) for pair in ((n, n + 5), (n, -1 - n))
    ]
    edges = [(*pair, float(rng.randrange(9))) for pair in pairs]
    edges_df = spark.createDataFrame(edges, "node BIGINT, other BIGINT, length DOUBLE")
    actual_df = distances.shortest_distances(
        edges_df, spark.sql("SELECT 20L AS node"), piece_rows=200
    )
    assert_same_rows(actual_df, distances_from(20, edges).items())
    assert len(sweep_calls) < 10


def test_proportional_shares_has_bounded_shuffle_volume(configured):
    spark = configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    node_keys_df = spark.range(4000).selectExpr("id div 20 AS block", "id % 20 AS node")
    nodes_df = node_keys_df.selectExpr(
        "*", "if(node = 0, 1D, 0D) AS tagged", "if(node = 0, 0D, 1D) AS untagged"
    )
    # Each chain starts and ends at the same node, which is missing from nodes_df.
    flows_df = spark.range(4200).selectExpr("id div 21 AS block", "id % 21 AS other")
    flows_df = flows_df.selectExpr(
        "*", "(other + 1) % 21 AS node", "other + 1D AS amount"
    )
    jvm_context = spark.sparkContext._jsc.sc()

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "sharing")
    try:
        actual = mixing.proportional_shares(nodes_df, flows_df, ["block"]).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(
        actual,
        [(n, block, n + 1.0, 1 / (n + 1)) for n in range(20) for block in range(200)],
    )

    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup("sharing")
        for stage in tracker.getJobInfo(job).stageIds
    }
    attempts = map(
        jvm_context.statusStore().lastStageAttempt, filter(tracker.getStageInfo, stages)
    )
    assert 8200 < sum(attempt.shuffleWriteRecords() for attempt in attempts) < 5 * 8200
