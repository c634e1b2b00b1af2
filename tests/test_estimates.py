"""Tests for approximate and model-based jobs: error bounds, invariants and holdout leakage."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from gridloom.analytics.generation import (
    approx_running_plants,
    simplify_generation_series,
)
from gridloom.analytics.prices import approx_price_quantiles
from gridloom.analytics.scenarios import (
    representative_scenarios,
    scenario_distances,
    scenario_price_pivot,
)
from gridloom.common_sql import WITH_CASE
from gridloom.models import pricing
from gridloom.models.congestion import predict_line_congestion
from gridloom.models.demand import cluster_demand_profiles, forecast_bus_demand
from gridloom.models.kmeans import kmeans
from gridloom.models.pricing import impute_bus_prices
from tests.cases import write_case
from tests.compare import TABLES, assert_same_rows, connect, query


def query_case(case_dir, sql):
    return query(case_dir, f"{WITH_CASE} {sql}")


def copy_case_with_replacement(
    case_dir: str, target_dir: Path, table: str, replacement: str
) -> str:
    """Copy a case, replacing one column of one table, and return the path of the copy."""
    with connect(case_dir) as connection:
        for name in TABLES:
            columns = f"* REPLACE ({replacement})" if name == table else "*"
            connection.sql(f"SELECT {columns} FROM {name}").write_parquet(
                str(target_dir / f"{name}.parquet")
            )
    return str(target_dir)


def test_approximate_quantiles_are_within_rank_error_bound(on_every_case):
    def check(spark, case_dir):
        from_clause = "FROM bus_rows WHERE hydro IS NOT NULL AND cmgbar IS NOT NULL"
        prices = dict(
            query_case(
                case_dir,
                f"SELECT hydro, list(cmgbar) {from_clause} GROUP BY ROLLUP (hydro) HAVING count(*) > 0",
            )
        )
        rows = approx_price_quantiles(spark, case_dir).collect()
        assert_same_rows(
            [row[:2] for row in rows],
            [(hydro, len(values)) for hydro, values in prices.items()],
        )
        for hydro, n, *estimates in rows:
            values = sorted(prices[hydro])
            for probability, estimate in zip((0.05, 0.5, 0.95, 0.99), estimates):
                assert estimate in values
                assert bisect_left(values, estimate) <= (probability + 0.001) * n + 1
                assert bisect_right(values, estimate) >= (probability - 0.001) * n - 1

    on_every_case(check)


def test_approximate_plant_counts_are_within_five_percent(on_every_case):
    def check(spark, case_dir):
        exact = query_case(
            case_dir,
            """SELECT hydro, tipo, count(*), count(DISTINCT id), count(DISTINCT bus_id) FROM plant_rows
            WHERE hydro IS NOT NULL AND id IS NOT NULL AND bus_id <> 0 AND cenpgen > 0 GROUP BY tipo, ROLLUP (hydro)""",
        )
        actual = {
            row[:3]: row[3:] for row in approx_running_plants(spark, case_dir).collect()
        }
        assert actual == {
            row[:3]: pytest.approx(row[3:], rel=0.05, abs=2) for row in exact
        }

    on_every_case(check)


def test_simplified_series_are_within_tolerance_and_have_no_redundant_points(
    on_every_case,
):
    def max_interpolation_error(series, start, end):
        slope = (series[end] - series[start]) / (end - start)
        return max(
            abs(series[start] + slope * (t - start) - y)
            for t, y in series.items()
            if start <= t <= end
        )

    def check(spark, case_dir):
        original_series = defaultdict(dict)
        retained_times = defaultdict(list)
        for hydro, plant, time, output in query_case(
            case_dir, "SELECT hydro, id, time, cenpgen FROM plant_current"
        ):
            if output is not None:
                original_series[hydro, plant][time] = output
        for hydro, plant, time, output in sorted(
            simplify_generation_series(spark, case_dir).collect()
        ):
            assert original_series[hydro, plant][time] == output
            retained_times[hydro, plant].append(time)
        for key, series in original_series.items():
            times = retained_times[key]
            assert (times[0], times[-1]) == (min(series), max(series))
            assert all(
                max_interpolation_error(series, start, end) <= 1 + 1e-6
                for start, end in pairwise(times)
            )
            assert all(
                max_interpolation_error(series, start, end) > 1 - 1e-6
                for start, end in zip(times, times[2:])
            )

    on_every_case(check)


def test_representative_scenarios_match_greedy_reference(on_every_case):
    def check(spark, case_dir):
        prices = defaultdict(dict)
        for hydro, *point, price in query_case(
            case_dir,
            "SELECT hydro, id, time, cmgbar FROM bus_current WHERE cmgbar NOTNULL",
        ):
            prices[hydro][tuple(point)] = price
        scenarios = sorted(prices)
        shared_points = (
            set.intersection(*map(set, prices.values())) if scenarios else set()
        )

        def rms_distance(a, b):
            return (
                sum(
                    (prices[a][point] - prices[b][point]) ** 2
                    for point in shared_points
                )
                / max(len(shared_points), 1)
            ) ** 0.5

        distances = {(a, b): rms_distance(a, b) for a in scenarios for b in scenarios}
        selected = []
        for _ in scenarios[:3]:
            costs = {
                n: sum(min(distances[s, c] for c in [*selected, n]) for s in scenarios)
                for n in scenarios
                if n not in selected
            }
            selected.append(min(costs, key=lambda name: round(costs[name], 9)))
        nearest = {
            s: (
                s
                if s in selected
                else min(sorted(selected), key=lambda c: distances[s, c])
            )
            for s in scenarios
        }
        expected = [
            (s, c, distances[s, c], list(nearest.values()).count(c) / len(scenarios))
            for s, c in nearest.items()
        ]
        assert_same_rows(representative_scenarios(spark, case_dir), expected)

    on_every_case(check)


def test_scenario_comparison_scales_to_thousands_of_scenarios(spark, tmp_path):
    n_scenarios = 2001
    points = ((n, block) for n in range(n_scenarios) for block in (1, 2))
    rows = [
        dict(hidro=f"S{n:04}", id=1, time_block=block, cmgbar=n + block * 1.0)
        for n, block in points
    ]
    case_dir = write_case(tmp_path, bus_results=rows)
    expected_pivot = [
        (1, block, [n + block * 1.0 for n in range(n_scenarios)], n_scenarios)
        for block in (1, 2)
    ]
    assert_same_rows(scenario_price_pivot(spark, case_dir), expected_pivot)

    diff_expr = "int(substring(hydro_b, 2)) - int(substring(hydro_a, 2))"
    is_correct_expr = f"n_points = 2 AND rms_difference = {diff_expr} AND max_difference = {diff_expr} AND abs(correlation - 1) < 1e-9"
    counts = (
        scenario_distances(spark, case_dir)
        .selectExpr("count(*)", f"count_if({is_correct_expr})")
        .first()
    )
    assert tuple(counts) == (n_scenarios * (n_scenarios - 1) // 2,) * 2

    representatives_df = (
        representative_scenarios(spark, case_dir)
        .select("representative", "weight")
        .distinct()
    )
    assert_same_rows(
        representatives_df,
        [(name, 667 / n_scenarios) for name in ("S0333", "S1000", "S1667")],
    )


def assert_clusters_converged(rows, vectors, k):
    assert {row.id for row in rows} == set(vectors)
    clusters = range(min(k, len({tuple(vector) for vector in vectors.values()})))
    assert {row.cluster for row in rows} == set(clusters)
    centroids = [
        np.mean([vectors[row.id] for row in rows if row.cluster == cluster], axis=0)
        for cluster in clusters
    ]
    for row in rows:
        distances = np.linalg.norm(np.array(centroids) - vectors[row.id], axis=1)
        assert row.distance == pytest.approx(distances[row.cluster], abs=1e-8)
        assert row.distance <= distances.min() + 1e-8


def test_demand_profiles_are_assigned_to_nearest_centroid(on_every_case):
    def check(spark, case_dir):
        demands = query_case(
            case_dir,
            """SELECT id, list(demand ORDER BY time)
            FROM (SELECT id, time, avg(dembarp) AS demand FROM bus_current JOIN blocks USING (time) GROUP BY ALL)
            GROUP BY id HAVING count(demand) = (FROM horizon) AND avg(demand) > 0""",
        )
        profiles = {bus: np.array(values) / np.mean(values) for bus, values in demands}
        assert_clusters_converged(
            cluster_demand_profiles(spark, case_dir).collect(), profiles, 4
        )

    on_every_case(check)


def test_kmeans_converges_and_is_independent_of_partitioning(spark):
    blobs = (
        np.random.default_rng(1).normal(size=(60, 2)) + 6 * (np.arange(60) % 3)[:, None]
    )
    points_df = spark.createDataFrame(
        list(enumerate(blobs.tolist())), "id BIGINT, v ARRAY<DOUBLE>"
    )
    runs = [kmeans(points_df.repartition(n), "v", 3).collect() for n in (1, 5)]
    assert_clusters_converged(runs[0], dict(enumerate(blobs)), 3)
    assert_same_rows(*runs)


def test_kmeans_handles_full_year_hourly_profiles(spark):
    vectors = np.random.default_rng(3).random((8, 8760))
    points_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id BIGINT, v ARRAY<DOUBLE>"
    )
    assert_clusters_converged(
        kmeans(points_df, "v", 4).collect(), dict(enumerate(vectors)), 4
    )


def test_kmeans_handles_fewer_distinct_vectors_than_clusters(spark):
    vectors = {1: [1.0], 2: [1.0], 3: [2.0]}
    points_df = spark.createDataFrame(
        list(vectors.items()), "id BIGINT, v ARRAY<DOUBLE>"
    )
    assert_clusters_converged(kmeans(points_df, "v", 4).collect(), vectors, 4)


# Each query returns the keys a model must predict, the ground truth, and a naive baseline to outperform.
FORECAST_BASELINE = """
    SELECT hydro, id, time, dembarp, naive FROM bus_current JOIN (
        SELECT hydro, id, avg(dembarp) AS naive FROM bus_current, horizon WHERE time <= t - 4
        GROUP BY ALL HAVING count(dembarp) >= 8) USING (hydro, id), horizon
    WHERE time > t - 4 AND time <= t AND dembarp IS NOT NULL"""
IMPUTATION_BASELINE = """
    SELECT hydro, id, time, cmgbar, avg(cmgbar) FILTER (row_no % 23 <> 0) OVER (PARTITION BY id)
    FROM (FROM (SELECT DISTINCT hydro FROM bus_current), (SELECT DISTINCT id FROM bus_current), blocks)
    LEFT JOIN bus_current USING (hydro, id, time) QUALIFY cmgbar IS NULL OR row_no % 23 = 0"""
CONGESTION_BASELINE = """
    SELECT hydro, id, time, is_full, avg(is_full::INT) FILTER (hydro <> held_out) OVER ()
    FROM (SELECT *, abs(linflup) >= capacity AS is_full, arg_min(hydro, row_no) OVER () AS held_out
          FROM line_current WHERE linflup IS NOT NULL AND capacity > 0)
    QUALIFY hydro = held_out"""


@pytest.mark.parametrize(
    "job, baseline, power, bound",
    [
        (forecast_bus_demand, FORECAST_BASELINE, 1, 0.3),
        (impute_bus_prices, IMPUTATION_BASELINE, 1, 0.5),
        (predict_line_congestion, CONGESTION_BASELINE, 2, 0.75),
    ],
    ids=["forecast", "imputation", "congestion"],
)
def test_model_predicts_all_targets_and_outperforms_baseline(
    on_every_case, study, job, baseline, power, bound
):
    def total_error(rows):
        return sum(
            abs(actual - predicted) ** power
            for *_, actual, predicted in rows
            if actual is not None
        )

    def check(spark, case_dir):
        model_rows = job(spark, case_dir).collect()
        baseline_rows = query_case(case_dir, baseline)
        assert_same_rows(
            [row[:4] for row in model_rows], [row[:4] for row in baseline_rows]
        )
        assert np.isfinite([row[4] for row in model_rows]).all()
        if case_dir == study:
            assert total_error(model_rows) <= bound * total_error(baseline_rows)

    on_every_case(check)


@pytest.mark.parametrize(
    "job, table, replacement",
    [
        (
            forecast_bus_demand,
            "bus_results",
            "if(time_block > 44, dembarp * 9, dembarp) AS dembarp",
        ),
        (
            impute_bus_prices,
            "bus_results",
            "if(row_no % 23 = 0, cmgbar * 9, cmgbar) AS cmgbar",
        ),
        (
            predict_line_congestion,
            "line_results",
            "if(replace(hidro, ' ', '') = 'Sim2', 9, 1) * linflup AS linflup",
        ),
    ],
    ids=["forecast", "imputation", "congestion"],
)
def test_holdout_values_do_not_leak_into_predictions(
    spark, study, tmp_path, job, table, replacement
):
    before = sorted(job(spark, study).collect())
    after = sorted(
        job(
            spark, copy_case_with_replacement(study, tmp_path, table, replacement)
        ).collect()
    )
    assert [row[3] for row in before] != [row[3] for row in after]
    assert_same_rows(
        [(*row[:3], row[4]) for row in after], [(*row[:3], row[4]) for row in before]
    )


def test_congestion_probability_is_half_without_training_scenarios(spark, tmp_path):
    case_dir = write_case(
        tmp_path,
        line_results=[dict(hidro="A", id=1, time_block=1, linflup=5.0, capacity=5.0)],
    )
    assert_same_rows(predict_line_congestion(spark, case_dir), [("A", 1, 1, True, 0.5)])


def test_imputation_grid_is_distributed_across_partitions(
    configured, tmp_path, monkeypatch
):
    spark = configured({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1m"})
    bus_rows = [dict(hidro="A", id=n, time_block=1, cmgbar=5.0) for n in range(200)]
    case_dir = write_case(
        tmp_path, bus_results=bus_rows, line_results=[dict(time_block=50)]
    )
    captured_dfs, original_latest = [], pricing.latest
    monkeypatch.setattr(
        pricing,
        "latest",
        lambda df, *args: captured_dfs.append(df) or original_latest(df, *args),
    )
    monkeypatch.setattr("gridloom.operators.axes.CELLS_PER_TASK", 500, raising=False)
    assert (
        impute_bus_prices(spark, case_dir).where("actual IS NULL").count() == 200 * 49
    )
    partition_ids_df = (
        captured_dfs[0]
        .where("row_no IS NULL")
        .selectExpr("spark_partition_id() AS task")
    )
    partition_sizes = [
        size for _, size in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 200 * 50 and max(partition_sizes) <= 1500
