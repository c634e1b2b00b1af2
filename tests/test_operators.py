"""Tests comparing the generic operators with brute-force results and checking their behaviour under data skew."""

import random
import re
from itertools import accumulate, combinations
from math import asin, cos, radians, sin, sqrt

import numpy as np
import pytest

from gridloom.analytics.audits import suggest_dimension_matches
from gridloom.analytics.audits_sql import NAME_MATCHES
from gridloom.operators.axes import number_scenarios
from gridloom.operators.joins import skew_safe_join
from gridloom.operators.moments import compute_pairwise_statistics
from gridloom.operators.ordering import with_previous, with_row_number, with_running_sum
from gridloom.operators.proximity import find_nearby_pairs
from gridloom.operators.similarity import find_closest_matches
from gridloom.operators.versions import (
    HAS_RESULT_KEY,
    top_n_per_key,
    get_latest_in_groups,
)
from gridloom.sources.case import open_case
from gridloom.sources.layouts import BUS
from tests.compare import assert_same_rows, query


def find_closest_match(word, candidates):
    """Return the smallest (distance, label) within Levenshtein distance 2, using dynamic programming."""
    matches = []
    for candidate, label in candidates:
        if abs(len(word) - len(candidate)) <= 2:
            row = list(range(len(candidate) + 1))
            for i, char in enumerate(word, 1):
                prev_row, row = row, [i]
                for j, candidate_char in enumerate(candidate, 1):
                    row.append(
                        min(
                            prev_row[j] + 1,
                            row[-1] + 1,
                            prev_row[j - 1] + (char != candidate_char),
                        )
                    )
            matches.append((row[-1], label))
    return min((match for match in matches if match[0] <= 2), default=(None, None))


def test_skew_join_splits_hot_key_when_other_side_is_aggregated(configured, capsys):
    spark = configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    ids_df = spark.range(90_000, numPartitions=6)
    facts_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id DIV 100) AS key", "xxhash64(id) AS value"
    )
    result_df = (
        skew_safe_join(facts_df, facts_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .max("count", "value")
    )
    assert max(row["max(count)"] for row in result_df.collect()) > 30_000
    result_df.explain()
    assert re.search(r"Join\(skew=true\)", capsys.readouterr().out)


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        skew_safe_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )


@pytest.mark.parametrize("hot", [False, True])
@pytest.mark.parametrize("order, pick", [("row_no", "max"), ("~row_no", "min")])
def test_deduplication_matches_with_and_without_skew_handling(
    spark, odd_case, hot, order, pick
):
    df = open_case(spark, odd_case).results(BUS).where(HAS_RESULT_KEY)
    sql = f"SELECT id, replace(hidro, ' ', ''), time_block, {pick}(row_no) FROM bus_results GROUP BY ALL"
    expected = [row for row in query(odd_case, sql) if None not in row]
    assert_same_rows(
        get_latest_in_groups(df, ["id"], ["hydro", "time"], ["row_no"], order, hot),
        expected,
    )


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_n_per_key_matches_with_and_without_salting(configured, threshold):
    spark = configured({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    df = spark.range(300).selectExpr("int(id < 2) AS key", "id")
    expected = [(0, 299 - n, n + 1) for n in range(5)] + [(1, 1, 1), (1, 0, 2)]
    assert_same_rows(top_n_per_key(df, ["key"], ["id DESC"], 5, "place"), expected)


def test_ordered_windows_span_partition_boundaries(configured):
    spark = configured(
        {
            "spark.sql.shuffle.partitions": "9",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    groups = {"a": [3], "hot": [n * n - 500 for n in range(200)], "z": list(range(40))}
    df = spark.createDataFrame(
        [(key, n) for key, values in groups.items() for n in values],
        "key STRING, n BIGINT",
    )
    assert_same_rows(
        with_running_sum(df, ["key"], "n", "n", "total"),
        [
            (key, *pair)
            for key, values in groups.items()
            for pair in zip(values, accumulate(values))
        ],
    )
    assert_same_rows(
        with_previous(df, ["key"], "n", ["n"], "before").select("key", "n", "before.n"),
        [
            (key, *pair)
            for key, values in groups.items()
            for pair in zip(values, [None, *values])
        ],
    )
    numbered_df = with_row_number(df.where("key = 'hot'"), [], "n", "place")
    assert_same_rows(
        numbered_df,
        [("hot", n, row_number) for row_number, n in enumerate(groups["hot"], 1)],
    )


def test_scenario_numbering_is_unchanged_above_broadcast_threshold(spark, odd_case):
    case = open_case(spark, odd_case)
    broadcast = number_scenarios(case)
    distributed = number_scenarios(case, few=2)
    assert (
        broadcast.count == distributed.count == 5
        and broadcast.table.dtypes == distributed.table.dtypes
    )
    assert_same_rows(distributed.table, broadcast.table.collect())


def test_nearby_pairs_handles_poles_antimeridian_and_dense_cells(spark):
    rng = random.Random(3)
    points = [
        (-33.4 + rng.uniform(0, 0.3), -70.6 + rng.uniform(0, 0.3)) for _ in range(60)
    ] + [(0.0, 0.0)] * 30
    points += [
        (90 - rng.uniform(0, 0.1), rng.uniform(-180, 180)) for _ in range(20)
    ] + [(5.0, 179.99), (5.0, -180.0)]
    expected = []
    for (a, (lat_a, lon_a)), (b, (lat_b, lon_b)) in combinations(enumerate(points), 2):
        lon_term = (
            cos(radians(lat_a))
            * cos(radians(lat_b))
            * sin(radians(lon_b - lon_a) / 2) ** 2
        )
        expected.append(
            (
                a,
                b,
                2 * 6371 * asin(sqrt(sin(radians(lat_b - lat_a) / 2) ** 2 + lon_term)),
            )
        )
    df = spark.createDataFrame(
        [(n, *point) for n, point in enumerate(points)],
        "id BIGINT, lat DOUBLE, lon DOUBLE",
    )
    assert_same_rows(
        find_nearby_pairs(df, 10, places_per_tile=7),
        [pair for pair in expected if pair[2] <= 10],
    )


@pytest.mark.parametrize("short_word", [40, 5])
def test_closest_matches_by_patterns_and_by_segments(spark, short_word):
    rng = random.Random(4)

    def add_typos(word):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", "a", "ñ", "𝄞"])
                + word[pos + rng.randint(0, 1) :]
            )
        return word

    base_words = [
        "".join(rng.choices("abñ", k=rng.choice([1, 4, 6, 9, 17, 40, 41, 70])))
        for _ in range(50)
    ]
    probes = {add_typos(base_word) for base_word in base_words * 3}
    candidates = [
        (word, f"label {rng.random()}")
        for word in [*base_words[::2], *map(add_typos, base_words)]
    ]
    actual_df = find_closest_matches(
        spark.createDataFrame([(word,) for word in probes], "word STRING"),
        spark.createDataFrame(candidates, "word STRING, label STRING"),
        group=[],
        max_distance=2,
        short_word=short_word,
    )
    expected = {word: find_closest_match(word, candidates) for word in probes}
    assert_same_rows(
        actual_df,
        [
            (word, label, distance)
            for word, (distance, label) in expected.items()
            if label
        ],
    )


def test_name_suggestions_match_brute_force(on_every_case):
    def check(spark, folder):
        audit = query(folder, NAME_MATCHES)
        names = [
            (kind, name, name.replace(" ", "").lower(), status)
            for kind, name, *_, status in audit
        ]
        expected = []
        for kind, name, normalized_name, status in names:
            if status == "unmatched":
                unused = [
                    (entry[2], entry[1])
                    for entry in names
                    if (entry[0], entry[3]) == (kind, "unused")
                ]
                expected.append(
                    (kind, name, *reversed(find_closest_match(normalized_name, unused)))
                )
        assert_same_rows(suggest_dimension_matches(spark, folder), expected)

    on_every_case(check)


@pytest.mark.parametrize("tile", [1, 3, 64])
def test_pairwise_statistics_are_numerically_stable_across_batches_with_large_mean(
    configured, tile
):
    spark = configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    values = (
        np.random.default_rng(2).normal(size=(100, 2)).cumsum(axis=0).round(2) + 1e6
    )
    vectors_df = spark.createDataFrame(
        values.tolist(), "a DOUBLE, b DOUBLE"
    ).selectExpr("array(a, b, 0.1D, NULL) AS v")
    pair_stats = {
        (row.a, row.b): row
        for row in compute_pairwise_statistics(vectors_df, "v", 4, tile).collect()
    }
    assert set(pair_stats) == {(1, 2), (1, 3), (2, 3)}
    assert pair_stats[1, 2].correlation == pytest.approx(
        np.corrcoef(values.T)[0, 1], rel=1e-8
    )
    assert pair_stats[1, 3].correlation is None
