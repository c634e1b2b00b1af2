"""Tests that compare chain sums with a brute-force traversal of each chain."""

from collections import Counter
from random import Random

from gridloom.graph.chains import chain_sums
from tests.compare import assert_same_rows


def test_chain_sums_match_brute_force_for_long_chains_cycles_and_hub(spark):
    rng = Random(2)
    successor = {node: node + 1 for node in range(20)} | {
        node: 30 + (node + 4) % 9 for node in range(30, 39)
    }
    successor |= {40: 40, 41: 42, 42: 41, 43: 44, 44: 45, 45: 35} | dict.fromkeys(
        range(50, 90), 17
    )
    successor |= {node: rng.randrange(100, 130) for node in range(100, 130)}
    values = [
        (node, key, rng.randrange(100))
        for node in range(140)
        for key in ("a", None)
        if rng.random() < 0.6
    ]

    expected = Counter()
    for start in range(140):
        visited, node = set(), start
        while node is not None and node not in visited:
            visited.add(node)
            node = successor.get(node)
        for _, key, value in (row for row in values if row[0] in visited):
            expected[start, key] += value

    edges_df = spark.createDataFrame(
        list(successor.items()), "node BIGINT, next BIGINT"
    )
    sums_df = chain_sums(
        edges_df,
        spark.createDataFrame(values, "node BIGINT, key STRING, value BIGINT"),
        ["key"],
    )
    assert_same_rows(
        sums_df, [(*group_key, total) for group_key, total in expected.items()]
    )
