"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from gridloom.llm import near_duplicates, queries
from gridloom.llm.minhash import MinHash
from gridloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from gridloom.llm.prefix_filter import assign_blocking_keys
from gridloom.llm.sieve import apply_bloom_filter
from gridloom.llm.stars import find_star_components
from tests.compare import assert_same_rows
from tests.llm.corpus import create_documents_df, generate_text


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def label_connected_components(n_nodes, edges):
    labels = np.arange(n_nodes)
    for a, b in edges:
        labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
    return labels.tolist()


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    "width, percent, block_size", [(3, 85, 256), (3, 85, 8), (5, 80, 20)]
)
def test_groups_match_brute_force(spark, width, percent, block_size):
    rng = Random(5)
    chain = [generate_text("chain", 100)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    texts = (
        [
            apply_random_edits(generate_text("crowd", 120), n % 6, rng)
            for n in range(150)
        ]
        + chain
        + [generate_text("copy", 50)] * 100
    )
    texts += [generate_text(n, 30) for n in range(30)] + [
        "a b",
        "A\tB ",
        "a",
        "É",
        "é",
        "",
        "",
        None,
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        create_documents_df(spark, texts),
        MinHash(width, percent / 100),
        block_size=block_size,
    )
    assert_same_rows(result_df, brute_force(texts, width, percent))


def test_skips_pairwise_comparison_for_texts_sharing_only_boilerplate(
    spark, monkeypatch
):
    compared_nodes = set()
    original_block_pairs = near_duplicates._block_pairs

    def spy_block_pairs(members_df, *args):
        compared_nodes.update(row.node for row in members_df.collect())
        return original_block_pairs(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_block_pairs", spy_block_pairs)
    texts = [
        f"{generate_text('template', 150)} {generate_text(n, 50)}" for n in range(400)
    ]
    result_df = find_near_duplicates(
        create_documents_df(spark, [*texts, texts[7] + " again"]),
        MinHash(3, 0.85),
        block_size=16,
    )
    assert_same_rows(
        result_df.where("NOT kept").select("doc_id", "component_id"), [(400, 7)]
    )
    assert len(compared_nodes) == 2


def brute_force(texts, width, percent):
    shingle_sets = [shingles(text, width) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    return [
        (n, len(shingle_sets[n]), label, n == label)
        for n, label in enumerate(label_connected_components(len(texts), edges))
    ]


@pytest.mark.parametrize(
    "width, percent, bridged", [(3, 85, False), (5, 80, False), (3, 85, True)]
)
def test_skips_pairwise_comparison_between_large_similar_clusters(
    spark, monkeypatch, width, percent, bridged
):
    block_pair_counts = []
    original_block_pairs = near_duplicates._block_pairs

    def spy_block_pairs(*args):
        block_pair_counts.append(
            (block_pairs_df := original_block_pairs(*args)).count()
        )
        return block_pairs_df

    monkeypatch.setattr(near_duplicates, "_block_pairs", spy_block_pairs)
    rng = Random(4)
    prefix = generate_text("template", 165)
    suffixes = [generate_text(name, 35).split() for name in ("old", "new")]
    texts = [
        apply_random_edits(" ".join([prefix, *suffix]), 1, rng)
        for suffix in suffixes
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(" ".join([prefix, *suffix]), 24 // width, rng)
        for suffix in suffixes
    ]
    texts += [
        " ".join([prefix, *suffixes[0][:split_at], *suffixes[1][split_at:]])
        for split_at in (9, 18, 27)
        if bridged
    ]
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), MinHash(width, percent / 100), block_size=8
    )
    expected = brute_force(texts, width, percent)
    assert_same_rows(result_df, expected)
    assert (expected[150][2] == 0) == bridged
    assert sum(block_pair_counts) < 8 * len(texts)


def test_report_matches_brute_force(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.001")
    texts = [
        row.text
        for row in queries.read_table(spark, corpus_dir, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    assert_same_rows(
        queries.group_near_duplicates(spark, corpus_dir), brute_force(texts, 3, 85)
    )


def test_similar_nodes_with_different_labels_share_a_blocking_key(spark):
    rng, minhash = Random(9), MinHash(1, 0.7)
    word_sets = [
        set(rng.sample("abcdefghijklmnop", rng.randint(3, 14))) for _ in range(120)
    ]
    rows = [
        (node, node % 40, node % 40, " ".join(words))
        for node, words in enumerate(word_sets)
    ]
    keys_df = assign_blocking_keys(
        spark.createDataFrame(rows, "node long, label long, weight long, text string"),
        minhash,
    )
    keys_by_node = dict(keys_df.groupBy("node").agg({"host": "collect_set"}).collect())
    for a, b in combinations(range(120), 2):
        if a % 40 != b % 40 and 10 * len(word_sets[a] & word_sets[b]) >= 7 * len(
            word_sets[a] | word_sets[b]
        ):
            assert set(keys_by_node[a]) & set(keys_by_node[b])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_ids = {
        row.id
        for row in apply_bloom_filter(
            spark.range(20_000), spark.range(0, 20_000, 10), 2000, "id"
        ).collect()
    }
    assert matched_ids >= set(range(0, 20_000, 10)) and len(matched_ids) < 2400


def test_similarity_threshold_is_inclusive():
    words = [f"w{n}".encode() for n in range(100)]
    for size, should_link in ((85, True), (84, False)):
        labels = MinHash(1, 0.85).link(
            [b" ".join(words), b" ".join(words[:size])], np.array([0, 1])
        )
        assert (labels[1] == 0) == should_link


def test_signatures_estimate_jaccard_similarity():
    minhash = MinHash(width=1)
    words = [f"w{n}".encode() for n in range(30_000)]
    pairs = [
        [b" ".join(words[n : n + 90]), b" ".join(words[n + 10 : n + 100])]
        for n in range(0, 30_000, 100)
    ]
    estimates = [
        np.equal(*minhash.signatures(minhash.shingle_sets(pair))).mean()
        for pair in pairs
    ]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.std(estimates) == pytest.approx(
        (0.8 * 0.2 / minhash.n_hashes) ** 0.5, rel=0.2
    )


def test_finds_connected_components_in_path_and_star_graphs(spark):
    nodes = Random(6).sample(range(400), 400)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *((nodes[200], neighbor) for neighbor in nodes[200:350]),
    ]
    labels = label_connected_components(400, edges)
    result_df = find_star_components(
        spark.createDataFrame([*edges, *edges[:9], (1, None)], "a long, b long")
    )
    assert_same_rows(
        result_df, [(node, label) for node, label in enumerate(labels) if node != label]
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (None, text),
        (5, text + " more"),
        (3, text),
        (3, text),
        (3, other_text),
        (7, ""),
        (8, ""),
        (8, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    assert_same_rows(deduplicated_df, [(3, text), (3, other_text), (7, ""), (8, "")])
