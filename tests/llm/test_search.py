"""Tests for BM25 search against brute-force scoring of every document. All texts are synthetic."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from gridloom.llm import queries, queries_sql
from gridloom.llm import search as searching
from gridloom.llm.ranking import Bm25, QuerySet
from gridloom.llm.search import TERM, build_index, search
from gridloom.llm.signatures import TermCounts, build_signature_blocks
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
)


def extract_terms(text: str | None) -> list[bytes]:
    return re.findall(TERM.encode(), (text or "").encode().lower())


def brute_force(
    documents: list[tuple], items: list[tuple], top_k: int, k1: int = 12, b: int = 25
) -> list[tuple]:
    doc_term_counts = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in documents
        if extract_terms(text)
    ]
    n_documents = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }

    def compute_score(counts: Counter, query_counts: Counter) -> int:
        length_norm = 100 - b + b * counts.total() * n_documents // n_terms
        return sum(
            query_counts[term]
            * idf[term]
            * (10**9 * tf // (1000 * tf + k1 * length_norm))
            for term, tf in counts.items()
        )

    ranked_rows = []
    for item_id, text in set(items):
        query_counts = Counter(extract_terms(text))
        scores = sorted(
            (-compute_score(counts, query_counts), doc_id is None, doc_id)
            for doc_id, counts in doc_term_counts
        )
        ranked_rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(scores[:top_k], 1)
            if neg_score
        ]
    return ranked_rows


def create_search_tables(spark, documents: list[tuple], items: list[tuple]):
    corpus_df = spark.createDataFrame(
        documents, "doc_id long, text string"
    ).repartition(3)
    return corpus_df, spark.createDataFrame(items, "item_id long, text string")


def test_report_matches_reference_sql(spark, data_dir, odd_corpus, empty_corpus):
    for corpus_dir in (str(data_dir / "sf0.01"), odd_corpus, empty_corpus):
        report_df = queries.search_for_benchmark_items(spark, corpus_dir)
        assert_matches_sql(report_df, corpus_dir, queries_sql.TOP_DOCUMENTS_PER_ITEM)


def test_ties_duplicates_and_edge_cases_match_brute_force_across_query_sets(spark):
    rng = Random(3)
    documents = [
        (n, generate_text(n, rng.randint(1, 300), "a be cé D")) for n in range(100, 300)
    ] + EDGE_CASE_ROWS
    documents += [(n, "the same Words, the same") for n in range(1100, 1000, -1)] + [
        (None, "the same Words, the same")
    ]
    items = [(n, generate_text(-n, n, "a be cé d")) for n in range(12)] + [
        (20, "same same WORDS"),
        (20, "same same WORDS"),
    ]
    items += [
        (21, None),
        (22, "unheard"),
        (None, "word"),
        (23, "1234"),
        (23, "çödé ÇÖDÉ"),
        (24, LONG_TEXT),
    ]
    result_df = search(
        *create_search_tables(spark, documents, items), top=7, query_set_bytes=200_000
    )
    assert_same_rows(result_df, brute_force(documents, items, 7))


def test_persisted_index_with_saturated_signatures_supports_custom_scoring(
    spark, tmp_path
):
    documents = [(n, generate_text(n, 5 + n)) for n in range(150)]
    items = [(n, generate_text(-n, 9)) for n in range(1, 9)]
    corpus_df, items_df = create_search_tables(spark, documents, items)
    build_index(corpus_df, bits_per_entry=1).write.parquet(str(tmp_path / "index"))
    result_df = search(
        corpus_df,
        items_df,
        top=3,
        index=spark.read.parquet(str(tmp_path / "index")),
        scoring=Bm25(20, 75),
    )
    assert_same_rows(result_df, brute_force(documents, items, 3, k1=20, b=75))


def test_prunes_most_documents_before_exact_scoring(spark, monkeypatch):
    candidate_counts = []
    original_ranked = searching._ranked

    def spy_ranked(keyed_df, candidates_df, *args):
        candidate_counts.append(
            candidates_df.selectExpr("sum(size(places))").first()[0]
        )
        return original_ranked(keyed_df, candidates_df, *args)

    monkeypatch.setattr(searching, "_ranked", spy_ranked)
    items_df = create_documents_df(
        spark, [generate_text(-n, 25) for n in range(1, 11)]
    ).withColumnRenamed("doc_id", "item_id")
    assert (
        search(
            create_documents_df(
                spark, [generate_text(n, 40 + n % 400) for n in range(3000)]
            ),
            items_df,
            top=5,
        ).count()
        == 50
    )
    assert sum(candidate_counts) < 0.02 * 3000 * 10


@pytest.mark.parametrize("bits_per_entry", [1, 10])
def test_upper_bounds_are_at_least_exact_scores(bits_per_entry):
    texts = [generate_text(n, n * n % 700, "a b c").encode() for n in range(80)] + [
        b"a"
    ] * 1100
    terms = sorted(set(extract_terms(generate_text(0, 200, "a b c d"))))
    term_weights = pa.table(
        {
            "query": np.arange(len(terms)) % 9,
            "term": terms,
            "weight": np.arange(len(terms)) + 1,
        }
    )
    query_set = QuerySet(term_weights, Bm25(), 1180, 25_000)
    indexed_doc_ids = []
    for doc_ids, block in build_signature_blocks(TermCounts(texts), bits_per_entry):
        exact_scores = query_set.scores(
            texts, np.tile(doc_ids, 9), np.repeat(np.arange(9), len(doc_ids))
        )
        assert (query_set.upper_bounds(block).ravel() >= exact_scores).all()
        indexed_doc_ids += doc_ids.tolist()
    assert sorted(indexed_doc_ids) == [n for n, text in enumerate(texts) if text]
