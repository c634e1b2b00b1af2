"""Every operator has a defined result for nulls, empty and huge texts, repeats, clashing names and no rows at all."""

import pytest
from pyspark import TaskContext

from gridloom.llm import queries
from gridloom.llm.alignment import align_tokens
from gridloom.llm.decontamination import find_contamination
from gridloom.llm.extraction import extract_main_text
from gridloom.llm.language_id import fit_language_model, identify_languages
from gridloom.llm.near_duplicates import find_near_duplicates
from gridloom.llm.pii import find_pii
from gridloom.llm.quality_classifier import fit_quality_model, score_quality
from gridloom.llm.quality_rules import apply_quality_rules
from gridloom.llm.repeats import remove_repeats
from gridloom.llm.tokenization import tokenize, tokenizer_path
from gridloom.llm.toxicity import ToxicityModel, score_toxicity
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    DUPLICATE_TEXT,
    create_documents_df,
    generate_text,
)

# What each report says about a null text and about an empty one.
EXPECTED_WITHOUT_TEXT = {
    queries.predict_languages: dict(lang_pred="und", score=0.0, ambiguous=True),
    queries.check_quality_rules: dict(
        n_words=0, word_chars=0, n_repeat_words=0, base_failed=True, kept=False
    ),
    queries.extract_page_texts: dict(text="", n_chars=0),
    queries.classify_quality: dict(score=0.0, predicted=0),
    queries.pack_documents: dict(start=0, length=1, doc_tokens=1),
    queries.find_personal_data: dict(n_email=0, n_card=0, spans=""),
    queries.find_benchmark_passages: dict(
        n_words=0, n_hit=0, n_items=0, contaminated=False
    ),
    queries.classify_toxicity: dict(predicted=0, n_clauses=0),
    queries.remove_repeated_passages: dict(n_bytes=0, n_removed=0, n_spans=0),
    queries.group_near_duplicates: dict(n_shingles=0, kept=True),
    queries.align_tokenizers: dict(
        n_a=0, n_b=0, n_groups=0, n_links=0, n_best=0, count_sum=0, groups_sha256=""
    ),
}
parametrize_reports = pytest.mark.parametrize(
    "report", EXPECTED_WITHOUT_TEXT, ids=lambda report: report.__name__
)

# Each operator, and the input columns that its results replace.
OPERATORS = {
    "languages": (
        lambda rows: identify_languages(rows, fit_language_model(rows)),
        {"Score"},
    ),
    "rules": (apply_quality_rules, {"kept", "n_words"}),
    "extraction": (lambda rows: extract_main_text(rows, html_column="text"), {"text"}),
    "quality": (
        lambda rows: score_quality(rows, fit_quality_model(rows, rows)),
        {"Score", "predicted"},
    ),
    "tokens": (
        lambda rows: tokenize(rows, tokenizer_path(queries.TOKENIZER), 1),
        set(),
    ),
    "pii": (find_pii, {"pii"}),
    "benchmark": (
        lambda rows: find_contamination(rows, rows, item_id_column="doc_id"),
        {"n_words", "contaminated"},
    ),
    "toxicity": (
        lambda rows: score_toxicity(rows, ToxicityModel()),
        {"Score", "predicted"},
    ),
    "repeats": (remove_repeats, set()),
    "alignment": (
        lambda rows: align_tokens(
            rows, *map(tokenizer_path, queries.ALIGNED_TOKENIZERS)
        ),
        {"links"},
    ),
}


@parametrize_reports
def test_report_covers_every_odd_row(spark, odd_corpus, report):
    rows = [
        row.asDict()
        for row in report(spark, odd_corpus)
        .withColumnRenamed("page_id", "doc_id")
        .collect()
    ]
    assert_same_rows(
        [(row["doc_id"],) for row in rows if not row.get("start")],
        [row[:1] for row in EDGE_CASE_ROWS],
    )
    for row in rows:
        assert 0 <= row.get("score", 0) <= 1
        if row["doc_id"] in (1, 2):
            assert {
                name: row[name] for name in EXPECTED_WITHOUT_TEXT[report]
            } == EXPECTED_WITHOUT_TEXT[report]
        if row["doc_id"] == 8 and "n_removed" in row:
            assert row["n_removed"] == len(DUPLICATE_TEXT)


@parametrize_reports
def test_report_on_empty_tables_is_empty(spark, empty_corpus, report):
    assert report(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_carries_other_columns_along(spark, odd_corpus, name):
    operator, replaced = OPERATORS[name]
    documents = queries.read_table(spark, odd_corpus, "documents").where(
        "doc_id IS NULL OR doc_id NOT IN (6, 7)"
    )
    result = operator(documents)
    carried = [f"`{column}`" for column in documents.columns if column not in replaced]
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    assert_same_rows(result.select(*carried), documents.select(*carried).collect())
    assert all(
        row[column.lower()] != "mine" for row in result.collect() for column in replaced
    )


@pytest.mark.parametrize(
    "operator",
    [find_near_duplicates, remove_repeats, queries.packed],
    ids=lambda f: f.__name__,
)
def test_tasks_that_die_halfway_change_no_result(configured, operator):
    def lose_first_attempt(batches):
        for number, batch in enumerate(batches):
            if number == 2 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")
            yield batch

    spark = configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    documents = create_documents_df(
        spark, [f"{generate_text(n % 20, 100)} {n % 3}" for n in range(60)]
    )
    shaky = documents.mapInArrow(lose_first_attempt, documents.schema)
    assert sorted(operator(shaky).collect()) == sorted(operator(documents).collect())
