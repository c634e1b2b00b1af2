"""Tests for the quality rules against a pure-Python reference implementation."""

import re
from collections import Counter
from random import Random

import pytest

from gridloom.llm import queries
from gridloom.llm.quality_rules import QualityRule, apply_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    generate_text,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng, fragments = Random(1), [
        "a",
        "b",
        "A",
        "é😀",
        "#|",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        " ",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(300)] + [
        text for _, text in EDGE_CASE_ROWS
    ]
    texts += ["a a a", "a a a a", "a b c\na b c", "la " * 20_000]
    rows_by_id = collect_by_id(apply_quality_rules(create_documents_df(spark, texts)))
    for n, text in enumerate(texts):
        row = rows_by_id[n]
        assert (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        ) == counts(text or "")


def test_report_matches_brute_force(spark, data_dir):
    rows_by_id = collect_by_id(
        queries.check_quality_rules(spark, str(data_dir / "sf0.001"))
    )
    for doc_id, text in queries.read_table(
        spark, data_dir / "sf0.001", "documents", "doc_id", "text"
    ).collect():
        expected = counts(text or "")
        base_failed = expected[0] < 50 or 2 * expected[-1] > expected[0]
        assert rows_by_id[doc_id][1:8] == (
            *expected,
            base_failed,
            not base_failed and not rows_by_id[doc_id].failed_rules,
        )


def test_each_rule_rejects_only_text_that_violates_it(spark):
    lines = [f"the {generate_text(n, 9)}" for n in range(12)]
    valid_text = "\n".join(lines)
    texts_by_rule = {
        "length": lines[0],
        "word_length": valid_text.replace("a", "a" * 20),
        "symbols": valid_text.replace("\n", "##\n"),
        "letterless_words": f"{valid_text} {' '.join(map(str, range(1000, 1050)))}",
        "capitals": valid_text.upper(),
        "stop_words": generate_text(
            0, 100, "ka lo mi ren tu sa ver".replace("lo ", "")
        ),
        "repeated_words": f"{valid_text} {valid_text}".replace("\n", " "),
        "repeated_lines": valid_text
        + "".join(
            f"\n{word}\n{word}\n{word}" for word in "abc def ghi jkl mno".split()
        ),
        "bullet_lines": "\n".join(
            f"-{line}".replace("-the", "-see the") for line in lines
        ),
        "ellipsis_lines": valid_text.replace("\n", "...\n"),
    }
    rows_by_id = collect_by_id(
        apply_quality_rules(
            create_documents_df(spark, [*texts_by_rule.values(), valid_text])
        )
    )
    assert [rows_by_id[n].failed_rules for n in sorted(rows_by_id)] == [
        *([name] for name in texts_by_rule),
        [],
    ]
    assert [n for n, row in rows_by_id.items() if row.kept] == [len(texts_by_rule)]


def test_custom_rule_bounds_are_inclusive(spark):
    result_df = apply_quality_rules(
        create_documents_df(spark, ["a", "a b", "a b c", "a b c d"]),
        [QualityRule("size", "n_words", 2, 3)],
    )
    assert sorted(row.doc_id for row in result_df.where("kept").collect()) == [1, 2]
    with pytest.raises(ValueError, match="unknown measure"):
        QualityRule("typo", "n_wrods")


def test_physical_plan_is_a_projection_of_builtin_functions(spark, odd_corpus):
    result_df = apply_quality_rules(
        spark.read.parquet(f"{odd_corpus}/documents.parquet")
    )
    assert not re.search(
        "Exchange|Python|Arrow|Generate",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
