"""Tests for repeated-substring removal and its underlying index against brute-force substring counting."""

import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pytest

from gridloom.llm import queries
from gridloom.llm.anchors import cut_segments
from gridloom.llm.bwt import RunLengthBWT, bounded_lcp, suffix_ranks
from gridloom.llm.repeats import remove_repeats
from tests.llm.corpus import (
    LONG_TEXT,
    collect_by_id,
    create_documents_df,
    generate_text,
    write_corpus,
)


def assert_matches_brute_force(spark, texts, length, **options):
    encoded_texts = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        hash(text[start : start + length])
        for text in encoded_texts
        for start in range(len(text) - length + 1)
    )
    rows_by_id = collect_by_id(
        remove_repeats(create_documents_df(spark, texts), length, **options)
    )
    for n, text in enumerate(encoded_texts):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if substring_counts[hash(text[start : start + length])] > 1:
                removed_mask[start : start + length] = True
        expected_spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        assert [list(span) for span in rows_by_id[n].removed] == expected_spans
        assert (rows_by_id[n].n_bytes, rows_by_id[n].n_removed) == (
            len(text),
            removed_mask.sum(),
        )
        assert (
            rows_by_id[n].kept_bytes
            == np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        )


@pytest.mark.parametrize("alphabet", [1, 2, 5])
def test_interval_expansion_computes_lcp_array(alphabet):
    rng = Random(alphabet)
    for size in range(80):
        symbols = [rng.randint(1, alphabet) for _ in range(size)] * rng.randint(
            1, 3
        ) + [0]
        suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
        ranks = suffix_ranks(np.array(symbols, np.uint16))
        assert np.argsort(ranks).tolist() == suffix_array
        expected_lcp = [
            min(len(commonprefix([symbols[a:], symbols[b:]])), 9)
            for a, b in zip(suffix_array, suffix_array[1:])
        ]
        assert bounded_lcp(
            RunLengthBWT(np.array(symbols, np.uint16), ranks), 9
        ).tolist() == [0, *expected_lcp, 0]


@pytest.mark.parametrize("slack", [0, 1, 5, 12])
def test_identical_substrings_share_an_anchor(slack):
    rng = Random(slack)
    texts = [bytes(rng.choices(b"ab", [9, 1], k=size)) for size in range(0, 300, 7)]
    anchors, starts = {}, []
    for text_index, start, end, anchor, _ in zip(*cut_segments(texts, 20, slack)):
        for offset in range(start, end - 19):
            assert (
                anchors.setdefault(texts[text_index][offset : offset + 20], anchor)
                == anchor
            )
            starts.append((text_index, offset))
    assert starts == [
        (n, offset) for n, text in enumerate(texts) for offset in range(len(text) - 19)
    ]


@pytest.mark.parametrize("max_anchor_strings", [2, 120])
def test_removes_short_repeats_from_low_entropy_text(spark, max_anchor_strings):
    rng = Random(4)
    texts = [
        "".join(rng.choices("abé", [6, 2, 1], k=size)) for size in range(0, 400, 3)
    ] + ["ab" * 9000, None]
    assert_matches_brute_force(spark, texts, 25, max_anchor_strings=max_anchor_strings)


def test_handles_boilerplate_duplicates_and_boundary_lengths(spark):
    notice = generate_text("notice", 110)
    passage = generate_text("passage", 200)
    texts = [
        f"{generate_text(n, n % 70)} {notice} {generate_text(-n - 1, n % 50)}"
        for n in range(300)
    ] + [generate_text("copy", 90)] * 150
    texts += [
        f"<{passage[:399]}>",
        f"[{passage[:399]}]",
        f"<{passage[500:900]}>",
        f"[{passage[500:900]}]",
    ]
    texts += [passage[600:1000][:200], passage[600:1000][200:], "z" * 400, "y" * 401]
    texts += [LONG_TEXT, LONG_TEXT[262_000:262_500], 2 * generate_text("within", 100)]
    assert_matches_brute_force(spark, texts, 400)


def test_clean_text_has_no_partial_utf8_characters(spark):
    cleaned_df = remove_repeats(
        create_documents_df(spark, ["one shared passage é", "two shared passage è"]), 10
    )
    assert sorted(row.clean_text for row in cleaned_df.collect()) == ["one", "two"]


def compute_repeat_masks(
    texts: list[bytes], token_pattern: bytes, ngram_size: int
) -> list[np.ndarray]:
    """Return a byte mask per text marking n-grams of `token_pattern` matches that occur more than once in `texts`."""
    matches_by_doc = [list(re.finditer(token_pattern, text)) for text in texts]
    ngrams_by_doc = [
        [matches[i : i + ngram_size] for i in range(len(matches) - ngram_size + 1)]
        for matches in matches_by_doc
    ]
    spans_by_doc = [
        [
            (hash(tuple(map(re.Match.group, ngram))), ngram[0].start(), ngram[-1].end())
            for ngram in ngrams
        ]
        for ngrams in ngrams_by_doc
    ]
    ngram_counts = Counter(key for spans in spans_by_doc for key, *_ in spans)
    masks = [np.zeros(len(text), bool) for text in texts]
    for mask, spans in zip(masks, spans_by_doc):
        for key, start, end in spans:
            mask[start:end] |= ngram_counts[key] > 1
    return masks


def test_report_counts_long_repeats_and_also_removes_shorter_fifty_word_passages(
    spark, tmp_path
):
    at_threshold = generate_text("fifty", 50, "a be é")
    below_threshold = generate_text("less", 49, "a be é")
    long_passage = generate_text("long", 45, "lengthy wording")
    texts = [
        f"{generate_text(n, 20)} <{n}> {passage} <{n}> end"
        for n, passage in enumerate([at_threshold, below_threshold, long_passage] * 2)
    ]
    texts += [at_threshold.replace(" ", "\n "), generate_text("alone", 90), ""]
    encoded_texts = [text.encode() for text in texts]
    rows_by_id = collect_by_id(
        queries.remove_repeated_passages(
            spark, write_corpus(tmp_path, list(enumerate(texts)))
        )
    )
    for n, (substring_mask, passage_mask) in enumerate(
        zip(
            compute_repeat_masks(encoded_texts, rb"(?s).", 400),
            compute_repeat_masks(encoded_texts, rb"\S+", 50),
        )
    ):
        byte_values = np.frombuffer(encoded_texts[n], np.uint8)
        n_spans = np.diff(substring_mask, prepend=False, append=False).sum() // 2
        kept_bytes = byte_values[~substring_mask].tobytes()
        clean_text = byte_values[~substring_mask & ~passage_mask].tobytes().decode()
        assert rows_by_id[n][1:] == (
            len(byte_values),
            substring_mask.sum(),
            n_spans,
            sha256(kept_bytes).hexdigest(),
            passage_mask.sum(),
            clean_text,
        )
    assert [
        (rows_by_id[n].n_removed > 0, rows_by_id[n].n_passage_bytes > 0)
        for n in range(3)
    ] == [(0, 1), (0, 0), (1, 0)]
