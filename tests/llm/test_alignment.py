"""Test token alignment against a reference implementation that tokenizes full texts. All texts are synthetic."""

from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gridloom.llm import queries
from gridloom.llm.alignment import align_tokens, count_links, score_links
from gridloom.llm.tokenization import tokenizer_path
from gridloom.llm.vocabularies import TokenizerPair, load_tokenizer
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    generate_text,
    write_corpus,
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x00",
    "the",
    "Ünï",
    "'s",
    "12",
    ";",
]
TEXT_FRAGMENTS += [
    "😀",
    "日本",
    "“",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "<|endoftext|>",
    "\ufffd",
    "\ufeff",
    "привет",
]
EDGE_CASE_TEXTS = [
    "".join(Random(seed).choices(TEXT_FRAGMENTS, k=seed % 23)) for seed in range(600)
] + ["a ▁b", "▁", "a ", " ", "a  "]


def files() -> list[str]:
    return [tokenizer_path(name) for name in queries.ALIGNED_TOKENIZERS]


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    a = Tokenizer.from_file(files()[0])
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=files()[1])


def get_aligned_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    a, b = tokenizers()
    a_ids = a.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b.encode(text or "")
    pieces = zip(b_ids, map(b.id_to_piece, b_ids))
    b_bytes = [
        bytes([int(x[1:-1], 16)]) if b.is_byte(n) else x.replace("▁", " ").encode()
        for n, x in pieces
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return []
    # A byte-level token has one character per byte.
    a_ends = {
        end: n
        for n, end in enumerate(
            accumulate(len(a.id_to_token(token)) for token in a_ids), 1
        )
    }
    boundaries = [(0, 0)] + [
        (a_ends[end], n)
        for n, end in enumerate(accumulate(map(len, b_bytes)), 1)
        if end in a_ends
    ]
    return [
        (a_ids[a0:a1], b_ids[b0:b1])
        for (a0, b0), (a1, b1) in zip(boundaries, boundaries[1:])
    ]


def expected_report(rows: list[tuple]) -> list[tuple]:
    documents = [(doc_id, get_aligned_groups(text)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in documents for a, b in groups)
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    report = []
    for doc_id, groups in documents:
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        sizes = (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(groups),
        )
        n_best = sum(counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups)
        count_sum = sum(counts[a[-1], b[-1]] for a, b in groups)
        report.append(
            (
                doc_id,
                *sizes,
                n_best,
                count_sum,
                serialized and sha256(serialized.encode()).hexdigest(),
            )
        )
    return report


def test_report_matches_reference(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *enumerate(EDGE_CASE_TEXTS, 100)]
    assert_same_rows(
        queries.align_tokenizers(spark, write_corpus(tmp_path, rows)),
        expected_report(rows),
    )


def test_report_matches_reference_on_sample_corpus(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    rows = queries.read_table(spark, folder, "documents", "doc_id", "text").collect()
    assert_same_rows(queries.align_tokenizers(spark, folder), expected_report(rows))


def test_word_cache_matches_full_text_encoding_despite_evictions():
    pair, (a, b) = (
        TokenizerPair(*map(load_tokenizer, files()), memory_bytes=3000),
        tokenizers(),
    )
    assert pair.cuts_words
    for start in range(0, len(EDGE_CASE_TEXTS), 50):
        texts = EDGE_CASE_TEXTS[start : start + 50] + [generate_text(start % 3, 60)]
        a_ids, b_ids = pair.encode([text.encode() for text in texts])
        assert a_ids.to_pylist() == [
            a.encode(f" {text}", add_special_tokens=False).ids for text in texts
        ]
        assert b_ids.to_pylist() == b.encode(texts)


def test_groups_contain_ids_from_both_tokenizers(spark):
    texts = ["Unbelievable results 😀", None, "", "a ▁b", generate_text(1, 40)]
    aligned, swapped = (
        collect_by_id(align_tokens(create_documents_df(spark, texts), *paths))
        for paths in (files(), files()[::-1])
    )
    for n, text in enumerate(texts):
        assert [tuple(group) for group in aligned[n].groups] == get_aligned_groups(text)
        assert [
            tuple(group)[::-1] for group in swapped[n].groups
        ] == get_aligned_groups(text)


@pytest.mark.parametrize("texts", [[None, ""], ["▁"], []])
def test_corpus_without_tokens_has_no_links(spark, texts):
    aligned = align_tokens(create_documents_df(spark, texts), *files())
    scored = score_links(aligned, count_links(aligned)).select(
        "n_a", "n_b", "n_links", "n_best", "count_sum"
    )
    assert_same_rows(scored, [(0, 0, 0, 0, 0)] * len(texts))


def test_tied_pairs_are_all_best_and_unseen_pairs_score_zero(spark):
    # One tokenizer has a token for each of these numbers, while the other ends them all with the same digit token.
    counts = count_links(
        align_tokens(
            create_documents_df(spark, ["15", "25", "35", "35", "15"]), *files()
        )
    )
    assert sorted((row["count"], row.is_best) for row in counts.collect()) == [
        (1, False),
        (2, True),
        (2, True),
    ]
    scored = score_links(
        align_tokens(create_documents_df(spark, ["15 25 45"]), *files()), counts
    ).first()
    assert (scored.n_links, scored.n_best, scored.count_sum) == (3, 1, 3)


def test_one_linked_token_is_suffix_of_the_other(spark):
    a_vocab, b_vocab = (load_tokenizer(path).spellings.to_pylist() for path in files())
    for row in count_links(
        align_tokens(create_documents_df(spark, EDGE_CASE_TEXTS), *files())
    ).collect():
        assert a_vocab[row.a_id].endswith(b_vocab[row.b_id]) or b_vocab[
            row.b_id
        ].endswith(a_vocab[row.a_id])
