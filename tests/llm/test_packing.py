"""Tests that tokenization matches the reference tokenizer and that sequence packing round-trips exactly."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridloom import storage
from gridloom.llm import queries, tokenization
from gridloom.llm.packing import pack_sequences
from gridloom.llm.tokenization import Encoder, tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenization, "_CACHE_BITS", 8)
    monkeypatch.setattr(tokenization, "_CACHED_IDS", 9000)
    rng = Random(2)
    fragments = [
        *"aAsStT'’ldre.,!<|>12  \n\tİıſẞßŉÉéΣσ́ \x1c\x85中😀×",
        "<|endoftext|>",
        "'ll",
        "'RE",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(3000)]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str())
    batches = [texts[:1000], *(texts[n : n + 50] for n in range(1000, 3000, 50))]
    encoded = [
        ids
        for batch in batches
        for ids in encoder.encode([text.encode() for text in batch])
    ]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoded] == expected


def test_packed_chunks_reconstruct_document_tokens(spark):
    texts = [generate_text(n, n * n) for n in range(40)] + [
        text for _, text in EDGE_CASE_ROWS
    ]
    chunks = queries.packed(create_documents_df(spark, texts)).collect()
    tokens_by_doc = defaultdict(list)
    for chunk in sorted(chunks):
        ids = np.frombuffer(chunk.tokens, "<u2")
        assert (chunk.start, chunk.length, chunk.offset) == (
            len(tokens_by_doc[chunk.doc_id]),
            len(ids),
            0,
        )
        assert chunk.ids_crc32 == zlib.crc32(ids.astype("<u4").tobytes())
        assert chunk.length <= 2048 and chunk.length.bit_count() == 1
        tokens_by_doc[chunk.doc_id] += ids.tolist()
    encode = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER)).encode
    assert tokens_by_doc == {
        n: [*encode(text or "", add_special_tokens=False).ids, 1]
        for n, text in enumerate(texts)
    }
    assert all(chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id]) for chunk in chunks)

    sorted_chunks = sorted(chunks, key=lambda chunk: chunk.sequence_id)
    assert [chunk.sequence_id for chunk in sorted_chunks] == list(range(len(chunks)))
    assert [chunk.length for chunk in sorted_chunks] == sorted(
        (chunk.length for chunk in chunks), reverse=True
    )


def test_layout_report_matches_packed_output_without_storing_tokens(
    spark, odd_corpus, monkeypatch
):
    expected_df = queries.packed(
        queries.read_table(spark, odd_corpus, "documents")
    ).drop("tokens", "sequence_id")
    stored_columns = []
    original_store = storage._store
    monkeypatch.setattr(
        storage,
        "_store",
        lambda df, path: stored_columns.extend(df.columns) or original_store(df, path),
    )
    layout_df = queries.pack_documents(spark, odd_corpus)
    assert Counter(layout_df.drop("sequence_id").collect()) == Counter(
        expected_df.collect()
    )
    assert sorted(chunk.sequence_id for chunk in layout_df.collect()) == list(
        range(expected_df.count())
    )
    assert stored_columns and not {"tokens", "token_ids"} & set(stored_columns)


def test_chunk_lengths_follow_binary_decomposition(spark):
    rows = [("a", [7] * 21), ("b", [7] * 8), ("c", []), ("d", None)]
    tokens_df = spark.createDataFrame(rows, "name string, ids array<int>")
    packed_df = pack_sequences(
        tokens_df, 8, id_column="name", tokens_column="ids"
    ).select("doc_id", "start", "length")
    assert sorted(map(tuple, packed_df.collect())) == [
        ("a", 0, 8),
        ("a", 8, 8),
        ("a", 16, 4),
        ("a", 20, 1),
        ("b", 0, 8),
    ]
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(tokens_df, 12)
