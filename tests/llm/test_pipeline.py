"""End-to-end pipeline tests on hand-crafted cases. The insults and email address are synthetic."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from gridloom.llm import queries
from gridloom.llm.tokenization import tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, write_corpus


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    texts_by_id = {
        14: f"{generate_text('rude', 60)}. You stupid idiot, I will kill you.",
        17: generate_text("original", 300),
        20: generate_text("original", 300) + " and more",
        23: f"{generate_text('exam', 40)} {generate_text('item', 20)}",
        26: f"{generate_text('letter', 40)} ann@example.org",
    }
    corpus_dir = write_corpus(tmp_path, [*EDGE_CASE_ROWS, *texts_by_id.items()])
    documents_df = queries.read_table(spark, corpus_dir, "documents")
    expected = documents_df.collect()
    stage_df = documents_df
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, ([14], [8, 20], [23], [])
    ):
        stage(spark, stage_df, corpus_dir).write.parquet(str(tmp_path / name))
        stage_df = spark.read.parquet(str(tmp_path / name))
        for doc_id in dropped_ids:
            expected.remove(next(row for row in expected if row.doc_id == doc_id))
        assert stage_df.dtypes == documents_df.dtypes
        expected_reprs = (
            repr(row).replace("ann@example.org", "<EMAIL>", name == "pii")
            for row in expected
        )
        assert sorted(map(repr, stage_df.collect())) == sorted(expected_reprs), name

    chunks = corpus_pipeline.run(spark, corpus_dir).collect()
    assert sum(chunk.start == 0 for chunk in chunks) == len(expected)
    token_bytes = b"".join(
        chunk.tokens
        for chunk in sorted(chunk for chunk in chunks if chunk.doc_id == 26)
    )
    expected_token_ids = (
        Tokenizer.from_file(tokenizer_path(queries.TOKENIZER))
        .encode(f"{generate_text('letter', 40)} <EMAIL>")
        .ids
    )
    assert np.frombuffer(token_bytes, "<u2").tolist() == [*expected_token_ids, 1]


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_redaction_updates_character_count(spark, empty_corpus):
    documents_df = spark.createDataFrame(
        [("to ann@example.org", 18), (None, 3)], "text string, n_chars long"
    )
    redacted_df = corpus_pipeline.redact_personal_data(
        spark, documents_df, empty_corpus
    )
    assert redacted_df.dtypes == documents_df.dtypes
    assert list(map(tuple, redacted_df.collect())) == [("to <EMAIL>", 10), (None, 3)]
