"""Test language identification and the quality classifier on held-out text."""

import codecs
import math
import shutil
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from gridloom.llm import queries
from gridloom.llm.language_id import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    ngram_profiles,
    identify_languages,
)
from gridloom.llm.quality_classifier import (
    UnlabelledFeatures,
    fit_quality_model,
    score_quality,
    text_features,
)
from gridloom.llm.sampling import sample_by_label
from tests.compare import assert_same_rows
from tests.llm.corpus import collect_by_id, create_documents_df, generate_text


def generate_syllables(language: int) -> str:
    rng = Random(language)
    return " ".join(
        rng.choice("bdfgklmnprstvzжλ") + rng.choice("aeiouäé") for _ in range(14)
    )


@pytest.mark.parametrize("n_languages", [2, 3, 4, 6, 7, 9, 40])
def test_codewords_differ_in_at_least_half_of_their_bits(n_languages):
    codewords = build_codewords(n_languages)
    assert all(
        2 * (a != b).sum() >= codewords.shape[1] for a, b in combinations(codewords, 2)
    )
    assert (np.abs(codewords.sum(axis=0)) < n_languages).all()


def test_decoding_corrects_bit_errors():
    codewords = build_codewords(9)
    model = LanguageModel(
        list("abcdefghi"),
        codewords,
        np.zeros(0),
        np.full(codewords.shape, 1 / codewords.shape[1]),
    )
    margins = 4 * codewords
    margins[:, [1, 5, 11]] *= -1
    assert model.chances(margins).argmax(axis=1).tolist() == list(range(9))


def test_identifies_nine_languages_and_flags_mixed_text_as_ambiguous(spark):
    texts = [
        generate_text(n, 5 + n % 60, generate_syllables(n % 9)) for n in range(900)
    ]
    documents = create_documents_df(spark, texts).selectExpr(
        "*", "string(doc_id % 9) AS lang"
    )
    model = fit_language_model(documents.where("doc_id < 720"), max_training_rows=500)
    predictions = identify_languages(documents.where("doc_id >= 720"), model).collect()
    assert (
        np.mean(
            [row.lang == row.lang_pred and not row.ambiguous for row in predictions]
        )
        > 0.97
    )

    mixed_texts = [
        f"{generate_text(0, n, generate_syllables(1))} {generate_text(0, 200 - n, generate_syllables(2))}"
        for n in range(0, 201, 4)
    ]
    mixed_predictions = collect_by_id(
        identify_languages(create_documents_df(spark, mixed_texts), model)
    )
    assert (mixed_predictions[0].lang_pred, mixed_predictions[50].lang_pred) == (
        "2",
        "1",
    )
    assert any(
        row.ambiguous and {row.lang_pred, row.runner_up} == {"1", "2"}
        for row in mixed_predictions.values()
    )


def test_decoding_matches_reference_and_breaks_ties_by_language_order(spark):
    rng = np.random.default_rng(0)
    codewords = build_codewords(4)
    texts = [generate_text(n, 3 + n) for n in range(20)]
    model = LanguageModel(
        list("abcd"),
        codewords,
        rng.normal(size=(8192, 7)),
        rng.dirichlet(np.ones(7), 4),
    )
    actual = collect_by_id(identify_languages(create_documents_df(spark, texts), model))
    for n, text in enumerate(texts):
        margins = [
            math.sumprod(ngram_profiles([text.encode()])[0], bit_weights)
            for bit_weights in model.weights.T
        ]
        losses = [
            [math.log1p(math.exp(-bit * margin)) for bit, margin in zip(bits, margins)]
            for bits in codewords
        ]
        odds = [
            math.exp(-2 * math.sumprod(loss_weights, loss))
            for loss_weights, loss in zip(model.trust, losses)
        ]
        assert (actual[n].lang_pred, actual[n].score) == (
            "abcd"[np.argmax(odds)],
            pytest.approx(max(odds) / sum(odds)),
        )

    tied_model = LanguageModel(
        ["a", "b"], build_codewords(2), np.zeros((8192, 1)), np.ones((2, 1))
    )
    assert identify_languages(create_documents_df(spark, ["word"]), tied_model).first()[
        2:
    ] == ("a", 0.5, "b", True)


def test_risk_uses_all_unlabelled_texts_and_scores_match_reference(spark, monkeypatch):
    mean_results = []
    original_mean = UnlabelledFeatures.mean
    monkeypatch.setattr(
        UnlabelledFeatures,
        "mean",
        lambda *args: mean_results.append(result := original_mean(*args)) or result,
    )
    texts = [
        generate_text(n, 60) if n % 2 else generate_text(n, 60).upper()
        for n in range(900)
    ]
    documents = create_documents_df(spark, [*texts, None])
    model = fit_quality_model(
        documents, documents.where("doc_id % 2 = 1"), max_training_rows=200
    )
    assert {n_rows for _, n_rows in mean_results} == {900}

    scored = collect_by_id(score_quality(documents, model))
    for n, text in enumerate(texts[:40]):
        z_scores = (
            text_features([text.encode()], model.surprises)[0] - model.centre
        ) / model.spread
        margin = math.sumprod(
            model.weights,
            [1, *(math.log1p(max(z - 1, 0)) for z in (*z_scores, *-z_scores))],
        )
        assert (scored[n].score, scored[n].predicted) == (
            pytest.approx(1 / (1 + math.exp(-margin))),
            n % 2,
        )


def test_single_language_model_predicts_its_language_or_undetermined(spark):
    documents = create_documents_df(spark, ["one", "two words", "3"]).selectExpr(
        "*", "'xx' AS lang"
    )
    predictions = identify_languages(documents, fit_language_model(documents)).orderBy(
        "doc_id"
    )
    assert [(row.lang_pred, row.score) for row in predictions.collect()] == [
        ("xx", 1),
        ("xx", 1),
        ("und", 0),
    ]


@pytest.mark.parametrize("good_share", [0.4, 0.8])
def test_detects_low_quality_text_without_negative_labels(spark, good_share):
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "## "),
        lambda text: " ".join(text.split()[:4] * 30),
    ]
    corruptions.append(lambda text: codecs.encode(text, "rot13"))
    texts = [generate_text(n, 40 + n % 200) for n in range(2000)]
    is_positive = [n % 10 < 10 * good_share for n in range(2000)]
    documents = create_documents_df(
        spark,
        [
            text if is_positive[n] else corruptions[n // 10 % 4](text)
            for n, text in enumerate(texts)
        ],
    )
    train_df = documents.where("doc_id < 1500")
    model = fit_quality_model(
        train_df, train_df.where(f"doc_id % 10 < {10 * good_share} AND doc_id < 700")
    )
    scored = score_quality(documents.where("doc_id >= 1500"), model).collect()
    assert model.prior == pytest.approx(good_share, abs=0.06)
    assert np.mean([row.predicted == is_positive[row.doc_id] for row in scored]) > 0.98


def test_samples_are_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "id", "if(id < 20, 'rare', if(id % 4 = 0, 'some', 'most')) AS label"
    )
    samples = [
        sorted(sample_by_label(df.repartition(n), "id", 300)[0].collect())
        for n in (1, 7)
    ]
    label_counts = {
        label: sum(row.label == label for row in samples[0])
        for label in ("rare", "some", "most")
    }
    assert samples[0] == samples[1] and len(samples[0]) <= 300
    assert (
        label_counts["rare"] == 20
        and min(label_counts["some"], label_counts["most"]) > 100
    )


@pytest.mark.parametrize(
    "report, table, right",
    [
        (queries.predict_languages, "documents", "lang = lang_pred"),
        (queries.classify_quality, "labels", "quality = predicted"),
        (queries.classify_toxicity, "labels", "toxic = predicted"),
    ],
)
def test_held_out_accuracy_on_sample_corpus(spark, study, report, table, right):
    eval_df = (
        report(spark, study)
        .where("held_out")
        .join(queries.read_table(spark, study, table), "doc_id")
    )
    assert eval_df.selectExpr(f"avg(int({right}))").first()[0] > 0.95


@pytest.mark.parametrize(
    "report, table, column, fold",
    [
        (queries.predict_languages, "documents", "lang", (5, 0)),
        (queries.classify_quality, "labels", "quality", (3, 1)),
        (queries.classify_toxicity, "labels", "toxic", (4, 2)),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, data_dir, tmp_path, report, table, column, fold
):
    folder = data_dir / "sf0.001"
    df = queries.read_table(spark, folder, table)
    altered_label = when(
        queries.held_out(*fold), lit(1).cast(df.schema[column].dataType)
    ).otherwise(col(column))
    df.withColumn(column, altered_label).write.parquet(
        str(tmp_path / f"{table}.parquet")
    )
    if table != "documents":
        shutil.copy(folder / "documents.parquet", tmp_path)
    assert_same_rows(report(spark, str(tmp_path)), report(spark, str(folder)).collect())
