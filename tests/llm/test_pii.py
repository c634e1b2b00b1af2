"""Tests for PII detection against reference regexes. All addresses, numbers and credentials are synthetic."""

import hashlib
import re
from random import Random

import numpy as np
from pyspark.sql.functions import col

from gridloom.llm import queries
from gridloom.llm.boosting import fit_boosted_trees
from gridloom.llm.pii import find_pii, redact_pii
from gridloom.llm.pii_examples import generate_synthetic_sentences
from tests.llm.corpus import collect_by_id, create_documents_df, write_corpus


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(extract_digits(value)[::-1])
    )
    return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


HIGH_CONFIDENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def test_high_confidence_spans_match_reference_regexes(spark, tmp_path):
    rng = Random(7)
    fragments = [
        *"@@..--__++  ()\né😀",
        "a",
        "b.c",
        "1",
        "007",
        "256",
        "1.2",
        ".30.4",
        "+4",
        "555 01",
    ]
    fragments += ["4111 1111", "41111111", "4111111111111111", "x@y.z"]
    texts = ["".join(rng.choices(fragments, k=n % 60)) for n in range(1500)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4"]
    texts += ["0" * 400 + ".1.1.1", "a@b" + ".c" * 20_000, "1 " * 20_000]
    rows_by_id = collect_by_id(
        queries.find_personal_data(
            spark, write_corpus(tmp_path, list(enumerate(texts)))
        )
    )
    for n, text in enumerate(texts):
        spans_by_kind = {
            kind: [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text)
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in HIGH_CONFIDENCE_RULES.items()
        }
        expected_spans = sum(spans_by_kind.values(), [])
        assert [rows_by_id[n][f"n_{kind}"] for kind in spans_by_kind] == [
            len(spans) for spans in spans_by_kind.values()
        ], text
        assert (
            rows_by_id[n].base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in rows_by_id[n].spans.split(",") if span in expected_spans
        ] == expected_spans
    assert all(
        sum(row[f"n_{kind}"] for row in rows_by_id.values()) > 10
        for kind in HIGH_CONFIDENCE_RULES
    )


def test_redaction_depends_on_context(spark):
    expected = {
        "😀 Write to ann@example.org or call 212-555-0147.": "😀 Write to <EMAIL> or call <PHONE>.",
        "My SSN is 219-09-9999, host 10.0.0.1": "My SSN is <SSN>, host <IP>",
        "Pay to DE89 3704 0044 0532 0130 00 today": "Pay to <IBAN> today",
        "log in with password=Tr0ub4dor9 now": "log in with password=<SECRET> now",
        "seat 12 4111 1111 1111 1111 ok": "seat 12 <CARD> ok",
        "Phone: 2125550147": "Phone: <PHONE>",
        "Your order 2125550147 left on 2021-03-14": None,
        "commit 9fceb02d0ae598e95dc970b74767f19372d61af8 costs 12 500 000 EUR": None,
        "Version 2.0, 1998-2004, at 10:30:15": None,
    }
    redacted = dict(redact_pii(create_documents_df(spark, [*expected, None])).collect())
    assert [redacted[n] for n in sorted(redacted)] == [
        *(after or before for before, after in expected.items()),
        None,
    ]


def test_preceding_context_applies_to_every_list_item(spark):
    expected = {
        "Phone: 555 0147 or 555 0148": "Phone: <PHONE> or <PHONE>",
        "Telefon: 2125550147, 2125550148 oder 2125550149.": "Telefon: <PHONE>, <PHONE> oder <PHONE>.",
        "fax " + " / ".join(["555-0147"] * 500): "fax " + " / ".join(["<PHONE>"] * 500),
        "Phone: 2125550147 and order 2125550148": "Phone: <PHONE> and order 2125550148",
        "Invoice no. 212-555-0147, 212-555-0148 and 212-555-0149": None,
    }
    redacted = dict(redact_pii(create_documents_df(spark, list(expected))).collect())
    assert [redacted[n] for n in sorted(redacted)] == [
        after or before for before, after in expected.items()
    ]


def test_redacts_credentials_of_any_length(spark):
    # Use random characters instead of real tokens.
    fake_token = "".join(
        Random(1).choices("abcdefghijkLMNOPQRSTUVwxyz0123456789", k=1000)
    )
    texts = [
        f"Authorization: Bearer {fake_token} ok",
        f"sent eyJ{fake_token[:30]}.eyJ{fake_token[30:600]}.{fake_token[600:643]} ok",
    ]
    redacted = dict(redact_pii(create_documents_df(spark, texts)).collect())
    assert redacted == {0: "Authorization: Bearer <SECRET> ok", 1: "sent <SECRET> ok"}


def test_model_generalizes_to_unseen_sentences(spark):
    examples = list(generate_synthetic_sentences(600, seed=1))
    rows_by_id = collect_by_id(
        find_pii(create_documents_df(spark, [example["text"] for example in examples]))
    )
    spans = [(n, span) for n, row in rows_by_id.items() for span in row.pii]
    predicted_spans = {
        (n, span.kind, span.start, span.end) for n, span in spans if not span.certain
    }
    expected_spans = {
        (n, *span.values())
        for n, example in enumerate(examples)
        for span in example["spans"]
    }
    high_confidence_doc_ids = {n for n, span in spans if span.certain}
    assert len(predicted_spans & expected_spans) > 0.95 * len(predicted_spans)
    assert len(predicted_spans & expected_spans) > 0.95 * sum(
        n not in high_confidence_doc_ids for n, *_ in expected_spans
    )


def test_redacts_many_emails_without_python_udfs_or_shuffle(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [(1, "é a@example.org " * 30_000)])
    redacted_df = redact_pii(queries.read_table(spark, corpus_dir, "documents"))
    assert not re.search(
        "Exchange|Python|Arrow",
        redacted_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert redacted_df.first().text == "é <EMAIL> " * 30_000


def test_boosted_trees_learn_feature_interaction_and_match_spark_expression(spark):
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > -0.5)
    model = fit_boosted_trees(features[:2500], labels[:2500], n_trees=30, depth=3)
    margins = model.margins(features[2500:])
    assert np.mean((margins > 0) == labels[2500:]) > 0.95
    holdout_df = spark.createDataFrame(
        [(row,) for row in features[2500:].tolist()], "features array<double>"
    )
    assert np.allclose(
        [
            row[0]
            for row in holdout_df.select(model.margin_column(col("features"))).collect()
        ],
        margins,
    )
