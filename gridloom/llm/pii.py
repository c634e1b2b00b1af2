"""Detect and redact PII using gradient boosting over candidate spans.

High-recall generators produce candidate spans (`pii_candidates`). Well-formed email addresses, IPv4 addresses, card
numbers and international phone numbers are always accepted. Boosted trees score the rest on format and context, and
a per-kind threshold is applied to the calibrated probability. The trees are part of the Spark expression, so
redaction runs as a single projection, with no Python UDF and no shuffle.
"""

import json
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    exists,
    exp,
    explode_outer,
    from_json,
    get,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from gridloom.llm.boosting import BoostedTrees, fit_boosted_trees
from gridloom.llm.columns import let, quoted_col, cumulative_scan, text_or_empty
from gridloom.llm.fitting import fit_logistic, sigmoid
from gridloom.llm.pii_candidates import PII_KINDS, N_FEATURES, find_candidates, features
from gridloom.llm.pii_examples import generate_synthetic_sentences
from gridloom.llm.spans import extract_gaps, merge_spans

_EXAMPLES_SCHEMA = "array<struct<text: string, spans: array<struct<kind: string, start: long, end: long>>>>"
_N_SYNTHETIC_SENTENCES = 5000


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees, the `intercept` and `slope` that calibrate their log odds, and per-kind probability thresholds."""

    trees: BoostedTrees
    intercept: float
    slope: float
    thresholds: dict[str, float]

    def probability(self, candidate: Column) -> Column:
        return 1 / (
            1
            + exp(
                -self.intercept
                - self.slope * self.trees.margin_column(features(candidate))
            )
        )


def _threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that achieves `min_precision`, or 1.0 if none does."""
    for threshold in np.arange(0.5, 1, 0.01):
        selected_labels = labels[probabilities >= threshold]
        if selected_labels.sum() >= min_precision * len(selected_labels):
            return float(threshold)
    return 1.0


def fit_pii_model(
    examples: DataFrame,
    *,
    min_precision: float = 0.97,
    max_training_rows: int = 100_000,
) -> PiiModel:
    """Fit a model on rows of `text` and ground-truth `spans`, using at most `max_training_rows` candidates.

    A candidate is positive if its boundaries match a ground-truth span of the same kind to within one character.
    The trees train on three quarters of the texts; the rest are held out for calibration and threshold selection.
    """
    candidates = examples.select(
        "text",
        "spans",
        explode_outer(find_candidates(text_or_empty("text"))).alias("candidate"),
    )
    candidate = col("candidate")

    def matches_candidate(span: Column) -> Column:
        distance = F.abs(span["start"] - candidate["start"]) + F.abs(
            span["end"] - candidate["end"]
        )
        return (span["kind"] == candidate["kind"]) & (distance <= 1)

    rows = candidates.where(~candidate["certain"]).select(
        xxhash64("text").alias("draw"),
        candidate["kind"].alias("kind"),
        coalesce(exists("spans", matches_candidate), lit(False)).alias("label"),
        features(candidate).alias("features"),
    )
    rows = rows.orderBy(*rows.columns).head(max_training_rows)
    feature_matrix = np.array([row["features"] for row in rows]).reshape(-1, N_FEATURES)
    labels, kinds = np.array([row["label"] for row in rows], float), np.array(
        [row["kind"] for row in rows], str
    )
    is_holdout = np.array([row["draw"] % 4 == 0 for row in rows], bool)

    trees = fit_boosted_trees(
        feature_matrix[~is_holdout],
        labels[~is_holdout],
        n_trees=50,
        depth=4,
        subsample=0.8,
    )
    margins = np.column_stack(
        [np.ones(is_holdout.sum()), trees.margins(feature_matrix[is_holdout])]
    )
    calibration = fit_logistic(
        margins,
        labels[is_holdout],
        np.ones(len(margins)),
        np.array([-0.1, 1.0]),
        ridge=1.0,
    )
    probabilities, labels, kinds = (
        sigmoid(margins @ calibration),
        labels[is_holdout],
        kinds[is_holdout],
    )
    thresholds = {
        kind: _threshold(
            probabilities[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in PII_KINDS
    }
    return PiiModel(trees, *calibration.tolist(), thresholds)


@cache
def starter_model(spark: SparkSession) -> PiiModel:
    """Return a default model fitted on the synthetic `pii_examples`, for users without annotated data."""
    sentences = from_json(
        lit(json.dumps(list(generate_synthetic_sentences(_N_SYNTHETIC_SENTENCES)))),
        _EXAMPLES_SCHEMA,
    )
    return fit_pii_model(spark.range(1, numPartitions=1).select(inline(sentences)))


def pii_spans(text: Column, model: PiiModel) -> Column:
    """Return the detected spans sorted by `start`, each with `end`, `kind`, `probability` and a `certain` flag.

    Offsets are in code points, and `end` is exclusive. A span contained in another is dropped unless it is
    `certain`. Of two spans with the same boundaries, the one with the higher probability is kept.
    """
    thresholds = create_map(
        *(lit(item) for pair in model.thresholds.items() for item in pair)
    )

    def to_sort_key(candidate: Column) -> Column:
        return struct(
            candidate["start"].alias("start"),
            (-candidate["end"]).alias("minus_end"),
            (~candidate["certain"]).alias("doubtful"),
            when(candidate["certain"], 0.0)
            .otherwise(1 - model.probability(candidate))
            .alias("doubt"),
            candidate["kind"].alias("kind"),
        )

    def to_span(sort_key: Column) -> Column:
        return struct(
            sort_key["start"].alias("start"),
            (-sort_key["minus_end"]).alias("end"),
            sort_key["kind"].alias("kind"),
            (1 - sort_key["doubt"]).alias("probability"),
            (~sort_key["doubtful"]).alias("certain"),
        )

    def drop_nested_spans(spans: Column) -> Column:
        def should_keep(max_ends: Column, span: Column, index: Column) -> Column:
            return (
                span["certain"]
                | (index == 0)
                | (span["end"] > get(max_ends, index - 1))
            )

        return let(
            cumulative_scan(spans["end"], greatest),
            lambda max_ends: F.filter(spans, partial(should_keep, max_ends)),
        )

    sorted_spans = transform(
        sort_array(transform(find_candidates(text), to_sort_key)), to_span
    )
    return let(
        F.filter(
            sorted_spans, lambda span: span["probability"] >= thresholds[span["kind"]]
        ),
        drop_nested_spans,
    )


def find_pii(
    documents: DataFrame, model: PiiModel | None = None, *, text_column: str = "text"
) -> DataFrame:
    """Add a `pii` column with the `pii_spans` of each full text, using `starter_model` by default.

    Null or empty texts have no spans. All rows are kept, including duplicates, and empty input gives empty output.
    An existing `pii` column is overwritten.
    """
    return documents.withColumn(
        "pii",
        pii_spans(
            text_or_empty(text_column), model or starter_model(documents.sparkSession)
        ),
    )


def redact_pii(
    documents: DataFrame, model: PiiModel | None = None, *, text_column: str = "text"
) -> DataFrame:
    """Replace each `find_pii` span with a placeholder such as `<EMAIL>`, leaving other columns unchanged.

    Overlapping or adjacent spans are merged and take the kind of the first. Null texts stay null, very long texts
    are scanned in full, duplicate rows are each redacted, and empty input gives empty output.
    """
    text = quoted_col(text_column).cast("string")

    def redact_spans(spans: Column) -> Column:
        gaps = let(
            split(text, ""),
            lambda chars: extract_gaps(
                spans,
                size(chars),
                lambda start, length: array_join(F.slice(chars, start, length), ""),
            ),
        )
        placeholders = transform(
            spans, lambda span: concat(lit("<"), upper(span["kind"]), lit(">"))
        )
        segments = zip_with(
            gaps, placeholders, lambda gap, placeholder: concat_ws("", gap, placeholder)
        )
        return when(size(spans) > 0, array_join(segments, "")).otherwise(text)

    spans = merge_spans(
        pii_spans(
            text_or_empty(text_column), model or starter_model(documents.sparkSession)
        )
    )
    return documents.withColumn(text_column, let(spans, redact_spans))
