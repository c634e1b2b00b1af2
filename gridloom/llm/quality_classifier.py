"""A quality classifier trained with positive-unlabelled (PU) learning, which needs no negative examples.

Web text is a mixture of high-quality (positive) and low-quality (negative) documents, so the loss on the negatives can
be estimated as the loss on the mixture minus the positives' contribution. This estimate is unbiased but can go below
zero, which leads to overfitting; the non-negative risk estimator (Kiryo et al., 2017) clamps it at zero. The class
prior is estimated from the purest bin of a preliminary classifier (Garg et al., 2021).

Only the trusted documents are represented by a sample alone. The prior and the risk use all unlabelled documents: tasks
aggregate their materialised features, and a sample only drives the steps between full passes (Shamir et al., 2014).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from gridloom.llm.arrays import GOLDEN_RATIO_64, run_start_mask, to_list_array, mix64
from gridloom.llm.columns import annotate, quoted_col, iter_text_chunks
from gridloom.llm.fitting import Adam, fit_logistic, sigmoid
from gridloom.llm.sampling import sample_labelled_texts
from gridloom.llm.scratch import stored
from gridloom.llm.words import WHITE_SPACE, Words, build_word_table
from gridloom.storage import release

# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" ",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#*$%&@^~",
    b"|<>{}[]\\/=_+`",
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)], float
)
_WORD_LENGTH_LIMITS = np.array([1, 3, 6, 10, 20])
_WORD_TABLE = build_word_table(WHITE_SPACE)
_N_FEATURES = len(_BYTE_CLASSES) + len(_WORD_LENGTH_LIMITS) + 1 + 5
_FOLDS = 4
_PRIOR_THRESHOLDS = 200
_PASSES = 4


def _byte_bigrams(text: bytes) -> np.ndarray:
    return np.ndarray((max(len(text) - 1, 0),), ">u2", text, strides=(1,))


def _fit_bigram_surprisals(trusted_texts: DataFrame) -> np.ndarray:
    """Estimate the surprisal of each byte given the previous byte in trusted text, in bits divided by eight."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            b" ".join(texts).lower()
            for batch in batches
            for _, texts in iter_text_chunks(batch["text"])
        )
        counts = sum(
            (np.bincount(_byte_bigrams(chunk), minlength=1 << 16) for chunk in chunks),
            np.zeros(1 << 16, int),
        )
        yield pa.record_batch({"pair": np.flatnonzero(counts), "n": counts[counts > 0]})

    bigram_counts = (
        trusted_texts.mapInArrow(count_bigrams, "pair long, n long")
        .groupBy("pair")
        .sum("n")
        .toArrow()
    )
    counts = (
        np.bincount(bigram_counts[0], bigram_counts[1], 1 << 16).reshape(256, 256) + 0.1
    )
    return (
        (-np.log2(counts / counts.sum(axis=1, keepdims=True)) / 8)
        .astype(np.float32)
        .ravel()
    )


def text_features(texts: list[bytes], surprisals: np.ndarray) -> np.ndarray:
    """Return sqrt-scaled, language-agnostic features: byte classes, word lengths, repetition and bigram surprisal."""
    mean_surprisals = [
        surprisals[_byte_bigrams(text.lower())].sum(dtype=float) / max(len(text), 1)
        for text in texts
    ]
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    byte_ratios = (
        histograms
        @ _BYTE_CLASS_MATRIX
        / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    )

    words = Words(texts, _WORD_TABLE)
    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    hashes = words.hashes()
    n_bins = len(_WORD_LENGTH_LIMITS) + 1
    bins = np.searchsorted(_WORD_LENGTH_LIMITS, words.ends - words.starts)
    counts = [
        np.bincount(
            text_indices * n_bins + bins, minlength=len(texts) * n_bins
        ).reshape(-1, n_bins)
    ]
    is_consecutive_repeat = ~run_start_mask(hashes) & ~run_start_mask(text_indices)
    counts.append(
        np.bincount(text_indices[is_consecutive_repeat], minlength=len(texts))
    )
    ngrams = hashes
    for offset in range(3):
        if offset:
            ngrams = mix64(ngrams[:-1] * GOLDEN_RATIO_64 + hashes[offset:])
        same_text = text_indices[: len(ngrams)] == text_indices[offset:]
        keys = np.sort(
            (
                text_indices[offset:].astype(np.uint64) << np.uint64(48)
                | ngrams >> np.uint64(16)
            )[same_text]
        )
        counts.append(
            np.bincount(
                (keys[~run_start_mask(keys)] >> np.uint64(48)).astype(int),
                minlength=len(texts),
            )
        )
    word_ratios = np.column_stack(counts) / np.maximum(words.counts, 1)[:, None]
    return np.sqrt(np.column_stack([byte_ratios, word_ratios, mean_surprisals]))


@dataclass(frozen=True)
class QualityModel:
    """A linear model over each feature's deviation above or below its mean in the trusted documents."""

    surprises: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        return sigmoid(
            _deviations(text_features(texts, self.surprises), self.centre, self.spread)
            @ self.weights
        )


def _deviations(
    features: np.ndarray, centre: np.ndarray, spread: np.ndarray
) -> np.ndarray:
    z_scores = (features - centre) / spread
    log_excess = np.log1p(np.maximum(np.hstack([z_scores, -z_scores]) - 1, 0))
    return np.column_stack([np.ones(len(features)), log_excess])


class UnlabelledFeatures:
    """The materialised `features` of all unlabelled documents, exposed as deviations from `centre`."""

    def __init__(self, table: DataFrame, centre: np.ndarray, spread: np.ndarray):
        self._table = table.select("features")
        self._scale = (centre, spread)

    def mean(
        self, sum_fn: Callable[[np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, int]:
        """Return the mean of a per-row vector and the row count. `sum_fn` sums that vector over one batch."""
        scale = self._scale

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = [
                np.append(
                    sum_fn(_deviations(_to_feature_matrix(batch), *scale)), len(batch)
                )
                for batch in batches
            ]
            if sums:
                yield pa.record_batch(
                    {
                        "place": np.arange(len(sums[0])),
                        "total": np.sum(sums, axis=0, dtype=float),
                    }
                )

        totals = (
            self._table.mapInArrow(sum_partition, "place long, total double")
            .groupBy("place")
            .sum("total")
        )
        *sums, n_rows = (total for _, total in sorted(totals.collect()))
        return np.array(sums) / n_rows, int(n_rows)


def _to_feature_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_flatten(table["features"]), float).reshape(
        -1, _N_FEATURES
    )


def estimate_prior(
    positive: np.ndarray, sample: np.ndarray, unlabelled: UnlabelledFeatures
) -> float:
    """Estimate the class prior, the fraction of unlabelled rows that are positive.

    The positives are scored out of fold by a classifier trained on `positive` versus the unlabelled `sample`. For any
    threshold, the fraction of all unlabelled rows above it divided by the fraction of positives above it is at least
    the prior, with equality when only positives remain. The threshold with the lowest upper confidence bound is used.
    Overestimating the prior stops training early while underestimating it costs little, so two standard errors are
    subtracted.
    """
    rows = np.vstack([positive, sample])
    labels = np.arange(len(positive) + len(sample)) < len(positive)
    folds = np.arange(len(rows)) % _FOLDS
    init = np.zeros(rows.shape[1])
    train_masks = (folds != fold for fold in range(_FOLDS))
    models = np.array(
        [
            fit_logistic(rows[mask], labels[mask], np.ones(mask.sum()), init, 10.0)
            for mask in train_masks
        ]
    )
    scores = np.sum(positive * models[folds[labels]], axis=1)
    thresholds = (
        np.quantile(scores, np.arange(_PRIOR_THRESHOLDS) / _PRIOR_THRESHOLDS) - 1e-9
    )

    def count_above(values: np.ndarray) -> np.ndarray:
        return values.size - np.searchsorted(np.sort(values, axis=None), thresholds)

    positive_rate = count_above(scores) / len(positive)
    unlabelled_rate, n_unlabelled = unlabelled.mean(
        lambda batch: count_above(batch @ models.T) / _FOLDS
    )
    confidence_margin = np.sqrt(np.log(40) / 2) * (
        len(positive) ** -0.5 + n_unlabelled**-0.5
    )
    best = np.argmin((unlabelled_rate + confidence_margin) / positive_rate)
    standard_error = np.sqrt(
        unlabelled_rate[best] * (1 - unlabelled_rate[best]) / len(sample)
    )
    return float(
        np.clip(
            (unlabelled_rate[best] - 2 * standard_error) / positive_rate[best],
            0.01,
            0.99,
        )
    )


def _negative_class_loss_and_gradient(
    rows: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the total logistic loss with all rows labelled negative, followed by its gradient."""
    return np.append(
        np.logaddexp(0, rows @ weights).sum(), sigmoid(rows @ weights) @ rows
    )


def minimise_pu_risk(
    positive: np.ndarray,
    sample: np.ndarray,
    unlabelled: UnlabelledFeatures,
    prior: float,
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk under logistic loss. Feature 0 is the intercept.

    Each pass computes the difference in loss and gradient between the full unlabelled set and its `sample`, and the
    following steps add it as a correction. A fixed point of these steps is also a fixed point on the full set.
    """
    weights = np.zeros(positive.shape[1])
    weight_decay = np.r_[0, np.full(len(weights) - 1, 1e-3 + 2 / len(positive))]

    def optimise(correction: np.ndarray, lr: float, steps: int) -> None:
        optimiser = Adam(weights, lr)
        snapshot = weights.copy()
        for _ in range(steps):
            neg_risk = (
                _negative_class_loss_and_gradient(sample, weights) / len(sample)
                + correction
            )
            neg_risk -= (
                prior
                * _negative_class_loss_and_gradient(positive, weights)
                / len(positive)
            )
            gradient = (
                -prior * sigmoid(-positive @ weights) @ positive / len(positive)
                + weight_decay * weights
            )
            optimiser.step(
                gradient
                + neg_risk[1:]
                * (neg_risk[0] + correction[1:] @ (weights - snapshot) > 0)
            )

    optimise(np.zeros(len(weights) + 1), lr=0.03, steps=600)
    for _ in range(_PASSES):
        full_mean, _ = unlabelled.mean(
            lambda batch: _negative_class_loss_and_gradient(batch, weights)
        )
        # Round so that the model does not depend on the order in which tasks finish.
        optimise(
            np.round(
                full_mean
                - _negative_class_loss_and_gradient(sample, weights) / len(sample),
                9,
            ),
            lr=0.01,
            steps=50,
        )
    return weights


def fit_quality_model(
    documents: DataFrame,
    trusted: DataFrame,
    *,
    prior: float | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_training_rows: int = 20_000,
) -> QualityModel:
    """Fit a quality model on unlabelled `documents`, using those whose ids are in `trusted` as positives.

    At most `max_training_rows` documents are held in memory, half of them trusted. `prior`, the fraction of positive
    documents, is estimated if not provided. With no trusted text, the model scores 0.5 for any text containing a word.
    """
    unlabelled_ids, trusted_ids = (
        df.select(quoted_col(id_column).alias("id")) for df in (documents, trusted)
    )
    labels = unlabelled_ids.withColumn("label", lit(0)).union(
        trusted_ids.withColumn("label", lit(1))
    )
    texts = documents.select(quoted_col(id_column), quoted_col(text_column)).toDF(
        "id", "text"
    )
    training = stored(
        sample_labelled_texts(texts, labels, "label", "id", "text", max_training_rows)[
            0
        ]
    )
    surprisals = _fit_bigram_surprisals(training.where("label = 1"))

    def extract_features(chunk: list[bytes]) -> dict:
        return {
            "features": to_list_array(
                np.full(len(chunk), _N_FEATURES),
                text_features(chunk, surprisals).ravel(),
            )
        }

    def with_features(df: DataFrame) -> DataFrame:
        return annotate(df, "text", "features array<float>", extract_features).where(
            "array_max(features) > 0"
        )

    table = (
        with_features(training)
        .select("label", xxhash64("text", "label").alias("order"), "features")
        .toArrow()
    )
    release(training)
    positive, sample = (
        _to_feature_matrix(table.filter(pc.field("label") == label).sort_by("order"))
        for label in (1, 0)
    )
    if not len(positive) or not len(sample):
        return QualityModel(
            surprisals,
            np.zeros(_N_FEATURES),
            np.ones(_N_FEATURES),
            np.zeros(1 + 2 * _N_FEATURES),
            0.5,
        )

    centre = positive.mean(axis=0)
    spread = positive.std(axis=0) + 0.01
    features = stored(with_features(texts).select("features"))
    positive = _deviations(positive, centre, spread)
    sample = _deviations(sample, centre, spread)
    unlabelled = UnlabelledFeatures(features, centre, spread)
    prior = estimate_prior(positive, sample, unlabelled) if prior is None else prior
    weights = minimise_pu_risk(positive, sample, unlabelled, prior)
    release(features)
    return QualityModel(surprisals, centre, spread, weights, prior)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Append `score`, the probability that the whole text is high quality, and the `predicted` label.

    `predicted` is 1 if the score is at least `threshold`, else 0. Null or blank texts score 0. All rows are preserved,
    including duplicates, and empty input gives empty output. Existing columns with an output name are overwritten.
    """

    def score_batch(texts: list[bytes]) -> dict:
        has_words = np.array([bool(text.strip()) for text in texts])
        scores = np.where(has_words, model.score(texts), 0.0)
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return annotate(documents, text_column, "score double, predicted int", score_batch)
