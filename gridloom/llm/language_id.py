"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1 bits. Each bit is predicted by a binary classifier over hashed byte
n-grams, and loss-weighted decoding (Escalera, Pujol and Radeva, 2010) selects the nearest codeword, so the
remaining bits can correct an error by one classifier.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, substring, xxhash64

from gridloom.llm.arrays import expand_runs, to_list_array, sizes_to_offsets
from gridloom.llm.columns import annotate, quoted_col, text_or_empty
from gridloom.llm.fitting import Adam, sigmoid
from gridloom.llm.sampling import sample_by_label

UNDETERMINED = "und"

_BUCKET_BITS = 13
_BUCKETS = 1 << _BUCKET_BITS
_GRAM_MASKS = np.array([0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_LETTER = r"\p{L}"
# Augment each training text with excerpts of these lengths from its middle, so the model generalises to short texts.
_EXCERPT_LENGTHS = (16, 100)
_MAX_EXHAUSTIVE_LANGUAGES = 6
_BATCH_ROWS = 128
_BATCH_BYTES = 1 << 19


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix with one row per language. Any two rows differ in at least half of the bits.

    Small language sets use an exhaustive code with one bit per binary split. Larger sets use Hadamard matrix rows.
    """
    language_ids = np.arange(n_languages)[:, None]
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        bits = (np.arange(1, 1 << max(n_languages - 1, 0)) >> language_ids) & 1
    else:
        bit_width = max(4, (n_languages - 1).bit_length())
        common_bits = language_ids & np.arange(1, 1 << bit_width)
        bits = sum((common_bits >> shift) & 1 for shift in range(bit_width)) & 1
        bits = bits[:, bits.any(axis=0)]
    return (1 - 2 * bits).astype(np.float32)


def ngram_profiles(texts: list[bytes]) -> np.ndarray:
    """Return the square roots of the relative frequencies of each text's hashed byte n-grams, for n from 1 to 4."""
    lowercased = (
        pc.utf8_lower(pa.array(texts, pa.binary()).view(pa.string()))
        .view(pa.binary())
        .to_pylist()
    )
    data = (
        b"".join(b" " + text + b"   " for text in lowercased).translate(_LETTERS_ONLY)
        + b"   "
    )
    windows = np.ndarray((len(data) - 3,), "<u4", data, strides=(1,))
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _BUCKET_BITS,
        [len(text) + 4 for text in lowercased],
    )

    def count_ngrams(batch: slice) -> np.ndarray:
        # Digits and punctuation were replaced with spaces. Skip runs of spaces, which carry no language signal.
        is_informative = (windows[batch] & np.uint32(0xFFFF)) != 0x2020
        hashes = (windows[batch][is_informative] & _GRAM_MASKS[:, None]) * np.uint32(
            0x9E3779B1
        )
        flat_indices = (
            hashes >> np.uint32(32 - _BUCKET_BITS) | row_offsets[batch][is_informative]
        )
        return np.bincount(flat_indices.ravel(), minlength=len(texts) * _BUCKETS)

    counts = reduce(
        np.add,
        (
            count_ngrams(slice(start, start + _BATCH_BYTES))
            for start in range(0, len(row_offsets), _BATCH_BYTES)
        ),
    )
    counts = counts.astype(np.float32).reshape(len(texts), _BUCKETS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. `weights` has one column per bit; `trust[i, j]` is bit `j`'s decoding weight for language `i`."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def chances(self, margins: np.ndarray) -> np.ndarray:
        """Compute each language's probability from the weighted logistic loss of the bit margins against its codeword."""
        positive_weights = self.trust * (self.code > 0)
        negative_weights = self.trust * (self.code < 0)
        distances = (
            np.logaddexp(0, -margins) @ positive_weights.T
            + np.logaddexp(0, margins) @ negative_weights.T
        )
        # Two codewords differ in about half of the bits, so twice the difference in distance gives the log odds.
        odds = np.exp(
            2.0 * (distances.min(axis=1, keepdims=True) - distances).astype(float)
        )
        return odds / odds.sum(axis=1, keepdims=True)


class _SparseProfiles:
    """Training n-gram profiles, stored in sparse format and densified one batch at a time."""

    def __init__(self, table: pa.Table):
        self._sizes = np.asarray(pc.list_value_length(table["buckets"]))
        self._offsets = sizes_to_offsets(self._sizes)
        self._buckets, self._values = (
            np.asarray(pc.list_flatten(table[name])) for name in ("buckets", "values")
        )

    def dense(self, rows: np.ndarray) -> np.ndarray:
        batch_rows, positions = expand_runs(self._sizes[rows])
        flat_indices = self._offsets[rows][batch_rows] + positions
        profiles = np.zeros((len(rows), _BUCKETS), np.float32)
        profiles[batch_rows, self._buckets[flat_indices]] = self._values[flat_indices]
        return profiles


def _sparse_profiles(texts: list[bytes]) -> dict:
    profiles = ngram_profiles(texts)
    rows, buckets = np.nonzero(profiles)
    sizes = np.bincount(rows, minlength=len(texts))
    return {
        "buckets": to_list_array(sizes, buckets.astype(np.int16)),
        "values": to_list_array(sizes, profiles[rows, buckets]),
    }


def _split_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, max(1, len(rows) // _BATCH_ROWS))


def _fit_bit_classifiers(
    profiles: _SparseProfiles,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    steps: int,
) -> np.ndarray:
    weights = np.zeros((_BUCKETS, targets.shape[1]), np.float32)
    optimiser = Adam(weights, rate=0.1)
    rng = np.random.default_rng(0)
    pending_batches = []
    for _ in range(steps):
        pending_batches = pending_batches or _split_batches(
            rng.permutation(len(targets))
        )
        rows = pending_batches.pop()
        batch = profiles.dense(rows)
        errors = (sigmoid(batch @ weights) - (targets[rows] > 0)) * sample_weights[
            rows, None
        ]
        optimiser.step(batch.T @ errors / len(rows) + 1e-6 * weights)
    return weights


def fit_language_model(
    documents: DataFrame,
    *,
    label_column: str = "lang",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_training_rows: int = 4000,
) -> LanguageModel:
    """Fit the bit classifiers on at most `max_training_rows` labelled documents, sampled evenly across languages.

    The id is used only for sampling. Rows with no label or no letters are ignored; if no rows remain, the
    model has no languages.
    """
    labelled_df = documents.select(
        quoted_col(id_column),
        quoted_col(label_column).cast("string"),
        text_or_empty(text_column),
    )
    sample_df, _ = sample_by_label(
        labelled_df.toDF("id", "label", "text"), "id", max_training_rows
    )
    midpoint = (F.length("text") / 2).cast("int")
    passages = array(
        "text", *(substring("text", midpoint, length) for length in _EXCERPT_LENGTHS)
    )
    passages = sample_df.select("label", explode(passages).alias("text")).where(
        col("text").rlike(_LETTER)
    )
    table = (
        annotate(
            passages,
            "text",
            "buckets array<smallint>, values array<float>",
            _sparse_profiles,
        )
        .select("label", xxhash64("text").alias("order"), "buckets", "values")
        .toArrow()
        .sort_by([("order", "ascending"), ("label", "ascending")])
    )
    languages, labels, counts = np.unique(
        np.asarray(table["label"]), return_inverse=True, return_counts=True
    )
    codewords = build_codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages.tolist(),
            codewords,
            np.zeros((_BUCKETS, 0), np.float32),
            codewords,
        )

    profiles = _SparseProfiles(table)
    targets = codewords[labels]
    sample_weights = np.sqrt(counts.mean() / counts)[labels].astype(np.float32)
    weights = _fit_bit_classifiers(
        profiles,
        targets,
        sample_weights,
        steps=max(200, 4 * len(labels) // _BATCH_ROWS),
    )
    n_correct = np.ones_like(codewords)
    for batch in _split_batches(np.arange(len(labels))):
        np.add.at(
            n_correct,
            labels[batch],
            (profiles.dense(batch) @ weights) * targets[batch] > 0,
        )
    return LanguageModel(
        languages.tolist(),
        codewords,
        weights,
        n_correct / n_correct.sum(axis=1, keepdims=True),
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    *,
    text_column: str = "text",
    min_lead: float = 0.5,
) -> DataFrame:
    """Predict each document's language and append `lang_pred`, `score` (0 to 1), `runner_up` and `ambiguous`.

    A prediction is ambiguous when its score exceeds the runner-up's by less than `min_lead`. Ties go to the
    language that sorts first. Texts are never truncated. If the text is null or has no letters, or the model has
    no languages, the result is `und` with score 0 and is ambiguous. All rows are preserved, including duplicates,
    and empty input produces empty output. Existing columns with the same names as the outputs are overwritten.
    """
    labels = np.array([*model.languages, UNDETERMINED, None], object)
    undetermined_index = len(labels) - 2
    null_index = len(labels) - 1

    def predict_batch(texts: list[bytes]) -> dict:
        probs = np.zeros((len(texts), len(labels)))
        if model.languages:
            has_letter = pc.match_substring_regex(
                pa.array(texts, pa.binary()).view(pa.string()), _LETTER
            )
            language_probs = model.chances(ngram_profiles(texts) @ model.weights)
            probs[:, :undetermined_index] = (
                np.maximum(language_probs, 1e-300) * np.asarray(has_letter)[:, None]
            )
        top_indices = np.argsort(-probs, axis=1, kind="stable")[:, :2]
        best_score, runner_up_score = np.take_along_axis(probs, top_indices, axis=1).T
        return {
            "lang_pred": labels[
                np.where(best_score > 0, top_indices[:, 0], undetermined_index)
            ],
            "score": best_score,
            "runner_up": labels[
                np.where(runner_up_score > 0, top_indices[:, 1], null_index)
            ],
            "ambiguous": (best_score == 0) | (best_score - runner_up_score < min_lead),
        }

    output_schema = (
        "lang_pred string, score double, runner_up string, ambiguous boolean"
    )
    return annotate(documents, text_column, output_schema, predict_batch)
