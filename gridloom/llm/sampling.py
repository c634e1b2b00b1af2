"""Deterministic, size-limited sampling of classifier training data. Scoring always covers every row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from gridloom.errors import InputError
from gridloom.llm.columns import quoted_col, text_or_empty
from gridloom.llm.scratch import stored

# Target slightly fewer rows than the limit, so that sampling variance rarely exceeds it.
_SAMPLING_MARGIN = 0.95


def _hash_to_unit_interval(key_column: str) -> Column:
    """Hash the key to a deterministic value in [0, 1)."""
    return shiftrightunsigned(
        xxhash64(quoted_col(key_column), lit("sample")), 11
    ) / float(1 << 53)


def _compute_class_quota(counts: list[int], row_budget: int) -> float:
    """Return the largest per-class row quota that fits `row_budget`, less a margin when downsampling."""
    for i, count in enumerate(sorted(counts)):
        quota = row_budget / (len(counts) - i)
        if count > quota:
            return _SAMPLING_MARGIN * quota
        row_budget -= count
    return float(max(counts, default=0))


def sample_by_label(
    df: DataFrame, key_column: str, max_rows: int
) -> tuple[DataFrame, dict]:
    """Return a sample of at most `max_rows` rows, balanced by `label`, and the input row count per label.

    Rare labels are kept in full, null labels are dropped, and sampling is deterministic on `key_column`.
    Rows are filtered before they are shuffled.
    """
    labelled = df.where(col("label").isNotNull())
    counts = dict(labelled.groupBy("label").count().limit(max_rows + 1).collect())
    if len(counts) > max_rows:
        raise InputError(
            f"there are more labels than the {max_rows} training rows allowed"
        )
    if not counts:
        return labelled, counts
    quota = _compute_class_quota(list(counts.values()), max_rows)
    fractions = create_map(
        *(
            lit(value)
            for label, count in counts.items()
            for value in (label, quota / count)
        )
    )
    rank = _hash_to_unit_interval(key_column) / fractions[col("label")]
    return labelled.where(rank < 1).orderBy(rank, *df.columns).limit(max_rows), counts


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    id_column: str,
    text_column: str,
    max_rows: int,
) -> tuple[DataFrame, dict]:
    """Return at most `max_rows` rows of `id`, `label` and `text`, and the row count per label in `labels`.

    The labels are sampled first and then broadcast, so the corpus is scanned but never shuffled. If several
    documents share an id, only one of their texts is used.
    """
    id_labels = labels.select(
        quoted_col(id_column).alias("id"), quoted_col(label_column).alias("label")
    )
    sampled_labels, counts = sample_by_label(
        id_labels.where(col("id").isNotNull()), "id", max_rows
    )
    texts = documents.select(
        quoted_col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    sampled_texts = texts.join(broadcast(stored(sampled_labels)), "id")
    return sampled_texts.groupBy("id", "label").agg(F.max("text").alias("text")), counts
