"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the `documents`,
`labels` and `benchmark` tables. Every stage except the last preserves its input columns, regardless of their names.
Empty input yields empty output. A null or empty text passes every stage and is packed as a single EOS token.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from gridloom.llm.decontamination import decontaminate
from gridloom.llm.near_duplicates import drop_near_duplicates
from gridloom.llm.pii import redact_pii
from gridloom.llm.queries import packed, read_table, train_toxicity_model
from gridloom.llm.scratch import step_settings
from gridloom.llm.toxicity import drop_toxic
from gridloom.storage import LoopCheckpoint


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars`, if the column exists, after a stage has modified the text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by the toxicity grammar, using a lexicon trained on the labelled documents in `sf_dir`.

    Long texts are not truncated, a score equal to the threshold is rejected, and duplicate rows get the same result.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the row with the smallest id in each cluster.

    Long texts are compared in full. Exact duplicates are reduced to one row, and ties on id are broken by text hash.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and remove benchmark passages from the rest.

    Long texts are searched in full, the threshold is inclusive, and duplicate rows get the same result.
    """
    return _refresh_char_counts(
        decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace addresses, account numbers and credentials with placeholders in texts of any length.

    All rows are kept, including duplicates. If two spans have the same offsets, the more likely match determines
    the placeholder.
    """
    return _refresh_char_counts(redact_pii(docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with `tokens` encoded as little-endian 16-bit ids.

    Long texts span multiple sequences, duplicate rows are all packed, and texts of equal length keep their order.
    """
    return packed(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("pii", redact_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output as Parquet to the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = LoopCheckpoint()
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with step_settings(spark):
            docs, _ = checkpoint.advance(result, "count(*)")
    return docs
