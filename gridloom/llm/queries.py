"""Report queries that each run one corpus operator, with production settings, on the tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from gridloom.llm.alignment import align_tokens, count_links, score_links
from gridloom.llm.chat import PART_BYTES, format_chats, parse_chats
from gridloom.llm.decontamination import find_contamination
from gridloom.llm.extraction import extract_main_text
from gridloom.llm.language_id import fit_language_model, identify_languages
from gridloom.llm.minhash import MinHash
from gridloom.llm.near_duplicates import find_near_duplicates
from gridloom.llm.packing import pack_sequences
from gridloom.llm.pii import find_pii
from gridloom.llm.pii_candidates import PII_KINDS
from gridloom.llm.quality_classifier import fit_quality_model, score_quality
from gridloom.llm.quality_rules import apply_quality_rules
from gridloom.llm.repeats import remove_repeats
from gridloom.llm.scratch import stored
from gridloom.llm.search import search
from gridloom.llm.spans import total_length
from gridloom.llm.tokenization import tokenize, tokenizer_path
from gridloom.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from gridloom.storage import release

TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
END_OF_DOCUMENT = 1
SEQUENCE_LENGTH = 2048
# Each sequence holds a single document chunk, so the chunk's offset in the sequence is always 0.
_PIECE_LAYOUT = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "0L AS offset",
)


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Read a Parquet table from `folder`, selecting `columns`, or all columns if none are given."""
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns or "*")


def held_out(n_folds: int, fold: int) -> Column:
    """Return a boolean column that is true when `doc_id` hashes to the held-out fold, and false for null ids."""
    return (
        (crc32(col("doc_id").cast("string").cast("binary")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    documents = read_table(spark, folder, "documents", "doc_id", "text", "lang")
    is_held_out = held_out(5, 0)
    model = fit_language_model(documents.where(~is_held_out))
    return identify_languages(documents, model).select(
        "doc_id", is_held_out, "lang_pred", "score", "runner_up", "ambiguous"
    )


def check_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and rule results. `base_failed` flags short or mostly repetitive documents."""
    results = apply_quality_rules(
        read_table(spark, folder, "documents", "doc_id", "text")
    )
    base_failed = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return results.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        "failed_rules",
    )


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page as a single line."""
    pages = extract_main_text(
        read_table(spark, folder, "pages", "page_id", "url", "html"), separator=" "
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the documents, using only positive labels."""
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    is_held_out = held_out(3, 1)
    trusted = read_table(spark, folder, "labels", "doc_id", "quality").where(
        (col("quality") == 1) & ~is_held_out
    )
    model = fit_quality_model(documents.where(~is_held_out), trusted)
    return score_quality(documents, model).select(
        "doc_id", is_held_out, "score", "predicted"
    )


def _tokenize_documents(documents: DataFrame) -> DataFrame:
    return tokenize(
        documents.select("doc_id", "text"), tokenizer_path(TOKENIZER), END_OF_DOCUMENT
    ).drop("text")


def packed(documents: DataFrame) -> DataFrame:
    """Pack documents into training sequences, with `tokens` encoded as little-endian 16-bit ids.

    Token ids are materialised between tokenization and packing so that a task needs one Python worker instead of two.
    """
    tokenized = stored(_tokenize_documents(documents))
    sequences = pack_sequences(tokenized, SEQUENCE_LENGTH, token_type="uint16")
    release(tokenized)
    return sequences.selectExpr(*_PIECE_LAYOUT, "tokens")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences, with a checksum of its token ids."""
    tokenized = _tokenize_documents(read_table(spark, folder, "documents"))
    return pack_sequences(
        tokenized, SEQUENCE_LENGTH, token_type="uint16", layout_only=True
    ).selectExpr(*_PIECE_LAYOUT)


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries, sorted in `PII_KINDS` order and then by start."""
    kinds = array(*map(lit, PII_KINDS))

    def to_sortable_entry(span: Column) -> Column:
        label = concat_ws(":", span["kind"], span["start"], span["end"]).alias("label")
        return struct(
            array_position(kinds, span["kind"]).alias("rank"),
            span["start"].alias("start"),
            label,
        )

    return array_join(sort_array(transform(spans, to_sortable_entry))["label"], ",")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII in each document: counts and a digest of the `certain` spans, plus a list of all spans."""
    detections = find_pii(read_table(spark, folder, "documents", "doc_id", "text"))
    detections = detections.withColumn(
        "certain", F.filter("pii", lambda span: span["certain"])
    )
    count_template = "bigint(size(filter(certain, span -> span.kind = '{0}'))) AS n_{0}"
    return detections.select(
        "doc_id",
        *(
            expr(count_template.format(kind))
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(_format_spans(col("certain")), 256).alias("base_sha256"),
        _format_spans(col("pii")).alias("spans"),
    )


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark contamination, with a count and digest of the matched items."""
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    return find_contamination(documents, read_table(spark, folder, "benchmark")).select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        *("contaminated", "longest_match"),
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on 75% of the labelled documents in `folder`."""
    labels = read_table(spark, folder, "labels", "doc_id", "toxic").where(
        ~held_out(4, 2)
    )
    return fit_toxicity_model(read_table(spark, folder, "documents"), labels)


def classify_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity."""
    scored = score_toxicity(
        read_table(spark, folder, "documents", "doc_id", "text"),
        train_toxicity_model(spark, folder),
    )
    return scored.select("doc_id", held_out(4, 2), "score", "predicted", "n_clauses")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes; report per-document counts and a digest of the remaining bytes.

    A 50-word passage is often shorter than 400 bytes. `n_passage_bytes` counts the bytes in repeated passages of at
    least 50 words, which are also removed from the cleaned `text`.
    """
    cleaned = remove_repeats(
        read_table(spark, folder, "documents", "doc_id", "text"),
        min_length=400,
        min_words=50,
    )
    return cleaned.select(
        *("doc_id", "n_bytes", "n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        total_length(col("passages")).alias("n_passage_bytes"),
        col("clean_text").alias("text"),
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those whose three-word shingle sets are at least 85% similar."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), MinHash(width=3, threshold=0.85)
    )


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Align two tokenizations of each document; report a digest of its groups and its link frequency statistics."""
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    aligned = align_tokens(
        documents, *map(tokenizer_path, ALIGNED_TOKENIZERS), as_text=True
    )
    digest = (
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    aligned = stored(
        aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links")
    )
    scored = score_links(aligned, count_links(aligned))
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def search_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 matching documents for each benchmark item."""
    return search(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "benchmark"),
        top=20,
    )


def summarise_chats(
    conversations: DataFrame, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Format each conversation, parse it back, and compute digests of its turns and loss-masked text.

    A digest cannot be computed part by part, so this is the only step that reassembles very long conversations.
    """
    parsed = parse_chats(format_chats(conversations, part_bytes=part_bytes)).selectExpr(
        *(
            "conv_id",
            "part",
            "bigint(size(turns)) AS n_turns",
            "bigint(length(formatted)) AS formatted_chars",
        ),
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS said",
        "array_join(loss_texts, '') AS masked",
    )
    concat_sql = (
        "array_join(sort_array(collect_list(struct(part, {0}))).{0}, '') AS {0}".format
    )
    aggs = (
        "sum(n_turns) AS n_turns",
        "sum(formatted_chars) AS formatted_chars",
        concat_sql("said"),
        concat_sql("masked"),
    )
    reassembled = (
        parsed.where("part IS NOT NULL").groupBy("conv_id").agg(*map(expr, aggs))
    )
    return reassembled.unionByName(
        parsed.where("part IS NULL").drop("part")
    ).selectExpr(
        *("conv_id", "n_turns", "sha2(said, 256) AS turns_sha256"),
        *(
            "bigint(length(masked)) AS loss_chars",
            "sha2(masked, 256) AS loss_sha256",
            "formatted_chars",
        ),
    )
