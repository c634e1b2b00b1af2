"""Exact batch BM25 search over a corpus, using a Bloom signature index.

The index is built map-side, without a shuffle. A search then runs in two passes:

1. The signatures give an upper bound on each document's score. For each query, the few documents with the highest
   bounds are scored exactly, and the k-th best score becomes the pruning threshold.
2. Every document whose upper bound meets the threshold is scored exactly. The rest provably cannot be in the top k.

Only the texts being scored are shuffled, once per pass, on a key that is unique to each distinct row. Frequent terms
cost no more than rare ones, since there are no posting lists to collect.
"""

from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    regexp_extract_all,
    spark_partition_id,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gridloom.llm.arrays import to_list_array
from gridloom.llm.columns import quoted_col, row_key, iter_text_chunks, text_or_empty
from gridloom.llm.ranking import Bm25, QuerySet
from gridloom.llm.scratch import (
    broadcast_model,
    step_settings,
    stored,
    materialize_with_metric,
)
from gridloom.llm.sieve import apply_bloom_filter
from gridloom.llm.signatures import SignatureBlock, TermCounts, build_signature_blocks
from gridloom.operators.joins import skew_safe_join, union_by_name
from gridloom.operators.ordering import with_running_sum
from gridloom.operators.versions import top_n_per_key
from gridloom.storage import release

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Queries are broadcast in sets of up to this many bytes, plus one query. Each counts as at least `_LEAST_QUERY_BYTES`.
QUERY_SET_BYTES = 1 << 20
_LEAST_QUERY_BYTES = 256
_CHUNK_BYTES = 1 << 22
_SEEDS_PER_RANK = 2
_SALTS = 64

_BLOCK = {
    "keys": pa.list_(pa.int64()),
    "lengths": pa.list_(pa.int64()),
    "peaks": pa.list_(pa.int64()),
}
_INDEX = pa.schema(
    _BLOCK | {"slices": pa.binary(), "term": pa.binary(), "n_holders": pa.int32()}
)

Batches = Iterator[pa.RecordBatch]


def _keyed(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Add a hash `key` of the ID and text. Colliding rows are just scored together, which does not affect results."""
    docs_df = documents.select(
        quoted_col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    return docs_df.withColumn("key", xxhash64("doc_id", "text"))


def _build_index_rows(batches: Batches, bits_per_entry: int) -> Batches:
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            term_counts, keys = TermCounts(texts), np.asarray(batch["key"][row_slice])
            for block_rows, block in build_signature_blocks(
                term_counts, bits_per_entry
            ):
                row = block._asdict() | {
                    "keys": keys[block_rows],
                    "slices": block.slices.tobytes(),
                }
                yield pa.RecordBatch.from_pylist([row], _INDEX)
            null_columns = [
                pa.nulls(len(term_counts.terms), dtype) for dtype in _INDEX.types[:-2]
            ]
            doc_freqs = np.bincount(term_counts.numbers).astype(np.int32)
            yield pa.record_batch(
                [*null_columns, term_counts.terms.cast(pa.binary()), doc_freqs], _INDEX
            )


def build_index(
    documents: DataFrame,
    *,
    bits_per_entry: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Build a corpus index that can be stored and passed to `search` as long as the documents are unchanged.

    Each row holds either a signature block or a `term` with its document frequency (`n_holders`) in a chunk of a few
    megabytes. Increasing `bits_per_entry` enlarges the index and reduces scoring work, but never changes the ranking.
    """
    keyed = _keyed(documents, id_column, text_column).select("key", "text")
    return keyed.mapInArrow(
        partial(_build_index_rows, bits_per_entry=bits_per_entry),
        from_arrow_schema(_INDEX),
    )


def _compute_upper_bounds(
    batches: Batches, query_set: QuerySet
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document keys and score upper bounds for each signature block."""
    for batch in batches:
        for *arrays, slices in zip(*batch.columns):
            keys, lengths, peaks = (np.asarray(array.values) for array in arrays)
            bits = np.frombuffer(slices.as_buffer(), np.uint8).reshape(
                -1, (len(keys) + 7) // 8
            )
            yield keys, query_set.upper_bounds(SignatureBlock(lengths, peaks, bits))


def _select_top_bounds(batches: Batches, asked: Broadcast, limit: int) -> Batches:
    """For each query, yield the `limit` documents in this partition with the highest positive upper bounds."""
    top_bounds, top_keys = np.zeros((2, len(asked.value.queries), limit), np.int64)
    for keys, bounds in _compute_upper_bounds(batches, asked.value):
        top_bounds = np.hstack([top_bounds, bounds])
        top_keys = np.hstack([top_keys, np.broadcast_to(keys, bounds.shape)])
        top_indices = np.argpartition(top_bounds, -limit)[:, -limit:]
        top_bounds = np.take_along_axis(top_bounds, top_indices, 1)
        top_keys = np.take_along_axis(top_keys, top_indices, 1)
    yield pa.record_batch(
        {
            "place": np.nonzero(top_bounds)[0],
            "key": top_keys[top_bounds > 0],
            "bound": top_bounds[top_bounds > 0],
        }
    )


def _prune_candidates(
    batches: Batches, asked: Broadcast, floors: np.ndarray
) -> Batches:
    """Yield documents whose upper bound meets at least one query's threshold, with the indices of those queries."""
    for keys, bounds in _compute_upper_bounds(batches, asked.value):
        meets_threshold = bounds.T >= floors
        n_matches = meets_threshold.sum(axis=1)
        has_match = n_matches > 0
        yield pa.record_batch(
            {
                "key": keys[has_match],
                "places": to_list_array(
                    n_matches[has_match], np.nonzero(meets_threshold)[1]
                ),
            }
        )


def _compute_exact_scores(batches: Batches, asked: Broadcast) -> Batches:
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES // 4):
            query_lists = batch["places"][row_slice]
            doc_indices = np.asarray(query_lists.value_parent_indices())
            query_indices = np.asarray(query_lists.flatten())
            scores = asked.value.scores(texts, doc_indices, query_indices)
            yield pa.record_batch(
                {
                    "query": asked.value.queries[query_indices],
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "score": scores,
                }
            )


def _top_k_per_query(
    rows: DataFrame, query: str, order_by: list[str], limit: int
) -> DataFrame:
    """Return the top `limit` rows per query with their `rank`. Merges in two stages, as there may be many tasks."""
    salted_df = rows.withColumn("salt", spark_partition_id() % _SALTS)
    partial_top_df = top_n_per_key(
        salted_df, [query, "salt"], order_by, limit, "rank"
    ).drop("salt", "rank")
    return top_n_per_key(partial_top_df, [query], order_by, limit, "rank")


def _ranked(
    keyed: DataFrame, candidates: DataFrame, asked: Broadcast, top: int
) -> DataFrame:
    """Rank `candidates` by exact score. Each has a document `key` and the query indices (`places`) to score it for."""
    candidates, n_candidates = materialize_with_metric(candidates, "count(*)")
    candidate_docs_df = skew_safe_join(
        apply_bloom_filter(keyed, candidates, n_candidates, "key"), candidates, ["key"]
    )
    schema = keyed.selectExpr("0L AS query", "doc_id", "0L AS score").schema
    scored_df = candidate_docs_df.mapInArrow(
        partial(_compute_exact_scores, asked=asked), schema
    ).where("score > 0")
    ranking_df = stored(
        _top_k_per_query(scored_df, "query", ["score DESC", "doc_id NULLS LAST"], top)
    )
    release(candidates)
    return ranking_df


def _search_query_set(
    keyed: DataFrame, blocks: DataFrame, query_set: QuerySet, top: int
) -> DataFrame:
    query_broadcast = broadcast_model(keyed.sparkSession, query_set)
    n_seeds = _SEEDS_PER_RANK * top
    select_seeds = partial(_select_top_bounds, asked=query_broadcast, limit=n_seeds)
    partition_seeds_df = blocks.mapInArrow(
        select_seeds, "place long, key long, bound long"
    )
    seeds_df = _top_k_per_query(
        partition_seeds_df, "place", ["bound DESC", "key"], n_seeds
    )
    first_pass_df = _ranked(
        keyed,
        seeds_df.groupBy("key").agg(collect_set("place").alias("places")),
        query_broadcast,
        top,
    )

    thresholds = np.ones(len(query_set.queries), np.int64)
    kth_results = first_pass_df.where(col("rank") == top).toArrow()
    thresholds[np.searchsorted(query_set.queries, kth_results["query"])] = kth_results[
        "score"
    ]
    release(first_pass_df)

    candidates_df = blocks.mapInArrow(
        partial(_prune_candidates, asked=query_broadcast, floors=thresholds),
        "key long, places array<long>",
    )
    ranking_df = _ranked(keyed, candidates_df.distinct(), query_broadcast, top)
    query_broadcast.destroy()
    return ranking_df


def _compute_term_weights(
    numbered: DataFrame, index: DataFrame, n_documents: int
) -> DataFrame:
    """Compute `weight` (term count times IDF) per `query` and `term`, dropping terms that cannot add to any score."""
    terms = regexp_extract_all(
        translate("text", ascii_uppercase, ascii_lowercase), lit(TERM), 0
    )
    query_terms_df = numbered.select(
        "query", explode(terms.cast("array<binary>")).alias("term")
    )
    term_counts_df, n_rows = materialize_with_metric(
        query_terms_df.groupBy("query", "term").count(), "count(*)"
    )
    filtered_index_df = apply_bloom_filter(
        index.where("term IS NOT NULL"), term_counts_df, n_rows, "term"
    )
    doc_freqs_df = filtered_index_df.groupBy("term").agg(F.sum("n_holders").alias("df"))
    weight_expr = (
        f"count * floor(1000 * ln({2 * n_documents + 2}D / (2 * df + 1))) AS weight"
    )
    weights_df = skew_safe_join(term_counts_df, doc_freqs_df, ["term"]).selectExpr(
        "query", "term", weight_expr
    )
    weights_df = stored(weights_df.where("weight > 0").sortWithinPartitions("query"))
    release(term_counts_df)
    return weights_df


def search(
    documents: DataFrame,
    queries: DataFrame,
    top: int = 20,
    *,
    index: DataFrame | None = None,
    scoring: Bm25 = Bm25(),
    query_set_bytes: int = QUERY_SET_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "item_id",
    query_text_column: str = "text",
) -> DataFrame:
    """Return the `top` positive-scoring documents per query as `item_id`, `rank` (1-based), `doc_id` and `score`.

    A term is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Its IDF weight is
    `floor(1000 * ln((2N + 2) / (2df + 1)))`, where N is the number of documents with at least one term, and it counts
    once per occurrence in the query. If no prebuilt `index` of these documents is given, one is built for this search.
    Queries are processed in batches of `query_set_bytes`, with two passes per batch. This limits the broadcast size
    and does not affect results.

    Ties are broken by ascending ID, nulls last. Null or empty texts have no terms and never match, as either queries
    or documents. Long texts are not truncated. Duplicate documents are counted and ranked once per row. Queries are
    deduplicated, but different texts sharing an ID (even a null one) are ranked separately. The result is empty if
    either input is empty. Other input columns are ignored.
    """
    if top < 1:
        raise ValueError("top must be at least 1")
    keyed = _keyed(documents, id_column, text_column)
    index_df = (
        stored(build_index(documents, id_column=id_column, text_column=text_column))
        if index is None
        else index
    )
    blocks = index_df.where("slices IS NOT NULL").select(*_BLOCK, "slices")
    n_documents, n_terms = (
        index_df.selectExpr("explode(lengths) AS n")
        .selectExpr("count(*)", "sum(n)")
        .first()
    )

    # Identify each query by its cumulative byte offset, so that a range of offsets gives a batch of bounded size.
    distinct_queries_df = queries.select(
        quoted_col(query_id_column).alias("item_id"),
        text_or_empty(query_text_column).alias("text"),
    ).distinct()
    size_expr = f"greatest(octet_length(text), {_LEAST_QUERY_BYTES})"
    with step_settings(documents.sparkSession):
        cumulative_df = with_running_sum(
            distinct_queries_df.withColumn("key", row_key("item_id", "text")),
            [],
            "key",
            size_expr,
            "reach",
        )
    numbered, max_offset = materialize_with_metric(
        cumulative_df.selectExpr("item_id", "text", f"reach - {size_expr} AS query"),
        "max(query)",
    )
    weights_df = _compute_term_weights(numbered, index_df, n_documents)

    rankings = [
        keyed.selectExpr("0L AS query", "doc_id", "0L AS score", "0 AS rank").limit(0)
    ]
    for start in range(0, (max_offset or 0) + 1, query_set_bytes):
        batch_weights = weights_df.where(
            col("query").between(start, start + query_set_bytes - 1)
        ).toArrow()
        if batch_weights.num_rows:
            rankings.append(
                _search_query_set(
                    keyed,
                    blocks,
                    QuerySet(batch_weights, scoring, n_documents, n_terms),
                    top,
                )
            )
    for df in (cumulative_df, weights_df, *([index_df] if index is None else [])):
        release(df)
    return (
        union_by_name(rankings)
        .join(numbered, "query")
        .select("item_id", "rank", "doc_id", "score")
    )
