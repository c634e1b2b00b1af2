"""Detect and remove benchmark contamination in training text.

Tasks build a suffix automaton for each shard of the benchmark items, and the corpus is scanned against them
without a shuffle. Words are runs of ASCII letters, ASCII digits and any non-ASCII characters, with A to Z
lowercased, and are compared by 64-bit hash.
"""

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    greatest,
    length,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from gridloom.llm.arrays import GOLDEN_RATIO_64, run_start_mask, distinct, merge_ranges
from gridloom.llm.columns import (
    annotate,
    digest,
    let,
    quoted_col,
    restore_original_columns,
    cumulative_scan,
    pack_original_columns,
    text_or_empty,
    unique_column_name,
    append_struct_fields,
)
from gridloom.llm.scratch import stored, materialize_with_metric
from gridloom.llm.sharded_models import ShardedModels
from gridloom.llm.sieve import apply_bloom_filter
from gridloom.llm.suffix_automaton import SuffixAutomaton
from gridloom.llm.words import NOT_ALPHANUMERIC, Words, build_word_table
from gridloom.operators.joins import union_by_name
from gridloom.storage import release

_WORD_TABLE = build_word_table(NOT_ALPHANUMERIC)
_PREFILTER_BITS = 22
_SPAN_SCHEMA = (
    "struct<first_word: long, end_word: long, first_byte: long, end_byte: long>"
)
_MATCHES_SCHEMA = f"struct<n_words: long, spans: array<{_SPAN_SCHEMA}>, item_ids: array<string>, longest_match: long>"


def _prefilter_slots(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * GOLDEN_RATIO_64) >> np.uint64(64 - _PREFILTER_BITS)).astype(
        np.int64
    )


def _bigram_slots(hashes: np.ndarray) -> np.ndarray:
    return _prefilter_slots(hashes[:-1] * GOLDEN_RATIO_64 + hashes[1:])


class BenchmarkIndex:
    """A suffix automaton over benchmark items, with two prefilters that skip words that cannot be in a match."""

    def __init__(self, item_ids: list[str | None], texts: list[bytes], window: int):
        words = Words(texts, _WORD_TABLE)
        hashes = words.hashes()
        bounds = words.bounds.tolist()
        self._item_ids = item_ids
        self._vocabulary = distinct(hashes)
        tokens = np.searchsorted(self._vocabulary, hashes)
        self._automaton = SuffixAutomaton(
            [tokens[a:b].tolist() for a, b in zip(bounds, bounds[1:])], window
        )

        self._known_pairs = np.zeros(1 << _PREFILTER_BITS, bool)
        self._known_pairs[_bigram_slots(hashes)] = True
        # For items shorter than the window, store the length difference in words, keyed by the item's first word.
        self._discounts = np.zeros(1 << _PREFILTER_BITS, np.min_scalar_type(window))
        is_short = (words.counts > 0) & (words.counts < window)
        discounts = (window - words.counts[is_short]).astype(self._discounts.dtype)
        np.maximum.at(
            self._discounts,
            _prefilter_slots(hashes[words.bounds[:-1][is_short]]),
            discounts,
        )

    def _suspect_runs(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the maximal runs of words that pass the bigram prefilter and are long enough to contain a match."""
        is_boundary = np.ones(len(words) + 1, bool)
        is_boundary[1:-1] = ~self._known_pairs[_bigram_slots(hashes)]
        is_boundary[words.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        discounts = np.maximum.reduceat(
            self._discounts[_prefilter_slots(hashes)], boundaries[:-1]
        )
        candidates = np.flatnonzero(
            np.diff(boundaries) + discounts >= self._automaton.window
        )
        return zip(boundaries[candidates].tolist(), boundaries[candidates + 1].tolist())

    def _occurrences(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Return the `SuffixAutomaton.windows_in` rows for all texts, with end offsets relative to the batch start."""
        matches = []
        if len(words) and len(self._vocabulary):
            for start, stop in self._suspect_runs(words, hashes):
                tokens = np.searchsorted(self._vocabulary, hashes[start:stop]) % len(
                    self._vocabulary
                )
                tokens[self._vocabulary[tokens] != hashes[start:stop]] = -1
                matches += [
                    (start + end, *rest)
                    for end, *rest in self._automaton.windows_in(tokens.tolist())
                ]
        return np.array(matches, np.int64).reshape(-1, 4)

    def search(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, set[str]]]:
        """Yield (text index, occurrences, matched item ids) for each text that contains a matching window."""
        occurrences = self._occurrences(words, hashes)
        text_indices = np.searchsorted(words.bounds, occurrences[:, 0]) - 1
        group_starts = np.flatnonzero(run_start_mask(text_indices))
        for text_index, matches in zip(
            text_indices[group_starts].tolist(), np.split(occurrences, group_starts[1:])
        ):
            items = self._automaton.items_of(states=matches[:, 2]).tolist()
            yield text_index, matches, {self._item_ids[item] for item in items} - {None}


def _find_matches(indexes: list[BenchmarkIndex], texts: list[bytes]) -> list[tuple]:
    """Return (word count, merged match spans, matched item ids, longest match) for each text."""
    words = Words(texts, _WORD_TABLE)
    hashes = words.hashes()
    occurrences = defaultdict(list)
    item_ids = defaultdict(set)
    for index in indexes:
        for text_index, matches, ids in index.search(words, hashes):
            occurrences[text_index].append(matches)
            item_ids[text_index] |= ids

    results = [(count, [], [], 0) for count in words.counts.tolist()]
    for text_index, shard_matches in occurrences.items():
        ends, lengths, _, match_lengths = np.concatenate(shard_matches).T
        starts, ends = merge_ranges(ends - lengths, ends)
        word_spans = np.column_stack([starts, ends]) - words.bounds[text_index]
        byte_spans = (
            np.column_stack([words.starts[starts], words.ends[ends - 1]])
            - words.origins[text_index]
        )
        spans = list(map(tuple, np.hstack([word_spans, byte_spans]).tolist()))
        results[text_index] = (
            results[text_index][0],
            spans,
            sorted(item_ids[text_index]),
            int(match_lengths.max()),
        )
    return results


def _build_sharded_indexes(
    items: DataFrame, window: int, shard_bytes: int
) -> ShardedModels:
    """Split the items into shards of about `shard_bytes` and build one index per shard."""

    def build_index(shard: pa.Table) -> BenchmarkIndex:
        return BenchmarkIndex(
            shard["id"].to_pylist(), shard["text"].cast(pa.binary()).to_pylist(), window
        )

    total_bytes = items.agg(
        F.sum(octet_length("text") + coalesce(octet_length("id"), lit(0)) + 1)
    ).first()[0]
    return ShardedModels(
        items.distinct(), max(1, ceil((total_bytes or 0) / shard_bytes)), build_index
    )


def _with_matches(
    documents: DataFrame, indexes: Broadcast, text_column: str, matches_column: str
) -> DataFrame:
    def compute_matches(texts: list[bytes]) -> dict:
        return {matches_column: _find_matches(indexes.value, texts)}

    return annotate(
        documents, text_column, f"{matches_column} {_MATCHES_SCHEMA}", compute_matches
    )


def _scan_for_matches(texts: DataFrame, indexes: Broadcast) -> DataFrame:
    """Materialize the results for matching texts only, identified by `key`, then destroy the index broadcast."""
    annotated = _with_matches(texts, indexes, "text", "found")
    matches = stored(annotated.where("size(found.spans) > 0").select("key", "found.*"))
    indexes.destroy()
    return matches


def _merge_matches(
    df: DataFrame, matches: DataFrame, key_column: str, matches_column: str
) -> DataFrame:
    """Merge `matches` from additional scans into `matches_column`. Rows with no additional matches are not shuffled."""
    aggregations = (
        flatten(collect_set(column)).alias(column) for column in ("spans", "item_ids")
    )
    extra_matches = matches.groupBy("key").agg(
        struct(*aggregations, F.max("longest_match").alias("longest_match"))
    )
    existing, extra = col(matches_column), col(
        extra_column := unique_column_name(df, "further")
    )
    extra_matches, n_texts = materialize_with_metric(
        extra_matches.toDF(key_column, extra_column), "count(*)"
    )
    release(matches)
    merged = struct(
        existing["n_words"].alias("n_words"),
        sort_array(concat(existing["spans"], extra["spans"])).alias("spans"),
        sort_array(array_union(existing["item_ids"], extra["item_ids"])).alias(
            "item_ids"
        ),
        greatest(existing["longest_match"], extra["longest_match"]).alias(
            "longest_match"
        ),
    )
    unmatched, candidates = (
        apply_bloom_filter(df, extra_matches, n_texts, key_column, how)
        for how in ("left_anti", "left_semi")
    )
    joined = candidates.join(extra_matches, key_column, "left").withColumn(
        matches_column, when(extra.isNull(), existing).otherwise(merged)
    )
    return unmatched.drop(key_column).union(joined.drop(key_column, extra_column))


def _count_matched_words(spans: Column) -> Column:
    def count_covered(max_ends: Column) -> Column:
        increments = transform(
            spans,
            lambda span, i: max_ends[i]
            - greatest(span["first_word"], get(max_ends, i - 1)),
        )
        return aggregate(increments, lit(0).cast("long"), lambda acc, x: acc + x)

    return let(cumulative_scan(spans["end_word"], greatest), count_covered)


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_gaps(data: Column) -> Column:
        starts = array_prepend(
            cumulative_scan(spans["end_byte"], greatest), lit(0).cast("long")
        )
        stops = array_append(spans["first_byte"], length(data).cast("long"))
        gaps = zip_with(
            starts,
            stops,
            lambda start, stop: substring(data, start + 1, stop - start).cast("string"),
        )
        return array_join(gaps, "")

    return when(size(spans) > 0, let(text.cast("binary"), concat_gaps)).otherwise(text)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    max_coverage_percent: float = 5,
    shard_bytes: int = 4 << 20,
    scan_bytes: int = 256 << 20,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Append columns describing the overlap between each document's full text and the `benchmark` items.

    A word is matched if it is part of `window` consecutive words that also occur in an item, or of an occurrence of
    an entire shorter item. The output columns are `n_words`; `n_hit`, the number of matched words; `item_ids`, sorted
    as strings; `longest_match`, the length in words of the longest run from one item that ends in a matching window,
    or 0; `contaminated`, true if there are matched words and they make up at least `max_coverage_percent` of the
    words; and `clean_text`, the text with matched spans removed.

    Each task indexes about `shard_bytes` of items, and an index is roughly ten times the size of its items. Each
    corpus scan uses as many indexes as fit in `scan_bytes`, which must fit in every Python worker's memory. Remaining
    indexes require additional scans, which store only the spans they find; the result is the same.

    Null text has no words and stays null. Items with no words match nothing, items with a null id match but are not
    listed, and duplicate ids are listed once. All rows are preserved, including duplicates, and empty input produces
    no rows. Input columns with the same name as an output column are replaced.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    items = benchmark.select(
        quoted_col(item_id_column).cast("string").alias("id"),
        text_or_empty(item_text_column).alias("text"),
    )
    matches_column = unique_column_name(documents, "findings")
    key_column = unique_column_name(documents, "text_key")
    indexes = _build_sharded_indexes(items, window, shard_bytes)
    first_scan, *extra_scans = indexes.loads(scan_bytes)
    df = _with_matches(
        documents, indexes.broadcast(first_scan), text_column, matches_column
    )
    texts = documents.select(
        digest(text_or_empty(text_column)).alias("key"),
        text_or_empty(text_column).alias("text"),
    )
    if extra_matches := [
        _scan_for_matches(texts, indexes.broadcast(shards)) for shards in extra_scans
    ]:
        df = _merge_matches(
            df.withColumn(key_column, digest(text_or_empty(text_column))),
            union_by_name(extra_matches),
            key_column,
            matches_column,
        )
    indexes.release()

    matches = col(matches_column)

    def build_result(n_hit: Column) -> Column:
        return struct(
            matches["n_words"].alias("n_words"),
            n_hit.alias("n_hit"),
            matches["item_ids"].alias("item_ids"),
            matches["longest_match"].alias("longest_match"),
            (
                (n_hit > 0) & (100 * n_hit >= max_coverage_percent * matches["n_words"])
            ).alias("contaminated"),
        )

    clean_text = _remove_spans(quoted_col(text_column).cast("string"), matches["spans"])
    return append_struct_fields(
        df,
        let(_count_matched_words(matches["spans"]), build_result).withField(
            "clean_text", clean_text
        ),
    ).drop(matches_column)


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, *, text_column: str = "text", **options
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the rest, preserving the input columns.

    See `find_contamination` for options and edge case handling.
    """
    annotated = find_contamination(
        pack_original_columns(documents, text_column), benchmark, **options
    )
    return restore_original_columns(
        annotated.where(~col("contaminated")),
        documents,
        {text_column: col("clean_text")},
    )
