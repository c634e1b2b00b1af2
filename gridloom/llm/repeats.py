"""Exact substring deduplication: remove every long passage that occurs more than once in a corpus.

A single suffix array over the whole corpus would require a cluster-wide, byte-level sort. Instead, the corpus is
partitioned so that identical substrings land in the same group, and each task indexes its groups independently:

1. `anchors` splits the texts into segments. A segment whose anchor is unique cannot contain a repeat.
2. The remaining segments are shuffled to their anchor's group. Consecutive anchors of a text share a group, so a
   duplicated passage stays contiguous.
3. `bwt` finds the repeats within each group by comparing the actual bytes.

An anchor with too much text for one group, as in boilerplate, is a hot key and is flagged `crowded`. Its segments are
deduplicated and counted, and the distinct ones are processed recursively with longer anchors to reduce the skew.
At the last level the anchor is the whole substring, and each distinct one is indexed once, with its count.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    flatten,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)

from gridloom.llm.anchors import MIN_ANCHOR_LENGTH, cut_segments
from gridloom.llm.arrays import run_start_mask, expand_runs, sizes_to_offsets, slices
from gridloom.llm.bwt import find_repeated_ranges
from gridloom.llm.columns import (
    CHUNK_BYTES,
    digest,
    row_key,
    text_or_empty,
    unique_column_name,
    append_struct_fields,
)
from gridloom.llm.scratch import stored, materialize_with_metric
from gridloom.llm.sieve import apply_bloom_filter
from gridloom.llm.spans import extract_byte_gaps, merge_spans, total_length
from gridloom.llm.word_codes import (
    CODE_BYTES,
    word_spans_to_byte_spans,
    encode_word_codes,
)
from gridloom.operators.joins import skew_safe_join
from gridloom.session import get_task_count
from gridloom.storage import release

_ANCHORS_PER_GROUP = 32
_INDEX_BYTES = 1 << 19
_LARGE_ROW_COUNT = 1 << 14
# Slack (repeat length minus anchor length) at each recursion level, as a fraction of the repeat length.
_SLACK_SHARES = (0.68, 0.04, 0)
_KEY_BYTES = 16

Batches = Iterator[pa.RecordBatch]


def _split_by_column(
    batches: Batches, column: str
) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Split each batch by the distinct values of `column`, yielding (sub-batch, value) pairs."""
    for batch in batches:
        values = pc.unique(batch[column]).to_pylist()
        for value in values:
            yield (
                batch.filter(pc.equal(batch[column], value))
                if len(values) > 1
                else batch
            ), value


def _encode_word_rows(batches: Batches) -> Batches:
    """Encode `data` as word codes where `in_words` is true, and pass the other rows through unchanged."""
    for batch, in_words in _split_by_column(batches, "in_words"):
        yield (
            batch.drop_columns(["data"]).append_column(
                "data", encode_word_codes(batch["data"])
            )
            if in_words
            else batch
        )


def _split_into_segments(batches: Batches, slack_share: float) -> Batches:
    """Split each text into segments, each with a candidate group (`home`) for its anchor."""
    for batch, length in _split_by_column(_encode_word_rows(batches), "length"):
        slack = min(int(slack_share * length), length - MIN_ANCHOR_LENGTH)
        texts = batch["data"]
        copies = np.asarray(batch["copies"])
        seeds = np.asarray(batch["seed"])
        n_substrings = np.maximum(np.asarray(pc.binary_length(texts)) - length + 1, 0)
        # Split long texts into overlapping parts to keep working memory bounded.
        row_indices, part_indices = expand_runs(-(-n_substrings // CHUNK_BYTES))
        part_offsets = part_indices * CHUNK_BYTES
        sizes = (
            np.minimum(n_substrings[row_indices] - part_offsets, CHUNK_BYTES)
            + length
            - 1
        )
        for chunk in slices(sizes, CHUNK_BYTES, _LARGE_ROW_COUNT):
            segments = cut_segments(
                _slice_bytes(
                    texts, row_indices[chunk], part_offsets[chunk], sizes[chunk]
                ),
                length,
                slack,
            )
            segment_rows = row_indices[chunk][segments.text]
            offsets = part_offsets[chunk][segments.text]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(segment_rows),
                    "start": (offsets + segments.start).astype(np.int32),
                    "size": (segments.end - segments.start).astype(np.int32),
                    "anchor": segments.anchor,
                    "occurrences": segments.occurrences * copies[segment_rows],
                    "home": seeds[segment_rows]
                    + offsets
                    + expand_runs(np.bincount(segments.text))[1] // _ANCHORS_PER_GROUP,
                }
            )


def _slice_bytes(
    texts: pa.BinaryArray,
    row_indices: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> list[bytes]:
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    starts, data = starts + np.frombuffer(offsets, np.int64)[
        texts.offset + row_indices
    ], memoryview(data)
    return [
        bytes(data[start : start + size])
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]


def _extract_passages(batches: Batches) -> Batches:
    """Extract the bytes of each text's `wanted` segments, merging adjacent non-`crowded` ones in the same group."""
    for batch, length in _split_by_column(_encode_word_rows(batches), "length"):
        row_indices = np.asarray(batch["wanted"].value_parent_indices())
        starts, sizes, groups, is_skewed = (
            np.asarray(field) for field in batch["wanted"].flatten().flatten()
        )
        is_passage_start = (
            run_start_mask(row_indices)
            | run_start_mask(groups)
            | run_start_mask(is_skewed)
            | is_skewed
        )
        is_passage_start[1:] |= starts[1:] != (starts + sizes - length + 1)[:-1]
        first_segments = np.flatnonzero(is_passage_start)
        last_segments = np.flatnonzero(np.roll(is_passage_start, -1))
        sizes = (starts + sizes)[last_segments] - starts[first_segments]
        for chunk in slices(sizes, _INDEX_BYTES, _LARGE_ROW_COUNT):
            indices = first_segments[chunk]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices[indices]),
                    "start": starts[indices],
                    "copies": batch["copies"].take(row_indices[indices]),
                    "length": batch["length"].take(row_indices[indices]),
                    "group": groups[indices],
                    "crowded": is_skewed[indices],
                    "data": pa.array(
                        _slice_bytes(
                            batch["data"],
                            row_indices[indices],
                            starts[indices],
                            sizes[chunk],
                        ),
                        pa.binary(),
                    ),
                }
            )


def _rebatch_by_group(batches: Batches) -> Batches:
    """Rebatch passages to about `_INDEX_BYTES` without splitting a group. The input must be sorted by group."""
    pending = []
    for input_batch in batches:
        (batch,) = (
            pa.Table.from_batches([*pending, input_batch]).combine_chunks().to_batches()
        )
        boundaries = np.r_[
            np.flatnonzero(run_start_mask(np.asarray(batch["group"]))), len(batch)
        ]
        sizes = np.diff(sizes_to_offsets(np.asarray(batch["size"]))[boundaries])
        *full_batches, last_batch = (
            batch[boundaries[chunk.start] : boundaries[chunk.stop]]
            for chunk in slices(sizes, _INDEX_BYTES, _LARGE_ROW_COUNT)
        )
        yield from full_batches
        pending = [last_batch]
    yield from pending


def _find_repeats_in_partition(batches: Batches) -> Batches:
    """Find the repeated ranges in a partition's passages. Duplicate passages are indexed once, with their count."""
    for batch, length in _split_by_column(_rebatch_by_group(batches), "length"):
        encoded = batch["data"].dictionary_encode()
        passages = encoded.dictionary.to_pylist()
        passage_ids = np.asarray(encoded.indices)
        range_passage_ids, starts, ends = find_repeated_ranges(
            passages, np.bincount(passage_ids, np.asarray(batch["copies"])), length
        )
        n_ranges = np.bincount(range_passage_ids, minlength=len(passages))
        row_indices, positions = expand_runs(n_ranges[passage_ids])
        range_indices = sizes_to_offsets(n_ranges)[passage_ids[row_indices]] + positions
        offsets = np.asarray(batch["start"])[row_indices]
        ranges = {
            "start": offsets + starts[range_indices],
            "end": offsets + ends[range_indices],
        }
        yield pa.record_batch({"key": batch["key"].take(row_indices), **ranges})


def _find_repeated_ranges(passages: DataFrame) -> DataFrame:
    """Find the repeated ranges in the passages, repartitioning so that each group is indexed by a single task."""
    return (
        passages.repartition(get_task_count(passages.sparkSession), "group")
        .sortWithinPartitions("length", "group")
        .withColumn("size", F.length("data"))
        .mapInArrow(_find_repeats_in_partition, "key binary, start long, end long")
    )


def _ranges_to_spans(ranges: DataFrame) -> DataFrame:
    spans_by_key = ranges.groupBy("key").agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    return stored(spans_by_key.withColumn("spans", merge_spans(col("spans"))))


def _find_repeated_spans(
    texts: DataFrame, slack_shares: Sequence[float], max_anchor_bytes: int
) -> DataFrame:
    """Find the maximal repeated `spans` per `key`, given its `data`, `copies` count and minimum repeat `length`."""
    slack_share, *remaining_shares = slack_shares
    seeded = texts.withColumn("seed", shiftright(xxhash64("key"), 1))
    schema = "key binary, start int, size int, anchor long, occurrences long, home long"
    segments = stored(
        seeded.mapInArrow(
            partial(_split_into_segments, slack_share=slack_share), schema
        )
    )

    is_skewed = F.sum("size") > max_anchor_bytes
    anchors = segments.groupBy("anchor").agg(
        when(is_skewed, 0).otherwise(F.min("home")).alias("group"),
        is_skewed.alias("crowded"),
        F.sum("occurrences").alias("n"),
    )
    candidate_segments = skew_safe_join(segments, anchors.where("n > 1"), ["anchor"])
    candidates = candidate_segments.groupBy("key").agg(
        expr("sort_array(collect_set(struct(start, size, group, crowded))) AS wanted")
    )
    candidates, n_candidates = materialize_with_metric(candidates, "count(*)")
    release(segments)
    schema = "key binary, start int, copies long, length int, group long, crowded boolean, data binary"
    candidate_texts = skew_safe_join(
        apply_bloom_filter(texts, candidates, n_candidates, "key"), candidates, ["key"]
    )
    passages, n_skewed = materialize_with_metric(
        candidate_texts.mapInArrow(_extract_passages, schema), "count_if(crowded)"
    )
    release(candidates)

    ranges = _find_repeated_ranges(passages.where("NOT crowded"))
    skewed_passages = passages.where("crowded")
    if n_skewed:
        distinct_passages = skewed_passages.groupBy("data", "length").agg(
            F.sum("copies").alias("copies")
        )
        distinct_passages = stored(
            distinct_passages.withColumn("key", digest(col("data")))
        )
        if remaining_shares:
            passage_spans = _find_repeated_spans(
                distinct_passages.withColumn("in_words", lit(False)),
                remaining_shares,
                max_anchor_bytes,
            )
        else:
            passage_spans = _ranges_to_spans(
                _find_repeated_ranges(
                    distinct_passages.withColumns(
                        {"start": lit(0), "group": xxhash64("key")}
                    )
                )
            )
        release(distinct_passages)
        occurrences = skewed_passages.select(
            "key", col("start").alias("offset"), digest(col("data")).alias("piece")
        )
        occurrence_spans = skew_safe_join(
            occurrences, passage_spans.withColumnRenamed("key", "piece"), ["piece"]
        )
        occurrence_spans = occurrence_spans.select("key", "offset", inline("spans"))
        ranges = ranges.union(
            occurrence_spans.selectExpr("key", "offset + start", "offset + end")
        )
    spans_by_key = _ranges_to_spans(ranges)
    release(ranges)
    return spans_by_key


def _build_search_rows(
    texts: DataFrame, min_length: int, min_words: int | None
) -> DataFrame:
    """Build `_find_repeated_spans` input: a byte-level row per text and an optional word-level row with a key suffix."""
    modes = [f"(X'', false, {min_length})"] + (
        [f"(X'01', true, {CODE_BYTES * min_words})"] if min_words else []
    )
    search_rows = texts.selectExpr(
        "*", f"inline(array({', '.join(modes)})) AS (suffix, in_words, length)"
    )
    return search_rows.selectExpr(
        "concat(key, suffix) AS key",
        "binary(text) AS data",
        "1L AS copies",
        "in_words",
        "length",
    )


def _build_removal_result(
    text: Column, byte_spans: Column, word_spans: Column
) -> Column:
    def trim_partial_characters(part: Column) -> Column:
        return coalesce(
            try_validate_utf8(part), btrim(make_valid_utf8(part), lit("\ufffd"))
        )

    clean_parts = extract_byte_gaps(
        text, merge_spans(sort_array(concat(byte_spans, word_spans)))
    )
    return struct(
        octet_length(text).cast("long").alias("n_bytes"),
        byte_spans.alias("removed"),
        total_length(byte_spans).alias("n_removed"),
        array_join(extract_byte_gaps(text, byte_spans), "")
        .cast("binary")
        .alias("kept_bytes"),
        word_spans.alias("passages"),
        array_join(transform(clean_parts, trim_partial_characters), "").alias(
            "clean_text"
        ),
    )


def remove_repeats(
    documents: DataFrame,
    min_length: int = 400,
    *,
    min_words: int | None = None,
    max_anchor_strings: int = 120,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every substring of at least `min_length` UTF-8 bytes that occurs more than once in the corpus.

    Occurrences may be in the same text and may overlap. All of them are removed, and matches never cross documents.
    Appends the columns `n_bytes`, `removed` (the maximal removed ranges), `n_removed` and `kept_bytes`.

    Byte matching can miss passages of many short words, or copies that differ in whitespace. If `min_words` is set, the
    search also runs on the output of `encode_word_codes`, and `passages` holds the byte ranges of repeated sequences of
    at least that many words. `clean_text` excludes both kinds of range, and any partial characters at their boundaries.

    An anchor is treated as skewed when its segments exceed `max_anchor_strings * min_length` bytes. This bounds
    memory per task and does not affect the result.

    Null text is treated as empty, and very long texts are searched in full, in overlapping parts. Duplicate rows count
    as repeats of each other, no rows are dropped, and empty input gives empty output. The id may be null or non-unique;
    it only distributes duplicates across tasks. Output columns overwrite input columns of the same name.
    """
    if min_length < MIN_ANCHOR_LENGTH or (min_words is not None and min_words < 2):
        raise ValueError(
            f"min_length must be at least {MIN_ANCHOR_LENGTH}, and min_words at least 2"
        )
    key_column, byte_spans_column, word_spans_column = (
        unique_column_name(documents, name)
        for name in ("row_key", "byte_spans", "word_spans")
    )
    keyed = documents.withColumn(key_column, row_key(id_column, text_column))
    text = text_or_empty(text_column)
    search_rows = _build_search_rows(
        keyed.select(col(key_column).alias("key"), text.alias("text")),
        min_length,
        min_words,
    )
    spans = _find_repeated_spans(
        search_rows, _SLACK_SHARES, max_anchor_strings * min_length
    )
    in_words = F.length("key") > _KEY_BYTES
    span_aggregates = (
        flatten(collect_list(when(condition, col("spans"))))
        for condition in (~in_words, in_words)
    )
    spans_by_key = spans.groupBy(substring("key", 1, _KEY_BYTES)).agg(*span_aggregates)
    repeats, n_repeat_keys = materialize_with_metric(
        spans_by_key.toDF(key_column, byte_spans_column, word_spans_column), "count(*)"
    )
    release(spans)

    # Most texts have no repeats, so the Bloom filter lets them skip the shuffle.
    unmatched, candidates = (
        apply_bloom_filter(keyed, repeats, n_repeat_keys, key_column, how)
        for how in ("left_anti", "left_semi")
    )
    joined = candidates.join(repeats, key_column, "left")
    empty_spans = array().cast("array<struct<start: long, end: long>>")
    joined = joined.withColumn(
        word_spans_column,
        (
            word_spans_to_byte_spans(text, coalesce(word_spans_column, empty_spans))
            if min_words
            else empty_spans
        ),
    )
    cleaned = append_struct_fields(
        joined,
        _build_removal_result(
            text, coalesce(byte_spans_column, empty_spans), col(word_spans_column)
        ),
    ).drop(key_column, byte_spans_column, word_spans_column)
    return cleaned.union(
        append_struct_fields(
            unmatched, _build_removal_result(text, empty_spans, empty_spans)
        ).drop(key_column)
    )
