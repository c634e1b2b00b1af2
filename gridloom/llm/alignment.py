"""Align the tokens that two tokenizers, A and B, produce for the same texts.

Distilling a model into one with a different vocabulary, or transferring embeddings between vocabularies, requires
knowing which tokens represent the same bytes. A token of A and a token of B are *linked* if they end at the same byte
offset. These shared boundaries split a text into *groups* of tokens that decode to the same bytes on both sides.

Each task runs Arrow kernels over a few megabytes of text at a time: token ID lists are flattened, token lengths are
accumulated within each document, and the two sides are hash-joined on document and end offset. No text or tokens are
shuffled; Spark only sums the per-task counts of ID pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from gridloom.llm.arrays import to_list_array, slices
from gridloom.llm.columns import annotate, append_struct_fields
from gridloom.llm.scratch import broadcast_model
from gridloom.llm.vocabularies import TokenizerPair, load_tokenizer

_CHUNK_BYTES = 1 << 20
_LINKS_PER_BATCH = 1 << 19
_PAIR_KEYS = ["a_id", "b_id"]
_SCORE_COLUMNS = ["n_links", "n_best", "count_sum"]


def _decode_token_ids(
    ids: pa.ListArray, vocabulary: pa.Array, separator: bytes | str
) -> pa.Array:
    """Decode each list of token IDs by joining its `vocabulary` entries with `separator`."""
    return pc.binary_join(
        pa.ListArray.from_arrays(ids.offsets, vocabulary.take(ids.values)), separator
    )


def _encode_lossless(
    tokenizer_pair: TokenizerPair, texts: list[bytes]
) -> list[pa.ListArray]:
    """Return both tokenizers' IDs, with empty lists for texts that are empty or fail to round-trip in either one."""
    encodings = tokenizer_pair.encode(texts)
    prefixed_texts = pa.array([b" " + text for text in texts], pa.binary())
    is_valid = pc.greater(pc.binary_length(prefixed_texts), 1)
    for ids, tokenizer in zip(encodings, tokenizer_pair.tokenizers):
        is_valid = pc.and_(
            is_valid,
            pc.equal(_decode_token_ids(ids, tokenizer.spellings, b""), prefixed_texts),
        )
    return [
        (
            pc.if_else(is_valid, ids, pa.scalar([], ids.type))
            if is_valid.false_count
            else ids
        )
        for ids in encodings
    ]


def _tokens(ids: pa.ListArray, vocabulary: pa.BinaryArray, side: str) -> pa.Table:
    """Return one row per token: its `document`, its `end` byte offset there, and its index in the flattened IDs."""
    document_indices = pc.list_parent_indices(ids).cast(pa.int32())
    cumulative_bytes = pc.cumulative_sum_checked(
        pc.binary_length(vocabulary).take(pc.list_flatten(ids))
    )
    document_starts = pa.concat_arrays(
        [pa.array([0], cumulative_bytes.type), cumulative_bytes]
    ).take(ids.offsets)
    end_offsets = pc.subtract(cumulative_bytes, document_starts.take(document_indices))
    return pa.table(
        {
            "document": document_indices,
            "end": end_offsets,
            side: np.arange(len(end_offsets), dtype=np.int32),
        }
    )


def _group_by_document(
    document_indices: pa.ChunkedArray, values: pa.Array, n_documents: int
) -> pa.ListArray:
    """Collect `values` into one list per document. They must already be sorted by document."""
    return to_list_array(
        np.bincount(document_indices.to_numpy(), minlength=n_documents), values
    )


def _align_batch(
    tokenizer_pair: TokenizerPair, texts: list[bytes], as_text: bool
) -> dict:
    (a_ids, b_ids), (a_tokenizer, b_tokenizer) = (
        _encode_lossless(tokenizer_pair, texts),
        tokenizer_pair.tokenizers,
    )
    a_tokens = _tokens(a_ids, a_tokenizer.spellings, "a")
    b_tokens = _tokens(b_ids, b_tokenizer.spellings, "b")
    links = a_tokens.join(
        b_tokens, ["document", "end"], join_type="inner", use_threads=False
    )

    # The alignment is monotonic, so the n-th linked token on each side ends the same group.
    a_groups, b_groups = (
        pa.ListArray.from_arrays(
            np.r_[0, np.sort(links[side].to_numpy()) + 1], ids.values
        )
        for side, ids in (("a", a_ids), ("b", b_ids))
    )
    if as_text:
        id_strings = pa.array(
            np.arange(max(len(a_tokenizer.spellings), len(b_tokenizer.spellings)))
        ).cast(pa.string())
        flat_groups = pc.binary_join_element_wise(
            _decode_token_ids(a_groups, id_strings, ","),
            _decode_token_ids(b_groups, id_strings, ","),
            "|",
        )
    else:
        flat_groups = pa.StructArray.from_arrays(
            [a_groups, b_groups], ["a_ids", "b_ids"]
        )
    groups = _group_by_document(links["document"], flat_groups, len(texts))

    pairs = pa.table(
        [
            links["document"],
            a_ids.values.take(links["a"]),
            b_ids.values.take(links["b"]),
        ],
        ["document", *_PAIR_KEYS],
    )
    pair_counts = (
        pairs.group_by(pairs.column_names, use_threads=False)
        .aggregate([([], "count_all")])
        .sort_by("document")
    )
    entries = (
        pair_counts.select([*_PAIR_KEYS, "count_all"])
        .rename_columns([*_PAIR_KEYS, "n"])
        .to_struct_array()
        .combine_chunks()
    )
    return {
        "n_a": pc.list_value_length(a_ids),
        "n_b": pc.list_value_length(b_ids),
        "n_groups": pc.list_value_length(groups),
        "groups": pc.binary_join(groups, ";") if as_text else groups,
        "links": _group_by_document(pair_counts["document"], entries, len(texts)),
    }


def align_tokens(
    documents: DataFrame,
    a_file: str,
    b_file: str,
    *,
    as_text: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, prefixed with a space, with two tokenizers and append the alignment columns.

    Each file is a byte-level `.json` from the `tokenizers` library or a SentencePiece model, and is only needed on the
    driver. No special tokens are added, and special token strings are treated as plain text. The columns are:

    - `n_a`, `n_b` and `n_groups`: the token and group counts;
    - `groups`: each group's `a_ids` and `b_ids`, or with `as_text` a single string of the form `a1,a2|b1;a3|b2,b3`;
    - `links`: each linked `a_id` and `b_id`, and the number `n` of such links in the text.

    A text that is null or empty, or that does not round-trip byte for byte through both tokenizers, has no tokens.
    Long texts are not split, so memory use is proportional to their length. Duplicate rows each get a result, empty
    input gives empty output, and an input column with the same name as an output column is replaced.
    """
    # The broadcast size depends only on the two vocabularies, not on the corpus.
    broadcast_tokenizers = broadcast_model(
        documents.sparkSession,
        TokenizerPair(load_tokenizer(a_file), load_tokenizer(b_file)),
    )
    groups_type = (
        "string" if as_text else "array<struct<a_ids: array<int>, b_ids: array<int>>>"
    )
    schema = f"n_a long, n_b long, n_groups long, groups {groups_type}, links array<struct<a_id: int, b_id: int, n: int>>"

    def align_texts(texts: list[bytes]) -> dict:
        return _align_batch(broadcast_tokenizers.value, texts, as_text)

    return annotate(documents, text_column, schema, align_texts, _CHUNK_BYTES)


def _iter_link_batches(links: pa.ListArray) -> Iterator[tuple[pa.Table, int]]:
    """Yield the flattened link entries and document count for each size-bounded batch of documents."""
    for batch_slice in slices(
        np.asarray(pc.list_value_length(links).fill_null(0)),
        _LINKS_PER_BATCH,
        _LINKS_PER_BATCH,
    ):
        entries = pa.Table.from_struct_array(pc.list_flatten(links[batch_slice]))
        yield entries.append_column(
            "document", pc.list_parent_indices(links[batch_slice])
        ), batch_slice.stop - batch_slice.start


def _sum_by_keys(
    table: pa.Table, keys: list[str], value_columns: list[str]
) -> pa.Table:
    sums = table.group_by(keys, use_threads=False).aggregate(
        [(column, "sum") for column in value_columns]
    )
    return sums.rename_columns(
        {f"{column}_sum": column for column in value_columns}
    ).select([*keys, *value_columns])


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = []
    for batch in batches:
        for entries, _ in _iter_link_batches(batch["links"]):
            counts = [
                _sum_by_keys(
                    pa.concat_tables(
                        [*counts, _sum_by_keys(entries, _PAIR_KEYS, ["n"])]
                    ),
                    _PAIR_KEYS,
                    ["n"],
                )
            ]
    for table in counts:
        yield from table.to_batches()


def count_links(aligned: DataFrame) -> DataFrame:
    """Return the total link `count` for each (`a_id`, `b_id`) pair in the output of `align_tokens`.

    `is_best` marks the pairs with the highest count for their `b_id`, including ties. Duplicate rows are each
    counted. When two tokens end at the same offset, one is a suffix of the other, so the number of pairs is bounded
    by the byte size of the two vocabularies, regardless of corpus size.
    """
    partial_counts = aligned.select("links").mapInArrow(
        _partial_counts, "a_id int, b_id int, n long"
    )
    counts = partial_counts.groupBy(*_PAIR_KEYS).agg(F.sum("n").alias("count"))
    return counts.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Append link frequency scores for each text, using the `count_links` output of this or another corpus.

    `n_links` is the number of links, `n_best` the number whose pair is marked `is_best`, and `count_sum` the sum of
    their pairs' counts. Pairs missing from `counts` are ignored. A text without links scores zero. An input column
    with the same name as an output column is replaced.
    """
    broadcast_counts = broadcast_model(
        aligned.sparkSession, counts.select(*_PAIR_KEYS, "count", "is_best").toArrow()
    )

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for entries, n_documents in (
            link_batch for links in batches for link_batch in _iter_link_batches(links)
        ):
            matched = entries.join(
                broadcast_counts.value, _PAIR_KEYS, use_threads=False
            )
            terms = [
                matched["n"],
                pc.if_else(matched["is_best"], matched["n"], 0),
                pc.multiply_checked(matched["n"], matched["count"]),
            ]
            sums = _sum_by_keys(
                pa.table([matched["document"], *terms], ["document", *_SCORE_COLUMNS]),
                ["document"],
                _SCORE_COLUMNS,
            )
            ordered_sums = sums.take(
                pc.index_in(np.arange(n_documents), sums["document"].combine_chunks())
            )
            columns = [
                ordered_sums[name].combine_chunks().fill_null(0)
                for name in _SCORE_COLUMNS
            ]
            yield pa.StructArray.from_arrays(columns, _SCORE_COLUMNS)

    score_udf = arrow_udf(
        score_batches, ", ".join(f"{name} long" for name in _SCORE_COLUMNS)
    ).asNondeterministic()
    return append_struct_fields(aligned, score_udf("links"))
