"""Encode texts as fixed-width word codes, so that a byte-level index can find repeated word sequences."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from gridloom.llm.arrays import to_list_array, mix64
from gridloom.llm.columns import iter_text_chunks
from gridloom.llm.words import WHITE_SPACE, Words, build_word_table

CODE_BYTES = 4
_WORDS = build_word_table(WHITE_SPACE)


def encode_word_codes(texts: pa.Array) -> pa.BinaryArray:
    """Split non-null texts on ASCII whitespace and encode each word as a four-byte code.

    A code stores 27 bits of the word's hash as one UTF-8 continuation byte and three ASCII bytes, so codes match
    each other only when aligned and never match plain text.
    """

    def encode_chunk(chunk: list[bytes]) -> pa.Array:
        words = Words(chunk, _WORDS, fold_case=False)
        codes = mix64(words.hashes()).astype("<u4") & 0x7F7F7F3F | 0x80
        offsets = (CODE_BYTES * words.bounds).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(chunk), [None, pa.py_buffer(offsets), pa.py_buffer(codes)]
        )

    return pa.concat_arrays(
        [encode_chunk(chunk) for _, chunk in iter_text_chunks(texts)]
    )


def word_spans_to_byte_spans(text: Column, spans: Column) -> Column:
    """Map non-null spans of `encode_word_codes` output to the byte ranges in `text` of the words they fully contain."""

    def convert_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for text_batch, span_batch in batches:
            for rows, texts in iter_text_chunks(text_batch):
                words = Words(texts, _WORDS, fold_case=False)
                chunk_spans = span_batch[rows]
                first_word, (starts, ends) = (
                    words.bounds[chunk_spans.value_parent_indices()],
                    chunk_spans.flatten().flatten(),
                )
                byte_offsets = (
                    words.starts[first_word + -(-np.asarray(starts) // CODE_BYTES)],
                    words.ends[first_word + np.asarray(ends) // CODE_BYTES - 1],
                )
                text_offsets = words.origins[chunk_spans.value_parent_indices()]
                byte_spans = pa.StructArray.from_arrays(
                    [offsets - text_offsets for offsets in byte_offsets],
                    ["start", "end"],
                )
                yield to_list_array(np.asarray(chunk_spans.value_lengths()), byte_spans)

    return arrow_udf(
        convert_spans, "array<struct<start: long, end: long>>"
    ).asNondeterministic()(text, spans)
