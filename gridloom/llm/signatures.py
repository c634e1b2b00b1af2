"""Bit-sliced Bloom signatures that give an upper bound on a term's frequency in each document.

A document's signature is a Bloom filter of its terms. Documents with similar numbers of terms share a *block*, whose
signatures are stored transposed: slice i holds bit i of every document. ANDing a term's slices gives the bitmap of
documents that may contain it (Goodwin et al., 2017). A term is inserted once for each of the `TERM_FREQUENCY_TIERS`
that its count reaches, so the filters can overestimate frequency, as they do membership, but never underestimate it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gridloom.llm.arrays import GOLDEN_RATIO_64, expand_runs, mix64
from gridloom.llm.words import NOT_ALPHANUMERIC, Words, build_word_table

TERM_FREQUENCY_TIERS = (1, 2, 3, 5, 9, 17)
BLOCK_DOCUMENTS = 1024
_NUM_PROBES = 5
_TERMS = build_word_table(NOT_ALPHANUMERIC)


def find_terms(texts: list[bytes]) -> tuple[Words, pa.Array]:
    """Tokenize the texts and return the terms both as `Words` and as an Arrow binary array."""
    words = Words(texts, _TERMS)
    offsets = np.append(np.column_stack([words.starts, words.ends]), len(words.data))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words.data)]
    terms_and_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return words, terms_and_gaps.take(np.arange(0, len(terms_and_gaps), 2))


class TermCounts:
    """Term frequencies per text, stored as a sparse document-term matrix.

    `terms` is the vocabulary. Entry i records that term `numbers[i]` occurs `counts[i]` times in text `owners[i]`.
    """

    def __init__(self, texts: list[bytes]):
        words, terms = find_terms(texts)
        encoded = terms.dictionary_encode()
        self.terms = encoded.dictionary
        self.lengths = words.counts
        term_ids = np.asarray(encoded.indices)
        self.hashes = np.empty(len(self.terms), np.uint64)
        self.hashes[term_ids] = words.hashes()
        entries, self.counts = np.unique_counts(
            np.repeat(np.arange(len(texts)) << 32, words.counts) | term_ids
        )
        self.owners = entries >> 32
        self.numbers = entries & 0xFFFFFFFF


def _compute_bit_positions(
    hashes: np.ndarray, tiers: np.ndarray, n_bits: int
) -> Iterator[np.ndarray]:
    """For each probe, yield the bit position of each (term, tier) pair. `n_bits` must be a power of two."""
    probe_hashes = mix64(hashes + (tiers + 1).astype(np.uint64) * GOLDEN_RATIO_64)
    stride = (probe_hashes >> np.uint64(32)) | np.uint64(1)
    for _ in range(_NUM_PROBES):
        yield (probe_hashes & np.uint64(n_bits - 1)).view(np.int64)
        probe_hashes += stride


class SignatureBlock(NamedTuple):
    """Signatures for a block of documents, with each document's length in terms and maximum term frequency."""

    lengths: np.ndarray
    peaks: np.ndarray
    slices: np.ndarray

    def count_limits(self) -> np.ndarray:
        """Return the upper bound on term frequency for each level (see `levels`) and document."""
        return np.vstack(
            [
                np.minimum(np.array(TERM_FREQUENCY_TIERS)[:, None] - 1, self.peaks),
                self.peaks,
            ]
        )

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        """For each term and document, return how many `TERM_FREQUENCY_TIERS` the term's frequency may reach."""
        levels = np.zeros((len(hashes), len(self.lengths)), np.uint8)
        term_indices = np.arange(len(hashes))
        bitmaps = np.full((len(hashes), self.slices.shape[1]), 0xFF, np.uint8)
        for tier in range(len(TERM_FREQUENCY_TIERS)):
            for bit_positions in _compute_bit_positions(
                hashes[term_indices], np.array([tier]), len(self.slices)
            ):
                bitmaps &= self.slices.take(bit_positions, axis=0)
            has_match = bitmaps.any(axis=1)
            term_indices = term_indices[has_match]
            bitmaps = bitmaps[has_match]
            levels[term_indices] += np.unpackbits(
                bitmaps, axis=1, count=len(self.lengths)
            )
        return levels


def build_signature_blocks(
    term_counts: TermCounts, bits_per_entry: int
) -> Iterator[tuple[np.ndarray, SignatureBlock]]:
    """Yield (document indices, signature block) pairs covering every document with at least one term."""
    n_documents = len(term_counts.lengths)
    entries, tiers = expand_runs(
        np.searchsorted(TERM_FREQUENCY_TIERS, term_counts.counts, "right")
    )
    doc_indices = term_counts.owners[entries]
    hashes = term_counts.hashes[term_counts.numbers[entries]]
    max_counts = np.zeros(n_documents, np.int64)
    np.maximum.at(max_counts, term_counts.owners, term_counts.counts)
    # The size class is log2 of the next power of two above a document's required bits, or 0 if it has no terms.
    size_classes = np.frexp(
        np.bincount(doc_indices, minlength=n_documents) * bits_per_entry
    )[1]
    for size_class in np.unique(size_classes[size_classes > 0]).tolist():
        class_docs = np.flatnonzero(size_classes == size_class)
        for block_docs in np.array_split(
            class_docs, -(-len(class_docs) // BLOCK_DOCUMENTS)
        ):
            doc_to_column = np.full(n_documents, -1)
            doc_to_column[block_docs] = np.arange(len(block_docs))
            block_entries = np.flatnonzero(doc_to_column[doc_indices] >= 0)
            bits = np.zeros((1 << size_class, len(block_docs)), bool)
            columns = doc_to_column[doc_indices[block_entries]]
            for bit_positions in _compute_bit_positions(
                hashes[block_entries], tiers[block_entries], len(bits)
            ):
                bits[bit_positions, columns] = True
            yield block_docs, SignatureBlock(
                term_counts.lengths[block_docs],
                max_counts[block_docs],
                np.packbits(bits, axis=1),
            )
