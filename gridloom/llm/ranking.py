"""BM25 scoring in integer arithmetic: upper bounds from signatures and exact scores from texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridloom.llm.arrays import expand_runs, sizes_to_offsets, slices
from gridloom.llm.signatures import SignatureBlock, find_terms

_MAX_CELLS_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 parameters: `k1` in tenths (at least 1) and `b` in hundredths (0 to 99).

    A term contributes `w * (10^9 * tf // (1000 * tf + k1 * m))` to a score, where `m = 100 - b + b * n * N // L`, n is
    the document length, N the document count and L the total term count. Integer arithmetic keeps sums and ties exact.
    """

    k1: int = 12
    b: int = 25

    def __post_init__(self):
        if self.k1 < 1 or not 0 <= self.b < 100:
            raise ValueError("k1 must be at least 1, and b from 0 to 99")

    def damping(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return the length normalisation term `k1 * m` for each document. The product in `m` may exceed 64 bits."""
        scaled_lengths = self.b * n_documents * lengths.astype(object) // n_terms
        return self.k1 * (100 - self.b + scaled_lengths.astype(np.int64))


def _saturate_term_frequency(tf: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Return the score contribution of a term with weight 1, which is non-decreasing in `tf`."""
    return 10**9 * tf // (1000 * tf + norms)


class QuerySet:
    """A batch of queries and their term weights, for a corpus of `n_documents` documents and `n_terms` total terms.

    `query_terms` has one row per (`query`, `term`). Queries are identified by their index in `queries`.
    """

    def __init__(
        self, query_terms: pa.Table, scoring: Bm25, n_documents: int, n_terms: int
    ):
        query_terms = query_terms.sort_by("query")
        self.queries, self._owners, self._sizes = np.unique(
            query_terms["query"], return_inverse=True, return_counts=True
        )
        encoded_terms = (
            query_terms["term"]
            .combine_chunks()
            .cast(pa.large_binary())
            .dictionary_encode()
        )
        self._terms = encoded_terms.dictionary
        self._numbers = np.asarray(encoded_terms.indices)
        self._hashes = find_terms(self._terms.to_pylist())[0].hashes()[self._numbers]
        self._weights = query_terms["weight"].to_numpy()
        self._scoring = scoring
        self._corpus = (n_documents, n_terms)

    def upper_bounds(self, block: SignatureBlock) -> np.ndarray:
        """Return a query-by-document matrix of score upper bounds, computed as weighted sums of the term bitmaps."""
        n_documents = len(block.lengths)
        term_bounds = _saturate_term_frequency(
            block.count_limits(), self._scoring.damping(block.lengths, *self._corpus)
        )
        bounds = np.zeros((len(self.queries), n_documents), np.int64)
        step = 16 * _MAX_CELLS_PER_CHUNK // n_documents
        for start in range(0, len(self._hashes), step):
            levels = block.levels(self._hashes[start : start + step]).ravel()
            nonzero_cells = np.flatnonzero(levels > 0)
            term_rows, doc_indices = np.divmod(
                nonzero_cells + start * n_documents, n_documents
            )
            contributions = (
                self._weights[term_rows]
                * term_bounds[levels[nonzero_cells], doc_indices]
            )
            np.add.at(
                bounds.ravel(),
                self._owners[term_rows] * n_documents + doc_indices,
                contributions,
            )
        return bounds

    def scores(
        self, texts: list[bytes], text_indices: np.ndarray, query_indices: np.ndarray
    ) -> np.ndarray:
        """Return the exact score of each (`text_indices[i]`, `query_indices[i]`) pair, comparing terms bytewise."""
        words, terms = find_terms(texts)
        norms = self._scoring.damping(words.counts, *self._corpus)
        term_ids = np.asarray(pc.index_in(terms, self._terms).fill_null(-1))
        text_term_keys = np.sort(
            (np.repeat(np.arange(len(texts)) << 32, words.counts) | term_ids)[
                term_ids >= 0
            ]
        )

        scores = np.zeros(len(query_indices), np.int64)
        query_starts = sizes_to_offsets(self._sizes)[query_indices]
        for chunk in slices(
            self._sizes[query_indices], _MAX_CELLS_PER_CHUNK, _MAX_CELLS_PER_CHUNK
        ):
            pairs, term_offsets = expand_runs(self._sizes[query_indices[chunk]])
            text_rows = text_indices[chunk][pairs]
            term_rows = query_starts[chunk][pairs] + term_offsets
            lookup_keys = text_rows << 32 | self._numbers[term_rows]
            tf = np.searchsorted(
                text_term_keys, lookup_keys, "right"
            ) - np.searchsorted(text_term_keys, lookup_keys)
            np.add.at(
                scores[chunk],
                pairs,
                self._weights[term_rows]
                * _saturate_term_frequency(tf, norms[text_rows]),
            )
        return scores
