"""Shingling, MinHash signatures, LSH banding and near-duplicate clustering for a bounded number of texts."""

from fractions import Fraction
from itertools import accumulate
from math import comb

import numpy as np

from gridloom.llm.arrays import GOLDEN_RATIO_64, distinct, mix64, sizes_to_offsets
from gridloom.llm.words import WHITE_SPACE, Words, build_word_table

_WORD_TABLE = build_word_table(WHITE_SPACE)
_SHINGLES_PER_BATCH = 512


def _generate_hash_constants(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom 64-bit constants that are deterministic across machines."""
    return mix64(
        (np.arange(count, dtype=np.uint64) + np.uint64(seed << 32)) * GOLDEN_RATIO_64
    )


class MinHash:
    """MinHash LSH for finding texts whose `width`-word shingle sets have a Jaccard similarity of at least `threshold`.

    Uses the largest band size and the strictest signature agreement for which each of the two filters misses a
    pair exactly at the threshold with probability at most `miss_rate`. More similar pairs are missed less often.
    """

    def __init__(
        self,
        width: int = 5,
        threshold: float = 0.8,
        n_hashes: int = 192,
        miss_rate: float = 1e-6,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self.width = width
        self.n_hashes = n_hashes
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        valid_band_sizes = [
            rows
            for rows in range(1, n_hashes + 1)
            if (1 - threshold**rows) ** (n_hashes // rows) <= miss_rate
        ]
        if not valid_band_sizes:
            raise ValueError(
                f"{n_hashes} hashes are too few for this threshold and miss rate"
            )
        self.band_rows = max(valid_band_sizes)
        self.n_bands = n_hashes // max(valid_band_sizes)
        probs = (
            comb(n_hashes, n) * threshold**n * (1 - threshold) ** (n_hashes - n)
            for n in range(n_hashes + 1)
        )
        self.min_agreement = sum(
            cumulative_prob <= miss_rate for cumulative_prob in accumulate(probs)
        )

    def spare(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for a set of each size, how many of its shingles another set can lack and still meet the threshold."""
        return (
            sizes
            * (self._threshold.denominator - self._threshold.numerator)
            // self._threshold.denominator
        )

    def spare_as_smaller(self, sizes: np.ndarray) -> np.ndarray:
        """Return the tighter `spare` bound that applies when the other set is at least as large."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return sizes * (denominator - numerator) // (denominator + numerator)

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes. A non-empty text under `width` words has one shingle."""
        words = Words(texts, _WORD_TABLE)
        padding = self.width - 1
        padding_offsets = padding * np.arange(len(texts))
        padded_hashes = np.zeros(len(words) + padding * (len(texts) + 1), np.uint64)
        padded_hashes[
            np.arange(len(words)) + np.repeat(padding_offsets, words.counts)
        ] = words.hashes()
        shingles = np.zeros(len(padded_hashes) - padding, np.uint64)
        for position, multiplier in enumerate(
            _generate_hash_constants(self.width, 1) | np.uint64(1)
        ):
            shingles += padded_hashes[position : position + len(shingles)] * multiplier
        shingles, starts = mix64(shingles), words.bounds[:-1] + padding_offsets
        stops = starts + np.maximum(words.counts - padding, words.counts > 0)
        return [
            distinct(shingles[start:stop])
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature with `n_hashes` strongly universal multiply-add-shift hash functions."""
        multipliers = _generate_hash_constants(self.n_hashes, 2)[:, None]
        addends = _generate_hash_constants(self.n_hashes, 3)[:, None]
        min_hashes = np.full(
            (len(shingle_sets), self.n_hashes), np.iinfo(np.uint64).max, np.uint64
        )
        buffer = np.empty(self.n_hashes * _SHINGLES_PER_BATCH, np.uint64)
        for signature, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                keys = shingles[start : start + _SHINGLES_PER_BATCH] & np.uint64(
                    0xFFFFFFFF
                )
                hashes = np.multiply(
                    multipliers,
                    keys,
                    out=buffer[: self.n_hashes * len(keys)].reshape(-1, len(keys)),
                )
                hashes += addends
                np.minimum(signature, hashes.min(axis=1), out=signature)
        return (min_hashes >> np.uint64(32)).astype(np.uint32)

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to an LSH bucket. Different bands use different buckets."""
        n_used_hashes = self.n_bands * self.band_rows
        salted_hashes = mix64(
            signatures[:, :n_used_hashes] + _generate_hash_constants(n_used_hashes, 4)
        )
        return (
            salted_hashes.reshape(-1, self.n_bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def link(
        self, texts: list[bytes], labels: np.ndarray, n_targets: int | None = None
    ) -> np.ndarray:
        """Assign each connected component of near-duplicate texts the smallest of its `labels`.

        Two texts match when they share an LSH bucket, their signatures reach the minimum agreement, and their exact
        Jaccard similarity meets the threshold. Texts that already share a label are not compared. If `n_targets`
        is set, the only comparisons are between the first `n_targets` texts and the remaining ones.
        """
        shingle_sets = self.shingle_sets(texts)
        signatures = self.signatures(shingle_sets)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        bands = self.bands(signatures)
        labels = labels.copy()
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        shingle_sets, in_current_set = np.split(
            shingle_ids, sizes_to_offsets(sizes)[1:-1]
        ), np.zeros(len(vocabulary), np.int32)

        for i in range(n_targets or 1, len(texts)):
            candidates = np.flatnonzero(labels[: n_targets or i] != labels[i])
            candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
            agreement = np.count_nonzero(
                signatures[candidates] == signatures[i], axis=1
            )
            candidates = candidates[
                np.argsort(-agreement)[
                    : np.count_nonzero(agreement >= self.min_agreement)
                ]
            ]
            in_current_set[shingle_sets[i]], batch_size = 1, 1
            # Verify the most likely candidate first, since one match often makes the other comparisons unnecessary.
            while len(candidates):
                batch, candidates, batch_size = (
                    candidates[:batch_size],
                    candidates[batch_size:],
                    16 * batch_size,
                )
                is_shared = in_current_set[
                    np.concatenate(
                        [shingle_sets[candidate] for candidate in batch.tolist()]
                    )
                ]
                intersection_sizes = np.add.reduceat(
                    is_shared, sizes_to_offsets(sizes[batch])[:-1], dtype=np.int64
                )
                union_sizes = sizes[batch] + sizes[i] - intersection_sizes
                matches = batch[
                    intersection_sizes * self._threshold.denominator
                    >= union_sizes * self._threshold.numerator
                ]
                if len(matches):
                    labels_to_merge = np.append(labels[matches], labels[i])
                    labels[(labels[:, None] == labels_to_merge).any(axis=1)] = (
                        labels_to_merge.min()
                    )
                    candidates = candidates[labels[candidates] != labels[i]]
            in_current_set[shingle_sets[i]] = 0
        return labels
