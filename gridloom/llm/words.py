"""Vectorised word splitting and hashing for batches of UTF-8 texts."""

import numpy as np

from gridloom.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    expand_runs,
    mix64,
    sizes_to_offsets,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_word_table(separators: bytes) -> bytes:
    """Build the translation table that `Words` uses to identify word bytes. `separators` must include the space."""
    return bytes(byte not in separators for byte in range(256))


class Words:
    """The words in a batch of texts, with ASCII letters lowercased by default.

    `starts` and `ends` are byte offsets into `data`, where text `i` begins at `origins[i]`. The words of that
    text have indices from `bounds[i]` (inclusive) to `bounds[i + 1]` (exclusive).
    """

    def __init__(self, texts: list[bytes], table: bytes, fold_case: bool = True):
        joined = b" ".join([b"", *texts, b" " * 8])
        self.data = joined.lower() if fold_case else joined
        self.origins = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        is_word_byte = np.frombuffer(self.data.translate(table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.origins)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes in 8-byte blocks."""
        blocks = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = (
            mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            n_extra_blocks = (lengths[long_words] - 1) >> 3
            word_idx, block_idx = expand_runs(n_extra_blocks)
            word_idx = long_words[word_idx]
            offsets = 8 * (block_idx + 1)
            block = (
                blocks[self.starts[word_idx] + offsets]
                & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
            )
            block_hashes = mix64(
                mix64(block) + offsets.astype(np.uint64) * GOLDEN_RATIO_64
            )
            hashes[long_words] += np.add.reduceat(
                block_hashes, sizes_to_offsets(n_extra_blocks)[:-1]
            )
        return hashes
