"""Split texts into segments so that identical substrings of a given length share an anchor.

A substring's anchor is the window, `slack` bytes shorter, that starts at its smallest eight-byte hash (a
minimizer; Roberts et al., 2004). It depends only on the substring itself. Adjacent substrings usually share an
anchor and are grouped into one segment, so a text has about two segments per `slack` bytes.
"""

from typing import NamedTuple

import numpy as np

from gridloom.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    sliding_uint64_view,
    mix64,
    sizes_to_offsets,
)

MIN_ANCHOR_LENGTH = 8
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Segments(NamedTuple):
    """Byte ranges within texts. `occurrences` counts the anchor's positions, which can be many in periodic text."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


def _minimizers(blocks: np.ndarray, slack: int) -> np.ndarray:
    """Return the minimum hash of each window of `slack + 1` positions, with its position in the low bits."""
    minima = blocks * GOLDEN_RATIO_64
    minima &= ~_POSITION_MASK
    minima |= np.arange(len(blocks), dtype=np.uint64)
    window_size = 1
    while window_size <= slack:
        step = min(window_size, slack + 1 - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step
    return minima


def cut_segments(texts: list[bytes], length: int, slack: int) -> Segments:
    """Split texts into segments, in input order, so that each `length`-byte window is in exactly one segment."""
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    blocks = sliding_uint64_view(b"".join([*texts, bytes(slack + MIN_ANCHOR_LENGTH)]))
    minimizers = _minimizers(blocks, slack)
    limits = np.maximum(text_offsets[1:] - length + 1, text_offsets[:-1])
    is_boundary = run_start_mask(minimizers)
    is_boundary[text_offsets] = is_boundary[limits] = True
    boundaries = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(text_offsets, boundaries[:-1], "right") - 1
    valid = np.flatnonzero(boundaries[:-1] < limits[text_indices])
    text_indices = text_indices[valid]
    starts = boundaries[valid]
    stops = boundaries[valid + 1]

    positions = (minimizers[starts] & _POSITION_MASK).astype(np.int64)
    anchors = np.full(len(starts), GOLDEN_RATIO_64)
    for offset in (*range(0, length - slack - 8, 8), length - slack - 8):
        anchors = mix64(anchors + blocks[positions + offset])

    starts = starts - text_offsets[text_indices]
    stops = stops - text_offsets[text_indices]
    # Periodic text yields one segment per period, all with the same anchor. Merge them into blocks aligned to the
    # run's second segment, so that the interior blocks of such runs are identical regardless of run length.
    is_run_start = run_start_mask(anchors) | run_start_mask(text_indices)
    is_block_start = is_run_start | run_start_mask(
        (starts - stops[is_run_start][np.cumsum(is_run_start) - 1]) // (slack + 1)
    )
    firsts = np.flatnonzero(is_block_start)
    lasts = np.flatnonzero(np.roll(is_block_start, -1))
    return Segments(
        text_indices[firsts],
        starts[firsts],
        stops[lasts] + length - 1,
        anchors[firsts].view(np.int64),
        lasts - firsts + 1,
    )
