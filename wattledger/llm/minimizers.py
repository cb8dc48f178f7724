"""Minimizers: content-defined anchors for the sliding windows of a text, so identical windows share an anchor.

A window's anchor is the minimum hash of its byte n-grams. Adjacent windows usually have the same minimum,
so a text has far fewer anchors than windows (Roberts et al., 2004).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BLOCK_WINDOWS = 1 << 15
MAX_WINDOW = 1 << 20

_POSITION_MASK = np.uint64((1 << 21) - 1)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Runs of consecutive windows with the same anchor. ``uses`` counts the distinct anchor positions in each run."""

    anchor: np.ndarray
    first: np.ndarray
    n_windows: np.ndarray
    uses: np.ndarray


def iter_anchor_segments(
    text: np.ndarray, window_size: int, ngram_size: int
) -> Iterator[Segments]:
    """Yield segments covering every window of a text, in blocks of ``BLOCK_WINDOWS`` windows."""
    for block_start in range(0, len(text) - window_size + 1, BLOCK_WINDOWS):
        hashes = _gram_hashes(
            text[block_start : block_start + BLOCK_WINDOWS + window_size - 1],
            ngram_size,
        )
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(1, window_size - ngram_size + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        bounds = _find_run_boundaries(minimizers)
        anchors = hashes[minimizers[bounds[:-1]] & _POSITION_MASK].view(np.int64)
        anchor_bounds = _find_run_boundaries(anchors)
        starts = anchor_bounds[:-1]
        ends = anchor_bounds[1:]
        yield Segments(
            anchors[starts],
            block_start + bounds[starts],
            bounds[ends] - bounds[starts],
            ends - starts,
        )


def _gram_hashes(text: np.ndarray, ngram_size: int) -> np.ndarray:
    width = min(ngram_size, 8)
    hashes = np.ndarray(
        len(text) - width + 1, "<u8", text.tobytes() + bytes(8), strides=1
    ) << np.uint64(64 - 8 * width)
    for step in _doubling_steps(width, ngram_size):
        mixed = hashes[:-step] * _ODD_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        hashes = mixed
    return hashes * _ODD_MULTIPLIER


def _doubling_steps(width: int, target: int) -> Iterator[int]:
    while width < target:
        yield min(width, target - width)
        width *= 2


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]
