"""Detect repeated windows by merging per-shard Burrows-Wheeler transforms (BWTs).

Each shard sorts its suffixes independently. The global order is stored as an interleave vector that records the
source shard of each suffix. It starts as the concatenation of the shards, and each pass over the BWTs sorts it by one
more leading symbol (Holt and McMillan, 2014). The pass in which adjacent suffixes diverge gives their longest common
prefix (LCP) length (Egidi and Manzini, 2017), so suffixes that never diverge form an interval of identical windows.

Each symbol encodes up to 64 bytes, so a 400-byte window takes 8 passes instead of 400.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from wattledger.llm.batches import lengths_to_offsets, expand_ranges

_MAX_SYMBOL_BYTES = 64
_LOW_32_BITS_MASK = (1 << 32) - 1


class BwtResult(NamedTuple):
    """The suffix array of a cyclic shard and the symbol preceding each suffix."""

    suffixes: np.ndarray
    preceding: np.ndarray


def find_repeated_windows(
    texts: Sequence[bytes], counts: Sequence[int], window: int, n_shards: int
) -> list[np.ndarray]:
    """Return a boolean mask per text marking the start positions of windows that occur at least twice.

    ``counts[i]`` is the number of copies of text i. Each text must be at least ``window`` bytes long, and windows
    never cross text boundaries.
    """
    shard_text_ids = [
        range(shard_id, len(texts), n_shards)
        for shard_id in range(min(n_shards, len(texts)))
    ]
    symbol_bytes = max(
        size for size in range(1, _MAX_SYMBOL_BYTES + 1) if window % size == 0
    )
    depth = window // symbol_bytes
    shards = encode_symbols(
        [b"".join(texts[i] for i in text_ids) for text_ids in shard_text_ids],
        symbol_bytes,
    )
    bwts = [transform(symbols, symbol_bytes, window) for symbols in shards]
    merged_positions, lcp = merge([bwt.preceding for bwt in bwts], depth)

    shard_offsets = lengths_to_offsets([len(symbols) for symbols in shards])
    suffixes = np.concatenate(
        [start + bwt.suffixes for start, bwt in zip(shard_offsets, bwts)]
    )
    interval_by_position = np.empty(len(suffixes), np.int64)
    interval_by_position[suffixes] = np.cumsum(lcp < depth)[merged_positions]

    text_order = np.concatenate(shard_text_ids)
    lengths = np.array([len(texts[i]) for i in text_order])
    n_windows = lengths - window + 1
    intervals = interval_by_position[
        expand_ranges(lengths_to_offsets(lengths)[:-1], n_windows)
    ]
    occurrences = np.bincount(
        intervals, np.repeat(np.asarray(counts)[text_order], n_windows)
    )
    masks = np.split(occurrences[intervals] > 1, lengths_to_offsets(n_windows)[1:-1])
    return [masks[i] for i in np.argsort(text_order)]


def encode_symbols(shards: Sequence[bytes], symbol_bytes: int) -> list[np.ndarray]:
    """Return the id of the symbol starting at each position of each cyclic shard, using a shared alphabet."""
    wrapped = b"".join(shard + shard[:symbol_bytes] for shard in shards)
    width = min(symbol_bytes, 8)
    words = np.ndarray(len(wrapped), ">u8", wrapped + bytes(8), strides=1) >> np.uint64(
        64 - 8 * width
    )
    symbols = _extend_prefix_ranks(
        np.unique(words, return_inverse=True)[1], width, symbol_bytes
    )
    offsets = lengths_to_offsets([len(shard) + symbol_bytes for shard in shards])
    return [
        symbols[start : start + len(shard)] for start, shard in zip(offsets, shards)
    ]


def transform(symbols: np.ndarray, symbol_bytes: int, window: int) -> BwtResult:
    """Compute a shard's BWT, sorting rotations only by the first ``window`` bytes that the merge compares."""
    suffixes = _argsort(_extend_prefix_ranks(symbols, symbol_bytes, window))
    return BwtResult(suffixes, symbols[suffixes - symbol_bytes])


def merge(bwts: Sequence[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the BWTs and return each row's merged position and the LCP array, measured in symbols.

    Both are exact up to ``depth`` symbols; suffixes still tied at that depth remain in shard order.
    """
    sizes = [len(bwt) for bwt in bwts]
    symbol_keys = np.concatenate(bwts).astype(np.int64) << 32
    interleave = np.repeat(
        np.arange(len(sizes), dtype=np.min_scalar_type(len(sizes))), sizes
    )
    positions = np.arange(len(interleave))
    block_ids, lcp = np.zeros((2, len(interleave)), np.int32)
    for _ in range(depth):
        # Stable-sort the positions by preceding symbol.
        sorted_keys = np.sort(symbol_keys | positions)
        source_positions = sorted_keys & _LOW_32_BITS_MASK
        interleave = interleave.take(source_positions)
        positions = np.argsort(interleave, kind="stable")
        contexts = sorted_keys - source_positions + block_ids.take(source_positions)
        same_context = contexts[1:] == contexts[:-1]
        n_boundaries = block_ids[-1]
        np.cumsum(~same_context, out=block_ids[1:])
        if block_ids[-1] == n_boundaries:
            lcp[1:][same_context] = depth
            break
        lcp[1:] += same_context
    return positions, lcp


def _extend_prefix_ranks(
    ranks: np.ndarray, width: int, target_width: int
) -> np.ndarray:
    """Extend prefix ranks from ``width`` to ``target_width`` bytes by prefix doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        pairs = ranks * (ranks.max() + 1) + np.roll(ranks, -step)
        order = _argsort(pairs)
        pairs = pairs.take(order)
        ranks = np.zeros_like(ranks)
        ranks[order[1:]] = np.cumsum(pairs[1:] != pairs[:-1])
        width = target_width if ranks[order[-1]] == len(ranks) - 1 else width + step
    return ranks


def _argsort(values: np.ndarray) -> np.ndarray:
    """Argsort non-negative values, using a faster packed sort when each value and its index fit in an int64."""
    index_bits = len(values).bit_length()
    if int(values.max()).bit_length() + index_bits > 63:
        return np.argsort(values)
    return np.sort(values << index_bits | np.arange(len(values))) & (
        (1 << index_bits) - 1
    )
