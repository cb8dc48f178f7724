"""SentencePiece text normalisation that tracks the source offset of each output byte."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wattledger.llm.batches import expand_ranges

SPACE_MARK = "▁"

_SPACE = ord(" ")


class NormalizedBatch(NamedTuple):
    """Concatenated texts delimited by ``offsets``, with each byte's source offset and each text's source end offset."""

    data: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray
    ends: np.ndarray


class CharacterMap:
    """A model's precompiled normalisation rules: a double-array trie over bytes whose leaves point to replacements."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self.labels = units & 0x800000FF
        self.has_leaf = units & 0x100 != 0
        self.child_offsets = (units >> 10) << ((units & 0x200) >> 6)
        self.values = units & 0x7FFFFFFF
        self.replacements = np.frombuffer(compiled, np.uint8, offset=4 + trie_bytes)
        self.terminators = np.flatnonzero(self.replacements == 0)

    def rewrite(
        self, data: np.ndarray, offsets: np.ndarray, origins: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Apply the longest matching rule from left to right, mapping each replacement to the start of its match.

        Returns the rewritten bytes, their source offsets, and the start offsets of matches that were deleted.
        """
        lengths, values = self._longest_prefixes(data, offsets)
        starts, consumed = [], 0
        for start, length in zip(
            np.flatnonzero(lengths).tolist(), lengths[lengths > 0].tolist()
        ):
            if start >= consumed:
                starts.append(start)
                consumed = start + length
        starts = np.array(starts, np.int64)
        values = values[starts]

        copy_offsets = np.arange(len(data))
        n_bytes = np.ones(len(data), np.int64)
        n_bytes[expand_ranges(starts, lengths[starts])] = 0
        n_bytes[starts] = (
            self.terminators[np.searchsorted(self.terminators, values)] - values
        )
        copy_offsets[starts] = len(data) + values
        rewritten = np.concatenate([data, self.replacements])[
            expand_ranges(copy_offsets, n_bytes)
        ]
        return rewritten, np.repeat(origins, n_bytes), starts[n_bytes[starts] == 0]

    def _longest_prefixes(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest prefix match at every byte with a vectorised trie traversal that stops at text boundaries."""
        lengths, values = np.zeros((2, len(data)), np.int64)
        starts = np.arange(len(data))
        text_ends = np.repeat(offsets[1:], np.diff(offsets))
        nodes = np.full(len(data), self.child_offsets[0])
        depth = 0
        while len(starts):
            next_bytes = data[starts + depth]
            nodes ^= next_bytes
            has_transition = self.labels[nodes] == next_bytes
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            is_terminal = self.has_leaf[nodes]
            nodes ^= self.child_offsets[nodes]
            lengths[starts[is_terminal]], values[starts[is_terminal]] = (
                depth,
                self.values[nodes[is_terminal]],
            )
            in_bounds = starts + depth < text_ends[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return lengths, values


@dataclass(frozen=True)
class Normalizer:
    """Applies a model's normalisation rules, emitting ``SPACE_MARK`` as a plain space."""

    character_map: CharacterMap | None
    adds_leading_space: bool
    removes_extra_spaces: bool

    def normalize(self, source: np.ndarray, offsets: np.ndarray) -> NormalizedBatch:
        """Normalise a batch of concatenated UTF-8 texts delimited by ``offsets``."""
        origins = np.maximum.accumulate(
            np.arange(len(source), dtype=np.int32) * (source & 0xC0 != 0x80)
        )
        data = source
        starts = offsets[:-1]
        ends = offsets[1:]
        deleted_starts = offsets[:0]
        if self.character_map:
            data, origins, deleted_starts = self.character_map.rewrite(
                data, offsets, origins
            )
        if self.removes_extra_spaces:
            data, origins = _collapse_spaces(data, origins, offsets)
        data, origins = _replace_marks_with_spaces(data, origins)
        if self.removes_extra_spaces:
            data, origins, starts, ends = _strip_trailing_spaces(data, origins, offsets)
        has_text = starts < ends
        starts = np.minimum(
            starts,
            np.append(deleted_starts, len(source))[
                np.searchsorted(deleted_starts, offsets[:-1])
            ],
        )

        boundaries = np.searchsorted(origins, offsets)
        if self.adds_leading_space:
            data = np.insert(data, boundaries[:-1][has_text], _SPACE)
            origins = np.insert(origins, boundaries[:-1][has_text], starts[has_text])
            boundaries[1:] += np.cumsum(has_text)
        return NormalizedBatch(data, boundaries, origins, ends)


def _collapse_spaces(
    data: np.ndarray, origins: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Remove leading and repeated spaces, except in the middle of a single replacement."""
    is_space = data == _SPACE
    follows_space = np.concatenate([[True], is_space])
    follows_space[np.searchsorted(origins, offsets)] = True
    keep_mask = ~follows_space[:-1] | (
        np.maximum.accumulate(np.where(is_space, -1, origins)) == origins
    )
    return data[keep_mask], origins[keep_mask]


def _replace_marks_with_spaces(
    data: np.ndarray, origins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    first, second, third = SPACE_MARK.encode()
    mark_starts = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    if not len(mark_starts):
        return data, origins
    replaced = data.copy()
    continuation_indices = np.concatenate([mark_starts + 1, mark_starts + 2])
    replaced[mark_starts] = _SPACE
    return np.delete(replaced, continuation_indices), np.delete(
        origins, continuation_indices
    )


def _strip_trailing_spaces(
    data: np.ndarray, origins: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Strip trailing spaces. Also return each trimmed text's source span, which is empty if no text remains."""
    boundaries = np.searchsorted(origins, offsets)
    nonspace_ends = np.maximum.accumulate(
        np.arange(len(data) + 1) * np.concatenate([[False], data != _SPACE])
    )
    starts = boundaries[:-1]
    trim_ends = np.maximum(nonspace_ends[boundaries[1:]], boundaries[:-1])
    ends = boundaries[1:]
    padded = np.append(origins, offsets[-1])
    src_ends = np.where(trim_ends < ends, padded[trim_ends], offsets[1:])
    trailing = expand_ranges(trim_ends, ends - trim_ends)
    return (
        np.delete(data, trailing),
        np.delete(origins, trailing),
        np.where(starts < trim_ends, padded[starts], src_ends),
        src_ends,
    )
