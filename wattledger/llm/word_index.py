"""Inverted indexes over benchmark words that find every passage with enough word overlap with an item."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattledger.llm.batches import lengths_to_offsets, pack_binary_rows, expand_ranges
from wattledger.llm.passages import OOV_WORD_ID, Passages

_MIN_RARE_WORD_MATCHES = 4
_HITS_AT_ONCE = 1 << 20
# Each hit is packed into one sortable integer: part id, position, and slot among the part's indexed words.
_SLOT_BITS, _POSITION_BITS = 6, 32
_MAX_SLOTS = 62


@dataclass(frozen=True, eq=False)
class RareWordIndex:
    """Inverted index over the rarest words of each item part, where a part has up to 62 words.

    A window that matches all but ``m`` words of a part in order also matches four of its ``m + 4`` rarest in order.
    Common words can therefore be left out without causing false negatives, regardless of the number of parts.
    """

    offsets: np.ndarray
    entries: np.ndarray
    slots_of_word: np.ndarray
    lengths: np.ndarray
    spans: np.ndarray
    n_witnesses: np.ndarray

    @classmethod
    def of(
        cls,
        parts: Sequence[Sequence[int]],
        min_matches: Sequence[int],
        spans: Sequence[int],
        frequencies: np.ndarray,
    ) -> RareWordIndex:
        """Build an index for finding at least ``min_matches[i]`` words of part ``i`` within ``spans[i]`` words."""
        lengths = np.array([len(part) for part in parts])
        n_required = np.clip(min_matches, 1, _MIN_RARE_WORD_MATCHES)
        slot_masks = np.zeros((len(parts), lengths.max()), np.int64)
        words = []
        entries = []
        for part_id, part in enumerate(map(np.array, parts)):
            n_indexed = max(len(part) - min_matches[part_id], 0) + n_required[part_id]
            rarest = part[
                np.sort(np.argsort(frequencies[part], kind="stable")[:n_indexed])
            ]
            slot_masks[part_id, : len(rarest)] = (rarest[:, None] == rarest) @ (
                1 << np.arange(len(rarest))
            )
            distinct_words, slots = np.unique(rarest, return_index=True)
            words.append(distinct_words)
            entries.append(part_id << _POSITION_BITS + _SLOT_BITS | slots)
        words = np.concatenate(words)
        offsets = lengths_to_offsets(np.bincount(words, minlength=len(frequencies)))
        entries = np.concatenate(entries)[np.argsort(words)]
        return cls(offsets, entries, slot_masks, lengths, np.array(spans), n_required)

    def candidates(
        self, words: np.ndarray, passages: Passages
    ) -> Iterator[tuple[int, int]]:
        """Yield (passage, part) pairs where the passage, extended by the part's length, may match enough words."""
        margin = int(max(self.spans.max(), self.lengths.max()))
        base_offset = max(int(passages.starts[0]) - margin, 0)
        words = words[base_offset : passages.ends[-1] + margin]
        n_hits = np.diff(self.offsets)[words]
        hit_offsets = lengths_to_offsets(n_hits)
        boundaries = [
            *np.searchsorted(
                hit_offsets, np.arange(0, hit_offsets[-1], _HITS_AT_ONCE)
            ).tolist(),
            len(words),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            parts, first_pos, last_pos = self._witnessed(
                words[start : end + margin], n_hits[start : end + margin]
            )
            lower = np.searchsorted(
                passages.ends,
                base_offset + start + last_pos - self.lengths[parts],
                "right",
            )
            upper = np.searchsorted(
                passages.starts,
                base_offset + start + first_pos + self.lengths[parts],
                "right",
            )
            counts = np.maximum(upper - lower, 0)
            pairs = np.unique(
                expand_ranges(lower, counts) << 32 | np.repeat(parts, counts)
            )
            yield from zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist())

    def _witnessed(
        self, words: np.ndarray, n_hits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the part and the first and last positions wherever enough indexed words match in order in a span."""
        hits = self.entries[expand_ranges(self.offsets[words], n_hits)]
        hits = np.sort(hits | np.repeat(np.arange(len(words)) << _SLOT_BITS, n_hits))
        parts = hits >> _POSITION_BITS + _SLOT_BITS
        hit_keys = np.append(
            hits >> _SLOT_BITS, [np.iinfo(np.int64).max] * _MIN_RARE_WORD_MATCHES
        )
        span_ends = hit_keys[: len(hits)] + self.spans[parts]
        first = last = np.flatnonzero(
            hit_keys[np.arange(len(hits)) + self.n_witnesses[parts] - 1] < span_ends
        )

        # Bit-parallel longest common subsequence, vectorized over all starting hits. Each carry adds one match.
        full_mask = (1 << _MAX_SLOTS) - 1
        matches = [np.zeros((2, 0), np.int64)]
        unmatched, n_missing = (
            np.full(len(first), full_mask),
            self.n_witnesses[parts[first]],
        )
        while len(first):
            matched = (
                unmatched
                & self.slots_of_word[parts[last], hits[last] & (1 << _SLOT_BITS) - 1]
            )
            n_missing = n_missing - (unmatched + matched >> _MAX_SLOTS)
            unmatched = (unmatched + matched | unmatched - matched) & full_mask
            matches.append(np.stack([first, last])[:, n_missing == 0])
            active = (n_missing > 0) & (hit_keys[last + 1] < span_ends[first])
            first, last, unmatched, n_missing = (
                values[active] for values in (first, last + 1, unmatched, n_missing)
            )
        matches = np.hstack(matches)
        return parts[matches[0]], *(hit_keys[matches] & (1 << _POSITION_BITS) - 1)


@dataclass(frozen=True, eq=False)
class NgramIndex:
    """Inverted index from each n-gram of ``length`` words to its items and the parts containing its middle word."""

    length: int
    runs: pa.Array
    offsets: np.ndarray
    parts: np.ndarray
    item_ids: np.ndarray

    @classmethod
    def of(
        cls, items: Sequence[tuple[int | None, np.ndarray, np.ndarray]], length: int
    ) -> NgramIndex:
        """Build the index from (item id, words, part id of each word) tuples."""
        item_ids, words, parts = zip(*items)
        item_offsets = lengths_to_offsets([len(item) for item in words])
        counts = np.maximum(np.diff(item_offsets) - length + 1, 0)
        starts = expand_ranges(item_offsets[:-1], counts)
        ngrams = _pack_ngrams(np.concatenate(words), starts, length).dictionary_encode()
        codes = ngrams.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        parts = np.concatenate(parts)[starts + length // 2]
        item_ids = np.repeat(np.array(item_ids, object), counts)
        return cls(
            length,
            ngrams.dictionary,
            lengths_to_offsets(np.bincount(codes)),
            parts[order],
            item_ids[order],
        )

    def quoted(
        self, words: np.ndarray, offsets: np.ndarray, passages: Passages
    ) -> dict[tuple[int, int], set]:
        """Map (passage, part) to the ids of items with an n-gram that starts in the passage and ends in its text."""
        base_offset = passages.starts[0]
        n_known = lengths_to_offsets(
            words[base_offset : passages.ends[-1] + self.length - 1] != OOV_WORD_ID
        )
        starts = base_offset + np.flatnonzero(
            n_known[self.length :] - n_known[: -self.length] == self.length
        )
        codes = (
            pc.index_in(_pack_ngrams(words, starts, self.length), self.runs)
            .fill_null(-1)
            .to_numpy()
        )
        starts = starts[codes >= 0]
        codes = codes[codes >= 0]
        ends = np.minimum(passages.ends, offsets[passages.texts + 1] - self.length + 1)
        lower = np.searchsorted(starts, passages.starts)
        upper = np.searchsorted(starts, ends)
        matches: dict[tuple[int, int], set] = {}
        for passage in np.flatnonzero(lower < upper).tolist():
            hit_codes = codes[lower[passage] : upper[passage]]
            postings = expand_ranges(
                self.offsets[hit_codes],
                self.offsets[hit_codes + 1] - self.offsets[hit_codes],
            )
            for part, item_id in zip(
                self.parts[postings].tolist(), self.item_ids[postings]
            ):
                matches.setdefault((passage, part), set()).add(item_id)
        return matches


def _pack_ngrams(words: np.ndarray, starts: np.ndarray, length: int) -> pa.Array:
    return pack_binary_rows(
        words[starts[:, None] + np.arange(length)].ravel(),
        np.arange(len(starts) + 1) * length,
    )
