"""Tokenize texts against a benchmark vocabulary and vectorize overlapping passages with TF-IDF."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattledger.llm.batches import lengths_to_offsets, pack_binary_rows, expand_ranges
from wattledger.llm.folding import DROPPED, SPACE, fold
from wattledger.llm.latent import SparseRows

PASSAGE_WORDS = 64
PASSAGE_STRIDE = 32
OOV_WORD_ID = 0
MAX_COLUMNS = 1 << 16

_PASSAGES_AT_ONCE = 8192
# Added to the passage count so that a term in a very small collection is not mistaken for a common one.
_SMOOTHING_PASSAGES = 100
# Kana and ideographs are written without spaces, so each counts as a word.
_CJK_RANGE = (0x3040, 0x9FFF)
# A stop term occurs in more than this fraction of corpus passages and in at least this many benchmark passages.
_STOP_SHARE, _STOP_PASSAGES = 0.02, 8


def split_words(
    texts: Sequence[str], fold_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Normalize and tokenize the texts, returning a flat array of words and each text's offset into it."""
    folded = fold(" " + " ".join(texts), fold_table)
    text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    if len(dropped := np.flatnonzero(folded == DROPPED)):
        folded = np.delete(folded, dropped)
        text_offsets = text_offsets - np.searchsorted(dropped, text_offsets)
    is_letter = folded != SPACE
    is_non_cjk_letter = is_letter & (
        (folded < _CJK_RANGE[0]) | (folded > _CJK_RANGE[1])
    )
    continues_word = is_non_cjk_letter[1:] & is_non_cjk_letter[:-1]
    starts = np.flatnonzero(is_letter[1:] & ~continues_word) + 1
    inclusive_ends = np.flatnonzero(is_letter & ~np.append(continues_word, False))
    words = pack_binary_rows(
        np.compress(is_letter, folded), lengths_to_offsets(inclusive_ends - starts + 1)
    )
    return words, np.searchsorted(starts, text_offsets)


class Passages(NamedTuple):
    """Ranges of word positions, each with the index of its source text."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def sliding_passages(offsets: np.ndarray) -> Iterator[Passages]:
    """Yield bounded batches of passages that overlap by 50% and cover every word of every text."""
    lengths = np.diff(offsets)
    counts = np.maximum(-((PASSAGE_WORDS - lengths) // PASSAGE_STRIDE), 0) + (
        lengths > 0
    )
    text_indices = np.repeat(np.arange(len(lengths)), counts)
    starts = offsets[text_indices] + PASSAGE_STRIDE * expand_ranges(
        np.zeros_like(counts), counts
    )
    ends = np.minimum(starts + PASSAGE_WORDS, offsets[text_indices + 1])
    for i in range(0, len(text_indices), _PASSAGES_AT_ONCE):
        yield Passages(
            *(
                values[i : i + _PASSAGES_AT_ONCE]
                for values in (text_indices, starts, ends)
            )
        )


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A benchmark's terms: its words, with ids starting at 1, followed by its bigrams.

    No other term can increase a passage's similarity to the benchmark, so all other words map to ``OOV_WORD_ID``.
    """

    table: np.ndarray
    words: pa.Array
    pairs: pa.Array

    @classmethod
    def of(cls, texts: Sequence[str], fold_table: np.ndarray) -> Vocabulary:
        """Build a vocabulary from the texts, normalized with ``fold_table``."""
        words, offsets = split_words(texts, fold_table)
        encoded = words.dictionary_encode()
        word_ids = np.insert(encoded.indices.to_numpy() + 1, offsets[1:], OOV_WORD_ID)
        return cls(
            fold_table,
            encoded.dictionary,
            pa.array(np.unique(_find_bigrams(word_ids)[1])),
        )

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold a word id."""
        return np.min_scalar_type(len(self.words))

    @property
    def n_terms(self) -> int:
        """The number of term ids, including ``OOV_WORD_ID``."""
        return 1 + len(self.words) + len(self.pairs)

    def number_words(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts, returning a flat array of word ids and each text's offset into it."""
        words, offsets = split_words(texts, self.table)
        return (pc.index_in(words, self.words).fill_null(-1).to_numpy() + 1).astype(
            self.dtype
        ), offsets

    def term_counts(
        self,
        word_ids: np.ndarray,
        passages: Passages,
        term_mask: np.ndarray | None = None,
    ) -> SparseRows:
        """Count how often each term starts in each passage. The passages must be in ascending order."""
        offset = passages.starts[0]
        word_ids = word_ids[offset : passages.ends[-1]]
        positions, bigrams = _find_bigrams(word_ids)
        bigram_indices = (
            pc.index_in(bigrams, self.pairs).fill_null(-1 - len(self.words)).to_numpy()
        )
        terms = np.zeros(2 * len(word_ids), np.int32)
        terms[::2], terms[2 * positions + 1] = word_ids, bigram_indices + 1 + len(
            self.words
        )
        is_last_in_text = np.append(passages.texts[1:] != passages.texts[:-1], True)
        terms[2 * (passages.ends[is_last_in_text] - offset) - 1] = OOV_WORD_ID

        indices = np.flatnonzero(
            terms != OOV_WORD_ID if term_mask is None else term_mask[terms]
        )
        starts, ends = (
            np.searchsorted(indices, 2 * (bound - offset))
            for bound in (passages.starts, passages.ends)
        )
        rows = np.repeat(np.arange(len(starts)) << 32, ends - starts)
        entries, counts = np.unique(
            rows | terms[indices][expand_ranges(starts, ends - starts)],
            return_counts=True,
        )
        return SparseRows(entries >> 32, entries & 0xFFFFFFFF, counts, len(starts))

    def passage_counts(self, word_ids: np.ndarray, passages: Passages) -> np.ndarray:
        """Count the passages that contain each term. Index ``OOV_WORD_ID`` holds the total number of passages."""
        counts = np.bincount(
            self.term_counts(word_ids, passages).columns, minlength=self.n_terms
        )
        counts[OOV_WORD_ID] = len(passages.starts)
        return counts


@dataclass(frozen=True, eq=False)
class Weighting:
    """TF-IDF weights for a vocabulary. Beyond ``MAX_COLUMNS``, several terms share a column."""

    vocabulary: Vocabulary
    rarities: np.ndarray

    @classmethod
    def of(
        cls, vocabulary: Vocabulary, corpus_freq: np.ndarray, benchmark_freq: np.ndarray
    ) -> Weighting:
        """Weight each term by the higher of its corpus and benchmark IDF, so widely leaked items still match."""
        ratios = (
            (1 + freq) / (_SMOOTHING_PASSAGES + freq[OOV_WORD_ID])
            for freq in (corpus_freq, benchmark_freq)
        )
        idf = 1 - np.log(np.minimum(*ratios))
        idf[
            (corpus_freq > _STOP_SHARE * corpus_freq[OOV_WORD_ID])
            & (benchmark_freq >= _STOP_PASSAGES)
        ] = 0
        idf[OOV_WORD_ID] = 0
        return cls(vocabulary, idf.astype(np.float32))

    @property
    def n_columns(self) -> int:
        """The dimension of a TF-IDF vector."""
        return min(self.vocabulary.n_terms, MAX_COLUMNS)

    def rows(self, word_ids: np.ndarray, passages: Passages) -> SparseRows:
        """Return an L2-normalized TF-IDF row for each passage, or a zero row if none of its terms has any weight."""
        rows, terms, counts, n_rows = self.vocabulary.term_counts(
            word_ids, passages, self.rarities > 0
        )
        values = (1 + np.log(counts, dtype=np.float32)) * self.rarities[terms]
        norms = np.sqrt(np.bincount(rows, values**2, n_rows), dtype=np.float32)
        return SparseRows(rows, terms & (MAX_COLUMNS - 1), values / norms[rows], n_rows)


def _find_bigrams(word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and packed 64-bit key of each pair of adjacent in-vocabulary words."""
    in_vocabulary = word_ids != OOV_WORD_ID
    positions = np.flatnonzero(in_vocabulary[:-1] & in_vocabulary[1:])
    return (
        positions,
        word_ids[positions].astype(np.int64) << 32 | word_ids[positions + 1],
    )
