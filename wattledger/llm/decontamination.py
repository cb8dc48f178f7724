"""Detect verbatim or paraphrased benchmark items in a training corpus using latent semantic retrieval.

1. Read each document once and encode it as word ids from the benchmark vocabulary.
2. Build a TF-IDF matrix of corpus and benchmark passages, and fit a low-dimensional space with randomized SVD.
3. Generate candidate (passage, item part) pairs by cosine similarity in that space. Recall drops as the benchmark
   grows, so an index of each part's rarest words adds all remaining pairs that could pass verification.
4. Verify candidates using the word-level longest common subsequence (LCS) and the item's answer.
5. Look up long exact n-grams from each item directly; these matches need no other evidence.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wattledger.functions.columns import column
from wattledger.llm.batches import (
    add_computed_columns,
    flatten_to_bytes,
    lengths_to_offsets,
    pack_binary_rows,
    text_or_empty,
)
from wattledger.llm.folding import plain_characters
from wattledger.llm.latent import (
    right_singular_vectors,
    sum_over_batches,
    normalize_rows,
)
from wattledger.llm.passages import Passages, Vocabulary, Weighting, sliding_passages
from wattledger.llm.word_index import RareWordIndex, NgramIndex
from wattledger.operators.joins import Lookup
from wattledger.sources.literals import create_literal_df
from wattledger.sources.scratch import materialize

_MAX_PART_WORDS = 48
_CLOSING_WORDS = 4
_COSINE_BATCH_SIZE = 1 << 21
_EVIDENCE_SCHEMA = (
    "item_id long, first_word long, cosine double, overlap double, answer_found boolean"
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds and resource limits for benchmark leak detection.

    Items are split into parts of at most 48 words. Overlap is the fraction of a part's words that appear in order in
    a text window at most 1.5 times as long. A match must reach ``min_overlap``, or ``min_overlap_with_answer`` if
    the answer appears nearby, and cover at least ``min_words`` words, so shorter items never match. Every qualifying
    window is found regardless of cosine similarity. An exact match of ``min_run_words`` consecutive words from
    anywhere in an item also counts, regardless of overlap.

    The benchmark is split into blocks of about ``block_bytes`` that are searched separately, which bounds the data
    collected to the driver and sent to the executors.
    """

    rank: int = 128
    min_cosine: float = 0.35
    min_overlap: float = 0.65
    min_overlap_with_answer: float = 0.5
    min_words: int = 8
    block_bytes: int = 2 << 20
    min_run_words: int = 13

    def fewest_common_words(self, n_words: int) -> int:
        """Return the minimum LCS length at which a part of ``n_words`` words can match by overlap."""
        return max(
            self.min_words,
            math.ceil(min(self.min_overlap, self.min_overlap_with_answer) * n_words),
        )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    answer_column: str | None = None,
) -> DataFrame:
    """Return one row per document id and benchmark ``item_id`` where the document contains the item's ``text``.

    ``first_word``, ``cosine``, ``overlap`` and ``answer_found`` come from the best match; ties go to the earliest.
    Case, accents and punctuation are ignored. An item's answer is read from ``answer_column``, falling back to the
    item's last four words.

    Texts are never truncated; null or empty texts on either side match nothing. Rows with the same id, including
    null, are grouped together. The result is empty if either input is empty. Other columns are ignored.
    """
    texts = documents.select(
        column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    matches = _matches(texts, benchmark, config, answer_column)
    evidence = F.struct(
        "first_word", F.round("cosine", 3).alias("cosine"), "overlap", "answer_found"
    )
    best_match = F.max_by(
        evidence, F.struct("overlap", -F.col("first_word"), "answer_found", "cosine")
    )
    leaks = matches.groupBy("id", "item_id").agg(best_match.alias("best"))
    return leaks.select(F.col("id").alias(id_column), "item_id", "best.*")


def drop_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    text_column: str = "text",
    answer_column: str | None = None,
) -> DataFrame:
    """Drop rows whose text :func:`find_leaks` would flag, preserving all columns. Document ids are not used."""
    digest = F.unhex(F.substring(F.sha2(text_or_empty(text_column), 256), 1, 32)).alias(
        "id"
    )
    texts = documents.select(digest, text_or_empty(text_column).alias("text"))
    leaked = Lookup.compute(
        _matches(texts, benchmark, config, answer_column).select("id").distinct(),
        ["id"],
    )
    return leaked.join_rare(
        documents.select(F.struct("*").alias("row"), digest), "left_anti"
    ).select("row.*")


@dataclass(frozen=True)
class ItemPart:
    """A contiguous word sequence from one or more benchmark items, with each item's id and answer."""

    words: tuple[int, ...]
    answers: Sequence[tuple[int | None, list[int]]]

    @property
    def span(self) -> int:
        """The maximum length, in words, of a text window compared with this part."""
        return len(self.words) * 3 // 2

    @cached_property
    def _places(self) -> dict[int, int]:
        position_masks: dict[int, int] = {}
        for position, word in enumerate(self.words):
            position_masks[word] = position_masks.get(word, 0) | 1 << position
        return position_masks

    def common_words(self, text: Sequence[int]) -> int:
        """Return the LCS length using a bit-parallel algorithm with one bit per part word (Hyyrö, 2004)."""
        unmatched = full_mask = (1 << len(self.words)) - 1
        for position_mask in filter(None, map(self._places.get, text)):
            matched = unmatched & position_mask
            unmatched = (unmatched + matched | unmatched - matched) & full_mask
        return len(self.words) - unmatched.bit_count()

    def closest_stretch(
        self, text: Sequence[int], min_lcs_length: int
    ) -> tuple[int, int]:
        """Return the LCS length and start of the first best-matching window, or (0, 0) if below the minimum."""
        max_lcs_length = self.common_words(text)
        best_match = (0, 0)
        if max_lcs_length < min_lcs_length:
            return best_match
        for start in (start for start, word in enumerate(text) if word in self._places):
            lcs_length = self.common_words(text[start : start + self.span])
            if best_match[0] == max_lcs_length and lcs_length < max_lcs_length:
                break
            if lcs_length >= max(best_match[0], min_lcs_length):
                best_match = (lcs_length, start)
        return best_match


def _matches(
    texts: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig,
    answer_column: str | None,
) -> DataFrame:
    """Return all verified (passage, part) matches, keyed by the ``id`` of the source text."""
    answer = text_or_empty(answer_column) if answer_column else F.lit("")
    items = benchmark.select(
        F.col("item_id").cast("long"),
        text_or_empty("text").alias("text"),
        answer.alias("answer"),
    )
    items = items.distinct()
    n_bytes = items.agg(
        F.zeroifnull(F.sum(F.octet_length("text") + F.octet_length("answer") + 8))
    ).first()[0]
    n_blocks = math.ceil(n_bytes / config.block_bytes)
    schema = StructType([texts.schema["id"], *StructType.fromDDL(_EVIDENCE_SCHEMA)])
    match_dfs = [create_literal_df(texts.sparkSession, [], schema)]
    for block in range(n_blocks):
        rows = items.where(
            F.pmod(F.xxhash64(*items.columns), n_blocks) == block
        ).collect()
        rows.sort(key=lambda row: (row["text"], row["answer"]))
        vocabulary, parts, encoded_items = _build_item_parts(rows, config.min_words)
        if parts:
            ngram_index = NgramIndex.of(encoded_items, max(config.min_run_words, 1))
            match_dfs.append(
                _search_block(texts, vocabulary, parts, ngram_index, config, schema)
            )
    return reduce(DataFrame.unionByName, match_dfs)


def _build_item_parts(
    items: Sequence[Row], min_words: int
) -> tuple[Vocabulary, list[ItemPart], list[tuple]]:
    """Return the vocabulary, the deduplicated parts, and each item as (item id, word ids, part id per word)."""
    texts = [text for item in items for text in (item["text"], item["answer"])]
    vocabulary = Vocabulary.of(texts, plain_characters())
    word_ids, offsets = vocabulary.number_words(texts)
    sequences = np.split(word_ids, offsets[1:-1])
    answers_by_part: dict[tuple[int, ...], list] = {}
    part_to_id, encoded_items = {}, []
    for item, words, answer in zip(items, sequences[::2], sequences[1::2]):
        if len(words) >= max(min_words, 1):
            answer = answer if len(answer) else words[-_CLOSING_WORDS:]
            parts = [
                tuple(part.tolist())
                for part in np.array_split(
                    words, math.ceil(len(words) / _MAX_PART_WORDS)
                )
            ]
            for part in parts:
                answers_by_part.setdefault(part, []).append(
                    (item["item_id"], answer.tolist())
                )
            part_ids = [part_to_id.setdefault(part, len(part_to_id)) for part in parts]
            encoded_items.append(
                (
                    item["item_id"],
                    words,
                    np.repeat(part_ids, [len(part) for part in parts]),
                )
            )
    return (
        vocabulary,
        [ItemPart(*entry) for entry in answers_by_part.items()],
        encoded_items,
    )


def _search_block(
    texts: DataFrame,
    vocabulary: Vocabulary,
    parts: list[ItemPart],
    ngram_index: NgramIndex,
    config: LeakSearchConfig,
    schema: StructType,
) -> DataFrame:
    def encode_words(chunk: pa.Array) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [pack_binary_rows(*vocabulary.number_words(chunk.to_pylist()))], ["words"]
        )

    corpus = materialize(
        add_computed_columns(texts, F.col("text"), encode_words, "words binary").drop(
            "text"
        )
    )
    corpus_counts, weighting, basis, part_vectors = _fit_latent_space(
        corpus.select("words"), vocabulary, parts, config.rank
    )
    rare_word_index = RareWordIndex.of(
        [part.words for part in parts],
        [config.fewest_common_words(len(part.words)) for part in parts],
        [part.span for part in parts],
        corpus_counts[: len(vocabulary.words) + 1],
    )
    evidence_type = to_arrow_type(StructType.fromDDL(_EVIDENCE_SCHEMA))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = _unpack_word_ids(batch, vocabulary)
            for passages in sliding_passages(offsets):
                vectors = normalize_rows(weighting.rows(words, passages).times(basis))
                rows, evidence = [], []
                similar_pairs = _find_similar_pairs(
                    vectors, part_vectors, config.min_cosine
                )
                ngram_matches = ngram_index.quoted(words, offsets, passages)
                for passage, part in {
                    *similar_pairs,
                    *rare_word_index.candidates(words, passages),
                    *ngram_matches,
                }:
                    row, start, end = (int(values[passage]) for values in passages)
                    text = words[offsets[row] : offsets[row + 1]]
                    offset = int(offsets[row])
                    ngram_item_ids = ngram_matches.get((passage, part), ())
                    leaks = _verify_candidate(
                        text,
                        start - offset,
                        end - offset,
                        parts[part],
                        ngram_item_ids,
                        config,
                    )
                    for item_id, first_word, *metrics in leaks:
                        rows.append(row)
                        evidence.append(
                            (
                                item_id,
                                first_word,
                                float(vectors[passage] @ part_vectors[part]),
                                *metrics,
                            )
                        )
                if rows:
                    verified = pa.RecordBatch.from_struct_array(
                        pa.array(evidence, evidence_type)
                    )
                    yield verified.add_column(0, "id", batch["id"].take(rows))

    return corpus.mapInArrow(search_partition, schema)


def _fit_latent_space(
    corpus: DataFrame, vocabulary: Vocabulary, parts: list[ItemPart], rank: int
) -> tuple[np.ndarray, Weighting, np.ndarray, np.ndarray]:
    """Fit the latent space and return corpus term counts, term weights, the basis and normalized part vectors.

    The benchmark is upweighted to match the corpus in the SVD; otherwise its topics would not be represented.
    """
    part_words = np.concatenate([part.words for part in parts])
    offsets = lengths_to_offsets([len(p.words) for p in parts])
    part_passages = Passages(np.arange(len(parts)), offsets[:-1], offsets[1:])

    def make_batch_mapper(passage_fn):
        def map_batch(batch: pa.RecordBatch) -> Iterator:
            words, row_offsets = _unpack_word_ids(batch, vocabulary)
            return (
                passage_fn(words, passages)
                for passages in sliding_passages(row_offsets)
            )

        return map_batch

    benchmark_counts = vocabulary.passage_counts(part_words, part_passages)
    corpus_counts = sum_over_batches(
        corpus,
        make_batch_mapper(vocabulary.passage_counts),
        np.zeros_like(benchmark_counts),
    )
    weighting = Weighting.of(vocabulary, corpus_counts, benchmark_counts)
    part_rows = weighting.rows(part_words, part_passages)
    weighted_rows = part_rows._replace(
        values=part_rows.values * math.sqrt(max(corpus_counts[0] / len(parts), 1))
    )
    basis = right_singular_vectors(
        corpus,
        make_batch_mapper(weighting.rows),
        weighted_rows,
        weighting.n_columns,
        rank,
    )
    return corpus_counts, weighting, basis, normalize_rows(part_rows.times(basis))


def _unpack_word_ids(
    batch: pa.RecordBatch, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_to_bytes(batch["words"])
    return data.view(vocabulary.dtype), offsets // vocabulary.dtype.itemsize


def _find_similar_pairs(
    passage_vectors: np.ndarray, part_vectors: np.ndarray, min_cosine: float
) -> Iterator[tuple[int, int]]:
    batch_size = max(1, _COSINE_BATCH_SIZE // len(part_vectors))
    for start in range(0, len(passage_vectors), batch_size):
        similarities = (
            passage_vectors[start : start + batch_size] @ part_vectors.T
        ).ravel()
        for flat_index in np.flatnonzero(similarities >= min_cosine).tolist():
            yield start + flat_index // len(part_vectors), flat_index % len(
                part_vectors
            )


def _verify_candidate(
    text: np.ndarray,
    start: int,
    end: int,
    part: ItemPart,
    ngram_item_ids: Collection[int | None],
    config: LeakSearchConfig,
) -> Iterator[tuple[int | None, int, float, bool]]:
    """Yield ``(item_id, first_word, overlap, answer_found)`` for each item matched in a passage and its context."""
    n_words = len(part.words)
    start = max(start - n_words, 0)
    end = end + n_words
    min_lcs_length = config.fewest_common_words(n_words)
    lcs_length, match_offset = part.closest_stretch(
        text[start:end].tolist(), 1 if ngram_item_ids else min_lcs_length
    )
    for item_id, answer in part.answers if lcs_length else ():
        context = text[start : end + len(answer)].tolist()
        answer_starts = (i for i, word in enumerate(context) if word == answer[0])
        answer_found = any(
            context[i : i + len(answer)] == answer for i in answer_starts
        )
        meets_threshold = lcs_length >= min_lcs_length and (
            answer_found or lcs_length >= config.min_overlap * n_words
        )
        if meets_threshold or item_id in ngram_item_ids:
            yield item_id, start + match_offset, lcs_length / n_words, answer_found
