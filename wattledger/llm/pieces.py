"""SentencePiece encoding that tracks each piece's byte span in the original text.

Texts are normalised here, using the model's own character map, to preserve their alignment with the source.
The model then segments each distinct word once per task, and piece lengths are mapped back to source offsets
through that alignment. The ids match those of the ``sentencepiece`` library.
"""

from __future__ import annotations

from array import array
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from wattledger.functions.columns import column
from wattledger.llm.batches import (
    add_computed_columns,
    flatten_to_bytes,
    lengths_to_offsets,
    pack_binary_rows,
    text_or_empty,
)
from wattledger.llm.normalizer import (
    SPACE_MARK,
    CharacterMap,
    NormalizedBatch,
    Normalizer,
)

_WORD_CACHE_BYTES = 96 << 20
_BYTES_PER_CACHE_ENTRY = 120


class EncodedBatch(NamedTuple):
    """Flattened piece ids for a batch of texts, delimited by ``offsets``, with byte spans relative to each text."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def load_model(path: str | Path) -> PieceModel:
    """Load a BPE or unigram model. The file only needs to be accessible from the driver."""
    serialized = Path(path).read_bytes()
    model = ModelProto.FromString(serialized)
    spec = model.normalizer_spec
    has_symbol_conflict = spec.precompiled_charsmap and any(
        piece.type == piece.USER_DEFINED for piece in model.pieces
    )
    if (
        model.trainer_spec.treat_whitespace_as_suffix
        or not spec.escape_whitespaces
        or has_symbol_conflict
    ):
        raise ValueError(
            "The model must mark spaces as prefixes, and not mix a character map with own symbols."
        )
    character_map = (
        CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
    )
    normalizer = Normalizer(
        character_map, spec.add_dummy_prefix, spec.remove_extra_whitespaces
    )

    surfaces = [piece.piece.replace(SPACE_MARK, " ").encode() for piece in model.pieces]
    lengths = [
        1 if piece.type == piece.BYTE else len(surface)
        for piece, surface in zip(model.pieces, surfaces)
    ]
    spans_words = any(b" " in surface.lstrip(b" ") for surface in surfaces)
    spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = (
        b"",
        False,
        False,
    )
    return PieceModel(
        serialized,
        model.SerializeToString(),
        normalizer,
        np.array(lengths, np.int32),
        spans_words,
    )


def encode(
    documents: DataFrame,
    model: PieceModel,
    packed: bool = False,
    round_trip: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add ``ids``, including BOS and EOS, and each piece's ``starts`` and exclusive ``ends`` as UTF-8 byte offsets.

    If one source character yields several pieces, the last gets its span and the others get empty spans, as do
    BOS and EOS. With ``packed``, each of the three columns is a binary value of little-endian 32-bit integers, the
    format that training data loaders read. With ``round_trip``, ``decoded`` holds the text decoded from the ids.

    Texts are never truncated; a null or empty text yields only BOS and EOS. All rows are preserved, including
    duplicates and nulls, and empty input gives empty output. Existing columns with these names are replaced.
    """
    fields = dict.fromkeys(
        ("ids", "starts", "ends"), "binary" if packed else "array<int>"
    )
    fields |= {"decoded": "string"} if round_trip else {}

    def encode_chunk(texts: pa.Array) -> pa.StructArray:
        *arrays, offsets = model.encode(texts)
        lists = [
            pa.ListArray.from_arrays(offsets.astype(np.int32), values)
            for values in arrays
        ]
        results = (
            [
                pack_binary_rows(values.astype("<i4", copy=False), offsets)
                for values in arrays
            ]
            if packed
            else lists
        )
        return pa.StructArray.from_arrays(
            [*results, model.decode(lists[0])] if round_trip else results, list(fields)
        )

    return add_computed_columns(
        documents,
        text_or_empty(text_column),
        encode_chunk,
        ", ".join(map(" ".join, fields.items())),
    )


def decode(encoded: DataFrame, model: PieceModel, ids_column: str = "ids") -> DataFrame:
    """Add or replace ``decoded``, the text for each id array. Null ids are skipped; a null array counts as empty."""
    ids = F.coalesce(
        F.array_compact(column(ids_column).cast("array<int>")),
        F.array().cast("array<int>"),
    )

    def decode_batch(batch: pa.Array) -> pa.Array:
        return model.decode(batch)

    return encoded.withColumn("decoded", F.arrow_udf(decode_batch, "string")(ids))


class PieceModel:
    """A SentencePiece model, split into a normaliser and a segmenter that expects normalised text."""

    def __init__(
        self,
        proto: bytes,
        segmenter: bytes,
        normalizer: Normalizer,
        lengths: np.ndarray,
        spans_words: bool,
    ):
        self.serialized = proto
        self.serialized_segmenter = segmenter
        self.normalizer = normalizer
        self.piece_lengths = lengths
        self.pieces_span_words = spans_words
        self._known_words: dict[bytes, bytes] = {}
        self._known_bytes = 0

    @cached_property
    def _decoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized)

    @cached_property
    def _segmenter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized_segmenter)

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode a chunk of texts into piece ids and source byte spans."""
        source, source_offsets = flatten_to_bytes(texts)
        normalized = self.normalizer.normalize(source, source_offsets)
        ids, lengths = self._segment(normalized)
        positions = lengths_to_offsets(lengths)
        offsets = np.searchsorted(positions, normalized.offsets)
        n_pieces = np.diff(offsets)
        text_starts = source_offsets[:-1].astype(np.int32)

        starts = normalized.origins[positions[:-1]] - np.repeat(text_starts, n_pieces)
        ends = np.roll(starts, -1)
        ends[offsets[1:][n_pieces > 0] - 1] = (normalized.ends - text_starts)[
            n_pieces > 0
        ]
        encoded = _insert_special_token(
            EncodedBatch(ids, starts, ends, offsets),
            self._segmenter.bos_id(),
            offsets[:-1],
            0,
        )
        return _insert_special_token(
            encoded,
            self._segmenter.eos_id(),
            encoded.offsets[1:],
            np.diff(source_offsets),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text."""
        return pa.array(
            [
                self._decoder.decode(ids.values.to_numpy().tolist()) or ""
                for ids in id_lists
            ],
            pa.string(),
        )

    def _segment(self, normalized: NormalizedBatch) -> tuple[np.ndarray, np.ndarray]:
        """Segment the batch, returning each piece's id and its length in normalised bytes."""
        is_boundary = np.zeros(len(normalized.data) + 1, bool)
        if not self.pieces_span_words:
            is_space = normalized.data == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[normalized.offsets] = True
        words = pack_binary_rows(
            normalized.data, np.flatnonzero(is_boundary)
        ).dictionary_encode()
        segmented = pa.array(
            self._pieces_of(words.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        codes = flatten_to_bytes(segmented.take(words.indices))[0].view(np.int32)
        ids = np.where(codes < 0, np.int32(self._segmenter.unk_id()), codes)
        return ids, np.where(codes < 0, -codes, self.piece_lengths[ids])

    def _pieces_of(self, words: list[bytes]) -> list[bytes]:
        """Return each word's ids as packed int32. UNK has no fixed length, so it is stored as its negated length."""
        if self._known_bytes > _WORD_CACHE_BYTES:
            self._known_words, self._known_bytes = {}, 0
        cache = self._known_words
        unk_id = self._segmenter.unk_id()
        uncached_words = [word for word in words if word not in cache]
        for word, ids in zip(
            uncached_words, self._segmenter.encode(uncached_words, num_threads=1)
        ):
            if unk_id in ids:
                surfaces = (
                    text.replace(SPACE_MARK, " ")
                    for text in self._segmenter.encode(word, out_type=str)
                )
                ids = [
                    -len(text.encode()) if piece_id == unk_id else piece_id
                    for piece_id, text in zip(ids, surfaces)
                ]
            cache[word] = array("i", ids).tobytes()
        self._known_bytes += 3 * sum(
            map(len, uncached_words)
        ) + _BYTES_PER_CACHE_ENTRY * len(uncached_words)
        return [cache[word] for word in words]


def _insert_special_token(
    encoded: EncodedBatch,
    token_id: int,
    indices: np.ndarray,
    byte_offsets: np.ndarray | int,
) -> EncodedBatch:
    """Insert a special token with an empty span into every text, unless the model does not define that token."""
    if token_id < 0:
        return encoded
    ids, starts, ends, offsets = encoded
    spans = (np.insert(bounds, indices, byte_offsets) for bounds in (starts, ends))
    return EncodedBatch(
        np.insert(ids, indices, token_id), *spans, offsets + np.arange(len(offsets))
    )
