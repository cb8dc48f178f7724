"""Tests that token ids, source spans and decoded text match the sentencepiece library."""

from __future__ import annotations

import hashlib
import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_text, read_sample_rows
from wattledger.llm import queries
from wattledger.llm.pieces import decode, encode, load_model

EDGE_CASE_FRAGMENTS = [
    *"ab ▁\n\r\t\0\x01é🧪漢ﬁ㍿Ａ½¨\xa0\u3000\u200b\ufffd",
    "  ",
    "e\u0301",
    "ｶﾞ",
    "the",
    "<s>",
    "<0x41>",
    ");",
]
TEXT = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map(
    "".join
) | st.text(max_size=20)


@pytest.fixture(scope="module")
def model_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)


@pytest.fixture(
    scope="module",
    params=["as shipped", "mapped", "trimmed", "mapped, trimmed", "without bytes"],
)
def variant(request, model_path, tmp_path_factory):
    """Return our model and the sentencepiece reference for each normalization variant of the shipped vocabulary."""
    model = ModelProto.FromString(model_path.read_bytes())
    if "mapped" in request.param:
        nfkc_proto = ModelProto.FromString(
            SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
        )
        model.normalizer_spec.precompiled_charsmap = (
            nfkc_proto.normalizer_spec.precompiled_charsmap
        )
    model.normalizer_spec.remove_extra_whitespaces = "trimmed" in request.param
    if "without bytes" in request.param:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    path = tmp_path_factory.mktemp("model") / "variant.model"
    path.write_bytes(model.SerializeToString())
    return load_model(path), SentencePieceProcessor(model_file=str(path))


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXT, min_size=1, max_size=5))
def test_ids_and_source_spans_match_sentencepiece(variant, texts):
    model, reference = variant
    encoded = model.encode(pa.array(texts))
    for text, token_start, token_end in zip(
        texts, encoded.offsets, encoded.offsets[1:]
    ):
        assert encoded.ids[token_start:token_end].tolist() == reference.encode(
            text, add_bos=True, add_eos=True
        )
        byte_offsets = [0, *accumulate(len(character.encode()) for character in text)]
        spans = [
            (byte_offsets[start], byte_offsets[end])
            for start, end in reference.encode_as_offset_mapping(text)["offsets"]
        ]
        actual = list(
            zip(
                encoded.starts[token_start:token_end].tolist(),
                encoded.ends[token_start:token_end].tolist(),
            )
        )
        assert actual == [(0, 0), *spans, (byte_offsets[-1], byte_offsets[-1])]


def test_edge_case_rows_round_trip_with_contiguous_spans(spark, model_path):
    model = load_model(model_path)
    reference = SentencePieceProcessor(model_file=str(model_path))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000)]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs = corpus(spark, rows).withColumns({"ids": F.lit("old"), "decoded": F.lit(1)})
    actual = decode(encode(docs, model), model).toArrow().to_pylist()
    assert len(actual) == len(rows)
    for row in actual:
        text = row["text"] or ""
        assert row["ids"] == reference.encode(text, add_bos=True, add_eos=True)
        assert row["decoded"] == reference.decode(row["ids"]) == text.replace("▁", " ")
        assert [0, *row["ends"]] == [*row["starts"], len(text.encode())]


def test_empty_tables_and_null_ids(spark, model_path):
    model = load_model(model_path)
    assert encode(corpus(spark, []), model).collect() == []
    ids_df = spark.createDataFrame([(None,), ([],), ([272, None],)], "ids array<int>")
    assert [row.decoded for row in decode(ids_df, model).collect()] == ["", "", "the"]


def test_query_on_sample_data(spark, sample_dir, model_path):
    reference = SentencePieceProcessor(model_file=str(model_path))
    expected = []
    for row in read_sample_rows(sample_dir, "documents"):
        ids = reference.encode(row["text"], add_bos=True, add_eos=True)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (np.array(ids, "<u4"), reference.decode(ids).encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(
        row[:4] for row in queries.piece_round_trips(spark, sample_dir).collect()
    ) == sorted(expected)
