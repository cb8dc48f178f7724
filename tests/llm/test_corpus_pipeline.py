"""Corpus pipeline tests, with documents targeting each stage. The toxic text and the password are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import corpus, generate_text, replace_random_words
from wattledger.llm.queries import load_piece_model
from wattledger.sources.scratch import materialize

BENCHMARK_ITEM = generate_text(-1, 30)
CLEAN_DOCS = {n: generate_text(n + 10, 150) for n in range(80)} | {
    80: generate_text(90, 60_000),
    81: None,
    82: "é password=madeup123 end",
}
TOXIC_DOCS = {n: f"dolt {generate_text(n, 60)} slob dolt" for n in range(100, 130)}
DUPLICATE_DOCS = {
    200: CLEAN_DOCS[0],
    201: replace_random_words(CLEAN_DOCS[80], 0, 2),
    202: "",
}
CONTAMINATED_DOCS = {
    300: f"{generate_text(300, 70)} {BENCHMARK_ITEM} {generate_text(301, 70)}"
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        *(CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS).items(),
        (1, CLEAN_DOCS[1]),
        (None, generate_text(400, 50)),
    ]
    metadata_cols = {
        "lang": F.lit(None).cast("string"),
        "source": F.lit("web"),
        "n_chars": F.length("text").cast("long"),
    }
    conflicting_cols = dict.fromkeys(
        ["score", "row", "id", "ids", "decoded", "_original"], F.lit("x")
    )
    corpus(spark, rows).withColumns(metadata_cols | conflicting_cols).write.parquet(
        str(path / "documents.parquet")
    )
    labels_df = spark.createDataFrame(
        [(n, int(n in TOXIC_DOCS)) for n in CLEAN_DOCS | TOXIC_DOCS],
        "doc_id long, toxic int",
    )
    labels_df.write.parquet(str(path / "labels.parquet"))
    corpus(spark, [(0, BENCHMARK_ITEM)]).toDF("item_id", "text").write.parquet(
        str(path / "benchmark.parquet")
    )
    return str(path)


def test_each_stage_drops_only_its_target_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected_dtypes = docs.dtypes
    expected_ids = {row.doc_id for row in docs.select("doc_id").collect()}
    for (_, stage), dropped_docs in zip(
        corpus_pipeline.STAGES, (TOXIC_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS, {})
    ):
        docs, expected_ids = materialize(
            stage(spark, docs, folder)
        ), expected_ids - set(dropped_docs)
        assert (
            docs.dtypes == expected_dtypes
            and {row.doc_id for row in docs.select("doc_id").collect()} == expected_ids
        )
    assert docs.count() == len(expected_ids)
    assert docs.filter("doc_id = 82").select("text", "n_chars").first() == (
        "é password=[SECRET] end",
        23,
    )


def test_token_ids_decode_to_cleaned_text(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    decoded = (
        load_piece_model()
        .decode(pa.array([np.frombuffer(row.ids, "<i4") for row in rows]))
        .to_pylist()
    )
    expected = CLEAN_DOCS | {
        81: "",
        82: "é password=[SECRET] end",
        None: generate_text(400, 50),
    }
    assert {row.doc_id: text for row, text in zip(rows, decoded)} == expected
    assert all(
        row.round_trips and row.decoded == "x" and 4 * row.n_tokens == len(row.ids)
        for row in rows
    )


def test_all_stages_handle_empty_input(spark, folder):
    empty_df = materialize(spark.read.parquet(f"{folder}/documents.parquet").limit(0))
    assert [
        stage(spark, empty_df, folder).count() for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
