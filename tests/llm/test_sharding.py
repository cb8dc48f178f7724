"""Tests that sharding writes each row exactly once, in a reproducible random order."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_text, read_sample_rows
from wattledger.llm import queries, sharding
from wattledger.llm.sharding import fisher_yates, write_shards


def assert_balanced_and_contiguous(rows, n_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert (
        sum(map(len, slots_by_shard)) == len(rows)
        and max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    )


def test_fisher_yates_permutations_are_uniformly_distributed():
    rng = np.random.default_rng(0)
    counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(24_000))
    assert (
        len(counts) == 24 and 880 < min(counts.values()) <= max(counts.values()) < 1120
    )
    assert (fisher_yates(0, rng), fisher_yates(1, rng)) == ([], [0])


def test_order_depends_on_seed_but_not_partitioning(spark, tmp_path, settings):
    documents_df = corpus(spark, [(n, generate_text(n, 5)) for n in range(1000)])

    def write_and_get_order(df, dir_name: str, seed: int) -> list[int]:
        sharded_df = write_shards(df, str(tmp_path / dir_name), 3, seed)
        return [row.doc_id for row in sharded_df.orderBy("shard", "slot").collect()]

    baseline_order = write_and_get_order(documents_df, "a", 1)
    other_seed_order = write_and_get_order(documents_df, "b", 2)
    settings({"spark.sql.shuffle.partitions": 5, "spark.wattledger.maxGroupRows": 20})
    assert (
        write_and_get_order(documents_df.repartition(7), "c", 1)
        == baseline_order
        != other_seed_order
    )
    assert (
        sorted(baseline_order) == list(range(1000))
        and abs(np.corrcoef(baseline_order, range(1000))[0, 1]) < 0.1
    )


def test_rows_with_same_id_and_text_are_sharded_independently_of_input_order(
    spark, tmp_path
):
    def write_and_get_order(pages: range, dir_name: str) -> list[int]:
        rows = [(1, "same", {"page": page}) for page in pages]
        documents_df = spark.createDataFrame(
            rows, "doc_id long, text string, tags map<string, int>"
        )
        sharded_df = write_shards(documents_df, str(tmp_path / dir_name), 3)
        return [
            row.tags["page"] for row in sharded_df.orderBy("shard", "slot").collect()
        ]

    assert write_and_get_order(range(40), "forwards") == write_and_get_order(
        range(39, -1, -1), "backwards"
    )


def test_preserves_edge_case_rows_and_distributes_duplicates_across_shards(
    spark, tmp_path
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *map(str, range(500))]),
        *[(1, "copy")] * 300,
        *[(None, None)] * 50,
    ]
    documents_df = corpus(spark, rows).withColumns(
        dict.fromkeys(["Shard", "slot", "row", "bucket", "a.b"], F.lit("x"))
    )
    sharded_rows = write_shards(
        documents_df, str(tmp_path / "shards"), 5, bucket_bytes=200
    ).collect()
    assert Counter(row[:5] for row in sharded_rows) == Counter(
        (*row, "x", "x", "x") for row in rows
    )
    assert_balanced_and_contiguous(sharded_rows, 5)
    assert (
        min(
            sum(row.text == "copy" and row.shard == shard for row in sharded_rows)
            for shard in range(5)
        )
        > 35
    )


def test_bucket_size_includes_extra_columns(spark, tmp_path, monkeypatch):
    original_materialize = sharding.materialize
    bucket_counts = []

    def spy_materialize(buckets_df):
        bucket_counts.append(buckets_df.count())
        return original_materialize(buckets_df)

    monkeypatch.setattr(sharding, "materialize", spy_materialize)
    large_columns = {
        "html": F.repeat(F.lit("x"), 1000),
        "embedding": F.array_repeat(F.lit(0.5), 125),
    }
    documents_df = corpus(spark, [(n, "short") for n in range(1000)]).withColumns(
        large_columns
    )
    assert (
        write_shards(
            documents_df, str(tmp_path / "shards"), 2, bucket_bytes=2000
        ).count()
        == 1000
    )
    assert bucket_counts[0] > 600


def test_allows_fewer_rows_than_shards_and_rejects_existing_path(spark, tmp_path):
    assert write_shards(corpus(spark, []), str(tmp_path / "none"), 4).collect() == []
    assert_balanced_and_contiguous(
        write_shards(
            corpus(spark, [(1, "a"), (2, "b")]), str(tmp_path / "two"), 9
        ).collect(),
        9,
    )
    with pytest.raises(AnalysisException):
        write_shards(corpus(spark, [(3, "c")]), str(tmp_path / "two"), 9)


def test_shuffled_shards_on_sample_data(spark, sample_dir):
    rows = queries.shuffled_shards(spark, sample_dir).collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows(sample_dir, "documents")
    }
    assert sorted(row[:4] for row in rows) == sorted(
        (i, len(t) + 8, zlib.crc32(t), "rows") for i, t in texts.items()
    )
    assert_balanced_and_contiguous(rows, 24)
