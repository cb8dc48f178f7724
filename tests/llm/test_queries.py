"""Tests that apply to every corpus query."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest

import wattledger
from tests.builders import write_table
from wattledger.concurrency import map_concurrently
from wattledger.llm import queries

PER_ROW_QUERIES = (
    queries.license_findings,
    queries.simhash_groups,
    queries.secret_spans,
    queries.toxicity_scores,
    queries.piece_round_trips,
    queries.repeated_bytes,
    queries.shuffled_shards,
    queries.page_texts,
)
SEARCH_QUERIES = (queries.benchmark_leaks, queries.nearest_vectors)
SCHEMAS = {
    "documents": "doc_id long, text string",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, html string",
}
EXTRA_COLUMNS = "url id row key data score rank size shard slot ids secrets spans kept fingerprint held_out".split()


@pytest.mark.parametrize(
    "ids", [(), (None, None, 0, 0, 1)], ids=["no rows", "only nulls"]
)
def test_queries_handle_empty_or_null_input_with_conflicting_column_names(
    spark, tmp_path, ids
):
    for name, schema in SCHEMAS.items():
        rows = [(row_id, None, *[None] * len(EXTRA_COLUMNS)) for row_id in ids]
        write_table(
            tmp_path / f"{name}.parquet",
            rows,
            ", ".join([schema, *(f"{n} string" for n in EXTRA_COLUMNS)]),
        )
    row_counts = map_concurrently(
        spark,
        lambda query: len(query(spark, str(tmp_path)).collect()),
        PER_ROW_QUERIES + SEARCH_QUERIES,
    )
    assert row_counts == [len(ids)] * len(PER_ROW_QUERIES) + [0] * len(SEARCH_QUERIES)


def test_queries_run_without_package_installed_on_executors(data_root, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(wattledger.__file__).parents[1])!r})
from pyspark.sql import SparkSession
from wattledger.concurrency import map_concurrently
from wattledger.llm import queries
settings = {{"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": "shared"}}
spark = SparkSession.builder.master("local[4]").config(map=settings).getOrCreate()
names = {[query.__name__ for query in PER_ROW_QUERIES + SEARCH_QUERIES]}
folder = {str(data_root / "sf0.001")!r}
assert all(map_concurrently(spark, lambda name: getattr(queries, name)(spark, folder).collect(), names))
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [sys.executable, "-c", script]
    result = subprocess.run(
        command, cwd=tmp_path, env=environment, capture_output=True, timeout=600
    )
    assert result.returncode == 0, result.stderr.decode()[-2000:]
