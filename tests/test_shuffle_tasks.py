"""Full-row aggregations scale their task count with the input size, even with few shuffle partitions configured."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.awkward_data import write_empty_tables
from tests.builders import (
    DAY_1,
    DAY_2,
    WORKED_EXAMPLE,
    make_distinct_declarations,
    write_table,
)
from tests.comparison import assert_same_rows
from tests.sessions import stage_sizes
from wattledger.operators.quality import QualitySpec, quality_verdicts
from wattledger.queries import changes, indicators, quality, runs, warehouse
from wattledger.schema import RUN_DATE, STAGE_LOG_SCHEMA
from wattledger.settings import SHUFFLE_PARTITIONS
from wattledger.sources.scratch import in_bounded_tasks, materialize

N_FILES = 22
N_KEYS = 2_000_000
QUERIES = (
    runs.backfill_outcomes,
    changes.snapshot_diff,
    quality.duplicate_groups,
    quality.quality_gate,
    quality.quality_rule_failures,
    quality.quality_by_category,
    indicators.kpi_valid_vs_raw,
    runs.run_metrics,
    changes.declaration_versions,
    runs.resume_unfinished_runs,
    quality.row_validity,
    warehouse.summary_with_quality,
    quality.quarantine_invalid_rows,
)


@pytest.fixture(scope="module")
def split_dir(spark, tmp_path_factory) -> str:
    """Two snapshots split over many files, with duplicate rows across files and a failed run for each snapshot."""
    empty_dir = tmp_path_factory.mktemp("empty")
    dataset_dir = tmp_path_factory.mktemp("split")
    for n in range(N_FILES):
        rows = (
            make_distinct_declarations(10, 4 * n, day=(DAY_1, DAY_2)[n % 2])
            if n
            else WORKED_EXAMPLE
        )
        write_table(dataset_dir / "declarations.parquet" / f"{n}.parquet", rows)
    failed_attempt = {
        "stage": "extract",
        "try_number": 1,
        "try_state": "failed",
        "started_at": datetime(2025, 3, 3),
    }
    attempts = [
        {**failed_attempt, "task_id": day.day, RUN_DATE: day} for day in (DAY_1, DAY_2)
    ]
    write_table(
        dataset_dir / "stage_log.parquet",
        [tuple(map(attempt.get, STAGE_LOG_SCHEMA.names)) for attempt in attempts],
        STAGE_LOG_SCHEMA,
    )
    write_empty_tables(empty_dir)
    for empty_table in empty_dir.iterdir():
        if not (dataset_dir / empty_table.name).exists():
            (dataset_dir / empty_table.name).symlink_to(empty_table)
    return str(dataset_dir)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_aggregation_uses_one_task_per_two_splits_with_same_result(
    spark, split_dir, settings, query
):
    settings({SHUFFLE_PARTITIONS: N_FILES})
    expected_df = materialize(query(spark, split_dir))
    settings({"spark.sql.files.maxPartitionBytes": "1m", SHUFFLE_PARTITIONS: 2})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    with stage_sizes(spark) as task_counts:
        actual_df = materialize(query(spark, split_dir))
    assert N_FILES // 2 in task_counts
    assert actual_df.sparkSession is spark and spark.conf.get(SHUFFLE_PARTITIONS) == "2"
    assert_same_rows(actual_df, expected_df)


@pytest.fixture
def unique_keys(spark, settings):
    """Unique keys that need more tasks than there are cores, and whose shuffle AQE would coalesce to one partition."""
    settings({"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"})
    n_splits = 2 * (spark.sparkContext.defaultParallelism + 4)
    return spark.range(0, N_KEYS, numPartitions=n_splits).select(
        F.xxhash64("id").alias("key")
    )


def test_added_shuffle_partitions_are_not_coalesced(unique_keys, settings):
    settings({SHUFFLE_PARTITIONS: 2})
    partition_counts_df = (
        unique_keys.distinct().groupBy(F.spark_partition_id().alias("task")).count()
    )
    partition_sizes = [
        n_keys
        for _, n_keys in in_bounded_tasks(partition_counts_df, unique_keys).collect()
    ]
    assert sum(partition_sizes) == N_KEYS and max(partition_sizes) < N_KEYS / 4


def test_quality_gate_keeps_parallelism_when_session_has_enough_partitions(
    unique_keys, settings
):
    n_splits = unique_keys.rdd.getNumPartitions()
    settings({SHUFFLE_PARTITIONS: n_splits // 2})
    with stage_sizes(unique_keys.sparkSession) as task_counts:
        [result] = quality_verdicts(unique_keys, QualitySpec(["key"])).collect()
    assert result.total_rows == result.valid_rows == N_KEYS
    assert any(4 < n_tasks < n_splits for n_tasks in task_counts)
