"""Tests that scanning and aggregating a larger stage log increases the Spark task count, not the task size."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tests.awkward_data import write_empty_tables
from tests.builders import DAY_1, DAY_2, write_table
from tests.comparison import assert_matches_sql
from tests.sessions import stage_sizes
from wattledger.queries import runs
from wattledger.queries.catalog import sql_of
from wattledger.schema import RUN_DATE, STAGE_LOG_SCHEMA, STAGES
from wattledger.settings import SHUFFLE_PARTITIONS
from wattledger.sources import tables
from wattledger.sources.scratch import materialize

N_FILES = 28
SINGLE_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.minPartitionNum": 1,
}
QUERIES = (runs.resume_unfinished_runs, runs.run_metrics, runs.stage_retry_stats)


def make_attempt_row(task_id: int, attempt: int) -> tuple:
    """Build a synthetic stage log row for one attempt. Every task fails once and then succeeds."""
    start = datetime(2025, 3, 3) + timedelta(minutes=task_id + attempt)
    entry = {
        "task_id": task_id,
        "try_number": attempt,
        RUN_DATE: (DAY_1, DAY_2)[task_id % 2],
        "stage": STAGES[task_id % 3],
    }
    entry |= {"started_at": start, "ended_at": start + timedelta(seconds=task_id)}
    entry |= (
        {"try_state": "success", "n_rows": task_id}
        if attempt > 1
        else {"try_state": "failed", "error_text": "late"}
    )
    return tuple(map(entry.get, STAGE_LOG_SCHEMA.names))


@pytest.fixture(scope="module")
def log_dir(spark, tmp_path_factory) -> str:
    """Write a stage log that spreads each task's attempts and their duplicates across files.

    Each file counts as 4 MB when Spark plans input splits.
    """
    empty_tables_dir = tmp_path_factory.mktemp("empty")
    output_dir = tmp_path_factory.mktemp("log")
    for n in range(N_FILES):
        attempts = [
            make_attempt_row(n, 1),
            make_attempt_row(n + 3, 2),
            make_attempt_row(n + 7, 2),
        ]
        write_table(
            output_dir / "stage_log.parquet" / f"{n}.parquet",
            attempts,
            STAGE_LOG_SCHEMA,
        )
    write_empty_tables(empty_tables_dir)
    for table_path in empty_tables_dir.iterdir():
        if not (output_dir / table_path.name).exists():
            (output_dir / table_path.name).symlink_to(table_path)
    return str(output_dir)


def test_stage_log_is_read_in_bounded_splits(spark, log_dir, settings):
    settings(SINGLE_SPLIT_CONF)
    assert tables.stage_log(spark, log_dir).rdd.getNumPartitions() == N_FILES // 2


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_aggregation_uses_one_task_per_two_input_splits(
    spark, log_dir, settings, query
):
    settings(
        SINGLE_SPLIT_CONF
        | {
            SHUFFLE_PARTITIONS: 2,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    with stage_sizes(spark) as task_counts:
        result_df = materialize(query(spark, log_dir))
    assert N_FILES // 4 in task_counts
    assert result_df.sparkSession is spark and spark.conf.get(SHUFFLE_PARTITIONS) == "2"
    assert_matches_sql(result_df, sql_of(query), log_dir)
