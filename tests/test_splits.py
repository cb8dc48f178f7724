"""Snapshots are read with a capped input split size, even if the session allows larger splits."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.builders import DAY_1, make_distinct_declarations, write_table
from wattledger.schema import RUN_DATE
from wattledger.sources import tables
from wattledger.sources.lake import Lake

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def snapshot_dir(tmp_path, settings) -> str:
    """Twelve ten-row files, each with a 4 MB open cost, that the session would read as a single partition."""
    settings({MAX_PARTITION_BYTES_KEY: "1g", "spark.sql.files.minPartitionNum": 1})
    for n in range(12):
        path = (
            tmp_path / "declarations.parquet" / f"{RUN_DATE}={DAY_1}" / f"{n}.parquet"
        )
        write_table(path, make_distinct_declarations(10, 10 * n))
    return str(tmp_path)


def count_rows_per_partition(df) -> list[int]:
    return [
        n_rows for _, n_rows in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_declarations_use_bounded_splits_without_affecting_other_reads(
    spark, snapshot_dir
):
    df = tables.declarations(spark, snapshot_dir)
    assert count_rows_per_partition(df) == [40, 40, 40]
    assert df.sparkSession is spark and spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1g"
    assert count_rows_per_partition(
        spark.read.parquet(f"{snapshot_dir}/declarations.parquet")
    ) == [120]


def test_smaller_session_split_size_is_respected(spark, snapshot_dir, settings):
    settings({MAX_PARTITION_BYTES_KEY: "1m"})
    assert (
        count_rows_per_partition(tables.declarations(spark, snapshot_dir)) == [10] * 12
    )


def test_lake_is_read_in_bounded_splits(spark, snapshot_dir):
    lake = Lake(spark, f"{snapshot_dir}/declarations.parquet")
    ((_, same_schema_df),) = lake.by_layout([DAY_1])
    assert (
        count_rows_per_partition(lake.read())
        == count_rows_per_partition(same_schema_df)
        == [40, 40, 40]
    )


def test_staged_snapshots_are_read_in_bounded_splits(spark, snapshot_dir, tmp_path):
    df = spark.range(0, 120, numPartitions=12).withColumn(RUN_DATE, F.lit(DAY_1))
    with Lake(spark, str(tmp_path / "lake")).staging(df) as staged:
        assert count_rows_per_partition(staged.read()) == [40, 40, 40]


def test_static_configs_set_after_startup_are_ignored(spark, snapshot_dir):
    session = SparkSession.builder.config("spark.task.maxFailures", "7").getOrCreate()
    assert count_rows_per_partition(tables.declarations(session, snapshot_dir)) == [
        40,
        40,
        40,
    ]
