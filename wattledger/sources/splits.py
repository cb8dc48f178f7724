"""Size limits for input splits and shuffle partitions, so that more data means more tasks rather than larger ones."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from wattledger.settings import (
    SHUFFLE_PARTITIONS,
    get_conf_bytes,
    get_shuffle_partitions,
)
from wattledger.sources.literals import create_literal_df

_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_BYTES_SETTING = "spark.sql.files.openCostInBytes"
_ADVISORY_PARTITION_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# A declaration takes over 10x its Parquet size in a sort or hash table, and a task may hold its whole split in memory.
SNAPSHOT_SPLIT_BYTES = 16 * 1024**2
SNAPSHOT_SPLIT_LIMITS = {_MAX_PARTITION_BYTES_SETTING: SNAPSHOT_SPLIT_BYTES}

# A stage log row takes about 20x its Parquet size in a task that both sorts and hashes it.
LOG_SPLIT_LIMITS = {_MAX_PARTITION_BYTES_SETTING: 8 * 1024**2}

# With the default open cost of 4 MB per file, a task reads only 32 small files and writes a tiny output file.
CSV_SPLIT_LIMITS = {
    _MAX_PARTITION_BYTES_SETTING: 64 * 1024**2,
    _OPEN_COST_BYTES_SETTING: 32 * 1024,
}

_SPLITS_PER_SHUFFLE_PARTITION = 2

# AQE coalesces shuffle partitions by compressed size, and the default 64 MB can hold millions of groups.
_AGGREGATION_COALESCE_LIMITS = {_ADVISORY_PARTITION_BYTES_SETTING: 4 * 1024**2}


def read_with_split_limits(
    spark: SparkSession,
    limits: Mapping[str, int],
    read_fn: Callable[[DataFrameReader], DataFrame],
) -> DataFrame:
    """Read a DataFrame with ``read_fn``, capping the session's byte-size settings at ``limits``.

    Splits are planned at execution time from the config of the session that opened the files. Using a
    dedicated session pins the limits to these files without affecting the caller's other tables.
    """
    isolated_session = _create_session_with_conf(
        spark, _get_capped_settings(spark, limits)
    )
    return _bind_to_session(spark, read_fn(isolated_session.read))


def estimate_shuffle_partitions(df: DataFrame) -> int:
    """Estimate the number of shuffle partitions needed to aggregate ``df`` by nearly unique keys.

    This does not trigger a Spark job for a file scan.
    """
    return math.ceil(df.rdd.getNumPartitions() / _SPLITS_PER_SHUFFLE_PARTITION)


def has_enough_shuffle_partitions(spark: SparkSession, min_partitions: int) -> bool:
    """Check that the session has ``min_partitions`` shuffle partitions even if AQE coalesces to one per core."""
    return min_partitions <= min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )


def with_min_shuffle_partitions(df: DataFrame, min_partitions: int) -> DataFrame:
    """Ensure ``min_partitions`` shuffle partitions, rebinding ``df`` to a session with limited coalescing if needed."""
    spark = df.sparkSession
    if has_enough_shuffle_partitions(spark, min_partitions):
        return df
    overrides = {
        SHUFFLE_PARTITIONS: max(min_partitions, get_shuffle_partitions(spark)),
        **_get_capped_settings(spark, _AGGREGATION_COALESCE_LIMITS),
    }
    return _bind_to_session(_create_session_with_conf(spark, overrides), df)


def _get_capped_settings(
    spark: SparkSession, limits: Mapping[str, int]
) -> dict[str, int]:
    return {
        key: min(limit, get_conf_bytes(spark, key)) for key, limit in limits.items()
    }


def _create_session_with_conf(
    spark: SparkSession, overrides: Mapping[str, int]
) -> SparkSession:
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(overrides)
    ).items() - session.conf.getAll.items():
        try:
            session.conf.set(key, value)
        except AnalysisException as exc:
            # A builder that reuses an active session can leave configs in it that only apply at application startup.
            if exc.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    return session


def _bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    # A union inherits the session of its left side, and the optimizer prunes the empty relation.
    return create_literal_df(spark, [], df.schema).limit(0).union(df)
