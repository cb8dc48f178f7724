"""Spark session settings that control how work is distributed. None of them affects results."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.wattledger.maxGroupRows"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group in a single task. Larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to keep the cluster busy on already aggregated data.

    With dynamic allocation, the current cluster size is ignored because few executors may have started yet.
    """
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return get_shuffle_partitions(spark)
    return min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes, or a negative value if broadcasting is disabled."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Parse a size setting such as ``10MB`` into bytes."""
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


@contextmanager
def unless_set(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` to config keys that are not explicitly set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
