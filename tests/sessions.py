"""Test helpers for temporarily overriding Spark session config and tracking stage metrics."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from wattledger.settings import MAX_GROUP_ROWS

# Simulate large data: disable auto-broadcast joins and partition coalescing, and split groups over 20 rows.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    MAX_GROUP_ROWS: "20",
}


@contextmanager
def changed_settings(
    spark: SparkSession, values: Mapping[str, str | int]
) -> Iterator[None]:
    """Override session config within the block and restore the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stage_sizes(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_counts.extend(
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )


def track_rows_read(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track rows read from files by each stage in the block, across all threads. The list is populated on exit."""
    return _track_stage_metric(spark, "inputRecords")


def track_shuffle_bytes(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Like :func:`track_rows_read`, but track shuffle write bytes per stage."""
    return _track_stage_metric(spark, "shuffleWriteBytes")


@contextmanager
def _track_stage_metric(spark: SparkSession, name: str) -> Iterator[list[int]]:
    jvm_sc = spark.sparkContext._jsc.sc()
    metric_values = []
    first_stage_id = jvm_sc.dagScheduler().nextStageId()
    yield metric_values
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, jvm_sc.dagScheduler().nextStageId())
    metric_values.extend(
        getattr(jvm_sc.statusStore().lastStageAttempt(stage_id), name)()
        for stage_id in stage_ids
    )
