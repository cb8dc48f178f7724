"""Intermediate tables materialized in the shared directory set by ``spark.checkpoint.dir``.

A materialized table survives executor loss, is computed exactly once, and gives the optimizer accurate
size statistics. Each application uses its own subdirectory, which is deleted when the application exits.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wattledger.sources.splits import (
    estimate_shuffle_partitions,
    has_enough_shuffle_partitions,
    with_min_shuffle_partitions,
)
from wattledger.sources.storage import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if path:
        return Folder(spark, path)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    return Folder(spark, tempfile.gettempdir())


def _get_current_folder(spark: SparkSession) -> Folder:
    shared_dir = get_shared_folder(spark)
    app_key = (spark.sparkContext.applicationId, shared_dir.path)
    if app_key not in _application_folders:
        _application_folders[app_key] = shared_dir.child_until_exit("wattledger").path
    return Folder(spark, _scope_folder.get() or _application_folders[app_key])


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return _get_current_folder(spark).unique_child(prefix).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block once it completes. They must not be read afterwards."""
    with _get_current_folder(spark).child_until_done("scope") as folder:
        token = _scope_folder.set(folder.path)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, n_tasks: int = 0) -> DataFrame:
    """Checkpoint ``rows`` to scratch storage using at least ``n_tasks`` shuffle partitions, truncating lineage."""
    return _stored(rows.sparkSession, with_min_shuffle_partitions(rows, n_tasks))


def in_bounded_tasks(result: DataFrame, rows: DataFrame) -> DataFrame:
    """Return ``result``, a high-cardinality aggregation of ``rows``, with a bounded amount of data per task.

    Spark coalesces small shuffle partitions but never splits those of an aggregation. If the session has too
    few, before or after coalescing, the result is materialized with enough partitions; otherwise it stays lazy.
    """
    n_tasks = estimate_shuffle_partitions(rows)
    return (
        result
        if has_enough_shuffle_partitions(rows.sparkSession, n_tasks)
        else materialize(result, n_tasks)
    )


def materialize_and_measure(
    rows: DataFrame, n_tasks: int = 0, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return table-level metrics observed during the same write."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    materialized_df = _stored(
        rows.sparkSession,
        with_min_shuffle_partitions(rows, n_tasks).observe(
            observation, *metric_columns
        ),
    )
    return materialized_df, observation.get


def _stored(spark: SparkSession, rows: DataFrame) -> DataFrame:
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
