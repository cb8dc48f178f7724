"""Queries that detect changes between snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import changes
from wattledger.plans.derived import store_versions
from wattledger.sources import tables
from wattledger.sources.scratch import new_scratch_path


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed of the rows added and removed between consecutive daily snapshots."""
    return changes.snapshot_diff(tables.declarations(spark, data_dir))


def declaration_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the full daily snapshots into a stored history table with a validity range for each version."""
    return store_versions(
        tables.declarations(spark, data_dir), new_scratch_path(spark, "versions")
    )


def kpi_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's consumption change between snapshots into additions, removals and revisions."""
    return changes.consumption_bridge(tables.declarations(spark, data_dir))


def late_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving declarations (first seen after the earliest snapshot) by date and consumption year."""
    return changes.late_declarations(tables.declarations(spark, data_dir))


def snapshot_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift in measure distributions between consecutive snapshots, even if they pass the quality gate."""
    return changes.distribution_drift(tables.declarations(spark, data_dir))
