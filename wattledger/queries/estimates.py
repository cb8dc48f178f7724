"""Approximate queries that accept a known error margin in exchange for a much smaller shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import estimates
from wattledger.plans.derived import update_site_sketches
from wattledger.schema import GROUP, RUN_DATE
from wattledger.sources import tables
from wattledger.sources.scratch import new_scratch_path


def approx_intensity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate intensity quantiles per snapshot and per activity group, with a rank error of at most 0.1%."""
    return estimates.intensity_quantiles(tables.declarations(spark, data_dir))


def approx_distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-snapshot and cumulative distinct site counts by activity group from stored daily sketches."""
    sketches = update_site_sketches(
        tables.declarations(spark, data_dir), new_scratch_path(spark, "sketches")
    )
    return estimates.distinct_sites(sketches)


def approx_quality_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each snapshot's quality ratio to identify the dates that need the exact quality gate."""
    return estimates.estimate_quality(tables.declarations(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 rows per snapshot and activity group for manual review."""
    return estimates.stratified_sample(
        tables.declarations(spark, data_dir), [RUN_DATE, GROUP]
    )
