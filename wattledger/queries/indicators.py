"""Queries that compute the KPIs of each snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import evolution, kpi
from wattledger.operators.labels import merged_category_sums
from wattledger.sources import tables


def rows_extracted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each snapshot before filtering."""
    return kpi.rows_extracted(tables.declarations(spark, data_dir))


def filter_usable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declarations used for KPIs: those with positive surface area and non-negative consumption."""
    return kpi.filter_usable_rows(tables.declarations(spark, data_dir))


def kpi_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate declarations, surface area, total and mean consumption, and intensity by snapshot and category."""
    return kpi.category_kpis(kpi.category_sums(tables.declarations(spark, data_dir)))


def kpi_by_merged_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`kpi_by_category` with misspelt labels merged, so typos do not rank as separate categories."""
    return kpi.category_kpis(merged_category_sums(tables.declarations(spark, data_dir)))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's totals, mean consumption, row counts and most energy-intensive category."""
    return kpi.snapshot_summaries(
        kpi.category_sums(tables.declarations(spark, data_dir))
    )


def top_by_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's top five categories by energy use per square metre."""
    return kpi.top_by_intensity(kpi_by_category(spark, data_dir))


def kpi_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the KPIs at the snapshot, activity group, category and sub-category levels."""
    return kpi.hierarchy_rollup(tables.declarations(spark, data_dir))


def kpi_valid_vs_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's KPIs with and without the invalid rows that the quality gate tolerates."""
    return kpi.compare_valid_and_raw(tables.declarations(spark, data_dir))


def usable_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extracted rows included in the KPIs and those excluded, by exclusion reason."""
    return kpi.row_funnel(tables.declarations(spark, data_dir))


def monthly_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumption per category and meter reading month, with the month-over-month change."""
    return evolution.monthly_evolution(tables.declarations(spark, data_dir))


def yearly_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intensity per category and consumption year, with the year-over-year change."""
    return evolution.yearly_evolution(tables.declarations(spark, data_dir))


def like_for_like_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's year-over-year intensity change using only sites present in both years."""
    return evolution.like_for_like_change(tables.declarations(spark, data_dir))
