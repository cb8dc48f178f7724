"""Queries that compare declarations and sites with their peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import peers
from wattledger.operators.clipping import clipped_means
from wattledger.schema import CATEGORY, RUN_DATE
from wattledger.sources import tables


def intensity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact intensity percentiles per category for benchmarking."""
    return peers.intensity_percentiles(tables.declarations(spark, data_dir))


def intensity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of surface area rated ``efficient``, ``ordinary`` or ``poor`` per category and year."""
    return peers.intensity_bands(tables.declarations(spark, data_dir))


def intensity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intensity outliers within each category, such as unit errors that the quality gate cannot detect."""
    return peers.intensity_outliers(tables.declarations(spark, data_dir))


def clipped_mean_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean intensity per category, using iterative sigma clipping for robustness to unit errors."""
    intensities = peers.row_intensities(tables.declarations(spark, data_dir), CATEGORY)
    return clipped_means(intensities, [RUN_DATE, CATEGORY], "intensity")


def site_peer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sites by intensity within each category and year."""
    return peers.site_peer_ranking(tables.declarations(spark, data_dir))


def consumption_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-consuming sites that together account for 80% of each snapshot's consumption."""
    return peers.consumption_concentration(tables.declarations(spark, data_dir))
