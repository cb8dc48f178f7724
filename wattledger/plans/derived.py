"""Derived tables persisted from the lake, so that downstream queries do not have to scan every snapshot."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.operators.changes import version_ranges
from wattledger.operators.estimates import site_sketches
from wattledger.schema import RUN_DATE
from wattledger.sources.lake import DatePartitionedFolder


def store_versions(snapshots: DataFrame, path: str) -> DataFrame:
    """Compact the full daily snapshots into a new history table with validity ranges, and read it back."""
    versions = version_ranges(snapshots)
    versions.write.parquet(path)
    return snapshots.sparkSession.read.schema(versions.schema).parquet(path)


def update_site_sketches(
    snapshots: DataFrame, path: str, rerun_dates: Collection[date] = ()
) -> DataFrame:
    """Write site sketches for dates that have none yet or are in ``rerun_dates``, and return all stored sketches."""
    spark = snapshots.sparkSession
    store = DatePartitionedFolder(spark, path, site_sketches(snapshots).schema)
    up_to_date = set(store.dates()).difference(rerun_dates)
    store.replace(
        site_sketches(snapshots.filter(~F.col(RUN_DATE).isin(list(up_to_date)))),
        rerun_dates,
    )
    return store.read()
