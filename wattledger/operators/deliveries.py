"""Daily delivery tracking, based on the archive of downloaded files and the data lake."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.dates import seconds_between
from wattledger.functions.numbers import nan_to_null
from wattledger.operators.csv_structure import TEXT
from wattledger.operators.run_dates import build_date_spine, join_per_date
from wattledger.schema import CONSUMPTION, DELIVERY, RUN_DATE
from wattledger.sources.scratch import materialize

# The run for a date is due at 06:00 UTC on the following day.
DUE_AFTER = timedelta(days=1, hours=6)


def current_files(archive: DataFrame) -> DataFrame:
    """Return the files from each date's latest (highest-numbered) delivery."""
    latest = archive.groupBy(RUN_DATE).agg(F.max(DELIVERY).alias("_current"))
    return (
        join_per_date(archive, latest)
        .filter(F.col(DELIVERY) == F.col("_current"))
        .drop("_current")
    )


def with_snapshot_totals(dates: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the control totals ``n_rows`` and ``total_consumption``, computed over all stored rows for each date."""
    totals = snapshots.groupBy(RUN_DATE).agg(
        F.count("*").alias("n_rows"),
        F.sum(nan_to_null(CONSUMPTION)).alias("total_consumption"),
    )
    return join_per_date(dates, totals, "left").withColumns(
        {name: F.zeroifnull(name) for name in ("n_rows", "total_consumption")}
    )


def arrival_calendar(snapshots: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the snapshot row count and the latest delivery's size and delay for every calendar day."""
    snapshot_counts = snapshots.groupBy(RUN_DATE).agg(F.count("*").alias("n_rows"))
    latest_deliveries = (
        archive.groupBy(RUN_DATE, DELIVERY)
        .agg(
            F.count("*").alias("n_files"),
            F.sum(F.octet_length(TEXT)).alias("n_bytes"),
            F.max("landed_at").alias("landed_at"),
        )
        .groupBy(RUN_DATE)
        .agg(
            F.max_by(F.struct("n_files", "n_bytes", "landed_at"), DELIVERY).alias(
                "delivery"
            )
        )
    )
    daily_stats = materialize(snapshot_counts.join(latest_deliveries, RUN_DATE, "full"))
    has_snapshot = F.col("n_rows").isNotNull()
    previous_row_count = F.lag("n_rows").over(
        Window.partitionBy(has_snapshot).orderBy(RUN_DATE)
    )
    due_at = F.col(RUN_DATE).cast("timestamp_ntz") + F.lit(DUE_AFTER)
    return join_per_date(build_date_spine(daily_stats), daily_stats, "left").select(
        RUN_DATE,
        has_snapshot.alias("has_snapshot"),
        F.zeroifnull("n_rows").alias("snapshot_rows"),
        (F.col("n_rows") - previous_row_count).alias("row_change"),
        F.zeroifnull("delivery.n_files").alias("n_files"),
        F.zeroifnull("delivery.n_bytes").alias("n_bytes"),
        F.floor(seconds_between(due_at, F.col("delivery.landed_at")))
        .cast("bigint")
        .alias("seconds_late"),
    )
