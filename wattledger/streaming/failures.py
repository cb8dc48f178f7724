"""Streaming monitor for spikes in failed task attempts in the stage log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.operators.run_dates import dates_in
from wattledger.operators.stage_log import TRY_KEY, failure_windows
from wattledger.schema import RUN_DATE
from wattledger.sources.lake import DatePartitionedFolder, repartition_by_date_range
from wattledger.streaming.ledger import StateStore
from wattledger.streaming.runner import process_available


def track_stage_failures(log: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Update and return the failure counts and alerts at ``path``, per stage and five-minute window.

    Attempts and windows are partitioned by start date. Duplicates of an attempt share a partition, so
    recomputing the affected dates from the state store counts each attempt once, even if it arrives late.
    """
    windows_table = DatePartitionedFolder(
        log.sparkSession, path, _get_failure_windows_by_day(log).schema
    )
    attempts_df = log.drop("error_text", "ended_at").withColumn(
        RUN_DATE, F.col("started_at").cast("date")
    )
    state_store = StateStore(
        log.sparkSession, f"{checkpoint}/tries", attempts_df.schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with state_store.batch(
            batch_id, dict.fromkeys(dates_in(batch_df))
        ) as transaction:
            transaction.append(
                repartition_by_date_range(
                    batch_df.dropna(subset=RUN_DATE).dropDuplicates(TRY_KEY), *TRY_KEY
                )
            )
            windows_table.write(
                repartition_by_date_range(
                    _get_failure_windows_by_day(transaction.entries())
                )
            )

    process_available(attempts_df, f"{checkpoint}/logged-files", process_batch)
    return windows_table.read().drop(RUN_DATE)


def _get_failure_windows_by_day(attempts_df: DataFrame) -> DataFrame:
    return failure_windows(attempts_df).withColumn(
        RUN_DATE, F.col("window_start").cast("date")
    )
