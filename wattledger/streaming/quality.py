"""Data quality checks for streaming input."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattledger.functions.columns import column
from wattledger.operators.joins import Lookup
from wattledger.operators.quality import (
    DECLARATION_RULES,
    QualitySpec,
    group_by_critical_columns,
    row_counts,
    with_verdict,
)
from wattledger.operators.run_dates import filter_run_dates
from wattledger.schema import RUN_DATE
from wattledger.sources.lake import DatePartitionedFolder
from wattledger.sources.literals import create_literal_df
from wattledger.streaming.ledger import StateStore, source_file, witnesses_in
from wattledger.streaming.runner import process_available

_COUNTS_LAYOUT = "date_execution date, total_rows bigint, valid_rows bigint"
_VERDICT_LAYOUT = f"{_COUNTS_LAYOUT}, valid_ratio double, passed boolean"


def track_quality(
    rows: DataFrame, path: str, checkpoint: str, spec: QualitySpec = DECLARATION_RULES
) -> DataFrame:
    """Update the per-date quality results at ``path`` from a stream of snapshot rows, and return them.

    A duplicate in a later batch also invalidates the earlier row, so a date's valid row count can decrease.
    A state store holds the critical column values seen so far and the running counts. A date's counts are
    reset when its snapshot is overwritten.
    """
    spark = rows.sparkSession
    keys = list(dict.fromkeys([RUN_DATE, *spec.critical]))
    results = DatePartitionedFolder(spark, path, StructType.fromDDL(_VERDICT_LAYOUT))
    state_store = StateStore(
        spark,
        f"{checkpoint}/keys",
        group_by_critical_columns(rows, spec, [RUN_DATE]).drop("_n_rows").schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_lookup = Lookup.compute(
            group_by_critical_columns(
                batch_df.dropna(subset=RUN_DATE), spec, [RUN_DATE]
            ),
            keys,
        )
        stats_df = batch_lookup.table.groupBy(RUN_DATE).agg(
            *row_counts(), F.count("*").alias("n_keys")
        )
        stats_by_date = {stats[RUN_DATE]: stats for stats in stats_df.collect()}
        batch_lookup = replace(
            batch_lookup, n_keys=sum(stats.n_keys for stats in stats_by_date.values())
        )
        # Only new or reset dates need a source file lookup, and only dates with valid state have earlier keys to match.
        tracked_files = state_store.known_witnesses(batch_id, stats_by_date)
        source_files = (
            tracked_files
            if tracked_files.keys() == stats_by_date.keys()
            else witnesses_in(batch_df)
        )
        with state_store.batch(batch_id, source_files) as txn:
            invalidated_counts = (
                dict(
                    _count_cross_batch_duplicates(batch_lookup, txn.entries()).collect()
                )
                if tracked_files
                else {}
            )
            for day, state in txn.accounts.items():
                stats, totals = stats_by_date[day], state.totals
                totals["total_rows"] = totals.get("total_rows", 0) + stats.total_rows
                totals["valid_rows"] = (
                    totals.get("valid_rows", 0)
                    + stats.valid_rows
                    - invalidated_counts.get(day, 0)
                )
            # A date whose files were replaced after the aggregation has no source file, so it is not in the transaction.
            txn.append(
                filter_run_dates(batch_lookup.table, source_files).drop("_n_rows")
            )
            counts = (
                {RUN_DATE: day, **state.totals} for day, state in txn.accounts.items()
            )
            results.write(
                with_verdict(
                    create_literal_df(spark, counts, _COUNTS_LAYOUT), spec.threshold
                )
            )

    required_columns = (
        column(name)
        for name in dict.fromkeys([RUN_DATE, *spec.columns])
        if name in rows.columns
    )
    process_available(
        rows.select(*required_columns, source_file(rows)),
        f"{checkpoint}/checked-files",
        process_batch,
    )
    state_store.clear_withdrawn(results)
    return results.read()


def _count_cross_batch_duplicates(
    batch_lookup: Lookup, previous_keys_df: DataFrame
) -> DataFrame:
    """Count, per date, the valid rows in this batch and earlier ones that a cross-batch duplicate invalidates.

    Previous keys are only scanned: those that cannot match the batch's keys are filtered out before any shuffle.
    """
    matched_df = batch_lookup.join_rare(
        previous_keys_df.withColumnRenamed("_is_valid", "_was_valid"), key_counts=1
    )
    invalidates_previous = (F.count("*") == 1) & F.bool_and("_was_valid")
    invalidated_df = matched_df.groupBy(*map(column, batch_lookup.keys)).agg(
        (invalidates_previous.cast("int") + F.bool_and("_is_valid").cast("int")).alias(
            "_n_spoiled"
        )
    )
    return invalidated_df.groupBy(RUN_DATE).agg(F.sum("_n_spoiled"))
