"""Apply a stream of category updates, handling late, out-of-order and duplicate rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampNTZType

from wattledger.functions.columns import concat_matching_labels
from wattledger.operators.constraints import violation_conditions
from wattledger.operators.run_dates import dates_in
from wattledger.operators.updates import PRECEDENCE, winning_updates
from wattledger.schema import CATEGORY_TABLE, TableSpec, build_schema, get_column_types
from wattledger.sources.keyed_table import KeyedTable
from wattledger.streaming.runner import process_available

_VERSION_COLUMNS = {"last_sent_at": TimestampNTZType(), "last_update_id": LongType()}


def with_version_columns(spec: TableSpec = CATEGORY_TABLE) -> TableSpec:
    """Return ``spec`` with two columns identifying each row's last update; both are null if it has none."""
    return replace(
        spec, schema=build_schema({**get_column_types(spec.schema), **_VERSION_COLUMNS})
    )


def apply_update_stream(
    updates_df: DataFrame, table: KeyedTable, quarantine_path: str, checkpoint: str
) -> None:
    """Upsert a stream of updates into ``table``, keeping the most recently sent update for each key.

    The table must have the columns added by :func:`with_version_columns`. A row replaces the stored one
    only if it is newer, so late rows, duplicates and replayed batches are safe without any streaming state.
    Rows that violate the table's constraints are written to ``quarantine_path`` with their rejection reasons.
    """
    spec = table.spec
    value_columns = [name for name in spec.values if name not in _VERSION_COLUMNS]
    reasons = concat_matching_labels(
        {
            f"{kind}:{name}": is_violated
            for (kind, name), is_violated in violation_conditions(
                spec, value_columns
            ).items()
        }
    )
    is_newer = F.col("_stored").isNull() | (
        F.struct(*_VERSION_COLUMNS) > F.col("_stored")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = batch_df.withColumn("reasons", reasons).filter(
            F.col("reasons") != ""
        )
        rejected_df.write.mode("overwrite").parquet(
            f"{quarantine_path}/batch={batch_id}"
        )
        latest_df = winning_updates(batch_df, spec, value_columns).withColumnsRenamed(
            dict(zip(PRECEDENCE, _VERSION_COLUMNS))
        )
        stored_df = table.read(dates_in(batch_df)).select(
            *spec.keys, F.struct(*_VERSION_COLUMNS).alias("_stored")
        )
        table.upsert_valid(
            latest_df.join(stored_df, list(spec.keys), "left")
            .filter(is_newer)
            .drop("_stored")
        )

    process_available(updates_df, f"{checkpoint}/update-files", upsert_batch)
