"""Incremental loading from the lake into the warehouse."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattledger.concurrency import map_concurrently
from wattledger.functions.columns import all_of
from wattledger.operators.constraints import cast_to_table_schema
from wattledger.operators.quality import DECLARATION_RULES, QualitySpec
from wattledger.operators.run_dates import dates_in, filter_run_dates
from wattledger.plans.backfill import assess
from wattledger.plans.load import RUN_COLUMNS, Load
from wattledger.sources.keyed_table import KeyedTable
from wattledger.sources.lake import DatePartitionedFolder, Lake
from wattledger.sources.scratch import materialize
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming.runner import process_changed_dates


def load_new_snapshots(
    lake: Lake,
    warehouse: Warehouse,
    checkpoint: str,
    spec: QualitySpec = DECLARATION_RULES,
    files_per_batch: int | None = None,
    settled_before: date | None = None,
) -> None:
    """Validate and load the dates whose files have changed since the last run, however long ago that was.

    The quality gate and KPIs are defined over full snapshots, so a micro-batch only identifies the
    changed dates, which are then reread in full. A date can pass validation while incomplete and fail
    once the remaining files arrive, so this job's previous load of a changed date is rolled back first.
    Later writes by other jobs are preserved. Loads of dates before ``settled_before`` become final, and
    their rollback data is purged.
    """
    change_logs = [
        _ChangeLog(table, checkpoint)
        for table in (warehouse.category, warehouse.summary)
    ]

    def reload_dates(dates: list[date]) -> None:
        assessment = assess(lake, dates, warehouse, spec)
        loads = dict(zip(change_logs, assessment.loads))
        loadable_dates = assessment.loadable_dates
        for change_log in reversed(change_logs):
            change_log.undo(dates, recorded_next=loadable_dates)
        map_concurrently(
            lake.spark,
            lambda change_log: change_log.record(loads[change_log], loadable_dates),
            change_logs,
        )
        assessment.load()

    file_stream = lake.watch(files_per_batch)
    process_changed_dates(
        file_stream,
        lake.folder,
        f"{checkpoint}/snapshot-files",
        reload_dates,
        one_batch=files_per_batch is None,
    )
    for change_log in change_logs if settled_before else ():
        change_log.forget_before(settled_before)


class _ChangeLog:
    """Undo log for one table, with the new (``written``) and old (``before``) values of each key the stream upserts."""

    def __init__(self, table: KeyedTable, checkpoint: str):
        self._table = table
        self._keys = list(table.spec.keys)
        self._columns = [name for name in table.spec.values if name not in RUN_COLUMNS]
        values_schema = StructType([table.spec.schema[name] for name in self._columns])
        log_schema = (
            StructType([table.spec.schema[key] for key in self._keys])
            .add("written", values_schema)
            .add("before", values_schema)
        )
        self._entries = DatePartitionedFolder(
            table.spark, f"{checkpoint}/journal/{table.spec.name}", log_schema
        )

    def record(self, load: Load, dates: Collection[date]) -> None:
        """Log the incoming and existing values for ``dates`` before the load is applied."""
        if dates:
            values_struct = F.struct(*self._columns)
            updates_df = cast_to_table_schema(
                filter_run_dates(load.rows, dates), self._table.spec, self._columns
            )
            existing_df = self._table.read(dates).select(
                *self._keys, values_struct.alias("before")
            )
            self._entries.write(
                updates_df.select(*self._keys, values_struct.alias("written")).join(
                    existing_df, self._keys, "left"
                )
            )

    def undo(self, dates: Iterable[date], recorded_next: Collection[date]) -> None:
        """Roll back rows that still hold the written values. Inserts are deleted unless another job added values.

        Log entries are cleared too, except for dates in ``recorded_next``, which :meth:`record` will overwrite.
        """
        if not (loaded_dates := self._recorded(dates)):
            return
        is_unchanged = F.struct(*self._columns).eqNullSafe(F.col("written"))
        has_no_other_values = all_of(
            F.col(name).isNull()
            for name in RUN_COLUMNS
            if name in self._table.spec.values
        )
        restored_columns = {
            name: F.when(is_unchanged, F.col("before")[name]).otherwise(F.col(name))
            for name in self._columns
        }
        df = self._table.read(loaded_dates).join(
            self._entries.read(loaded_dates), self._keys, "left"
        )
        df = df.filter(
            ~(is_unchanged & F.col("before").isNull() & has_no_other_values)
        ).withColumns(restored_columns)
        self._table.restore(
            materialize(df.select(*self._table.spec.schema.names)), loaded_dates
        )
        self._entries.write_empty(set(loaded_dates).difference(recorded_next))

    def forget_before(self, cutoff_date: date) -> None:
        """Purge the log entries for dates before ``cutoff_date``."""
        self._entries.write_empty(
            self._recorded(day for day in self._entries.dates() if day < cutoff_date)
        )

    def _recorded(self, dates: Iterable[date]) -> list[date]:
        partition_dates = set(self._entries.dates()).intersection(dates)
        return dates_in(self._entries.read(partition_dates)) if partition_dates else []
