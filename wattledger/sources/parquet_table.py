"""A keyed table backed by plain Parquet, partitioned by run date if that is part of its key."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattledger.concurrency import WaitFn, no_wait
from wattledger.operators.upsert import upsert_columns
from wattledger.schema import RUN_DATE, TableSpec
from wattledger.sources.keyed_table import KeyedTable
from wattledger.sources.lake import (
    STAGING_DIR,
    DatePartitionedFolder,
    repartition_by_date_range,
)
from wattledger.sources.literals import create_literal_df
from wattledger.sources.storage import Folder

_COMPLETE_MARKER = "_complete"
_PUBLISHED_MARKER = "_published"
_UNPARTITIONED_DIR = "rows"


class ParquetTable(KeyedTable):
    """A Parquet table whose upserts rewrite only the affected date partitions, or the whole table if unpartitioned.

    Swapping partitions is not atomic, so new data is first written to the table's ``_staged``
    directory. If an upsert is interrupted during the swap, reads use the staged partitions and the
    next write completes it, so no data is lost. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        catalog_name: str | None = None,
    ):
        super().__init__(spark, spec)
        self.path = path
        self.catalog_name = catalog_name
        self._folder = Folder(spark, path)

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        pending_dir = self._interrupted_upsert()
        if not self.spec.is_dated:
            return self._undated_rows(pending_dir or self._folder)
        published = self._partitions(self._folder)
        if pending_dir is None:
            return published.read(dates)
        staged = self._partitions(pending_dir)
        requested_dates = (
            {*published.dates(), *staged.dates()} if dates is None else set(dates)
        )
        return published.read(requested_dates.difference(staged.dates())).union(
            staged.read(requested_dates)
        )

    def restore(self, export_df: DataFrame, dates: Iterable[date] = ()) -> None:
        self._finish_interrupted_upsert()
        if self.spec.is_dated:
            self._partitions(self._folder).replace(
                repartition_by_date_range(export_df, *self.spec.keys), dates
            )
            self.sync_catalog()
        else:
            self._stage_and_publish(export_df)

    def sync_catalog(self) -> None:
        """Refresh the catalog's partition and file metadata, if the table is registered."""
        if self.catalog_name and self.spark.catalog.tableExists(self.catalog_name):
            self.spark.catalog.recoverPartitions(self.catalog_name)

    def _merge(
        self,
        updates_df: DataFrame,
        dates: Collection[date],
        columns: Sequence[str],
        wait: WaitFn,
    ) -> None:
        self._finish_interrupted_upsert()
        self._stage_and_publish(
            upsert_columns(self.read(dates), updates_df, self.spec.keys, columns), wait
        )

    def _stage_and_publish(self, df: DataFrame, wait: WaitFn = no_wait) -> None:
        with (self._folder / STAGING_DIR).child_until_done("upsert") as staging_dir:
            if self.spec.is_dated:
                self._partitions(staging_dir).append(df.hint("rebalance", RUN_DATE))
            else:
                df.write.parquet((staging_dir / _UNPARTITIONED_DIR).path)
            wait()
            (staging_dir / _COMPLETE_MARKER).create()
            self._publish(staging_dir)

    def _publish(self, staging_dir: Folder) -> None:
        if self.spec.is_dated:
            self._partitions(self._folder).publish(self._partitions(staging_dir))
            self.sync_catalog()
        else:
            self._undated_rows(staging_dir).write.mode("overwrite").parquet(
                (self._folder / _UNPARTITIONED_DIR).path
            )
        (staging_dir / _PUBLISHED_MARKER).create()

    def _interrupted_upsert(self) -> Folder | None:
        """Find a fully staged but unpublished upsert. At most one exists, as each write first finishes the last."""
        staging_dirs = (
            self._folder / STAGING_DIR / name
            for name in (self._folder / STAGING_DIR).names()
        )
        return next(
            (
                d
                for d in staging_dirs
                if (d / _COMPLETE_MARKER).exists()
                and not (d / _PUBLISHED_MARKER).exists()
            ),
            None,
        )

    def _finish_interrupted_upsert(self) -> None:
        if pending_dir := self._interrupted_upsert():
            self._publish(pending_dir)

    def _partitions(self, folder: Folder) -> DatePartitionedFolder:
        return DatePartitionedFolder(self.spark, folder.path, self.spec.schema)

    def _undated_rows(self, folder: Folder) -> DataFrame:
        if not (folder / _UNPARTITIONED_DIR).exists():
            return create_literal_df(self.spark, [], self.spec.schema)
        return self.spark.read.schema(self.spec.schema).parquet(
            (folder / _UNPARTITIONED_DIR).path
        )
