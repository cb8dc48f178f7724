"""Parquet storage partitioned by run date, used for the snapshot data lake and tables with the same layout."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from wattledger.concurrency import map_concurrently
from wattledger.functions.columns import column
from wattledger.operators.run_dates import dates_in
from wattledger.schema import DECLARATIONS_SCHEMA, RUN_DATE, build_schema
from wattledger.settings import get_parallelism, unless_set
from wattledger.sources.literals import create_literal_df
from wattledger.sources.splits import (
    SNAPSHOT_SPLIT_BYTES,
    SNAPSHOT_SPLIT_LIMITS,
    read_with_split_limits,
)
from wattledger.sources.storage import Folder, configure_file_stream

# Readers skip directories whose names start with an underscore.
STAGING_DIR = "_staged"

# By default, Spark launches one task per directory during partition discovery.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

# Parquet files can only be split at row group boundaries.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": SNAPSHOT_SPLIT_BYTES}


def overwrite_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``rows``, committing after all tasks succeed."""
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="dynamic", **_SMALL_ROW_GROUP_OPTIONS
    )
    writer.partitionBy(*partition_by).parquet(path, compression="snappy")


def repartition_by_date_range(rows: DataFrame, *keys: str) -> DataFrame:
    """Range-partition the rows by run date and ``keys`` for writing.

    With unique keys, tasks stay balanced even if one date is heavily skewed, and each date produces few files.
    """
    return rows.repartitionByRange(
        get_parallelism(rows.sparkSession), *dict.fromkeys([RUN_DATE, *keys])
    )


class DatePartitionedFolder:
    """A Parquet table whose run date partitions are written, overwritten and read independently."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema

    def dates(self) -> list[date]:
        """Return the stored run dates in order, including empty partitions."""
        return [
            date.fromisoformat(value)
            for value in self.folder.partition_values(RUN_DATE)
        ]

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the schema's columns for the given dates (default: all) without listing files in other partitions."""
        dates_to_read = (
            self.dates()
            if dates is None
            else sorted(set(self.dates()).intersection(dates))
        )
        if not dates_to_read:
            return self._no_rows()
        with unless_set(
            self.spark, {_LISTING_PARALLELISM_SETTING: str(get_parallelism(self.spark))}
        ):
            rows = self._open([self._partition(day).path for day in dates_to_read])
        return rows.select(*map(column, self.schema.names))

    def watch(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream rows from files as they arrive, skipping files that are replaced before being read."""
        stream_schema = StructType(
            sorted(self.schema, key=lambda field: field.name == RUN_DATE)
        )
        reader = self.spark.readStream.schema(stream_schema).option(
            "ignoreMissingFiles", True
        )
        return (
            configure_file_stream(reader, files_per_batch)
            .parquet(self.folder.create().path)
            .select(*self.schema.names)
        )

    def write(self, rows: DataFrame) -> None:
        """Overwrite every date partition present in ``rows``. Columns outside the schema are also written."""
        overwrite_partitions(rows, self.folder.path, RUN_DATE)

    def replace(self, rows: DataFrame, dates: Iterable[date]) -> None:
        """Like :meth:`write`, but also clear existing partitions in ``dates`` that have no data in ``rows``."""
        existing_dates = {day for day in dates if self._partition(day).exists()}
        dates_to_clear = (
            existing_dates.difference(dates_in(rows)) if existing_dates else ()
        )
        self.write(rows)
        self.write_empty(dates_to_clear)

    def append(self, rows: DataFrame) -> None:
        """Append the rows to their date partitions as new files."""
        writer = rows.write.mode("append").options(**_SMALL_ROW_GROUP_OPTIONS)
        writer.partitionBy(RUN_DATE).parquet(self.folder.path, compression="snappy")

    def write_empty(self, dates: Iterable[date]) -> None:
        """Write an empty partition with the table's schema for each date."""
        empty_df = self._no_rows().drop(RUN_DATE)

        def write_partition(day: date) -> None:
            empty_df.write.mode("overwrite").parquet(
                self._partition(day).path, compression="snappy"
            )

        map_concurrently(self.spark, write_partition, dates)

    @contextmanager
    def staging(self, rows: DataFrame) -> Iterator[DatePartitionedFolder]:
        """Stage the rows in a directory hidden from this table's readers. Unpublished data is deleted on exit."""
        with (self.folder / STAGING_DIR).child_until_done("rows") as folder:
            staged = type(self)(self.spark, folder.path, rows.schema)
            staged.append(rows)
            yield staged

    def publish(
        self, staged: DatePartitionedFolder, dates: Iterable[date] | None = None
    ) -> None:
        """Publish the given dates (default: all staged dates). Dates with no staged data become empty partitions.

        New partitions are moved into place. Existing ones are overwritten by Spark, which copies the data.
        """
        staged_dates = set(staged.dates())
        existing_dates = set(self.dates())
        dates = staged_dates if dates is None else set(dates)
        for day in dates & staged_dates - existing_dates:
            staged._partition(day).move_to(self._partition(day))
        if dates_to_overwrite := dates & staged_dates & existing_dates:
            self.write(staged.read(dates_to_overwrite))
        if dates - staged_dates:
            DatePartitionedFolder(
                self.spark, self.folder.path, staged.schema
            ).write_empty(dates - staged_dates)

    def adopt(self, staged: DatePartitionedFolder, dates: Iterable[date]) -> None:
        """Move staged files into existing date partitions, keeping the files already there."""
        for day in dates:
            for name in staged._partition(day).names():
                (staged._partition(day) / name).move_to(self._partition(day) / name)

    def _partition(self, day: date) -> Folder:
        return self.folder / f"{RUN_DATE}={day}"

    def _open(self, paths: list[str]) -> DataFrame:
        return self._open_with(self.spark.read, paths)

    def _open_with(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return (
            reader.option("basePath", self.folder.path)
            .schema(self.schema)
            .parquet(*paths)
        )

    def _no_rows(self) -> DataFrame:
        return create_literal_df(self.spark, [], self.schema)


class Lake(DatePartitionedFolder):
    """Data lake that stores a full, unvalidated snapshot of the source for each run date."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = DECLARATIONS_SCHEMA
    ):
        super().__init__(spark, path, schema)

    def snapshot(self, day: date) -> DataFrame:
        """Read one date's snapshot with all stored columns. Raise ``FileNotFoundError`` if it does not exist."""
        snapshot = self._find_snapshot(day)
        if snapshot is None:
            raise FileNotFoundError(
                f"The lake at {self.folder.path} has no snapshot for {day}."
            )
        return snapshot

    def by_layout(
        self, dates: Iterable[date], columns: Collection[str] | None = None
    ) -> Iterator[tuple[list[date], DataFrame]]:
        """Group the existing snapshots for ``dates`` by their stored schema, restricted to ``columns`` if given.

        Yield the dates and rows of each group. Only Parquet footers are read to build the groups.
        """
        existing_dates = sorted(set(self.dates()).intersection(dates))
        dates_by_schema: dict[tuple, list[date]] = defaultdict(list)
        for day, snapshot in zip(
            existing_dates,
            map_concurrently(self.spark, self._find_snapshot, existing_dates),
        ):
            if snapshot is not None:
                fields = (
                    field
                    for field in snapshot.schema
                    if columns is None or field.name in (RUN_DATE, *columns)
                )
                dates_by_schema[
                    tuple((field.name, field.dataType) for field in fields)
                ].append(day)
        for column_types, group_dates in dates_by_schema.items():
            yield group_dates, Lake(
                self.spark, self.folder.path, build_schema(dict(column_types))
            ).read(group_dates)

    def _open(self, paths: list[str]) -> DataFrame:
        return read_with_split_limits(
            self.spark,
            SNAPSHOT_SPLIT_LIMITS,
            lambda reader: self._open_with(reader, paths),
        )

    def _find_snapshot(self, day: date) -> DataFrame | None:
        """Return the snapshot for ``day``, or ``None`` if its partition is missing or has no files."""
        if not self._partition(day).exists():
            return None
        try:
            reader = self.spark.read.options(
                basePath=self.folder.path, mergeSchema=True
            )
            return reader.parquet(self._partition(day).path)
        except AnalysisException as exc:
            if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return None
