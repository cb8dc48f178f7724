"""The landing zone, which stores raw source downloads before extraction.

A delivery is one download, in one or more files under ``date_execution=<day>/delivery_no=<n>/``.
A delivery with a higher number supersedes earlier deliveries for the same run date.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping
from copy import copy
from datetime import date
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.columns import any_of
from wattledger.operators.csv_structure import TEXT
from wattledger.schema import DELIVERY, RUN_DATE
from wattledger.sources.csv_files import WHOLE_FILE_BYTES, CsvFiles
from wattledger.sources.storage import Folder, configure_file_stream

_RUN_DATE_PATH_PATTERN = rf".*/{RUN_DATE}=([0-9-]+)/{DELIVERY}="
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Spark ends each row with a line separator. CRLF cannot merge with the last character of the content.
_FILE_END = "\r\n"


class LandingZone:
    """A directory of deliveries. Files over ``whole_file_bytes`` are split across tasks, with identical results."""

    def __init__(
        self, spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
    ):
        self.spark = spark
        self.whole_file_bytes = whole_file_bytes
        self.folder = Folder(spark, path)

    def dates(self) -> list[date]:
        """Return the sorted run dates present in the landing zone."""
        return [
            date.fromisoformat(value)
            for value in self.folder.partition_values(RUN_DATE)
        ]

    def delivery_path(self, run_date: date, delivery_no: int | str) -> str:
        """Return the partition path of a delivery."""
        return (
            self.folder / f"{RUN_DATE}={run_date}" / f"{DELIVERY}={delivery_no}"
        ).path

    def current_deliveries(self, run_dates: Iterable[date]) -> dict[date, str]:
        """Return the highest delivery number per date as its raw partition value, omitting dates with no delivery."""
        deliveries_by_date = {
            run_date: (self.folder / f"{RUN_DATE}={run_date}").partition_values(
                DELIVERY
            )
            for run_date in run_dates
        }
        return {
            run_date: max(delivery_numbers, key=int)
            for run_date, delivery_numbers in deliveries_by_date.items()
            if delivery_numbers
        }

    def read(
        self,
        deliveries: Mapping[date, int | str],
        watermarks: Mapping[date, int] | None = None,
    ) -> DataFrame:
        """Read the raw CSV text of the given deliveries, with each file's path and run date.

        For a date in ``watermarks``, only files modified after its watermark (epoch microseconds) are read.
        """
        return _with_run_date(
            self._files(deliveries).texts(~_is_at_or_before_watermark(watermarks or {}))
        )

    def modification_times(
        self, deliveries: Mapping[date, int | str], watermarks: Mapping[date, int]
    ) -> dict[date, Row]:
        """Return each delivery's ``latest`` mtime and its count of files at or before the watermark (``as_old``)."""
        files_by_date = (
            self._files(deliveries)
            .described()
            .groupBy(_extract_run_date("_metadata.file_path").alias(RUN_DATE))
        )
        stats_df = files_by_date.agg(
            F.max(_file_mtime_micros()).alias("latest"),
            F.count_if(_is_at_or_before_watermark(watermarks)).alias("as_old"),
        )
        return {row[RUN_DATE]: row for row in stats_df.collect()}

    def listed_once(self) -> LandingZone:
        """Return a view that caches file listings, so reads of the same deliveries list once and see the same files."""
        view = copy(self)
        view._list = cache(self._list)
        return view

    def restore(self, archive_df: DataFrame) -> None:
        """Restore each row of the download archive as a file in its delivery partition."""
        files_df = archive_df.select(RUN_DATE, DELIVERY, TEXT)
        if not self.folder.absolute().startswith("file:"):
            writer = files_df.write.mode("append").partitionBy(RUN_DATE, DELIVERY)
            writer.options(maxRecordsPerFile=1).text(
                self.folder.path, lineSep=_FILE_END
            )
            return
        with self.folder.child_until_done("_restored") as staging_dir:
            for run_date, delivery_no, dir_name in _write_to_disk(
                files_df, staging_dir.absolute().removeprefix("file:")
            ):
                (staging_dir / dir_name).move_to(
                    Folder(
                        self.spark, self.delivery_path(run_date, delivery_no)
                    ).create()
                    / dir_name
                )

    def watch(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a stream of the path and run date of each incoming file, without opening the files."""
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .option("recursiveFileLookup", True)
        )
        return _with_run_date(
            configure_file_stream(reader, files_per_batch)
            .load(self.folder.path)
            .select("path")
        )

    def _files(self, deliveries: Mapping[date, int | str]) -> CsvFiles:
        return self._list(
            tuple(
                self.delivery_path(*delivery) for delivery in sorted(deliveries.items())
            )
        )

    def _list(self, paths: tuple[str, ...]) -> CsvFiles:
        return CsvFiles(self.spark, paths, self.whole_file_bytes)


def _write_to_disk(files_df: DataFrame, output_dir: str) -> list[Row]:
    """Write each row as a file on a mounted disk. Return each new directory's run date, delivery number and name.

    Bypasses Hadoop, which may spawn a process per file to set permissions and then renames the files one by one.
    Each task attempt writes to its own directory per delivery, and only those of successful attempts are returned.
    """

    # Nested so that it is serialized by value and executors do not need this package installed.
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dir_names: dict[tuple[str, str], str] = {}
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for row_index, (run_date, delivery_no, content) in enumerate(rows):
            if (run_date, delivery_no) not in dir_names:
                dir_names[run_date, delivery_no] = f"part-{uuid.uuid4().hex}"
                Path(output_dir, dir_names[run_date, delivery_no]).mkdir()
            Path(
                output_dir, dir_names[run_date, delivery_no], f"{row_index}.txt"
            ).write_bytes((content or b"") + _FILE_END.encode())
        for delivery_key, dir_name in dir_names.items():
            yield pa.record_batch(
                [[value] for value in (*delivery_key, dir_name)],
                ["day", "number", "name"],
            )

    partition_cols = (
        F.col(col_name).cast("string") for col_name in (RUN_DATE, DELIVERY)
    )
    contents_df = files_df.select(*partition_cols, F.col(TEXT).cast("binary"))
    return contents_df.mapInArrow(
        write_partition, "day string, number string, name string"
    ).collect()


def _extract_run_date(path: str) -> Column:
    return F.regexp_extract(path, _RUN_DATE_PATH_PATTERN, 1).try_cast("date")


def _with_run_date(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn(RUN_DATE, _extract_run_date("path"))


def _file_mtime_micros() -> Column:
    return F.unix_micros("_metadata.file_modification_time")


def _is_at_or_before_watermark(watermarks: Mapping[date, int]) -> Column:
    return any_of(
        (_extract_run_date("_metadata.file_path") == run_date)
        & (_file_mtime_micros() <= watermark)
        for run_date, watermark in watermarks.items()
    )
