"""Incremental extraction from the landing zone into the lake."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wattledger.plans.extract import (
    MAX_COLUMNS,
    REPORT_SCHEMA,
    Extraction,
    extract_dates,
    extraction_table,
)
from wattledger.schema import CONTENT_COLUMNS, CRITICAL_COLUMNS, RUN_DATE
from wattledger.sources.lake import DatePartitionedFolder, Lake
from wattledger.sources.landing import LandingZone
from wattledger.sources.storage import Folder
from wattledger.streaming.runner import process_changed_dates


def extract_landed_files(
    landing: LandingZone,
    lake: Lake,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Extract the files that have landed since the last run, and return the latest extraction report per date.

    Each date converges to its full highest-numbered delivery, so files may arrive late or out of order
    without creating duplicates. Files appended to an accepted delivery are parsed incrementally; any
    other change, or an interrupted run, triggers a full re-extraction of the date. A single invalid
    file clears the date's partition, since the existing rows belong to a delivery that is now rejected.
    """
    extraction_log = DatePartitionedFolder(
        lake.spark, f"{checkpoint}/extractions", StructType.fromDDL(REPORT_SCHEMA)
    )
    watermark_store = _WatermarkStore(Folder(lake.spark, f"{checkpoint}/marks"), lake)

    def extract_changed_dates(dates: list[date]) -> None:
        deliveries = landing.current_deliveries(dates)
        watermarks = watermark_store.take(dates)
        cached_landing = landing.listed_once()
        mtime_stats = cached_landing.modification_times(deliveries, watermarks)
        previous_extractions = {
            row[RUN_DATE]: Extraction(*row)
            for row in extraction_log.read(
                watermarks.keys() & mtime_stats.keys()
            ).collect()
        }
        append_only = {
            day: previous
            for day, previous in previous_extractions.items()
            if previous.delivery_no == int(deliveries[day])
            and previous.n_files == mtime_stats[day].as_old
        }
        new_extractions = extract_dates(
            cached_landing,
            lake,
            dates,
            after={day: watermarks[day] for day in append_only},
        )
        extractions = {
            e.date_execution: _merge_extractions(append_only.get(e.date_execution), e)
            for e in new_extractions
        }
        if dates_over_column_limit := [
            day
            for day in append_only
            if len(CONTENT_COLUMNS) + len(extractions[day].extra_columns) > MAX_COLUMNS
        ]:
            extractions |= {
                e.date_execution: e
                for e in extract_dates(landing, lake, dates_over_column_limit)
            }
        lake.write_empty(
            {day for day, e in extractions.items() if not e.accepted}.intersection(
                lake.dates()
            )
        )
        extraction_log.write(extraction_table(lake.spark, extractions.values()))
        watermark_store.put(
            {
                day: mtime_stats[day].latest
                for day in mtime_stats
                if extractions[day].accepted
            }
        )

    process_changed_dates(
        landing.watch(files_per_batch),
        landing.folder,
        f"{checkpoint}/landed-files",
        extract_changed_dates,
    )
    return extraction_log.read()


def _merge_extractions(
    previous: Extraction | None, incremental: Extraction
) -> Extraction:
    """Merge a delivery's previously accepted extraction with the extraction of its newly added files."""
    if previous is None or not incremental.n_files:
        return previous or incremental
    merged = replace(incremental, n_files=previous.n_files + incremental.n_files)
    if not incremental.accepted:
        return merged
    missing_columns = {*previous.missing_critical, *incremental.missing_critical}
    return replace(
        merged,
        rows_extracted=previous.rows_extracted + incremental.rows_extracted,
        missing_critical=tuple(
            name for name in CRITICAL_COLUMNS if name in missing_columns
        ),
        extra_columns=tuple(
            sorted({*previous.extra_columns, *incremental.extra_columns})
        ),
    )


class _WatermarkStore:
    """Per-date high watermarks of ingested file modification times, invalidated when the snapshot changes."""

    def __init__(self, folder: Folder, lake: Lake):
        self._folder, self._lake = folder, lake

    def take(self, dates: list[date]) -> dict[date, int]:
        """Return the valid watermarks for ``dates``, clearing the stored ones so an interrupted run leaves none."""
        watermarks = {}
        for day in set(self._lake.dates()).intersection(dates):
            mtime, _, fingerprint = (self._folder / str(day)).read_text().partition(" ")
            (self._folder / str(day)).write_text("")
            if fingerprint == self._extent(day):
                watermarks[day] = int(mtime)
        return watermarks

    def put(self, watermarks: dict[date, int]) -> None:
        """Save the watermarks of dates whose snapshots are complete."""
        for day, mtime in watermarks.items():
            (self._folder / str(day)).write_text(f"{mtime} {self._extent(day)}")

    def _extent(self, run_date: date) -> str:
        return (self._lake.folder / f"{RUN_DATE}={run_date}").extent()
