"""The daily pipeline: extract, validate, compute KPIs, load and report."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wattledger.operators.quality import DECLARATION_RULES, QualitySpec
from wattledger.operators.report import (
    REPORT_FIELDS,
    daily_reports,
    figures_or_defaults,
)
from wattledger.operators.run_dates import join_per_date, filter_run_dates
from wattledger.plans.backfill import Outcome, backfill
from wattledger.plans.extract import extract_dates
from wattledger.schema import RUN_DATE
from wattledger.sources.lake import Lake
from wattledger.sources.landing import LandingZone
from wattledger.sources.literals import create_literal_df
from wattledger.sources.warehouse import Warehouse

_FAILED_STAGE = {
    Outcome.NO_SNAPSHOT: "validate",
    Outcome.MISSING_COLUMN: "validate",
    Outcome.GATE_FAILED: "validate",
    Outcome.NO_CATEGORIES: "kpi",
    Outcome.REFUSED: "load",
    Outcome.LOADED: None,
}


class RunFailed(RuntimeError):
    """Raised when a stage of the daily run fails."""

    def __init__(self, day: date, stage: str):
        super().__init__(f"The run for {day} failed at its {stage} stage.")
        self.stage = stage


@dataclass(frozen=True)
class Locations:
    """Storage locations for a daily run's input files, snapshot, KPIs and report."""

    landing: LandingZone
    lake: Lake
    warehouse: Warehouse
    reports: str


def run_day(
    day: date, locations: Locations, spec: QualitySpec = DECLARATION_RULES
) -> Row:
    """Run one date and return its :func:`run_days` row, or raise :class:`RunFailed` so a scheduler can retry."""
    result = run_days([day], locations, spec).first()
    if result.failed_stage:
        raise RunFailed(day, result.failed_stage)
    return result


def run_days(
    dates: Iterable[date], locations: Locations, spec: QualitySpec = DECLARATION_RULES
) -> DataFrame:
    """Run multiple dates as a batch and return each date's ``status``, ``failed_stage`` and report metrics.

    The output also includes the quality gate results: the first critical column missing from a file, or
    otherwise the valid row count. ``spec`` may reference any column in the input files.

    The snapshot is written before validation, so a quality gate failure leaves the data available for
    inspection and the warehouse untouched. One date's failure never affects another. Every stage overwrites
    or upserts its output, so a run interrupted at any point can be completed by rerunning it.
    """
    extractions = extract_dates(locations.landing, locations.lake, dates, spec.critical)
    failed_stage_by_date = {
        e.date_execution: "validate" if e.accepted else "extract" for e in extractions
    }
    eligible_dates = [
        e.date_execution for e in extractions if e.accepted and not e.missing_critical
    ]
    backfill_result = backfill(
        locations.lake, locations.warehouse, eligible_dates, spec
    )
    failed_stage_by_date |= {
        result.date_execution: _FAILED_STAGE[result.outcome]
        for result in backfill_result.dates
    }

    valid_rows_by_date = {
        result.date_execution: result.valid_rows for result in backfill_result.dates
    }
    run_records = (
        {
            **vars(e),
            "failed_stage": failed_stage_by_date[e.date_execution],
            "missing_column": next(iter(e.missing_critical), None),
            "valid_rows": valid_rows_by_date.get(e.date_execution),
        }
        for e in extractions
    )
    schema = "date_execution date, failed_stage string, rows_extracted bigint, missing_column string, valid_rows bigint"
    runs_df = create_literal_df(locations.lake.spark, run_records, schema)
    successful_dates = [
        day for day, stage in failed_stage_by_date.items() if stage is None
    ]
    summaries_df = filter_run_dates(
        backfill_result.indicators.summaries, successful_dates
    )
    write_reports(
        daily_reports(filter_run_dates(runs_df, successful_dates), summaries_df),
        locations.reports,
    )
    status = F.when(F.col("failed_stage").isNull(), "SUCCESS").otherwise("FAILED")
    return join_per_date(runs_df, summaries_df, "left").select(
        RUN_DATE,
        status.alias("status"),
        "failed_stage",
        *figures_or_defaults(),
        "missing_column",
        "valid_rows",
    )


def write_reports(reports_df: DataFrame, path: str) -> None:
    """Write reports as JSON partitioned by run date, overwriting only the partitions being written."""
    writer = (
        reports_df.select(RUN_DATE, *REPORT_FIELDS)
        .write.mode("overwrite")
        .partitionBy(RUN_DATE)
    )
    writer.option("partitionOverwriteMode", "dynamic").json(path)
