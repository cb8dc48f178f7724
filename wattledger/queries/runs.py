"""Queries that run the batch jobs end to end or report on past runs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import kpi, report, stage_log
from wattledger.operators.quality import (
    DECLARATION_RULES,
    INFER_FORMAT,
    QualitySpec,
    quality_verdicts,
)
from wattledger.operators.run_dates import build_date_spine, join_per_date
from wattledger.plans import backfill as backfilling
from wattledger.plans.daily import Locations, run_days, write_reports
from wattledger.queries.sandbox import Sandbox
from wattledger.schema import CRITICAL_COLUMNS, MEASURE_COLUMNS, RUN_DATE, SITE
from wattledger.sources import tables
from wattledger.sources.scratch import new_scratch_path

# Quality rules for downloads that also include each site's subscribed power and filing date.
DOWNLOAD_RULES = QualitySpec(
    critical=(*CRITICAL_COLUMNS, SITE),
    numeric=(*MEASURE_COLUMNS, "puissance"),
    dates=("date_depot",),
    threshold=0.9,
    date_formats={"date_depot": INFER_FORMAT},
)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job, from CSV files to warehouse and report, for every date that has a delivery."""
    runs = _run_archive(
        Sandbox(spark, data_dir),
        tables.source_files(spark, data_dir),
        DECLARATION_RULES,
    )
    return runs.drop("missing_column", "valid_rows")


def daily_run_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on full downloads, validating their extra columns and inferring the date format."""
    runs = _run_archive(
        Sandbox(spark, data_dir),
        tables.source_downloads(spark, data_dir),
        DOWNLOAD_RULES,
    )
    diagnostic_cols = ("failed_stage", "rows_extracted", "missing_column", "valid_rows")
    return runs.select(
        RUN_DATE, *diagnostic_cols, "nb_categories", "total_consumption_kwh"
    )


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON report for each day in the lake's date range and return the stored fields and JSON string."""
    declarations = tables.declarations(spark, data_dir)
    extracted_counts = kpi.rows_extracted(declarations)
    daily_counts = join_per_date(
        build_date_spine(extracted_counts), extracted_counts, "left"
    )
    reports = report.daily_reports(
        daily_counts, kpi.snapshot_summaries(kpi.category_sums(declarations))
    )
    path = new_scratch_path(spark, "reports")
    write_reports(reports, path)
    stored_reports = spark.read.schema(reports.schema).json(path)
    return stored_reports.select(
        *report.REPORT_FIELDS, report.report_json().alias("report_json")
    )


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load every snapshot in the lake, then return the category table."""
    sandbox = Sandbox(spark, data_dir)
    lake, warehouse = sandbox.together(sandbox.lake, sandbox.warehouse)
    backfilling.backfill(lake, warehouse)
    return warehouse.category.read()


def backfill_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load every snapshot in the lake, then return each date's load status or failure reason."""
    sandbox = Sandbox(spark, data_dir)
    return backfilling.backfill(
        *sandbox.together(sandbox.lake, sandbox.warehouse)
    ).table()


def resume_unfinished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume incomplete runs from their snapshots and return the outcome of each."""
    sandbox = Sandbox(spark, data_dir)
    stores = sandbox.together(sandbox.lake, sandbox.warehouse)
    return backfilling.resume_unfinished_runs(
        tables.stage_log(spark, data_dir), *stores
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration, row count and alerts for each past run and stage."""
    quality_results = quality_verdicts(
        tables.declarations(spark, data_dir), DECLARATION_RULES, [RUN_DATE]
    )
    return stage_log.stage_metrics(tables.stage_log(spark, data_dir), quality_results)


def stage_retry_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retried task counts, retry outcomes and time lost to failures, by week and stage."""
    return stage_log.retry_stats(tables.stage_log(spark, data_dir))


def _run_archive(sandbox: Sandbox, archive: DataFrame, spec: QualitySpec) -> DataFrame:
    warehouse, landing = sandbox.together(
        sandbox.warehouse, partial(sandbox.landing_zone, archive)
    )
    return run_days(
        landing.dates(),
        Locations(landing, sandbox.empty_lake(), warehouse, sandbox.path("reports")),
        spec,
    )
