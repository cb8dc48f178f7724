"""Queries on the downloaded CSV files and the snapshots extracted from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.columns import first_matching_label
from wattledger.operators import csv_structure, csv_types
from wattledger.operators.csv_structure import TEXT
from wattledger.operators.deliveries import (
    arrival_calendar,
    current_files,
    with_snapshot_totals,
)
from wattledger.plans.extract import extract_dates, extraction_table
from wattledger.queries.sandbox import Sandbox
from wattledger.schema import CONTENT_COLUMNS, DELIVERY, RUN_DATE
from wattledger.sources import tables
from wattledger.sources.literals import create_literal_df


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the structural status, column count and record count of each downloaded file."""
    return csv_structure.audit_files(
        tables.source_files(spark, data_dir).select("file_id", TEXT)
    )


def csv_misshapen_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the malformed records counted by the audit, by file and position, to help repair a delivery."""
    return csv_structure.find_malformed_records(
        tables.source_files(spark, data_dir).select("file_id", TEXT)
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records of all valid files, before missing-value handling and type casting."""
    files = tables.source_files(spark, data_dir).select(
        "file_id", RUN_DATE, DELIVERY, TEXT
    )
    return csv_structure.raw_records(files, CONTENT_COLUMNS)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's normalised column names, name collisions and missing critical columns."""
    return csv_structure.check_headers(
        tables.source_files(spark, data_dir).select("file_id", TEXT)
    )


def csv_missing_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing-value markers per delivery and column."""
    return csv_types.count_missing_markers(
        tables.source_files(spark, data_dir), [RUN_DATE, DELIVERY]
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivery's column types from all of its values."""
    return csv_types.infer_types(
        tables.source_files(spark, data_dir), [RUN_DATE, DELIVERY]
    )


def csv_type_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's unparseable values in numeric columns, which extraction stores as null."""
    return csv_types.type_errors(tables.source_files(spark, data_dir), ["file_id"])


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added columns, dropped columns and type changes between consecutive accepted delivery dates."""
    return csv_types.schema_drift(current_files(tables.source_files(spark, data_dir)))


def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the snapshot size, delivery size and delivery delay for each calendar day."""
    return arrival_calendar(
        tables.declarations(spark, data_dir), tables.source_files(spark, data_dir)
    )


def extract_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each date's current delivery and read back the typed snapshots."""
    sandbox = Sandbox(spark, data_dir)
    lake = sandbox.empty_lake()
    extract_dates(sandbox.landing_zone(), lake)
    return lake.read()


def extraction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the current deliveries and report file and row counts, schema mismatches and rejection reasons."""
    sandbox = Sandbox(spark, data_dir)
    return extraction_table(
        spark, extract_dates(sandbox.landing_zone(), sandbox.empty_lake())
    )


def snapshot_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the deliveries into the existing lake and label each snapshot ``kept``, ``replaced`` or ``added``."""
    sandbox = Sandbox(spark, data_dir)
    lake, landing = sandbox.together(sandbox.lake, sandbox.landing_zone)
    is_existing = F.col(RUN_DATE).isin(lake.dates())
    written_dates = [
        e.date_execution for e in extract_dates(landing, lake) if e.accepted
    ]
    origin = first_matching_label(
        {"kept": ~F.col(RUN_DATE).isin(written_dates), "replaced": is_existing},
        otherwise="added",
    )
    snapshots = create_literal_df(
        spark, ({RUN_DATE: day} for day in lake.dates()), f"{RUN_DATE} date"
    )
    return with_snapshot_totals(snapshots.withColumn("origin", origin), lake.read())
