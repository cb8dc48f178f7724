"""The command line: one sub-command per job. The exit status is 1 if a requested date or a check fails."""

from __future__ import annotations

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators.quality import (
    DECLARATION_RULES,
    DEFAULT_THRESHOLD,
    INFER_FORMAT,
    InvalidSpec,
    MissingColumn,
    QualitySpec,
    explained_verdicts,
)
from wattledger.operators.reading_dates import with_guessed_formats
from wattledger.operators.run_dates import filter_run_dates
from wattledger.operators.stage_log import run_durations
from wattledger.plans.backfill import Outcome, backfill, resume_unfinished_runs
from wattledger.plans.daily import Locations, run_days
from wattledger.plans.extract import extract_dates, extraction_table
from wattledger.plans.load import record_run_figures
from wattledger.plans.screening import (
    ScreenedTables,
    Status,
    check_snapshots,
    check_table,
)
from wattledger.plans.updates import apply_batches
from wattledger.queries.catalog import all_queries
from wattledger.schema import CATEGORY_UPDATES_SCHEMA
from wattledger.sources.csv_files import MalformedCsvError, read_csv
from wattledger.sources.lake import Lake
from wattledger.sources.landing import LandingZone
from wattledger.sources.tables import read_stage_log
from wattledger.sources.warehouse import (
    Warehouse,
    init_database_warehouse,
    init_warehouse,
)
from wattledger.streaming.extract import extract_landed_files
from wattledger.streaming.incremental import load_new_snapshots

logger = logging.getLogger("wattledger")

# Maps each JDBC connection property to the environment variable that supplies it.
_CREDENTIAL_ENV_VARS = {
    "user": "WATTLEDGER_DB_USER",
    "password": "WATTLEDGER_DB_PASSWORD",
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one sub-command on the active Spark session, or on a new one, and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = SparkSession.builder.appName("wattledger").getOrCreate()
    try:
        return 0 if arguments.run(spark, arguments) else 1
    except (FileNotFoundError, MalformedCsvError, InvalidSpec, MissingColumn) as exc:
        logger.error("%s", exc)
        return 1


def _init(spark: SparkSession, arguments: Arguments) -> bool:
    """Create the warehouse's tables if they are absent, and its top-five view."""
    if arguments.warehouse.startswith("jdbc:"):
        init_database_warehouse(
            spark, arguments.warehouse, _read_credentials(), arguments.wide
        )
    else:
        init_warehouse(
            spark, arguments.warehouse, arguments.namespace or "default", arguments.wide
        )
    return True


def _daily(spark: SparkSession, arguments: Arguments) -> bool:
    """Extract, validate, load and report the given run dates."""
    landing = LandingZone(spark, arguments.landing)
    lake = Lake(spark, arguments.lake)
    locations = Locations(
        landing, lake, _open_warehouse(spark, arguments), arguments.reports
    )
    runs = _print_rows(
        run_days(arguments.dates, locations, _build_declaration_spec(arguments))
    )
    return all(run["status"] == "SUCCESS" for run in runs)


def _extract(spark: SparkSession, arguments: Arguments) -> bool:
    """Turn the deliveries of the given run dates, or of all, into snapshots."""
    landing = LandingZone(spark, arguments.landing)
    lake = Lake(spark, arguments.lake)
    extractions = extract_dates(landing, lake, arguments.dates or None)
    _print_rows(extraction_table(spark, extractions))
    return all(extraction.accepted for extraction in extractions)


def _extract_new(spark: SparkSession, arguments: Arguments) -> bool:
    """Extract the dates for which files have landed since the last call."""
    landing = LandingZone(spark, arguments.landing)
    lake = Lake(spark, arguments.lake)
    _print_rows(extract_landed_files(landing, lake, arguments.checkpoint))
    return True


def _backfill(spark: SparkSession, arguments: Arguments) -> bool:
    """Gate and load the stored snapshots of the given run dates, or of all."""
    lake = Lake(spark, arguments.lake)
    warehouse = _open_warehouse(spark, arguments)
    results = _print_rows(
        backfill(
            lake, warehouse, arguments.dates or None, _build_declaration_spec(arguments)
        ).table()
    )
    return all(result["outcome"] == Outcome.LOADED for result in results)


def _load_new(spark: SparkSession, arguments: Arguments) -> bool:
    """Gate and load the dates whose snapshots have changed since the last call."""
    lake = Lake(spark, arguments.lake)
    warehouse = _open_warehouse(spark, arguments)
    spec = _build_declaration_spec(arguments)
    load_new_snapshots(
        lake,
        warehouse,
        arguments.checkpoint,
        spec,
        settled_before=arguments.settled_before,
    )
    return True


def _resume(spark: SparkSession, arguments: Arguments) -> bool:
    """Finish, from their snapshots, the runs that the stage log shows as unfinished."""
    stage_log_df = read_stage_log(spark, arguments.stage_log)
    lake = Lake(spark, arguments.lake)
    resumed_df = resume_unfinished_runs(
        stage_log_df,
        lake,
        _open_warehouse(spark, arguments),
        _build_declaration_spec(arguments),
    )
    return all(
        result["outcome"] == Outcome.LOADED for result in _print_rows(resumed_df)
    )


def _record(spark: SparkSession, arguments: Arguments) -> bool:
    """Fill the summary table's quality ratio and run duration for the given run dates, or for all."""
    lake = Lake(spark, arguments.lake)
    checks = check_snapshots(
        lake, arguments.dates or lake.dates(), _build_declaration_spec(arguments)
    )
    durations_df = run_durations(read_stage_log(spark, arguments.stage_log))
    record_run_figures(
        _open_warehouse(spark, arguments).summary,
        check_table(spark, checks),
        (
            filter_run_dates(durations_df, arguments.dates)
            if arguments.dates
            else durations_df
        ),
    )
    return True


def _apply_updates(spark: SparkSession, arguments: Arguments) -> bool:
    """Upsert pending batches of category figures, and list all that are refused."""
    updates_df = spark.read.schema(CATEGORY_UPDATES_SCHEMA).parquet(arguments.updates)
    rejected_df = apply_batches(_open_warehouse(spark, arguments).category, updates_df)
    if arguments.refused:
        rejected_df.write.mode("append").parquet(arguments.refused)
    else:
        for batch in rejected_df.toLocalIterator():
            _print_row(batch.asDict())
    return rejected_df.isEmpty()


def _check(spark: SparkSession, arguments: Arguments) -> bool:
    """Apply the quality gate to the stored snapshots of the given run dates, or of all."""
    lake = Lake(spark, arguments.lake)
    checks = check_snapshots(
        lake, arguments.dates or lake.dates(), _build_declaration_spec(arguments)
    )
    return all(
        check["status"] == Status.PASSED
        for check in _print_rows(check_table(spark, checks))
    )


def _screen(spark: SparkSession, arguments: Arguments) -> bool:
    """Split the snapshots of the given run dates, or of all, into a clean table and a quarantine."""
    lake = Lake(spark, arguments.lake)
    screened_tables = ScreenedTables(spark, arguments.screened)
    screened_tables.split_stored(
        lake, arguments.dates or lake.dates(), _build_declaration_spec(arguments)
    )
    return True


def _gate(spark: SparkSession, arguments: Arguments) -> bool:
    """Apply the quality gate to any Parquet or CSV table."""
    df = (
        read_csv(spark, arguments.table)
        if arguments.csv
        else spark.read.parquet(arguments.table)
    )
    spec = QualitySpec(
        arguments.critical,
        arguments.numeric,
        arguments.date_columns,
        arguments.threshold,
    )
    if arguments.date_format == INFER_FORMAT:
        spec = with_guessed_formats(spec, df)
    elif arguments.date_format:
        spec = replace(
            spec, date_formats=dict.fromkeys(spec.dates, arguments.date_format)
        )
    (result,) = _print_rows(explained_verdicts(df, spec))
    return result["passed"]


def _query(spark: SparkSession, arguments: Arguments) -> bool:
    """Run a ready-made query on a data folder, and show its first rows or store all of them."""
    result_df = all_queries()[arguments.name](spark, arguments.data)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=40)
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wattledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    location_help = {
        "landing": "folder of CSV deliveries",
        "lake": "folder of dated snapshots",
        "warehouse": "folder of the warehouse, or a JDBC address",
        "reports": "folder for the JSON reports",
        "checkpoint": "folder in which this job remembers what it has processed",
        "stage-log": "Parquet table of task tries",
        "updates": "Parquet table of pending category figures",
        "screened": "folder for the clean table and the quarantine",
        "data": "folder with one Parquet table per input",
    }

    def add_command(
        name: str, handler: Callable[[SparkSession, Arguments], bool], *locations: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for location in locations:
            subparser.add_argument(
                f"--{location}", required=True, help=location_help[location]
            )
        if "warehouse" in locations:
            subparser.add_argument(
                "--namespace", help="catalog namespace of a Parquet warehouse"
            )
            subparser.add_argument(
                "--wide",
                action="store_true",
                help="use 64-bit counts and 30-digit figures",
            )
        return subparser

    add_command("init", _init, "warehouse")
    daily_cmd = add_command("daily", _daily, "landing", "lake", "warehouse", "reports")
    extract_cmd = add_command("extract", _extract, "landing", "lake")
    add_command("extract-new", _extract_new, "landing", "lake", "checkpoint")
    backfill_cmd = add_command("backfill", _backfill, "lake", "warehouse")
    load_new_cmd = add_command("load-new", _load_new, "lake", "warehouse", "checkpoint")
    resume_cmd = add_command("resume", _resume, "stage-log", "lake", "warehouse")
    record_cmd = add_command("record", _record, "stage-log", "lake", "warehouse")
    apply_updates_cmd = add_command(
        "apply-updates", _apply_updates, "updates", "warehouse"
    )
    check_cmd = add_command("check", _check, "lake")
    screen_cmd = add_command("screen", _screen, "lake", "screened")
    gate_cmd = add_command("gate", _gate)
    query_cmd = add_command("query", _query, "data")

    for cmd in (
        daily_cmd,
        extract_cmd,
        backfill_cmd,
        record_cmd,
        check_cmd,
        screen_cmd,
    ):
        cmd.add_argument(
            "dates",
            nargs="+" if cmd is daily_cmd else "*",
            type=date.fromisoformat,
            metavar="YYYY-MM-DD",
        )
    for quality_cmd in (
        daily_cmd,
        backfill_cmd,
        load_new_cmd,
        resume_cmd,
        record_cmd,
        check_cmd,
        screen_cmd,
        gate_cmd,
    ):
        quality_cmd.add_argument(
            "--critical",
            nargs="+",
            required=quality_cmd is gate_cmd,
            help="columns that must be filled and unique together",
        )
        quality_cmd.add_argument(
            "--numeric", nargs="*", help="columns that must not be negative"
        )
        quality_cmd.add_argument(
            "--date-columns", nargs="*", default=(), help="columns that must hold dates"
        )
        quality_cmd.add_argument(
            "--date-format",
            help="for dates that are not ISO: a Spark datetime pattern, or 'guess'",
        )
        quality_cmd.add_argument(
            "--threshold",
            type=float,
            default=DEFAULT_THRESHOLD,
            help="least share of valid rows",
        )
    gate_cmd.add_argument("table", help="file or folder to check")
    gate_cmd.add_argument(
        "--csv", action="store_true", help="the table is CSV and not Parquet"
    )
    load_new_cmd.add_argument(
        "--settled-before",
        type=date.fromisoformat,
        help="loads of earlier dates become final",
    )
    apply_updates_cmd.add_argument(
        "--refused",
        help="folder to which the refused batches are added, instead of printed",
    )
    query_cmd.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_cmd.add_argument("--output", help="new folder for the result as Parquet")
    return parser


def _open_warehouse(spark: SparkSession, arguments: Arguments) -> Warehouse:
    if arguments.warehouse.startswith("jdbc:"):
        return Warehouse.in_database(
            spark, arguments.warehouse, _read_credentials(), arguments.wide
        )
    return Warehouse.on_parquet(
        spark, arguments.warehouse, arguments.namespace, arguments.wide
    )


def _read_credentials() -> dict[str, str]:
    return {
        name: os.environ[env_var]
        for name, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }


def _build_declaration_spec(arguments: Arguments) -> QualitySpec:
    """Build a quality spec from the default declaration rules and any CLI overrides."""
    return QualitySpec(
        arguments.critical or DECLARATION_RULES.critical,
        DECLARATION_RULES.numeric if arguments.numeric is None else arguments.numeric,
        arguments.date_columns,
        arguments.threshold,
        (
            dict.fromkeys(arguments.date_columns, arguments.date_format)
            if arguments.date_format
            else {}
        ),
    )


def _print_rows(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame (at most one row per run date), print it as JSON lines and return the rows."""
    rows = [row.asDict() for row in sorted(df.collect())]
    for row in rows:
        _print_row(row)
    return rows


def _print_row(row: dict) -> None:
    print(json.dumps(row, default=str, ensure_ascii=False))
