"""End-to-end tests for extraction, backfill and the daily run. The malformed files are synthetic."""

from __future__ import annotations

import gzip
import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    DAY_1,
    DAY_2,
    HEADER,
    WORKED_EXAMPLE,
    to_csv_text,
    get_parquet_mtimes,
    make_declaration,
    write_delivery,
    make_distinct_declarations,
    table,
    write_table,
)
from tests.comparison import assert_same_rows, connect_duckdb
from tests.plain_csv import get_accepted_files_by_date, read_deliveries
from wattledger.operators.quality import DECLARATION_RULES
from wattledger.plans.daily import Locations, RunFailed, run_day, run_days
from wattledger.plans.extract import MAX_COLUMNS, extract_dates
from wattledger.queries.indicators_sql import KPI_SUMMARY
from wattledger.queries.runs import daily_run
from wattledger.queries.runs_sql import BACKFILL_OUTCOMES
from wattledger.schema import CRITICAL_COLUMNS, RUN_DATE, SITE, SURFACE
from wattledger.sources.lake import Lake
from wattledger.sources.landing import LandingZone
from wattledger.sources.warehouse import Warehouse


@pytest.fixture
def at(spark, tmp_path) -> Locations:
    root = tmp_path / "données 1"
    warehouse = Warehouse.on_parquet(spark, f"{root}/warehouse")
    return Locations(
        LandingZone(spark, f"{root}/landing"),
        Lake(spark, f"{root}/lake"),
        warehouse,
        f"{root}/reports",
    )


def read_reports(locations: Locations) -> list[dict]:
    return [
        json.loads(path.read_text())
        for path in sorted(Path(locations.reports).rglob("*.json"))
    ]


def test_worked_example_runs_end_to_end_and_is_idempotent(at):
    write_delivery(
        at.landing,
        DAY_1,
        {
            "a.csv": to_csv_text(WORKED_EXAMPLE[:3]),
            "b.csv": to_csv_text(WORKED_EXAMPLE[3:]),
        },
    )
    for _ in range(2):
        assert (
            run_day(DAY_1, at, replace(DECLARATION_RULES, threshold=0.3)).status
            == "SUCCESS"
        )
        assert read_reports(at) == [
            {
                "job": "daily_kpi",
                "execution_date": "2025-03-01",
                "status": "SUCCESS",
                "rows_extracted": 12,
                "rows_processed": 8,
                "nb_categories": 5,
                "total_consumption_kwh": 88699,
                "avg_consumption_kwh": 11212.38,
                "top_energy_category": "Bureaux",
            }
        ]
        assert [
            store.read().count()
            for store in (at.lake, at.warehouse.category, at.warehouse.summary)
        ] == [12, 5, 1]


def test_failed_quality_gate_keeps_snapshot_and_writes_no_outputs(at):
    write_delivery(at.landing, DAY_1, {"a.csv": to_csv_text(WORKED_EXAMPLE)})
    with pytest.raises(RunFailed, match="validate"):
        run_day(DAY_1, at)
    assert at.lake.snapshot(DAY_1).count() == 12
    assert (
        at.warehouse.category.read().isEmpty()
        and at.warehouse.summary.read().isEmpty()
        and not read_reports(at)
    )


def test_missing_delivery_fails_extraction(at):
    with pytest.raises(RunFailed, match="extract"):
        run_day(DAY_1, at)
    assert at.lake.dates() == []


def test_summary_overflow_also_blocks_category_load(at):
    write_delivery(
        at.landing,
        DAY_1,
        {
            "a.csv": to_csv_text(
                make_declaration(category=name, count=2**30) for name in "ab"
            )
        },
    )
    write_delivery(at.landing, DAY_2, {"a.csv": to_csv_text([make_declaration()])})
    assert_same_rows(
        run_days([DAY_1, DAY_2], at).select(RUN_DATE, "failed_stage"),
        [(DAY_1, "load"), (DAY_2, None)],
    )
    assert_same_rows(at.warehouse.category.read().select(RUN_DATE), [(DAY_2,)])
    assert [report["execution_date"] for report in read_reports(at)] == [str(DAY_2)]


def test_rerun_recovers_from_failure_between_upserts(at, monkeypatch):
    def raise_os_error(*_args, **_kwargs):
        raise OSError("stopped")

    write_delivery(
        at.landing, DAY_1, {"a.csv": to_csv_text(make_distinct_declarations(3))}
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(at.warehouse.summary, "read", raise_os_error)
        run_day(DAY_1, at)
    assert (
        at.warehouse.category.read().count(),
        at.warehouse.summary.read().count(),
    ) == (1, 0)
    run_day(DAY_1, at)
    assert (
        at.warehouse.category.read().count(),
        at.warehouse.summary.read().count(),
    ) == (1, 1)


def test_staged_summary_is_not_visible_if_category_upsert_fails(at, monkeypatch):
    def raise_os_error(*_args, **_kwargs):
        raise OSError("stopped")

    write_delivery(
        at.landing, DAY_1, {"a.csv": to_csv_text(make_distinct_declarations(3))}
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(at.warehouse.category, "read", raise_os_error)
        run_day(DAY_1, at)
    assert (
        at.warehouse.category.read().count(),
        at.warehouse.summary.read().count(),
    ) == (0, 0)
    run_day(DAY_1, at)
    assert (
        at.warehouse.category.read().count(),
        at.warehouse.summary.read().count(),
    ) == (1, 1)


def test_daily_run_matches_reference_parser_and_sql(spark, data_dir, tmp_path):
    accepted_files = get_accepted_files_by_date(data_dir)
    rows = [
        (day, *row)
        for day, files in accepted_files.items()
        for file in files
        for row in file.declarations()
    ]
    write_table(tmp_path / "declarations.parquet", rows)
    connection = connect_duckdb(tmp_path)
    outcomes = {
        row[0]: row[1] for row in connection.execute(BACKFILL_OUTCOMES).fetchall()
    }
    columns = "rows_processed, nb_categories, total_consumption_kwh, avg_consumption_kwh, top_energy_category"
    summary_rows = connection.execute(
        f"SELECT {RUN_DATE}, {columns} FROM ({KPI_SUMMARY})"
    ).fetchall()
    summaries = {day: metrics for day, *metrics in summary_rows}

    def build_expected_row(day: date) -> tuple:
        failed_stage = {"loaded": None, "no_categories": "kpi", "refused": "load"}.get(
            outcomes.get(day), "validate"
        )
        if day not in accepted_files:
            failed_stage = "extract"
        elif any(
            set(CRITICAL_COLUMNS) - set(file.names) for file in accepted_files[day]
        ):
            failed_stage = "validate"
        metrics = (0, 0, 0.0, 0.0, "N/A") if failed_stage else summaries[day]
        return (
            day,
            "FAILED" if failed_stage else "SUCCESS",
            failed_stage,
            sum(row[0] == day for row in rows),
            *metrics,
        )

    assert_same_rows(
        daily_run(spark, data_dir),
        map(build_expected_row, {day for day, _ in read_deliveries(data_dir)}),
    )


def test_rerun_uses_highest_delivery_number_and_overwrites_only_its_partition(at):
    write_delivery(
        at.landing, DAY_1, {"a.csv": to_csv_text(make_distinct_declarations(2))}
    )
    write_delivery(
        at.landing,
        DAY_2,
        {"a.csv": to_csv_text(make_distinct_declarations(3, surface=1.5))},
        number=9,
    )
    extract_dates(at.landing, at.lake)
    day_1_mtimes = get_parquet_mtimes(f"{at.lake.folder.path}/{RUN_DATE}={DAY_1}")
    assert (
        pq.read_metadata(next(iter(day_1_mtimes))).row_group(0).column(0).compression
        == "SNAPPY"
    )

    write_delivery(at.landing, DAY_2, {"a.csv": HEADER}, number="010")
    (extraction,) = extract_dates(at.landing, at.lake, [DAY_2])
    assert (extraction.delivery_no, extraction.accepted, extraction.rows_extracted) == (
        10,
        True,
        0,
    )
    assert at.lake.snapshot(DAY_2).isEmpty() and at.lake.read().count() == 2
    assert (
        get_parquet_mtimes(f"{at.lake.folder.path}/{RUN_DATE}={DAY_1}") == day_1_mtimes
    )


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        ('a\n"open', "unclosed_quote"),
        ("a,A\n", "bad_header"),
        ("", "bad_header"),
        ("a\n1,", "long_record"),
        (b"a\n\xe9", "bad_encoding"),
    ],
)
def test_malformed_file_rejects_delivery_and_keeps_existing_snapshot(
    spark, at, content, problem
):
    at.lake.write(table(spark, [make_declaration()]))
    write_delivery(
        at.landing,
        DAY_1,
        {"a.csv": to_csv_text(make_distinct_declarations(5)), "b.csv": content},
    )
    (extraction,) = extract_dates(at.landing, at.lake)
    assert (extraction.problems, extraction.n_files, extraction.rows_extracted) == (
        (problem,),
        2,
        0,
    )
    assert at.lake.read().count() == 1


def test_file_split_threshold_does_not_affect_extraction(
    spark, at, tmp_path, as_if_large
):
    valid_csv = (
        to_csv_text(make_distinct_declarations(25_000)) + '2020,"two\nlines"\n' * 9_001
    ).encode()
    long_record = b"," * 10 + b"\n"
    unclosed_quote = b'"never closed\n' + b"x\n" * 11_000
    latin1_line = b"\xe9\n"
    cases = [
        ("a.csv", valid_csv, ()),
        ("a.csv.gz", gzip.compress(valid_csv), ()),
        ("a.csv.gz", gzip.compress(b""), ("bad_header",)),
        ("a.csv", valid_csv + long_record, ("long_record",)),
        (
            "a.csv",
            b"a\n" + long_record + valid_csv + unclosed_quote,
            ("unclosed_quote",),
        ),
        (
            "a.csv",
            valid_csv + long_record + unclosed_quote + latin1_line,
            ("bad_encoding",),
        ),
        ("a.csv", valid_csv + b"\xc3", ("bad_encoding",)),
    ]
    for day_of_month, (name, content, _) in enumerate(cases, 1):
        write_delivery(at.landing, date(2025, 3, day_of_month), {name: content})
    split_landing = LandingZone(spark, at.landing.folder.path, whole_file_bytes=1)
    split_lake = Lake(spark, str(tmp_path / "other"))
    extractions = extract_dates(at.landing, at.lake)
    assert [(e.problems, e.rows_extracted) for e in extractions] == [
        (errors, 0 if errors else 34_001) for *_, errors in cases
    ]
    assert extract_dates(split_landing, split_lake) == extractions
    assert (
        split_lake.dates() == [DAY_1, DAY_2]
        and split_lake.read().exceptAll(at.lake.read()).isEmpty()
    )
    assert not get_parquet_mtimes(tmp_path / "other" / "_staged")


def test_headerless_delivery_is_rejected_for_too_many_columns(at):
    write_delivery(
        at.landing,
        DAY_1,
        {
            f"{n}.csv": ",".join(f"{n}.{m}" for m in range(MAX_COLUMNS))
            for n in range(3)
        },
    )
    (extraction,) = extract_dates(at.landing, at.lake)
    assert (extraction.problems, extraction.n_files) == (("too_many_columns",), 3)


def test_extra_columns_appear_only_in_their_own_snapshot(at):
    files = {
        "a.csv": "Code Zone,Site Id,N.1\nH1,7,x\n",
        "b.csv": "site_id,Date Execution\n8,today\n",
    }
    write_delivery(at.landing, DAY_1, files)
    write_delivery(at.landing, DAY_2, {"a.csv": "surface_declaree\n2\n"})
    extraction, _ = extract_dates(at.landing, at.lake)
    assert (extraction.missing_critical, extraction.extra_columns) == (
        CRITICAL_COLUMNS,
        ("code_zone", RUN_DATE, "n.1"),
    )
    assert_same_rows(
        at.lake.snapshot(DAY_1).select(SITE, "code_zone", "`n.1`", f"{RUN_DATE}_"),
        [(7, "H1", "x", None), (8, None, None, "today")],
    )
    assert at.lake.snapshot(DAY_2).columns == [SURFACE, RUN_DATE]
    assert_same_rows(at.lake.read().select(SURFACE), [(None,), (None,), (2.0,)])
