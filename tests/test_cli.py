"""Tests for the command-line interface."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from tests.builders import (
    DAY_1,
    DAY_2,
    WORKED_EXAMPLE,
    to_csv_text,
    write_delivery,
    make_distinct_declarations,
    write_table,
)
from wattledger.cli import main
from wattledger.queries.sandbox import Sandbox
from wattledger.schema import CATEGORY_UPDATES_SCHEMA, STAGE_LOG_SCHEMA
from wattledger.sources.landing import LandingZone
from wattledger.sources.warehouse import Warehouse


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Seed the landing zone and return a CLI runner that expands ``@name`` to ``--name=<tmp_path>/name``."""
    landing = LandingZone(spark, str(tmp_path / "landing"))
    write_delivery(
        landing, DAY_1, {"a.csv": to_csv_text(make_distinct_declarations(3))}
    )
    write_delivery(landing, DAY_2, {"a.csv": to_csv_text(WORKED_EXAMPLE)})

    def run_command(command: str) -> tuple[int, list[dict]]:
        argv = [
            f"--{arg[1:]}={tmp_path / arg[1:]}" if arg[0] == "@" else arg
            for arg in command.split()
        ]
        return main(argv), [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


def test_daily_run_then_backfill_with_lower_threshold(spark, run):
    assert run("init @warehouse --namespace from_cli") == (0, [])
    exit_code, results = run(
        f"daily {DAY_1} {DAY_2} @landing @lake @warehouse @reports --namespace from_cli"
    )
    assert (exit_code, [result["failed_stage"] for result in results]) == (
        1,
        [None, "validate"],
    )
    assert spark.table("from_cli.latest_top_consumers").count() == 1
    assert (
        run(f"backfill {DAY_2} @lake @warehouse --namespace from_cli --threshold 0.3")[
            0
        ]
        == 0
    )
    assert spark.table("from_cli.latest_top_consumers").count() == 5


def test_incremental_jobs_load_jdbc_warehouse(spark, run):
    with Sandbox(spark, data_dir="").embedded_database() as url:
        for _ in range(2):
            assert run(f"init --warehouse {url}")[0] == 0
        assert [
            result["rows_extracted"]
            for result in run("extract-new @landing @lake @checkpoint")[1]
        ] == [3, 12]
        assert (
            run(f"load-new @lake --warehouse {url} @checkpoint --threshold 0.3")[0] == 0
        )
        view_df = spark.read.jdbc(url, '"latest_top_consumers"')
        assert [row[0] for row in view_df.collect()] == [
            "Bureaux",
            "Commerce",
            "Logistique",
            "École",
            "Santé",
        ]


def test_maintenance_commands_run_in_sequence(spark, run, tmp_path):
    write_table(tmp_path / "stage-log" / "log.parquet", [], STAGE_LOG_SCHEMA)
    assert run(f"extract {DAY_1} @landing @lake")[0] == 0
    exit_code, (result,) = run("resume @stage-log @lake @warehouse")
    assert (exit_code, result["outcome"], result["rows_processed"]) == (0, "loaded", 3)

    warehouse = Warehouse.on_parquet(spark, str(tmp_path / "warehouse"))
    assert run(f"record {DAY_1} @stage-log @lake @warehouse")[0] == 0
    assert warehouse.summary.read().first().quality_ratio == 1
    update = (1, 1, datetime(2025, 3, 3), DAY_1, "New", *[1.0] * 5)
    write_table(tmp_path / "updates" / "1.parquet", [update], CATEGORY_UPDATES_SCHEMA)
    assert run("apply-updates @updates @warehouse")[0] == 0
    assert warehouse.category.read().count() == 2
    assert run("screen @lake @screened")[0] == 0
    assert (
        spark.read.parquet(str(tmp_path / "screened" / "destination=clean")).count()
        == 3
    )


def test_apply_updates_reports_every_rejected_batch(spark, run, tmp_path):
    updates = [(n, n, datetime(2025, 3, 3), DAY_1, None, *[1.0] * 5) for n in range(25)]
    write_table(tmp_path / "updates" / "1.parquet", updates, CATEGORY_UPDATES_SCHEMA)
    exit_code, rejected_batches = run("apply-updates @updates @warehouse")
    assert (exit_code, sorted(batch["batch_id"] for batch in rejected_batches)) == (
        1,
        list(range(25)),
    )
    assert run("apply-updates @updates @warehouse @refused") == (1, [])
    assert spark.read.parquet(str(tmp_path / "refused")).count() == 25


def test_jobs_accept_custom_validation_columns(run):
    rule_args = "--critical site_id --numeric puissance --date-columns date_releve --date-format guess --threshold 0.8"
    exit_code, (result,) = run(
        f"daily {DAY_2} @landing @lake @warehouse @reports {rule_args}"
    )
    assert (exit_code, result["valid_rows"]) == (0, 10)
    exit_code, checks = run(f"check {DAY_1} {DAY_2} @lake {rule_args}")
    actual = [(check["status"], check["skipped_columns"]) for check in checks]
    assert (exit_code, actual) == (
        1,
        [("no_snapshot", None), ("passed", ["puissance"])],
    )


def test_quality_gate_validates_csv_file(run, tmp_path):
    command = f"gate {tmp_path}/landing/date_execution={DAY_2} --csv --critical"
    assert run(f"{command} site_id")[0] == 0
    exit_code, (result,) = run(
        f"{command} site_id --numeric surface_declaree --date-columns date_releve"
    )
    assert (exit_code, result["sign_rows"], result["date_rows"]) == (1, 1, 2)
    assert run(f"{command} absent") == (1, [])


def test_query_command_writes_result_to_parquet(spark, run, tmp_path, sample_dir):
    assert run(f"query latest_top_consumers --data {sample_dir} @output")[0] == 0
    assert spark.read.parquet(str(tmp_path / "output")).count() == 5
