"""Tests for the streaming jobs under restarts, batch replays and late or out-of-order data."""

from __future__ import annotations

import os
import uuid
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    NAN,
    to_csv_text,
    get_parquet_mtimes,
    make_declaration,
    write_delivery,
    make_distinct_declarations,
    table,
    write_table,
)
from tests.comparison import assert_same_rows
from tests.plain_csv import read_deliveries
from wattledger.operators.kpi import category_kpis, category_sums
from wattledger.operators.quality import DECLARATION_RULES, quality_verdicts
from wattledger.plans.extract import extract_dates, extraction_table
from wattledger.queries.streams import stream_extract_snapshots
from wattledger.schema import (
    CATEGORY_UPDATES_SCHEMA,
    DECLARATIONS_SCHEMA,
    RUN_DATE,
    SITE,
    STAGE_LOG_SCHEMA,
    STORED_CATEGORY,
)
from wattledger.sources.lake import Lake
from wattledger.sources.landing import LandingZone
from wattledger.sources.parquet_table import ParquetTable
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming.extract import extract_landed_files
from wattledger.streaming.failures import track_stage_failures
from wattledger.streaming.incremental import load_new_snapshots
from wattledger.streaming.indicators import track_category_kpis
from wattledger.streaming.ledger import StateStore
from wattledger.streaming.quality import track_quality
from wattledger.streaming.updates import apply_update_stream, with_version_columns


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lac gelé"))


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


@pytest.fixture
def with_replay(monkeypatch):
    """Run a job, fail its first micro-batch after processing but before the commit, then rerun the job."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def register_failing_handler(writer, handler):
        def process_then_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise OSError("stopped before the commit")

        return original_foreach_batch(writer, process_then_fail)

    def run(job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped before the commit"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", register_failing_handler)
            job()
        return job()

    return run


def append_snapshot_files(lake: Lake, rows: list[tuple]) -> None:
    """Append the rows to the lake, writing one new file per date partition."""
    for day in {row[0] for row in rows}:
        path = Path(
            lake.folder.path, f"{RUN_DATE}={day}", f"{uuid.uuid4().hex}.parquet"
        )
        write_table(
            path, [row[1:] for row in rows if row[0] == day], DECLARATIONS_SCHEMA[1:]
        )


def test_replay_loads_latest_version_of_overwritten_snapshot(
    spark, tmp_path, lake, checkpoint, with_replay
):
    warehouse = Warehouse.on_parquet(spark, str(tmp_path / "warehouse"))
    row_counts = iter([2, 5])

    def overwrite_and_load():
        lake.write(table(spark, make_distinct_declarations(next(row_counts))))
        load_new_snapshots(lake, warehouse, checkpoint)

    load_new_snapshots(lake, warehouse, checkpoint)
    with_replay(overwrite_and_load)
    assert warehouse.summary.read().first().rows_processed == 5


def test_incremental_load_does_not_roll_back_rows_it_never_wrote(
    spark, tmp_path, lake, checkpoint
):
    warehouse = Warehouse.on_parquet(spark, str(tmp_path / "warehouse"))
    append_snapshot_files(lake, [make_declaration(count=-1)])
    load_new_snapshots(lake, warehouse, checkpoint)
    warehouse.summary.upsert(
        table(spark, [(DAY_1, 7)], f"{RUN_DATE} date, rows_processed int"),
        ["rows_processed"],
    )
    append_snapshot_files(lake, [make_declaration(count=-2)])
    load_new_snapshots(lake, warehouse, checkpoint)
    assert warehouse.summary.read().first().rows_processed == 7


def test_rollback_preserves_external_writes_and_detects_emptied_snapshot(
    spark, tmp_path, lake, checkpoint
):
    warehouse = Warehouse.on_parquet(spark, str(tmp_path / "warehouse"))
    append_snapshot_files(
        lake,
        [
            make_declaration(day, category=label)
            for day in (DAY_1, DAY_2, DAY_3)
            for label in "AB"
        ],
    )
    load_new_snapshots(lake, warehouse, checkpoint)
    schema = f"{RUN_DATE} date, {STORED_CATEGORY} string, nb_declarations int"
    warehouse.category.upsert(
        table(spark, [(DAY_1, "A", 7), (DAY_1, "Added", 8)], schema),
        ["nb_declarations"],
    )
    warehouse.summary.upsert(
        table(spark, [(DAY_1, 60)], f"{RUN_DATE} date, run_duration_s int"),
        ["run_duration_s"],
    )

    lake.write(
        table(
            spark,
            [make_declaration(DAY_1, count=-1), make_declaration(DAY_3, category="B")],
        )
    )
    lake.write_empty([DAY_2])
    load_new_snapshots(lake, warehouse, checkpoint, settled_before=DAY_4)
    category_df = warehouse.category.read().select(
        RUN_DATE, STORED_CATEGORY, "nb_declarations"
    )
    assert_same_rows(
        category_df, [(DAY_1, "A", 7), (DAY_1, "Added", 8), (DAY_3, "B", 1)]
    )
    summary_df = warehouse.summary.read().select(
        RUN_DATE, "rows_processed", "run_duration_s"
    )
    assert_same_rows(summary_df, [(DAY_1, None, 60), (DAY_3, 1, None)])
    assert spark.read.parquet(f"{checkpoint}/journal/category_history").isEmpty()


def test_zero_byte_file_is_detected_as_late_file_and_as_redelivery(
    spark, tmp_path, lake, checkpoint
):
    landing = LandingZone(spark, str(tmp_path / "landing"))
    for day in (DAY_1, DAY_2, DAY_3):
        write_delivery(
            landing, day, {"a.csv": to_csv_text(make_distinct_declarations(3))}
        )
    extract_landed_files(landing, lake, checkpoint)
    write_delivery(landing, DAY_1, {"late.csv": ""})
    write_delivery(landing, DAY_2, {"a.csv": ""}, number=2)
    restarted_df = extract_landed_files(landing, lake, checkpoint)
    single_run_df = extract_landed_files(
        landing,
        Lake(spark, str(tmp_path / "other")),
        str(tmp_path / "other-checkpoint"),
    )
    assert_same_rows(restarted_df, single_run_df)
    expected = [
        (DAY_1, 1, 2, ["bad_header"]),
        (DAY_2, 2, 1, ["bad_header"]),
        (DAY_3, 1, 1, []),
    ]
    assert_same_rows(restarted_df.select(restarted_df.columns[:4]), expected)
    assert lake.read().count() == 3


def test_streaming_results_match_batch_after_partition_overwrite(
    spark, tmp_path, lake, checkpoint, as_if_large
):
    def assert_matches_batch():
        quality_df = track_quality(
            lake.watch(files_per_batch=1), str(tmp_path / "verdicts"), checkpoint
        )
        assert_same_rows(
            quality_df, quality_verdicts(lake.read(), DECLARATION_RULES, [RUN_DATE])
        )
        kpis_df = track_category_kpis(lake.watch(), str(tmp_path / "kpis"), checkpoint)
        assert_same_rows(kpis_df, category_kpis(category_sums(lake.read())))

    for start in (0, 2, 4):
        append_snapshot_files(
            lake, make_distinct_declarations(3, start, category="Old")
        )
    append_snapshot_files(lake, [make_declaration(DAY_2)])
    assert_matches_batch()
    lake.write(table(spark, make_distinct_declarations(4)).coalesce(1))
    lake.write_empty([DAY_2])
    assert_matches_batch()


def test_lake_reflects_late_malformed_and_redelivered_files(
    spark, tmp_path, lake, checkpoint, with_replay
):
    landing = LandingZone(spark, str(tmp_path / "landing"))

    def ingest_and_get_sites(file_name, text, delivery_number, run=lambda job: job()):
        write_delivery(landing, DAY_1, {file_name: text}, delivery_number)
        run(lambda: extract_landed_files(landing, lake, checkpoint))
        return sorted(row[SITE] for row in lake.read().collect())

    assert ingest_and_get_sites(
        "a.csv", to_csv_text([make_declaration(site=1)]), 2
    ) == [1]
    assert ingest_and_get_sites(
        "late.csv", to_csv_text([make_declaration(site=2)]), 2, with_replay
    ) == [1, 2]
    assert ingest_and_get_sites(
        "older.csv", to_csv_text([make_declaration(site=3)]), 1
    ) == [1, 2]
    assert ingest_and_get_sites("faulty.csv", 'site_id\n"4', 2) == []
    assert ingest_and_get_sites(
        "a.csv", to_csv_text([make_declaration(site=5)]), 3
    ) == [5]


def test_late_file_is_parsed_incrementally_unless_its_mtime_is_older(
    spark, tmp_path, lake, checkpoint
):
    landing = LandingZone(spark, str(tmp_path / "landing"))
    batch_lake = Lake(spark, str(tmp_path / "other"))

    def ingest_and_get_mtimes(file_name: str, text: str, mtime: int) -> dict[str, int]:
        write_delivery(landing, DAY_1, {file_name: text})
        os.utime(Path(landing.delivery_path(DAY_1, 1), file_name), (mtime, mtime))
        streamed_df = extract_landed_files(landing, lake, checkpoint)
        assert_same_rows(
            streamed_df, extraction_table(spark, extract_dates(landing, batch_lake))
        )
        assert_same_rows(lake.read(), batch_lake.read())
        return get_parquet_mtimes(lake.folder.path)

    initial_mtimes = ingest_and_get_mtimes(
        "a.csv", to_csv_text(make_distinct_declarations(3)), 2_000
    )
    assert (
        initial_mtimes.items()
        < ingest_and_get_mtimes("b.csv", "site_id,zone\n7,H1\n", 3_000).items()
    )
    assert "zone" in lake.snapshot(DAY_1).columns
    assert initial_mtimes.keys().isdisjoint(
        ingest_and_get_mtimes("c.csv", to_csv_text([make_declaration(site=8)]), 1_000)
    )


def test_streaming_extraction_matches_reference_parser(spark, data_dir):
    def make_expected_row(day, number, files):
        accepted = all(file.status == "ok" for file in files)
        kwh = [
            values[6] or 0.0
            for file in files
            for values in file.declarations()
            if accepted
        ]
        return day, number, len(files), accepted, len(kwh), sum(kwh, 0.0)

    expected = {
        day: make_expected_row(day, number, files)
        for (day, number), files in read_deliveries(data_dir).items()
    }
    assert_same_rows(stream_extract_snapshots(spark, data_dir), expected.values())


def test_late_duplicate_invalidates_earlier_row_only_once(
    tmp_path, lake, checkpoint, with_replay
):
    def run():
        return track_quality(lake.watch(), str(tmp_path / "verdicts"), checkpoint).drop(
            "valid_ratio"
        )

    append_snapshot_files(
        lake, [*make_distinct_declarations(3), make_declaration(DAY_2)]
    )
    assert_same_rows(run(), [(DAY_1, 3, 3, True), (DAY_2, 1, 1, True)])
    append_snapshot_files(
        lake, [*make_distinct_declarations(2, start=2), make_declaration(count=NAN)]
    )
    assert_same_rows(with_replay(run), [(DAY_1, 6, 3, False), (DAY_2, 1, 1, True)])
    append_snapshot_files(
        lake,
        make_distinct_declarations(2, start=1) + make_distinct_declarations(1, start=1),
    )
    assert_same_rows(run(), [(DAY_1, 9, 2, False), (DAY_2, 1, 1, True)])


def test_streaming_kpis_round_only_final_totals(
    tmp_path, lake, checkpoint, with_replay
):
    def run():
        return track_category_kpis(
            lake.watch(), str(tmp_path / "kpis"), checkpoint
        ).drop(RUN_DATE)

    append_snapshot_files(
        lake,
        [make_declaration(surface=1, kwh=0.004), make_declaration(category="x" * 300)],
    )
    run()
    append_snapshot_files(lake, [make_declaration(surface=1, kwh=0.004)])
    expected = [
        ("Bureaux", 2.0, 2.0, 0.01, 0.0, 0.0),
        ("x" * 300, 1.0, 100.0, 1000.0, 1000.0, 10.0),
    ]
    assert_same_rows(with_replay(run), expected)


def test_state_store_compacts_segments_and_keeps_each_entry_once(spark, tmp_path):
    state_store = StateStore(
        spark, str(tmp_path), StructType.fromDDL(f"{RUN_DATE} date, entry int")
    )
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        with state_store.batch(batch_id, {DAY_1: None}) as state_batch:
            state_batch.append(table(spark, [(DAY_1, batch_id)], state_store.schema))
    assert sorted(row.entry for row in state_batch.entries().collect()) == list(
        range(7)
    )
    assert len(list((tmp_path / f"{RUN_DATE}={DAY_1}").iterdir())) == 3


def test_late_duplicate_attempt_is_counted_once(
    spark, tmp_path, checkpoint, with_replay
):
    def make_attempt(task_id, state, minute):
        return (
            task_id,
            1,
            DAY_1,
            "load",
            state,
            datetime(2025, 3, 2, 6, minute),
            None,
            10,
            None,
        )

    def run():
        log_df = spark.readStream.schema(STAGE_LOG_SCHEMA).parquet(
            str(tmp_path / "log")
        )
        return track_stage_failures(log_df, str(tmp_path / "windows"), checkpoint).drop(
            "stage"
        )

    write_table(
        tmp_path / "log/1.parquet",
        [make_attempt(0, "failed", 0), make_attempt(9, "running", 5)],
        STAGE_LOG_SCHEMA,
    )
    assert run().filter("alert").count() == 1
    late_attempts = [
        make_attempt(0, "failed", 0),
        *(make_attempt(task_id, "success", 4) for task_id in range(1, 5)),
    ]
    write_table(tmp_path / "log/2.parquet", late_attempts, STAGE_LOG_SCHEMA)
    expected = [
        (datetime(2025, 3, 2, 6, 0), 5, 1, 40, False),
        (datetime(2025, 3, 2, 6, 5), 1, 0, 0, False),
    ]
    assert_same_rows(with_replay(run), expected)


def test_late_update_does_not_overwrite_newer_update(
    spark, tmp_path, checkpoint, with_replay
):
    target = ParquetTable(spark, str(tmp_path / "table"), with_version_columns())

    def make_update(update_id, hour, category, metric_value):
        return (
            update_id,
            1,
            datetime(2025, 3, 2, hour),
            DAY_1,
            category,
            *[metric_value] * 5,
        )

    def run():
        updates_df = spark.readStream.schema(CATEGORY_UPDATES_SCHEMA).parquet(
            str(tmp_path / "updates")
        )
        apply_update_stream(
            updates_df, target, str(tmp_path / "quarantine"), checkpoint
        )

    write_table(
        tmp_path / "updates/1.parquet",
        [make_update(5, 12, "A", 1.005), make_update(6, 12, "B", 1.0)],
        CATEGORY_UPDATES_SCHEMA,
    )
    run()
    late_updates = [
        make_update(9, 11, "A", 2.0),
        make_update(4, 12, "A", 3.0),
        make_update(7, 12, "B", None),
        make_update(8, 13, "A", NAN),
    ]
    write_table(tmp_path / "updates/2.parquet", late_updates, CATEGORY_UPDATES_SCHEMA)
    with_replay(run)
    actual_df = target.read().select(
        STORED_CATEGORY, "total_consumption", "last_update_id"
    )
    assert_same_rows(actual_df, [("A", Decimal("1.01"), 5), ("B", None, 7)])
    (quarantined,) = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert quarantined.update_id == 8 and quarantined.reasons.startswith(
        "out_of_range:nb_declarations,"
    )
