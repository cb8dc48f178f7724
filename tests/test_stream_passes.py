"""Tests that the streaming jobs avoid redundant scans of their input."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest

from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    NAN,
    make_declaration,
    make_distinct_declarations,
    table,
    write_table,
)
from tests.comparison import assert_same_rows
from tests.sessions import track_rows_read
from wattledger.schema import DECLARATIONS_SCHEMA, RUN_DATE
from wattledger.sources.lake import DatePartitionedFolder, Lake
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming import quality
from wattledger.streaming.incremental import load_new_snapshots
from wattledger.streaming.ledger import witnesses_in
from wattledger.streaming.quality import track_quality

N_ROWS = 1000


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def load(spark, tmp_path, lake):
    """A function that runs an incremental load from the lake and returns the summary table."""
    warehouse = Warehouse.on_parquet(spark, str(tmp_path / "warehouse"))

    def run(**options):
        load_new_snapshots(lake, warehouse, str(tmp_path / "state"), **options)
        return warehouse.summary.read().select(
            RUN_DATE, "top_category", "rows_processed"
        )

    return run


@pytest.fixture
def verdicts_after(spark, tmp_path, as_if_large):
    """A function that adds one input file, runs the streaming quality gate and returns its row counts."""

    def run(rows: list[tuple]):
        write_table(tmp_path / "arrivals" / f"{uuid.uuid4().hex}.parquet", rows)
        stream_df = spark.readStream.schema(DECLARATIONS_SCHEMA).parquet(
            str(tmp_path / "arrivals")
        )
        return track_quality(
            stream_df, str(tmp_path / "verdicts"), str(tmp_path / "state")
        ).drop("valid_ratio", "passed")

    return run


def test_streaming_gate_avoids_redundant_scans_for_new_and_known_dates(
    spark, verdicts_after
):
    with track_rows_read(spark) as first_run_reads:
        verdicts_after(make_distinct_declarations(N_ROWS))
    with track_rows_read(spark) as second_run_reads:
        quality_df = verdicts_after(
            make_distinct_declarations(N_ROWS, start=N_ROWS - 5)
        )
    assert_same_rows(quality_df, [(DAY_1, 2 * N_ROWS, 2 * N_ROWS - 10)])
    assert (
        N_ROWS <= sum(first_run_reads) < 5 * N_ROWS
        and N_ROWS <= sum(second_run_reads) < 8 * N_ROWS
    )


def test_streaming_gate_handles_empty_files_null_keys_and_mixed_new_and_known_dates(
    verdicts_after,
):
    edge_cases = [
        make_declaration(None),
        make_declaration(category=None),
        make_declaration(kwh=NAN),
        make_declaration(category=""),
    ]
    assert_same_rows(verdicts_after([]), [])
    assert_same_rows(
        verdicts_after([*edge_cases, make_declaration(), make_declaration(DAY_2)]),
        [(DAY_1, 4, 2), (DAY_2, 1, 1)],
    )
    next_batch = [*edge_cases, make_declaration(DAY_3), make_declaration(DAY_3)]
    assert_same_rows(
        verdicts_after(next_batch), [(DAY_1, 7, 1), (DAY_2, 1, 1), (DAY_3, 2, 0)]
    )


def test_partition_overwritten_mid_batch_counts_only_new_rows(
    spark, tmp_path, lake, monkeypatch
):
    def run():
        return track_quality(
            lake.watch(), str(tmp_path / "verdicts"), str(tmp_path / "state")
        )

    def overwrite_then_delegate(batch_df):
        lake.write(table(spark, make_distinct_declarations(3)))
        return witnesses_in(batch_df)

    lake.write(table(spark, make_distinct_declarations(2)))
    with monkeypatch.context() as patch:
        patch.setattr(quality, "witnesses_in", overwrite_then_delegate)
        run()
    assert_same_rows(run(), [(DAY_1, 3, 3, 1.0, True)])


def test_incremental_load_avoids_redundant_scans_and_journal_truncation(
    spark, lake, load, monkeypatch
):
    edge_cases = [
        make_declaration(category=None),
        make_declaration(kwh=NAN),
        make_declaration(),
    ]
    lake.append(
        table(
            spark,
            [*make_distinct_declarations(N_ROWS), *edge_cases, make_declaration(DAY_2)],
        )
    )
    with track_rows_read(spark) as rows_read:
        summary_df = load()
    assert_same_rows(
        summary_df, [(DAY_1, "Bureaux", N_ROWS + 2), (DAY_2, "Bureaux", 1)]
    )
    assert N_ROWS <= sum(rows_read) < 3 * N_ROWS

    truncated_dates = []
    original_write_empty = DatePartitionedFolder.write_empty

    def write_empty_spy(folder, dates):
        truncated_dates.extend(dates if "/journal/" in folder.folder.path else ())
        original_write_empty(folder, dates)

    monkeypatch.setattr(DatePartitionedFolder, "write_empty", write_empty_spy)
    lake.append(table(spark, [*edge_cases, make_declaration(DAY_2)]))
    assert_same_rows(load(), [(DAY_1, "Bureaux", N_ROWS + 4)])
    assert truncated_dates == [DAY_2, DAY_2]


def test_snapshot_overwritten_with_same_size_is_reloaded(lake, load):
    folder = lake.folder / f"{RUN_DATE}={DAY_1}"
    old_path = Path(folder.path, "old.parquet")
    new_path = Path(folder.path, "new.parquet")
    write_table(old_path, [make_declaration(category="A")[1:]], DECLARATIONS_SCHEMA[1:])
    original_size = folder.extent()
    assert_same_rows(load(), [(DAY_1, "A", 1)])
    old_path.unlink()
    write_table(new_path, [make_declaration(category="B")[1:]], DECLARATIONS_SCHEMA[1:])
    assert folder.extent() == original_size
    assert_same_rows(load(), [(DAY_1, "B", 1)])
