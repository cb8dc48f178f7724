"""Tests for deliveries of many small files. The file contents are synthetic."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    DAY_1,
    DAY_2,
    to_csv_text,
    get_parquet_mtimes,
    write_delivery,
    make_distinct_declarations,
    table,
)
from wattledger.operators.csv_structure import TEXT
from wattledger.operators.run_dates import dates_in
from wattledger.plans.extract import extract_dates
from wattledger.schema import DELIVERY, RUN_DATE
from wattledger.settings import SHUFFLE_PARTITIONS
from wattledger.sources.csv_files import CsvFiles
from wattledger.sources.lake import Lake
from wattledger.sources.landing import LandingZone
from wattledger.streaming.extract import extract_landed_files


def test_small_files_are_compacted_into_few_snapshot_files(spark, tmp_path, settings):
    settings({"spark.sql.files.minPartitionNum": 2})
    landing = LandingZone(spark, str(tmp_path / "landing"))
    lake = Lake(spark, str(tmp_path / "lake"))
    write_delivery(
        landing,
        DAY_1,
        {
            f"{n}.csv": to_csv_text([row])
            for n, row in enumerate(make_distinct_declarations(400))
        },
    )
    (extraction,) = extract_dates(landing, lake)
    assert (extraction.n_files, extraction.rows_extracted) == (400, 400)
    assert len(get_parquet_mtimes(tmp_path / "lake")) <= 3


def test_restore_adds_one_file_per_archive_row(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path / "a b%20c"))
    deliveries = {
        (DAY_1, 1): ["", "a\n1\r", "a\n1\r"],
        (DAY_1, 2): ['﻿é\n"x\ny"'],
        (DAY_2, 1): ["b"],
    }
    rows = [
        (*delivery, text)
        for delivery, file_contents in deliveries.items()
        for text in file_contents
    ]
    for _ in range(2):
        landing.restore(
            table(spark, rows, f"{RUN_DATE} date, {DELIVERY} int, {TEXT} string")
        )
    assert landing.folder.names() == [f"{RUN_DATE}={day}" for day in (DAY_1, DAY_2)]
    for delivery, file_contents in deliveries.items():
        restored = [
            path.read_bytes()
            for path in Path(landing.delivery_path(*delivery)).rglob("*")
            if path.is_file()
        ]
        assert sorted(restored) == sorted(
            f"{text}\r\n".encode() for text in file_contents * 2
        )


def test_failed_restore_leaves_no_deliveries(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path))
    text = F.when(F.col("id") < 3, "a").otherwise(F.raise_error("unreadable archive"))
    archive_df = spark.range(0, 4, numPartitions=4).withColumns(
        {RUN_DATE: F.lit(DAY_1), DELIVERY: F.lit(1), TEXT: text}
    )
    with pytest.raises(Exception, match="unreadable archive"):
        landing.restore(archive_df)
    assert landing.dates() == []


def test_stream_collects_dates_in_few_tasks_and_lists_files_once(
    spark, tmp_path, settings
):
    settings({SHUFFLE_PARTITIONS: 2, "spark.sql.files.maxPartitionBytes": "1m"})
    landing = LandingZone(spark, str(tmp_path / "landing"))
    lake = Lake(spark, str(tmp_path / "lake"))
    for day in (DAY_1, DAY_2):
        write_delivery(
            landing,
            day,
            {
                f"{n}.csv": to_csv_text([row])
                for n, row in enumerate(make_distinct_declarations(10))
            },
        )
    partition_counts = []

    def dates_in_spy(batch_df):
        partition_counts.append(batch_df.rdd.getNumPartitions())
        return dates_in(batch_df)

    with (
        patch("wattledger.streaming.runner.dates_in", dates_in_spy),
        patch("wattledger.sources.landing.CsvFiles", wraps=CsvFiles) as csv_files_spy,
    ):
        extractions_df = extract_landed_files(
            landing, lake, str(tmp_path / "checkpoint")
        )
    assert [(row.n_files, row.rows_extracted) for row in extractions_df.collect()] == [
        (10, 10)
    ] * 2
    assert (partition_counts, csv_files_spy.call_count) == ([2], 1)
