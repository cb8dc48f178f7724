"""Queries that replay stored data through the streaming jobs, restarting them between micro-batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.operators.deliveries import DUE_AFTER, with_snapshot_totals
from wattledger.queries.sandbox import Sandbox, split_into_micro_batches
from wattledger.schema import DELIVERY, RUN_DATE
from wattledger.sources import tables
from wattledger.streaming.extract import extract_landed_files
from wattledger.streaming.failures import track_stage_failures
from wattledger.streaming.incremental import load_new_snapshots
from wattledger.streaming.indicators import track_category_kpis
from wattledger.streaming.quality import track_quality
from wattledger.streaming.updates import apply_update_stream, with_version_columns


def incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load lake snapshots as new files are detected, then return the summary table."""
    sandbox = Sandbox(spark, data_dir)
    lake = sandbox.empty_lake()
    warehouse = sandbox.warehouse()
    for batch_df in split_into_micro_batches(tables.declarations(spark, data_dir)):
        lake.append(batch_df)
        load_new_snapshots(lake, warehouse, sandbox.path("checkpoint"))
    return warehouse.summary.read()


def stream_extract_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract deliveries as new files are detected, then report the lake's snapshot totals for each date."""
    sandbox = Sandbox(spark, data_dir)
    lake = sandbox.empty_lake()
    archive = tables.source_files(spark, data_dir)
    is_late = F.col("landed_at") > F.col(RUN_DATE).cast("timestamp_ntz") + F.lit(
        DUE_AFTER
    )
    for files in (archive.filter(~is_late), archive.filter(is_late)):
        extractions = extract_landed_files(
            sandbox.landing_zone(files), lake, sandbox.path("checkpoint")
        )
    deliveries = extractions.select(
        RUN_DATE, DELIVERY, "n_files", (F.size("problems") == 0).alias("accepted")
    )
    return with_snapshot_totals(deliveries, lake.read())


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each snapshot's quality gate result, detecting duplicates across micro-batches."""
    sandbox = Sandbox(spark, data_dir)
    job = partial(
        track_quality,
        path=sandbox.path("verdicts"),
        checkpoint=sandbox.path("checkpoint"),
    )
    return sandbox.replay(tables.declarations(spark, data_dir), job)


def stream_category_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each snapshot's category KPIs as its rows arrive."""
    sandbox = Sandbox(spark, data_dir)
    job = partial(
        track_category_kpis,
        path=sandbox.path("kpis"),
        checkpoint=sandbox.path("checkpoint"),
    )
    return sandbox.replay(tables.declarations(spark, data_dir), job)


def stream_category_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of updates and return the category table with each row's last update ID."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.category_table(with_version_columns())
    paths = (sandbox.path("quarantine"), sandbox.path("checkpoint"))
    sandbox.replay(
        tables.category_updates(spark, data_dir),
        lambda df: apply_update_stream(df, table, *paths),
    )
    return table.read().drop("last_sent_at")


def stream_stage_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts and failures per stage and five-minute window, alerting on failure rates above 20%."""
    sandbox = Sandbox(spark, data_dir)
    job = partial(
        track_stage_failures,
        path=sandbox.path("windows"),
        checkpoint=sandbox.path("checkpoint"),
    )
    return sandbox.replay(tables.stage_log(spark, data_dir), job)
