"""Queries that set up, load and inspect the warehouse."""

from __future__ import annotations

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.operators import history, run_dates, updates
from wattledger.operators.quality import DECLARATION_RULES, quality_verdicts
from wattledger.operators.stage_log import run_durations
from wattledger.plans.backfill import backfill
from wattledger.plans.load import Indicators, Load, load_whole_dates, record_run_figures
from wattledger.plans.updates import apply_batches, apply_columns
from wattledger.queries.sandbox import Sandbox
from wattledger.schema import CATEGORY_TABLE, RUN_DATE, SUMMARY_TABLE
from wattledger.sources import tables
from wattledger.sources.database_table import DatabaseTable
from wattledger.sources.literals import collect_to_literal_df
from wattledger.sources.scratch import materialize
from wattledger.sources.warehouse import (
    TOP_CONSUMERS_VIEW,
    catalog_name,
    init_database_warehouse,
    init_warehouse,
)


def warehouse_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize, seed and reinitialize a warehouse, then return the schemas and row counts of its tables and view."""
    sandbox = Sandbox(spark, data_dir)
    namespace = f"sandbox_{uuid.uuid4().hex}"
    warehouse = init_warehouse(spark, sandbox.path("warehouse"), namespace)
    try:
        warehouse.category.restore(tables.category_history(spark, data_dir))
        warehouse.summary.restore(tables.summary_history(spark, data_dir))
        init_warehouse(spark, sandbox.path("warehouse"), namespace)
        objects = {
            "category": CATEGORY_TABLE.name,
            "summary": SUMMARY_TABLE.name,
            "view": TOP_CONSUMERS_VIEW,
        }
        metadata_dfs = (
            _describe_table(kind, spark.table(catalog_name(namespace, name)))
            for kind, name in objects.items()
        )
        return materialize(reduce(DataFrame.union, metadata_dfs))
    finally:
        spark.sql(f"DROP NAMESPACE {namespace} CASCADE")


def load_category_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every snapshot's category KPIs, skipping the quality gate, and return the category table."""
    sandbox = Sandbox(spark, data_dir)
    declarations = tables.declarations(spark, data_dir)
    table, category_df = sandbox.together(
        sandbox.category_table, lambda: Indicators(declarations).category_rows()
    )
    load_whole_dates(Load(table, category_df))
    return table.read()


def load_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every snapshot's summary, skipping the quality gate, and return the summary table."""
    sandbox = Sandbox(spark, data_dir)
    declarations = tables.declarations(spark, data_dir)
    table, summary_df = sandbox.together(
        sandbox.summary_table, lambda: Indicators(declarations).summary_rows()
    )
    load_whole_dates(Load(table, summary_df))
    return table.read()


def summary_with_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the quality ratio and run duration, which a load never sets, and return the summary table."""
    table = Sandbox(spark, data_dir).summary_table()
    quality_results = quality_verdicts(
        tables.declarations(spark, data_dir), DECLARATION_RULES, [RUN_DATE]
    )
    record_run_figures(
        table, quality_results, run_durations(tables.stage_log(spark, data_dir))
    )
    return table.read()


def warehouse_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every violation of the category table's constraints in the pending updates."""
    return updates.list_violations(
        tables.category_updates(spark, data_dir), CATEGORY_TABLE
    )


def refused_update_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending batches that the warehouse would reject in full, with the number of keys each one blocks."""
    return updates.refused_batches(
        tables.category_updates(spark, data_dir), CATEGORY_TABLE
    )


def upsert_category_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending batches that have no constraint violations and return the category table."""
    table = Sandbox(spark, data_dir).category_table()
    apply_batches(table, tables.category_updates(spark, data_dir))
    return table.read()


def upsert_listed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only declaration counts and total consumption from the pending updates and return the category table."""
    table = Sandbox(spark, data_dir).category_table()
    apply_columns(
        table,
        tables.category_updates(spark, data_dir),
        ["nb_declarations", "total_consumption"],
    )
    return table.read()


def database_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same upsert as :func:`upsert_category_batches` against a relational database.

    This query uses an embedded database instead of a server, so executors must run in the driver
    process (local mode). On a cluster, pass a database server's JDBC URL to :class:`DatabaseTable`.
    """
    with Sandbox(spark, data_dir).embedded_database() as url:
        table = DatabaseTable(spark, url, CATEGORY_TABLE)
        table.upsert(tables.category_history(spark, data_dir))
        apply_batches(table, tables.category_updates(spark, data_dir))
        return materialize(table.read())


def database_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reinitialize a database warehouse that has an outdated view, backfill it, and return the top five consumers.

    Like :func:`database_upsert`, this query uses an embedded database instead of a server.
    """
    sandbox = Sandbox(spark, data_dir)
    with sandbox.embedded_database() as url:
        lake, _ = sandbox.together(
            sandbox.lake, partial(sandbox.outdated_database_warehouse, url)
        )
        warehouse = init_database_warehouse(spark, url)
        backfill(lake, warehouse)

        n_category_rows, latest_date = (
            warehouse.category.read().agg(F.count("*"), F.max(RUN_DATE)).first()
        )
        summaries = collect_to_literal_df(warehouse.summary.read())
        view_df = warehouse.category.read_view(TOP_CONSUMERS_VIEW).withColumn(
            RUN_DATE, F.lit(latest_date).cast("date")
        )
        ranking = history.latest_top_consumers(collect_to_literal_df(view_df)).select(
            "*",
            F.lit(n_category_rows).cast("long").alias("category_rows"),
            F.lit(summaries.count()).cast("long").alias("summary_rows"),
            F.lit(latest_date).cast("date").alias(RUN_DATE),
        )
        joined_df = run_dates.join_per_date(ranking, summaries, "left")
        return joined_df.select(*ranking.columns, "rows_processed", "quality_ratio")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all category table rows for the latest run date."""
    return run_dates.latest_snapshot(tables.category_history(spark, data_dir))


def latest_top_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most energy-intensive categories on the latest date, matching the warehouse view's rows."""
    return history.latest_top_consumers(tables.category_history(spark, data_dir))


def category_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's energy intensity rank and top-five streak for every stored date."""
    return history.rank_changes(tables.category_history(spark, data_dir))


def intensity_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored intensities that deviate by more than 25% from their category's average over the prior week."""
    return history.intensity_jumps(tables.category_history(spark, data_dir))


def warehouse_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored category table row by row against KPIs recomputed from the lake."""
    return history.reconcile(
        tables.category_history(spark, data_dir), tables.declarations(spark, data_dir)
    )


def warehouse_torn_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect partial loads by checking that the category and summary tables are consistent for each date."""
    return history.torn_loads(
        tables.category_history(spark, data_dir),
        tables.summary_history(spark, data_dir),
    )


def _describe_table(kind: str, rows: DataFrame) -> DataFrame:
    column_types = F.map_from_arrays(
        F.lit(rows.columns), F.lit([data_type for _, data_type in rows.dtypes])
    )
    return rows.agg(F.count("*").alias("n_rows")).select(
        F.lit(kind).alias("object_kind"),
        F.explode(column_types).alias("column_name", "data_type"),
        "n_rows",
    )
