"""Tests for upserts, constraints and recovery on Parquet and an embedded database, and for the catalog view."""

from __future__ import annotations

import os
import re
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from tests.builders import DAY_1, DAY_2, DAY_3, INF, NAN, get_parquet_mtimes, table
from tests.comparison import assert_same_rows, connect_duckdb
from wattledger.operators.constraints import ConstraintViolation, cast_to_table_schema
from wattledger.operators.upsert import upsert_by_key, upsert_columns
from wattledger.queries.runs_sql import BACKFILL, BACKFILLED_SUMMARIES
from wattledger.queries.sandbox import Sandbox
from wattledger.queries.warehouse import database_warehouse_refresh
from wattledger.queries.warehouse_sql import LATEST_TOP_CONSUMERS
from wattledger.schema import CATEGORY_TABLE, RUN_DATE, STORED_CATEGORY, TableSpec
from wattledger.sources.database_table import DatabaseTable
from wattledger.sources.dialects import PostgresDialect
from wattledger.sources.lake import DatePartitionedFolder
from wattledger.sources.parquet_table import ParquetTable
from wattledger.sources.warehouse import ObjectNames, Warehouse, init_database_warehouse
from wattledger.streaming.updates import with_version_columns

NULLABLE_SCHEMA = f"{RUN_DATE} date, {STORED_CATEGORY} string, " + ", ".join(
    f"{n} double" for n in CATEGORY_TABLE.values
)


def figures(spark, *rows):
    """Build a category DataFrame from (date, label, count[, value]) tuples, where value fills all other metrics."""
    return table(
        spark,
        [
            (day, label, count, *(rest or [1.0]) * 4)
            for day, label, count, *rest in rows
        ],
        NULLABLE_SCHEMA,
    )


def counts(target):
    return target.read().select(RUN_DATE, STORED_CATEGORY, "nb_declarations")


@pytest.fixture
def database_url(spark):
    with Sandbox(spark, data_dir="").embedded_database() as url:
        yield url


@pytest.fixture(params=["parquet", "database"])
def open_warehouse(request, spark, tmp_path):
    if request.param == "parquet":
        return lambda **options: Warehouse.on_parquet(spark, str(tmp_path), **options)
    return lambda **options: Warehouse.in_database(
        spark, request.getfixturevalue("database_url"), **options
    )


_KEYED_ROWS = st.dictionaries(
    st.integers(0, 6), st.tuples(*[st.none() | st.integers(0, 9)] * 2)
)


@hypothesis_settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(_KEYED_ROWS, _KEYED_ROWS)
def test_upsert_is_idempotent_and_matches_dict_update(spark, existing, incoming):
    target_df = table(
        spark, [(k, *values) for k, values in existing.items()], "k int, a int, b int"
    )
    updates_df = table(
        spark, [(k, *values) for k, values in incoming.items()], target_df.schema
    )
    full_upsert_df = upsert_by_key(
        upsert_by_key(target_df, updates_df, ["k"]), updates_df, ["k"]
    )
    assert_same_rows(
        full_upsert_df, [(k, *values) for k, values in (existing | incoming).items()]
    )
    partial_upsert_df = upsert_columns(
        upsert_columns(target_df, updates_df, ["k"], ["a"]), updates_df, ["k"], ["a"]
    )
    assert_same_rows(
        partial_upsert_df,
        [
            (k, values[0], existing.get(k, (None, None))[1])
            for k, values in (existing | incoming).items()
        ],
    )


def test_upsert_preserves_other_rows_of_same_date_and_is_idempotent(
    spark, open_warehouse
):
    target = open_warehouse().category
    assert target.read().isEmpty()
    target.upsert(figures(spark, (DAY_1, "A", 1), (DAY_2, "A", 1), (DAY_2, "B", 2)))
    for _ in range(2):
        target.upsert(figures(spark, (DAY_2, "A", 9.9), (DAY_2, "A ", -3.9)))
        assert_same_rows(
            counts(target),
            [(DAY_1, "A", 1), (DAY_2, "A", 9), (DAY_2, "B", 2), (DAY_2, "A ", -3)],
        )
    assert target.read([DAY_1, DAY_3]).count() == 1


def test_restore_overwrites_or_clears_given_dates(spark, open_warehouse):
    target = open_warehouse().category
    target.upsert(figures(spark, (DAY_1, "A", 1), (DAY_2, "A", 2), (DAY_3, "A", 3)))
    target.restore(
        cast_to_table_schema(figures(spark, (DAY_1, "B", 4)), CATEGORY_TABLE),
        [DAY_1, DAY_2],
    )
    assert_same_rows(counts(target), [(DAY_1, "B", 4), (DAY_3, "A", 3)])


def test_partial_upsert_preserves_unlisted_columns_and_writes_nulls(
    spark, open_warehouse
):
    summary = open_warehouse().summary
    schema = f"{RUN_DATE} date, top_category string, quality_ratio double"
    summary.upsert(
        table(spark, [(DAY_1, "A", 0.97)], schema), ["top_category", "quality_ratio"]
    )
    summary.upsert(
        table(spark, [(DAY_1, None, 0.1), (DAY_2, "B", 0.1)], schema), ["top_category"]
    )
    actual_df = summary.read().select(RUN_DATE, "top_category", "quality_ratio")
    assert_same_rows(actual_df, [(DAY_1, None, Decimal("0.9700")), (DAY_2, "B", None)])


@pytest.mark.parametrize(
    ("row", "problem"),
    [
        ((None, "B", 1), "null_key"),
        ((DAY_1, None, 1), "null_key"),
        ((DAY_1, "A", 2), "repeated_key"),
        ((DAY_1, "x" * 256, 1), "too_long"),
        ((DAY_1, "B", 2.0**31), "out_of_range"),
        ((DAY_1, "B", 1, 1e13), "out_of_range"),
        ((DAY_1, "B", NAN), "out_of_range"),
        ((DAY_1, "B", 1, INF), "out_of_range"),
    ],
)
def test_constraint_violation_rejects_entire_upsert(
    spark, open_warehouse, row, problem
):
    target = open_warehouse().category
    with pytest.raises(ConstraintViolation, match=problem):
        target.upsert(figures(spark, (DAY_1, "A", 1), row))
    assert target.read().isEmpty()


def test_wide_numeric_types_accept_larger_totals(spark, open_warehouse):
    target = open_warehouse(wide=True).category
    target.upsert(figures(spark, (DAY_1, "A", 2.0**40, 1e18)))
    assert target.read().select("nb_declarations", "total_consumption").first() == (
        2**40,
        10**18,
    )


def test_upsert_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    target = ParquetTable(spark, str(tmp_path), CATEGORY_TABLE)
    target.upsert(figures(spark, (DAY_1, "A", 1), (DAY_2, "A", 1)))
    mtimes_before = get_parquet_mtimes(tmp_path / f"{RUN_DATE}={DAY_1}")
    target.upsert(figures(spark, (DAY_2, "B", 1)))
    assert (
        mtimes_before
        and get_parquet_mtimes(tmp_path / f"{RUN_DATE}={DAY_1}") == mtimes_before
    )
    assert not get_parquet_mtimes(tmp_path / "_staged")


def test_failure_during_partition_swap_loses_no_rows(spark, tmp_path, monkeypatch):
    target = ParquetTable(spark, str(tmp_path), CATEGORY_TABLE)
    target.upsert(figures(spark, (DAY_1, "A", 1), (DAY_1, "B", 2)))

    def truncate_partition_then_fail(folder, _df):
        folder.write_empty([DAY_1])
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DatePartitionedFolder, "write", truncate_partition_then_fail)
        target.upsert(figures(spark, (DAY_1, "B", 3)))
    reopened = ParquetTable(spark, str(tmp_path), CATEGORY_TABLE)
    mtimes_before = get_parquet_mtimes(tmp_path)
    assert_same_rows(counts(reopened), [(DAY_1, "A", 1), (DAY_1, "B", 3)])
    assert get_parquet_mtimes(tmp_path) == mtimes_before
    reopened.upsert(figures(spark, (DAY_1, "B", 4)))
    assert_same_rows(counts(reopened), [(DAY_1, "A", 1), (DAY_1, "B", 4)])


def test_rejected_merge_rolls_back_and_drops_staging_tables(spark, database_url):
    target = DatabaseTable(spark, database_url, CATEGORY_TABLE)
    target.upsert(figures(spark, (DAY_1, "A", 1)))
    connection = spark._jvm.java.sql.DriverManager.getConnection(database_url)
    connection.createStatement().executeUpdate(
        'ALTER TABLE "category_history" ADD CHECK ("nb_declarations" < 100)'
    )
    connection.close()
    with pytest.raises(Py4JJavaError):
        target.upsert(
            figures(spark, (DAY_1, "A", 2), (DAY_1, "B", 3), (DAY_1, "C", 100))
        )
    assert_same_rows(counts(target), [(DAY_1, "A", 1)])
    table_names_df = spark.read.jdbc(
        database_url, "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') t"
    )
    assert_same_rows(table_names_df, [("category_history",)])


def test_merge_deduplicates_rows_from_retried_task(spark, database_url, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, *args, **kwargs):
        for _ in range(2):
            original_jdbc(writer.mode("append"), *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    target = DatabaseTable(spark, database_url, CATEGORY_TABLE)
    target.upsert(figures(spark, (DAY_1, "A", 1), (DAY_1, "A ", 1)))
    assert_same_rows(counts(target), [(DAY_1, "A", 1), (DAY_1, "A ", 1)])


def test_postgres_merge_statements_using_duckdb_as_stand_in():
    dialect = PostgresDialect(CATEGORY_TABLE)
    connection = duckdb.connect()
    connection.execute(dialect.create_table("stored"))
    connection.execute(
        f"INSERT INTO stored VALUES ('{DAY_1}', 'A', 1, 5, 5, 5, 5), ('{DAY_1}', 'B', 2, 5, 5, 5, 5)"
    )
    connection.execute(
        f"CREATE TABLE sent ({RUN_DATE} DATE, {STORED_CATEGORY} TEXT, nb_declarations INT)"
    )
    connection.execute(
        f"INSERT INTO sent VALUES ('{DAY_1}', 'A', NULL), ('{DAY_1}', 'C', 3), ('{DAY_1}', 'C', 3)"
    )
    for statement in dialect.merge("stored", "sent", "spare", ["nb_declarations"]):
        connection.execute(statement)
    result = connection.execute(
        f"SELECT {STORED_CATEGORY}, nb_declarations, avg_consumption FROM stored ORDER BY 1"
    )
    assert result.fetchall() == [("A", None, 5), ("B", 2, 5), ("C", 3, None)]


def test_postgres_ddl_has_no_spark_type_names():
    assert '"last_sent_at" TIMESTAMP, "last_update_id" BIGINT' in PostgresDialect(
        with_version_columns()
    ).create_table("stored")


@pytest.mark.parametrize("store", ["parquet", "database"])
def test_upsert_and_restore_on_table_without_run_date(
    spark, tmp_path, database_url, store
):
    schema = StructType.fromDDL(
        "site bigint, name string, share double, seen timestamp_ntz"
    )
    spec = TableSpec("sites", schema, ("site",), max_text_length=None)
    noon = datetime(2025, 3, 1, 12)
    table_cls, location = (
        (ParquetTable, str(tmp_path))
        if store == "parquet"
        else (DatabaseTable, database_url)
    )
    target = table_cls(spark, location, spec)
    target.upsert(
        table(spark, [(-1, "a", 0.5, noon), (2**40, "b", None, None)], schema)
    )
    target.upsert(
        table(spark, [(-1, "c", 0.1, None), (3, "d", 0.1, None)], schema), ["name"]
    )
    assert_same_rows(
        target.read(),
        [(-1, "c", 0.5, noon), (2**40, "b", None, None), (3, "d", None, None)],
    )
    target.restore(table(spark, [(4, "e", 1.0, noon)], schema))
    assert_same_rows(target.read(), [(4, "e", 1.0, noon)])
    assert '"name" TEXT, "share" DOUBLE PRECISION' in PostgresDialect(
        spec
    ).create_table("sites")


def test_reinitializing_database_replaces_view_and_preserves_rows(spark, database_url):
    names = ObjectNames("figures", "days", "top five")
    target = init_database_warehouse(spark, database_url, names=names).category
    tied_rows = [(DAY_2, label, 1) for label in ("b", "a ", "a\t", "a", "B", "c")]
    target.upsert(figures(spark, (DAY_1, "old", 1, 9.0), *tied_rows))
    target.replace_view(names.view, 'SELECT * FROM "figures"')
    init_database_warehouse(spark, database_url, names=names)
    assert [row[0] for row in target.read_view(names.view).collect()] == [
        "B",
        "a",
        "a\t",
        "a ",
        "b",
    ]
    assert target.read().count() == 7


def test_unsupported_database_is_named_in_error(spark):
    with pytest.raises(ValueError, match="mysql"):
        DatabaseTable(spark, "jdbc:mysql://example.invalid/figures", CATEGORY_TABLE)


def test_database_refresh_returns_same_top_five_as_backfill(spark, data_dir):
    connection = connect_duckdb(data_dir)
    for name, backfill_sql in (
        ("category_history", BACKFILL),
        ("summary_history", BACKFILLED_SUMMARIES),
    ):
        connection.execute(f"CREATE TABLE loaded_{name} AS {backfill_sql}")
        connection.execute(f"CREATE OR REPLACE VIEW {name} AS FROM loaded_{name}")
    expected_sql = f"""
        SELECT top.*, category_rows, (SELECT count(*) FROM summary_history),
            date_execution, rows_processed, quality_ratio
        FROM ({LATEST_TOP_CONSUMERS}) top,
            (SELECT count(*) AS category_rows, max(date_execution) AS date_execution FROM category_history)
            LEFT JOIN summary_history USING (date_execution)"""
    assert_same_rows(
        database_warehouse_refresh(spark, data_dir),
        connection.execute(expected_sql).fetchall(),
    )
