"""Tests for the catalog queries against their DuckDB reference SQL and on empty tables.

On small tables, query time is mostly Spark job scheduling overhead, so several queries run concurrently.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tests.sessions import LARGE_DATA_CONF, changed_settings
from wattledger.queries.catalog import all_queries, sql_of

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if sql_of(query)]

# These queries describe their input tables, so they return rows even when the inputs are empty.
EMPTY_INPUT_ROW_COUNTS = {"warehouse_init": 19, "quality_gate_any_table": 3}


def run_all(check, query_names: Iterable[str]) -> dict[str, Future]:
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, QUERIES[name]) for name in query_names}


def compare_all(spark, data_dir: str) -> dict[str, Future]:
    return run_all(
        lambda query: assert_matches_sql(
            query(spark, data_dir), sql_of(query), data_dir
        ),
        QUERIES_WITH_SQL,
    )


@pytest.fixture(scope="module")
def sample_comparisons(spark, sample_dir):
    return compare_all(spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_comparisons(spark, awkward_dir):
    with changed_settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.session.timeZone": "America/New_York"}
    ):
        return compare_all(spark, awkward_dir)


@pytest.fixture(scope="module")
def results_without_data(spark, empty_dir):
    return run_all(lambda query: query(spark, empty_dir).collect(), QUERIES)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(sample_comparisons, name):
    sample_comparisons[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_data_plans(awkward_comparisons, name):
    awkward_comparisons[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_row_count_on_empty_tables(results_without_data, name):
    assert len(results_without_data[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
