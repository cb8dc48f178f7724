"""Tests for deduplicating site-year versions: shuffle count and skewed sites too large for one task."""

from __future__ import annotations

import pytest

from tests.builders import (
    DAY_1,
    DAY_2,
    INF,
    make_declaration,
    make_distinct_declarations,
    table,
    write_table,
)
from wattledger.operators.site_years import resolve_site_years
from wattledger.schema import CONSUMPTION, RUN_DATE, SITE
from wattledger.settings import MAX_GROUP_ROWS
from wattledger.sources import tables


def test_resolve_site_years_shuffles_once_without_materializing(spark, tmp_path):
    write_table(tmp_path / "declarations.parquet", make_distinct_declarations(30) * 2)
    resolved_df = resolve_site_years(tables.declarations(spark, str(tmp_path)))
    assert resolved_df.inputFiles() == [(tmp_path / "declarations.parquet").as_uri()]
    assert (
        resolved_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


@pytest.mark.parametrize("group_rows", [20, 100_000])
def test_splitting_skewed_site_preserves_selected_version_and_surplus(
    spark, settings, group_rows
):
    settings({MAX_GROUP_ROWS: group_rows})
    rows = [
        make_declaration(day, kwh=float(kwh))
        for day in (DAY_1, DAY_2)
        for kwh in range(10, 50)
    ] * 2
    rows += [
        make_declaration(kwh=1e30),
        make_declaration(DAY_2, kwh=1.0),
        make_declaration(DAY_2, kwh=1.0),
    ]
    rows += [make_declaration(site=2, kwh=INF), make_declaration(site=2, kwh=3.0)]
    columns = (
        RUN_DATE,
        SITE,
        CONSUMPTION,
        "first_seen",
        "n_rows",
        "n_versions",
        "surplus_kwh",
    )
    assert sorted(
        resolve_site_years(table(spark, rows)).select(*columns).collect()
    ) == [
        (DAY_1, 1, 1e30, DAY_1, 81, 41, 2360.0),
        (DAY_1, 2, INF, DAY_1, 2, 2, 3.0),
        (DAY_2, 1, 1.0, DAY_2, 82, 41, 2361.0),
    ]
