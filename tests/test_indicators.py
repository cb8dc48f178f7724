"""Tests for the published KPIs, their rounding and the daily report."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import functions as F

from tests.builders import DAY_1, INF, WORKED_EXAMPLE, make_declaration, table
from tests.comparison import assert_matches_sql, assert_same_rows
from wattledger.functions.numbers import round_exact, round_scaled
from wattledger.operators import kpi
from wattledger.operators.evolution import monthly_evolution
from wattledger.operators.report import daily_reports, report_json
from wattledger.queries.runs import daily_report
from wattledger.queries.runs_sql import DAILY_REPORT_FIELDS
from wattledger.schema import CATEGORY, RUN_DATE


def test_rounding_matches_numpy_and_python_on_ties(spark):
    values = [n / 1000 for n in range(-5000, 200_000, 5)] + [
        70368744177663.875,
        1e22,
        5e-324,
        INF,
    ]
    x = F.col("x")
    rounded = (
        table(spark, zip(values), "x double")
        .select(x, round_scaled(x, 2), round_exact(x, 2))
        .collect()
    )
    assert [tuple(row) for row in rounded] == [
        (v, float(np.round(v, 2)), round(v, 2)) for v in values
    ]


def test_category_kpis_for_worked_example(spark):
    kpis_df = kpi.category_kpis(kpi.category_sums(table(spark, WORKED_EXAMPLE))).drop(
        RUN_DATE
    )
    assert sorted(map(tuple, kpis_df.collect())) == [
        ("Bureaux", 5, 400, 60000, 30000, 150),
        ("Commerce", 2, 100, 15000, 7500, 150),
        ("Logistique", -1, 200, 203, 203, 1.01),
        ("Santé", 0, 200, 0, 0, 0),
        ("École", 4, 100000, 13496, 13496, 0.14),
    ]


def test_null_category_rows_count_in_mean_but_not_in_totals(spark):
    summary = kpi.snapshot_summaries(
        kpi.category_sums(table(spark, WORKED_EXAMPLE))
    ).first()
    assert tuple(summary) == (DAY_1, 10, 88699, 11212.38, "Bureaux", 5, 8)


def test_date_with_only_null_categories_has_no_summary(spark):
    assert kpi.snapshot_summaries(
        kpi.category_sums(table(spark, [make_declaration(category=None)]))
    ).isEmpty()


def test_rounded_intensity_ties_are_broken_by_code_point_order(spark):
    rows = [
        make_declaration(category=name, kwh=kwh)
        for name, kwh in (("É", 1000.2), ("a", 1000.1), ("Z", 1000), ("b", 9))
    ]
    sums_df = kpi.category_sums(
        table(spark, [*rows, make_declaration(category="A", surface=INF, kwh=INF)])
    )
    ranking_df = kpi.top_by_intensity(kpi.category_kpis(sums_df), k=3)
    assert_same_rows(
        ranking_df.select("rank", CATEGORY), [(1, "Z"), (2, "a"), (3, "É")]
    )
    assert kpi.snapshot_summaries(sums_df).first().top_energy_category == "Z"


def test_monthly_change_is_null_after_missing_month(spark):
    monthly_df = monthly_evolution(table(spark, WORKED_EXAMPLE[:4]))
    assert_same_rows(
        monthly_df.select(
            CATEGORY, F.month("month_start"), "change_kwh", "change_ratio"
        ),
        [
            ("Bureaux", 1, None, None),
            ("Bureaux", 2, 40000.0, 4.0),
            ("Commerce", 1, None, None),
            ("Commerce", 3, None, None),
        ],
    )


def test_report_fields_match_sql_and_json(spark, data_dir):
    reports_df = daily_report(spark, data_dir)
    assert_matches_sql(reports_df.drop("report_json"), DAILY_REPORT_FIELDS, data_dir)
    for row in reports_df.collect():
        assert (
            list(json.loads(row.report_json).items()) == list(row.asDict().items())[:-1]
        )


def test_report_json_does_not_escape_accents(spark):
    df = table(spark, [make_declaration(category='École "B"')])
    report_df = daily_reports(
        kpi.rows_extracted(df), kpi.snapshot_summaries(kpi.category_sums(df))
    )
    assert (
        '"top_energy_category" : "École \\"B\\""\n'
        in report_df.select(report_json(pretty=True)).first()[0]
    )
