"""Tests for the quality gate and related data quality reports."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.builders import (
    DAY_1,
    DAY_2,
    NAN,
    WORKED_EXAMPLE,
    make_declaration,
    make_distinct_declarations,
    table,
)
from tests.comparison import assert_same_rows, connect_duckdb
from wattledger.operators.quality import (
    DECLARATION_RULES,
    InvalidSpec,
    MissingColumn,
    QualityGateFailed,
    QualitySpec,
    explained_verdicts,
    flag_rows,
    quality_verdicts,
    validate_quality,
)
from wattledger.operators.quality_specs import verdicts_by_spec
from wattledger.queries.quality import date_rule_guessed_format, quality_gate_by_spec
from wattledger.queries.shared_sql import IS_VALID_DATE
from wattledger.schema import (
    CATEGORY,
    COUNT,
    CRITICAL_COLUMNS,
    QUALITY_SPECS_SCHEMA,
    READING_DATE,
    RUN_DATE,
    SITE,
    SURFACE,
    YEAR,
)


def test_quality_flags_for_worked_example(spark):
    flagged = flag_rows(
        table(spark, WORKED_EXAMPLE), replace(DECLARATION_RULES, dates=[READING_DATE])
    ).collect()
    failing_sites = {
        flag: sorted(row[SITE] for row in flagged if not row[flag])
        for flag in flagged[0].__fields__[-5:]
    }
    assert failing_sites == {
        "not_null_ok": [6, 7, 10, 11],
        "non_negative_ok": [6, 9, 10, 11, 12],
        "date_ok": [11, 12],
        "unique_ok": [3, 4],
        "is_valid": [3, 4, 6, 7, 9, 10, 11, 12],
    }


def test_ratio_at_threshold_passes_and_returns_input(spark):
    df = table(spark, [*make_distinct_declarations(19), make_declaration(count=-1)])
    assert df.transform(validate_quality, DECLARATION_RULES) is df


@pytest.mark.parametrize(
    "rows",
    [[*make_distinct_declarations(19), make_declaration(kwh=1000)], []],
    ids=["18 of 20", "empty"],
)
def test_too_few_valid_rows_raise(spark, rows):
    with pytest.raises(QualityGateFailed):
        validate_quality(table(spark, rows), DECLARATION_RULES)


def test_critical_column_check_is_case_sensitive_and_reports_first_missing(spark):
    df = (
        table(spark, [make_declaration()])
        .drop(SURFACE)
        .withColumnRenamed(CATEGORY, CATEGORY.upper())
    )
    with pytest.raises(MissingColumn, match=CATEGORY):
        validate_quality(df, DECLARATION_RULES)


def test_spec_requires_critical_column():
    with pytest.raises(InvalidSpec):
        QualitySpec(critical=[None])


def test_identical_rows_on_different_dates_are_not_duplicates(spark):
    verdicts_df = quality_verdicts(
        table(spark, [make_declaration(DAY_1), make_declaration(DAY_2)]),
        DECLARATION_RULES,
        [RUN_DATE],
    )
    assert_same_rows(verdicts_df, [(DAY_1, 1, 1, 1.0, True), (DAY_2, 1, 1, 1.0, True)])


def test_supports_special_characters_in_column_names_and_explicit_date_format(spark):
    df = table(
        spark,
        [(1, 1.0, "31/12/2024"), (2, 1.0, "2024-12-31")],
        "`a.b` int, `n rows` float, `x``y` string",
    )
    spec = QualitySpec(
        ["a.b"],
        ["n rows", "absent"],
        dates=["x`y", "absent"],
        date_formats={"x`y": "dd/MM/yyyy"},
    )
    assert [row.is_valid for row in flag_rows(df, spec).sort("`a.b`").collect()] == [
        True,
        False,
    ]
    assert_same_rows(explained_verdicts(df, spec), [(2, 0, 0, 1, 0, 1, 0.5, False)])


_VALUES = st.sampled_from([None, NAN, -1.0, -0.0, 0.0, 1.0, 2.0, 3.0])


@hypothesis_settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(_VALUES, _VALUES, _VALUES), max_size=30), st.integers(1, 5))
def test_verdict_matches_reference_counts_for_any_partitioning(
    spark, rows, n_partitions
):
    cleaned = [
        tuple(None if value != value else value for value in row) for row in rows
    ]
    key_counts = Counter(row[:2] for row in cleaned)
    n_valid = sum(
        None not in row and row[2] >= 0 and key_counts[row[:2]] == 1 for row in cleaned
    )
    df = table(spark, rows, "a double, b double, c double").repartition(n_partitions)
    verdict = explained_verdicts(df, QualitySpec(["a", "b"], numeric=["c"])).first()
    assert (verdict.total_rows, verdict.valid_rows) == (len(rows), n_valid)
    assert verdict.duplicate_rows == sum(n for n in key_counts.values() if n > 1)


def test_invalid_spec_does_not_block_other_specs(spark):
    specs = [
        ("standard", list(CRITICAL_COLUMNS), [COUNT, None, "absent"], None, 0.5),
        (
            "same key",
            [*CRITICAL_COLUMNS[::-1], YEAR],
            None,
            [READING_DATE, RUN_DATE],
            NAN,
        ),
        ("by site", [SITE, RUN_DATE, None], None, None, None),
        ("empty", [None], None, None, 0.1),
        ("text as number", ["absent"], [CATEGORY], None, 0.1),
        ("number as date", [SITE], None, [YEAR], 0.1),
        ("wrong case", [YEAR, "Site_ID", "zone"], None, None, 0.1),
    ]
    verdicts_df = verdicts_by_spec(
        table(spark, WORKED_EXAMPLE),
        table(spark, specs, QUALITY_SPECS_SCHEMA),
        [RUN_DATE],
    )
    assert_same_rows(
        verdicts_df.drop(RUN_DATE),
        [
            ("standard", "failed", None, 12, 5, 5 / 12),
            ("same key", "failed", None, 12, 5, 5 / 12),
            ("by site", "passed", None, 12, 12, 1.0),
            ("empty", "bad_spec", None, 12, None, None),
            ("text as number", "bad_spec", None, 12, None, None),
            ("number as date", "bad_spec", None, 12, None, None),
            ("wrong case", "missing_column", "Site_ID", 12, None, None),
        ],
    )


def test_stored_spec_counts_match_pandas(spark, sample_dir):
    pdf = pq.read_table(f"{sample_dir}/declarations.parquet").to_pandas()
    actual = {
        (r.spec_name, r[RUN_DATE]): r.valid_rows
        for r in quality_gate_by_spec(spark, sample_dir).collect()
    }
    specs = pq.read_table(f"{sample_dir}/quality_specs.parquet").to_pylist()
    assert len(actual) == len(specs) * pdf[RUN_DATE].nunique()
    has_valid_date = (
        connect_duckdb(sample_dir)
        .execute(f"SELECT {IS_VALID_DATE} FROM declarations")
        .df()
        .iloc[:, 0]
    )
    for spec in specs:
        critical = spec["critical_columns"]
        numeric = pdf.columns.intersection(spec["numeric_columns"] or [])
        if critical and set(critical) <= set(pdf):
            is_unique = (
                pdf.groupby([RUN_DATE, *critical])[RUN_DATE].transform("size") == 1
            )
            passes_date_rule = has_valid_date | (
                READING_DATE not in (spec["date_columns"] or [])
            )
            expected = (
                (is_unique & passes_date_rule & pdf[numeric].ge(0).all(axis=1))
                .groupby(pdf[RUN_DATE])
                .sum()
            )
            assert {
                day: actual[spec["spec_name"], day] for day in expected.index
            } == expected.to_dict()


def test_infers_iso_format_for_sample_reading_dates(spark, sample_dir):
    inferred_formats = date_rule_guessed_format(spark, sample_dir).collect()
    assert {(row.guessed_format, row.passed) for row in inferred_formats} == {
        ("yyyy-MM-dd", True)
    }
