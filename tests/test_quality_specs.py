"""Tests that the quality gate with stored specs shuffles little string data and still compares rows by value."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    DAY_1,
    DAY_2,
    NAN,
    make_declaration,
    make_distinct_declarations,
    table,
)
from tests.comparison import assert_same_rows
from tests.sessions import LARGE_DATA_CONF, track_shuffle_bytes
from wattledger.operators.quality_specs import verdicts_by_spec
from wattledger.schema import (
    CATEGORY,
    CRITICAL_COLUMNS,
    QUALITY_SPECS_SCHEMA,
    READING_DATE,
    RUN_DATE,
    SITE,
)

SPEC_CASES = [
    ("plain", list(CRITICAL_COLUMNS), None, None, 0.5),
    ("dated", list(CRITICAL_COLUMNS), None, [READING_DATE], 0.5),
    ("with site", [*CRITICAL_COLUMNS, SITE], None, None, 0.5),
    ("label", [CATEGORY], None, None, 0.5),
    ("empty", [], None, None, 0.5),
]


@pytest.mark.parametrize(
    "session", [{}, LARGE_DATA_CONF], ids=["broadcast", "filtered"]
)
def test_handles_nulls_signed_zeros_and_duplicates_with_overlapping_keys(
    spark, settings, session
):
    settings(session)
    signed_zeros = [make_declaration(kwh=0.0), make_declaration(kwh=-0.0)]
    other_sites = [
        make_declaration(kwh=1, site=1),
        make_declaration(kwh=1, site=2, read_on=None),
        make_declaration(kwh=1, site=None),
    ]
    null_keys = [
        make_declaration(category=None),
        make_declaration(category=None),
        make_declaration(kwh=NAN),
        make_declaration(kwh=None),
    ]
    unique_rows = [
        make_declaration(category="", read_on="soon"),
        make_declaration(category="bureaux"),
        make_declaration(DAY_2),
    ]
    null_dates = [
        make_declaration(None),
        make_declaration(None),
        make_declaration(None, kwh=2),
    ]
    df = table(
        spark,
        [
            *make_distinct_declarations(20),
            *signed_zeros,
            *other_sites,
            *null_keys,
            *unique_rows,
            *null_dates,
        ],
    )
    verdicts_df = verdicts_by_spec(
        df, table(spark, SPEC_CASES, QUALITY_SPECS_SCHEMA), [RUN_DATE]
    )
    valid_counts = {
        (DAY_1, 31): (22, 21, 24, 2, None),
        (DAY_2, 1): (1, 1, 1, 1, None),
        (None, 3): (1, 1, 1, 0, None),
    }
    expected = [
        (name, *key, n)
        for key, counts in valid_counts.items()
        for (name, *_), n in zip(SPEC_CASES, counts)
    ]
    assert_same_rows(
        verdicts_df.select("spec_name", RUN_DATE, "total_rows", "valid_rows"), expected
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    original_xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda *cols: F.pmod(original_xxhash64(*cols), 1000)
    )
    df = table(spark, [*make_distinct_declarations(200), make_declaration()])
    [verdict] = verdicts_by_spec(
        df, table(spark, SPEC_CASES[:1], QUALITY_SPECS_SCHEMA), [RUN_DATE]
    ).collect()
    assert (verdict.total_rows, verdict.valid_rows) == (201, 199)


@pytest.mark.parametrize(
    ("rows", "stored"),
    [([], SPEC_CASES), ([make_declaration()], [])],
    ids=["no rows", "no settings"],
)
def test_empty_input_returns_no_verdicts(spark, rows, stored):
    assert (
        verdicts_by_spec(
            table(spark, rows), table(spark, stored, QUALITY_SPECS_SCHEMA), [RUN_DATE]
        ).collect()
        == []
    )


def test_unique_row_strings_are_not_shuffled_and_hot_key_is_preaggregated(
    spark, as_if_large
):
    n_rows, n_hot_rows = 50_000, 10_000
    site = F.greatest("id", F.lit(n_hot_rows - 1))
    label = F.sha2(site.cast("string"), 256)
    df = spark.range(n_rows).select(
        F.lit(DAY_1).alias(RUN_DATE), label.alias(CATEGORY), site.alias(SITE)
    )
    specs = [
        ("label", [CATEGORY], None, None, 0.5),
        ("with site", [CATEGORY, SITE], None, None, 0.5),
    ]
    with track_shuffle_bytes(spark) as shuffle_bytes:
        verdicts = verdicts_by_spec(
            df, table(spark, specs, QUALITY_SPECS_SCHEMA), [RUN_DATE]
        ).collect()
    assert [verdict.valid_rows for verdict in verdicts] == [n_rows - n_hot_rows] * 2
    assert 0 < sum(shuffle_bytes) < 20 * n_rows
