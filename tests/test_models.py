"""Tests for the models on held-out data and on sparse or degenerate inputs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    DAY_1,
    DAY_2,
    INF,
    NAN,
    make_declaration,
    make_distinct_declarations,
    table,
)
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    query_duckdb_scalar,
)
from wattledger.models.anomalies import anomaly_scores
from wattledger.models.category import CategoryModel
from wattledger.models.consumption import ConsumptionModel
from wattledger.models.forecast import forecast_intensity
from wattledger.models.segments import segment_sites
from wattledger.queries import models
from wattledger.queries.shared_sql import CATEGORISED, CRITICAL, USABLE, WITHOUT_NAN
from wattledger.schema import (
    CATEGORY,
    COMMENT,
    CONSUMPTION,
    RUN_DATE,
    SITE,
    SURFACE,
    YEAR,
)
from wattledger.sources import tables

CURRENT_ROWS_SQL = f"""(
    SELECT {SITE}, {CRITICAL} FROM {WITHOUT_NAN} WHERE {SITE} IS NOT NULL AND {YEAR} IS NOT NULL
    QUALIFY {RUN_DATE} = max({RUN_DATE}) OVER (PARTITION BY {SITE}, {YEAR}))"""

EDGE_CASE_ROWS = [
    make_declaration(
        group=None, category=None, subcategory=None, count=None, kwh=None, year=None
    ),
    make_declaration(
        group="new",
        category="new",
        subcategory="new",
        count=-1,
        kwh=NAN,
        year=2**63 - 1,
    ),
    make_declaration(surface=INF, count=INF, kwh=INF),
    make_declaration(surface=5e-324, count=NAN, kwh=0),
]


@pytest.fixture(params=["sf0.001", "sf0.01"])
def scale_dir(request, data_root) -> str:
    return str(data_root / request.param)


def test_consumption_model_beats_surface_only_baseline(spark, scale_dir):
    predictions_df = models.consumption_model(spark, scale_dir)
    is_training = f"coalesce({YEAR} < 2024 AND {CONSUMPTION} > 0, false)"
    source_sql = f"FROM {CURRENT_ROWS_SQL} WHERE {SURFACE} > 0"
    assert_matches_sql(
        predictions_df.drop("predicted_kwh"),
        f"SELECT * {source_sql} AND NOT {is_training}",
        scale_dir,
    )

    mean_log_intensity = query_duckdb_scalar(
        f"SELECT avg(ln({CONSUMPTION} / {SURFACE})) {source_sql} AND {is_training}",
        scale_dir,
    )
    mae_exprs = (
        F.avg(F.abs(pred - F.log(CONSUMPTION)))
        for pred in (F.log("predicted_kwh"), F.log(SURFACE) + mean_log_intensity)
    )
    model_mae, baseline_mae = (
        predictions_df.filter(F.col(YEAR) == 2024).agg(*mae_exprs).first()
    )
    assert model_mae <= 0.45 * baseline_mae


def test_saved_consumption_model_recovers_known_power_law(spark, tmp_path):
    def make_row(level, surface, year):
        kwh = level * surface**0.8 * 0.97 ** (year - 2020)
        return make_declaration(
            category=f"c{level}", surface=surface, year=year, kwh=kwh
        )

    training = [
        make_row(level, 10.0 * n, year)
        for level in (20, 400)
        for n in range(1, 60)
        for year in range(2015, 2024)
    ]
    ConsumptionModel.fit(table(spark, [*training, *EDGE_CASE_ROWS])).save(
        str(tmp_path / "model")
    )
    model = ConsumptionModel.load(spark, str(tmp_path / "model"))
    for prediction in model.predict(
        table(spark, [make_row(20, 900.0, 2024), make_row(400, 55.0, 2025)])
    ).collect():
        assert prediction.predicted_kwh == pytest.approx(
            prediction[CONSUMPTION], rel=0.01
        )


@pytest.mark.parametrize(
    "training",
    [[], [make_declaration()], make_distinct_declarations(9)],
    ids=["none", "one", "constant"],
)
def test_predictions_are_positive_and_finite(spark, training):
    predictions = (
        ConsumptionModel.fit(table(spark, training))
        .predict(table(spark, EDGE_CASE_ROWS))
        .collect()
    )
    assert [0 < row.predicted_kwh < INF for row in predictions] == [True] * len(
        EDGE_CASE_ROWS
    )


def test_category_model_accuracy_on_held_out_rows(spark, scale_dir):
    predictions_df = models.missing_category_model(spark, scale_dir)
    expected_sql = (
        f"SELECT * FROM {CURRENT_ROWS_SQL} WHERE {CATEGORY} IS NULL OR {YEAR} >= 2024"
    )
    assert_matches_sql(
        predictions_df.drop("predicted_category", "confidence"), expected_sql, scale_dir
    )

    candidates_sql = f"""SELECT {CATEGORY} FROM {CURRENT_ROWS_SQL} WHERE {YEAR} < 2024 AND {CATEGORY} IS NOT NULL
        GROUP BY 1 QUALIFY 200 * count(*) >= sum(count(*)) OVER ()"""
    candidates = {
        row[0] for row in connect_duckdb(scale_dir).execute(candidates_sql).fetchall()
    }
    rows = predictions_df.collect()
    assert all(
        row.predicted_category in candidates and 0 < row.confidence <= 1 for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted_category == row[CATEGORY]
                for row in rows
                if row[CATEGORY] in candidates
            ]
        )
        >= 0.75
    )


def test_saved_category_model_handles_edge_cases_and_skips_rare_categories(
    spark, tmp_path, as_if_large
):
    training = make_distinct_declarations(150) + make_distinct_declarations(
        49, category="Piscine", kwh=90_000
    )
    training += [make_declaration(category="Rare", subcategory="Rare"), *EDGE_CASE_ROWS]
    CategoryModel.fit(table(spark, training)).save(str(tmp_path / "model"))
    df = table(
        spark,
        [
            make_declaration(kwh=91_000, site=0),
            make_declaration(subcategory="Rare"),
            *EDGE_CASE_ROWS,
        ],
    )
    predictions_df = CategoryModel.load(spark, str(tmp_path / "model")).predict(df)
    assert_same_rows(
        predictions_df.select(SITE, "predicted_category"),
        [(0, "Piscine")] + [(1, "Bureaux")] * 5,
    )


def test_category_prediction_is_null_without_candidates(spark):
    df = table(spark, [make_declaration(category=None)])
    assert CategoryModel.fit(df).predict(df).select(
        "predicted_category", "confidence"
    ).first() == (None, None)


def test_forecast_beats_historical_mean_baseline(spark, scale_dir):
    series_sql = f"""
        SELECT {RUN_DATE}, {CATEGORY}, target_year, (count(*) FILTER ({YEAR} < target_year))::INT AS n_years,
            max(x) FILTER ({YEAR} = target_year) AS actual_intensity, avg(x) FILTER ({YEAR} < target_year) AS plain
        FROM (
            SELECT {RUN_DATE}, {CATEGORY}, {YEAR}, sum({CONSUMPTION}) / sum({SURFACE}) AS x,
                unnest([2024, 2025]) AS target_year
            FROM {CATEGORISED} WHERE {YEAR} BETWEEN 2015 AND 2024 GROUP BY 1, 2, 3 HAVING x > 0)
        GROUP BY 1, 2, 3 HAVING n_years >= 4"""
    forecasts_df = models.intensity_forecast(spark, scale_dir)
    assert_matches_sql(
        forecasts_df.drop("forecast_intensity"),
        f"SELECT * EXCLUDE (plain) FROM ({series_sql})",
        scale_dir,
    )
    baseline_error = query_duckdb_scalar(
        f"SELECT median(abs(ln(plain / actual_intensity))) FROM ({series_sql})",
        scale_dir,
    )
    error_expr = F.median(
        F.abs(F.log("forecast_intensity") - F.log("actual_intensity"))
    )
    assert forecasts_df.agg(error_expr).first()[0] <= 0.7 * baseline_error


def test_forecast_has_no_leakage_from_target_year_or_other_snapshots(spark):
    rows = [
        make_declaration(year=year, kwh=1000 * 0.9 ** (year - 2020))
        for year in (2018, 2020, 2021, 2022, 2023)
    ]
    rows += [make_declaration(year=2024, kwh=1e9)]
    rows += [
        make_declaration(DAY_2, year=year, kwh=2.0 ** (year - 2000))
        for year in range(2015, 2025)
    ]
    backtest_df = forecast_intensity(table(spark, rows)).filter(
        (F.col(RUN_DATE) == DAY_1) & (F.col("target_year") == 2024)
    )
    assert backtest_df.first().forecast_intensity == pytest.approx(
        10 * 0.9**4, rel=0.002
    )


def test_segments_are_compact_and_ordered(spark, scale_dir):
    profiles_sql = f"""
        SELECT {SITE}, avg(ln({SURFACE})) AS log_surface, avg(ln(row_intensity)) AS log_intensity
        FROM {USABLE} WHERE {SITE} IS NOT NULL AND {CONSUMPTION} > 0
        GROUP BY {SITE}, {RUN_DATE} QUALIFY {RUN_DATE} = max({RUN_DATE}) OVER (PARTITION BY {SITE})"""
    segments_df = models.site_segments(spark, scale_dir)
    assert_matches_sql(segments_df.drop("segment"), profiles_sql, scale_dir)

    rows = np.array(segments_df.drop(SITE).collect())
    points = (rows[:, :2] - rows[:, :2].mean(axis=0)) / rows[:, :2].std(axis=0)
    segments = rows[:, 2].astype(int) - 1
    assert set(segments) == set(range(6))
    centroids = np.array([points[segments == n].mean(axis=0) for n in range(6)])
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.98
    assert ((points - centroids[segments]) ** 2).sum() <= 0.25 * (points**2).sum()


@pytest.mark.parametrize(
    ("surfaces", "n_segments"),
    [
        ([5.0] * 9, 1),
        ([1.0, 1.0, 2.0, 9.0], 3),
        ([100 + n / 1000 for n in range(7)] + [1e9], 6),
        ([1.0, 9.0, INF], 3),
    ],
)
def test_segment_count_is_reduced_only_with_too_few_distinct_points(
    spark, surfaces, n_segments
):
    df = table(
        spark,
        [
            make_declaration(site=site, surface=surface)
            for site, surface in enumerate(surfaces)
        ],
    )
    segments = {(row.log_surface, row.segment) for row in segment_sites(df).collect()}
    assert {segment for _, segment in segments} == set(range(1, n_segments + 1))
    assert len(segments) == len(set(surfaces))


def test_injected_anomalies_are_flagged_with_expected_reasons(spark):
    rng = random.Random(2)
    levels = {site: math.exp(rng.gauss(0, 0.5)) for site in range(60)} | {0: 0.6}
    rows = [
        make_declaration(
            day,
            year,
            site=site,
            surface=100 + site,
            kwh=(100 + site) * level * rng.uniform(142.5, 157.5),
        )
        for site, level in levels.items()
        for year in range(2016, 2024)
        for day in (DAY_1, DAY_2)
    ]
    anomalies = {
        "intensity_for_activity": {"site": None, "kwh": 15.0},
        "intensity_for_site": {"site": 0, "kwh": 25_000.0},
        "surface_for_activity": {"site": 99, "surface": 1e5, "kwh": 1.5e7},
        "unusable_measure": {"site": 1, "kwh": -1.0},
    }
    rows += [
        make_declaration(year=2024, comment=reason, **overrides)
        for reason, overrides in anomalies.items()
    ]
    rows.append(
        make_declaration(
            site=98, group="Industrie", kwh=15_000.0, comment="group_for_category"
        )
    )
    scored_rows = anomaly_scores(table(spark, rows)).collect()
    assert {row[COMMENT] for row in scored_rows if row.needs_review} == set(anomalies)
    assert all(row.main_reason == row[COMMENT] for row in scored_rows if row[COMMENT])


def test_every_row_gets_finite_anomaly_score(spark, data_dir):
    df = tables.declarations(spark, data_dir)
    scored_df = models.declaration_anomaly_scores(spark, data_dir)
    assert_same_rows(
        scored_df.filter(F.col("anomaly_score").between(0, 1e6)).select(*df.columns), df
    )
