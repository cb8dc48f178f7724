"""Queries that fit a model to the declarations and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.models import fits
from wattledger.models.anomalies import anomaly_scores
from wattledger.models.category import CategoryModel
from wattledger.models.consumption import ConsumptionModel
from wattledger.models.features import current_declarations
from wattledger.models.forecast import forecast_intensity
from wattledger.models.segments import segment_sites
from wattledger.schema import CATEGORY, CONSUMPTION, SURFACE, YEAR
from wattledger.sources import tables
from wattledger.sources.scratch import materialize, new_scratch_path

# The latest declared year, held out from training so that the models can be evaluated on it.
HELD_OUT_YEAR = 2024


def category_year_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate expected consumption per category and year from category and year effects."""
    return fits.category_year_fit(tables.declarations(spark, data_dir))


def surface_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's elasticity of consumption with respect to surface area.

    This shows whether intensity is a biased metric for large buildings.
    """
    return fits.surface_elasticity(tables.declarations(spark, data_dir))


def consumption_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model, then predict consumption for the held-out year and rows without a positive value."""
    declarations = materialize(
        current_declarations(tables.declarations(spark, data_dir)).filter(
            F.col(SURFACE) > 0
        )
    )
    is_training = ((F.col(YEAR) < HELD_OUT_YEAR) & (F.col(CONSUMPTION) > 0)).eqNullSafe(
        True
    )
    model_path = new_scratch_path(spark, "consumption-model")
    ConsumptionModel.fit(declarations.filter(is_training)).save(model_path)
    return ConsumptionModel.load(spark, model_path).predict(
        declarations.filter(~is_training)
    )


def missing_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model, then predict categories for the held-out year and uncategorised rows."""
    declarations = materialize(
        current_declarations(tables.declarations(spark, data_dir))
    )
    is_training = (F.col(YEAR) < HELD_OUT_YEAR) & F.col(CATEGORY).isNotNull()
    model_path = new_scratch_path(spark, "category-model")
    CategoryModel.fit(declarations.filter(is_training)).save(model_path)
    return CategoryModel.load(spark, model_path).predict(
        declarations.filter(~is_training)
    )


def intensity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's intensity for the next year, with a backtest on the latest declared year."""
    return forecast_intensity(
        tables.declarations(spark, data_dir), last_year=HELD_OUT_YEAR
    )


def site_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment sites into six peer groups by size and intensity."""
    return segment_sites(tables.declarations(spark, data_dir))


def declaration_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each declaration's anomaly score relative to its activity and site, with the main reason."""
    return anomaly_scores(tables.declarations(spark, data_dir))
