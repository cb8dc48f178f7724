"""Consumption prediction from a row's activity, surface, count and year."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.numbers import clamp
from wattledger.models.features import safe_exp, log_intensity, safe_log
from wattledger.operators.joins import Lookup
from wattledger.schema import (
    ACTIVITY_COLUMNS,
    CATEGORY,
    COUNT,
    GROUP,
    SUBCATEGORY,
    SURFACE,
    YEAR,
)
from wattledger.sources.scratch import materialize

# Smoothing strength: the row count at which a label's own mean and the prior have equal weight.
_PRIOR_ROWS = 1.0
# Ridge penalty that keeps a slope at 0 when the data does not constrain it.
_L2_PENALTY = 1.0
# Years further than this from the median year are treated as typos and clamped.
_MAX_YEAR_OFFSET = 10.0

_EFFECT_KEY = ("feature", "label")


@dataclass(frozen=True)
class ConsumptionModel:
    """Linear model of log intensity on log surface, log count and year, plus an activity effect.

    The category mean is shrunk toward the group mean, which is shrunk toward the global mean, each
    according to its row count. A sub-category correction is then added. Null and unseen labels
    leave the estimate unchanged. Labels are free text, so their effects are kept in a lookup table.
    """

    trend: DataFrame
    effects: Lookup

    @classmethod
    def fit(cls, training: DataFrame) -> ConsumptionModel:
        """Fit the model on rows with positive, finite measures. Only per-activity aggregates are shuffled."""
        valid_rows = training.withColumn("y", log_intensity()).filter(
            F.col("y").isNotNull()
        )
        median_year = float(
            valid_rows.agg(F.zeroifnull(F.percentile_approx(YEAR, 0.5))).first()[0]
        )
        features = _trend_features(median_year)
        names = [*features, "y"]
        pairs = list(combinations_with_replacement(names, 2))
        activity_stats = materialize(
            valid_rows.withColumns(features)
            .groupBy(*ACTIVITY_COLUMNS)
            .agg(
                F.count("*").alias("n"),
                *(F.avg(name).alias(name) for name in names),
                *(F.regr_sxy(a, b).alias(f"{a}_by_{b}") for a, b in pairs),
            )
        )
        moments = activity_stats.agg(
            *(
                F.zeroifnull(F.sum(F.col(name) * F.col("n")) / F.sum("n")).alias(name)
                for name in names
            ),
            *(
                F.zeroifnull(F.sum(f"{a}_by_{b}")).alias(f"{a}_by_{b}")
                for a, b in pairs
            ),
        ).first()
        trend = Row(usual_year=median_year, **_fit_trend(moments, names))

        residuals = activity_stats.withColumn(
            "residual", F.col("y") - _predict_trend(trend)
        )
        base_effects = Lookup.compute(
            _aggregate_effects(residuals, GROUP).unionByName(
                _aggregate_effects(residuals, CATEGORY)
            ),
            _EFFECT_KEY,
        )
        residuals = _with_effects(residuals, base_effects, [GROUP, CATEGORY])
        residuals = residuals.withColumn(
            "residual", F.col("residual") - _activity_effect()
        )
        effects = Lookup.compute(
            base_effects.table.unionByName(_aggregate_effects(residuals, SUBCATEGORY)),
            _EFFECT_KEY,
        )
        trend_columns = (
            F.lit(value).alias(name) for name, value in trend.asDict().items()
        )
        return cls(
            training.sparkSession.range(0, 1, numPartitions=1).select(*trend_columns),
            effects,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_kwh``, which is positive and finite for every row with a positive surface."""
        trend = self.trend.first()
        scored = _with_effects(df, self.effects, ACTIVITY_COLUMNS).withColumns(
            _trend_features(trend.usual_year)
        )
        log_kwh = (
            F.log(SURFACE)
            + _predict_trend(trend)
            + _activity_effect()
            + _smoothed_effect(SUBCATEGORY)
        )
        return scored.select(*df.columns, safe_exp(log_kwh).alias("predicted_kwh"))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.effects.table.write.parquet(f"{path}/effects")
        self.trend.write.parquet(f"{path}/trend")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ConsumptionModel:
        """Load a model written by :meth:`save`."""
        effects = Lookup.of_stored(spark.read.parquet(f"{path}/effects"), _EFFECT_KEY)
        return cls(spark.read.parquet(f"{path}/trend"), effects)


def _trend_features(median_year: float) -> dict[str, Column]:
    return {
        "log_surface": F.zeroifnull(safe_log(SURFACE)),
        "log_count": F.zeroifnull(safe_log(COUNT)),
        "years": F.zeroifnull(
            clamp(F.col(YEAR) - median_year, -_MAX_YEAR_OFFSET, _MAX_YEAR_OFFSET)
        ),
    }


def _fit_trend(moments: Row, names: list[str]) -> dict[str, float]:
    """Fit ridge regression slopes from within-activity variation, and the intercept from the global means."""
    scatter = np.zeros((len(names), len(names)))
    for (i, a), (j, b) in combinations_with_replacement(enumerate(names), 2):
        scatter[i, j] = scatter[j, i] = moments[f"{a}_by_{b}"]
    *features, target = names
    slopes = np.linalg.solve(
        scatter[:-1, :-1] + _L2_PENALTY * np.eye(len(features)), scatter[:-1, -1]
    )
    intercept = moments[target] - slopes @ [moments[name] for name in features]
    return {"intercept": float(intercept), **dict(zip(features, slopes.tolist()))}


def _predict_trend(trend: Row) -> Column:
    return sum(
        (trend[name] * F.col(name) for name in _trend_features(trend.usual_year)),
        F.lit(trend.intercept),
    )


def _aggregate_effects(residuals: DataFrame, feature: str) -> DataFrame:
    return (
        residuals.filter(F.col(feature).isNotNull())
        .groupBy(F.lit(feature).alias("feature"), F.col(feature).alias("label"))
        .agg(
            F.struct(
                F.sum("n").alias("n"),
                F.sum(F.col("n") * F.col("residual")).alias("total"),
            ).alias("effect")
        )
    )


def _with_effects(df: DataFrame, effects: Lookup, features: Sequence[str]) -> DataFrame:
    joined = df
    for feature in features:
        joined = effects.part("feature", feature).join(
            joined, "left", key_source=df, on=[F.col(feature)]
        )
        joined = joined.withColumnRenamed("effect", f"{feature}_effect")
    return joined


def _smoothed_effect(feature: str, prior: Column | float = 0.0) -> Column:
    """Return the mean residual of the row's label, shrunk toward ``prior``."""
    effect = F.col(f"{feature}_effect")
    return (F.zeroifnull(effect["total"]) + _PRIOR_ROWS * prior) / (
        F.zeroifnull(effect["n"]) + _PRIOR_ROWS
    )


def _activity_effect() -> Column:
    return _smoothed_effect(CATEGORY, prior=_smoothed_effect(GROUP))
