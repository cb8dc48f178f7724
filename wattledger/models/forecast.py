"""One-year-ahead intensity forecasts per category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.numbers import clamp
from wattledger.models.features import safe_exp
from wattledger.operators.evolution import yearly_intensities
from wattledger.schema import CATEGORY, RUN_DATE, YEAR
from wattledger.sources.scratch import materialize

_RECENT_POINTS = 3


def forecast_intensity(
    declarations: DataFrame,
    first_year: int = 2015,
    last_year: int = 2024,
    min_points: int = 4,
) -> DataFrame:
    """Forecast intensity for ``last_year + 1`` and backtest on ``last_year``, per run date and category.

    Series are too short to fit individual trends, so each snapshot uses a pooled trend: the median
    yearly change in log intensity across its categories. The last three points of a series are
    extrapolated along that trend to the target year. The forecast is their median, which is robust
    to one year reported in the wrong unit. No data from the target year or other snapshots is used.
    """
    target = F.col("target_year")
    history = F.col("history")
    points = yearly_intensities(
        declarations.filter(F.col(YEAR).between(first_year, last_year))
    ).filter((F.col("intensity") > 0) & ~F.isnan("intensity"))
    point = F.struct(
        F.col(YEAR).alias("year"),
        clamp(F.log("intensity"), -700.0, 700.0).alias("level"),
        "intensity",
    )
    series = materialize(
        points.groupBy(RUN_DATE, CATEGORY)
        .agg(F.sort_array(F.collect_list(point), asc=False).alias("points"))
        .withColumn("target_year", F.explode(F.lit([last_year, last_year + 1])))
        .select(
            RUN_DATE,
            CATEGORY,
            target,
            F.filter("points", lambda p: p["year"] < target).alias("history"),
            F.get(F.filter("points", lambda p: p["year"] == target), 0)[
                "intensity"
            ].alias("actual_intensity"),
        )
        .filter(F.size(history) >= min_points)
    )

    def compute_yearly_change(current: Column, index: Column) -> Column:
        previous = F.get(history, index + 1)
        return (current["level"] - previous["level"]) / (
            current["year"] - previous["year"]
        )

    # The median keeps one counter per distinct value: at most 2,001 after clamping and rounding.
    trends = (
        series.select(
            RUN_DATE,
            target,
            F.explode(F.transform(history, compute_yearly_change)).alias("change"),
        )
        .groupBy(RUN_DATE, target)
        .agg(
            F.zeroifnull(F.median(F.round(clamp(F.col("change"), -1.0, 1.0), 3))).alias(
                "trend"
            )
        )
    )
    recent = F.slice(history, 1, _RECENT_POINTS)
    extrapolated = F.sort_array(
        F.transform(
            recent, lambda p: p["level"] + F.col("trend") * (target - p["year"])
        )
    )
    return series.join(F.broadcast(trends), [RUN_DATE, "target_year"]).select(
        RUN_DATE,
        CATEGORY,
        target,
        F.size(history).alias("n_years"),
        "actual_intensity",
        safe_exp(F.get(extrapolated, F.shiftright(F.size(recent), 1))).alias(
            "forecast_intensity"
        ),
    )
