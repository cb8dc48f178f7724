"""Descriptive models fitted separately for each snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.aggregates import has_three_values
from wattledger.operators.joins import Lookup
from wattledger.operators.kpi import sum_measures, filter_positive_rows
from wattledger.schema import CATEGORY, CONSUMPTION, RUN_DATE, SURFACE, YEAR
from wattledger.settings import get_parallelism
from wattledger.sources.scratch import materialize


def category_year_fit(declarations: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Estimate expected consumption per category and year as surface x category factor x year factor.

    The factors come from iterative proportional fitting: each iteration rescales the category factors
    to match the actual category totals, then does the same for the year factors. The input is aggregated
    by category and year and partitioned once, and only the year factors are passed between iterations.
    """
    surface = F.col("total_surface_m2")
    actual = F.col("total_consumption")
    category_key = [RUN_DATE, CATEGORY]
    year_key = [RUN_DATE, YEAR]
    aggregated = sum_measures(
        filter_positive_rows(declarations, CATEGORY, YEAR), [*category_key, YEAR]
    )
    totals = materialize(aggregated.select(*category_key, YEAR, surface, actual))

    window = Window.partitionBy(*category_key)
    category_factor = F.try_divide(
        F.sum(actual).over(window), F.sum(surface * F.col("year_factor")).over(window)
    )
    year_factor = F.try_divide(
        F.sum(actual), F.sum(surface * F.col("category_factor"))
    ).alias("year_factor")
    year_lookup = Lookup.compute(
        totals.groupBy(*year_key).agg(F.lit(1.0).alias("year_factor")), year_key
    )
    fitted = totals.withColumn("category_factor", F.lit(1.0))
    by_category = totals.repartition(
        get_parallelism(totals.sparkSession), *category_key
    ).persist()
    try:
        for _ in range(n_iterations):
            with_year_factors = year_lookup.join(by_category, key_source=totals)
            fitted = with_year_factors.select(
                *totals.columns, category_factor.alias("category_factor")
            )
            year_lookup = year_lookup.recompute(
                fitted.groupBy(*year_key).agg(year_factor)
            )
    finally:
        by_category.unpersist()

    expected = (surface * F.col("category_factor") * F.col("year_factor")).alias(
        "expected_consumption"
    )
    performance_ratio = F.try_divide(actual, expected).alias("performance_ratio")
    return year_lookup.join(fitted, key_source=totals).select(
        *totals.columns, expected, performance_ratio
    )


def surface_elasticity(declarations: DataFrame, min_rows: int = 10) -> DataFrame:
    """Regress log consumption on log surface by least squares, for categories with at least three distinct surfaces.

    An ``elasticity`` of 1 means that intensity does not depend on size. Only moments are shuffled.
    """
    x, y = F.log(SURFACE), F.log(CONSUMPTION)
    return (
        filter_positive_rows(declarations, CATEGORY)
        .groupBy(RUN_DATE, CATEGORY)
        .agg(
            F.count("*").alias("n_rows"),
            F.regr_slope(y, x).alias("elasticity"),
            F.regr_intercept(y, x).alias("intercept"),
            F.when(F.min(CONSUMPTION) < F.max(CONSUMPTION), F.regr_r2(y, x)).alias(
                "r_squared"
            ),
            has_three_values(SURFACE).alias("varied"),
        )
        .filter((F.col("n_rows") >= min_rows) & F.col("varied"))
        .drop("varied")
    )
