"""Consumption and intensity KPIs per activity category, and snapshot summaries.

Both are derived from :func:`category_sums`, a single pre-aggregated pass over four columns. They
use raw rows: all data that passed the quality gate is counted, including duplicates and negative
counts, and all consumption years are pooled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.aggregates import sum_or_zero, sum_where, top_label
from wattledger.functions.columns import all_of, first_matching_label
from wattledger.functions.numbers import (
    intensity,
    nan_to_null,
    round_exact,
    round_scaled,
)
from wattledger.operators.ordering import top_rows
from wattledger.operators.quality import DECLARATION_RULES, group_by_critical_columns
from wattledger.schema import (
    ACTIVITY_COLUMNS,
    CATEGORY,
    CONSUMPTION,
    COUNT,
    RUN_DATE,
    SURFACE,
)
from wattledger.sources.scratch import in_bounded_tasks


def filter_usable_rows(declarations: DataFrame, *required_cols: str) -> DataFrame:
    """Keep rows with a positive surface, a non-negative consumption and no nulls in ``required_cols``."""
    # Compare bare columns so that the predicates are pushed down to the Parquet reader.
    has_valid_measures = (
        (F.col(SURFACE) > 0)
        & (F.col(CONSUMPTION) >= 0)
        & ~F.isnan(SURFACE)
        & ~F.isnan(CONSUMPTION)
    )
    return declarations.filter(
        all_of(
            [has_valid_measures, *(F.col(name).isNotNull() for name in required_cols)]
        )
    )


def filter_positive_rows(declarations: DataFrame, *required_cols: str) -> DataFrame:
    """Apply :func:`filter_usable_rows` and require a positive consumption, so that its logarithm is defined."""
    return filter_usable_rows(declarations, *required_cols).filter(
        F.col(CONSUMPTION) > 0
    )


def sum_measures(usable_df: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Compute unrounded ``n_rows``, ``nb_declarations``, ``total_surface_m2`` and ``total_consumption`` per group."""
    return usable_df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        sum_or_zero(nan_to_null(COUNT)).alias("nb_declarations"),
        F.sum(SURFACE).alias("total_surface_m2"),
        F.sum(CONSUMPTION).alias("total_consumption"),
    )


def pooled_intensity() -> Column:
    """Return the intensity of a :func:`sum_measures` row: a ratio of sums, not a mean of ratios."""
    return intensity("total_consumption", "total_surface_m2")


def category_sums(declarations: DataFrame) -> DataFrame:
    """Apply :func:`sum_measures` to the usable rows per date and category, including the null category."""
    return sum_measures(filter_usable_rows(declarations), [RUN_DATE, CATEGORY])


def category_kpis(sums_df: DataFrame) -> DataFrame:
    """Compute the five published KPIs per date and non-null category from :func:`category_sums`."""
    kpi_cols = (expr.alias(name) for name, expr in _published_figures().items())
    return sums_df.filter(F.col(CATEGORY).isNotNull()).select(
        RUN_DATE, CATEGORY, *kpi_cols
    )


def snapshot_summaries(sums_df: DataFrame) -> DataFrame:
    """Summarize :func:`category_sums` for each date with at least one non-null category.

    The totals and the highest-intensity category use the rounded category KPIs, so they reconcile
    with the category table. The mean and the row count also include rows with a null category.
    """
    kpi_exprs = _published_figures()

    def sum_kpi(name: str) -> Column:
        # The inputs are already rounded, so rounding again only removes order-dependent floating-point error.
        return round_scaled(sum_where(F.col(CATEGORY).isNotNull(), kpi_exprs[name]), 2)

    return (
        sums_df.withColumn("avg_consumption_m2", kpi_exprs["avg_consumption_m2"])
        .groupBy(RUN_DATE)
        .agg(
            sum_kpi("nb_declarations").try_cast("bigint").alias("total_declarations"),
            sum_kpi("total_consumption").alias("total_consumption_kwh"),
            round_exact(F.sum("total_consumption") / F.sum("n_rows"), 2).alias(
                "avg_consumption_kwh"
            ),
            top_label(CATEGORY, "avg_consumption_m2").alias("top_energy_category"),
            F.count(CATEGORY).alias("nb_categories"),
            F.sum("n_rows").alias("rows_processed"),
        )
        .filter(F.col("nb_categories") > 0)
    )


def top_by_intensity(kpis: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` categories per date by rounded intensity, breaking ties by name."""
    order = [nan_to_null("avg_consumption_m2").desc_nulls_last(), CATEGORY]
    ranked_df = top_rows(kpis, [RUN_DATE], order, k)
    return ranked_df.select(
        RUN_DATE, "rank", CATEGORY, "avg_consumption_m2", "nb_declarations"
    )


def rows_extracted(declarations: DataFrame) -> DataFrame:
    """Count the rows per date before any filtering."""
    return declarations.groupBy(RUN_DATE).agg(F.count("*").alias("rows_extracted"))


def hierarchy_rollup(declarations: DataFrame) -> DataFrame:
    """Roll up unrounded sums per date at ``depth`` 0 (all), 1 (group), 2 (category) and 3 (sub-category).

    The finest level is aggregated first, so the grouping sets expand aggregates instead of raw rows.
    """
    leaf_sums_df = sum_measures(
        filter_usable_rows(declarations), [RUN_DATE, *ACTIVITY_COLUMNS]
    )
    sum_cols = leaf_sums_df.drop(RUN_DATE, *ACTIVITY_COLUMNS).columns
    grouping_sets = [
        [RUN_DATE, *ACTIVITY_COLUMNS[:depth]]
        for depth in range(len(ACTIVITY_COLUMNS) + 1)
    ]
    return (
        leaf_sums_df.groupingSets(grouping_sets, RUN_DATE, *ACTIVITY_COLUMNS)
        .agg(
            (len(ACTIVITY_COLUMNS) - F.bit_count(F.grouping_id())).alias("depth"),
            *(F.sum(c).alias(c) for c in sum_cols),
        )
        .select(
            RUN_DATE,
            "depth",
            *ACTIVITY_COLUMNS,
            *sum_cols,
            pooled_intensity().alias("intensity"),
        )
    )


def row_funnel(declarations: DataFrame) -> DataFrame:
    """Count, per date, the rows included in the KPIs and the rows excluded for each reason."""
    surface = nan_to_null(SURFACE)
    consumption = nan_to_null(CONSUMPTION)
    exclusion_rules = {
        "missing_measure": surface.isNull() | consumption.isNull(),
        "no_surface": surface <= 0,
        "negative_consumption": consumption < 0,
        "no_category": F.col(CATEGORY).isNull(),
    }
    status = F.col("fate")
    return (
        declarations.withColumn(
            "fate", first_matching_label(exclusion_rules, otherwise="categorised")
        )
        .groupBy(RUN_DATE)
        .agg(
            F.count("*").alias("rows_extracted"),
            *(
                F.count_if(status == name).alias(name)
                for name in (*exclusion_rules, "categorised")
            ),
            F.count_if(status.isin("no_category", "categorised")).alias(
                "rows_processed"
            ),
            sum_where(status == "no_category", CONSUMPTION).alias("uncategorised_kwh"),
        )
    )


def compare_valid_and_raw(declarations: DataFrame) -> DataFrame:
    """Compare each category's row count, consumption and intensity between all usable rows and valid rows only.

    The measures are critical columns, so the quality gate's duplicate groups already contain them and
    no validity flag has to be joined back to the rows.
    """
    grouped_df = group_by_critical_columns(
        filter_usable_rows(declarations, CATEGORY), DECLARATION_RULES, [RUN_DATE]
    )
    n_rows = F.col("_n_rows")
    is_valid = F.col("_is_valid")
    raw_consumption = F.sum(n_rows * F.col(CONSUMPTION))
    valid_consumption = sum_where(is_valid, CONSUMPTION)
    comparison_df = grouped_df.groupBy(RUN_DATE, CATEGORY).agg(
        F.sum(n_rows).alias("raw_rows"),
        F.count_if(is_valid).alias("valid_rows"),
        raw_consumption.alias("raw_consumption"),
        valid_consumption.alias("valid_consumption"),
        intensity(raw_consumption, F.sum(n_rows * F.col(SURFACE))).alias(
            "raw_intensity"
        ),
        intensity(valid_consumption, sum_where(is_valid, SURFACE)).alias(
            "valid_intensity"
        ),
    )
    return in_bounded_tasks(comparison_df, declarations)


def _published_figures() -> dict[str, Column]:
    """Return the KPIs to 2 decimals. The mean is per row, not per declaration; intensity is first rounded to 4."""
    unrounded = {
        "nb_declarations": F.col("nb_declarations"),
        "total_surface_m2": F.col("total_surface_m2"),
        "total_consumption": F.col("total_consumption"),
        "avg_consumption": F.col("total_consumption") / F.col("n_rows"),
        "avg_consumption_m2": round_scaled(pooled_intensity(), 4),
    }
    return {name: round_scaled(expr, 2) for name, expr in unrounded.items()}
