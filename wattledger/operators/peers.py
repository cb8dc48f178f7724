"""Peer benchmarking of declarations and sites: percentiles, bands, outliers and ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.columns import first_matching_label
from wattledger.functions.numbers import intensity
from wattledger.operators.joins import Lookup
from wattledger.operators.kpi import sum_measures, pooled_intensity, filter_usable_rows
from wattledger.operators.ordering import has_large_group, with_rank, with_running_sums
from wattledger.operators.percentiles import exact_percentiles
from wattledger.schema import CATEGORY, CONSUMPTION, RUN_DATE, SITE, SURFACE, YEAR


def row_intensities(declarations: DataFrame, *required_cols: str) -> DataFrame:
    """Return the usable rows with a row-level ``intensity`` column."""
    return filter_usable_rows(declarations, *required_cols).withColumn(
        "intensity", intensity(CONSUMPTION, SURFACE)
    )


def intensity_percentiles(
    declarations: DataFrame, percents: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Compute exact, unweighted percentiles of row intensity per date and category."""
    return exact_percentiles(
        row_intensities(declarations, CATEGORY),
        [RUN_DATE, CATEGORY],
        "intensity",
        percents,
    )


def intensity_bands(
    declarations: DataFrame, efficient_max: float = 50, poor_min: float = 200
) -> DataFrame:
    """Aggregate row count, surface and consumption per date, category, year and band (efficient, ordinary or poor)."""
    value = F.col("intensity")
    band = first_matching_label(
        {"efficient": value <= efficient_max, "poor": value >= poor_min},
        otherwise="ordinary",
    )
    category_surface = F.sum("total_surface_m2").over(
        Window.partitionBy(RUN_DATE, CATEGORY, YEAR)
    )
    return (
        sum_measures(
            row_intensities(declarations, CATEGORY),
            [RUN_DATE, CATEGORY, YEAR, band.alias("band")],
        )
        .drop("nb_declarations")
        .withColumn("surface_share", F.col("total_surface_m2") / category_surface)
    )


def intensity_outliers(
    declarations: DataFrame, iqr_multiplier: float = 3, min_rows: int = 10
) -> DataFrame:
    """Return rows more than ``iqr_multiplier`` interquartile ranges outside the quartiles of their date and category.

    Categories with fewer than ``min_rows`` rows are skipped because their quartiles are unreliable.
    """
    quartiles_df = intensity_percentiles(declarations, (25, 75)).filter(
        F.col("n_rows") >= min_rows
    )
    value = F.col("intensity")
    q1 = F.col("p25")
    q3 = F.col("p75")
    margin = iqr_multiplier * (q3 - q1)
    side = first_matching_label(
        {"high": value > q3 + margin, "low": value < q1 - margin}
    )
    df = row_intensities(declarations, CATEGORY).select(
        RUN_DATE, CATEGORY, SITE, YEAR, SURFACE, CONSUMPTION, value
    )
    joined_df = Lookup.compute(quartiles_df, [RUN_DATE, CATEGORY]).join(
        df, key_counts=F.col("n_rows")
    )
    return (
        joined_df.drop("n_rows")
        .withColumn("side", side)
        .filter(F.col("side").isNotNull())
    )


def site_peer_ranking(declarations: DataFrame) -> DataFrame:
    """Rank sites by descending intensity within each date, category and year; ties share a rank."""
    keys = [RUN_DATE, CATEGORY, YEAR]
    sites_df = sum_measures(
        filter_usable_rows(declarations, CATEGORY, YEAR, SITE), [*keys, SITE]
    ).select(
        *keys,
        SITE,
        "total_surface_m2",
        "total_consumption",
        pooled_intensity().alias("intensity"),
    )
    totals = {
        "n_peers": F.lit(1),
        "peer_surface": F.col("total_surface_m2"),
        "peer_consumption": F.col("total_consumption"),
    }
    ranked_df = with_rank(
        sites_df,
        keys,
        "intensity",
        SITE,
        totals,
        sliced=has_large_group(declarations, keys),
    )
    peer_intensity = intensity("peer_consumption", "peer_surface").alias(
        "peer_intensity"
    )
    return ranked_df.select(
        *keys,
        SITE,
        "intensity",
        peer_intensity,
        "n_peers",
        F.col("rank").alias("peer_rank"),
    )


def consumption_concentration(declarations: DataFrame, share: float = 0.8) -> DataFrame:
    """Return each date's top-consuming sites, up to and including the one whose cumulative share reaches ``share``."""
    total = F.col("total_consumption")
    sites_df = sum_measures(
        filter_usable_rows(declarations, SITE), [RUN_DATE, SITE]
    ).select(RUN_DATE, SITE, total)
    sliced = has_large_group(declarations, [RUN_DATE])
    cumsum_df = with_running_sums(
        sites_df,
        [RUN_DATE],
        [total.desc(), SITE],
        {"sites": F.lit(1), "kwh": total},
        sliced,
    )
    return cumsum_df.filter(F.try_divide("kwh_before", "kwh_total") < share).select(
        RUN_DATE,
        SITE,
        F.col("sites_through").alias("site_rank"),
        total,
        F.try_divide("kwh_through", "kwh_total").alias("cumulative_share"),
    )
