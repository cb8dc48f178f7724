"""Exact percentiles for groups of any size, without fully sorting the large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.columns import any_of
from wattledger.functions.numbers import clamp
from wattledger.operators.joins import Lookup
from wattledger.operators.ordering import with_running_sums
from wattledger.settings import get_max_group_rows

# Adjacent bins differ by about 1%. The full range of doubles fits in fewer than 300,000 bins.
_BINS_PER_DOUBLING = 64


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return ``n_rows`` and a ``p<percent>`` column for each integer in ``percents``, per group.

    ``value_col`` must be non-null. With the n values sorted and indexed from 0, a percentile lies at
    position ``percent / 100 * (n - 1)`` and is linearly interpolated between the adjacent values.

    Each small group is sorted in a single task. For large groups, a histogram first identifies the few
    bins that contain the target positions, and only the values in those bins are shuffled and sorted.
    """
    values_df = df.select(*by, F.col(value_col).alias("value"))
    large_groups = Lookup.compute(_find_target_bins(values_df, by, percents), by)
    ranked_df = _rank_all_values(
        large_groups.join(values_df, "left_anti", key_counts=F.col("group_size")), by
    )
    if not large_groups.is_empty:
        ranked_df = ranked_df.unionByName(
            _rank_within_bins(
                large_groups.join(values_df, key_counts=F.col("group_size")), by
            )
        )

    bound_aggs, percentiles = [], []
    for percent in percents:
        for side, position in zip(("below", "above"), _bounding_positions(percent)):
            bound_aggs.append(
                F.max(F.when(_covers_position(position), F.col("value"))).alias(
                    f"{side}_{percent}"
                )
            )
        lower = F.col(f"below_{percent}")
        upper = F.col(f"above_{percent}")
        interpolated = F.least(
            lower + (upper - lower) * (_position_in_hundredths(percent) % 100 / 100),
            upper,
        )
        percentiles.append(
            F.when(lower == upper, lower).otherwise(interpolated).alias(f"p{percent}")
        )
    return (
        ranked_df.groupBy(*by, "n_total")
        .agg(*bound_aggs)
        .select(*by, F.col("n_total").alias("n_rows"), *percentiles)
    )


def _find_target_bins(
    values_df: DataFrame, by: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return each large group's size and a map from each target bin to the number of values in lower bins."""
    histogram_df = values_df.groupBy(*by, _bin_index().alias("bin")).count()
    is_target_bin = any_of(
        _covers_position(position)
        for percent in percents
        for position in _bounding_positions(percent)
    )
    return (
        with_running_sums(
            histogram_df, by, ["bin"], {"n": F.col("count")}, sliced=False
        )
        .filter(
            (F.col("n_total") > get_max_group_rows(values_df.sparkSession))
            & is_target_bin
        )
        .groupBy(*by, F.col("n_total").alias("group_size"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "n_before"))).alias(
                "offsets"
            )
        )
    )


def _rank_all_values(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    ordered_window = Window.partitionBy(*by).orderBy("value")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = values_df.withColumns(
        {
            "n_through": F.row_number().over(ordered_window),
            "n_total": F.count("*").over(full_window),
        }
    )
    return ranked_df.withColumn("n_before", F.col("n_through") - 1)


def _rank_within_bins(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    offset = F.col("offset")
    counts_df = (
        values_df.withColumn("offset", F.try_element_at("offsets", _bin_index()))
        .filter(offset.isNotNull())
        .groupBy(*by, "group_size", offset, "value")
        .count()
    )
    return with_running_sums(
        counts_df, [*by, "offset"], ["value"], {"n": F.col("count")}
    ).select(
        *by,
        "value",
        (offset + F.col("n_before")).alias("n_before"),
        (offset + F.col("n_through")).alias("n_through"),
        F.col("group_size").alias("n_total"),
    )


def _bin_index() -> Column:
    """Return a log-scale bin index that is monotonically non-decreasing in ``value``."""
    value = F.col("value")
    magnitude = F.floor(
        (clamp(F.log2(F.abs(value)), -1100.0, 1100.0) + 1101) * _BINS_PER_DOUBLING
    )
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def _position_in_hundredths(percent: int) -> Column:
    return (F.col("n_total") - 1) * percent


def _bounding_positions(percent: int) -> list[Column]:
    """Return the floor and ceiling of a percentile's position."""
    return [
        F.call_function("div", _position_in_hundredths(percent) + offset, F.lit(100))
        for offset in (0, 99)
    ]


def _covers_position(position: Column) -> Column:
    return (F.col("n_before") <= position) & (position < F.col("n_through"))
