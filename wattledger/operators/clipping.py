"""Sigma clipping: compute means after iteratively removing outliers."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.numbers import array_sum
from wattledger.operators.joins import Lookup, join_on_keys
from wattledger.settings import get_max_group_rows
from wattledger.sources.scratch import materialize


@dataclass(frozen=True)
class ClippingRule:
    """Sigma clipping parameters.

    Each iteration removes values more than ``sigmas`` sample standard deviations plus ``slack`` from the mean.
    """

    sigmas: float = 3.0
    slack: float = 1e-6
    max_passes: int = 10

    def reach(self, stddev: Column) -> Column:
        """Return the maximum allowed distance from the mean. A single value has a null ``stddev`` and is kept."""
        return self.sigmas * F.coalesce(stddev, F.lit(0.0)) + self.slack


def clipped_means(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    rule: ClippingRule = ClippingRule(),
) -> DataFrame:
    """Compute ``n_rows``, ``n_kept``, ``n_rounds``, ``raw_mean`` and ``clipped_mean`` for each group.

    ``n_rounds`` counts the iterations that removed at least one value.

    Group sizes are computed first. A small group is shuffled once and runs all iterations in one task.
    A large group is never collected into an array: each iteration is a scan with partial aggregation.
    """
    values = df.select(*by, F.col(value_col).alias("value"))
    aggs = [F.count("*").alias("n_rows"), F.avg("value").alias("raw_mean")]
    is_large = F.col("n_rows") > get_max_group_rows(df.sparkSession)
    large_groups = Lookup.compute(values.groupBy(*by).agg(*aggs).filter(is_large), by)
    small_groups = (
        large_groups.join(values, "left_anti")
        .groupBy(*by)
        .agg(*aggs, F.collect_list("value").alias("values"))
    )
    results = small_groups.select(
        *by,
        "n_rows",
        "raw_mean",
        F.inline(F.array(_sigma_clip_array(F.col("values"), rule))),
    )
    if not large_groups.is_empty:
        large_results = _sigma_clip_distributed(
            materialize(large_groups.join(values, "left_semi")), by, rule
        )
        results = results.unionByName(
            join_on_keys(large_results, large_groups.table, by)
        )
    return results.select(
        *by, "n_rows", "n_kept", "n_rounds", "raw_mean", "clipped_mean"
    )


def _sigma_clip_array(values: Column, rule: ClippingRule) -> Column:
    """Sigma-clip an array column and return a struct of ``n_kept``, ``n_rounds`` and ``clipped_mean``.

    Each sum is passed to the next step through the ``finish`` argument of ``aggregate``. If inlined,
    it would be recomputed for every element.
    """

    def remove_outliers(sample: Column) -> Column:
        def clip_around_mean(total: Column) -> Column:
            def distance(x: Column) -> Column:
                return F.abs(x - total / F.size(sample))

            def filter_inliers(sum_of_squares: Column) -> Column:
                threshold = rule.reach(
                    F.sqrt(sum_of_squares / F.greatest(F.size(sample) - 1, F.lit(1)))
                )
                return F.filter(sample, lambda x: distance(x) <= threshold)

            return F.aggregate(
                sample,
                F.lit(0.0),
                lambda acc, x: acc + distance(x) ** 2,
                filter_inliers,
            )

        return F.aggregate(sample, F.lit(0.0), lambda acc, x: acc + x, clip_around_mean)

    def update_state(state: Column, iteration: Column) -> Column:
        clipped = F.struct(
            remove_outliers(state["kept"]).alias("kept"),
            F.size(state["kept"]).alias("before"),
            iteration.alias("passes"),
        )
        return F.when(F.size(state["kept"]) < state["before"], clipped).otherwise(state)

    def build_result(state: Column) -> Column:
        n_kept = F.size(state["kept"])
        return F.struct(
            n_kept.cast("bigint").alias("n_kept"),
            (state["passes"] - (n_kept == state["before"]).cast("int")).alias(
                "n_rounds"
            ),
            (array_sum(state["kept"]) / n_kept).alias("clipped_mean"),
        )

    initial_state = F.struct(
        values.alias("kept"),
        (F.size(values) + 1).alias("before"),
        F.lit(0).alias("passes"),
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(rule.max_passes)),
        initial_state,
        update_state,
        build_result,
    )


def _sigma_clip_distributed(
    values: DataFrame, by: Sequence[str], rule: ClippingRule
) -> DataFrame:
    """Sigma-clip large groups with one distributed aggregation per iteration.

    The retained values always form an interval, so the only state is a lower and an upper bound per group.
    """
    value = F.col("value")
    mean = F.col("clipped_mean")
    threshold = rule.reach(F.col("deviation"))
    has_outliers = (
        F.greatest(F.col("highest") - mean, mean - F.col("lowest")) > threshold
    )
    remaining = values.withColumns({"low": F.lit(-math.inf), "high": F.lit(math.inf)})
    results = None
    for iteration in range(rule.max_passes + 1):
        stats = materialize(
            remaining.groupBy(*by, "low", "high").agg(
                F.count("*").alias("n_kept"),
                F.avg(value).alias("clipped_mean"),
                F.stddev_samp(value).alias("deviation"),
                F.min(value).alias("lowest"),
                F.max(value).alias("highest"),
            )
        )
        should_clip = has_outliers & F.lit(iteration < rule.max_passes)
        finished_groups = stats.filter(~should_clip).select(
            *by, "n_kept", F.lit(iteration).alias("n_rounds"), mean
        )
        results = (
            finished_groups if results is None else results.unionByName(finished_groups)
        )
        new_bounds = {
            "low": F.greatest("low", mean - threshold),
            "high": F.least("high", mean + threshold),
        }
        bounds_lookup = Lookup.of_stored(
            stats.filter(should_clip).withColumns(new_bounds).select(*by, *new_bounds),
            by,
        )
        if bounds_lookup.is_empty:
            break
        remaining = bounds_lookup.join(values).filter(
            value.between(F.col("low"), F.col("high"))
        )
    return results
