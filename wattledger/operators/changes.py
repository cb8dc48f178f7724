"""Change detection between consecutive full snapshots."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.aggregates import sum_or_zero, sum_where
from wattledger.functions.columns import nan_safe_cols
from wattledger.operators.kpi import filter_usable_rows
from wattledger.operators.ordering import has_large_group, with_running_sums
from wattledger.operators.run_dates import (
    stack_with_previous_snapshot,
    date_sequence,
    join_per_date,
)
from wattledger.schema import (
    CATEGORY,
    CONSUMPTION,
    CRITICAL_COLUMNS,
    MEASURE_COLUMNS,
    RUN_DATE,
    SITE,
    YEAR,
)
from wattledger.sources.literals import collect_to_literal_df
from wattledger.sources.scratch import in_bounded_tasks


def snapshot_diff(snapshots: DataFrame, dates_per_block: int = 15) -> DataFrame:
    """Build a change feed of rows whose count differs from the previous snapshot, with the change in ``row_delta``.

    A pairwise comparison would shuffle every row twice. Instead, each distinct row gets one counter
    per date in a block of dates, so only the boundary date between two blocks is shuffled twice.
    """
    data_cols = snapshots.drop(RUN_DATE).columns
    dates = date_sequence(snapshots)
    position = F.col("position")
    block_start = F.col("_block_start")
    current_block = position - position % dates_per_block
    is_boundary = (current_block == position) & (position > 0)
    blocks = F.when(
        is_boundary, F.array(position - dates_per_block, position)
    ).otherwise(F.array(current_block))
    row_counts = [
        F.count_if(position - block_start == n) for n in range(dates_per_block + 1)
    ]
    changes = (
        join_per_date(snapshots, dates)
        .withColumn("_block_start", F.explode(blocks))
        .groupBy(block_start, *nan_safe_cols(snapshots, data_cols))
        .agg(
            F.array(*(new - old for old, new in pairwise(row_counts))).alias("_deltas")
        )
        .select("*", F.posexplode("_deltas").alias("_step", "row_delta"))
        .filter(F.col("row_delta") != 0)
        .withColumn("position", block_start + F.col("_step") + 1)
    )
    feed = changes.join(F.broadcast(dates), "position").select(
        RUN_DATE, "previous_date", *data_cols, "row_delta"
    )
    return in_bounded_tasks(feed, snapshots)


def version_ranges(
    snapshots: DataFrame, version_cols: Sequence[str] = (SITE, *CRITICAL_COLUMNS)
) -> DataFrame:
    """Return one validity range per combination of ``version_cols`` and run of consecutive snapshots containing it.

    ``valid_to`` is the first snapshot after the run, or null if the version is current. Days
    without a snapshot do not end a run. Each version is aggregated into a bitmap with one bit per
    snapshot, regardless of duplicate rows, and the rows are shuffled once.
    """
    dates = collect_to_literal_df(date_sequence(snapshots))
    position = F.col("position")
    word_index = F.shiftright(position, 6)
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), position % 64)
    words = [
        F.bit_or(F.when(word_index == n, mask).otherwise(0))
        for n in range(math.ceil(dates.count() / 64))
    ]
    # Render the bitmap oldest snapshot first, to split it into one segment per run: "0110111" gives "011" and "0111".
    bit_string = F.concat(*(F.reverse(F.lpad(F.bin(word), 64, "0")) for word in words))
    prefix_through_run = F.array_join(F.slice("stretches", 1, F.col("number") + 1), "")
    runs = (
        join_per_date(snapshots, dates)
        .groupBy(*nan_safe_cols(snapshots, version_cols))
        .agg(F.regexp_extract_all(bit_string, F.lit(r"\G0*+1+"), 0).alias("stretches"))
        .select("*", F.posexplode_outer("stretches").alias("number", "stretch"))
        .withColumns(
            {
                "last": F.length(prefix_through_run) - 1,
                "n_snapshots": F.length(F.replace("stretch", F.lit("0"))),
            }
        )
        .withColumn("first", F.col("last") - F.col("n_snapshots") + 1)
    )
    start_dates = dates.select(
        F.col("position").alias("first"), F.col(RUN_DATE).alias("valid_from")
    )
    end_dates = dates.select(
        F.col("position").alias("last"), F.col("next_date").alias("valid_to")
    )
    return (
        runs.join(F.broadcast(start_dates), "first")
        .join(F.broadcast(end_dates), "last")
        .select(*version_cols, "valid_from", "valid_to", "n_snapshots")
        .transform(in_bounded_tasks, snapshots)
    )


def consumption_bridge(declarations: DataFrame) -> DataFrame:
    """Break down the change in each category's total consumption into added, removed and revised site-years."""
    is_current = F.col("is_current")
    kwh = F.col(CONSUMPTION)
    usable_df = filter_usable_rows(declarations, CATEGORY).select(
        RUN_DATE, CATEGORY, SITE, YEAR, kwh
    )
    site_years = (
        stack_with_previous_snapshot(usable_df, date_sequence(declarations))
        .groupBy(RUN_DATE, CATEGORY, SITE, YEAR)
        .agg(
            F.sum(F.when(~is_current, kwh)).alias("old"),
            F.sum(F.when(is_current, kwh)).alias("new"),
        )
    )
    old, new = F.col("old"), F.col("new")
    return site_years.groupBy(RUN_DATE, CATEGORY).agg(
        sum_or_zero(old).alias("previous_kwh"),
        sum_where(old.isNull(), new).alias("added_kwh"),
        sum_where(new.isNull(), old).alias("removed_kwh"),
        sum_where(new > old, new - old).alias("raised_kwh"),
        sum_where(new < old, old - new).alias("lowered_kwh"),
        sum_or_zero(new).alias("current_kwh"),
    )


def late_declarations(declarations: DataFrame) -> DataFrame:
    """Count site-years not in any earlier snapshot, per date and consumption year, excluding the earliest date."""
    first_seen = F.col("first_seen")
    site_years = (
        declarations.filter(F.col(SITE).isNotNull())
        .groupBy(SITE, YEAR)
        .agg(F.min(RUN_DATE).alias("first_seen"))
        .withColumn(
            "site_is_new",
            first_seen == F.min(first_seen).over(Window.partitionBy(SITE)),
        )
        .filter(F.col(YEAR).isNotNull())
    )
    preceding_window = (
        Window.partitionBy(YEAR)
        .orderBy(first_seen)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        site_years.groupBy(first_seen, YEAR)
        .agg(
            F.count("*").alias("n_late"),
            F.count_if("site_is_new").alias("from_new_sites"),
        )
        .withColumn(
            "known_before", F.zeroifnull(F.sum("n_late").over(preceding_window))
        )
        .filter(first_seen > declarations.select(F.min(RUN_DATE)).scalar())
    )


def distribution_drift(
    snapshots: DataFrame,
    columns: Sequence[str] = MEASURE_COLUMNS,
    tolerance: float = 0.05,
) -> DataFrame:
    """Measure each numeric column's distribution drift since the previous snapshot.

    ``max_gap`` is the exact two-sample Kolmogorov-Smirnov statistic of the non-null values. A column
    has drifted if that statistic or the change in its null rate exceeds ``tolerance``, or if either
    snapshot has no non-null values.
    """
    group_cols = [RUN_DATE, "column_name", "previous_date"]
    value = F.col("value")
    is_current = F.col("is_current")
    values = snapshots.select(RUN_DATE, *nan_safe_cols(snapshots, columns)).unpivot(
        RUN_DATE, None, "column_name", "value"
    )
    counts = (
        stack_with_previous_snapshot(values, date_sequence(snapshots))
        .groupBy(*group_cols, value)
        .agg(
            F.count_if(is_current).alias("n_new"),
            F.count_if(~is_current).alias("n_old"),
        )
    )
    n_values = {
        side: value.isNotNull().cast("int") * F.col(f"n_{side}")
        for side in ("new", "old")
    }
    running_sums = with_running_sums(
        counts,
        group_cols,
        [value],
        n_values,
        sliced=has_large_group(snapshots, [RUN_DATE]),
    )
    cdf_diff = F.abs(
        F.try_divide("new_through", "new_total")
        - F.try_divide("old_through", "old_total")
    )

    def null_rate(count_col: str) -> Column:
        return sum_where(value.isNull(), count_col) / F.sum(count_col)

    null_rate_diff = F.abs(F.col("null_share") - F.col("previous_null_share"))
    return (
        running_sums.groupBy(*group_cols)
        .agg(
            null_rate("n_new").alias("null_share"),
            null_rate("n_old").alias("previous_null_share"),
            F.max(cdf_diff).alias("max_gap"),
        )
        .withColumn(
            "drifted",
            F.col("max_gap").isNull()
            | (F.col("max_gap") > tolerance)
            | (null_rate_diff > tolerance),
        )
    )
