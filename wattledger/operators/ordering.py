"""Running sums and ranks within groups of any size.

A window function sorts each group in a single task. This module instead range-partitions the data
into evenly sized slices, so that a large group spans many partitions. Windows run within each
partition, and a small table of offsets adds the totals from the group's preceding partitions.

Range partitioning costs an extra shuffle. Pass the result of :func:`has_large_group` as ``sliced``
to skip it when every group is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.operators.joins import join_on_keys
from wattledger.settings import get_max_group_rows
from wattledger.sources.scratch import materialize

# monotonically_increasing_id() numbers the rows of partition p from p * 2^33.
_IDS_PER_PARTITION = 2**33


def has_large_group(rows: DataFrame, by: Sequence[str]) -> bool:
    """Return whether any group exceeds the per-task row limit. Only counts are shuffled."""
    return rows.groupBy(*by).count().agg(F.zeroifnull(F.max("count"))).first()[
        0
    ] > get_max_group_rows(rows.sparkSession)


def with_running_sums(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    measures: dict[str, Column],
    sliced: bool = True,
) -> DataFrame:
    """Add running sums and a group total for each named measure.

    ``<name>_before`` excludes the current row, ``<name>_through`` includes it, and ``<name>_total``
    covers the whole group. ``order`` must be unique within each group, and the measures must not
    be null.
    """
    partitions = _RangePartitions(rows, [*by, *order], sliced)
    window = Window.partitionBy("_slice", *by).orderBy(*order)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_cols = []
    for name, expr in measures.items():
        offset = F.zeroifnull(f"_{name}_carried")
        local_sum = F.coalesce(F.sum(expr).over(preceding_frame), F.lit(0))
        sum_cols += [
            (offset + local_sum).alias(f"{name}_before"),
            (offset + (local_sum + expr)).alias(f"{name}_through"),
            F.coalesce(f"_{name}_total", F.sum(expr).over(full_frame)).alias(
                f"{name}_total"
            ),
        ]
    return partitions.with_carries(partitions.rows, by, measures).select(
        *rows.columns, *sum_cols
    )


def with_row_number(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
    sliced: bool = True,
) -> DataFrame:
    """Add a 1-based row number per group. ``order`` must be unique within each group."""
    numbered_df = with_running_sums(rows, by, order, {"_rows": F.lit(1)}, sliced)
    return numbered_df.select(*rows.columns, F.col("_rows_through").alias(output_col))


def with_rank(
    rows: DataFrame,
    by: Sequence[str],
    score_col: str,
    tiebreaker: str,
    totals: dict[str, Column],
    sliced: bool = True,
) -> DataFrame:
    """Add ``rank`` (1 plus the number of rows in the group with a higher score) and each named group total.

    ``tiebreaker`` distinguishes tied rows so that a large tie is spread across partitions. It does not affect the rank.
    """
    partitions = _RangePartitions(rows, [*by, F.desc(score_col), tiebreaker], sliced)
    with_offsets_df = partitions.with_carries(
        partitions.rows, by, {"ahead": F.lit(1), **totals}
    )
    with_offsets_df = partitions.with_carries(
        with_offsets_df, [*by, score_col], {"tied": F.lit(1)}
    )
    window = Window.partitionBy("_slice", *by).orderBy(F.desc(score_col))
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = (
        F.rank().over(window).cast("bigint")
        + F.zeroifnull("_ahead_carried")
        - F.zeroifnull("_tied_carried")
    )
    return with_offsets_df.select(
        *rows.columns,
        rank.alias("rank"),
        *(
            F.coalesce(f"_{name}_total", F.sum(expr).over(full_frame)).alias(name)
            for name, expr in totals.items()
        ),
    )


def top_rows(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with their row number in ``rank``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark keeps only ``k`` rows per
    group in each task before the shuffle. Larger values fall back to range partitioning.
    """
    if k <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = rows.withColumn(
            "rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        ranked_df = with_row_number(rows, by, order, "rank")
    return ranked_df.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


class _RangePartitions:
    """Range-partitioned rows with their partition ID in ``_slice``.

    Spark resamples the range boundaries each time it executes the plan, so the partitions are materialized.
    """

    def __init__(self, rows: DataFrame, order: Sequence[Column | str], sliced: bool):
        self._sliced = sliced
        if sliced:
            meta_cols = {
                "_slice": F.spark_partition_id(),
                "_opens_slice": F.monotonically_increasing_id() % _IDS_PER_PARTITION
                == 0,
            }
            self.rows = materialize(
                rows.repartitionByRange(*order)
                .sortWithinPartitions(*order)
                .withColumns(meta_cols)
            )
        else:
            self.rows = rows.withColumn("_slice", F.lit(0))

    def with_carries(
        self, rows: DataFrame, by: Sequence[str], measures: dict[str, Column]
    ) -> DataFrame:
        """Add each measure's offset (its sum over the group's preceding partitions) and group total.

        Both may be null for a group contained in one partition. A group that spans partitions holds the
        first row of at least one, so there is at most one such group and at most two offset rows per
        partition. This bounds both broadcasts regardless of the data size.
        """
        window = Window.partitionBy(*by).orderBy("_slice")
        frames = {
            "carried": window.rowsBetween(Window.unboundedPreceding, -1),
            "total": window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            ),
        }
        sums = {
            f"_{name}_{kind}": F.sum(f"_{name}").over(frame)
            for name in measures
            for kind, frame in frames.items()
        }
        if not self._sliced:
            return rows.withColumns(dict.fromkeys(sums, F.lit(None)))
        boundary_groups_df = self.rows.filter("_opens_slice").select(*by)
        offsets_df = (
            join_on_keys(self.rows, F.broadcast(boundary_groups_df), by, "left_semi")
            .groupBy("_slice", *by)
            .agg(*(F.sum(expr).alias(f"_{name}") for name, expr in measures.items()))
            .select("_slice", *by, *(total.alias(name) for name, total in sums.items()))
        )
        return join_on_keys(rows, F.broadcast(offsets_df), ["_slice", *by], "left")
