"""Helpers for filtering, joining and sequencing by run date.

A table with one narrow row per run date stays small (36,525 rows per century) regardless of
data volume. These are the only tables that this library collects, or broadcasts
without checking their size first.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.schema import RUN_DATE


def dates_in(df: DataFrame) -> list[date]:
    """Return the distinct non-null run dates in ascending order."""
    return sorted(
        run_date
        for (run_date,) in df.select(RUN_DATE).distinct().collect()
        if run_date is not None
    )


def filter_run_dates(df: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Filter to the given run dates, allowing partition pruning on a partitioned source."""
    return df.filter(F.col(RUN_DATE).isin(list(dates)))


def join_per_date(
    df: DataFrame, per_date_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Broadcast join a table with at most one row per run date, avoiding a shuffle of ``df``."""
    return df.join(F.broadcast(per_date_df), RUN_DATE, how)


def latest_snapshot(df: DataFrame) -> DataFrame:
    """Return the rows for the latest run date."""
    return df.filter(F.col(RUN_DATE) == df.select(F.max(RUN_DATE)).scalar())


def build_date_spine(df: DataFrame) -> DataFrame:
    """Return one row per calendar day from the earliest to the latest run date in ``df``."""
    return df.agg(F.sequence(F.min(RUN_DATE), F.max(RUN_DATE)).alias("days")).select(
        F.explode("days").alias(RUN_DATE)
    )


def date_sequence(df: DataFrame) -> DataFrame:
    """Return each distinct run date with its zero-based ``position``, ``previous_date`` and ``next_date``."""
    sorted_dates_df = (
        df.select(RUN_DATE)
        .distinct()
        .agg(F.sort_array(F.collect_list(RUN_DATE)).alias("dates"))
    )
    return sorted_dates_df.select(
        "dates", F.posexplode("dates").alias("position", RUN_DATE)
    ).select(
        RUN_DATE,
        "position",
        F.get("dates", F.col("position") - 1).alias("previous_date"),
        F.get("dates", F.col("position") + 1).alias("next_date"),
    )


def stack_with_previous_snapshot(df: DataFrame, sequence_df: DataFrame) -> DataFrame:
    """Stack the current and ``previous_date`` rows for every date in a :func:`date_sequence` except the first.

    ``is_current`` distinguishes the two. A single aggregation can then compare all consecutive snapshots,
    with partial aggregation collapsing duplicate rows that would fan out in a self-join.
    """

    def build_snapshot_tag(run_date_col: str, previous_date_col: str, is_current: bool):
        return F.struct(
            F.col(run_date_col).alias(RUN_DATE),
            F.col(previous_date_col).alias("previous_date"),
            F.lit(is_current).alias("is_current"),
        )

    snapshot_tags = F.array(
        build_snapshot_tag(RUN_DATE, "previous_date", True),
        build_snapshot_tag("next_date", RUN_DATE, False),
    )
    data_cols = [name for name in df.columns if name != RUN_DATE]
    return (
        join_per_date(df, sequence_df)
        .select(F.inline(snapshot_tags), *data_cols)
        .dropna(subset=[RUN_DATE, "previous_date"])
    )
