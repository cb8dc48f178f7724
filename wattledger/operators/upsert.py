"""Upserts between DataFrames. Keys are unique on both sides, so the joins have no hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_by_key(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert rows with new keys, replace rows with matching keys and keep all others."""
    return (
        target_df.join(updates_df, list(keys), "left_anti")
        .unionByName(updates_df)
        .select(*target_df.columns)
    )


def upsert_columns(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Upsert only ``columns``, including null values. Other columns are unchanged, or null for new keys."""
    if set(target_df.columns) == {*keys, *columns}:
        return upsert_by_key(target_df, updates_df.select(*target_df.columns), keys)
    change = F.col("_change")
    joined_df = target_df.join(
        updates_df.select(*keys, F.struct(*columns).alias("_change")),
        list(keys),
        "full",
    )
    new_values = {
        name: F.when(change.isNull(), F.col(name)).otherwise(change[name])
        for name in columns
    }
    return joined_df.withColumns(new_values).select(*target_df.columns)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_cols``, treating nulls as earliest.

    Uses an aggregate rather than a window so that partial aggregation reduces hot keys within each task.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)
