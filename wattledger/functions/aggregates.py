"""Aggregate expressions. All support partial aggregation, so no single task has to process a whole group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import any_of


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Apply :func:`sum_or_zero` to the rows that match the condition."""
    return sum_or_zero(
        F.when(condition, F.col(value) if isinstance(value, str) else value)
    )


def top_label(label_col: str, score_col: str) -> Column:
    """Return the label with the highest score, breaking ties by ascending code point order.

    Rows with a null label or score are ignored, and NaN scores rank last.
    """
    candidate = F.struct(
        (-F.col(score_col)).alias("order"), F.col(label_col).alias("label")
    )
    return F.min(
        F.when(F.col(label_col).isNotNull() & F.col(score_col).isNotNull(), candidate)
    )["label"]


def has_three_values(value_col: str) -> Column:
    """Check whether a group has at least three distinct values, avoiding the shuffle of a distinct count.

    With only two values, any bit shared by the minimum and maximum hash is the same in all hashes.
    The probability of missing a third value is (3/4)^64 per hash function, or 1e-24 with three.
    """

    def has_third_hash(hashed: Column) -> Column:
        return F.bit_or(hashed).bitwiseXOR(F.bit_and(hashed)) != F.min(
            hashed
        ).bitwiseXOR(F.max(hashed))

    return any_of(
        has_third_hash(F.xxhash64(F.lit(seed), value_col)) for seed in range(3)
    )
