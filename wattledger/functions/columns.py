"""Helpers for columns whose names or types are only known at runtime."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from wattledger.functions.numbers import nan_to_null


def quoted(name: str) -> str:
    """Quote ``name`` as a single Spark identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return F.col(quoted(name))


def nan_safe_col(df: DataFrame, name: str) -> Column:
    """Return a column of ``df``, replacing NaN with null for floating-point types."""
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return nan_to_null(column(name))
    return column(name)


def nan_safe_cols(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Apply :func:`nan_safe_col` to each column, preserving its name."""
    return [nan_safe_col(df, name).alias(name) for name in names]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def first_matching_label(
    conditions: dict[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching condition, or ``otherwise`` if none match."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def concat_matching_labels(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated labels of all matching conditions, or an empty string if none match."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )
