"""Validation of warehouse table constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from wattledger.functions.columns import any_of, first_matching_label
from wattledger.schema import RUN_DATE, TableSpec


class ConstraintViolation(ValueError):
    """Raised when rows are rejected for violating a table constraint."""


def violation_conditions(
    table: TableSpec, columns: Sequence[str] | None = None
) -> dict[tuple[str, str], Column]:
    """Map each (violation type, column) pair to a non-null, row-level predicate that detects the violation.

    The keys and ``columns`` (default: all non-key columns) are checked before :func:`cast_to_table_schema`.
    A number is out of range if it is not finite or overflows its target type when cast.
    """
    conditions = {("null_key", key): F.col(key).isNull() for key in table.keys}
    for name in (*table.keys, *(columns or table.values)):
        value = F.col(name)
        data_type = table.schema[name].dataType
        if isinstance(data_type, StringType) and table.max_text_length is not None:
            conditions["too_long", name] = value.isNotNull() & (
                F.length(value) > table.max_text_length
            )
        elif isinstance(data_type, NumericType):
            conditions["out_of_range", name] = (
                value.isNotNull() & value.try_cast(data_type).isNull()
            )
    return conditions


def satisfies_constraints(
    table: TableSpec, columns: Sequence[str] | None = None
) -> Column:
    """Return a predicate that is true for rows matching none of the :func:`violation_conditions`."""
    return ~any_of(violation_conditions(table, columns).values())


def cast_to_table_schema(
    df: DataFrame, table: TableSpec, columns: Sequence[str] | None = None
) -> DataFrame:
    """Select the keys and ``columns``, cast to the table's types.

    Integer casts truncate toward zero, and decimal casts round half up.
    """
    names = (*table.keys, *(columns or table.values))
    return df.select(
        *(
            F.col(name).try_cast(table.schema[name].dataType).alias(name)
            for name in names
        )
    )


def affected_dates(table: TableSpec) -> Column:
    """Return an aggregate that collects the distinct run dates, or an empty array for an undated table."""
    return F.collect_set(RUN_DATE if table.is_dated else F.lit(None).cast("date"))


def validate_constraints(
    df: DataFrame, table: TableSpec, columns: Sequence[str] | None = None
) -> list[date]:
    """Return the run dates in ``df``, or raise :class:`ConstraintViolation` on invalid rows or duplicate keys."""
    checks = {
        f"{kind} in {name}": condition
        for (kind, name), condition in violation_conditions(table, columns).items()
    }
    violations_by_key = df.groupBy(*table.keys).agg(
        first_matching_label(
            {
                **{k: F.bool_or(v) for k, v in checks.items()},
                "repeated_key": F.count("*") > 1,
            }
        ).alias("problem")
    )
    violations, dates = violations_by_key.agg(
        F.collect_set("problem"), affected_dates(table)
    ).first()
    if violations:
        raise ConstraintViolation(
            f"Nothing was written to {table.name}: {', '.join(sorted(violations))}."
        )
    return sorted(dates)
