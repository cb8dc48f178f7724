"""Data quality gate: four validation rules for any table, and a threshold on the ratio of valid rows.

The gate validates data but never cleans it. NaN is treated as null throughout.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from wattledger.functions.aggregates import sum_or_zero, sum_where
from wattledger.functions.columns import all_of, column, nan_safe_col, nan_safe_cols
from wattledger.functions.dates import parse_day, parse_iso_day
from wattledger.operators.joins import Lookup
from wattledger.schema import CRITICAL_COLUMNS, MEASURE_COLUMNS, get_column_types
from wattledger.sources.scratch import in_bounded_tasks
from wattledger.sources.splits import estimate_shuffle_partitions

DEFAULT_THRESHOLD = 0.95

# Sentinel date format: lake jobs infer each snapshot's format by a vote across its rows.
INFER_FORMAT = "guess"

_DATE_LIKE_TYPES = (StringType, DateType, TimestampType, TimestampNTZType)


class InvalidSpec(ValueError):
    """Raised when a quality spec has no critical columns or applies a rule to a column of the wrong type."""


class MissingColumn(ValueError):
    """Raised when a table is missing a critical column."""

    def __init__(self, name: str):
        super().__init__(f"The critical column {name!r} is absent.")
        self.name = name


class QualityGateFailed(ValueError):
    """Raised when a table's ratio of valid rows does not meet the threshold."""

    def __init__(self, valid_rows: int, total_rows: int, threshold: float):
        super().__init__(
            f"{valid_rows} of {total_rows} rows are valid; the gate needs {threshold:.2%}."
        )


@dataclass(frozen=True)
class QualitySpec:
    """Row validation rules and the minimum ratio of valid rows for a table to pass.

    ``critical`` columns must exist, be non-null and together form a unique key.
    ``numeric`` columns must contain non-negative numbers and ``dates`` columns valid dates; these two
    rules skip columns missing from the table. Date strings are parsed as ISO unless ``date_formats``
    gives a Spark datetime pattern for the column. Column names are case-sensitive.
    """

    critical: Sequence[str]
    numeric: Sequence[str] = ()
    dates: Sequence[str] = ()
    threshold: float = DEFAULT_THRESHOLD
    date_formats: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for field_name in ("critical", "numeric", "dates"):
            names = dict.fromkeys(
                name for name in getattr(self, field_name) or () if name is not None
            )
            object.__setattr__(self, field_name, tuple(names))
        if not self.critical:
            raise InvalidSpec("A quality spec needs at least one critical column.")

    @property
    def columns(self) -> tuple[str, ...]:
        """The distinct columns referenced by the rules, in critical, numeric, date order."""
        return tuple(dict.fromkeys([*self.critical, *self.numeric, *self.dates]))

    def check(self, schema: StructType) -> None:
        """Raise :class:`InvalidSpec` or :class:`MissingColumn` if the rules are incompatible with ``schema``."""
        types = get_column_types(schema)
        for field_name, allowed_types in (
            ("numeric", NumericType),
            ("dates", _DATE_LIKE_TYPES),
        ):
            for name in getattr(self, field_name):
                if name in types and not isinstance(types[name], allowed_types):
                    raise InvalidSpec(
                        f"The {types[name].simpleString()} column {name!r} cannot be listed under {field_name}."
                    )
        missing_cols = [name for name in self.critical if name not in types]
        if missing_cols:
            raise MissingColumn(missing_cols[0])


DECLARATION_RULES = QualitySpec(critical=CRITICAL_COLUMNS, numeric=MEASURE_COLUMNS)


def column_checks(rows: DataFrame, spec: QualitySpec) -> dict[str, dict[str, Column]]:
    """Return the row-level predicates, keyed by rule and then by column. They never evaluate to null."""
    spec.check(rows.schema)
    types = get_column_types(rows.schema)

    def parse_date(name: str) -> Column:
        if not isinstance(types[name], StringType):
            return column(name)
        if name in spec.date_formats:
            return parse_day(column(name), spec.date_formats[name])
        return parse_iso_day(column(name))

    return {
        "not_null": {
            name: nan_safe_col(rows, name).isNotNull() for name in spec.critical
        },
        "non_negative": {
            name: (nan_safe_col(rows, name) >= 0).eqNullSafe(True)
            for name in spec.numeric
            if name in types
        },
        "date": {
            name: parse_date(name).isNotNull() for name in spec.dates if name in types
        },
    }


def row_rules(rows: DataFrame, spec: QualitySpec) -> dict[str, Column]:
    """Return one predicate each for ``not_null``, ``non_negative`` and ``date``, true if all its columns pass."""
    return {
        rule: all_of(checks.values())
        for rule, checks in column_checks(rows, spec).items()
    }


def is_unique_valid_row(rows: DataFrame, spec: QualitySpec) -> Column:
    """Return an aggregate that is true if a critical key has exactly one row and it passes the row rules."""
    return (F.count("*") == 1) & F.bool_and(all_of(row_rules(rows, spec).values()))


def group_by_critical_columns(
    rows: DataFrame, spec: QualitySpec, by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Group on ``by`` and the critical columns, computing ``_n_rows``, ``_is_valid`` and any ``aggregates``.

    This detects duplicates in a single shuffle, with partial aggregation collapsing them in each task first.
    """
    spec.check(rows.schema)
    return rows.groupBy(*nan_safe_cols(rows, dict.fromkeys([*by, *spec.critical]))).agg(
        F.count("*").alias("_n_rows"),
        is_unique_valid_row(rows, spec).alias("_is_valid"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def row_counts() -> list[Column]:
    """Return ``total_rows`` and ``valid_rows`` aggregates for the output of :func:`group_by_critical_columns`."""
    return [
        sum_or_zero("_n_rows").alias("total_rows"),
        F.count_if("_is_valid").alias("valid_rows"),
    ]


def with_verdict(counts_df: DataFrame, threshold: float | Column) -> DataFrame:
    """Add the unrounded ``valid_ratio`` and a ``passed`` flag. A row count of zero gives a null ratio, which fails."""
    ratio = F.try_divide("valid_rows", "total_rows")
    return counts_df.withColumns(
        {"valid_ratio": ratio, "passed": (ratio >= threshold).eqNullSafe(True)}
    )


def quality_verdicts(
    rows: DataFrame, spec: QualitySpec, by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate the quality gate per ``by`` group, or for the whole table. Duplicates only count within a group."""
    counts_df = (
        group_by_critical_columns(rows, spec, by)
        .groupBy(*map(column, by))
        .agg(*row_counts())
    )
    return with_verdict(in_bounded_tasks(counts_df, rows), spec.threshold)


def explained_verdicts(
    rows: DataFrame, spec: QualitySpec, by: Sequence[str] = ()
) -> DataFrame:
    """Return :func:`quality_verdicts` with a failing row count per rule. A row can fail multiple rules."""
    rules = row_rules(rows, spec)
    failure_conditions = {
        "null_rows": ~rules["not_null"],
        "sign_rows": ~rules["non_negative"],
        "date_rows": ~rules["date"],
    }
    total_rows, valid_rows = row_counts()
    counts_df = (
        group_by_critical_columns(
            rows,
            spec,
            by,
            **{
                f"_{name}": F.count_if(condition)
                for name, condition in failure_conditions.items()
            },
        )
        .groupBy(*map(column, by))
        .agg(
            total_rows,
            *(sum_or_zero(f"_{name}").alias(name) for name in failure_conditions),
            sum_where(F.col("_n_rows") > 1, "_n_rows").alias("duplicate_rows"),
            valid_rows,
        )
    )
    return with_verdict(in_bounded_tasks(counts_df, rows), spec.threshold)


def validate_quality(rows: DataFrame, spec: QualitySpec) -> DataFrame:
    """Return ``rows`` unchanged if the quality gate passes, otherwise raise. For use with ``DataFrame.transform``."""
    verdict = quality_verdicts(rows, spec).first()
    if not verdict.passed:
        raise QualityGateFailed(verdict.valid_rows, verdict.total_rows, spec.threshold)
    return rows


def flag_rows(rows: DataFrame, spec: QualitySpec, by: Sequence[str] = ()) -> DataFrame:
    """Add ``not_null_ok``, ``non_negative_ok``, ``date_ok``, ``unique_ok`` and ``is_valid`` to every row.

    Every row in a duplicate group fails, including the first. Duplicate keys are found by
    aggregation and joined back, because a window would send all rows of a hot key to a single task.
    """
    flags = {
        f"{rule}_ok": predicate for rule, predicate in row_rules(rows, spec).items()
    }
    flags["unique_ok"] = F.col("_copies").isNull()
    keys = list(dict.fromkeys([*by, *spec.critical]))
    key_counts_df = rows.groupBy(*nan_safe_cols(rows, keys)).agg(
        F.count("*").alias("_copies")
    )
    duplicate_keys = Lookup.compute(
        key_counts_df.filter(F.col("_copies") > 1),
        keys,
        estimate_shuffle_partitions(rows),
    )
    joined_df = duplicate_keys.join_rare(
        rows, "left", F.col("_copies"), on=[nan_safe_col(rows, name) for name in keys]
    )
    return (
        joined_df.withColumns(flags)
        .withColumn("is_valid", all_of(map(F.col, flags)))
        .drop("_copies")
    )
