"""CSV value profiling: missing-value markers, type inference, type errors and schema drift.

As in :mod:`wattledger.operators.csv_structure`, the input has one file per row. Malformed files are
skipped because their fields cannot be mapped to columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.columns import first_matching_label
from wattledger.functions.values import PARSERS, is_missing_marker, parse_text
from wattledger.operators.csv_structure import explode_fields, read_fields
from wattledger.operators.run_dates import stack_with_previous_snapshot, date_sequence
from wattledger.schema import MEASURE_COLUMNS, RUN_DATE, SITE, YEAR
from wattledger.sources.scratch import materialize

# Expected types of the source columns. All other columns are strings.
DECLARED_TYPES = {
    YEAR: "integer",
    SITE: "integer",
    **dict.fromkeys(MEASURE_COLUMNS, "double"),
}

_NARROW_TYPES = ("integer", "double", "boolean")


def count_missing_markers(files: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the occurrences of each missing-value ``marker`` per column."""
    return (
        explode_fields(files)
        .filter(is_missing_marker(F.col("text")))
        .groupBy(*by, "column_name", F.col("text").alias("marker"))
        .agg(F.count("*").alias("n_fields"))
    )


def infer_types(files: DataFrame, by: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that fits every value of each column, and count present and missing values.

    A column with only missing values is ``double``. If there are no records, every column is ``string``.
    """
    columns = _describe_columns(files, by).filter(F.col("column_name").isNotNull())
    return columns.select(*by, "column_name", "inferred_type", "n_values", "n_missing")


def typed_table(files: DataFrame) -> DataFrame:
    """Parse the files into one DataFrame with normalised names, inferred types and nulls for missing-value markers."""
    columns = (
        _describe_columns(files, by=())
        .dropna(subset="column_name")
        .orderBy("position", "column_name")
        .collect()
    )
    records, fields = read_fields(files, [column.column_name for column in columns])
    return records.select(
        *(
            PARSERS[c.inferred_type](fields[c.column_name]).alias(c.column_name)
            for c in columns
        )
    )


def type_errors(
    files: DataFrame,
    by: Sequence[str],
    expected_types: Mapping[str, str] = DECLARED_TYPES,
) -> DataFrame:
    """Count the occurrences of each non-missing ``raw_value`` that fails to parse as its column's expected type."""
    records, fields = read_fields(files, list(expected_types))
    checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(
                PARSERS[dtype](fields[name]).isNull(), parse_text(fields[name])
            ).alias("raw_value"),
            F.lit("number" if dtype == "double" else dtype).alias("expected_type"),
        )
        for name, dtype in expected_types.items()
    ]
    errors = records.select(*by, F.inline(F.array(*checks))).filter(
        F.col("raw_value").isNotNull()
    )
    return errors.groupBy(*errors.columns).agg(F.count("*").alias("n_fields"))


def schema_drift(files: DataFrame) -> DataFrame:
    """Return the columns that were added, were removed or changed type since the previous run date.

    ``files`` must contain one delivery per date. Dates with a malformed file or no records have no
    schema to compare and are skipped.
    """
    has_malformed_file = F.bool_or(F.col("column_name").isNull()).over(
        Window.partitionBy(RUN_DATE)
    )
    schemas = materialize(
        _describe_columns(files, [RUN_DATE])
        .withColumn("rejected", has_malformed_file)
        .filter(~F.col("rejected") & (F.col("n_records") > 0))
        .select(RUN_DATE, "column_name", "inferred_type")
    )
    old, new = F.col("old_type"), F.col("new_type")
    change_kind = first_matching_label(
        {"added": old.isNull(), "removed": new.isNull(), "retyped": old != new}
    )
    return (
        stack_with_previous_snapshot(schemas, date_sequence(schemas))
        .groupBy(RUN_DATE, "column_name", "previous_date")
        .agg(
            F.max(F.when(~F.col("is_current"), F.col("inferred_type"))).alias(
                "old_type"
            ),
            F.max(F.when(F.col("is_current"), F.col("inferred_type"))).alias(
                "new_type"
            ),
        )
        .select(
            RUN_DATE,
            "column_name",
            "previous_date",
            change_kind.alias("change_kind"),
            old,
            new,
        )
        .filter(F.col("change_kind").isNotNull())
    )


def _describe_columns(files: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return value counts and the inferred type for each file group and column.

    A group that contains a malformed file gets an extra row with a null column name.
    """
    text = F.col("text")
    narrowest_type = first_matching_label(
        {dtype: parse(text).isNotNull() for dtype, parse in PARSERS.items()}
    )
    type_counts = (
        explode_fields(files)
        .withColumn("kind", narrowest_type)
        .groupBy(*by, "column_name")
        .agg(
            F.min("position").alias("position"),
            F.count_if(F.col("has_record") & (F.col("position") == 0)).alias(
                "records_opened"
            ),
            F.count("kind").alias("n_values"),
            *(
                F.count_if(F.col("kind") == dtype).alias(f"n_{dtype}")
                for dtype in _NARROW_TYPES
            ),
        )
    )
    n_values = F.col("n_values")
    n_records = F.col("n_records")
    type_conditions = {
        "string": n_records == 0,
        "integer": (F.col("n_integer") == n_values) & (n_values > 0),
        "double": F.col("n_integer") + F.col("n_double") == n_values,
        "boolean": F.col("n_boolean") == n_values,
    }
    return type_counts.withColumn(
        "n_records", F.sum("records_opened").over(Window.partitionBy(*by))
    ).withColumns(
        {
            "inferred_type": first_matching_label(type_conditions, otherwise="string"),
            "n_missing": n_records - n_values,
        }
    )
