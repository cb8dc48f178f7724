"""Evaluate the quality gate against multiple stored specs at once."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wattledger.functions.aggregates import sum_or_zero
from wattledger.functions.columns import all_of, nan_safe_col, nan_safe_cols
from wattledger.operators.joins import Lookup
from wattledger.operators.quality import (
    DEFAULT_THRESHOLD,
    InvalidSpec,
    MissingColumn,
    QualitySpec,
    is_unique_valid_row,
    row_rules,
    with_verdict,
)
from wattledger.sources.scratch import in_bounded_tasks, materialize_and_measure
from wattledger.sources.splits import estimate_shuffle_partitions

# Maps each valid-row count column to its (spec name, spec) pair.
_SpecsBySlot = Mapping[str, tuple[str, QualitySpec]]


def parse_quality_spec(spec_row: Row) -> QualitySpec:
    """Parse a row of the settings table into a spec. A null or NaN threshold falls back to the default."""
    threshold = (
        DEFAULT_THRESHOLD
        if spec_row.threshold is None or math.isnan(spec_row.threshold)
        else spec_row.threshold
    )
    return QualitySpec(
        spec_row.critical_columns,
        spec_row.numeric_columns,
        spec_row.date_columns,
        threshold,
    )


def verdicts_by_spec(
    df: DataFrame, settings_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return one verdict per spec and ``by`` group: ``passed``, ``failed``, ``missing_column`` or ``bad_spec``.

    ``settings_df`` is hand-written configuration and is collected to the driver to build the rules. A
    spec that cannot be applied does not block the others. Specs with the same critical columns
    share scans and shuffles. Strings are expensive to shuffle, so when a critical column is a string,
    only rows with a duplicate hash are compared by value.
    """
    specs_by_key: dict[frozenset[str], dict[str, QualitySpec]] = defaultdict(dict)
    spec_errors: dict[str, tuple[str, str | None]] = {}
    for spec_row in settings_df.collect():
        try:
            spec = parse_quality_spec(spec_row)
            spec.check(df.schema)
        except InvalidSpec:
            spec_errors[spec_row.spec_name] = ("bad_spec", None)
        except MissingColumn as exc:
            spec_errors[spec_row.spec_name] = ("missing_column", exc.name)
        else:
            specs_by_key[frozenset(spec.critical)][spec_row.spec_name] = spec

    counter = count()
    spec_groups = {
        key: {f"_valid_{next(counter)}": item for item in specs.items()}
        for key, specs in specs_by_key.items()
    }
    string_cols = {name for name, data_type in df.dtypes if data_type == "string"}
    string_keys = [key for key in specs_by_key if key & string_cols]
    passing_counts = (
        _count_passing_row_rules(df, spec).alias(count_col)
        for key in string_keys
        for count_col, (_, spec) in spec_groups[key].items()
    )
    totals_df = df.groupBy(*by).agg(F.count("*").alias("_n_rows"), *passing_counts)
    totals_df, metrics = materialize_and_measure(
        totals_df, n_rows=sum_or_zero("_n_rows")
    )
    candidates_by_key = _find_duplicate_candidates(
        df, string_keys, by, metrics["n_rows"]
    )

    verdict_dfs = [_invalid_spec_verdicts(totals_df, spec_errors, by)]
    for key, specs_by_col in spec_groups.items():
        group_cols = nan_safe_cols(df, dict.fromkeys([*by, *sorted(key)]))
        if key in candidates_by_key:
            partial_counts_df = totals_df.unionByName(
                _duplicate_adjustments(
                    candidates_by_key[key], group_cols, specs_by_col
                ),
                allowMissingColumns=True,
            )
        else:
            partial_counts_df = _group_counts(df, group_cols, specs_by_col)
        verdict_dfs.append(
            _compute_spec_verdicts(df, partial_counts_df, specs_by_col, by)
        )
    return reduce(DataFrame.unionByName, verdict_dfs)


def _count_passing_row_rules(df: DataFrame, spec: QualitySpec) -> Column:
    """Return an aggregate that counts the rows passing the row-level rules, ignoring uniqueness."""
    return F.count_if(all_of(row_rules(df, spec).values()))


def _find_duplicate_candidates(
    df: DataFrame, keys: Iterable[frozenset[str]], by: Sequence[str], n_rows: int
) -> dict[frozenset[str], DataFrame]:
    """Map each mostly unique key (a set of critical columns) to a subset of rows containing all its duplicates.

    Rows with a null critical value are excluded, since they and their duplicates fail anyway. Duplicates on
    a key are also duplicates on any subset of its columns, so a key reuses the candidates of such a subset.
    """
    candidates_by_key: dict[frozenset[str], DataFrame] = {}
    for key in sorted(keys, key=len):
        if subset_keys := [
            other_key for other_key in candidates_by_key if other_key < key
        ]:
            candidates_by_key[key] = candidates_by_key[subset_keys[-1]]
            continue
        non_null_df = df.filter(
            all_of(nan_safe_col(df, name).isNotNull() for name in sorted(key))
        )
        hashed_df = non_null_df.withColumn(
            "_hash", F.xxhash64(*nan_safe_cols(df, [*by, *sorted(key)]))
        )
        hash_counts_df = hashed_df.groupBy("_hash").agg(F.count("*").alias("_copies"))
        duplicate_hashes = Lookup.compute(
            hash_counts_df.filter(F.col("_copies") > 1),
            ["_hash"],
            estimate_shuffle_partitions(df),
        )
        if duplicate_hashes.table.agg(sum_or_zero("_copies")).first()[0] < n_rows / 2:
            candidates_by_key[key] = duplicate_hashes.candidates(hashed_df)
    return candidates_by_key


def _group_counts(
    df: DataFrame, group_cols: Sequence[Column], specs_by_col: _SpecsBySlot
) -> DataFrame:
    """Return each group's row count and its valid row count under each spec."""
    valid_counts = (
        is_unique_valid_row(df, spec).cast("bigint").alias(count_col)
        for count_col, (_, spec) in specs_by_col.items()
    )
    return df.groupBy(*group_cols).agg(F.count("*").alias("_n_rows"), *valid_counts)


def _duplicate_adjustments(
    df: DataFrame, group_cols: Sequence[Column], specs_by_col: _SpecsBySlot
) -> DataFrame:
    """Return the per-group adjustments (0 or less) that subtract duplicates from :func:`_count_passing_row_rules`."""
    adjustments = (
        (
            is_unique_valid_row(df, spec).cast("bigint")
            - _count_passing_row_rules(df, spec)
        ).alias(count_col)
        for count_col, (_, spec) in specs_by_col.items()
    )
    return df.groupBy(*group_cols).agg(*adjustments)


def _compute_spec_verdicts(
    df: DataFrame,
    partial_counts_df: DataFrame,
    specs_by_col: _SpecsBySlot,
    by: Sequence[str],
) -> DataFrame:
    results = [
        F.struct(
            F.lit(name).alias("spec_name"),
            F.lit(spec.threshold).alias("threshold"),
            sum_or_zero(count_col).alias("valid_rows"),
        )
        for count_col, (name, spec) in specs_by_col.items()
    ]
    counts_df = partial_counts_df.groupBy(*by).agg(
        F.sum("_n_rows").alias("total_rows"), F.array(*results).alias("results")
    )
    per_spec_df = in_bounded_tasks(
        counts_df.select(*by, "total_rows", F.inline("results")), df
    )
    return with_verdict(per_spec_df, F.col("threshold")).select(
        "spec_name",
        *by,
        F.when(F.col("passed"), "passed").otherwise("failed").alias("status"),
        F.lit(None).cast("string").alias("missing_column"),
        "total_rows",
        "valid_rows",
        "valid_ratio",
    )


def _invalid_spec_verdicts(
    totals_df: DataFrame,
    spec_errors: Mapping[str, tuple[str, str | None]],
    by: Sequence[str],
) -> DataFrame:
    results = F.array(
        *(F.struct(*map(F.lit, (name, *error))) for name, error in spec_errors.items())
    )
    return (
        totals_df.withColumnRenamed("_n_rows", "total_rows")
        .select(
            "*",
            F.inline(
                results.cast(
                    "array<struct<spec_name:string,status:string,missing_column:string>>"
                )
            ),
        )
        .select(
            "spec_name",
            *by,
            "status",
            "missing_column",
            "total_rows",
            F.lit(None).cast("bigint").alias("valid_rows"),
            F.lit(None).cast("double").alias("valid_ratio"),
        )
    )
