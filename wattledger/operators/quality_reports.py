"""Data quality reports for snapshots: which rules fail, where, and on which values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from wattledger.functions.aggregates import sum_where
from wattledger.functions.columns import any_of, nan_safe_col, nan_safe_cols
from wattledger.operators.joins import Lookup
from wattledger.operators.kpi import filter_usable_rows
from wattledger.operators.quality import (
    DECLARATION_RULES,
    QualitySpec,
    column_checks,
    group_by_critical_columns,
    row_counts,
    with_verdict,
)
from wattledger.operators.run_dates import join_per_date
from wattledger.schema import CONSUMPTION, MEASURE_COLUMNS, RUN_DATE, SITE, YEAR
from wattledger.sources.scratch import in_bounded_tasks, materialize
from wattledger.sources.splits import estimate_shuffle_partitions


def rule_failures(
    snapshots_df: DataFrame, spec: QualitySpec = DECLARATION_RULES
) -> DataFrame:
    """Return the count and share of failing rows per date, rule and column. ``unique`` uses the column name ``*``."""
    checks = [
        (rule, name, predicate)
        for rule, predicates in column_checks(snapshots_df, spec).items()
        for name, predicate in predicates.items()
    ]
    per_key_aggs = {
        f"_failing_{i}": F.count_if(~predicate)
        for i, (_, _, predicate) in enumerate(checks)
    }
    failure_counts = {
        (rule, name): F.sum(count_col)
        for (rule, name, _), count_col in zip(checks, per_key_aggs)
    }
    failure_counts["unique", "*"] = sum_where(F.col("_n_rows") > 1, "_n_rows")
    results = [
        F.struct(
            F.lit(rule).alias("rule_name"),
            F.lit(name).alias("column_name"),
            count.alias("failing_rows"),
        )
        for (rule, name), count in failure_counts.items()
    ]
    return (
        group_by_critical_columns(snapshots_df, spec, [RUN_DATE], **per_key_aggs)
        .groupBy(RUN_DATE)
        .agg(F.sum("_n_rows").alias("total_rows"), F.array(*results).alias("results"))
        .select(RUN_DATE, "total_rows", F.inline("results"))
        .withColumn("failing_share", F.col("failing_rows") / F.col("total_rows"))
        .drop("total_rows")
        .transform(in_bounded_tasks, snapshots_df)
    )


def duplicate_groups(
    snapshots_df: DataFrame, spec: QualitySpec = DECLARATION_RULES
) -> DataFrame:
    """Return the groups that fail the uniqueness rule, with their row counts and distinct site counts.

    A distinct count would shuffle every row twice. Comparing the minimum and maximum site determines the
    count for nearly all groups, so the distinct count only runs on the remaining ones.
    """
    spec.check(snapshots_df.schema)
    keys = [RUN_DATE, *spec.critical]
    sites_df = snapshots_df.select(
        *nan_safe_cols(snapshots_df, keys), F.col(SITE).alias("_site")
    )
    n_non_null = F.count("_site")
    has_one_site = F.min("_site") == F.max("_site")
    groups_df = materialize(
        sites_df.groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.when(has_one_site, 1).when(n_non_null <= 2, n_non_null).alias("n_sites"),
        )
        .filter(F.col("n_rows") > 1),
        estimate_shuffle_partitions(snapshots_df),
    )
    unresolved_groups = Lookup.of_stored(
        groups_df.filter(F.col("n_sites").isNull()), keys
    )
    site_counts_df = (
        unresolved_groups.join(sites_df)
        .groupBy(*keys, "n_rows")
        .agg(F.count_distinct("_site").alias("n_sites"))
    )
    return groups_df.filter(F.col("n_sites").isNotNull()).unionByName(site_counts_df)


def conflicting_site_years(declarations_df: DataFrame) -> DataFrame:
    """Return site-years that repeat in a snapshot with different measures, which the quality gate does not detect.

    ``excess_kwh`` is a lower bound on the KPI overstatement: the rows' total consumption minus the maximum.
    """
    measures = [nan_safe_col(declarations_df, name) for name in MEASURE_COLUMNS]
    has_conflict = any_of(
        (F.min(m) != F.max(m)) | F.count(m).between(1, F.count("*") - 1)
        for m in measures
    )
    return (
        filter_usable_rows(declarations_df, SITE, YEAR)
        .groupBy(RUN_DATE, SITE, YEAR)
        .agg(
            F.count("*").alias("n_rows"),
            F.min(CONSUMPTION).alias("lowest_kwh"),
            F.max(CONSUMPTION).alias("highest_kwh"),
            (F.sum(CONSUMPTION) - F.max(CONSUMPTION)).alias("excess_kwh"),
            has_conflict.alias("disagree"),
        )
        .filter("disagree")
        .drop("disagree")
    )


def quality_by(
    snapshots_df: DataFrame,
    columns: Sequence[str],
    spec: QualitySpec = DECLARATION_RULES,
) -> DataFrame:
    """Evaluate the quality gate by date and critical ``columns``, with each group's share of the date's invalid rows."""
    if not set(columns) <= set(spec.critical):
        raise ValueError(
            "Quality can only be split by critical columns, since duplicates agree on no others."
        )
    groups_df = group_by_critical_columns(snapshots_df, spec, [RUN_DATE])
    counts_df = materialize(
        groups_df.groupBy(RUN_DATE, *columns).agg(*row_counts()),
        estimate_shuffle_partitions(snapshots_df),
    )
    invalid_rows = F.col("total_rows") - F.col("valid_rows")
    per_date_df = counts_df.groupBy(RUN_DATE).agg(
        F.sum(invalid_rows).alias("invalid_on_date")
    )
    return (
        join_per_date(with_verdict(counts_df, spec.threshold), per_date_df)
        .withColumn("share_of_invalid", F.try_divide(invalid_rows, "invalid_on_date"))
        .drop("invalid_on_date")
    )


def profile_columns(snapshots_df: DataFrame) -> DataFrame:
    """Profile each column per date: null, exact distinct and negative counts, plus min, max and mean.

    Min, max and mean use the length for strings. All columns are unpivoted and counted by value in one
    scan, so the distinct counts share a single shuffle instead of needing one each.
    """

    def build_unpivot_struct(name: str) -> Column:
        data_type = snapshots_df.schema[name].dataType
        if isinstance(data_type, NumericType):
            target_type = "bigint" if isinstance(data_type, IntegralType) else "double"
        else:
            target_type = "string"
        values = {
            sql_type: (
                nan_safe_col(snapshots_df, name)
                if sql_type == target_type
                else F.lit(None)
            )
            for sql_type in sql_types
        }
        return F.struct(
            F.lit(name).alias("column_name"),
            *(v.cast(k).alias(f"as_{k}") for k, v in values.items()),
        )

    sql_types = ("bigint", "double", "string")
    unpivoted_df = snapshots_df.select(
        RUN_DATE,
        F.inline(
            F.array(*map(build_unpivot_struct, snapshots_df.drop(RUN_DATE).columns))
        ),
    )
    value, frequency = F.col("size"), F.col("count")
    return (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .withColumn("size", F.coalesce("as_double", "as_bigint", F.length("as_string")))
        .groupBy(RUN_DATE, "column_name")
        .agg(
            sum_where(value.isNull(), frequency).alias("n_null"),
            F.count(value).alias("n_distinct"),
            sum_where(value < 0, frequency).alias("n_negative"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.try_divide(
                F.sum(value * frequency), sum_where(value.isNotNull(), frequency)
            ).alias("mean_value"),
        )
    )
