"""Deduplicate declarations to one record per site and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.columns import nan_safe_cols
from wattledger.operators.joins import Lookup
from wattledger.operators.kpi import filter_usable_rows
from wattledger.schema import (
    ACTIVITY_COLUMNS,
    CONSUMPTION,
    COUNT,
    CRITICAL_COLUMNS,
    MEASURE_COLUMNS,
    RUN_DATE,
    SITE,
    SURFACE,
    YEAR,
)
from wattledger.settings import (
    get_max_group_rows,
    get_parallelism,
    get_shuffle_partitions,
)

_SITE_YEAR = [RUN_DATE, SITE, YEAR]
# Each task buffers its rows in a hash table and two sorts, using about 1 kB per row in total.
_ROWS_PER_TASK = 400_000


def resolve_site_years(declarations_df: DataFrame) -> DataFrame:
    """Return the preferred version per date, site and year, with the ``surplus_kwh`` of all other usable rows.

    A version is a distinct combination of site and critical values. The most recently published version is
    selected, based on its ``first_seen`` date. Ties are broken by consumption, surface, count and labels, in
    that order, descending with nulls last. Later snapshots never change earlier results.

    Rows are shuffled once, by site and year. Skewed keys with too many rows for one task are deduplicated
    and salted instead: a version is selected per salt bucket, and then across the buckets.
    """
    spark = declarations_df.sparkSession
    usable_df = filter_usable_rows(declarations_df, SITE, YEAR)
    key_counts_df = usable_df.groupBy(SITE, YEAR).count()
    skewed_keys = Lookup.compute(
        key_counts_df.filter(F.col("count") > get_max_group_rows(spark)).drop("count"),
        [SITE, YEAR],
    )
    n_partitions = max(get_parallelism(spark), usable_df.count() // _ROWS_PER_TASK + 1)
    resolved_df = _select_preferred_versions(
        _build_candidate_versions(
            skewed_keys.join(usable_df, "left_anti").repartition(
                n_partitions, SITE, YEAR
            )
        )
    )
    if not skewed_keys.is_empty:
        salt = F.pmod(F.xxhash64("version"), get_shuffle_partitions(spark))
        salted_df = _build_candidate_versions(
            skewed_keys.join(usable_df, "left_semi")
        ).withColumn("slice", salt)
        resolved_df = resolved_df.unionByName(
            _select_preferred_versions(_select_preferred_versions(salted_df, "slice"))
        )
    version_cols = (
        f"version.{name}"
        for name in (*ACTIVITY_COLUMNS, *MEASURE_COLUMNS, "first_seen")
    )
    return resolved_df.select(
        *_SITE_YEAR, *version_cols, "n_rows", "n_versions", "surplus_kwh"
    )


def _build_candidate_versions(usable_df: DataFrame) -> DataFrame:
    """Return one row per date and version, with metrics computed as if it were the site-year's only version."""
    n_rows = F.col("n_rows")
    version_counts_df = usable_df.groupBy(
        RUN_DATE, SITE, *nan_safe_cols(usable_df, CRITICAL_COLUMNS)
    ).agg(F.count("*").alias("n_rows"))
    # A version has at most one row per run date here, so the window partitions are small.
    first_seen = (
        F.min(RUN_DATE)
        .over(Window.partitionBy(SITE, *CRITICAL_COLUMNS))
        .alias("first_seen")
    )
    return version_counts_df.select(
        *_SITE_YEAR,
        F.struct(first_seen, CONSUMPTION, SURFACE, COUNT, *ACTIVITY_COLUMNS).alias(
            "version"
        ),
        n_rows,
        F.lit(1).alias("n_versions"),
        F.when(n_rows > 1, (n_rows - 1) * F.col(CONSUMPTION))
        .otherwise(0.0)
        .alias("surplus_kwh"),
    )


def _select_preferred_versions(candidates_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Select the highest version per date, site, year and ``extra_keys``, with metrics summed over all candidates."""
    ordered_window = Window.partitionBy(SITE, YEAR, RUN_DATE, *extra_keys).orderBy(
        "version"
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    # Sum the superseded versions: subtracting a huge selected value from the total would round away a small surplus.
    superseded_kwh = F.coalesce(
        F.sum(F.col("version")[CONSUMPTION]).over(preceding_window), F.lit(0.0)
    )
    running_totals_df = candidates_df.select(
        *_SITE_YEAR,
        "version",
        *(
            F.sum(name).over(running_window).alias(name)
            for name in ("n_rows", "n_versions")
        ),
        (F.sum("surplus_kwh").over(running_window) + superseded_kwh).alias(
            "surplus_kwh"
        ),
        F.lead(SITE).over(ordered_window).isNull().alias("wins"),
    )
    return running_totals_df.filter("wins").drop("wins")
