"""Approximate aggregations and sampling that avoid the full shuffle needed for exact results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.columns import column, first_matching_label, nan_safe_col
from wattledger.operators.joins import join_on_keys, lookup
from wattledger.operators.ordering import top_rows
from wattledger.operators.peers import row_intensities
from wattledger.operators.quality import (
    DECLARATION_RULES,
    QualitySpec,
    is_unique_valid_row,
)
from wattledger.operators.run_dates import join_per_date
from wattledger.schema import GROUP, RUN_DATE, SITE

# 2^14 registers: a standard error of 0.8% in 16 KB.
_HLL_LG_CONFIG_K = 14


def intensity_quantiles(
    declarations: DataFrame,
    percents: Sequence[int] = (5, 50, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate row intensity quantiles per date and activity group, and per date (``whole_snapshot``).

    Each quantile is an observed value with a relative rank error of at most ``rank_error``. Only sketches are shuffled.
    """
    quantiles = F.percentile_approx(
        "intensity", [percent / 100 for percent in percents], round(1 / rank_error)
    )
    return (
        row_intensities(declarations)
        .groupingSets([[RUN_DATE, GROUP], [RUN_DATE]], RUN_DATE, GROUP)
        .agg(
            (F.grouping(GROUP) == 1).alias("whole_snapshot"),
            F.count("*").alias("n_rows"),
            quantiles.alias("q"),
        )
        .select(
            RUN_DATE,
            "whole_snapshot",
            GROUP,
            "n_rows",
            *(
                F.col("q")[i].alias(f"p{percent:02}")
                for i, percent in enumerate(percents)
            ),
        )
    )


def site_sketches(declarations: DataFrame) -> DataFrame:
    """Count rows with a non-null site and build a HyperLogLog ``sketch`` of the sites per date and activity group."""
    return (
        declarations.filter(F.col(SITE).isNotNull())
        .groupBy(RUN_DATE, GROUP)
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(SITE, _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def distinct_sites(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``sites`` and cumulative ``sites_to_date`` per date and group from :func:`site_sketches`."""

    def estimate_cardinality(sketch: Column) -> Column:
        # The estimate of an unmerged sketch depends on input order. A self-union makes it deterministic.
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy(GROUP).orderBy(RUN_DATE)
    )
    return sketches.withColumn("so_far", cumulative_sketch).select(
        RUN_DATE,
        GROUP,
        "n_rows",
        estimate_cardinality(F.col("sketch")).alias("sites"),
        estimate_cardinality(F.col("so_far")).alias("sites_to_date"),
    )


def estimate_quality(
    snapshots: DataFrame,
    spec: QualitySpec = DECLARATION_RULES,
    margin: float = 0.01,
    z_score: float = 5,
) -> DataFrame:
    """Estimate each date's valid row ratio to within ``margin`` and label it ``pass``, ``fail`` or ``unsure``.

    The duplicate check is the expensive part of the quality gate, so only a sample of the critical
    column hashes is shuffled. Sampling by hash includes either all duplicates of a row or none.
    Valid rows are unique, so their count in the sample is binomial regardless of the other rows.
    A sample of ``(z_score / margin) ** 2`` rows keeps the error within ``margin`` at ``z_score``
    standard deviations. Dates with fewer rows are counted in full.
    """
    spec.check(snapshots.schema)
    total_rows = F.col("total_rows")
    sample_rate = F.least(F.lit(1.0), (z_score / margin) ** 2 / total_rows)
    key_hash = F.xxhash64(*(nan_safe_col(snapshots, name) for name in spec.critical))
    sampled_key = F.when(_hash_to_uniform(key_hash) <= sample_rate, key_hash)
    ratio = F.col("estimated_ratio")
    verdicts = {
        "pass": ratio >= round(spec.threshold + margin, 9),
        "fail": ratio < round(spec.threshold - margin, 9),
    }
    return (
        join_per_date(
            snapshots, snapshots.groupBy(RUN_DATE).agg(F.count("*").alias("total_rows"))
        )
        .groupBy(RUN_DATE, total_rows, sampled_key.alias("key"))
        .agg(is_unique_valid_row(snapshots, spec).alias("is_valid"))
        .groupBy(RUN_DATE, total_rows)
        .agg(F.count_if(F.col("key").isNotNull() & F.col("is_valid")).alias("found"))
        .withColumn(
            "estimated_ratio",
            F.least(F.lit(1.0), F.col("found") / (sample_rate * total_rows)),
        )
        .drop("found")
        .withColumn("verdict", first_matching_label(verdicts, otherwise="unsure"))
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows per stratum, adding ``stratum_rows`` and a sampling ``weight``.

    Each row gets a random sort key and the rows with the smallest keys are selected. Keys are derived
    from the seed and the row's content, so the sample does not depend on row order or retries.
    Duplicates get separate keys: the smallest of n exponential variates are generated directly from
    their spacings (Renyi, 1953), so a row needs at most ``size`` keys however often it is duplicated.
    Only hashes are shuffled, and the selected rows are joined back afterwards.
    """
    hash_inputs = [
        expr for name in df.columns for expr in (column(name).isNull(), column(name))
    ]
    hashed_df = df.withColumn("_content", F.xxhash64(F.lit(seed), *hash_inputs))
    n_copies = F.col("_copies")
    stratum_rows = F.col("stratum_rows")

    def draw_spacing(index: Column) -> Column:
        return -F.log(_hash_to_uniform(F.xxhash64("_content", index))) / (
            n_copies - index
        )

    hash_counts_df = hashed_df.groupBy(*strata, "_content").agg(
        F.count("*").alias("_copies")
    )
    sort_key = F.aggregate(
        F.sequence(F.lit(0), "_index"),
        F.lit(0.0),
        lambda acc, index: acc + draw_spacing(index),
    )
    n_candidates = F.least(n_copies, F.lit(size)).cast("int")
    candidates_df = hash_counts_df.withColumn(
        "_index", F.explode(F.sequence(F.lit(0), n_candidates - 1))
    )
    draws_df = (
        top_rows(
            candidates_df.withColumn("_ticket", sort_key),
            strata,
            ["_ticket", "_content"],
            size,
        )
        .groupBy(*strata, "_content")
        .agg(F.count("*").alias("_draws"))
    )
    sampled_hashes_df = join_on_keys(
        draws_df, df.groupBy(*strata).agg(F.count("*").alias("stratum_rows")), strata
    )
    sampled_df = lookup(hashed_df, sampled_hashes_df, [*strata, "_content"]).distinct()
    return sampled_df.withColumn(
        "_draw", F.explode(F.sequence(F.lit(1), "_draws"))
    ).select(
        *map(column, df.columns),
        stratum_rows,
        (stratum_rows / F.least(stratum_rows, F.lit(size))).alias("weight"),
    )


def _hash_to_uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value in (0, 1]."""
    return (F.shiftrightunsigned(hash_col, 11) + 1) / float(2**53)
