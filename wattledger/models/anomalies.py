"""Anomaly scoring of declarations against activity and site history baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import any_of
from wattledger.functions.numbers import round_scaled
from wattledger.models.features import log_intensity, safe_log
from wattledger.operators.joins import Lookup
from wattledger.schema import CATEGORY, COUNT, GROUP, SITE, SURFACE, YEAR
from wattledger.sources.scratch import materialize

_MEASURES = ("intensity", "surface", "count")
_SITE_MEASURES = ("intensity", "surface")

# Minimum distinct declarations per category, and years per site, needed to compute a baseline.
_MIN_CATEGORY_DECLARATIONS = 30
_MIN_SITE_YEARS = 3
# Lower bounds on the log-scale spread, so that small changes in a near-constant measure do not score as outliers.
_MIN_CATEGORY_SPREAD = 0.25
_MIN_SITE_SPREAD = 0.1
# Fraction of a normal distribution that lies within one standard deviation.
_ONE_SIGMA_COVERAGE = 0.6827
# Score for a missing, infinite, zero or negative measure, in standard deviations.
_UNUSABLE_MEASURE_SCORE = 6.0


def anomaly_scores(declarations: DataFrame, review_threshold: float = 5.0) -> DataFrame:
    """Add an ``anomaly_score``, its ``main_reason`` and a ``needs_review`` flag to every row.

    The score is the Euclidean norm of these signals, each measured in standard deviations:

    * deviation of log intensity, surface and count from the category median, or from the
      global median if the category is rare or missing;
    * deviation of log intensity and surface from the site's median over all its years;
    * how rarely the category occurs with the row's activity group;
    * a fixed penalty if any measure is missing or invalid.

    Medians and spreads are estimated from quantiles over all snapshots, so they are robust to outliers
    and to a single corrupt snapshot. Logarithms are rounded to 0.01, so exact quantiles need only a
    few thousand counters regardless of the size of a category or site.
    """
    log_measures = dict(
        zip(_MEASURES, (log_intensity(), safe_log(SURFACE), safe_log(COUNT)))
    )
    # Co-locate a declaration's daily duplicates so that later shuffles combine them map-side or compress them well.
    by_site = materialize(
        declarations.hint("rebalance", SITE, YEAR).sortWithinPartitions(SITE, YEAR)
    )
    rows = by_site.withColumns(
        {name: round_scaled(value, 2) for name, value in log_measures.items()}
    )
    deduped = materialize(
        rows.groupBy(SITE, YEAR, GROUP, CATEGORY, *_MEASURES).agg(
            F.count("*").alias("copies")
        )
    )

    sites = Lookup.compute(_compute_site_baselines(deduped), [SITE])
    overall = (
        sites.join(deduped, "left")
        .agg(*_baseline_aggregates(), *map(_site_spread, _SITE_MEASURES))
        .first()
    )
    counts = deduped.groupBy(CATEGORY, GROUP).agg(
        F.when(F.col(GROUP).isNotNull(), F.sum("copies")).alias("filed_rows")
    )
    # Keep only categories frequent enough to have a baseline, which excludes the long tail of free-text values.
    activities = Lookup.compute(
        counts.join(_compute_category_baselines(deduped), CATEGORY), [CATEGORY, GROUP]
    )
    with_baselines = sites.join(activities.join(rows, "left"), "left", key_source=rows)

    def baseline(name: str) -> Column:
        return F.coalesce(name, F.lit(overall[name]))

    signals = {
        f"{m}_for_activity": (F.col(m) - baseline(f"{m}_median"))
        / baseline(f"{m}_spread")
        for m in _MEASURES
    }
    signals |= {
        f"{m}_for_site": (F.col(m) - F.col(f"site_{m}")) / overall[f"site_{m}_spread"]
        for m in _SITE_MEASURES
    }
    signals["group_for_category"] = F.sqrt(
        2 * F.log(F.col("category_rows") / F.col("filed_rows"))
    )
    signals["unusable_measure"] = F.when(
        any_of(F.col(m).isNull() for m in _MEASURES), _UNUSABLE_MEASURE_SCORE
    )

    with_signals = with_baselines.withColumns(
        {name: F.zeroifnull(F.abs(signal)) for name, signal in signals.items()}
    )
    top_signal = F.greatest(
        *(
            F.struct(F.col(name).alias("size"), F.lit(name).alias("name"))
            for name in signals
        )
    )
    return with_signals.select(
        *declarations.columns,
        F.sqrt(sum(F.col(name) ** 2 for name in signals)).alias("anomaly_score"),
        top_signal["name"].alias("main_reason"),
    ).withColumn("needs_review", F.col("anomaly_score") >= review_threshold)


def _baseline_aggregates() -> list[Column]:
    """Build aggregates for each measure's median and spread (half the width of the central 68% interval)."""
    aggregates = []
    for measure in _MEASURES:
        quantiles = F.percentile(
            measure,
            [(1 - _ONE_SIGMA_COVERAGE) / 2, 0.5, (1 + _ONE_SIGMA_COVERAGE) / 2],
            F.col("copies"),
        )
        spread = F.greatest(
            (quantiles[2] - quantiles[0]) / 2, F.lit(_MIN_CATEGORY_SPREAD)
        )
        aggregates += [
            quantiles[1].alias(f"{measure}_median"),
            spread.alias(f"{measure}_spread"),
        ]
    return aggregates


def _compute_category_baselines(deduped: DataFrame) -> DataFrame:
    return (
        deduped.filter(F.col(CATEGORY).isNotNull())
        .groupBy(CATEGORY)
        .agg(
            F.count("*").alias("n_different"),
            F.sum("copies").alias("category_rows"),
            *_baseline_aggregates(),
        )
        .filter(F.col("n_different") >= _MIN_CATEGORY_DECLARATIONS)
        .drop("n_different")
    )


def _compute_site_baselines(deduped: DataFrame) -> DataFrame:
    """Compute the median across snapshots for each site and year, then the median across years for each site."""
    return (
        deduped.dropna(subset=[SITE, YEAR, "intensity"])
        .groupBy(SITE, YEAR)
        .agg(
            *(
                F.percentile(measure, 0.5, F.col("copies")).alias(measure)
                for measure in _SITE_MEASURES
            )
        )
        .groupBy(SITE)
        .agg(
            F.count("*").alias("n_years"),
            *(F.median(measure).alias(f"site_{measure}") for measure in _SITE_MEASURES),
        )
        .filter(F.col("n_years") >= _MIN_SITE_YEARS)
        .drop("n_years")
    )


def _site_spread(measure: str) -> Column:
    deviation = round_scaled(F.abs(F.col(measure) - F.col(f"site_{measure}")), 2)
    spread = F.greatest(
        F.percentile(deviation, _ONE_SIGMA_COVERAGE, F.col("copies")),
        F.lit(_MIN_SITE_SPREAD),
    )
    return spread.alias(f"site_{measure}_spread")
