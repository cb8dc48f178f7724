"""Activity category prediction from a row's group, sub-category and measures."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.numbers import array_sum
from wattledger.models.features import log_intensity, safe_log
from wattledger.operators.joins import Lookup
from wattledger.schema import CATEGORY, COUNT, GROUP, SUBCATEGORY, SURFACE
from wattledger.sources.scratch import materialize

# Pseudo-count that smooths each category's counts toward the overall training distribution.
_PRIOR_ROWS = 1.0

_EVIDENCE_KEY = ("feature", "label")


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes classifier over group, sub-category and log-binned surface, intensity and count.

    ``candidates`` is a single row with the candidate categories and their row counts. ``evidence``
    maps each feature value to its log-likelihood under every candidate. Null and unseen values
    are ignored. Training counts the feature values in a single pass.
    """

    candidates: DataFrame
    evidence: Lookup

    @classmethod
    def fit(cls, training: DataFrame, min_share: float = 0.005) -> CategoryModel:
        """Fit the categories with at least ``min_share`` of the labelled rows (at most ``1 / min_share`` of them)."""
        labelled = training.filter(F.col(CATEGORY).isNotNull())
        share = F.col("n") / labelled.select(F.count("*")).scalar()
        common = (
            labelled.groupBy(F.col(CATEGORY).alias("name"))
            .agg(F.count("*").alias("n"))
            .filter(share >= min_share)
        )
        candidates = materialize(
            common.agg(
                F.sort_array(F.collect_list(F.struct("name", "n"))).alias("candidates")
            )
        )

        category_names = candidates.select(F.explode("candidates.name").alias(CATEGORY))
        features = [
            F.struct(F.lit(name).alias("feature"), value.alias("label"))
            for name, value in _features().items()
        ]
        counts = (
            labelled.join(F.broadcast(category_names), CATEGORY, "left_semi")
            .select(CATEGORY, F.inline(F.array(*features)))
            .filter(F.col("label").isNotNull())
            .groupBy(*_EVIDENCE_KEY, CATEGORY)
            .count()
            .groupBy(*_EVIDENCE_KEY)
            .agg(
                F.map_from_entries(F.collect_list(F.struct(CATEGORY, "count"))).alias(
                    "seen"
                ),
                F.sum("count").alias("n"),
            )
            .withColumn("candidates", candidates.scalar())
            .withColumn("overall", F.col("n") / array_sum(F.col("candidates.n")))
        )

        def log_likelihood(candidate: Column) -> Column:
            n_observed = F.zeroifnull(F.try_element_at("seen", candidate["name"]))
            return F.log(
                (n_observed + _PRIOR_ROWS * F.col("overall"))
                / (candidate["n"] + _PRIOR_ROWS)
            )

        evidence = counts.select(
            *_EVIDENCE_KEY,
            F.transform("candidates", log_likelihood).alias("log_likelihoods"),
        )
        return cls(candidates, Lookup.compute(evidence, _EVIDENCE_KEY))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most probable ``predicted_category`` and its probability, ``confidence``; null without candidates."""
        candidates = self.candidates.first().candidates
        scores = F.col("_scores")
        max_score = F.col("_best")
        scored = df.withColumn(
            "_scores", F.lit([math.log(c.n) for c in candidates]).cast("array<double>")
        )
        for feature, value in _features().items():
            joined = self.evidence.part("feature", feature).join(
                scored, "left", key_source=df, on=[value]
            )
            updated_scores = F.zip_with(
                scores,
                "log_likelihoods",
                lambda score, log_likelihood: score + log_likelihood,
            )
            scored = joined.select(
                *df.columns, F.coalesce(updated_scores, scores).alias("_scores")
            )
        category_names = F.lit([c.name for c in candidates]).cast("array<string>")
        return scored.withColumn("_best", F.array_max(scores)).select(
            *df.columns,
            F.get(
                category_names, F.array_position(scores, max_score).cast("int") - 1
            ).alias("predicted_category"),
            F.try_divide(
                F.lit(1), array_sum(F.transform(scores, lambda s: F.exp(s - max_score)))
            ).alias("confidence"),
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.evidence.table.write.parquet(f"{path}/evidence")
        self.candidates.write.parquet(f"{path}/candidates")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryModel:
        """Load a model written by :meth:`save`."""
        evidence = Lookup.of_stored(
            spark.read.parquet(f"{path}/evidence"), _EVIDENCE_KEY
        )
        return cls(spark.read.parquet(f"{path}/candidates"), evidence)


def _features() -> dict[str, Column]:
    def bucketize(log_value: Column, width: float) -> Column:
        return F.floor(log_value / width).cast("string")

    return {
        "group": F.col(GROUP),
        "subcategory": F.col(SUBCATEGORY),
        "surface": bucketize(safe_log(SURFACE), 0.5),
        "intensity": bucketize(log_intensity(), 0.25),
        "count": bucketize(safe_log(COUNT), 0.5),
    }
