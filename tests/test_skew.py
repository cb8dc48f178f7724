"""Tests that the operators for hot keys and large groups return correct results and balance their partitions."""

from __future__ import annotations

import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import INF, table
from tests.comparison import assert_same_rows
from wattledger.operators.clipping import clipped_means
from wattledger.operators.components import connected_components
from wattledger.operators.joins import Lookup, join_on_keys, lookup
from wattledger.operators.ordering import top_rows, with_rank, with_running_sums
from wattledger.operators.percentiles import exact_percentiles
from wattledger.settings import MAX_GROUP_ROWS, get_broadcast_threshold


@pytest.fixture
def skewed(spark):
    """6,000 rows: half have a null key, and half of those share the same score."""
    key = F.when(F.col("id") % 2 == 1, F.col("id") % 97)
    score = F.when(F.col("id") % 4 == 0, 50.0).otherwise(F.hash("id") % 100)
    return spark.range(0, 6000, numPartitions=16).select(
        "id", key.alias("key"), score.alias("score")
    )


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest output partition."""
    sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    ).values()
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    labels_df = table(
        spark,
        [(None, "hot"), *((n, f"cold {n}") for n in range(0, 200, 3))],
        "key bigint, label string",
    )
    assert_same_rows(
        lookup(skewed, labels_df, ["key"], how),
        join_on_keys(skewed, labels_df, ["key"], how),
    )


def test_salted_join_spreads_hot_key_across_partitions(skewed, as_if_large):
    counts_df = skewed.groupBy("key").agg(F.count("*").alias("n"))
    assert max_partition_share(join_on_keys(skewed, counts_df, ["key"])) > 0.5
    assert max_partition_share(lookup(skewed, counts_df, ["key"])) < 0.3


def test_lookup_broadcast_depends_on_in_memory_size_not_disk_size(
    spark, skewed, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "100kb"})
    assert get_broadcast_threshold(spark) == 102_400
    for length, is_broadcast in ((10, True), (10_000, False)):
        labels_df = spark.range(50).select(
            F.col("id").alias("key"), F.array(F.lit("x" * length)).alias("labels")
        )
        joined_df = Lookup.compute(labels_df, ["key"]).join(skewed)
        assert (
            "ShuffledHashJoin"
            not in joined_df._jdf.queryExecution().executedPlan().toString()
        ) is is_broadcast


def test_running_sums_match_window_function(skewed, as_if_large):
    window = Window.partitionBy("key")
    running_sum = F.sum("id").over(window.orderBy(F.desc("score"), "id"))
    actual_df = with_running_sums(
        skewed, ["key"], [F.desc("score"), "id"], {"ids": F.col("id")}
    )
    assert_same_rows(
        actual_df,
        skewed.select(
            "*", running_sum - F.col("id"), running_sum, F.sum("id").over(window)
        ),
    )
    assert max_partition_share(actual_df) < 0.4


def test_ranks_match_window_function_when_ties_span_partitions(skewed, as_if_large):
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*", F.rank().over(window.orderBy(F.desc("score"))), F.count("*").over(window)
    )
    assert_same_rows(
        with_rank(skewed, ["key"], "score", "id", {"n": F.lit(1)}), expected_df
    )


def test_top_rows_above_window_limit_pushdown_threshold(skewed, as_if_large):
    order_by = [F.desc("score"), "id"]
    expected_df = skewed.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert_same_rows(
        top_rows(skewed, ["key"], order_by, 1500), expected_df.filter("rank <= 1500")
    )


def test_percentiles_match_numpy(skewed, as_if_large):
    groups = skewed.groupBy("key").agg(F.collect_list("score")).collect()
    percentiles = [0, 1, 33, 50, 99, 100]
    expected = [
        (key, len(scores), *np.percentile(scores, percentiles).tolist())
        for key, scores in groups
    ]
    assert_same_rows(exact_percentiles(skewed, ["key"], "score", percentiles), expected)


@pytest.mark.parametrize("max_task_rows", [0, 10_000])
def test_percentiles_handle_infinite_value(spark, settings, max_task_rows):
    settings({MAX_GROUP_ROWS: max_task_rows})
    df = table(spark, [(1, x) for x in (1.0, 2.0, INF)], "key int, x double")
    assert_same_rows(
        exact_percentiles(df, ["key"], "x", [25, 50, 75, 100]),
        [(1, 3, 1.5, 2.0, INF, INF)],
    )


@pytest.mark.parametrize(
    "max_task_rows", [0, 50, 10_000], ids=["all scanned", "mixed", "all gathered"]
)
def test_sigma_clipping_matches_python_reference(spark, settings, max_task_rows):
    settings({MAX_GROUP_ROWS: max_task_rows})
    rng = random.Random(3)
    groups = {
        "single": [5.0],
        "constant": [0.1] * 30,
        "one extreme": [rng.gauss(100, 5) for _ in range(40)] + [1e6],
        "never settles": [1.0] * 100 + [10.0**n for n in range(1, 15)],
        None: [rng.lognormvariate(0, 1) for _ in range(300)],
    }

    def sigma_clip(values):
        inliers, iterations = values, 0
        while iterations < 10 and len(inliers) > 1:
            mean, max_deviation = (
                statistics.fmean(inliers),
                3 * statistics.stdev(inliers) + 1e-6,
            )
            remaining = [
                value for value in inliers if abs(value - mean) <= max_deviation
            ]
            if remaining == inliers:
                break
            inliers, iterations = remaining, iterations + 1
        return (
            len(values),
            len(inliers),
            iterations,
            statistics.fmean(values),
            statistics.fmean(inliers),
        )

    df = table(
        spark,
        [(name, x) for name, values in groups.items() for x in values],
        "name string, x double",
    )
    actual_df = clipped_means(df, ["name"], "x")
    assert sigma_clip(groups["never settles"])[2] == 10
    assert_same_rows(
        actual_df, [(name, *sigma_clip(values)) for name, values in groups.items()]
    )


@pytest.mark.parametrize("max_task_rows", [0, 10_000])
def test_sigma_clipping_keeps_all_values_when_mean_is_infinite(
    spark, settings, max_task_rows
):
    settings({MAX_GROUP_ROWS: max_task_rows})
    df = table(spark, [("a", 1.0), ("a", 2.0), ("a", INF)], "name string, x double")
    assert_same_rows(clipped_means(df, ["name"], "x"), [("a", 3, 3, 0, INF, INF)])


@pytest.mark.parametrize("edges_per_batch", [1, 50, 10_000])
def test_connected_components_of_long_chain_star_and_cycle(
    spark, settings, edges_per_batch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch})
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1300)]
    edges += [(2000, 2001), (2001, 2000), (3000, 3000)]
    components_df = connected_components(
        table(spark, edges, "a bigint, b bigint")
    ).table
    stats_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert_same_rows(stats_df, [(0, 300, 301), (1000, 1299, 300), (2000, 2001, 2)])
