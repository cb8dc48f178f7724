"""Detect and merge free-text activity labels that fragment the KPIs: spelling variants, typos and wrong groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.aggregates import top_label
from wattledger.functions.labels import single_edit_digests, normalize_label
from wattledger.operators.components import connected_components, relabel
from wattledger.operators.joins import lookup
from wattledger.operators.kpi import category_sums
from wattledger.schema import CATEGORY, GROUP, RUN_DATE
from wattledger.settings import get_parallelism
from wattledger.sources.scratch import materialize


def label_variants(df: DataFrame, label_col: str = CATEGORY) -> DataFrame:
    """Find labels that differ only in case, accents or whitespace, and map each to its most frequent variant."""
    labels_df = _count_normalized_labels(df, label_col)
    groups_df = (
        labels_df.groupBy("folded_label")
        .agg(
            top_label(label_col, "n_rows").alias("preferred_label"),
            F.count("*").alias("n_labels"),
        )
        .filter(F.col("n_labels") > 1)
    )
    return lookup(labels_df, groups_df, ["folded_label"]).select(
        label_col, "folded_label", "preferred_label", "n_rows"
    )


def label_clusters(df: DataFrame, label_col: str = CATEGORY) -> DataFrame:
    """Cluster labels into connected components, linking normalized labels at edit distance 1.

    Each label is returned with its cluster's most frequent label, label count and row count.
    """
    labels_df = _count_normalized_labels(df, label_col).withColumn(
        "cluster", F.unhex(F.sha2("folded_label", 224))
    )
    edges_df = single_edit_links(
        labels_df.select("cluster", "folded_label").distinct(),
        node="cluster",
        text="folded_label",
    )
    members_df = relabel(
        labels_df.drop("folded_label"), "cluster", connected_components(edges_df)
    )
    clusters_df = members_df.groupBy("cluster").agg(
        top_label(label_col, "n_rows").alias("cluster_label"),
        F.count("*").alias("cluster_size"),
        F.sum("n_rows").alias("cluster_rows"),
    )
    return lookup(members_df, clusters_df, ["cluster"]).drop("cluster")


def merged_category_sums(declarations: DataFrame) -> DataFrame:
    """Compute sums per date and category, merging each cluster of spellings under its most frequent label."""
    sums_df = materialize(category_sums(declarations))
    clusters_df = label_clusters(declarations).select(CATEGORY, "cluster_label")
    agg_exprs = (
        F.sum(name).alias(name) for name in sums_df.drop(RUN_DATE, CATEGORY).columns
    )
    merged_df = lookup(sums_df, clusters_df, [CATEGORY], "left").withColumn(
        CATEGORY, F.col("cluster_label")
    )
    return merged_df.groupBy(RUN_DATE, CATEGORY).agg(*agg_exprs)


def single_edit_links(df: DataFrame, node: str, text: str) -> DataFrame:
    """Build edges ``a``-``b`` with the same connected components as linking all distinct strings at edit distance 1.

    Two strings are one insertion, deletion or substitution apart if and only if both consist of the
    same prefix, at most one character, and the same suffix. Each such prefix/suffix pair serves as a
    blocking key, and strings that share a key are linked to the smallest node among them. This gives
    one edge per string and key instead of one per pair. Keys are shuffled as digests, and each is
    shared by at most one string per Unicode character.
    """
    # Repartition explicitly: a few strings explode into many keys, so Spark must not size this stage by its input.
    return (
        df.repartition(get_parallelism(df.sparkSession), node)
        .select(
            F.col(node).alias("a"),
            F.explode_outer(single_edit_digests(text)).alias("cut"),
        )
        .select("a", F.min("a").over(Window.partitionBy("cut")).alias("b"))
        .filter(F.col("a") != F.col("b"))
    )


def hierarchy_conflicts(declarations: DataFrame) -> DataFrame:
    """Count, per date and category, the rows in each activity group other than the category's most frequent one."""
    frequency_window = Window.partitionBy(RUN_DATE, CATEGORY).orderBy(
        F.desc("n_rows"), GROUP
    )
    full_frame = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        declarations.filter(F.col(CATEGORY).isNotNull() & F.col(GROUP).isNotNull())
        .groupBy(RUN_DATE, CATEGORY, GROUP)
        .agg(F.count("*").alias("n_rows"))
        .select(
            RUN_DATE,
            CATEGORY,
            GROUP,
            F.first(GROUP).over(full_frame).alias("usual_group"),
            "n_rows",
            (F.col("n_rows") / F.sum("n_rows").over(full_frame)).alias("row_share"),
        )
        .filter(F.col(GROUP) != F.col("usual_group"))
    )


def _count_normalized_labels(df: DataFrame, label_col: str) -> DataFrame:
    counts_df = (
        df.filter(F.col(label_col).isNotNull())
        .groupBy(label_col)
        .agg(F.count("*").alias("n_rows"))
    )
    return materialize(counts_df.withColumn("folded_label", normalize_label(label_col)))
