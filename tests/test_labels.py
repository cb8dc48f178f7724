"""Tests for label variants and clusters against a brute-force pairwise reference. The misspellings are synthetic."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter

import pyarrow.parquet as pq

from tests.builders import table
from tests.comparison import assert_same_rows
from wattledger.functions.labels import normalize_label
from wattledger.operators.kpi import category_kpis, category_sums
from wattledger.operators.labels import label_clusters
from wattledger.queries.indicators import kpi_by_merged_category
from wattledger.queries.quality import category_label_clusters, category_label_variants
from wattledger.schema import CATEGORY
from wattledger.sources import tables


def fold(label: str) -> str:
    unaccented = "".join(
        c
        for c in unicodedata.normalize("NFD", label)
        if unicodedata.category(c) not in ("Mn", "Mc", "Me")
    )
    return " ".join(unaccented.lower().split())


def within_one_edit(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))


def most_frequent_label(labels, counts: Counter) -> str:
    return min(labels, key=lambda label: (-counts[label], label))


def reference_clusters(counts: Counter) -> list[tuple]:
    normalized, clusters = {label: fold(label) for label in counts}, []
    for label in counts:
        connected = [
            c
            for c in clusters
            if any(within_one_edit(normalized[label], normalized[other]) for other in c)
        ]
        clusters = [c for c in clusters if c not in connected] + [
            {label}.union(*connected)
        ]
    return [
        (
            label,
            counts[label],
            most_frequent_label(cluster, counts),
            len(cluster),
            sum(map(counts.get, cluster)),
        )
        for cluster in clusters
        for label in cluster
    ]


def read_label_counts(data_dir: str) -> Counter:
    return Counter(
        pq.read_table(f"{data_dir}/declarations.parquet")[CATEGORY]
        .drop_null()
        .to_pylist()
    )


def test_normalize_label(spark):
    cases = {
        " ÉCOLE\N{NO-BREAK SPACE}\t d'e\N{COMBINING ACUTE ACCENT}té ": "ecole d'ete",
        "Œuvre ﬁne²": "œuvre ﬁne²",
        "\N{COMBINING ACUTE ACCENT} ": "",
        "İ": "i",
        None: None,
    }
    assert_same_rows(
        table(spark, zip(cases), "label string").select(
            "label", normalize_label("label")
        ),
        cases.items(),
    )


def test_variants_match_reference(spark, data_dir):
    counts = read_label_counts(data_dir)
    variants = {
        label: [other for other in counts if fold(other) == fold(label)]
        for label in counts
    }
    expected = [
        (label, fold(label), most_frequent_label(group, counts), counts[label])
        for label, group in variants.items()
        if len(group) > 1
    ]
    assert_same_rows(category_label_variants(spark, data_dir), expected)


def test_clusters_match_reference(spark, data_dir):
    assert_same_rows(
        category_label_clusters(spark, data_dir),
        reference_clusters(read_label_counts(data_dir)),
    )


def test_merged_category_kpis_match_kpis_of_relabelled_rows(spark, awkward_dir):
    canonical_labels = {
        label: name
        for label, _, name, _, _ in reference_clusters(read_label_counts(awkward_dir))
    }
    relabelled_df = tables.declarations(spark, awkward_dir).replace(
        canonical_labels, subset=CATEGORY
    )
    assert_same_rows(
        kpi_by_merged_category(spark, awkward_dir),
        category_kpis(category_sums(relabelled_df)),
    )


def test_clustering_handles_chains_transpositions_and_non_bmp_characters(
    spark, as_if_large
):
    rng = random.Random(5)
    labels = [
        "".join(rng.choices("ab:1\U0001f3e0", k=rng.randint(4, 7))) for _ in range(300)
    ]
    labels += ["chain" + "x" * n for n in range(12)] + [
        "swapped",
        "swapepd",
        "",
        "q",
        "y" * 3000,
        "y" * 2999 + "z",
    ]
    assert_same_rows(
        label_clusters(table(spark, zip(labels), f"{CATEGORY} string")),
        reference_clusters(Counter(labels)),
    )


def test_clustering_handles_very_long_labels(spark):
    label = "".join(random.Random(0).choices("abcdef", k=200_000))
    df = table(
        spark,
        [(label,), (label[:70_000] + label[70_001:],), (f"x{label[1:-1]}y",)],
        f"{CATEGORY} string",
    )
    assert sorted(
        row.cluster_size for row in label_clusters(df).select("cluster_size").collect()
    ) == [1, 2, 2]
