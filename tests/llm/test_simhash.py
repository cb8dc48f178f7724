"""Tests for SimHash fingerprints and near-duplicate groups, checked against a brute-force pairwise reference."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    replace_random_words,
    read_sample_rows,
)
from wattledger.llm import queries
from wattledger.llm.covering import find_spanning_edges
from wattledger.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, 42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(adjacency: np.ndarray) -> list[int]:
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels,
        new_labels := np.where(adjacency | adjacency.T, labels, labels[:, None]).min(
            axis=1
        ),
    ):
        labels = new_labels
    return labels.tolist()


def reference_groups(fingerprints: list[int], max_distance: int = 4) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    return reference_connected_components(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS[1:], "A b", "É\x0bb\x0cC\x1cd e f g", generate_text(1, 70_000)],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 5])
def test_spanning_edges_preserve_connected_components_under_skew(
    spark, as_if_large, max_distance
):
    rng = random.Random(max_distance)
    fingerprints = set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]:
        fingerprints |= {
            centre,
            centre
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), max_distance + rng.randint(0, 1))
            ),
        }
    fingerprints = sorted(
        fingerprints | {rng.getrandbits(22) << 40 | 12345 for _ in range(200)}
    )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_fingerprints], "fingerprint long"
    )
    adjacency = np.zeros((len(fingerprints), len(fingerprints)), bool)
    for src, dst in find_spanning_edges(
        fingerprints_df, max_distance, residents_per_cell=16
    ).collect():
        adjacency[signed_fingerprints.index(src), signed_fingerprints.index(dst)] = True
    assert reference_connected_components(adjacency) == reference_groups(
        fingerprints, max_distance
    )


def test_groups_match_reference_with_many_exact_and_near_duplicates(spark, as_if_large):
    texts = [generate_text(n, 300) for n in range(40)] + [
        replace_random_words(generate_text(n % 3, 300), n, 1 + n % 4) for n in range(80)
    ]
    texts += EDGE_CASE_TEXTS + [texts[7]] * 60
    conflicting_columns = dict.fromkeys(["fingerprint", "id", "group", "row"], F.lit(1))
    documents_df = corpus(spark, enumerate(texts)).withColumns(conflicting_columns)
    actual = near_duplicate_groups(documents_df).orderBy("doc_id").collect()
    assert [row.component_id for row in actual] == reference_groups(
        [reference_fingerprint(text) for text in texts]
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a, b, c, d = (generate_text(n, 200) for n in range(4))
    rows = [
        (5, a),
        (5, a),
        (None, a),
        (9, a.title()),
        (None, b),
        (None, b),
        (5, c),
        (None, d),
        (2, None),
        (3, ""),
    ]
    documents_df = corpus(spark, rows).withColumns(
        {"content": F.lit("x"), "row": F.lit("y")}
    )
    assert Counter(
        row[:2] for row in drop_near_duplicates(documents_df).collect()
    ) == Counter([(5, a), (None, b), (5, c), (None, d), (2, None)])
    assert Counter(
        row.component_id for row in near_duplicate_groups(documents_df).collect()
    ) == {5: 5, None: 3, 2: 2}


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(corpus(spark, [])).collect() == []


def test_simhash_groups_matches_reference_on_sample_data(spark, sample_dir):
    rows = sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    fingerprints = [reference_fingerprint(row["text"]) for row in rows]
    ids = [row["doc_id"] for row in rows]
    expected = [
        (i, f"{value:016x}", ids[root_index])
        for i, value, root_index in zip(
            ids, fingerprints, reference_groups(fingerprints)
        )
    ]
    assert sorted(queries.simhash_groups(spark, sample_dir).collect()) == expected
