"""Tests for repeated substring removal, checked against a brute-force sliding window count."""

from __future__ import annotations

import hashlib
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    replace_random_words,
    read_sample_rows,
)
from wattledger.llm import bwt, queries, repeats
from wattledger.llm.batches import find_true_runs
from wattledger.llm.minimizers import iter_anchor_segments
from wattledger.llm.repeats import remove_repeats


def windows(text: bytes, window_size: int) -> list[bytes]:
    return [
        text[start : start + window_size]
        for start in range(len(text) - window_size + 1)
    ]


def reference_remove_repeats(rows: list[tuple], window_size: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(window for text in texts for window in windows(text, window_size))
    results = []
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for start, window in enumerate(windows(text, window_size)):
            if counts[window] > 1:
                repeat_mask[start : start + window_size] = True
        spans = tuple(zip(*(bounds.tolist() for bounds in find_true_runs(repeat_mask))))
        results.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~repeat_mask].tobytes(),
            )
        )
    return results


def assert_repeats_removed(
    documents_df, rows: list[tuple], window_size: int, **options
) -> None:
    actual = remove_repeats(documents_df, window_size, **options).collect()
    actual = [
        (doc_id, n_bytes, tuple(map(tuple, spans)), bytes(deduped))
        for doc_id, n_bytes, spans, deduped in actual
    ]
    assert Counter(actual) == Counter(reference_remove_repeats(rows, window_size))


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab", min_size=12, max_size=40).map(str.encode), min_size=1, max_size=4
    ),
    st.integers(1, 12),
)
def test_bwt_merge_returns_sort_order_and_lcp_array(shards, symbol_bytes):
    depth = 12 // symbol_bytes
    window_size = depth * symbol_bytes
    transforms = [
        bwt.transform(symbols, symbol_bytes, window_size)
        for symbols in bwt.encode_symbols(shards, symbol_bytes)
    ]
    ranks, lcp = bwt.merge([transform.preceding for transform in transforms], depth)
    rotations = [
        (2 * shard)[start : start + window_size]
        for shard, (suffixes, _) in zip(shards, transforms)
        for start in suffixes
    ]
    merged = [rotations[index] for index in np.argsort(ranks)]
    assert merged == sorted(rotations)
    assert lcp[1:].tolist() == [
        len(commonprefix(pair)) // symbol_bytes for pair in zip(merged, merged[1:])
    ]


@settings(deadline=None)
@given(st.text("ab", min_size=12, max_size=200).map(str.encode), st.integers(1, 12))
def test_duplicate_windows_share_an_anchor_with_multiple_uses(text, ngram_size):
    [segments] = iter_anchor_segments(np.frombuffer(text, np.uint8), 12, ngram_size)
    anchors = np.repeat(segments.anchor, segments.n_windows)
    anchor_by_window = {}
    for window, anchor in zip(windows(text, 12), anchors, strict=True):
        if window in anchor_by_window:
            assert (
                anchor_by_window[window] == anchor
                and segments.uses[segments.anchor == anchor].sum() > 1
            )
        anchor_by_window[window] = anchor


def test_handles_boundaries_overlaps_and_edge_case_rows(spark):
    shared = generate_text(1, 400).replace("é", "e")
    long_text = generate_text(2, 30_000)
    texts = [
        f"<{shared[:399]}>",
        f"[{shared[:399]}]",
        f"<{shared[500:900]}>",
        f"[{shared[500:900]}]",
    ]
    texts += [
        shared[1000:1200],
        shared[1200:1500],
        shared[1000:1500],
        "y" * 400,
        "z" * 401,
        "ab" * 50_000,
    ]
    texts += [
        f"é{'q' * 399}",
        f"©{'q' * 399}",
        long_text,
        f"{long_text[32_000:33_500]} | {long_text[-450:]}",
        generate_text(3, 90) * 2,
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (None, generate_text(4, 90)),
        (0, generate_text(5, 90)),
        *[(99, generate_text(6, 90))] * 2,
    ]
    conflicting_columns = dict.fromkeys(
        ["key", "data", "id", "spans", "kept"], F.lit(1)
    )
    assert_repeats_removed(
        corpus(spark, rows).withColumns(conflicting_columns), rows, 400
    )


def test_splitting_skewed_groups_preserves_results(spark, as_if_large):
    phrase = generate_text(1, 4)
    passage = generate_text(2, 30)
    texts = [
        f"{generate_text(n, 12)} {phrase} {generate_text(-n - 999, 12)} {passage} {generate_text(n + 500, 9)}"
        for n in range(10, 160)
    ]
    rows = list(
        enumerate(
            texts
            + [replace_random_words(passage, n, 1) for n in range(100)]
            + [texts[0]] * 120
        )
    )
    assert_repeats_removed(corpus(spark, rows), rows, 60, max_group_bytes=500)


def test_single_byte_runs_of_varying_length_respect_max_group_bytes(spark, monkeypatch):
    original_merge_groups = repeats._merge_groups
    group_sizes = []

    def spy_merge_groups(segments_df, window):
        group_sizes.extend(
            size
            for _, size in segments_df.groupBy("group")
            .agg(F.sum(F.length("data")))
            .collect()
        )
        return original_merge_groups(segments_df, window)

    monkeypatch.setattr(repeats, "_merge_groups", spy_merge_groups)
    rows = [
        (n, f"{generate_text(n, 3)}{'-' * n}{generate_text(-n - 999, 3)}")
        for n in range(55, 400)
    ]
    assert_repeats_removed(corpus(spark, rows), rows, 60, max_group_bytes=8_000)
    assert 0 < max(group_sizes) <= 8_000


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(corpus(spark, [])).collect() == []


def test_repeated_bytes_matches_reference_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(data_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped in reference_remove_repeats(rows, 400)
    ]
    assert sorted(queries.repeated_bytes(spark, data_dir).collect()) == sorted(expected)
