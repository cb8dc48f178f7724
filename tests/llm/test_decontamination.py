"""Tests that injected benchmark items are detected and that the search components match reference implementations."""

from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    replace_random_words,
    read_sample_rows,
)
from wattledger.llm import queries
from wattledger.llm.decontamination import (
    ItemPart,
    LeakSearchConfig,
    drop_leaks,
    find_leaks,
)
from wattledger.llm.latent import SparseRows, right_singular_vectors
from wattledger.llm.passages import sliding_passages
from wattledger.llm.word_index import RareWordIndex

BENCHMARK_ITEMS = [generate_text(1000 + n, 12 + 2 * n) for n in range(60)]


def make_benchmark_df(spark, rows):
    return corpus(spark, rows).withColumnRenamed("doc_id", "item_id")


def pairs(leaks_df) -> set[tuple]:
    return {row[:2] for row in leaks_df.collect()}


@given(
    st.lists(st.integers(1, 4), max_size=20), st.lists(st.integers(0, 4), max_size=30)
)
def test_longest_common_subsequence(part_words, text_words):
    lengths = [0] * (len(text_words) + 1)
    for part_word in part_words:
        prev_lengths, lengths = lengths, [0]
        for i, text_word in enumerate(text_words):
            lengths.append(
                prev_lengths[i] + 1
                if part_word == text_word
                else max(lengths[-1], prev_lengths[i + 1])
            )
    assert ItemPart(tuple(part_words), ()).common_words(text_words) == lengths[-1]


def test_distributed_svd_finds_top_singular_vectors(spark):
    def to_sparse(dense: np.ndarray) -> SparseRows:
        return SparseRows(
            *dense.nonzero(), dense[dense != 0].astype(np.float32), len(dense)
        )

    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(900, 3))
        * [9, 5, 2]
        @ (rng.normal(size=(3, 700)) * (rng.random((3, 700)) < 0.1))
    )
    matrix += 0.05 * (rng.random(matrix.shape) < 0.02)
    df = spark.range(800, numPartitions=4)
    actual = right_singular_vectors(
        df,
        lambda batch: [to_sparse(matrix[batch["id"]])],
        to_sparse(matrix[800:]),
        700,
        3,
    )
    assert np.allclose(
        np.abs(np.linalg.svd(matrix).Vh[:3] @ actual), np.eye(3), atol=1e-3
    )


def test_detects_verbatim_and_paraphrased_items_without_false_positives(spark):
    def pad_text(seed: int, text: str) -> str:
        return f"{generate_text(seed, 3 * seed % 170)} {text} {generate_text(seed + 5000, seed % 90)}"

    contaminated = [
        pad_text(n, item.upper().replace(" ", ",\n"))
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    contaminated += [
        pad_text(n + 60, replace_random_words(item, n, len(item.split()) // 4))
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    clean = [
        pad_text(n + 120, " ".join(sorted(item.split())))
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    clean += [
        pad_text(n + 180, " ".join(item.split()[:6]))
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    clean += [generate_text(n, 900) for n in range(300, 500)]
    docs = corpus(spark, enumerate(contaminated + clean))
    leaks_df = find_leaks(
        docs,
        make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)),
        LeakSearchConfig(rank=48),
    )
    assert pairs(leaks_df) == {(n, n % 60) for n in range(120)}


def test_rare_word_index_has_no_false_negatives(monkeypatch):
    monkeypatch.setattr("wattledger.llm.word_index._HITS_AT_ONCE", 500)
    monkeypatch.setattr("wattledger.llm.passages._PASSAGES_AT_ONCE", 7)
    rng = np.random.default_rng(0)
    for vocab_size in (5, 20, 200):
        parts = [
            ItemPart(tuple(rng.integers(1, vocab_size, length).tolist()), ())
            for length in range(8, 49, 2)
        ]
        min_matches = [
            LeakSearchConfig().fewest_common_words(len(part.words)) for part in parts
        ]
        words = np.concatenate([part.words for part in parts] * 2)
        words = np.where(
            rng.random(len(words)) < 0.4, rng.integers(0, vocab_size, len(words)), words
        )
        words = np.insert(words, rng.integers(0, len(words), len(words) // 3), 0)
        frequencies = np.bincount(words, minlength=vocab_size)
        index = RareWordIndex.of(
            [part.words for part in parts],
            min_matches,
            [part.span for part in parts],
            frequencies,
        )
        for passages in sliding_passages(np.array([0, len(words)])):
            candidates = set(index.candidates(words, passages))
            for passage_id, (_, start, end) in enumerate(zip(*passages)):
                for part_id, part in enumerate(parts):
                    window = words[
                        max(start - len(part.words), 0) : end + len(part.words)
                    ].tolist()
                    assert (
                        passage_id,
                        part_id,
                    ) in candidates or not part.closest_stretch(
                        window, min_matches[part_id]
                    )[
                        0
                    ]


def test_large_benchmark_matches_brute_force_search(spark):
    items = [generate_text(10_000 + n, 12 + n % 13).split() for n in range(4000)]
    texts = []
    for n in range(250):
        prefixes = [" ".join(item[:5]) for item in items[250 + 14 * n : 264 + 14 * n]]
        texts.append(
            " ".join(
                [
                    *prefixes[:7],
                    replace_random_words(
                        " ".join(items[n]), n, n % 2 * len(items[n]) // 4
                    ),
                    *prefixes[7:],
                ]
            )
        )
    expected = set()
    parts = [ItemPart(tuple(item), ()) for item in items]
    for doc_id, words in enumerate(map(str.split, texts)):
        is_present = set(words).__contains__
        for item_id, part in enumerate(parts):
            min_matches = 0.65 * len(part.words)
            if (
                sum(map(is_present, part.words)) >= min_matches
                and part.closest_stretch(words, min_matches)[0]
            ):
                expected.add((doc_id, item_id))
    assert expected >= {(n, n) for n in range(250)}
    actual = pairs(
        find_leaks(
            corpus(spark, enumerate(texts)),
            make_benchmark_df(spark, enumerate(map(" ".join, items))),
        )
    )
    assert actual == expected, f"{len(actual & expected)} of {len(expected)} found"


def test_detects_long_ngram_match_at_any_item_offset(spark):
    short_item = generate_text(1, 48).split()
    long_item = generate_text(2, 96).split()
    items = [short_item, long_item, long_item[:48] + generate_text(3, 48).split()]
    quotes = [long_item[start : start + 13] for start in range(84)] + [
        short_item[:31],
        short_item[5:17],
        long_item[42:54],
    ]
    texts = [
        f"{generate_text(n + 100, n)} quote {' '.join(quote)} unquote"
        for n, quote in enumerate(quotes)
    ]
    texts += [" ".join(half) for half in (short_item[:7], short_item[7:14])]
    docs = corpus(spark, enumerate(texts)).coalesce(1).sortWithinPartitions("doc_id")
    leaks = find_leaks(
        docs, make_benchmark_df(spark, enumerate(map(" ".join, items)))
    ).collect()
    assert {row[:2] for row in leaks} == {(n, 1) for n in range(84)} | {
        (n, 2) for n in range(36)
    } | {(84, 0)}
    assert [(row.first_word, row.overlap) for row in leaks if row.doc_id == 84] == [
        (85, 31 / 48)
    ]


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = generate_text(1, 40)
    paraphrase = " ".join(
        "other" if i % 5 in (1, 2) else word for i, word in enumerate(question.split())
    )
    benchmark_df = make_benchmark_df(spark, [(7, question)]).withColumn(
        "solution", F.lit("Forty-two apples")
    )
    docs = corpus(
        spark,
        [
            (1, f"{paraphrase} So: forty two apples."),
            (2, f"{paraphrase} So: forty pears."),
        ],
    )
    [leak] = find_leaks(docs, benchmark_df, answer_column="solution").collect()
    assert (
        leak.doc_id,
        leak.item_id,
        leak.first_word,
        leak.overlap,
        leak.answer_found,
    ) == (1, 7, 0, 0.6, True)


def test_handles_edge_case_rows_skewed_item_and_multi_block_benchmark(spark):
    cjk_item = "一辆火车每小时行驶六十公里三小时后走了多远"
    rows = [
        (
            n,
            f"{generate_text(n, 80)} {BENCHMARK_ITEMS[2] if n % 3 == 0 else ''} {generate_text(-n - 1, 50)}",
        )
        for n in range(90)
    ]
    rows += [
        (100, f"{generate_text(1, 300_000)} {BENCHMARK_ITEMS[0]}"),
        (None, BENCHMARK_ITEMS[1]),
        *[(101, BENCHMARK_ITEMS[3])] * 2,
        (101, "clean"),
    ]
    rows += [(102, f"请问{cjk_item}呢"), *enumerate(EDGE_CASE_TEXTS, 200)]
    docs = corpus(spark, rows).withColumns(
        dict.fromkeys(["id", "words", "item_id", "row"], F.lit("x"))
    )
    benchmark_df = make_benchmark_df(
        spark,
        [
            *enumerate(BENCHMARK_ITEMS),
            (3, BENCHMARK_ITEMS[3]),
            (None, cjk_item),
            *enumerate(EDGE_CASE_TEXTS, 70),
        ],
    )
    expected = {(n, 2) for n in range(0, 90, 3)} | {
        (100, 0),
        (None, 1),
        (101, 3),
        (102, None),
    }
    assert (
        pairs(find_leaks(docs, benchmark_df, LeakSearchConfig(block_bytes=20_000)))
        == expected
    )
    clean_df = drop_leaks(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [
        *(n for n in range(90) if n % 3),
        101,
        *range(200, 207),
    ]


def test_empty_tables(spark):
    assert (
        pairs(
            find_leaks(
                corpus(spark, []), make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS))
            )
        )
        == set()
    )
    assert drop_leaks(
        corpus(spark, enumerate(BENCHMARK_ITEMS)), make_benchmark_df(spark, [])
    ).count() == len(BENCHMARK_ITEMS)


def test_query_on_sample_data(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    texts = {
        row["doc_id"]: row["text"].upper()
        for row in read_sample_rows(sf_dir, "documents")
    }
    items = {
        row["item_id"]: row["text"].upper()
        for row in read_sample_rows(sf_dir, "benchmark")
    }
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    assert expected and pairs(queries.benchmark_leaks(spark, sf_dir)) == expected
