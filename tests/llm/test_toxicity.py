"""Tests for toxicity lexicon matching and training. The toxic terms and their obfuscations are synthetic."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    replace_random_words,
)
from wattledger.llm import queries
from wattledger.llm.lexicon import Lexicon, build_term_matcher
from wattledger.llm.toxicity import learn_lexicon, score_toxicity
from wattledger.sources.tables import read_table

MATCHER = build_term_matcher(["dolt", "slob", "waste of space", "pécore"], ["Slob ice"])


@pytest.mark.parametrize(
    ("text", "counts"),
    [
        ("DOLT, dolt dolt!!!", {0: 3}),
        ("d0l7 d01t $lob 5l0b", {0: 2, 1: 2}),
        ("d\u043elt \u0501\u03bflt ｄｏｌｔ 𝐝𝐨𝐥𝐭 dôlt do\u0301l\u200bt", {0: 6}),
        ("a waste  of\n- $$$ space", {2: 1}),
        ("doltish slobber 5108", {}),
        ("PÉCORE pe\u0301c0re pècore pecore", {3: 2}),
        ("slob ice and a slob", {1: 1}),
    ],
)
def test_matches_obfuscated_terms_as_whole_words_outside_allowlisted_phrases(
    text, counts
):
    assert MATCHER.count(text)[0] == counts


def test_scores_decrease_with_length_and_default_to_bias_for_edge_cases(spark):
    texts = [
        "dolt " + generate_text(1, 299),
        "dolt " + generate_text(1, 1499),
        generate_text(1, 159_899) + " dolt",
        *EDGE_CASE_TEXTS,
    ]
    documents_df = corpus(
        spark, [*enumerate(texts), (None, texts[0]), (None, texts[0])]
    ).withColumn("score", F.lit("x"))
    scored_rows = (
        score_toxicity(documents_df, Lexicon({"dolt": 8.0}, bias=-3))
        .drop("text")
        .orderBy("doc_id")
        .collect()
    )
    log_odds = [1, 1, 1, -1, -2.8, *[-3] * len(EDGE_CASE_TEXTS)]
    assert [row.score for row in scored_rows] == pytest.approx(
        [1 / (1 + math.exp(-value)) for value in log_odds]
    )
    assert [row.toxic_terms for row in scored_rows] == [["dolt"]] * 5 + [[]] * len(
        EDGE_CASE_TEXTS
    )
    assert score_toxicity(corpus(spark, []), Lexicon({})).collect() == []


def test_near_duplicate_toxic_texts_do_not_cause_false_positives(spark):
    toxic = [
        f"{generate_text(n, 40)} dolt {generate_text(-n, 30)} slob"
        for n in range(1, 41)
    ]
    toxic += [replace_random_words(toxic[0], n, 1) for n in range(200)]
    texts = toxic + [generate_text(n, 80) for n in range(100, 500)]
    labels = [(n, int(n < len(toxic))) for n in range(len(texts))] + [
        (0, 1),
        (None, 1),
        (1, None),
    ]
    lexicon = learn_lexicon(
        corpus(spark, enumerate(texts)),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    unseen_df = corpus(
        spark,
        [
            (0, f"you d0lt {generate_text(900, 50)} $lob"),
            (1, generate_text(1, 12)),
            (2, generate_text(901, 80)),
        ],
    )
    assert [
        row.doc_id
        for row in score_toxicity(unseen_df, lexicon).collect()
        if row.score >= 0.5
    ] == [0]


def train_test_lexicon(spark, toxic: list[str], clean: list[str]) -> Lexicon:
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    documents_df = corpus(spark, enumerate(toxic + clean))
    return learn_lexicon(
        documents_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )


@pytest.mark.parametrize("ending", ["", " page {}"], ids=["copies", "near copies"])
def test_duplicated_long_toxic_text_does_not_displace_toxic_terms(spark, ending):
    long_text = generate_text(1, 6000)
    assert len(set(long_text.split())) > 2000
    toxic = [long_text + ending.format(n) for n in range(60)] + [
        f"you dolt number {n}" for n in range(20)
    ]
    lexicon = train_test_lexicon(
        spark, toxic, [f"you friend number {n}" for n in range(300)]
    )
    unseen_df = corpus(spark, [(0, "what a dolt"), (1, "what a friend")])
    assert [
        row.doc_id
        for row in score_toxicity(unseen_df, lexicon).collect()
        if row.score >= 0.5
    ] == [0]


def test_training_deduplicates_texts(spark):
    toxic = [f"{generate_text(n, 40)} dolt" for n in range(20)]
    clean = [generate_text(n, 40) for n in range(100, 200)]
    assert train_test_lexicon(
        spark, toxic + toxic[:1] * 50, clean + clean[:1] * 50
    ) == train_test_lexicon(spark, toxic, clean)


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)], [(0, 1), (3, 0)]])
def test_uninformative_labels_flag_no_documents(spark, labels):
    documents_df = corpus(spark, enumerate(EDGE_CASE_TEXTS))
    lexicon = learn_lexicon(
        documents_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert (
        not lexicon.weights
        and score_toxicity(documents_df, lexicon).agg(F.max("score")).first()[0] < 0.5
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flipped_label = F.when(
        queries.is_held_out(F.col("doc_id")), 1 - F.col("toxic")
    ).otherwise(F.col("toxic"))
    read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(str(tmp_path / "labels.parquet"))
    documents_df = read_table(spark, sample_dir, "documents")
    assert queries.train_lexicon(documents_df, str(tmp_path)) == queries.train_lexicon(
        documents_df, sample_dir
    )


def test_held_out_accuracy_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    labelled_df = held_out_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    predictions = labelled_df.select("toxic", "predicted", "quality").toPandas()
    is_correct = predictions.toxic == predictions.predicted
    assert (
        is_correct.mean() >= 0.97
        and is_correct[predictions.predicted == 1].mean() >= 0.97
    )
    # Some low-quality texts are labelled toxic but have no offensive terms, so measure recall on high-quality texts only.
    assert (
        is_correct[(predictions.toxic == 1) & (predictions.quality == 1)].mean() >= 0.97
    )
