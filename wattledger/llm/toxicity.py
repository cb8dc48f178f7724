"""Toxicity scoring with a weighted lexicon, and lexicon training from labelled documents."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import column
from wattledger.llm.batches import (
    add_computed_columns,
    iter_chunk_slices,
    text_or_empty,
)
from wattledger.llm.lexicon import (
    ALLOWLISTED_PHRASES,
    Lexicon,
    TermMatcher,
    build_term_matcher,
)
from wattledger.sources.scratch import materialize_and_measure, scratch_scope

# Length unit for square-root normalization of match counts, so padding dilutes a toxic term but does not hide it.
_LENGTH_NORM_WORDS = 100
_CONFIDENCE_Z = 2.0
_MAX_COUNTED_BYTES = 8 << 20
_L2_PENALTY = 0.01
_FIT_ITERATIONS = 30
# Cap the bias so that a text with no matches scores as non-toxic regardless of class balance.
_MAX_BIAS = -1.0


def score_toxicity(
    documents: DataFrame, lexicon: Lexicon, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the sorted list of matched ``toxic_terms``.

    Case, homoglyphs and leetspeak digits are normalized before matching. The log-odds are the
    lexicon's bias plus the summed weights of all matches divided by ``sqrt(1 + words / 100)``.

    Texts are never truncated. Null and empty texts are scored on the bias alone, and identical texts get the
    same score. All rows are preserved, including duplicates and nulls, and empty input gives empty output.
    Existing ``score`` and ``toxic_terms`` columns are overwritten.
    """
    matcher = build_term_matcher(list(lexicon.weights), lexicon.exceptions)
    weights = list(lexicon.weights.values())

    def score_text(text: str) -> tuple[float, list[str]]:
        densities = _compute_term_densities(matcher, text)
        log_odds = lexicon.bias + sum(
            weights[term] * density for term, density in densities.items()
        )
        return float(_sigmoid(log_odds)), sorted(
            matcher.terms[term] for term in densities
        )

    return add_computed_columns(
        documents,
        text_or_empty(text_column),
        lambda texts: [score_text(text) for text in texts.to_pylist()],
        "score double, toxic_terms array<string>",
    )


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    exceptions: Sequence[str] = ALLOWLISTED_PHRASES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> Lexicon:
    """Learn terms and weights from at most ``max_examples`` labelled documents, sampled by a hash of their id.

    All words strongly associated with label 1 are fitted jointly by logistic regression, so the incidental words
    of a toxic text with many near-duplicates split one weight between them. Exact duplicates count once per label.

    Labels with a null id or value are ignored. Ids are deduplicated by taking the maximum label and maximum text.
    If either class has no examples, the lexicon is empty and flags nothing.
    """
    valid = labels.select(
        column(id_column).alias("id"),
        (column(label_column).cast("int") > 0).alias("toxic"),
    ).dropna()
    sample = (
        valid.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = documents.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    labelled = (
        texts.join(F.broadcast(sample), "id")
        .groupBy("id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    deduped = labelled.groupBy(text_or_empty("text").alias("text"), "toxic").agg(
        F.min("id").alias("id")
    )
    with scratch_scope(documents.sparkSession):
        examples, metrics = materialize_and_measure(
            deduped, n=F.count("*"), n_toxic=F.count_if("toxic")
        )
        if not 0 < metrics.get("n_toxic", 0) < metrics["n"]:
            return Lexicon({}, exceptions=exceptions)
        matcher = build_term_matcher(
            _select_candidate_terms(examples, metrics["n_toxic"] / metrics["n"]),
            exceptions,
        )

        def find_terms(chunk: pa.Array) -> list[tuple[list[int], list[float]]]:
            densities_per_text = (
                _compute_term_densities(matcher, text) for text in chunk.to_pylist()
            )
            return [
                (list(densities), list(densities.values()))
                for densities in densities_per_text
            ]

        features = add_computed_columns(
            examples,
            F.col("text"),
            find_terms,
            "terms array<int>, densities array<float>",
        )
        weights, bias = _fit_weights(
            features.drop("text").toArrow().sort_by("id"), len(matcher.terms)
        )
    return Lexicon(
        {term: weight for term, weight in zip(matcher.terms, weights) if weight > 0},
        bias,
        exceptions,
    )


def _compute_term_densities(matcher: TermMatcher, text: str) -> dict[int, float]:
    counts, n_words = matcher.count(text)
    return {
        term: count / math.sqrt(1 + n_words / _LENGTH_NORM_WORDS)
        for term, count in counts.items()
    }


def _sigmoid(log_odds):
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _select_candidate_terms(examples: DataFrame, base_rate: float) -> list[str]:
    """Return the words whose toxic document rate has a Wilson lower bound well above the base rate."""
    normalizer = build_term_matcher()

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"], _MAX_COUNTED_BYTES):
                doc_freq, toxic_doc_freq = Counter(), Counter()
                for text, toxic in zip(
                    batch["text"][chunk_slice].to_pylist(),
                    batch["toxic"][chunk_slice].to_pylist(),
                ):
                    words = set(normalizer.fold(text).split())
                    doc_freq.update(words)
                    toxic_doc_freq.update(words if toxic else ())
                if doc_freq:
                    n_toxic = [toxic_doc_freq.get(word, 0) for word in doc_freq]
                    yield pa.record_batch(
                        {
                            "word": list(doc_freq),
                            "n": list(doc_freq.values()),
                            "n_toxic": n_toxic,
                        }
                    )

    partial_counts = examples.select("text", "toxic").mapInArrow(
        count_words, "word string, n long, n_toxic long"
    )
    counts = partial_counts.groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")
    )
    n = F.col("n")
    n_toxic = F.col("n_toxic")
    z = _CONFIDENCE_Z
    lower_bound = (
        n_toxic + z**2 / 2 - z * F.sqrt(n_toxic * (n - n_toxic) / n + z**2 / 4)
    ) / (n + z**2)
    candidates = counts.filter(
        (n_toxic > 1) & (lower_bound >= min(2 * base_rate, (1 + base_rate) / 2))
    )
    ranked_terms = sorted(
        candidates.select((n * base_rate - n_toxic) / F.sqrt(n), "word").collect()
    )
    return [word for _, word in ranked_terms]


def _fit_weights(features: pa.Table, n_terms: int) -> tuple[list[float], float]:
    """Fit ridge logistic regression with non-negative weights, using coordinate descent with damped Newton steps."""
    labels = features["toxic"].to_numpy().astype(float)
    term_lists = features["terms"].combine_chunks()
    terms = term_lists.flatten().to_numpy()
    order = np.argsort(terms, kind="stable")
    boundaries = np.searchsorted(terms[order], np.arange(1, n_terms))
    rows_by_term = np.split(
        term_lists.value_parent_indices().to_numpy()[order], boundaries
    )
    densities = np.split(
        features["densities"]
        .combine_chunks()
        .flatten()
        .to_numpy()[order]
        .astype(float),
        boundaries,
    )

    weights = [0.0] * n_terms
    bias = min(_MAX_BIAS, math.log(labels.mean() / (1 - labels.mean())))
    log_odds = np.full(len(labels), bias)

    def compute_newton_step(
        rows: np.ndarray | slice, values: np.ndarray, weight: float, max_step: float
    ) -> float:
        probs = _sigmoid(log_odds[rows])
        gradient = (labels[rows] - probs) @ values - _L2_PENALTY * weight
        return min(
            max_step,
            max(
                -max_step,
                float(gradient / ((probs * (1 - probs)) @ values**2 + _L2_PENALTY)),
            ),
        )

    for iteration in range(_FIT_ITERATIONS):
        max_step = min(1.0, (iteration + 1) / 10)
        for term, rows, values in zip(range(n_terms), rows_by_term, densities):
            step = max(
                -weights[term],
                compute_newton_step(rows, values, weights[term], max_step),
            )
            weights[term] += step
            log_odds[rows] += step * values
        step = min(
            _MAX_BIAS - bias,
            compute_newton_step(slice(None), np.ones(len(labels)), bias, max_step),
        )
        bias += step
        log_odds += step
    return weights, bias
