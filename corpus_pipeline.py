"""Pipeline that turns raw documents into token ids for training, using the corpus operators in ``wattledger.llm``.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the ``labels``
and ``benchmark`` tables. Every stage except the last preserves the input schema.

All stages process texts of any length without truncation, treat null text as empty, pass nulls and extra columns
through, and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.columns import column
from wattledger.llm.batches import unique_column_name
from wattledger.llm.decontamination import drop_leaks
from wattledger.llm.pieces import encode
from wattledger.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    TOXICITY_THRESHOLD,
    read_corpus_table,
    load_piece_model,
    train_lexicon,
)
from wattledger.llm.secret_scan import mask_secrets
from wattledger.llm.simhash import drop_near_duplicates
from wattledger.llm.toxicity import score_toxicity
from wattledger.sources.scratch import materialize
from wattledger.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring at least 0.5 on a toxicity lexicon trained on their labels. Duplicates score the same."""
    scored_df = score_toxicity(
        docs.select(F.struct("*").alias("row"), "text"), train_lexicon(docs, sf_dir)
    )
    return scored_df.filter(F.col("score") < TOXICITY_THRESHOLD).select("row.*")


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the row with the smallest id. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a verbatim or paraphrased benchmark item. Duplicates are all kept or all dropped."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def with_secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets without dropping any rows, and recompute ``n_chars`` where the text changed."""
    original_text_col = unique_column_name(docs, "_original")
    masked_df = mask_secrets(docs.withColumn(original_text_col, F.col("text")))
    n_chars = F.when(
        F.col("text") != F.col(original_text_col), F.length("text")
    ).otherwise(F.col("n_chars"))
    return masked_df.withColumn("n_chars", n_chars).drop(original_text_col)


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids``, packed as little-endian 32-bit integers, and add ``n_tokens``.

    ``round_trips`` is true if the ids decode back to the text. Existing columns with these three names are overwritten.
    """
    passthrough_df = docs.drop("text", "ids", "n_tokens", "round_trips")
    nested_df = docs.select(
        F.struct(*map(column, passthrough_df.columns)).alias("row"), "text"
    )
    return encode(nested_df, load_piece_model(), packed=True, round_trip=True).select(
        "row.*",
        "ids",
        F.shiftright(F.length("ids"), 2).cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_items),
    ("secret_scan", with_secrets_masked),
    ("sentencepiece", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
