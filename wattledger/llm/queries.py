"""Predefined corpus queries. Each takes a SparkSession and a data directory, and runs one operator on a full table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm.decontamination import find_leaks
from wattledger.llm.lexicon import Lexicon
from wattledger.llm.licenses import scan_licenses
from wattledger.llm.main_text import extract_main_text
from wattledger.llm.nearest import is_finite_vector, top_inner_products
from wattledger.llm.pieces import PieceModel, encode, load_model
from wattledger.llm.repeats import remove_repeats
from wattledger.llm.secret_scan import BASE_RULES, find_secrets
from wattledger.llm.sharding import write_shards
from wattledger.llm.simhash import near_duplicate_groups
from wattledger.llm.toxicity import learn_lexicon, score_toxicity
from wattledger.sources.scratch import new_scratch_path
from wattledger.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
TOXICITY_THRESHOLD = 0.5
N_FOLDS = 5
PIECE_MODEL = "piece_bpe_32k.model"
VECTOR_SCALE = 64
QUERY_SAMPLE_INTERVAL = 20
N_NEIGHBOURS = 20
MIN_REPEAT_BYTES = 400
N_SHARDS = 24
RECORD_HEADER_BYTES = 8


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from ``data_dir``, repartitioning it if it has fewer partitions than the default parallelism."""
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% evaluation holdout. Documents with a null id are never held out."""
    return F.coalesce(
        F.crc32(doc_id.cast("string").cast("binary")) % N_FOLDS == 0, F.lit(False)
    )


def train_lexicon(documents: DataFrame, data_dir: str) -> Lexicon:
    """Train a lexicon on the documents using the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return learn_lexicon(documents, labels.filter(~is_held_out(F.col("doc_id"))))


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the 32k BPE model from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return load_model(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, the most restrictive license family, and the evidence."""
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id", "licenses", "license_family", "findings"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item it contains, with the evidence. Clean documents are omitted."""
    return find_leaks(
        read_corpus_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full secret matches as ``kind:start:end``, plus counts and a hash of base-rule matches."""

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_corpus_table(spark, data_dir), with_context=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on 80% of the labels."""
    documents = read_corpus_table(spark, data_dir)
    return score_toxicity(documents, train_lexicon(documents, data_dir)).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_terms",
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids, decoded text and source spans."""
    encoded = encode(
        read_corpus_table(spark, data_dir),
        load_piece_model(),
        packed=True,
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        F.shiftright(F.length("ids"), 2).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.xxhash64("starts", "ends").alias("spans_xxh64"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by inner product, after flooring to multiples of 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector(F.col("embedding"))
    )
    quantized = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * VECTOR_SCALE)
    )
    vectors = embeddings.select("vec_id", quantized.alias("embedding"))
    return top_inner_products(
        vectors,
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        N_NEIGHBOURS,
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate substrings of at least 400 bytes, and hash the remaining bytes."""
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(read_corpus_table(spark, data_dir), MIN_REPEAT_BYTES).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 24 shards of equal row counts in scratch space, and return a per-row manifest."""
    sharded = write_shards(
        read_corpus_table(spark, data_dir), new_scratch_path(spark, "shards"), N_SHARDS
    )
    text = F.coalesce("text", F.lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (F.octet_length(text).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
