"""Near-duplicate detection with SimHash: similar texts get fingerprints with a small Hamming distance."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wattledger.functions.columns import column
from wattledger.llm.batches import add_computed_columns, bytes_or_empty
from wattledger.llm.covering import find_spanning_edges
from wattledger.operators.components import connected_components, relabel
from wattledger.operators.joins import Lookup, lookup
from wattledger.settings import get_shuffle_partitions
from wattledger.sources.scratch import materialize

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and the ``component_id`` of its near-duplicate group.

    Groups are the connected components formed by linking fingerprints within a Hamming distance of
    ``max_distance``. The ``component_id`` is the group's smallest id, or null if all its ids are null.
    Fingerprints are deduplicated before the search, so exact duplicates add no search cost.

    Texts are never truncated. Null texts and texts without words have fingerprint 0 and are matched normally.
    Duplicate rows are preserved, empty input gives empty output, and other columns are ignored.
    """
    grouped = _assign_duplicate_groups(
        documents, {"id": column(id_column)}, text_column, shingle_words, max_distance
    )
    group_stats = grouped.groupBy("group").agg(
        F.min("id").alias("component_id"), F.count("*").alias("n_members")
    )
    joined = lookup(
        grouped,
        group_stats.filter(F.col("n_members") > 1).drop("n_members"),
        ["group"],
        "left",
    )
    return joined.select(
        F.col("id").alias(id_column),
        "fingerprint",
        F.coalesce("component_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the text,
    and then arbitrarily.
    """
    key_exprs = {
        "id": column(id_column),
        "content": F.xxhash64(bytes_or_empty(text_column)),
    }
    keys = list(key_exprs)
    grouped = _assign_duplicate_groups(
        documents, key_exprs, text_column, shingle_words, max_distance
    )
    sort_key = F.struct(F.col("id").isNull().alias("is_unnamed"), *keys)
    representatives = grouped.groupBy("group").agg(
        F.min(sort_key).alias("leader"), F.count("*").alias("n_members")
    )
    duplicates = lookup(
        grouped, representatives.filter(F.col("n_members") > 1), ["group"]
    )
    is_representative = F.bool_or(sort_key == F.col("leader")).alias("leads")
    key_stats = duplicates.groupBy(*keys).agg(
        is_representative, F.count("*").alias("n")
    )
    duplicate_keys = materialize(key_stats.filter(~F.col("leads") | (F.col("n") > 1)))

    rows = documents.select(
        F.struct("*").alias("row"),
        *(expr.alias(name) for name, expr in key_exprs.items()),
    )
    deduped = Lookup.of_stored(duplicate_keys, keys).join_rare(
        rows, "left_anti", key_counts=F.col("n")
    )
    tied_keys = Lookup.of_stored(duplicate_keys.filter("leads"), keys)
    if not tied_keys.is_empty:
        deduped = deduped.unionByName(
            tied_keys.join_rare(rows, "left_semi", F.col("n")).dropDuplicates(keys)
        )
    return deduped.select("row.*")


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Compute the signed 64-bit SimHash, whose bits are those set in over half of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text shorter than a shingle forms one shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _assign_duplicate_groups(
    documents: DataFrame,
    key_exprs: dict[str, Column],
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Materialize one row per document with the key columns, its ``fingerprint`` and its ``group`` label."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    texts = documents.select(
        *(expr.alias(name) for name, expr in key_exprs.items()),
        column(text_column).alias("text"),
    )
    hashed = add_computed_columns(
        texts,
        bytes_or_empty("text"),
        lambda chunk: [
            (fingerprint(text, shingle_words),) for text in chunk.to_pylist()
        ],
        "fingerprint long",
    )
    fingerprints = materialize(hashed.drop("text"))
    # Each fingerprint fans out to many rows, so Spark must not choose the partition count from the input size.
    n_partitions = get_shuffle_partitions(documents.sparkSession)
    distinct_fingerprints = (
        fingerprints.select("fingerprint").distinct().repartition(n_partitions)
    )
    components = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    )
    return materialize(
        relabel(
            fingerprints.withColumn("group", F.col("fingerprint")), "group", components
        )
    )
