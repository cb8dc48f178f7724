"""Exact top-k search by inner product, over a grid of vector shards and query blocks."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wattledger.functions.columns import column
from wattledger.llm.mtree import MTree
from wattledger.settings import get_shuffle_partitions
from wattledger.sources.scratch import materialize_and_measure


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
    page_size: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` vectors with the largest inner product for each query, excluding the query's own id.

    The output has ``query_id``, a 1-based ``rank``, the vector id and ``score``; ties go to the smaller id. Scores
    are exact longs if both inputs are integer vectors, and doubles otherwise. Each task searches an M-tree of about
    ``shard_rows`` vectors for about ``block_rows`` queries and emits at most ``k`` matches per query. Shards are
    hash-partitioned by id, so duplicate vectors do not cause skew.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the maximum vector. Shorter vectors, including empty ones, are zero-padded. The result is empty if either
    input is empty, and other columns are ignored.
    """
    if min(k, shard_rows, block_rows, page_size - 1) < 1:
        raise ValueError(
            "k, shard_rows and block_rows must be positive, and page_size at least 2."
        )
    element_types = (
        df.select(column(vector_column)).schema[0].dataType.elementType
        for df in (vectors, queries)
    )
    score_type = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    vectors, n_shards = _assign_partitions(
        vectors, id_column, vector_column, score_type, shard_rows, "shard"
    )
    queries, n_blocks = _assign_partitions(
        queries, id_column, vector_column, score_type, block_rows, "block"
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        dtype = np.int64 if score_type == "long" else np.float64
        if not len(shard) or not len(block):
            return pa.table(
                {
                    "query_id": block["id"][:0],
                    "id": shard["id"][:0],
                    "score": np.zeros(0, dtype),
                }
            )
        vector_matrix, query_matrix = _to_aligned_matrices(
            shard["vector"], block["vector"], dtype
        )
        query_ids = block["id"].to_numpy()
        top_k = MTree(shard["id"].to_numpy(), vector_matrix, page_size).search(
            query_ids, query_matrix, k
        )
        return pa.table(
            {
                "query_id": query_ids[top_k.queries],
                "id": top_k.ids,
                "score": top_k.scores.astype(dtype),
            }
        )

    def replicate_and_group(df: DataFrame, replica_column: str, n_replicas: int):
        replicated = df.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        return replicated.repartition(
            get_shuffle_partitions(df.sparkSession), "shard", "block"
        ).groupBy("shard", "block")

    cogrouped = replicate_and_group(vectors, "block", n_blocks).cogroup(
        replicate_and_group(queries, "shard", n_shards)
    )
    matches = cogrouped.applyInArrow(
        search_shard, f"query_id long, id long, score {score_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = matches.withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")


def is_finite_vector(vector: Column) -> Column:
    """Return whether all components are finite numbers, or null for a null vector."""
    return F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False))
    )


def _assign_partitions(
    df: DataFrame,
    id_column: str,
    vector_column: str,
    element_type: str,
    rows_per_partition: int,
    partition_column: str,
) -> tuple[DataFrame, int]:
    """Return the valid rows, deduplicated by id and assigned a partition number, and the partition count."""
    typed_df = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).cast(f"array<{element_type}>").alias("vector"),
    )
    valid_df = typed_df.filter(
        F.col("id").isNotNull() & is_finite_vector(F.col("vector"))
    )
    deduped_df, metrics = materialize_and_measure(
        valid_df.groupBy("id").agg(F.max("vector").alias("vector")), n=F.count("*")
    )
    n_partitions = max(1, math.ceil(metrics["n"] / rows_per_partition))
    return (
        deduped_df.withColumn(
            partition_column, F.pmod(F.xxhash64("id"), n_partitions).cast("int")
        ),
        n_partitions,
    )


def _to_aligned_matrices(
    shard: pa.ChunkedArray, block: pa.ChunkedArray, dtype: type
) -> list[np.ndarray]:
    """Zero-pad both inputs to matrices of equal width. Cast integers to doubles for speed if products stay exact."""
    list_type = pa.list_(pa.from_numpy_dtype(dtype))
    vectors = pa.concat_arrays(
        [array.combine_chunks().cast(list_type) for array in (shard, block)]
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), dtype)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    max_squared_norm = np.square(matrix, dtype=float).sum(axis=1).max()
    if max_squared_norm >= (2.0**63 if dtype is np.int64 else 1e300):
        raise OverflowError(
            "The vectors are so long that their inner products may not fit in 64 bits."
        )
    return np.split(
        matrix.astype(float) if max_squared_norm < 2.0**53 else matrix, [len(shard)]
    )
