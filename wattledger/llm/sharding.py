"""Shuffle a corpus into training shards in two passes.

The first pass partitions the rows by a seeded hash into buckets that each fit in a task's memory. The second
applies a uniform Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets form a random
permutation of the corpus, which is split into shards with equal row counts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattledger.functions.columns import column
from wattledger.operators.joins import Lookup, estimate_table_bytes
from wattledger.operators.ordering import with_row_number, with_running_sums
from wattledger.settings import get_max_group_rows
from wattledger.sources.scratch import materialize

_MIN_BUCKETS = 256
# Per-row memory overhead for tracking a row's position within a task.
_BYTES_BESIDE_ROW = 128


def write_shards(
    documents: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
    id_column: str = "doc_id",
) -> DataFrame:
    """Write the shuffled rows as Parquet to ``<path>/shard=<n>`` and read them back. ``path`` must not exist.

    Adds ``shard`` and ``slot``, the row's consecutive zero-based index within its shard; existing columns with
    those names are replaced. Shard row counts differ by at most one. The order depends only on the rows,
    ``seed`` and ``bucket_bytes``, so it is reproducible across task retries and clusters. ``bucket_bytes`` is
    the target average bucket size, including all columns.

    Every row is written once and unchanged, even if its text is null, empty or larger than a bucket. Rows with
    duplicate or null ids are distributed independently, however many there are. Empty input produces no shards.
    """
    if n_shards < 1 or bucket_bytes < 1 or seed < 0:
        raise ValueError(
            "n_shards and bucket_bytes must be positive, and seed must not be negative."
        )
    records = documents.drop("shard", "slot")
    n_rows, n_bytes = records.agg(F.count("*"), estimate_table_bytes(records)).first()
    n_buckets = max(
        _MIN_BUCKETS, math.ceil((n_bytes + n_rows * _BYTES_BESIDE_ROW) / bucket_bytes)
    )

    rows = records.select(F.struct(*map(column, records.columns)).alias("row"))
    bucketed = _add_shuffle_keys(rows, seed, id_column).withColumn(
        "bucket", F.pmod("ticket", n_buckets)
    )
    is_large = n_buckets > get_max_group_rows(documents.sparkSession)
    counts = with_running_sums(
        bucketed.groupBy("bucket").count(),
        [],
        ["bucket"],
        {"rows": F.col("count")},
        is_large,
    )
    bucket_offsets = materialize(counts.select("bucket", "rows_before"))

    def shuffle_bucket(
        key: tuple[pa.Scalar], bucket: pa.Table, bucket_offset: pa.Table
    ) -> pa.Table:
        sorted_indices = np.argsort(bucket["ticket"].to_numpy())
        order = sorted_indices[
            fisher_yates(len(bucket), np.random.default_rng([seed, key[0].as_py()]))
        ]
        positions = bucket_offset["rows_before"][0].as_py() + np.arange(len(bucket))
        shards = positions * n_shards // n_rows
        slots = positions - (shards * n_rows + n_shards - 1) // n_shards
        return pa.table(
            {
                "row": bucket["row"].take(order),
                "slot": slots,
                "shard": shards.astype(np.int32),
            }
        )

    schema = (
        StructType([bucketed.schema["row"]]).add("slot", "long").add("shard", "integer")
    )
    buckets = bucketed.groupBy("bucket").cogroup(bucket_offsets.groupBy("bucket"))
    shuffled = buckets.applyInArrow(shuffle_bucket, schema).select(
        "row.*", "slot", "shard"
    )
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return documents.sparkSession.read.schema(shuffled.schema).parquet(path)


def fisher_yates(n: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(n)`` using the Fisher-Yates shuffle."""
    permutation = list(range(n))
    indices = np.arange(n - 1, 0, -1)
    for i, j in zip(indices.tolist(), rng.integers(0, indices, endpoint=True).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _add_shuffle_keys(rows: DataFrame, seed: int, id_column: str) -> DataFrame:
    """Add the shuffle key ``ticket``, a seeded hash of the id. Duplicate keys are salted with a row number.

    Rows are numbered by a hash of all columns, as JSON because Spark cannot hash maps. Input order only breaks ties.
    """
    keyed = rows.withColumn("ticket", F.xxhash64(F.lit(seed), F.col("row")[id_column]))
    duplicate_keys = Lookup.compute(
        keyed.groupBy("ticket").count().filter(F.col("count") > 1).drop("count"),
        ["ticket"],
    )
    if duplicate_keys.is_empty:
        return keyed
    sort_columns = {
        "content": F.xxhash64(F.to_json("row")),
        "arrival": F.monotonically_increasing_id(),
    }
    duplicates = materialize(
        duplicate_keys.join(keyed, "left_semi").withColumns(sort_columns)
    )
    numbered = with_row_number(duplicates, ["ticket"], list(sort_columns), "copy")
    salted = numbered.select("row", F.xxhash64("ticket", "copy").alias("ticket"))
    return duplicate_keys.join(keyed, "left_anti").unionByName(salted)
