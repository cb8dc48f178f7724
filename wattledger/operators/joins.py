"""Skew-tolerant many-to-one joins against lookup tables.

All joins in this module are null-safe: null keys match each other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from wattledger.functions.aggregates import sum_or_zero
from wattledger.functions.columns import all_of, column
from wattledger.schema import build_schema
from wattledger.settings import get_broadcast_threshold, get_shuffle_partitions
from wattledger.sources.literals import collect_to_literal_df
from wattledger.sources.scratch import materialize, materialize_and_measure

_BYTES_PER_FIELD = 8
_HASHED_BYTES_PER_TASK = 32 * 1024**2
_SAMPLED_ROWS_PER_TASK = 1000
_BLOOM_FILTER_WORDS = 1 << 19
_MAX_KEYS_PER_WORD = 24


def join_on_keys(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    on: Sequence[Column] | None = None,
) -> DataFrame:
    """Equi-join on ``keys``, keeping only the left key columns. ``on`` overrides the left keys with expressions."""
    aliases = {key: f"_key_{position}" for position, key in enumerate(keys)}
    condition = all_of(
        key.eqNullSafe(F.col(alias))
        for key, alias in zip(on or map(column, keys), aliases.values())
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per key and a size estimate used to choose the join strategy.

    If its in-memory size is within Spark's broadcast threshold, it is broadcast to avoid a shuffle.
    Otherwise both sides are shuffled, and each hot key is salted across tasks in proportion to its
    frequency. Pass ``n_keys``, if known, to avoid the scans needed to count the keys.
    """

    table: DataFrame
    keys: Sequence[str]
    n_bytes: int
    n_keys: int | None = None

    @classmethod
    def compute(
        cls, table: DataFrame, keys: Sequence[str], min_partitions: int = 0
    ) -> Lookup:
        """Materialize ``table`` with at least ``min_partitions`` shuffle partitions, measuring its size on write."""
        materialized_df, metrics = materialize_and_measure(
            table, min_partitions, n_bytes=estimate_table_bytes(table)
        )
        return cls(materialized_df, keys, metrics["n_bytes"])

    @classmethod
    def of_stored(cls, table: DataFrame, keys: Sequence[str]) -> Lookup:
        """Create a lookup from a table that is already backed by files, estimating its size."""
        return cls(table, keys, table.agg(estimate_table_bytes(table)).first()[0])

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.n_bytes == 0

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.is_empty or self.n_bytes <= get_broadcast_threshold(
            self.table.sparkSession
        )

    def recompute(self, table: DataFrame) -> Lookup:
        """Return the lookup for the next iteration. Only numeric values change, so the keys and size are reused."""
        return replace(
            self,
            table=collect_to_literal_df(table) if self.is_small else materialize(table),
        )

    def join(
        self,
        df: DataFrame,
        how: str = "inner",
        key_source: DataFrame | None = None,
        key_counts: Column | int | None = None,
        on: Sequence[Column] | None = None,
    ) -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        Hot keys are detected by sampling ``df``. If it is expensive to compute, pass a ``key_source`` with the
        same keys to sample instead. If the table contains every potential hot key, pass ``key_counts`` to skip
        sampling: the row count per key, as an expression over the table's columns or a constant for all keys.
        ``on`` overrides the join keys of ``df`` with expressions.
        """
        if self.is_small:
            table = self.table.limit(0) if self.is_empty else self.table
            return join_on_keys(df, F.broadcast(table), self.keys, how, on)
        on = on or self._key_columns()
        if key_counts is None:
            freq_df = _sample_key_frequencies(
                (df if key_source is None else key_source).select(_key_hash(on))
            )
        elif isinstance(key_counts, int):
            freq_df = self.table.select(
                _key_hash(self._key_columns()),
                F.lit(1 / self._count_keys()).alias("share"),
            )
        else:
            frequency = key_counts / self.table.agg(F.sum(key_counts)).first()[0]
            freq_df = self.table.select(
                _key_hash(self._key_columns()), frequency.alias("share")
            )
        return self._salted_join(df, how, on, _find_hot_keys(freq_df))

    def join_rare(
        self,
        df: DataFrame,
        how: str = "inner",
        key_counts: Column | int | None = None,
        on: Sequence[Column] | None = None,
    ) -> DataFrame:
        """Run :meth:`join` when few rows match, using a Bloom filter to avoid shuffling unmatched rows.

        The filter has at most 2^19 words. If the table is too large for it, the join runs without prefiltering.
        """
        splits = None if self.is_small else self._sift(df, on or self._key_columns())
        joined_df = self.join(
            splits[0] if splits else df, how, key_counts=key_counts, on=on
        )
        if splits and how in ("left", "left_anti"):
            return joined_df.unionByName(splits[1], allowMissingColumns=True)
        return joined_df

    def candidates(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` without shuffling it, keeping all matching rows and possibly some false positives."""
        if self.is_small:
            return self.join(df, "left_semi")
        splits = self._sift(df, self._key_columns())
        return splits[0] if splits else df

    def part(self, key: str, value: str) -> Lookup:
        """Filter to ``key == value`` and drop that key. The result may be broadcastable even if this lookup is not."""
        table = self.table.filter(column(key) == value).drop(key)
        keys = [name for name in self.keys if name != key]
        return (
            Lookup(table, keys, self.n_bytes)
            if self.is_small
            else Lookup.of_stored(table, keys)
        )

    def _key_columns(self) -> list[Column]:
        return list(map(column, self.keys))

    def _count_keys(self) -> int:
        return self.table.count() if self.n_keys is None else self.n_keys

    def _sift(
        self, df: DataFrame, on: Sequence[Column]
    ) -> tuple[DataFrame, DataFrame] | None:
        """Split ``df`` by Bloom filter into possible matches and non-matches; return None if it would saturate."""
        n_keys = self._count_keys()
        if n_keys > _BLOOM_FILTER_WORDS * _MAX_KEYS_PER_WORD:
            return None
        n_words = min(_BLOOM_FILTER_WORDS, n_keys // 4 + 1)
        word, mask = _bloom_word_and_mask(self._key_columns(), n_words)
        bloom_df = _materialize_single_file(
            self.table.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
        )
        word, mask = _bloom_word_and_mask(on, n_words)
        probed_df = df.join(F.broadcast(bloom_df), word == F.col("_word"), "left")
        may_match = F.coalesce(F.col("_bits").bitwiseAND(mask) == mask, F.lit(False))
        return probed_df.filter(may_match).drop(*bloom_df.columns), probed_df.filter(
            ~may_match
        ).drop(*bloom_df.columns)

    def _salted_join(
        self, df: DataFrame, how: str, on: Sequence[Column], hot_keys: DataFrame
    ) -> DataFrame:
        """Run a salted join, replicating only the lookup rows of hot keys, once per salt.

        A row's salt is derived from its input partition ID, which spreads even identical rows and is
        stable across task retries.
        """
        n_salts = F.coalesce("_n_salts", F.lit(1))

        def add_salt(
            side_df: DataFrame, keys: Sequence[Column], salt: Column
        ) -> DataFrame:
            annotated_df = side_df.select("*", _key_hash(keys)).join(
                F.broadcast(hot_keys), "_key_hash", "left"
            )
            return annotated_df.withColumn("_salt", salt).drop(*hot_keys.columns)

        # A shuffle hash join avoids a sort, but each task must hold its partition of the lookup table in memory.
        fits_in_memory = (
            self.n_bytes
            <= _HASHED_BYTES_PER_TASK * get_shuffle_partitions(df.sparkSession)
        )
        replicated_df = add_salt(
            self.table,
            self._key_columns(),
            F.explode(F.sequence(F.lit(0), n_salts - 1)),
        )
        return join_on_keys(
            add_salt(df, on, F.spark_partition_id() % n_salts),
            replicated_df.hint("shuffle_hash" if fits_in_memory else "merge"),
            [*self.keys, "_salt"],
            how,
            [*on, F.col("_salt")],
        ).drop("_salt")


def lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``table`` through a single-use :class:`Lookup`."""
    return Lookup.compute(table, keys).join(df, how)


def _sample_key_frequencies(hashes_df: DataFrame) -> DataFrame:
    """Estimate relative key frequencies from a bounded sample. They affect only partitioning, never results."""
    n_rows = max(hashes_df.count(), 1)
    n_sampled = min(
        n_rows, _SAMPLED_ROWS_PER_TASK * get_shuffle_partitions(hashes_df.sparkSession)
    )
    sampled_df = hashes_df.sample(n_sampled / n_rows, seed=0)
    return sampled_df.groupBy("_key_hash").agg(
        (F.count("*") / n_sampled).alias("share")
    )


def _find_hot_keys(freq_df: DataFrame) -> DataFrame:
    """Return the hash and salt count of each key with more than half the rows of an average shuffle partition.

    The number of hot keys is less than twice the number of shuffle partitions.
    """
    n_salts = F.ceil(
        F.col("share") * 2 * get_shuffle_partitions(freq_df.sparkSession)
    ).cast("int")
    return _materialize_single_file(
        freq_df.filter(n_salts > 1)
        .groupBy("_key_hash")
        .agg(F.max(n_salts).alias("_n_salts"))
    )


def _materialize_single_file(df: DataFrame) -> DataFrame:
    """Materialize an aggregate of bounded size as a single file instead of one file per task."""
    return materialize(df.repartition(1))


def _key_hash(keys: Sequence[Column]) -> Column:
    return F.xxhash64(*keys).alias("_key_hash")


def _bloom_word_and_mask(keys: Sequence[Column], n_words: int) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of the three bits it sets in that word."""
    key_hash = F.xxhash64(*keys)
    positions = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return F.pmod(key_hash, n_words), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), masks
    )


def estimate_table_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df`` in bytes."""
    return sum_or_zero(
        F.lit(
            sum(
                _estimate_value_bytes(column(field.name), field.dataType)
                for field in df.schema
            )
        )
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate the size in bytes of a value in a Spark row."""
    if isinstance(data_type, StructType):
        return sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, MapType):
        entry_schema = build_schema(
            {"key": data_type.keyType, "value": data_type.valueType}
        )
        return _estimate_value_bytes(F.map_entries(value), ArrayType(entry_schema))
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value).cast("bigint")
    elif isinstance(data_type, ArrayType):
        zero = F.lit(0).cast("bigint")
        payload_bytes = F.aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    else:
        return _BYTES_PER_FIELD
    return F.coalesce(payload_bytes, F.lit(0)) + _BYTES_PER_FIELD
