"""Randomized singular value decomposition (SVD) of a sparse matrix distributed by row across a DataFrame.

Each task multiplies its own rows and emits only partial sums with one row per matrix column, so the aggregation
cost is independent of the number of rows (Halko, Martinsson and Tropp, 2011).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattledger.llm.batches import lengths_to_offsets, pack_binary_rows

_OVERSAMPLING = 8
_GATHER_BATCH_ROWS = 1024
_VALUES_PER_SLICE = 4096


class SparseRows(NamedTuple):
    """A block of sparse matrix rows in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix. Rows are bucketed by non-zero count, padded and multiplied in batches."""
        lengths = np.bincount(self.rows, minlength=self.n_rows)
        offsets = lengths_to_offsets(lengths)
        product = np.zeros((self.n_rows, dense.shape[1]), np.float32)
        prev_width, width = 0, 1
        while prev_width < lengths.max(initial=0):
            bucket_rows = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            batch_size = max(1, _GATHER_BATCH_ROWS // width)
            valid_mask = np.arange(width) < lengths[bucket_rows, None]
            entry_indices = offsets[bucket_rows, None] + np.arange(width) * valid_mask
            columns = self.columns[entry_indices]
            values = (self.values[entry_indices] * valid_mask)[:, None]
            for start in range(0, len(bucket_rows), batch_size):
                batch = slice(start, start + batch_size)
                product[bucket_rows[batch]] = (
                    values[batch] @ dense.take(columns[batch], axis=0)
                )[:, 0]
            prev_width, width = width, width + 1 + width // 3
        return product

    def transposed(self, n_columns: int) -> SparseRows:
        """Return the transpose, sorted by row."""
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(n_columns)), kind="stable"
        )
        return SparseRows(
            self.columns[order], self.rows[order], self.values[order], n_columns
        )


def right_singular_vectors(
    df: DataFrame,
    batch_to_rows: Callable[[pa.RecordBatch], Iterable[SparseRows]],
    extra_rows: SparseRows,
    n_columns: int,
    rank: int,
    power_iterations: int = 1,
    seed: int = 0,
) -> np.ndarray:
    """Return the top ``rank`` right singular vectors, as columns, of all batch rows stacked with ``extra_rows``.

    Scans ``df`` once per power iteration on a random sketch, and once more for the final rotation.
    """

    def sum_over_rows(map_fn: Callable[[SparseRows], np.ndarray]) -> np.ndarray:
        return sum_over_batches(
            df, lambda batch: map(map_fn, batch_to_rows(batch)), map_fn(extra_rows)
        )

    def run_power_iteration(sketch: np.ndarray) -> np.ndarray:
        return np.linalg.qr(
            sum_over_rows(
                lambda rows: rows.transposed(n_columns).times(rows.times(sketch))
            )
        ).Q

    def compute_gram_matrix(rows: SparseRows) -> np.ndarray:
        projected = rows.times(basis)
        return projected.T @ projected

    basis = np.random.default_rng(seed).standard_normal(
        (n_columns, min(rank + _OVERSAMPLING, n_columns)), np.float32
    )
    for _ in range(max(power_iterations, 1)):
        basis = np.ascontiguousarray(run_power_iteration(basis))
    return (
        basis
        @ np.linalg.eigh(sum_over_rows(compute_gram_matrix)).eigenvectors[:, ::-1][
            :, :rank
        ]
    )


def sum_over_batches(
    df: DataFrame,
    batch_to_arrays: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    initial: np.ndarray,
) -> np.ndarray:
    """Return ``initial`` plus the arrays produced from every batch, which must all have the same shape.

    Per-partition sums are split into slices and reduced on the executors.
    """
    dtype = initial.dtype

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            array for batch in batches for array in batch_to_arrays(batch)
        )
        if isinstance(partial_sum, np.ndarray):
            offsets = np.append(
                np.arange(0, partial_sum.size, _VALUES_PER_SLICE), partial_sum.size
            )
            yield pa.record_batch(
                {
                    "at": offsets[:-1],
                    "values": pack_binary_rows(
                        partial_sum.astype(dtype).ravel(), offsets
                    ),
                }
            )

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for offset, values in zip(batch["at"].to_pylist(), batch["values"]):
                sums[offset] = sums.get(offset, 0) + np.frombuffer(
                    values.as_buffer(), dtype
                ).astype(float)
        for offset, values in sums.items():
            yield pa.record_batch(
                {"at": [offset], "values": [values.astype(dtype).tobytes()]}
            )

    slices = df.mapInArrow(sum_partition, "at long, values binary")
    total = initial.flatten()
    for offset, values in (
        slices.repartition("at").mapInArrow(sum_slices, slices.schema).collect()
    ):
        total[offset : offset + _VALUES_PER_SLICE] += np.frombuffer(values, dtype)
    return total.reshape(initial.shape)


def normalize_rows(dense: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", dense, dense))
    return dense / np.where(norms > 0, norms, 1)[:, None]
