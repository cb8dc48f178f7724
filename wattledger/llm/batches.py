"""Helpers for vectorized processing of a text column in chunks of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import AnyStr

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wattledger.functions.columns import column

CHUNK_BYTES = 1 << 20


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def bytes_or_empty(name: str) -> Column:
    """Return the raw bytes of a text column, replacing null with empty bytes."""
    return F.coalesce(column(name).cast("string"), F.lit("")).cast("binary")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def add_computed_columns(
    df: DataFrame,
    text: Column,
    compute: Callable[[pa.Array], Sequence[tuple] | pa.StructArray],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns defined in ``schema_ddl``, without a shuffle.

    ``compute`` receives a chunk of complete texts and returns one result per text. Only the text column
    is sent to the Python workers.
    """
    schema = StructType.fromDDL(schema_ddl)
    result_type = to_arrow_type(schema)

    def compute_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk_slice in iter_chunk_slices(texts, chunk_bytes):
                yield pa.array(compute(texts[chunk_slice]), result_type)

    result_col = unique_column_name(df, "_result")
    computed_df = df.withColumn(
        result_col, F.arrow_udf(compute_in_chunks, schema)(text)
    )
    return computed_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``. An oversized text gets its own slice."""
    _, offsets = flatten_to_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the ``len(texts) + 1`` boundary offsets."""
    binary_array = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose rows contain the raw bytes of ``values`` between consecutive offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert range lengths to cumulative offsets starting at 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_spans(spans: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def split_around_spans(text: AnyStr, spans: Sequence[tuple[int, int]]) -> list[AnyStr]:
    """Return the text segments before, between and after the spans, which must be sorted and disjoint."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
