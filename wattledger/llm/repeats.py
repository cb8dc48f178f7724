"""Exact substring deduplication: remove every long byte sequence that occurs more than once in a corpus.

A suffix array of the whole corpus would not fit on one machine. Identical windows have the same anchor
(minimizer), so suffixes are partitioned by anchor into groups that can be sorted independently:

1. A window whose anchor occurs only once is unique and is filtered out.
2. The rest are shuffled to their anchor's group as contiguous substrings ("stretches"). Anchors from one passage
   share a group, so the passage is not fragmented. Identical substrings are shuffled once, with a copy count.
3. Each task splits its substrings into shards, merges the shards' Burrows-Wheeler transforms and derives repeated
   spans from the common prefixes. Hashes are only used for partitioning; this step compares the actual bytes.
4. A group too large for one task, such as boilerplate in a million contexts, is repartitioned by longer anchors,
   up to the full window length. Anything still oversized gets one group per window and is split into short
   substrings, so that even single-byte runs of every length deduplicate to a few rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattledger.functions.columns import column
from wattledger.llm.batches import (
    iter_chunk_slices,
    flatten_to_bytes,
    merge_spans,
    split_around_spans,
    find_true_runs,
    bytes_or_empty,
)
from wattledger.llm.bwt import find_repeated_windows
from wattledger.llm.minimizers import (
    BLOCK_WINDOWS,
    MAX_WINDOW,
    Segments,
    iter_anchor_segments,
)
from wattledger.operators.joins import Lookup
from wattledger.settings import get_shuffle_partitions
from wattledger.sources.scratch import materialize

# Anchor length as a fraction of the window length, at each partitioning level.
_GRAM_SHARES = (0.2, 0.9, 1.0)
# An anchor with more segments than this gets its own group, so that its many identical segments are deduplicated.
_FREQUENT_SEGMENTS = 64
_PASSAGE_WINDOWS = 4096
_SHORT_STRETCH_WINDOWS = 64
_SHARD_BYTES = 16 << 10
_MERGED_BYTES = 64 << 10
_STRETCHES_PER_BATCH = 512

_SPANS = "array<struct<start: int, end: int>>"
_ARROW_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


class _PartitionScheme(NamedTuple):
    """Parameters for partitioning windows into groups."""

    gram: int
    frequent_segments: int = _FREQUENT_SEGMENTS
    stretch_windows: int = BLOCK_WINDOWS


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    max_group_bytes: int = 2 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    Returns one row per document with its id, ``n_bytes``, the maximal ``removed`` spans (``start`` and exclusive
    ``end``) and the remaining bytes as ``kept``, which may contain partial characters. All occurrences are removed,
    including the first. They may overlap or be in the same text, but never cross texts. ``max_group_bytes`` limits
    how much text a task suffix-sorts at once, at about 120 bytes of memory per suffix, and does not affect the
    result. The limit holds for any corpus if it is at least ``64 * (min_bytes + 63)``.

    Texts are never truncated, and null is treated as empty. Rows are not identified by id or position: a duplicate
    row counts as a copy and is also duplicated in the output. Empty input gives no rows; other columns are ignored.
    """
    if not 1 <= min_bytes <= MAX_WINDOW:
        raise ValueError(f"min_bytes must be from 1 to {MAX_WINDOW}.")
    rows = documents.select(
        column(id_column).alias("id"), bytes_or_empty(text_column).alias("data")
    )
    can_repeat = F.length("data") >= min_bytes
    texts = rows.where(can_repeat).select(
        _digest("data").alias("key"), "data", F.lit(1).cast("long").alias("copies")
    )
    # Texts shorter than min_bytes match nothing. Key them by partition id so that their copies do not skew the join.
    fallback_key = F.unhex(F.hex(F.spark_partition_id()))
    keyed = rows.withColumn(
        "key", F.when(can_repeat, _digest("data")).otherwise(fallback_key)
    )
    gram_sizes = sorted(
        {max(1, round(fraction * min_bytes)) for fraction in _GRAM_SHARES}
    )
    schemes = [
        *map(_PartitionScheme, gram_sizes),
        _PartitionScheme(min_bytes, 0, _SHORT_STRETCH_WINDOWS),
    ]
    spans = Lookup.compute(
        _find_repeated_spans(texts, min_bytes, schemes, max_group_bytes), ["key"]
    )
    with_spans = spans.join_rare(keyed, "left", key_counts=F.col("copies")).select(
        "id", "data", "spans"
    )
    id_type = rows.schema["id"].dataType.simpleString()
    deduplicated = with_spans.mapInArrow(
        _remove_spans, f"id {id_type}, n_bytes long, removed {_SPANS}, kept binary"
    )
    return deduplicated.withColumnRenamed("id", id_column)


def _digest(name: str) -> Column:
    return F.unhex(F.substring(F.sha2(name, 256), 1, 32))


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    schemes: Sequence[_PartitionScheme],
    max_group_bytes: int,
) -> DataFrame:
    """Given ``key``, ``data`` and ``copies``, return each key's unmerged repeated ``spans`` and total copy count."""
    candidates = materialize(
        _extract_candidate_spans(texts, window, schemes[0]).withColumn(
            "key", _digest("data")
        )
    )
    substrings = materialize(
        _deduplicate_texts(candidates, "key", "group").withColumn(
            "size", F.length("data")
        )
    )

    group_sizes = substrings.groupBy("group").agg(F.sum("size").alias("size"))
    oversized_groups = Lookup.compute(
        group_sizes.where(F.col("size") > max_group_bytes).select("group"), ["group"]
    )
    if oversized_groups.is_empty or len(schemes) == 1:
        spans = _merge_groups(substrings, window)
    else:
        oversized_texts = oversized_groups.join(substrings, "left_semi").select(
            *texts.columns
        )
        subgroup_spans = _find_repeated_spans(
            oversized_texts, window, schemes[1:], max_group_bytes
        ).drop("copies")
        spans = subgroup_spans.unionByName(
            _merge_groups(oversized_groups.join(substrings, "left_anti"), window)
        )

    occurrences = candidates.select(
        "key", "source", "offset", F.col("copies").alias("source_copies")
    )
    exploded_spans = (
        Lookup.compute(spans, ["key"]).join(occurrences).select("*", F.inline("spans"))
    )
    source_span = F.struct(
        *((F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end"))
    )
    return exploded_spans.groupBy(F.col("source").alias("key")).agg(
        F.collect_list(source_span).alias("spans"),
        F.max("source_copies").alias("copies"),
    )


def _deduplicate_texts(texts: DataFrame, *keys: str) -> DataFrame:
    return texts.groupBy(*keys).agg(
        F.first("data").alias("data"), F.sum("copies").alias("copies")
    )


def _extract_candidate_spans(
    texts: DataFrame, window: int, scheme: _PartitionScheme
) -> DataFrame:
    """Extract the substrings of each distinct text whose windows have a repeated anchor, split at group boundaries."""
    segments = materialize(_compute_segments(texts, window, scheme.gram))
    anchors = segments.groupBy("anchor").agg(
        F.sum("uses").alias("uses"),
        F.count("*").alias("n_segments"),
        F.min(F.xxhash64("key", F.floor(F.col("first") / _PASSAGE_WINDOWS))).alias(
            "passage"
        ),
    )
    group = F.when(
        F.col("n_segments") > scheme.frequent_segments, F.col("anchor")
    ).otherwise(F.col("passage"))
    repeated_anchors = Lookup.compute(
        anchors.where("uses > 1").select("anchor", "n_segments", group.alias("group")),
        ["anchor"],
    )
    segments_agg = F.collect_set(F.array("first", "n_windows", "group")).alias(
        "segments"
    )
    by_text = repeated_anchors.join_rare(
        segments, key_counts=F.col("n_segments")
    ).groupBy("key")
    segment_lookup = Lookup.compute(by_text.agg(segments_agg), ["key"])
    schema = StructType.fromDDL(
        "source binary, offset int, group long, data binary, copies long"
    )
    field_types = {field.name: field.type for field in to_arrow_schema(schema)}

    def extract_substrings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = []
        for key, data, copies, text_segments in _rows(batches):
            for start, stop, group_id in _merge_adjacent_segments(
                text_segments, scheme.stretch_windows
            ):
                results.append(
                    (key, start, group_id, data[start : stop + window - 1], copies)
                )
                if len(results) == _STRETCHES_PER_BATCH:
                    yield _to_record_batch(results, field_types)
                    results = []
        yield _to_record_batch(results, field_types)

    with_segments = _deduplicate_texts(segment_lookup.candidates(texts), "key").join(
        segment_lookup.table, "key"
    )
    return with_segments.mapInArrow(extract_substrings, schema)


def _compute_segments(texts: DataFrame, window: int, gram_size: int) -> DataFrame:
    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["data"]):
                chunk = batch[chunk_slice]
                data, offsets = flatten_to_bytes(chunk["data"])
                blocks = [
                    (np.full(len(block_segments.anchor), row), *block_segments)
                    for row, text in enumerate(np.split(data, offsets[1:-1]))
                    for block_segments in iter_anchor_segments(text, window, gram_size)
                ]
                rows, *fields = map(np.concatenate, zip(*blocks))
                segments = Segments(*fields)
                segments = segments._replace(
                    uses=np.minimum(segments.uses * chunk["copies"].to_numpy()[rows], 2)
                )
                yield pa.record_batch(
                    {"key": chunk["key"].take(rows), **segments._asdict()}
                )

    return texts.mapInArrow(
        find_anchors, "key binary, anchor long, first long, n_windows long, uses long"
    )


def _merge_adjacent_segments(
    segments: Iterable[Sequence[int]], max_windows: int
) -> Iterator[tuple[int, int, int]]:
    """Merge adjacent segments in the same group and block into (start, stop, group) runs of at most ``max_windows``."""
    merged: list[list[int]] = []
    for first_window, n_windows, group in sorted(segments):
        if (
            merged
            and merged[-1][1:] == [first_window, group]
            and first_window % BLOCK_WINDOWS
        ):
            merged[-1][1] += n_windows
        else:
            merged.append([first_window, first_window + n_windows, group])
    for first_window, stop, group in merged:
        for start in range(first_window, stop, max_windows):
            yield start, min(start + max_windows, stop), group


def _merge_groups(stretches: DataFrame, window: int) -> DataFrame:
    """Find the ``spans`` of each substring that repeat within its group. Small groups are suffix-sorted together."""

    def find_spans(buffer: list[tuple]) -> pa.RecordBatch:
        _, keys, texts, copies = zip(*buffer)
        n_shards = max(2, sum(map(len, texts)) // _SHARD_BYTES)
        results = []
        for key, is_repeated in zip(
            keys, find_repeated_windows(texts, copies, window, n_shards)
        ):
            if is_repeated.any():
                starts, stops = find_true_runs(is_repeated)
                results.append(
                    (
                        key,
                        merge_spans(
                            list(zip(starts.tolist(), (stops + window - 1).tolist()))
                        ),
                    )
                )
        return _to_record_batch(results, {"key": pa.binary(), "spans": _ARROW_SPANS})

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for _, group_rows in groupby(_rows(batches), itemgetter(0)):
            if n_bytes >= _MERGED_BYTES:
                yield find_spans(buffer)
                buffer, n_bytes = [], 0
            for row in group_rows:
                buffer.append(row)
                n_bytes += len(row[2])
        if buffer:
            yield find_spans(buffer)

    n_partitions = get_shuffle_partitions(stretches.sparkSession)
    partitioned = stretches.select("group", "key", "data", "copies").repartition(
        n_partitions, "group"
    )
    return partitioned.sortWithinPartitions("group").mapInArrow(
        process_partition, f"key binary, spans {_SPANS}"
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["data"]):
            chunk, results = batch[chunk_slice], []
            for data, spans in zip(
                chunk["data"].to_pylist(), chunk["spans"].to_pylist()
            ):
                merged_spans = merge_spans(
                    [(span["start"], span["end"]) for span in spans or ()]
                )
                results.append(
                    (
                        len(data),
                        merged_spans,
                        b"".join(split_around_spans(data, merged_spans)),
                    )
                )
            output = _to_record_batch(
                results,
                {"n_bytes": pa.int64(), "removed": _ARROW_SPANS, "kept": pa.binary()},
            )
            yield output.add_column(0, "id", chunk["id"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["data"]):
            yield from zip(
                *(values.to_pylist() for values in batch[chunk_slice].columns)
            )


def _to_record_batch(
    rows: list[tuple], field_types: dict[str, pa.DataType]
) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(field_types)))
