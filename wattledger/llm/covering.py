"""Fuzzy self-join of 64-bit fingerprints by Hamming distance, using anchor points as join keys.

The anchors are the codewords of the length-31 Hamming code, a perfect covering code of radius 1: every 31-bit
value is within one bit of exactly one anchor, its home anchor. If two values differ in at most t bits, each is within
1 + t bits of the other's home anchor. Each fingerprint is therefore indexed under its home anchor, probes all anchors
within 1 + t bits, and is compared with the fingerprints indexed there, the ``residents`` (Afrati et al., "Fuzzy
joins using MapReduce", 2012).

The code is applied to each half of the fingerprint separately, since two fingerprints within d bits differ by at most
about d / 2 bits in one half. This misses no matches, and for d = 4 needs about 90 probes per fingerprint, compared
with 65,000 for a radius-1 code over all 64 bits.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.operators.joins import Lookup
from wattledger.sources.literals import create_literal_df

CODE_BITS = 31
COVERING_RADIUS = 1
MAX_DISTANCE = 7

# A value's syndrome is the XOR of i + 1 over its set bits i. Mask j selects the bits that affect syndrome bit j.
_PARITY_MASKS = [
    sum(1 << bit for bit in range(CODE_BITS) if (bit + 1) >> j & 1) for j in range(5)
]


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, residents_per_cell: int = 256
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect distinct ``fingerprint`` values into near-duplicate clusters.

    The edges yield the same connected components as all pairs within ``max_distance`` bits would.

    Skewed anchors are salted into cells of about ``residents_per_cell`` fingerprints, and probes are replicated to
    every cell. This bounds the comparisons per probe row, and the full set of matching pairs is never materialized.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The bit distance must be from 0 to {MAX_DISTANCE}.")
    thresholds = half_thresholds(max_distance)
    halves = _split_into_halves(fingerprints, len(thresholds))
    flip_masks = create_literal_df(
        fingerprints.sparkSession,
        iter_anchor_flip_masks(thresholds),
        "half int, syndrome int, step long",
    )
    indexed = halves.select("fingerprint", F.col("home").alias("anchor"))
    # A matching pair would join on both home anchors, so only probe the larger one.
    probes = (
        halves.join(F.broadcast(flip_masks), ["half", "syndrome"])
        .withColumn("anchor", F.col("value").bitwiseXOR(F.col("step")))
        .filter(F.col("anchor") >= F.col("home"))
        .select("fingerprint", "anchor")
    )

    cell_counts = indexed.groupBy("anchor").agg(
        F.ceil(F.count("*") / residents_per_cell).alias("n_cells")
    )
    hot_keys = Lookup.compute(cell_counts.filter(F.col("n_cells") > 1), ["anchor"])
    n_cells = F.coalesce("n_cells", F.lit(1))
    cells = (
        hot_keys.join(indexed, "left")
        .groupBy("anchor", F.pmod(F.xxhash64("fingerprint"), n_cells).alias("cell"))
        .agg(F.collect_list("fingerprint").alias("residents"))
    )
    probes = hot_keys.join(probes, "left").withColumn(
        "cell", F.explode(F.sequence(F.lit(0), n_cells - 1))
    )

    def is_within_distance(candidate: Column) -> Column:
        return F.bit_count(candidate.bitwiseXOR(F.col("fingerprint"))).between(
            1, max_distance
        )

    matches = probes.join(cells, ["anchor", "cell"]).select(
        "fingerprint", F.filter("residents", is_within_distance).alias("close")
    )
    return matches.filter(F.size("close") > 0).mapInArrow(
        _reduce_to_spanning_forests, "a long, b long"
    )


def half_thresholds(max_distance: int) -> list[int]:
    """Return per-half distance thresholds such that any pair within ``max_distance`` satisfies at least one."""
    return [
        threshold
        for threshold in (max_distance // 2, (max_distance - 1) // 2)
        if threshold >= 0
    ]


def iter_anchor_flip_masks(thresholds: list[int]) -> Iterator[dict[str, int]]:
    """Yield each half's XOR masks within the probe radius, keyed by the syndrome of the values they map to anchors."""
    for half, threshold in enumerate(thresholds):
        for n_bits in range(COVERING_RADIUS + threshold + 1):
            for bits in combinations(range(CODE_BITS), n_bits):
                syndrome = reduce(operator.xor, (bit + 1 for bit in bits), 0)
                yield {
                    "half": half,
                    "syndrome": syndrome,
                    "step": sum(1 << bit for bit in bits),
                }


def _split_into_halves(fingerprints: DataFrame, n_halves: int) -> DataFrame:
    """Return one row per half with its 31 coded bits (prefixed with the half index), syndrome and home anchor."""
    values = [
        F.shiftrightunsigned("fingerprint", 32 * half).bitwiseAND((1 << CODE_BITS) - 1)
        + (half << CODE_BITS)
        for half in range(n_halves)
    ]
    value = F.col("value")
    syndrome = sum(
        F.shiftleft(F.bit_count(value.bitwiseAND(mask)) % 2, j)
        for j, mask in enumerate(_PARITY_MASKS)
    )
    error_mask = F.shiftright(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.col("syndrome")), 1
    )
    halves = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*values)).alias("half", "value")
    )
    return halves.withColumn("syndrome", syndrome).withColumn(
        "home", value.bitwiseXOR(error_mask)
    )


def _reduce_to_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch of matches to edges from each fingerprint to the minimum of its connected component."""
    for batch in batches:
        sources = (
            batch["fingerprint"].take(batch["close"].value_parent_indices()).to_numpy()
        )
        nodes, edges = np.unique(
            np.concatenate([sources, batch["close"].flatten().to_numpy()]),
            return_inverse=True,
        )
        edges = edges.reshape(2, -1)
        roots = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(roots, roots[roots]):
                roots = roots[roots]
            edges = roots[edges]
            edges = edges[:, edges[0] != edges[1]]
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})
