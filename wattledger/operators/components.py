"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.operators.joins import Lookup
from wattledger.sources.scratch import materialize_and_measure


def connected_components(edges: DataFrame) -> Lookup:
    """Return a lookup from ``node`` to ``component`` for undirected edges between ``a`` and ``b``.

    Each component is identified by one of its nodes. Isolated nodes are omitted.

    Each step merges every node into the locally connected node (possibly itself) with the lowest random
    priority, which shrinks the graph by a constant factor regardless of its diameter (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020). Locally connected means connected within one
    bounded batch of edges, which avoids many final steps on an already tiny graph. High-degree nodes
    only go through aggregations and salted joins, to avoid skew.
    """
    merges: list[Lookup] = []
    edges, has_edges = _simplify_graph(edges)
    while has_edges or not merges:
        merges.append(
            Lookup.compute(_find_merge_targets(edges, step=len(merges)), ["node"])
        )
        edges, has_edges = _simplify_graph(
            relabel(relabel(edges, "a", merges[-1]), "b", merges[-1])
        )
    components = merges.pop()
    for previous_merge in reversed(merges):
        components = Lookup.compute(
            relabel(previous_merge.table, "component", components), ["node"]
        )
    return components


def relabel(df: DataFrame, node_col: str, components: Lookup) -> DataFrame:
    """Replace each node in ``node_col`` with its component ID, leaving unmatched nodes unchanged."""
    keyed_df = df.select(
        F.struct(*df.columns).alias("row"), F.col(node_col).alias("node")
    )
    row = F.col("row").withField(node_col, F.coalesce("component", "node"))
    return components.join(keyed_df, "left").select(row.alias("row")).select("row.*")


def _simplify_graph(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Drop self-loops and duplicate edges, then return the materialised edges and whether any remain."""
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    canonical_edges = non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    distinct_edges, metrics = materialize_and_measure(
        canonical_edges.distinct(), n_edges=F.count("*")
    )
    return distinct_edges, metrics["n_edges"] > 0


def _find_merge_targets(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the lowest-priority node reachable within any single Arrow batch of edges."""

    # Nested so that it is pickled with the task and executors do not need this package installed.
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def find_root(node: tuple, parents: dict) -> tuple:
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            parents: dict[tuple, tuple] = {}
            for edge in batch.to_pylist():
                low_root, high_root = sorted(
                    find_root(tuple(end.values()), parents) for end in edge.values()
                )
                parents[high_root] = low_root
            nodes = list(parents)
            yield pa.record_batch(
                [nodes, [find_root(node, parents) for node in nodes]],
                schema=batch.schema,
            )

    ranked_edges = edges.select(
        *(
            F.struct(
                F.xxhash64(F.lit(step), end).alias("priority"), F.col(end).alias("node")
            ).alias(end)
            for end in "ab"
        )
    )
    candidates = ranked_edges.mapInArrow(union_find, ranked_edges.schema)
    return candidates.groupBy("a.node").agg(
        F.min_by("b.node", "b.priority").alias("component")
    )
