"""An M-tree index for best-first maximum inner product search over one shard of vectors.

The inner product is not a metric, so each vector is augmented with a coordinate that equalises the norms, and
queries are padded with a zero. The nearest neighbour then has the largest inner product (Bachrach et al., 2014).
Each node is a page of entries that store their covering radius and their distance to the page's routing object
(Ciaccia, Patella and Zezula, 1997).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_FAN_OUT = 32
# Relative tolerance for rounding errors in distances. Distances are only used for pruning; scores decide the result.
_ROUNDING_TOLERANCE = 1e-6


class Page(NamedTuple):
    """An M-tree node. Leaves have no children and zero radii."""

    rows: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray | None


class Matches(NamedTuple):
    """The query index, vector id and score of each match, plus the number of inner products computed."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    n_products: int


class MTree:
    """A bulk-loaded M-tree. Rows that overflow a page are partitioned among well-separated routing objects."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page_size: int = 256):
        id_order = np.argsort(ids, kind="stable")
        self.ids = ids[id_order]
        self.vectors = vectors[id_order]
        self.page_size = page_size
        squared_norms = np.square(self.vectors, dtype=float).sum(axis=1)
        self.common_square = squared_norms.max()
        self.points = np.column_stack(
            [self.vectors, np.sqrt(self.common_square - squared_norms)]
        )
        self.pages: list[Page] = []
        self.root, _ = self._add_subtree(np.arange(len(ids)), router=0)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Matches:
        """Return each query's top ``k`` vectors by inner product, excluding its own id. Ties go to the smaller id."""
        return _BestFirstSearch(self, query_ids, queries, k).run()

    def _add_subtree(self, rows: np.ndarray, router: int) -> tuple[int, float]:
        """Build a subtree and return its root page index and its covering radius around ``router``."""
        distances = self._distances(rows, router)
        if len(rows) <= self.page_size:
            page = Page(rows, distances, np.zeros(len(rows)), None)
        else:
            routers, groups = self._divide(rows, int(distances.argmax()))
            children, radii = zip(*map(self._add_subtree, groups, routers))
            page = Page(
                routers,
                self._distances(routers, router),
                np.array(radii),
                np.array(children),
            )
        self.pages.append(page)
        return len(self.pages) - 1, distances.max()

    def _divide(
        self, rows: np.ndarray, first_router: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Partition rows among routers chosen by farthest-first traversal, falling back to an even split if skewed."""
        n_groups = min(_FAN_OUT, self.page_size, -(-len(rows) // self.page_size) + 1)
        points = self.points[rows]
        routers = [first_router]
        max_similarity = points @ points[first_router]
        assignments = np.zeros(len(rows), int)
        for group in range(1, n_groups):
            routers.append(int(max_similarity.argmin()))
            similarity = points @ points[routers[-1]]
            assignments[similarity > max_similarity] = group
            max_similarity = np.maximum(max_similarity, similarity)
        nonempty_groups, sizes = np.unique(assignments, return_counts=True)
        if sizes.max() <= 0.9 * len(rows):
            return rows[routers][nonempty_groups], [
                rows[assignments == group] for group in nonempty_groups
            ]
        groups = np.array_split(
            rows[np.lexsort((max_similarity, assignments))], n_groups
        )
        return np.array([group[0] for group in groups]), groups

    def _distances(self, rows: np.ndarray, router: int) -> np.ndarray:
        return np.linalg.norm(self.points[rows] - self.points[router], axis=1)


class _BestFirstSearch:
    """Batched best-first search with one priority queue of pages per query, ordered by distance lower bound.

    At each step, every active query pops its closest page, and queries on the same page are processed together. A
    query finishes when the lower bound of its closest page exceeds the distance to its k-th match.
    """

    def __init__(self, tree: MTree, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.tree = tree
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.squares = np.square(queries, dtype=float).sum(axis=1) + tree.common_square
        self.room = _ROUNDING_TOLERANCE * np.sqrt(self.squares)
        self.reach = np.full(len(queries), np.finfo(float).max)
        self.queues = np.full((len(queries), len(tree.pages)), np.inf)
        self.router_distances = np.zeros(self.queues.shape)
        self.no_row = len(tree.ids)
        self.rows = np.full((len(queries), k), self.no_row)
        sentinel_score = (
            -np.inf if queries.dtype.kind == "f" else -np.iinfo(queries.dtype).max
        )
        self.scores = np.full(self.rows.shape, sentinel_score, queries.dtype)
        self.n_products = len(queries)
        self.queues[:, tree.root] = 0
        self.router_distances[:, tree.root] = _distance(
            self.squares, queries @ tree.vectors[0]
        )

    def run(self) -> Matches:
        active = np.arange(len(self.queries))
        while len(active):
            next_pages = self.queues[active].argmin(axis=1)
            within_radius = self.queues[active, next_pages] <= self.reach[active]
            active, next_pages = active[within_radius], next_pages[within_radius]
            self.queues[active, next_pages] = np.inf
            candidates = [
                hits
                for page in np.unique(next_pages)
                if (hits := self._read(page, active[next_pages == page]))
            ]
            if candidates:
                self._keep_best(*map(np.concatenate, zip(*candidates)))
        is_match = self.rows != self.no_row
        return Matches(
            is_match.nonzero()[0],
            self.tree.ids[self.rows[is_match]],
            self.scores[is_match],
            self.n_products,
        )

    def _read(
        self, page_index: int, query_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        """Enqueue an internal page's children or return a leaf's candidates, pruning by the stored distances."""
        page = self.tree.pages[page_index]
        lower_bounds = (
            np.abs(
                self.router_distances[query_indices, page_index, None]
                - page.parent_distances
            )
            - page.radii
        )
        within_radius = lower_bounds <= self.reach[query_indices, None]
        query_indices = query_indices[within_radius.any(axis=1)]
        entry_mask = within_radius.any(axis=0)
        rows = page.rows[entry_mask]
        scores = self.queries[query_indices] @ self.tree.vectors[rows].T
        self.n_products += scores.size
        if page.children is not None:
            queue_indices = np.ix_(query_indices, page.children[entry_mask])
            self.router_distances[queue_indices] = distances = _distance(
                self.squares[query_indices, None], scores
            )
            self.queues[queue_indices] = distances - page.radii[entry_mask]
            return None
        query_pos, entry_pos = np.nonzero(scores >= self.scores[query_indices, -1:])
        ids_differ = (
            self.query_ids[query_indices[query_pos]] != self.tree.ids[rows[entry_pos]]
        )
        query_pos = query_pos[ids_differ]
        entry_pos = entry_pos[ids_differ]
        return query_indices[query_pos], rows[entry_pos], scores[query_pos, entry_pos]

    def _keep_best(
        self, query_indices: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        updated_queries = np.unique(query_indices)
        query_indices = np.concatenate(
            [query_indices, np.repeat(updated_queries, self.k)]
        )
        rows = np.concatenate([rows, self.rows[updated_queries].ravel()])
        scores = np.concatenate([scores, self.scores[updated_queries].ravel()])
        order = np.lexsort((rows, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(self.k)
        ]
        self.rows[updated_queries], self.scores[updated_queries] = (
            rows[top_k],
            scores[top_k],
        )
        filled = updated_queries[self.rows[updated_queries, -1] != self.no_row]
        self.reach[filled] = (
            _distance(self.squares[filled], self.scores[filled, -1]) + self.room[filled]
        )


def _distance(squared_norm_sums: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(squared_norm_sums - 2.0 * scores, 0))
