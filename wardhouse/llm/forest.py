"""Random projection forest for maximum inner product search (MIPS) over one shard of vectors."""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class RandomProjectionForest:
    """Balanced trees over deduplicated `vectors`. Vector v maps to `ids[id_offsets[v] : id_offsets[v + 1]]`.

    Trees use a binary heap layout: the root is 1 and node n has children 2n and 2n + 1. A node splits along
    the line through its two `pivots`, so it stores their indices instead of a direction. `members` holds a
    row of vector indices per leaf per tree; a leaf that is one short is padded by repeating its last index.
    """

    vectors: np.ndarray
    ids: np.ndarray
    id_offsets: np.ndarray
    pivots: np.ndarray
    thresholds: np.ndarray
    members: np.ndarray

    @classmethod
    def grow(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        num_trees: int,
        leaf_size: int,
        seed: int,
    ) -> RandomProjectionForest:
        """Build a forest that is independent of row order. Duplicate vectors share one entry."""
        unique_vectors, inverse, counts = np.unique(
            vectors, axis=0, return_inverse=True, return_counts=True
        )
        points = _mips_to_unit_sphere(unique_vectors)
        rng = np.random.default_rng(seed)
        depth = max(math.ceil(math.log2(len(points) / leaf_size)), 0)
        tree_arrays = map(
            np.stack, zip(*[_build_tree(points, depth, rng) for _ in range(num_trees)])
        )
        return cls(
            unique_vectors,
            ids[np.lexsort((ids, inverse.ravel()))],
            np.append(0, np.cumsum(counts)),
            *tree_arrays,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> RandomProjectionForest:
        arrays = dict(np.load(io.BytesIO(data)))
        return cls(arrays.pop("vectors").astype(np.float64), **arrays)

    def to_bytes(self) -> bytes:
        """Serialize the forest, storing the vectors as float32 if the cast is lossless."""
        buffer = io.BytesIO()
        arrays = {field.name: getattr(self, field.name) for field in fields(self)}
        with np.errstate(over="ignore"):
            if np.array_equal(
                vectors_f32 := self.vectors.astype(np.float32), self.vectors
            ):
                arrays["vectors"] = vectors_f32
        np.savez(buffer, **arrays)
        return buffer.getvalue()

    def leaves(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield leaves in best-first order, as one row of vector indices per query at each step.

        Each query has one priority queue shared by all trees. The cost of a branch is the sum of squared
        distances to the hyperplanes crossed to reach it. All queues advance in lockstep.
        """
        points = np.pad(_l2_normalize(queries), ((0, 0), (0, 1)))
        num_trees, num_leaves = self.thresholds.shape
        queues = _BranchQueues(len(points), 2 * num_leaves * np.arange(num_trees) + 1)
        for _ in range(num_trees * num_leaves):
            tree, node = np.divmod(queues.pop(), 2 * num_leaves)
            while len(rows := np.flatnonzero(node < num_leaves)):
                split = tree[rows], node[rows]
                margins = (
                    np.einsum("ij,ij->i", self._directions[split], points[rows])
                    - self.thresholds[split]
                )
                node[rows] = 2 * node[rows] + (margins >= 0)
                queues.push(
                    rows, 2 * num_leaves * tree[rows] + (node[rows] ^ 1), margins**2
                )
            yield self.members[tree, node - num_leaves]

    def rerank(
        self, query: np.ndarray, query_id: int, candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the ids, exact scores and vector indices of the top `k` rows among distinct candidates."""
        # Prefilter in float32: drop candidates that trail the top scores by more than the rounding error bound.
        approx_scores = (
            self._scaled.take(candidates, axis=0) @ _l2_normalize(query[None])[0]
        )
        top_n = min(k + 1, len(approx_scores))
        candidates = candidates[
            approx_scores
            >= np.partition(approx_scores, -top_n)[-top_n] - (len(query) + 2) * 2.0**-22
        ]
        # Unlike matmul, einsum sums every row in the same order, so equal vectors tie exactly.
        scores = np.einsum("ij,j->i", self.vectors[candidates], query)
        id_positions = self.id_offsets[candidates, None] + np.arange(k + 1)
        rows, cols = np.nonzero(id_positions < self.id_offsets[candidates + 1, None])
        ids = self.ids[id_positions[rows, cols]]
        ranked = np.lexsort((ids, -scores[rows]))
        ranked = ranked[ids[ranked] != query_id][:k]
        return ids[ranked], scores[rows[ranked]], candidates[rows[ranked]]

    @cached_property
    def _scaled(self) -> np.ndarray:
        return np.ascontiguousarray(_mips_to_unit_sphere(self.vectors)[:, :-1])

    @cached_property
    def _directions(self) -> np.ndarray:
        return _split_directions(_mips_to_unit_sphere(self.vectors), self.pivots)


class _BranchQueues:
    """One priority queue of branches per row. A pushed branch costs the last popped cost plus an increment."""

    def __init__(self, count: int, roots: np.ndarray):
        self._branches = np.tile(roots.astype(np.int32), (count, 1))
        self._costs = np.zeros(self._branches.shape, np.float32)
        self._sizes = np.full(count, len(roots))
        self._popped = np.zeros(count, np.float32)

    def pop(self) -> np.ndarray:
        min_indices = np.arange(len(self._costs)), self._costs.argmin(axis=1)
        self._popped = self._costs[min_indices]
        self._costs[min_indices] = np.inf
        return self._branches[min_indices]

    def push(
        self, rows: np.ndarray, branches: np.ndarray, extra_costs: np.ndarray
    ) -> None:
        if self._sizes.max() == self._costs.shape[1]:
            pad_width = (0, 0), (0, self._costs.shape[1] // 4 + 1)
            self._branches = np.pad(self._branches, pad_width)
            self._costs = np.pad(self._costs, pad_width, constant_values=np.inf)
        free_slots = rows, self._sizes[rows]
        self._branches[free_slots], self._costs[free_slots] = (
            branches,
            self._popped[rows] + extra_costs,
        )
        self._sizes[rows] += 1


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _mips_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Map vectors to unit vectors with one extra dimension, reducing MIPS to nearest neighbour search."""
    scaled = vectors / np.abs(vectors).max()
    sq_norms = np.einsum("ij,ij->i", scaled, scaled)
    return (
        np.column_stack([scaled, np.sqrt(sq_norms.max() - sq_norms)])
        / np.sqrt(sq_norms.max())
    ).astype(np.float32)


def _split_directions(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the unit vector from the second to the first point of each pivot pair."""
    diffs = points[pivots[..., 0]] - points[pivots[..., 1]]
    return diffs / np.maximum(
        np.linalg.norm(diffs, axis=-1, keepdims=True), np.finfo(np.float32).tiny
    )


def _build_tree(
    points: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Build a tree level by level, splitting each node at the median along the line through two random members."""
    order = np.arange(len(points), dtype=np.min_scalar_type(len(points) - 1))
    pivots = np.zeros((2**depth, 2), order.dtype)
    thresholds = np.zeros(2**depth, np.float32)
    for width in (2**level for level in range(depth)):
        bounds = np.arange(2 * width + 1) * len(points) // (2 * width)
        starts = bounds[:-1:2]
        mids = bounds[1::2]
        sizes = np.diff(bounds[::2])
        first = rng.integers(sizes)
        pairs = order[
            starts[:, None]
            + np.column_stack([first, (first + rng.integers(1, sizes)) % sizes])
        ]
        nodes = np.repeat(np.arange(width), sizes)
        projections = np.einsum(
            "ij,ij->i", points[order], _split_directions(points, pairs)[nodes]
        )
        sort_indices = np.lexsort((projections, nodes))
        order = order[sort_indices]
        projections = projections[sort_indices]
        pivots[width : 2 * width], thresholds[width : 2 * width] = (
            pairs,
            (projections[mids - 1] + projections[mids]) / 2,
        )
    bounds = np.arange(2**depth + 1) * len(points) // 2**depth
    leaf_positions = np.minimum(
        bounds[:-1, None] + np.arange(np.diff(bounds).max()), bounds[1:, None] - 1
    )
    return pivots, thresholds, order[leaf_positions]
