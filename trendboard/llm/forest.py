"""A forest of balanced random-projection trees over unit vectors (Dasgupta and Freund, 2008)."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class RandomProjectionForest(NamedTuple):
    """The splitting hyperplanes of each tree, stored in heap order. Leaf ids are consecutive across all trees."""

    normals: np.ndarray
    offsets: np.ndarray

    @property
    def n_leaves(self) -> int:
        n_trees, n_planes = self.offsets.shape
        return n_trees * (n_planes + 1)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in each tree, with shape ``(n_vectors, n_trees)``."""
        n_planes = self.offsets.shape[1]
        leaf_ids = []
        for tree, (normals, offsets) in enumerate(zip(self.normals, self.offsets)):
            nodes = np.zeros(len(vectors), np.int64)
            for _ in range(n_planes.bit_length()):
                nodes = (
                    2 * nodes
                    + 1
                    + (np.einsum("ij,ij->i", vectors, normals[nodes]) > offsets[nodes])
                )
            leaf_ids.append(tree * (n_planes + 1) + nodes - n_planes)
        return np.stack(leaf_ids, axis=1)

    def visiting_order(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order, using one priority queue shared by all trees.

        A branch's cost is the sum of the distances from the query to the hyperplanes crossed to reach it.
        """
        n_trees, n_planes = self.offsets.shape
        queue = [(0.0, tree, 0) for tree in range(n_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < n_planes:
                margin = float(
                    self.normals[tree, node] @ query - self.offsets[tree, node]
                )
                heapq.heappush(
                    queue, (cost + abs(margin), tree, 2 * node + 2 - (margin > 0))
                )
                node = 2 * node + 1 + (margin > 0)
            yield tree * (n_planes + 1) + node - n_planes


def build_forest(
    sample: np.ndarray, n_trees: int, depth: int, seed: int = 0
) -> RandomProjectionForest:
    """Build each tree by recursively splitting the sample at the median of a random projection.

    Each direction is a random linear combination of the node's points, which favors directions of high variance.
    The sample must have at least ``2 ** depth`` rows.
    """
    rng = np.random.default_rng(seed)
    n_planes = 2**depth - 1
    forest = RandomProjectionForest(
        np.zeros((n_trees, n_planes, sample.shape[1]), np.float32),
        np.zeros((n_trees, n_planes)),
    )
    for normals, offsets in zip(*forest):
        indices_by_node = {0: np.arange(len(sample))}
        for node in range(n_planes):
            indices = indices_by_node.pop(node)
            points = sample[indices]
            weights = rng.standard_normal(len(indices))
            direction = (
                weights - weights.mean()
            ) @ points + 1e-9 * rng.standard_normal(sample.shape[1])
            normals[node] = direction / np.linalg.norm(direction)
            projections = points @ normals[node]
            order = np.argsort(projections)
            mid = len(indices) // 2
            offsets[node] = projections[order[mid - 1 : mid + 1]].mean()
            indices_by_node[2 * node + 1], indices_by_node[2 * node + 2] = (
                indices[order[:mid]],
                indices[order[mid:]],
            )
    return forest
