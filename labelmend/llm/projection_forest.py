"""Random-projection trees over unit vectors, searched through one shared priority queue."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

# Approximate number of sample vectors a node needs for its own median to be fitted.
_MIN_SAMPLE_SIZE = 32
# Number of levels nearest the leaves in which the trees of a group differ.
_TOP_LEVELS = 6


class ProjectionForest(NamedTuple):
    """Trees of equal depth that split each level along one random direction (Hyvonen et al., 2016).

    ``directions`` is indexed by tree, level and dimension. The root is node 1 and the children of
    node ``n`` are ``2n`` and ``2n + 1``. ``medians[tree, node]`` holds the split thresholds of the
    upper nodes. Nodes too deep to fit from the sample use ``level_medians[tree, level]``, so the
    forest stays small at any depth. A leaf id is the tree index followed by the bits of its path.

    Every ``grove_trees`` consecutive trees form a group that shares its upper levels. A group's
    subtrees below one shared path prefix form a *region*, small enough for one task. Each vector
    is therefore shuffled once per group rather than once per tree.
    """

    directions: np.ndarray
    medians: np.ndarray
    level_medians: np.ndarray
    grove_trees: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        trees: int,
        depth: int,
        grove_trees: int = 1,
        seed: int = 0,
    ) -> ProjectionForest:
        rng = np.random.default_rng(seed)
        dimensions = sample.shape[1]
        basis_size = min(depth, dimensions)
        shared_levels = max(depth - _TOP_LEVELS, 0)
        raw_directions = rng.normal(
            size=(trees, -(-depth // basis_size) * basis_size, dimensions)
        )
        raw_directions[:, :shared_levels] = raw_directions[
            np.arange(trees) // grove_trees, :shared_levels
        ]
        columns = raw_directions.reshape(trees, -1, basis_size, dimensions).swapaxes(
            2, 3
        )
        bases = np.linalg.qr(columns).Q.swapaxes(2, 3)
        directions = bases.reshape(trees, -1, dimensions)[:, :depth]
        projections = directions @ sample.T
        fitted_levels = min(depth, (len(sample) // _MIN_SAMPLE_SIZE).bit_length())
        medians = np.zeros((trees, 1 << fitted_levels))
        for tree in range(trees):
            nodes = np.ones(len(sample), np.int64)
            for values in projections[tree, :fitted_levels]:
                for node in np.unique(nodes):
                    medians[tree, node] = _choose_split_point(values[nodes == node])
                nodes = 2 * nodes + (values > medians[tree, nodes])
        level_medians = np.apply_along_axis(_choose_split_point, 2, projections)
        return cls(directions, medians, level_medians, grove_trees)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in every tree."""
        trees, depth, _ = self.directions.shape
        projections = self.directions @ vectors.T
        tree = np.arange(trees)[:, None]
        nodes = np.ones((trees, len(vectors)), np.int64)
        for level in range(depth):
            is_fitted = 1 << level < self.medians.shape[1]
            thresholds = (
                self.medians[tree, nodes]
                if is_fitted
                else self.level_medians[tree, level]
            )
            nodes = 2 * nodes + (projections[:, level] > thresholds)
        return (nodes + (tree - 1 << depth)).T

    def locate(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each leaf's region id and its index within that region."""
        depth = self.directions.shape[1]
        tree, path = np.divmod(leaves, 1 << depth)
        group, tree_in_group = np.divmod(tree, self.grove_trees)
        path_prefix, path_suffix = np.divmod(path, 1 << _TOP_LEVELS)
        return group << depth | path_prefix, tree_in_group << _TOP_LEVELS | path_suffix

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees in best-first order.

        Branches of all trees share one priority queue. A branch's cost is the sum of the squared
        distances to the splits that the query would have to cross to reach it.
        """
        trees, depth, _ = self.directions.shape
        projections = (self.directions @ query).tolist()
        fitted_nodes = self.medians.shape[1]
        queue = [(0.0, tree, 1) for tree in range(trees)]
        while queue:
            cost, tree, node = heappop(queue)
            for level in range(node.bit_length() - 1, depth):
                thresholds, index = (
                    (self.medians, node)
                    if node < fitted_nodes
                    else (self.level_medians, level)
                )
                margin = projections[tree][level] - thresholds.item(tree, index)
                node = 2 * node + (margin > 0)
                heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + (tree - 1 << depth)


def _choose_split_point(values: np.ndarray) -> float:
    """Return the median plus an epsilon, so rounding cannot separate duplicates at the median."""
    return np.median(values) + 1e-9
