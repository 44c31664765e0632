"""A forest of random-projection trees. All trees are complete and equally deep, so nodes use binary heap indexing.

In the upper levels, each node has its own splitting hyperplane. These levels end in *cells*, which have too few sample
points to split the same way. Each lower level bisects every cell along one more random axis, shared by all cells of
the tree. A lower level therefore doubles the leaf count while storing only one more threshold per cell, which keeps
the forest small at any depth.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

REFINEMENT_ITERATIONS = 3


def _fit_split_direction(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit the unit normal of a splitting hyperplane.

    Starts with the direction between two random points, then repeatedly splits at the median projection and takes
    the direction between the centroids of the two halves.
    """
    first, second = rng.choice(points, 2, replace=False)
    direction = first - second
    for _ in range(REFINEMENT_ITERATIONS):
        order = np.argsort(points @ direction)
        direction = points[order[len(order) // 2 :]].mean(axis=0) - points[
            order[: len(order) // 2]
        ].mean(axis=0)
    return direction / (np.linalg.norm(direction) or 1)


def _sample_orthogonal_axes(
    points: np.ndarray, num_axes: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample directions between random points and orthonormalize them to avoid redundant splits."""
    return np.linalg.qr(
        (rng.choice(points, num_axes) - rng.choice(points, num_axes)).T
    ).Q.T


@dataclass(frozen=True)
class Forest:
    """A fitted random-projection forest, stored as arrays indexed by tree.

    ``normals`` and ``offsets`` define the upper-level hyperplanes. ``axes`` holds the lower-level split directions,
    and ``middles`` holds each cell's median along each axis. Leaf ids are unique across all trees.
    """

    normals: np.ndarray
    offsets: np.ndarray
    axes: np.ndarray
    middles: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        trees: int,
        depth: int,
        seed: int,
        lower_levels: int = 0,
    ) -> "Forest":
        """Fit a forest on ``sample``, which needs at least ``2**depth`` points and ``lower_levels`` dimensions."""
        rng = np.random.default_rng(seed)
        num_cells, dimensions = 2**depth, sample.shape[1]
        shapes = (
            (num_cells, dimensions),
            (num_cells,),
            (lower_levels, dimensions),
            (num_cells, lower_levels),
        )
        forest = cls(*(np.zeros((trees, *shape)) for shape in shapes))
        for normals, offsets, axes, medians in zip(
            forest.normals, forest.offsets, forest.axes, forest.middles
        ):
            points_by_node = {1: sample}
            for node in range(1, num_cells):
                points = points_by_node.pop(node)
                normals[node] = _fit_split_direction(points, rng)
                projections = points @ normals[node]
                offsets[node] = np.median(projections)
                points_by_node[2 * node], points_by_node[2 * node + 1] = np.array_split(
                    points[np.argsort(projections)], 2
                )
            if lower_levels:
                axes[:] = _sample_orthogonal_axes(sample, lower_levels, rng)
                medians[:] = [
                    np.median(points @ axes.T, axis=0)
                    for points in points_by_node.values()
                ]
        return forest

    @property
    def cells_per_tree(self) -> int:
        return self.offsets.shape[1]

    @property
    def lower_levels(self) -> int:
        return self.axes.shape[1]

    @property
    def leaves_per_tree(self) -> int:
        return self.cells_per_tree << self.lower_levels

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        leaves = np.ones((len(vectors), len(self.offsets)), np.int64)
        for tree, nodes in enumerate(leaves.T):
            for _ in range(self.cells_per_tree.bit_length() - 1):
                projections = np.einsum("ij,ij->i", vectors, self.normals[tree, nodes])
                nodes[:] = 2 * nodes + (projections > self.offsets[tree, nodes])
            for is_above in (
                vectors @ self.axes[tree].T
                > self.middles[tree, nodes - self.cells_per_tree]
            ).T:
                nodes[:] = 2 * nodes + is_above
            nodes += (tree - 1) * self.leaves_per_tree
        return leaves

    def _lower_margin(self, query: np.ndarray, tree: int, node: int) -> float:
        level = node.bit_length() - self.cells_per_tree.bit_length()
        cell = (node >> level) - self.cells_per_tree
        return float(self.axes[tree, level] @ query) - self.middles.item(
            tree, cell, level
        )

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order for ``query``.

        All trees share one priority queue, so the lowest-cost branch in any tree is explored next. A branch's cost is
        the sum of squared distances to the hyperplanes that the query must cross to reach it.
        """
        num_cells = self.cells_per_tree
        num_leaves = self.leaves_per_tree
        queue = [(0.0, tree, 1) for tree in range(len(self.offsets))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < num_leaves:
                if node < num_cells:
                    margin = float(
                        self.normals[tree, node] @ query
                    ) - self.offsets.item(tree, node)
                else:
                    margin = self._lower_margin(query, tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * num_leaves + node
