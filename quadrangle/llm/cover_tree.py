"""Cover trees and dual-tree traversal over a single task's block of unit vectors.

See Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor", 2006, and Curtin et al.,
"Tree-independent dual-tree algorithms", 2013. The metric is chord distance, derived from cosine similarity.
"""

from collections.abc import Iterator

import numpy as np

ROUNDING_TOLERANCE = 1e-6
"""Margin added to bounds so that floating-point error never prunes a matching pair."""

_LEAF_SIZE = 16
_TRIALS = 128


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class CoverTree:
    """Cover tree whose root, node 0, covers the unit sphere.

    Each level covers its parent at half the radius, starting from the parent's centre. For each node,
    ``members`` holds the indices of the points in its subtree, centre first, and ``reach`` holds their
    maximum distance from the centre.
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        self.members = [np.arange(len(points))]
        self.children: dict[int, np.ndarray] = {}
        node_radii = [2.0]
        stack = [(0, 1.0)]
        while stack:
            node, radius = stack.pop()
            if len(self.members[node]) > _LEAF_SIZE and radius > ROUNDING_TOLERANCE:
                clusters, cluster_radii = _build_cover(
                    points[self.members[node]], radius
                )
                self.children[node] = np.arange(len(clusters)) + len(self.members)
                self.members += [self.members[node][cluster] for cluster in clusters]
                node_radii += cluster_radii.tolist()
                stack += [(child, radius / 2) for child in self.children[node].tolist()]
        self.reach = np.array(node_radii)
        self.centres = points[[members[0] for members in self.members]]
        self.is_leaf = ~np.isin(np.arange(len(node_radii)), list(self.children))

    def under(self, nodes: np.ndarray) -> np.ndarray:
        return np.concatenate([self.members[node] for node in nodes])


def _build_cover(
    points: np.ndarray, radius: float
) -> tuple[list[np.ndarray], np.ndarray]:
    """Cluster points within ``radius`` of centres that are more than ``radius`` apart.

    Returns each cluster's point indices and their maximum distance from its centre.
    """
    min_cosine = 1 - radius**2 / 2
    assignments = np.empty(len(points), np.int64)
    centre_cosines = np.empty(len(points))
    uncovered = np.arange(len(points))
    while len(uncovered):
        candidates = uncovered[:_TRIALS]
        is_separated = points[candidates] @ points[candidates].T < min_cosine
        is_eligible = np.ones(len(candidates), bool)
        for i in range(len(candidates)):
            if is_eligible[i]:
                is_eligible[i + 1 :] &= is_separated[i, i + 1 :]
        centres = candidates[is_eligible]
        cosines = points[uncovered] @ points[centres].T
        assignments[uncovered], centre_cosines[uncovered] = centres[
            cosines.argmax(axis=1)
        ], cosines.max(axis=1)
        assignments[centres], centre_cosines[centres] = centres, np.inf
        uncovered = uncovered[centre_cosines[uncovered] < min_cosine]

    order = np.lexsort((-centre_cosines, assignments))
    cluster_ends = np.append(
        np.flatnonzero(np.diff(assignments[order])) + 1, len(points)
    )
    return np.split(order, cluster_ends[:-1]), chord_distance(
        centre_cosines[order[cluster_ends - 1]]
    )


def find_similar_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of ``(left indices, right indices, cosines)`` for pairs with similarity >= ``min_cosine``.

    Each pair is yielded once. A node pair is pruned if the distance between its centres exceeds the sum
    of both radii and the distance threshold.
    """
    max_distance = chord_distance(min_cosine) + ROUNDING_TOLERANCE
    stack = [(np.array([0]), np.array([0]))]
    while stack:
        left_nodes, right_nodes = stack.pop()
        distances = chord_distance(
            left.centres[left_nodes] @ right.centres[right_nodes].T
        )
        in_range = (
            distances - right.reach[right_nodes]
            <= left.reach[left_nodes, None] + max_distance
        )
        left_is_leaf = left.is_leaf[left_nodes]
        right_is_leaf = right.is_leaf[right_nodes]
        for row in np.flatnonzero(~left_is_leaf & in_range.any(axis=1)):
            stack.append((left.children[left_nodes[row]], right_nodes[in_range[row]]))

        in_range &= left_is_leaf[:, None]
        for column in np.flatnonzero(~right_is_leaf & in_range.any(axis=0)):
            stack.append(
                (left_nodes[in_range[:, column]], right.children[right_nodes[column]])
            )

        in_range &= right_is_leaf
        if in_range.any():
            left_idx = left.under(left_nodes[in_range.any(axis=1)])
            right_idx = right.under(right_nodes[in_range.any(axis=0)])
            cosines = left.points[left_idx] @ right.points[right_idx].T
            rows, columns = np.nonzero(cosines >= min_cosine)
            yield left_idx[rows], right_idx[columns], cosines[rows, columns]
