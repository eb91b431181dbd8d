"""Test cover trees and their distributed traversal against the full cosine similarity matrix."""

import math
from itertools import combinations

import numpy as np
import pytest

from quadrangle.llm.cover_tree import CoverTree, find_similar_pairs
from quadrangle.llm.vector_dedup import (
    find_near_duplicate_vectors,
    find_similar_vector_pairs,
)
from tests.llm.support import find_connected_components, table
from tests.support.compare import assert_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clustered_vectors(n_vectors: int, dimensions: int) -> np.ndarray:
    """Generate unit vectors at varying distances from a few cluster centres."""
    rng = np.random.default_rng(3)
    noise_scale = rng.choice([0.01, 0.1, 0.3, 3.0], size=(n_vectors, 1))
    points = rng.normal(size=(6, dimensions))[
        rng.integers(6, size=n_vectors)
    ] + noise_scale * rng.normal(size=(n_vectors, dimensions))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(generate_clustered_vectors(800, 5))
    stack = [(0, 2.0)]
    while stack:
        node, radius = stack.pop()
        distances = np.linalg.norm(
            tree.points[tree.members[node]] - tree.centres[node], axis=1
        )
        assert distances.max() - 1e-7 <= tree.reach[node] <= radius
        if not tree.is_leaf[node]:
            children = tree.children[node]
            assert sorted(tree.under(children)) == sorted(tree.members[node])
            assert (tree.centres[children[0]] == tree.centres[node]).all()
            assert all(
                math.dist(a, b) > radius / 2
                for a, b in combinations(tree.centres[children], 2)
            )
            stack += [(child, radius / 2) for child in children]


@pytest.mark.parametrize(
    ("dimensions", "threshold"), [(2, 0.999), (5, 0.93), (64, 0.93), (8, 0.2)]
)
def test_traversal_returns_each_similar_pair_once(dimensions, threshold):
    points = generate_clustered_vectors(900, dimensions)
    left = np.vstack([points[:500], [points[0]] * 40])
    right = points[400:]
    pairs = [
        pair
        for a, b, _ in find_similar_pairs(CoverTree(left), CoverTree(right), threshold)
        for pair in zip(a, b)
    ]
    assert sorted(pairs) == sorted(zip(*np.nonzero(left @ right.T >= threshold)))


@pytest.mark.parametrize("block_points", [25, 2_048])
def test_pairs_and_components_are_exact_regardless_of_block_size(
    spark, monkeypatch, block_points
):
    monkeypatch.setattr("quadrangle.llm.vector_dedup.TREE_POINTS", 20)
    points = generate_clustered_vectors(600, 6)
    labels = np.minimum(np.arange(len(points)) % 5, 2)
    adjacency = (
        (points @ points.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(points), dtype=bool)
    )
    pairs = np.argwhere(np.triu(adjacency)).tolist()
    components = find_connected_components(range(len(points)), pairs)

    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        [
            (vec_id, (point * (vec_id + 1)).tolist(), int(labels[vec_id]))
            for vec_id, point in enumerate(points)
        ],
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()), min(component), vec_id == min(component))
        for vec_id, component in components.items()
    ]
    assert_rows(
        find_near_duplicate_vectors(vectors_df, block_bytes=block_points * 6 * 8),
        expected,
    )
    assert_rows(
        find_similar_vector_pairs(vectors_df, block_bytes=block_points * 6 * 8).drop(
            "cosine"
        ),
        pairs,
    )


def test_handles_invalid_vectors_duplicates_and_similarity_at_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    singletons = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    singletons += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    duplicates = [
        (31, [1.0, 0.0], 1),
        (31, [1.0, 0.0], 1),
        (30, [1e300, 0.0], 1),
        (None, [1e-300, 0.0], 1),
    ]
    assert_rows(
        find_near_duplicate_vectors(
            table(spark, VECTORS_SCHEMA, singletons + duplicates), threshold=1.0
        ),
        [(vec_id, 0, vec_id, True) for vec_id, *_ in singletons]
        + [(vec_id, 3, 30, vec_id == 30) for vec_id, *_ in duplicates],
    )
    assert find_near_duplicate_vectors(table(spark, VECTORS_SCHEMA, [])).isEmpty()
