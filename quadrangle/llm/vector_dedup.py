"""Exact near-duplicate detection for embeddings using dual-tree traversal of cover trees.

Identical vectors are deduplicated into one point. Each point is assigned to the Voronoi cell of its
nearest landmark and replicated to every higher-numbered cell whose boundary is within the threshold.
Cells are split into blocks of a fixed byte size, and each task traverses the cover trees of two blocks
in chunks. This spreads large labels and clusters across tasks. Landmarks affect only performance.

Vectors are compared only if they have the same non-null label and the same dimension. Cosine similarity
is computed in double precision, and the threshold is inclusive. Vectors that are null, empty or zero,
or contain a null or non-finite element, never match. Columns other than ``vec_id, embedding,
label`` are ignored, and empty input produces empty output.

As with any exact method, pruning is effective only on clustered data. If vectors are uniformly
distributed in many dimensions, runtime is quadratic in the number of vectors per label.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.llm.corpus import fingerprint
from quadrangle.llm.cover_tree import (
    ROUNDING_TOLERANCE,
    CoverTree,
    chord_distance,
    find_similar_pairs,
)
from quadrangle.llm.frames import with_component_id
from quadrangle.llm.words import to_list_array
from quadrangle.operators.components import connected_components
from quadrangle.operators.joins import lookup_join, with_group_totals
from quadrangle.sources.scratch import materialize

BLOCK_BYTES = 4 << 20
"""A vector is shuffled once per block it is compared with, so larger blocks mean less shuffling but longer tasks."""

TREE_POINTS = 2_048
MAX_LANDMARKS = 2_048


def find_near_duplicate_vectors(
    vectors_df: DataFrame, threshold: float = 0.93, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Cluster near-duplicate vectors and return ``vec_id, n_links, component_id, kept`` for every input row.

    ``n_links`` counts the other rows with similarity of at least ``threshold``. ``component_id`` is the
    minimum id in the connected component, and ``kept`` is true if it equals the row's id. Duplicate rows
    match each other. Rows with a null id match normally but are never kept. Tasks emit only node degrees
    and a spanning forest, which avoids materializing every pair in a dense cluster.
    """

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        copies = tile["copies"].to_numpy()
        degree = np.zeros(len(tile))
        roots = np.arange(len(tile))
        for src, dst, _ in _links(tile, threshold):
            degree += np.bincount(src, copies[dst], len(tile)) + np.bincount(
                dst, copies[src], len(tile)
            )
            roots = _merge_components(roots, src, dst)
        nodes = tile["node"].to_numpy()
        has_edges = degree > 0
        return pa.table(
            {
                "a": nodes[has_edges],
                "b": nodes[roots[has_edges]],
                "degree": degree[has_edges].astype(np.int64),
            }
        )

    prepared_df = _prepare_vectors(vectors_df)
    points_df = _deduplicate_vectors(prepared_df)
    forest_df = materialize(
        _map_tiles(
            points_df,
            threshold,
            block_bytes,
            build_spanning_forest,
            "a long, b long, degree long",
        )
    )

    degrees_df = forest_df.groupBy(F.col("a").alias("node")).agg(
        F.sum("degree").alias("degree")
    )
    nodes_df = lookup_join(
        points_df.drop("space", "vector"), degrees_df, ["node"], "left"
    ).fillna({"degree": 0})
    components_df = with_component_id(nodes_df, connected_components(forest_df))
    min_ids_df = with_group_totals(
        components_df, ["component"], smallest_id=F.min("first_id")
    )
    component_id = F.coalesce("smallest_id", "vec_id")
    return lookup_join(
        prepared_df.select("vec_id", "fingerprint"), min_ids_df, ["fingerprint"], "left"
    ).select(
        "vec_id",
        F.coalesce(F.col("degree") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def find_similar_vector_pairs(
    vectors_df: DataFrame, threshold: float = 0.93, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return all similar pairs of distinct vectors as ``vec_id_a, vec_id_b, cosine``.

    Identical vectors are represented by their minimum id.
    """

    def build_edge_table(tile: pa.Table) -> pa.Table:
        empty_edges = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        src, dst, cosines = map(
            np.concatenate, zip(empty_edges, *_links(tile, threshold))
        )
        return pa.table(
            {
                "a": tile["first_id"].take(src),
                "b": tile["first_id"].take(dst),
                "cosine": cosines,
            }
        )

    points_df = _deduplicate_vectors(_prepare_vectors(vectors_df))
    edges_df = _map_tiles(
        points_df,
        threshold,
        block_bytes,
        build_edge_table,
        "a long, b long, cosine double",
    )
    ids = F.sort_array(F.array("a", "b"))
    return edges_df.select(ids[0].alias("vec_id_a"), ids[1].alias("vec_id_b"), "cosine")


def _prepare_vectors(vectors_df: DataFrame) -> DataFrame:
    """Return ``vec_id, space, vector, fingerprint``. Rows can match only within the same non-null ``space``."""
    # Defer the cast from float to double until inside the tasks to halve the shuffle size.
    is_float32 = (
        vectors_df.schema["embedding"].dataType.simpleString() == "array<float>"
    )
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < float("inf")) & F.exists(
        vector, lambda x: x != 0
    )
    space = F.when(
        is_valid,
        F.concat(
            F.size(vector).cast("string"), F.lit(":"), F.col("label").cast("string")
        ),
    )
    prepared_df = vectors_df.select(
        F.col("vec_id").cast("bigint"), space.alias("space"), vector.alias("vector")
    )
    return prepared_df.select(
        "*", fingerprint(F.concat("space", F.col("vector").cast("string")))
    )


def _deduplicate_vectors(prepared_df: DataFrame) -> DataFrame:
    """Return distinct vectors with their minimum id and row count, materialized to keep node ids stable."""
    grouped = prepared_df.filter("space IS NOT NULL").groupBy(
        "fingerprint", "space", "vector"
    )
    points_df = grouped.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    return materialize(points_df.withColumn("node", F.monotonically_increasing_id()))


def _map_tiles(
    points_df: DataFrame,
    threshold: float,
    block_bytes: int,
    tile_func: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``tile_func`` to tiles of one or two blocks. Each candidate pair is compared in exactly one tile."""
    n_points, max_dim = points_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    points_per_block = max(block_bytes // (8 * (max_dim or 1)), 1)
    assigned_df = materialize(
        _assign_cells(
            points_df,
            _sample_landmarks(points_df, n_points, points_per_block),
            threshold,
        )
    )
    exploded_df = assigned_df.select(
        *assigned_df.drop("cells").columns, F.posexplode("cells").alias("visit", "cell")
    )
    is_primary = F.col("visit") == 0
    block_counts_df = with_group_totals(
        exploded_df,
        ["space", "cell"],
        home_blocks=F.ceil(F.count_if(is_primary) / points_per_block),
        guest_blocks=F.ceil(F.count_if(~is_primary) / points_per_block),
    )
    # Primary points fill a cell's first blocks, which are paired with every block in the cell.
    # Replica blocks are never paired with each other.
    n_primary = F.col("home_blocks")
    n_replica = F.col("guest_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(is_primary, F.pmod(node_hash, n_primary)).otherwise(
        n_primary + F.pmod(node_hash, n_replica)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_primary, n_primary + n_replica).otherwise(n_primary) - 1
    )
    return (
        block_counts_df.filter(n_primary > 0)
        .select(
            "space",
            "cell",
            "node",
            "first_id",
            "copies",
            "vector",
            block.alias("block"),
            F.explode(paired_blocks),
        )
        .withColumns(
            {
                "first_block": F.least("block", "col"),
                "second_block": F.greatest("block", "col"),
            }
        )
        .groupBy("space", "cell", "first_block", "second_block")
        .applyInArrow(tile_func, schema)
    )


def _sample_landmarks(
    points_df: DataFrame, n_points: int, points_per_block: int
) -> dict[str, np.ndarray]:
    """Sample about one landmark per block, up to ``MAX_LANDMARKS``. A space without landmarks is a single cell."""
    sample_hash = F.xxhash64("fingerprint")
    sample_df = (
        points_df.filter(
            sample_hash % max(points_per_block, n_points // MAX_LANDMARKS) == 0
        )
        .orderBy(sample_hash)
        .limit(MAX_LANDMARKS)
    )
    by_space = defaultdict(list)
    for space, vector in sample_df.select("space", "vector").collect():
        by_space[space].append(vector)
    return {
        space: _l2_normalize(np.array(vectors)) for space, vectors in by_space.items()
    }


def _assign_cells(
    points_df: DataFrame, landmarks: dict[str, np.ndarray], threshold: float
) -> DataFrame:
    """Add ``cells``: each point's primary cell, followed by higher-numbered cells that may contain a match."""
    landmarks_bc = points_df.sparkSession.sparkContext.broadcast(landmarks)

    def append_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has_landmarks = pc.is_in(
                batch["space"], pa.array(list(landmarks_bc.value), batch["space"].type)
            )
            single_cell_batch = batch.filter(pc.invert(has_landmarks))
            yield single_cell_batch.append_column(
                "cells", pa.array([[0]] * len(single_cell_batch), pa.list_(pa.int64()))
            )
            for space in pc.unique(batch["space"].filter(has_landmarks)).to_pylist():
                space_batch = batch.filter(pc.equal(batch["space"], space))
                yield space_batch.append_column(
                    "cells",
                    _candidate_cells(
                        _to_normalized_matrix(space_batch["vector"]),
                        landmarks_bc.value[space],
                        threshold,
                    ),
                )

    input_df = points_df.select("space", "node", "first_id", "copies", "vector")
    return input_df.mapInArrow(
        append_cells, f"{input_df.schema.toDDL()}, cells array<bigint>"
    )


def _candidate_cells(
    points: np.ndarray, landmarks: np.ndarray, threshold: float
) -> pa.Array:
    """Return each point's primary cell and the higher-numbered cells that may contain a match.

    A match in another cell lies across the hyperplane bisecting the two landmarks, so that
    hyperplane must be within the threshold distance.
    """
    landmark_distances = chord_distance(landmarks @ landmarks.T)
    cell_lists = []
    for chunk in np.array_split(points, len(points) // TREE_POINTS + 1):
        cosines = chunk @ landmarks.T
        primary_cell = cosines.argmax(axis=1)
        near_boundary = (
            cosines.max(axis=1, keepdims=True) - cosines
            <= chord_distance(threshold) * landmark_distances[primary_cell]
            + ROUNDING_TOLERANCE
        )
        rows, cells = np.nonzero(
            near_boundary & (np.arange(len(landmarks)) >= primary_cell[:, None])
        )
        cell_lists.append(to_list_array(cells, rows, len(chunk)))
    return pa.concat_arrays(cell_lists)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize vectors to unit length, scaling by the maximum absolute value first to avoid overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return _l2_normalize(
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _links(tile: pa.Table, threshold: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of ``left_row, right_row, cosine`` matches across a tile's two blocks, or within its only block."""
    points = _to_normalized_matrix(tile["vector"])
    blocks = tile["block"].to_numpy()
    first, second = (tile[name][0].as_py() for name in ("first_block", "second_block"))

    def build_trees(block: int) -> list[tuple[np.ndarray, CoverTree]]:
        rows = np.flatnonzero(blocks == block)
        chunks = (
            rows[start : start + TREE_POINTS]
            for start in range(0, len(rows), TREE_POINTS)
        )
        return [(indices, CoverTree(points[indices])) for indices in chunks]

    tree_pairs = (
        combinations_with_replacement(build_trees(first), 2)
        if first == second
        else product(build_trees(first), build_trees(second))
    )
    for (left_rows, left_tree), (right_rows, right_tree) in tree_pairs:
        for src, dst, cosines in find_similar_pairs(left_tree, right_tree, threshold):
            dedup_mask = src < dst if left_tree is right_tree else slice(None)
            yield left_rows[src[dedup_mask]], right_rows[dst[dedup_mask]], cosines[
                dedup_mask
            ]


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge edges into a fully path-compressed union-find forest and return each row's root."""
    while (unmerged := roots[src] != roots[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
