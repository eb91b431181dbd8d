"""Exact connected components for graphs of any diameter.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020): every node merges into the neighbour with the lowest random priority, which shrinks
the graph by a constant factor per pass. Here, a node's neighbours include all nodes reachable within
any single edge partition, so chains contained in one partition are contracted in a single pass.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.operators.joins import lookup_join
from quadrangle.sources.scratch import Generations, materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute the connected components of a bigint edge list ``(a, b)`` and return ``node, component``.

    Each component is labelled with an arbitrary one of its nodes. Self-loops are ignored.
    """
    merge_mappings: list[DataFrame] = []
    with Generations() as scratch:
        edges = scratch.advance("edges", _normalize_edges(edges))
        while (n_partitions := math.ceil(edges.count() / edges_per_task)) > 1:
            partitioned_edges = edges.repartitionByRange(n_partitions, "a", "b")
            mapping = scratch.advance(
                f"merges {len(merge_mappings)}",
                _compute_merge_targets(partitioned_edges, seed=len(merge_mappings)),
            )
            merge_mappings.append(mapping)
            for endpoint in ("a", "b"):
                relabelled = lookup_join(
                    edges, mapping.withColumnRenamed("node", endpoint), [endpoint]
                )
                edges = relabelled.drop(endpoint).withColumnRenamed(
                    "component", endpoint
                )
            edges = scratch.advance("edges", _normalize_edges(edges))

        # The remaining edges fit in one partition. Later mappings are smaller, so compose them in reverse order.
        labels = _compute_merge_targets(edges.coalesce(1), seed=len(merge_mappings))
        for mapping in reversed(merge_mappings):
            resolved = lookup_join(
                mapping, labels.toDF("component", "final"), ["component"], "left"
            )
            labels = resolved.select(
                "node", F.coalesce("final", "component").alias("component")
            )
        return materialize(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _compute_merge_targets(partitioned_edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's merge target as ``node, component``.

    The partition function is nested so that it is serialized by value and executors do not need this package.
    """

    def find_partition_roots(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        record_batches = list(record_batches)
        if not record_batches:
            return
        # Index the partition's nodes by priority, so that the lowest index in a component is its root.
        a, b, *priorities = (
            column.to_numpy()
            for column in pa.Table.from_batches(record_batches).columns
        )
        nodes, first_indices, endpoint_indices = np.unique(
            np.append(a, b), return_index=True, return_inverse=True
        )
        priority = np.concatenate(priorities)[first_indices]
        priority_order = np.argsort(priority)
        nodes = nodes[priority_order]
        priority = priority[priority_order]
        left, right = np.split(np.argsort(priority_order)[endpoint_indices], 2)

        # Union-find: link the higher root of each edge to the lower one, then compress the paths.
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            lower, higher = np.sort([root[left], root[right]], axis=0)
            np.minimum.at(root, higher, lower)
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            {"node": nodes, "root": nodes[root], "priority": priority[root]}
        )

    return (
        partitioned_edges.select(
            "a",
            "b",
            *(
                F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_priority")
                for endpoint in "ab"
            ),
        )
        .mapInArrow(find_partition_roots, "node bigint, root bigint, priority bigint")
        .groupBy("node")
        .agg(F.min_by("root", "priority").alias("component"))
    )
