"""Conflict resolution for atomic batches that claim the same unique keys.

Batches are evaluated as if in ascending order: a batch is accepted unless an earlier accepted batch
holds one of its keys. Its status can therefore depend on an arbitrarily long chain of earlier batches.
Only keys claimed by multiple batches matter, and those claims are range-partitioned into blocks of
bounded size. Each task resolves what it can within its block, and batches that depend on another block
stay pending until the next pass. This resolves most conflicts, regardless of how many batches are involved.

Iteration continues only while each pass halves the number of claims. The remaining long chains are
split into connected components with no keys in common, which are resolved in parallel. Components too
large for one task are processed sequentially by block. Either way, each claim is read a bounded number of times.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.operators.components import connected_components
from quadrangle.operators.joins import lookup_join, union_all, with_group_totals
from quadrangle.operators.ordering import number_rows
from quadrangle.sources.scratch import (
    Generations,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

CLAIMS_PER_TASK = 500_000

# Order matters: a batch that spans multiple blocks takes the maximum of its per-block statuses.
_CLAIM_STATUSES = _WINS, _WAITS, _LOSES = range(3)


def find_rejected_batches(
    claims: DataFrame, key: Sequence[str], claims_per_task: int = CLAIMS_PER_TASK
) -> DataFrame:
    """Return the distinct ``batch_id`` values of rejected batches. ``claims`` has one row per batch and key."""
    rejected_dfs = [claims.select("batch_id").limit(0)]
    n_prev_claims = math.inf
    while True:
        conflicts, n_claims = materialize_with_count(
            _find_conflicting_claims(claims, key)
        )
        if n_claims == 0:
            return union_all(rejected_dfs)
        n_blocks = math.ceil(n_claims / claims_per_task)
        if n_blocks > 1 and n_claims > n_prev_claims / 2:
            return union_all(
                [
                    *rejected_dfs,
                    _resolve_conflict_chains(conflicts, key, n_blocks, claims_per_task),
                ]
            )
        n_prev_claims = n_claims
        statuses, metrics = materialize_with_metrics(
            _compute_block_statuses(
                conflicts.repartitionByRange(n_blocks, "batch_id", *key),
                key,
                self_contained=False,
            ),
            waiting=F.count_if(F.col("verdict") == _WAITS),
        )
        accepted, pending, rejected = (
            statuses.filter(f"verdict = {status}").drop("verdict")
            for status in _CLAIM_STATUSES
        )
        rejected_dfs.append(rejected)
        if metrics["waiting"] == 0:
            return union_all(rejected_dfs)

        accepted_keys = lookup_join(conflicts, accepted, ["batch_id"]).select(*key)
        pending_claims = lookup_join(conflicts, pending, ["batch_id"])
        newly_rejected = materialize(
            lookup_join(pending_claims, accepted_keys, key, "semi")
            .select("batch_id")
            .distinct()
        )
        rejected_dfs.append(newly_rejected)
        still_pending = pending.join(newly_rejected, "batch_id", "anti")
        claims = lookup_join(conflicts, still_pending, ["batch_id"]).drop(
            "first_claimant"
        )


def _find_conflicting_claims(claims: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the claims on keys shared by multiple batches, with each key's earliest batch as ``first_claimant``."""
    conflicting_keys = (
        claims.groupBy(*key)
        .agg(F.min("batch_id").alias("first_claimant"), F.count("*").alias("claimants"))
        .filter(F.col("claimants") > 1)
    )
    return lookup_join(claims, conflicting_keys, key).select(
        "batch_id", "first_claimant", *key
    )


def _resolve_conflict_chains(
    conflicts: DataFrame, key: Sequence[str], n_blocks: int, claims_per_task: int
) -> DataFrame:
    edges = conflicts.select(
        F.col("batch_id").alias("a"), F.col("first_claimant").alias("b")
    )
    grouped = lookup_join(
        conflicts, connected_components(edges).toDF("batch_id", "group"), ["batch_id"]
    )
    grouped = materialize(
        with_group_totals(grouped, ["group"], fits=F.count("*") <= claims_per_task)
    )
    small_group_rejections = _find_rejected_in_blocks(
        grouped.filter("fits").repartition(n_blocks, "group"), key
    )
    return union_all(
        [
            materialize(small_group_rejections),
            *_resolve_blocks_sequentially(
                grouped.filter("NOT fits"), key, claims_per_task
            ),
        ]
    )


def _resolve_blocks_sequentially(
    claims: DataFrame, key: Sequence[str], claims_per_task: int
) -> Iterator[DataFrame]:
    """Yield the rejected batches of each block in order.

    Batches are never split across blocks. Accepted keys are carried forward only if a later block claims them.
    """
    numbered = number_rows(
        claims.select("batch_id", *key), ["batch_id", *key], "number", start=0
    )
    blocks = with_group_totals(
        numbered, ["batch_id"], block=F.floor(F.min("number") / claims_per_task)
    )
    blocks = with_group_totals(blocks, key, last_block=F.max("block"))
    blocks = materialize(
        blocks.repartition("block", F.floor(F.col("number") / claims_per_task)),
        ["block"],
    )
    last_block = blocks.agg(F.max("block")).first()[0]

    with Generations() as scratch:
        accepted_keys = blocks.select(*key, "last_block").limit(0)
        for block_id in range(0 if last_block is None else last_block + 1):
            block = blocks.filter(F.col("block") == block_id)
            already_rejected = (
                lookup_join(block, accepted_keys.select(*key), key, "semi")
                .select("batch_id")
                .distinct()
            )
            candidates = lookup_join(block, already_rejected, ["batch_id"], "anti")
            rejected = materialize(
                already_rejected.union(
                    _find_rejected_in_blocks(
                        _find_conflicting_claims(candidates, key).repartition(1), key
                    )
                )
            )
            yield rejected
            new_keys = lookup_join(block, rejected, ["batch_id"], "anti").select(
                accepted_keys.columns
            )
            accepted_keys = scratch.advance(
                "taken",
                accepted_keys.union(new_keys).filter(F.col("last_block") > block_id),
            )


def _find_rejected_in_blocks(blocks: DataFrame, key: Sequence[str]) -> DataFrame:
    return (
        _compute_block_statuses(blocks, key, self_contained=True)
        .filter(F.col("verdict") == _LOSES)
        .select("batch_id")
    )


def _compute_block_statuses(
    blocks: DataFrame, key: Sequence[str], self_contained: bool
) -> DataFrame:
    """Resolve conflicts within each partition and return ``batch_id, verdict``.

    Partitions must be ordered ranges or, if ``self_contained``, have no conflicts with other partitions.
    The partition function is nested so that it is serialized by value and executors do not need this package.
    """

    def resolve_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        claims = (
            claim
            for record_batch in record_batches
            for claim in zip(*record_batch.to_pydict().values())
        )
        # Batches up to the boundary may have claims in earlier blocks, so their final status is unknown.
        boundary_id = (
            -math.inf
            if self_contained or TaskContext.get().partitionId() == 0
            else None
        )
        accepted_keys = set()
        pending_keys = set()
        statuses = {}
        for batch_id, batch_claims in groupby(claims, itemgetter(0)):
            boundary_id = batch_id if boundary_id is None else boundary_id
            first_claimants = {
                tuple(key_values): first_id for _, first_id, *key_values in batch_claims
            }
            has_external_conflict = any(
                first_id < batch_id and first_id <= boundary_id
                for first_id in first_claimants.values()
            )
            if not accepted_keys.isdisjoint(first_claimants):
                statuses[batch_id] = _LOSES
            elif has_external_conflict or not pending_keys.isdisjoint(first_claimants):
                statuses[batch_id] = _WAITS
                pending_keys.update(first_claimants)
            else:
                statuses[batch_id] = _WINS
                (accepted_keys if batch_id > boundary_id else pending_keys).update(
                    first_claimants
                )
        yield pa.record_batch(
            {
                "batch_id": pa.array(statuses.keys(), pa.int64()),
                "verdict": pa.array(statuses.values(), pa.int32()),
            }
        )

    return (
        blocks.select("batch_id", "first_claimant", *key)
        .sortWithinPartitions("batch_id")
        .mapInArrow(resolve_partition, "batch_id bigint, verdict int")
        .groupBy("batch_id")
        .agg(F.max("verdict").alias("verdict"))
    )
