"""Incremental maintenance of clustered or bucketed copies of warehouse tables.

Changes are usually scattered, so changing even a few percent of the rows touches every bucket and key range. To avoid
a full rewrite, the base copy is left unchanged and the net delta is stored alongside it (merge-on-read).
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from quadrangle.model.tables import TABLES
from quadrangle.operators.deltas import SIGN, compute_net_delta, to_signed_rows
from quadrangle.operators.parallel import map_concurrently
from quadrangle.plans.loading.full_load import ensure_loaded
from quadrangle.plans.loading.incremental import apply_snapshot
from quadrangle.sources.scratch import materialize_with_count
from quadrangle.sources.staged import NextSnapshot, Tables
from quadrangle.sources.versioned import VersionedTable
from quadrangle.sources.warehouse import Change, Warehouse

REWRITE_THRESHOLD = 0.2
"""A copy is rewritten once its net delta exceeds this fraction of its rows. Affects the plan only, not the results."""


class Layout(ABC):
    """A read-optimized copy of the warehouse tables listed in ``copied``, stored under ``<root>/<folder>``."""

    folder: str
    copied: tuple[str, ...]

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark

    def catch_up(self, rewrite_above: float = REWRITE_THRESHOLD) -> None:
        """Apply the warehouse's inserts, updates and deletes since the last call, in one commit.

        Only changed rows are read from the warehouse. The copy is written in full on the first call, after a table
        is loaded or rewritten, and when the net delta exceeds the ``rewrite_above`` fraction of its rows.
        """
        warehouse = self.warehouse
        checkpoint = self._progress()
        latest_writes = {
            name: warehouse.files(name).current_writes()[-1]
            for name in self.copied
            if name in warehouse
        }
        if missing := [name for name in self.copied if name not in latest_writes]:
            raise ValueError(
                f"{warehouse.root} lacks {', '.join(missing)}; run a full load first"
            )
        if checkpoint.get("seen") == latest_writes:
            return

        change_logs = {
            name: warehouse.changes_since(name, write_id)
            for name, write_id in checkpoint.get("seen", {}).items()
        }
        if change_logs and all(log is not None for log in change_logs.values()):

            def merge_deltas(name: str) -> tuple[DataFrame, int]:
                deltas = (self.changes(name), to_signed_rows(change_logs[name]))
                return materialize_with_count(
                    compute_net_delta(delta for delta in deltas if delta is not None)
                )

            net_deltas, row_counts = zip(
                *map_concurrently(self.spark, merge_deltas, change_logs)
            )
            if sum(row_counts) <= rewrite_above * checkpoint["n_rows"]:
                txn = Change(warehouse)
                self._keep(
                    txn,
                    dict(zip(change_logs, net_deltas)),
                    checkpoint | {"seen": latest_writes, "base": self._base()},
                )
                txn.commit()
                return
        self._rewrite(
            {
                "seen": latest_writes,
                "n_rows": sum(warehouse[name].count() for name in self.copied),
            }
        )

    def changes(self, name: str) -> DataFrame | None:
        """Return a table's net delta since the last full write, with its ``sign`` column, or ``None`` if not stored."""
        if "base" not in self._progress():
            return None
        spec = TABLES[name]
        return (
            self._files(f"{name}_changes")
            .read(f"{spec.ddl}, {SIGN} bigint")
            .select(*spec.columns, SIGN)
        )

    @abstractmethod
    def _rewrite(self, notes: Mapping[str, Any]) -> None:
        """Rebuild the copy from the warehouse tables, storing ``notes`` as metadata on the first table."""

    @abstractmethod
    def _keep(
        self, txn: Change, net_deltas: Mapping[str, DataFrame], notes: Mapping[str, Any]
    ) -> None:
        """Record each table's net delta as ``<name>_changes``, with ``notes`` as its metadata."""

    def _files(self, name: str) -> VersionedTable:
        return self.warehouse.files(f"{self.folder}/{name}")

    def _base(self) -> list[str]:
        return self._files(self.copied[0]).current_writes()

    def _progress(self) -> dict[str, Any]:
        """Return the stored delta's checkpoint metadata, or the base copy's if the delta is missing or stale."""
        checkpoint = self._files(f"{self.copied[0]}_changes").notes()
        return (
            checkpoint
            if checkpoint and checkpoint["base"] == self._base()
            else self._files(self.copied[0]).notes()
        )


def sync_to_next_snapshot(layout: Layout, staged: Tables, rewrite_above: float) -> None:
    """Load the warehouse if it is empty and sync the layout, then advance both to the next snapshot."""
    ensure_loaded(staged, layout.warehouse, layout.copied)
    layout.catch_up(rewrite_above)
    apply_snapshot(layout.warehouse, staged, NextSnapshot(staged))
    layout.catch_up(rewrite_above)
