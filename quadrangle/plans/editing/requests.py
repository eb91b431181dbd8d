"""Shared helpers for updates and deletes: build a batch of requests and commit it idempotently with its report."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame

from quadrangle.model.spec import TableSpec
from quadrangle.model.tables import TABLES
from quadrangle.operators.parallel import map_concurrently, run_concurrently
from quadrangle.plans.intake.appends import apply_feed
from quadrangle.plans.loading.full_load import ensure_loaded
from quadrangle.sources.scratch import materialize
from quadrangle.sources.staged import NextSnapshot, Tables
from quadrangle.sources.versioned import WRITE_ID, append_kind
from quadrangle.sources.warehouse import Change, Warehouse

Comparison = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def build_snapshot_requests(
    warehouse: Warehouse, staged: Tables, compare: Comparison, feed: bool
) -> dict[str, DataFrame]:
    """Diff each table's current and next snapshots using ``compare``.

    Concurrently loads the warehouse if it is empty, and applies the feed if ``feed`` is set.
    """
    next_snapshot = NextSnapshot(staged)

    def prepare_warehouse() -> None:
        ensure_loaded(staged, warehouse)
        if feed:
            apply_feed(warehouse, staged)

    def diff_table(name: str) -> tuple[str, DataFrame]:
        return name, materialize(
            compare(staged[name], next_snapshot[name], TABLES[name].primary_key)
        )

    spark = warehouse.spark
    return run_concurrently(
        spark,
        lambda: dict(map_concurrently(spark, diff_table, TABLES)),
        prepare_warehouse,
    )[0]


def commit_idempotently(
    warehouse: Warehouse,
    operation: str,
    label: str,
    table_names: Collection[str],
    stage_changes: Callable[[Change, list[TableSpec]], DataFrame],
) -> DataFrame:
    """Run ``stage_changes`` on the given tables, and commit its changes and returned report in one transaction.

    The report is stored under ``<root>/<operation>``. Until the next load, repeating a ``label`` returns the stored
    report without reapplying the changes.
    """
    if not table_names or any(
        name not in TABLES or name not in warehouse for name in table_names
    ):
        raise ValueError(
            f"expected requests for tables that {warehouse.root} holds, but got {sorted(table_names)}"
        )
    specs = [spec for spec in TABLES.values() if spec.name in table_names]
    report_table = warehouse.files_of_load(
        f"{operation}/{append_kind(label)}", specs[0].name
    )
    if report_table.current_writes():
        for spec in specs:
            warehouse.refresh_catalog(spec.name)
        return report_table.read().drop(WRITE_ID)
    transaction = Change(warehouse)
    report = transaction.record(report_table, stage_changes(transaction, specs))
    transaction.commit()
    return report
