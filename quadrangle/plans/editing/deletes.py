"""Delete stored rows by primary key while preserving referential integrity."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.conversion import conversion_sql
from quadrangle.model.spec import Field, TableSpec
from quadrangle.model.tables import FOREIGN_KEYS
from quadrangle.operators.differences import vanished_keys
from quadrangle.operators.joins import (
    distinct_keys,
    lookup_join,
    with_join_hint,
    union_all,
)
from quadrangle.plans.editing.requests import (
    commit_idempotently,
    build_snapshot_requests,
)
from quadrangle.plans.integrity.key_checks import find_missing_parent_ids
from quadrangle.plans.loading.judging import map_children_first, row_key_columns
from quadrangle.plans.reports import publishing
from quadrangle.sources.scratch import materialize, materialize_with_count
from quadrangle.sources.staged import Source, open_tables
from quadrangle.sources.warehouse import Change, Warehouse


def delete_stored_rows(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    label: str = "next-snapshot",
    feed: bool = True,
) -> DataFrame:
    """Delete the stored rows that were removed in the next snapshot, unless other rows still reference them.

    An empty ``target`` is first loaded from ``source``, and the feed is applied if ``feed`` is set. Returns each
    removed key with its outcome and, for refused deletes, the number of referencing rows and their tables.
    """
    warehouse = Warehouse(spark, target)
    keys = build_snapshot_requests(
        warehouse, open_tables(spark, source), vanished_keys, feed
    )
    report = delete_rows(warehouse, keys, label)
    publishing.publish_all(warehouse)
    return report


def delete_rows(
    warehouse: Warehouse, keys: Mapping[str, DataFrame], label: str
) -> DataFrame:
    """Delete rows by primary key from one or more tables. Each key is evaluated separately and deletes do not cascade.

    Child tables are processed first, so a parent can be deleted together with its remaining children. Quarantined
    rows are not deleted and do not block deletes. Keys are deduplicated, and keys containing a null are ignored.
    After checking for orphans, a single commit rewrites only the affected key ranges. Deleted ids are never reused.
    ``label`` is an idempotency key: each label is applied only once.

    Returns ``table_name, row_id, member_id, outcome, blocking_rows, blocking_tables``, where ``outcome`` is
    ``not_found``, ``refused`` or ``deleted``.
    """

    def stage_deletes(change: Change, specs: list[TableSpec]) -> DataFrame:
        reports = map_children_first(
            warehouse.spark, specs, partial(_delete_from_table, change, keys)
        )
        affected_fks = [
            (child, field)
            for child, field in _get_referencing_keys(warehouse)
            if field.parent in change
        ]
        if affected_fks and (
            orphan := find_missing_parent_ids(change, affected_fks).first()
        ):
            raise RuntimeError(
                f"the deletes were not committed, since rows would lack their parent: {orphan}"
            )
        return union_all(reports)

    return commit_idempotently(warehouse, "deletes", label, keys, stage_deletes)


def _get_referencing_keys(
    warehouse: Warehouse, parent: str | None = None
) -> list[tuple[TableSpec, Field]]:
    return [
        (spec, key)
        for spec, key in FOREIGN_KEYS
        if parent in (None, key.parent) and spec.name in warehouse
    ]


def _delete_from_table(
    change: Change, keys: Mapping[str, DataFrame], spec: TableSpec
) -> DataFrame:
    key_cols = spec.primary_key
    raw_keys = keys[spec.name].select(*spec.primary_key)
    cast_exprs = (
        f"{conversion_sql(name, sql_type, 'bigint')} AS {name}"
        for name, sql_type in raw_keys.dtypes
    )
    requests, n_requests = materialize_with_count(
        distinct_keys(raw_keys.selectExpr(*cast_exprs), *key_cols)
    )
    stored = change.warehouse.find(spec.name, requests).filter("rejection IS NULL")
    old_rows = stored.select(*key_cols, F.struct("*").alias("old"))
    joined = lookup_join(
        _with_blocking_references(change, spec, requests, n_requests),
        with_join_hint(old_rows, n_requests),
        key_cols,
        "left",
    )
    outcomes = materialize(
        joined.selectExpr(
            *key_cols,
            "old",
            "CASE WHEN old IS NULL THEN 'not_found' WHEN n_children > 0 THEN 'refused' ELSE 'deleted' END AS outcome",
            "if(outcome = 'refused', n_children, 0L) AS blocking_rows",
            "if(outcome = 'refused', child_tables, CAST(array() AS array<string>)) AS blocking_tables",
        )
    )
    deleted = outcomes.filter("outcome = 'deleted'").select("old.*")
    change.patch(spec.name, deleted, deleted.limit(0))
    return outcomes.select(
        *row_key_columns(spec), "outcome", "blocking_rows", "blocking_tables"
    )


def _with_blocking_references(
    change: Change, spec: TableSpec, requests: DataFrame, n_requests: int
) -> DataFrame:
    """Add ``n_children`` and ``child_tables``: the count and tables of the rows that will still reference each id."""
    warehouse = change.warehouse
    key_cols = spec.primary_key
    references = [
        warehouse.screened(
            child.name, change[child.name], requests, key_cols
        ).selectExpr(*key_cols, f"'{child.name}' AS child")
        for child, _ in _get_referencing_keys(warehouse, spec.name)
    ]
    if not references:
        return requests.withColumns(
            {"n_children": F.lit(None), "child_tables": F.lit(None)}
        )
    counts_by_table = (
        lookup_join(
            union_all(references), with_join_hint(requests, n_requests), key_cols
        )
        .groupBy(*key_cols, "child")
        .count()
    )
    blockers = counts_by_table.groupBy(*key_cols).agg(
        F.sum("count").alias("n_children"),
        F.sort_array(F.collect_list("child")).alias("child_tables"),
    )
    return lookup_join(requests, with_join_hint(blockers, n_requests), key_cols, "left")
