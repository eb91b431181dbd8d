"""Update columns of stored rows by primary key, enforcing all declared constraints."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.conversion import conversion_sql
from quadrangle.functions.text import sql_string_literals
from quadrangle.model.spec import TableSpec
from quadrangle.operators import rules
from quadrangle.operators.binding import ColumnListError
from quadrangle.operators.differences import CHANGED_COLUMNS, edited_rows
from quadrangle.operators.duplicates import find_duplicate_keys
from quadrangle.operators.handovers import find_conflicting_updates
from quadrangle.operators.joins import (
    lookup_join,
    filter_not_null,
    with_join_hint,
    union_all,
)
from quadrangle.operators.parallel import map_concurrently
from quadrangle.plans.editing.requests import (
    commit_idempotently,
    build_snapshot_requests,
)
from quadrangle.plans.loading.judging import row_key_columns
from quadrangle.plans.reports import publishing
from quadrangle.sources.scratch import materialize, materialize_with_count
from quadrangle.sources.staged import Source, open_tables
from quadrangle.sources.warehouse import AUDIT_COLUMNS, Change, Warehouse


def update_stored_rows(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    label: str = "next-snapshot",
    feed: bool = True,
) -> DataFrame:
    """Apply the updates between two snapshots to the stored rows, rejecting any that violate a constraint.

    An update is a primary key with one version in each snapshot, and sets only the columns that differ.
    An empty ``target`` is first loaded from ``source``, and the ``feed`` is brought up to date. Returns each update's
    changed columns and outcome. Rejection reasons are in the report under ``<target>/updates``.
    """
    warehouse = Warehouse(spark, target)
    report = update_rows(
        warehouse,
        build_snapshot_requests(
            warehouse, open_tables(spark, source), edited_rows, feed
        ),
        label,
    )
    publishing.publish_all(warehouse)
    return report.drop("reason")


def update_rows(
    warehouse: Warehouse, updates: Mapping[str, DataFrame], label: str
) -> DataFrame:
    """Update rows in one or more tables, accepting or rejecting each update atomically and individually.

    A table's updates contain its primary key and the columns to set, with the same type conversions as an insert.
    An optional ``changed_columns`` array selects which columns apply to each row. Updates are applied in ascending
    key order, in a single commit that rewrites only the affected key ranges. The call is idempotent per ``label``.

    Returns ``table_name, row_id, member_id, changed_columns, outcome, reason``. The outcome is the first match
    among ``not_found``, ``invalid``, ``orphaned``, ``duplicate`` and ``updated``. Raises ``ValueError``
    without changing anything if a column cannot be updated or a key appears more than once.
    """

    def apply_updates(change: Change, specs: list[TableSpec]) -> DataFrame:
        return union_all(
            map_concurrently(
                warehouse.spark, partial(_update_table, change, updates), specs
            )
        )

    return commit_idempotently(warehouse, "updates", label, updates, apply_updates)


def _update_table(
    change: Change, updates: Mapping[str, DataFrame], spec: TableSpec
) -> DataFrame:
    warehouse = change.warehouse
    key = spec.primary_key
    requests, n_requests = materialize_with_count(
        _cast_updates(updates[spec.name], spec)
    )
    if duplicate := find_duplicate_keys(requests, key).first():
        raise ValueError(
            f"{spec.name} has several updates for the key {duplicate[:-1]}"
        )

    stored = filter_not_null(
        warehouse.find(spec.name, requests).filter("rejection IS NULL"), *key
    )
    value_exprs = [
        f"old.{name}" for name in spec.columns if name not in requests.columns
    ]
    for name in (
        name for name in spec.columns if name in requests.columns and name not in key
    ):
        value_exprs.append(
            f"if(array_contains({CHANGED_COLUMNS}, '{name}'), {name}, old.{name}) AS {name}"
        )
    joined = lookup_join(
        requests,
        with_join_hint(stored.select(*key, F.struct("*").alias("old")), n_requests),
        key,
        "left",
    )
    validated = _validate_updates(
        warehouse,
        spec,
        joined.selectExpr(*key, *value_exprs, CHANGED_COLUMNS, "unusable", "old"),
    )

    accepted = validated.filter("outcome = 'updated'")
    audit_columns = (f"old.{column}" for column in AUDIT_COLUMNS)
    change.patch(
        spec.name,
        accepted.select("old.*"),
        accepted.select(*spec.columns, *audit_columns),
    )
    return validated.select(
        *row_key_columns(spec), CHANGED_COLUMNS, "outcome", "reason"
    )


def _cast_updates(updates: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast updates to the declared types, with ``changed_columns`` in schema order and errors in ``unusable``."""
    updates = updates.toDF(*map(str.lower, updates.columns))
    types = {
        name: sql_type for name, sql_type in updates.dtypes if name != CHANGED_COLUMNS
    }
    has_duplicate_columns = len(set(updates.columns)) < len(updates.columns)
    if has_duplicate_columns or not set(spec.primary_key) < types.keys() <= set(
        spec.columns
    ):
        raise ColumnListError(
            f"cannot update {spec.name} with columns {', '.join(updates.columns)}"
        )

    casts = {
        name: conversion_sql(name, types[name], spec.field(name).type)
        for name in spec.columns
        if name in types
    }
    updatable_columns = [name for name in casts if name not in spec.primary_key]
    supplied_sql = f"array({sql_string_literals(*updatable_columns)})"
    requested_sql = (
        f"coalesce({CHANGED_COLUMNS}, {supplied_sql})"
        if CHANGED_COLUMNS in updates.columns
        else supplied_sql
    )
    error_conditions = {
        f"columns:{CHANGED_COLUMNS}": f"size(array_except({requested_sql}, {supplied_sql})) > 0"
    } | {
        f"conversion:{name}": f"array_contains({requested_sql}, '{name}') AND {name} IS NOT NULL AND {casts[name]} IS NULL"
        for name in updatable_columns
    }
    return updates.select(
        *(F.expr(cast_sql).alias(name) for name, cast_sql in casts.items()),
        F.expr(f"array_intersect({supplied_sql}, {requested_sql})").alias(
            CHANGED_COLUMNS
        ),
        rules.concat_matching_names(error_conditions).alias("unusable"),
    )


def _validate_updates(
    warehouse: Warehouse, spec: TableSpec, updated: DataFrame
) -> DataFrame:
    """Validate the updated rows and return them in their stored form, with ``outcome`` and ``reason``."""
    updated = rules.trim_excess_padding(updated, spec)
    large_parents = rules.find_large_parents(spec, warehouse)
    if large_parents or any(map(warehouse.is_large, spec.parents)):
        updated = materialize(updated)
    parents = {
        key.parent: warehouse.screened(
            key.parent, warehouse[key.parent], updated, [key.name]
        )
        for key in spec.foreign_keys
    }
    checked = rules.with_missing_parents(updated, spec, parents, large_parents)
    validated = materialize(
        checked.withColumn(
            "broken_rules", F.coalesce("unusable", rules.row_rule_violations(spec))
        ).selectExpr(
            "*",
            "CASE WHEN old IS NULL THEN 'not_found' WHEN broken_rules IS NOT NULL THEN 'invalid'"
            " WHEN missing_parents IS NOT NULL THEN 'orphaned' ELSE 'updated' END AS outcome",
            "if(old IS NULL, NULL, coalesce(broken_rules, missing_parents)) AS reason",
        )
    )
    return (
        materialize(_reject_unique_conflicts(warehouse, spec, validated))
        if spec.unique
        else validated
    )


def _reject_unique_conflicts(
    warehouse: Warehouse, spec: TableSpec, validated: DataFrame
) -> DataFrame:
    def unique_key(name: str) -> Column:
        return F.struct(
            *map(F.expr, rules.normalized_key_exprs(spec, spec.unique))
        ).alias(name)

    row_id = F.col(spec.identity).alias("id")
    candidates = validated.filter("outcome = 'updated'").select(
        "old.*", unique_key("value")
    )
    key_changes = candidates.select(row_id, "value", unique_key("held")).filter(
        "value != held"
    )
    stored_keys = warehouse.screened(
        spec.name,
        warehouse[spec.name].select(row_id, unique_key("value")),
        key_changes,
        ["value"],
    )
    conflicts = find_conflicting_updates(key_changes, stored_keys).selectExpr(
        f"id AS {spec.identity}", "true AS is_taken"
    )
    return validated.join(conflicts, spec.identity, "left").withColumns(
        {
            "outcome": F.expr("if(is_taken, 'duplicate', outcome)"),
            "reason": F.expr(f"if(is_taken, 'unique:{'+'.join(spec.unique)}', reason)"),
        }
    )
