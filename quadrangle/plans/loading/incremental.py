"""Update a loaded warehouse incrementally from the diff between two staged snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.model.spec import TableSpec
from quadrangle.model.tables import TABLES
from quadrangle.operators import rules
from quadrangle.operators.bloom import filter_by_keys, split_by_exact_keys
from quadrangle.operators.differences import count_row_versions
from quadrangle.operators.joins import lookup_join, with_join_hint, union_all
from quadrangle.operators.parallel import run_concurrently
from quadrangle.plans.loading.full_load import ensure_loaded
from quadrangle.plans.loading.judging import (
    validate_rows,
    map_parents_first,
    row_key_columns,
)
from quadrangle.plans.reports import publishing
from quadrangle.sources.scratch import materialize, materialize_with_count
from quadrangle.sources.staged import NextSnapshot, Source, Tables, open_tables
from quadrangle.sources.warehouse import Change, Warehouse


def incremental_load(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Update a loaded warehouse to the next snapshot by applying only the changes.

    ``source`` contains both snapshots, and an empty ``target`` is first loaded with the old one.
    Returns each primary key whose stored row is ``inserted``, ``updated`` or ``deleted``. A change is ``cascaded``
    if the key's own rows are the same in both snapshots, meaning a parent change or a unique key conflict caused it.
    """
    staged = open_tables(spark, source)
    warehouse = Warehouse(spark, target, database)
    ensure_loaded(staged, warehouse)
    changes = apply_snapshot(warehouse, staged, NextSnapshot(staged))
    publishing.publish_all(warehouse)
    return changes


def apply_snapshot(
    warehouse: Warehouse, old_snapshot: Tables, new_snapshot: Tables
) -> DataFrame:
    """Update a warehouse loaded from ``old_snapshot`` to match a full load of ``new_snapshot``, including quarantine.

    Only keys that changed or are affected by a change are revalidated, and only the key ranges whose
    contents differ are rewritten, all in one commit. Applying a snapshot is idempotent.
    Raises ``ValueError`` if other jobs have modified the tables since they were loaded; use ``update_rows``,
    ``delete_rows`` and ``insert_related`` for such tables.
    """
    specs = [spec for spec in TABLES.values() if spec.name in warehouse]
    for spec in specs:
        if not warehouse.holds_snapshot(spec.name):
            raise ValueError(
                f"{spec.name} no longer holds just a loaded snapshot; run a full load instead"
            )
    spark = warehouse.spark
    txn = Change(warehouse)
    table_diffs = {}

    def apply_table_changes(spec: TableSpec) -> DataFrame:
        key = spec.primary_key
        affected_keys, n_keys = materialize_with_count(
            _find_affected_keys(
                spec, old_snapshot[spec.name], new_snapshot[spec.name], table_diffs
            )
        )

        def validate_affected_rows() -> DataFrame:
            incoming_df = materialize(
                filter_by_keys(new_snapshot[spec.name], affected_keys, key, n_keys)
            )
            unaffected_rows = (
                {
                    "unique": split_by_exact_keys(
                        warehouse[spec.name], affected_keys, key, n_keys
                    )[1]
                }
                if spec.unique
                else {}
            )
            return materialize(
                validate_rows(incoming_df, spec, txn, holders=unaffected_rows)
            )

        existing_df, validated_df = run_concurrently(
            spark,
            lambda: materialize(warehouse.find(spec.name, affected_keys)),
            validate_affected_rows,
        )
        changed_keys = table_diffs[spec.name] = materialize(
            _find_changed_keys(spec, existing_df, validated_df)
        )
        hinted_keys = with_join_hint(changed_keys)
        old_df, new_df = (
            materialize(_filter_changed_rows(df, hinted_keys, key))
            for df in (existing_df, validated_df)
        )
        txn.patch(spec.name, old_df, new_df, is_snapshot=True)
        stored_changes = lookup_join(
            changed_keys.filter("is_stored"), with_join_hint(affected_keys, n_keys), key
        )
        return stored_changes.select(
            *row_key_columns(spec), "action", (~F.col("is_edited")).alias("cascaded")
        )

    changes = map_parents_first(spark, specs, apply_table_changes)
    txn.commit()
    return union_all(changes)


def _diff_row_versions(
    old_df: DataFrame, new_df: DataFrame, columns: list[str], *output_columns: str
) -> DataFrame:
    """Return ``output_columns`` and both counts for each row version whose count differs between the inputs."""
    return count_row_versions(old_df, new_df, columns, *output_columns).filter(
        "n_earlier != n_later"
    )


def _find_affected_keys(
    spec: TableSpec,
    old_df: DataFrame,
    new_df: DataFrame,
    table_diffs: dict[str, DataFrame],
) -> DataFrame:
    """Return the primary keys whose rows changed, gained or lost a parent, or share a unique key with such a row."""
    key = spec.primary_key
    key_dfs = [
        _diff_row_versions(old_df, new_df, spec.columns, *key).selectExpr(
            *key, "least(n_earlier, n_later) = 0 AS is_edited"
        )
    ]
    for field in spec.foreign_keys:
        changed_parent_keys = (
            table_diffs[field.parent]
            .filter("action IN ('inserted', 'deleted')")
            .select(field.name)
        )
        key_dfs.append(
            filter_by_keys(new_df, changed_parent_keys, [field.name]).select(*key)
        )
    if spec.unique:
        key_dfs = [materialize(union_all(key_dfs))]
        unique_key = F.struct(
            *map(F.expr, rules.normalized_key_exprs(spec, spec.unique))
        ).alias("claim")
        affected_unique_keys = materialize(
            filter_by_keys(old_df.unionByName(new_df), key_dfs[0], key)
            .select(unique_key)
            .distinct()
        )
        key_dfs.append(
            filter_by_keys(
                new_df.select(*key, unique_key), affected_unique_keys, ["claim"]
            ).drop("claim")
        )
    return (
        union_all(key_dfs)
        .groupBy(*key)
        .agg((F.count_if("is_edited") > 0).alias("is_edited"))
    )


def _find_changed_keys(
    spec: TableSpec, old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Return the primary keys whose stored or quarantined rows differ, with the ``action`` for stored rows."""
    versions = _diff_row_versions(
        old_df,
        new_df,
        [*spec.columns, "rejection", "reason"],
        *spec.primary_key,
        "rejection",
    )
    in_old, in_new = (
        F.bool_or(F.expr(f"rejection IS NULL AND {count_column} > 0"))
        for count_column in ("n_earlier", "n_later")
    )
    action = (
        F.when(in_old & in_new, "updated")
        .when(in_old, "deleted")
        .when(in_new, "inserted")
    )
    return versions.groupBy(
        *spec.primary_key, F.isnull("rejection").alias("is_stored")
    ).agg(action.alias("action"))


def _filter_changed_rows(
    df: DataFrame, changed_keys: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    flagged_df = df.withColumn("is_stored", F.isnull("rejection"))
    return lookup_join(flagged_df, changed_keys, [*key, "is_stored"], "semi").drop(
        "is_stored"
    )
