"""Insert new parent rows together with their child rows, generating surrogate keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.model.spec import TableSpec
from quadrangle.model.tables import TABLES
from quadrangle.operators.joins import (
    distinct_keys,
    lookup_join,
    filter_not_null,
    with_join_hint,
    union_all,
)
from quadrangle.operators.parallel import map_concurrently
from quadrangle.plans.integrity.audit import verify
from quadrangle.plans.loading.full_load import ensure_loaded
from quadrangle.plans.loading.inserts import with_identity
from quadrangle.plans.loading.judging import (
    validate_rows,
    map_parents_first,
    row_key_columns,
)
from quadrangle.sources.scratch import materialize, materialize_with_count
from quadrangle.sources.staged import NextSnapshot, Source, open_tables
from quadrangle.sources.versioned import WRITE_ID, append_kind
from quadrangle.sources.warehouse import Change, Warehouse


def insert_related_rows(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    label: str = "next-snapshot",
) -> DataFrame:
    """Insert the next snapshot's new rows into all tables, propagating generated keys to foreign keys.

    An empty ``target`` is first loaded from ``source``. Returns each inserted row's supplied key, its new id
    and its stored foreign keys. ``label`` is an idempotency key, so use a unique one for each batch.
    """
    staged = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    ensure_loaded(staged, warehouse)
    next_snapshot = NextSnapshot(staged)

    def find_new_rows(spec: TableSpec) -> DataFrame:
        existing_keys = with_join_hint(
            distinct_keys(staged[spec.name], *spec.primary_key),
            staged[spec.name].count(),
        )
        return lookup_join(
            next_snapshot[spec.name], existing_keys, spec.primary_key, "anti"
        )

    rows_by_table = dict(
        zip(TABLES, map_concurrently(spark, find_new_rows, TABLES.values()))
    )
    inserted = insert_related(warehouse, rows_by_table, label)
    verify(spark, warehouse)
    return inserted


def insert_related(
    warehouse: Warehouse, rows_by_table: Mapping[str, DataFrame], label: str
) -> DataFrame:
    """Insert full-schema rows into one or more tables, accepting or rejecting each row individually.

    Supplied ids only link the input rows to each other, and shadow existing rows with the same id. Inserted rows
    get consecutive keys in the order of those ids. Returns ``table_name, supplied_id, supplied_member_id,
    new_id, parent_ids``. That mapping is committed with the tables under ``<root>/inserts``, alongside the
    rejected rows and their reasons. A later call with the same ``label`` just returns the stored mapping.
    """
    specs = [spec for spec in TABLES.values() if spec.name in rows_by_table]
    mapping_files, rejection_files = (
        warehouse.files_of_load(f"inserts/{append_kind(label)}/{report}", specs[0].name)
        for report in ("ids", "rejected")
    )
    if mapping_files.current_writes():
        for spec in specs:
            warehouse.refresh_catalog(spec.name)
        return mapping_files.read().drop(WRITE_ID)
    transaction = Change(warehouse)
    incoming = {}
    incoming_counts = {}
    id_maps = {}

    def exclude_shadowed(rows: DataFrame, key: str, parent: str) -> DataFrame:
        if parent not in incoming:
            return rows
        return lookup_join(
            rows,
            with_join_hint(
                distinct_keys(incoming[parent], key), incoming_counts[parent]
            ),
            [key],
            "anti",
        )

    def insert_table(spec: TableSpec) -> tuple[DataFrame, DataFrame]:
        incoming[spec.name], incoming_counts[spec.name] = materialize_with_count(
            rows_by_table[spec.name].select(spec.columns)
        )
        parents, existing_rows = {}, warehouse[spec.name]
        for field in spec.foreign_keys:
            parent_ids = exclude_shadowed(
                warehouse[field.parent].select(field.name), field.name, field.parent
            )
            parents[field.parent] = (
                parent_ids.union(id_maps[field.name].drop("new_id"))
                if field.name in id_maps
                else parent_ids
            )
            existing_rows = exclude_shadowed(existing_rows, field.name, field.parent)
        existing_by_constraint = {
            constraint: existing_rows
            for constraint, key in spec.keys.items()
            if key == spec.supplied_key
        }
        validated = materialize(
            validate_rows(
                incoming[spec.name], spec, parents, holders=existing_by_constraint
            )
        )

        rows = validated.filter("rejection IS NULL").select(
            *row_key_columns(spec), *spec.columns
        )
        for key, parent in (
            (field.name, field.parent)
            for field in spec.foreign_keys
            if field.name in id_maps
        ):
            new_ids = with_join_hint(id_maps[key], incoming_counts[parent])
            rows = (
                lookup_join(rows, new_ids, [key], "left")
                .withColumn(key, F.coalesce("new_id", key))
                .drop("new_id")
            )
        if spec.identity:
            rows = with_identity(
                rows, spec, warehouse.highest_id(spec.name), ["row_id"]
            )
        written = transaction.append(spec.name, rows, "insert")
        if spec.identity:
            id_maps[spec.identity] = written.select("row_id", spec.identity).toDF(
                spec.identity, "new_id"
            )
        inserted = written.selectExpr(
            "table_name",
            "row_id AS supplied_id",
            "member_id AS supplied_member_id",
            f"bigint({spec.identity or 'NULL'}) AS new_id",
            f"CAST(array({', '.join(field.name for field in spec.foreign_keys)}) AS array<bigint>) AS parent_ids",
        )
        return inserted, filter_not_null(validated, "rejection").select(
            *row_key_columns(spec), "rejection", "reason"
        )

    inserted, rejected = map(
        union_all, zip(*map_parents_first(warehouse.spark, specs, insert_table))
    )
    transaction.record(rejection_files, rejected)
    id_mapping = transaction.record(mapping_files, inserted)
    transaction.commit()
    return id_mapping
