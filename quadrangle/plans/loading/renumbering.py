"""Reload tables with consecutive keys starting at 1."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.model.spec import TableSpec
from quadrangle.model.tables import CAMPUS_EVENT, REGISTRATION, STUDENT, TABLES
from quadrangle.operators.joins import lookup_join, filter_not_null
from quadrangle.operators.ordering import number_rows
from quadrangle.operators.parallel import map_concurrently
from quadrangle.sources.staged import Source, open_tables
from quadrangle.sources.warehouse import Change, Warehouse

_RENUMBERED_TABLES = (CAMPUS_EVENT, STUDENT, REGISTRATION)


def renumber_keys(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Renumber events, students and tickets from 1 in order of their old ids.

    Tables that exist in ``target`` are renumbered in place; missing tables are read from ``source``.
    All stored rows, quarantined rows and ledger entries are remapped to the new ids in the same commit, and
    unmatched foreign keys become null. Ids found only in quarantine are numbered after the stored ones.
    Each of the three tables gets a ``<table>_id_map``. Returns each ticket's old id and its three new ids.
    """
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    transaction = Change(warehouse)

    def build_id_map(spec: TableSpec) -> DataFrame:
        rows = filter_not_null(warehouse.contents(spec.name, tables), spec.identity)
        old_id_column = f"old_{spec.identity}"
        is_rejected = F.every(F.isnotnull("rejection")).alias("is_rejected")
        ids = rows.groupBy(F.col(spec.identity).alias(old_id_column)).agg(is_rejected)
        id_map = number_rows(ids, ["is_rejected", old_id_column], spec.identity).drop(
            "is_rejected"
        )
        return transaction.record(warehouse.files(f"{spec.name}_id_map"), id_map)

    id_maps = dict(
        zip(
            (spec.identity for spec in _RENUMBERED_TABLES),
            map_concurrently(spark, build_id_map, _RENUMBERED_TABLES),
        )
    )

    def remap_key(rows: DataFrame, key: str) -> DataFrame:
        return lookup_join(
            rows.withColumnRenamed(key, f"old_{key}"),
            id_maps[key],
            [f"old_{key}"],
            "left",
        )

    def rewrite_table(spec: TableSpec) -> DataFrame:
        rows = contents = warehouse.contents(spec.name, tables)
        n_ranges = warehouse.ranges_for(contents.count())
        for key in filter(id_maps.__contains__, spec.columns):
            rows = remap_key(rows, key)
        if spec not in _RENUMBERED_TABLES:
            return transaction.rewrite(
                spec.name, rows.select(contents.columns), n_ranges
            )
        if (ledger := warehouse.ledger(spec.name)) is not None:
            entries = remap_key(
                ledger.withColumnRenamed("new_id", spec.identity), spec.identity
            )
            entries = entries.withColumnRenamed(spec.identity, "new_id").select(
                ledger.columns
            )
            transaction.record(
                warehouse.files_of_load("intake_ledger", spec.name), entries
            )
        rows = rows.select(*contents.columns, f"old_{spec.identity}")
        return transaction.rewrite(spec.name, rows, n_ranges, restart_ids=True)

    affected_specs = (spec for spec in TABLES.values() if id_maps.keys() & spec.columns)
    specs = [
        spec
        for spec in affected_specs
        if spec in _RENUMBERED_TABLES or spec.name in warehouse
    ]
    written = dict(zip(specs, map_concurrently(spark, rewrite_table, specs)))
    transaction.commit()
    tickets = written[REGISTRATION].filter("rejection IS NULL")
    return tickets.select(
        "old_registration_id", "registration_id", "event_id", "student_id"
    )
