"""Warehouse tables stored as Parquet directories under one root, optionally registered in the SQL catalog.

A *load* overwrites a table and resets its history. Appends, *patches* and *rewrites* belong to the current load:
they preserve its ledger of feed lines and prevent reuse of any id the table has held since that load.

Large writes are range-partitioned and sorted by primary key. A patch is a copy-on-write update of the affected
ranges only. It logs the removed and added rows so that aggregates can be maintained incrementally.
"""

import hashlib
import re
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.text import sql_string_literals
from quadrangle.model.tables import TABLES
from quadrangle.operators.bloom import (
    apply_bloom_filter,
    filter_by_keys,
    split_by_exact_keys,
)
from quadrangle.operators.joins import fits_broadcast, lookup_join, union_all
from quadrangle.sources import catalog
from quadrangle.sources.folders import (
    folder_bytes,
    glob_paths,
    output_folder,
    remove_if_owned,
    touch,
)
from quadrangle.sources.key_ranges import (
    KEY_RANGE,
    ROWS_PER_RANGE,
    partition_by_key_range,
    build_id_range_predicate,
    compute_task_count,
)
from quadrangle.sources.staged import CELLS_TYPE, Tables
from quadrangle.sources.versioned import (
    PATCH,
    REPLACE,
    REPLACED_PARTS,
    WRITE_ID,
    StagedWrite,
    VersionedTable,
    append_kind,
    kind_of,
    new_token,
)

ROWS_PER_RANGE_SETTING = "spark.quadrangle.rowsPerRange"

PART = "part"
"""Column added by ``Warehouse.find`` that holds each row's partition path."""

INTAKE = "intake"
"""Label for appends from the feed, whose lines are recorded in the table's ledger."""

REPLAY = "replay"
"""Label for an append whose rejected rows replace the table's existing quarantine."""

# Optional columns stored alongside a table's own: the rejection reason and the source line or file.
AUDIT_COLUMNS = {
    "rejection": "string",
    "reason": "string",
    "line_id": "bigint",
    "batch_id": "bigint",
    "decided_at": "timestamp_ntz",
    "cells": CELLS_TYPE,
    "source_file": "string",
}
_LEDGER_SCHEMA = "line_id bigint, batch_id bigint, outcome string, new_id bigint, reason string, decided_at timestamp_ntz"

# Values of the ``section`` partition column. The last two make up a patch's change log.
_STORED = "stored"
_QUARANTINE = "quarantine"
_REMOVED = "went"
_ADDED = "came"

# Lower bound on row size (the key alone takes this much), used to skip row counts for small files.
_MIN_ROW_BYTES = 2

_PUBLISHED_MARKER_PREFIX = "_published-in-"
_PARTITION_COLUMNS = (WRITE_ID, "section", KEY_RANGE)
_PARTITION_PATH_EXPR = (
    f"concat({WRITE_ID}, '/section=', section, '/{KEY_RANGE}=', {KEY_RANGE})"
)


class Warehouse:
    """Reads and writes the tables stored under ``root``.

    Rows with a non-null ``rejection`` are routed to the table's quarantine. Stored and quarantined
    rows are sections of the same write, so they are committed atomically.

    Tables and views are published to ``database``. The name is persisted, so later jobs can
    refresh the published tables without specifying it.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ):
        self.spark = spark
        self.root = output_folder(spark, root)
        self.manifests = f"{self.root}/_commits"
        default_database = (
            f"campus_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        self.database = database or min(self._published_in(), default=default_database)
        if not re.fullmatch(r"\w+", self.database):
            raise ValueError(f"not a plain database name: {self.database!r}")
        self.rows_per_range = int(
            spark.conf.get(ROWS_PER_RANGE_SETTING, str(ROWS_PER_RANGE))
        )
        self._registered: set[str] = set()

    def __contains__(self, name: str) -> bool:
        return bool(self.files(name).current_writes())

    def __getitem__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(
                f"{name} is not a stored table; read it from a staged folder"
            )
        return self.stored(name).selectExpr(TABLES[name].columns)

    def files(self, name: str) -> VersionedTable:
        """Return the versioned storage for a table, ledger or report."""
        return VersionedTable(self.spark, f"{self.root}/{name}", self.manifests)

    def files_of_load(self, category: str, name: str) -> VersionedTable:
        """Return the storage for auxiliary records scoped to a table's current load."""
        return self.files(
            f"{category}/{name}/{self.files(name).notes().get('load', 'first')}"
        )

    def offered(self, name: str, write_ids: list[str] | None = None) -> DataFrame:
        """Return both stored and quarantined rows, including the audit columns."""
        write_ids = (
            self.files(name).current_writes() if write_ids is None else write_ids
        )
        rows = self._read(name, write_ids)
        if PATCH in map(kind_of, write_ids):
            rows = _exclude_partitions(rows, self.files(name).replaced_parts(write_ids))
            rows = rows.filter(f"section IN ('{_STORED}', '{_QUARANTINE}')")
        replay_ids = [
            write_id
            for write_id in write_ids
            if kind_of(write_id) == append_kind(REPLAY)
        ]
        return (
            rows.filter(f"section = '{_STORED}' OR {WRITE_ID} >= '{replay_ids[-1]}'")
            if replay_ids
            else rows
        )

    def stored(self, name: str) -> DataFrame:
        """Return a table's stored rows, including the audit columns that record their lineage."""
        return (
            self.offered(name)
            .filter(f"section = '{_STORED}'")
            .drop(*_PARTITION_COLUMNS)
        )

    def quarantine(self, name: str) -> DataFrame:
        """Return the rows rejected since the table was last loaded, with their rejection reasons."""
        return (
            self.offered(name)
            .filter(f"section = '{_QUARANTINE}'")
            .drop(*_PARTITION_COLUMNS)
        )

    def contents(self, name: str, fallback: Tables | None = None) -> DataFrame:
        """Return all rows that a rewrite must preserve, reading from ``fallback`` if the table does not exist."""
        if fallback is None or name in self:
            return self.offered(name).drop(*_PARTITION_COLUMNS)
        null_audit_columns = (
            f"CAST(NULL AS {sql_type}) AS {column}"
            for column, sql_type in AUDIT_COLUMNS.items()
        )
        return fallback[name].selectExpr(*TABLES[name].columns, *null_audit_columns)

    def find(self, name: str, keys: DataFrame) -> DataFrame:
        """Look up rows by distinct primary ``keys`` and add the ``part`` column. ``keys`` is evaluated repeatedly."""
        primary_key = TABLES[name].primary_key
        n_keys = keys.count()
        candidates = self.offered(name).filter(
            build_id_range_predicate(keys, primary_key[0])
        )
        if fits_broadcast(n_keys):
            matched = lookup_join(
                self.screened(name, candidates, keys, primary_key),
                keys.select(*primary_key).distinct(),
                primary_key,
            )
        else:
            matched = filter_by_keys(candidates, keys, primary_key, n_keys)
        return matched.withColumn(PART, F.expr(_PARTITION_PATH_EXPR)).drop(
            *_PARTITION_COLUMNS
        )

    def screened(
        self, name: str, rows: DataFrame, keys: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Prefilter a large table's ``rows`` with a Bloom filter on ``keys`` to avoid a full shuffle in a join.

        False positives may remain. Follow with an inner join, since Spark would push a semi join below the filter.
        """
        return (
            apply_bloom_filter(rows, keys, key_columns) if self.is_large(name) else rows
        )

    def changes_since(self, name: str, write_id: str) -> DataFrame | None:
        """Return stored rows removed or added after ``write_id`` as ``old`` and ``new`` structs, one of which is null.

        Only changed rows are read. Return None if the change history is unavailable, for example after a rewrite.
        """
        table = self.files(name)
        if write_id not in (write_ids := table.current_writes()):
            return None
        later_ids = write_ids[write_ids.index(write_id) + 1 :]
        append_ids = {later_id for later_id in later_ids if kind_of(later_id) != PATCH}
        replaced_partitions = {
            path
            for path in table.replaced_parts(write_ids)
            if path.partition("/")[0] in append_ids
        }
        if replaced_partitions and not replaced_partitions <= set(table.parts("*/*")):
            return None
        rows = self._read(name, later_ids or write_ids).filter(F.lit(bool(later_ids)))
        is_change = f"section IN ('{_REMOVED}', '{_ADDED}') OR (section = '{_STORED}' AND {WRITE_ID} LIKE '%-append-%')"
        row = F.struct(*TABLES[name].columns)
        is_removed = F.col("section") == _REMOVED
        return rows.filter(is_change).select(
            F.when(is_removed, row).alias("old"), F.when(~is_removed, row).alias("new")
        )

    def holds_snapshot(self, name: str) -> bool:
        """Return whether a table is the unmodified result of a full or incremental load."""
        write_ids = self.files(name).current_writes()
        return set(map(kind_of, write_ids[1:])) <= {PATCH} and self.files(name).notes(
            write_ids
        ).get("is_snapshot", False)

    def is_large(self, name: str, subpaths: Iterable[str] | None = None) -> bool:
        """Return whether a table, or the given writes or partitions, could exceed one key range based on file size."""
        table = self.files(name)
        paths = map(
            table.path, table.current_writes() if subpaths is None else subpaths
        )
        cumulative_bytes = accumulate(folder_bytes(self.spark, path) for path in paths)
        return any(
            total > _MIN_ROW_BYTES * self.rows_per_range for total in cumulative_bytes
        )

    def highest_id(self, name: str) -> int | None:
        """Return the id high-water mark for the current load, including quarantined and deleted rows."""
        recorded_max_id = F.lit(self.files(name).notes().get("highest_id"))
        return (
            self.offered(name)
            .agg(F.greatest(F.max(TABLES[name].identity), recorded_max_id))
            .first()[0]
        )

    def ledger(self, name: str) -> DataFrame | None:
        """Return the outcome of every feed line applied since the load, or None if there are none.

        Missing outcomes are backfilled from the table's own writes on read, which recovers from interrupted jobs.
        """
        if name not in self:
            return None
        ledger_table = self.files_of_load("intake_ledger", name)
        recorded_kinds = set(map(kind_of, ledger_table.current_writes()))
        for write_id in self.files(name).appends(INTAKE):
            if append_kind(write_id) not in recorded_kinds:
                outcome = "coalesce(rejection, 'accepted') AS outcome"
                new_id = f"bigint({TABLES[name].identity or 'NULL'}) AS new_id"
                columns = [
                    "line_id",
                    "batch_id",
                    outcome,
                    new_id,
                    "reason",
                    "decided_at",
                ]
                ledger_table.append(
                    self.offered(name, [write_id]).selectExpr(columns), label=write_id
                )
        write_ids = ledger_table.current_writes()
        return (
            ledger_table.read(_LEDGER_SCHEMA, write_ids).drop(WRITE_ID)
            if write_ids
            else None
        )

    def replace(
        self, name: str, rows: DataFrame, n_ranges: int | None = None
    ) -> DataFrame:
        """Overwrite a table as a new load and return the written rows. See ``stage`` for ``n_ranges``."""
        transaction = Change(self)
        written = transaction.load(name, rows, n_ranges)
        transaction.commit()
        return written

    def rewrite(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table within its current load and return the written rows."""
        transaction = Change(self)
        written = transaction.rewrite(name, rows)
        transaction.commit()
        return written

    def append(self, name: str, rows: DataFrame, label: str = "rows") -> DataFrame:
        """Append ``rows`` to a table and return the written rows."""
        written = self.stage(name, _with_section(rows), append_kind(label)).commit()
        self.refresh_catalog(name)
        return written.drop(*_PARTITION_COLUMNS)

    def ranges_for(self, n_rows: int) -> int:
        """Return the number of key ranges for ``n_rows``. Rounding lets a range grow by 50% before it is split."""
        return max(round(n_rows / self.rows_per_range), 1)

    def stage(
        self,
        name: str,
        rows: DataFrame,
        kind: str,
        n_ranges: int | None = None,
        files_per_range: int | None = None,
        keys: DataFrame | None = None,
        **options: Any,
    ) -> StagedWrite:
        """Write rows partitioned by ``section`` and into ``n_ranges`` key ranges, without committing.

        If ``n_ranges`` is None, rows are written as one range and rewritten only if they need several.
        The default ``files_per_range`` bounds the number of rows that each task sorts.
        See ``partition_by_key_range`` for ``keys``.
        """
        files_per_range = files_per_range or compute_task_count(self.rows_per_range)
        partitioned = partition_by_key_range(
            rows,
            TABLES[name].primary_key,
            n_ranges or 1,
            ["section"],
            files_per_range,
            keys,
        )
        initial_write = self.files(name).stage(
            partitioned, kind, _PARTITION_COLUMNS[1:], **options
        )
        may_need_split = n_ranges is None and self.is_large(
            name, [initial_write.write_id]
        )
        if (
            not may_need_split
            or (n_ranges := self.ranges_for(initial_write.rows.count())) == 1
        ):
            return initial_write
        repartitioned_write = self.stage(
            name, initial_write.rows, kind, n_ranges, files_per_range, **options
        )
        if not remove_if_owned(self.spark, initial_write.folder):
            raise OSError(
                f"cannot withdraw the first draft of a write, {initial_write.folder}"
            )
        return repartitioned_write

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a table, view or function."""
        return f"{self.database}.{name}"

    def register(self, name: str) -> str:
        """Register a table in the SQL catalog, where it is kept in sync with later writes."""
        if name not in self._registered:
            touch(
                self.spark,
                f"{self.root}/{name}/{_PUBLISHED_MARKER_PREFIX}{self.database}",
            )
            self.create_database()
            self._show(self.database, name)
            self._registered.add(name)
        return self.qualified(name)

    def create_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {sql_string_literals(self.root)}"
        )

    def refresh_catalog(self, name: str) -> None:
        """Sync a table's partitions in every database where it is registered."""
        for database in self._published_in(name):
            if self.spark.catalog.tableExists(f"{database}.{name}"):
                self._show(database, name)

    def _show(self, database: str, name: str) -> None:
        table = self.files(name)
        paths = map(table.path, table.current_parts(f"section={_STORED}/{KEY_RANGE}=*"))
        partition_locations = {catalog.parse_partition(path): path for path in paths}
        catalog.sync_partitions(
            self.spark,
            f"{database}.{name}",
            TABLES[name],
            table.folder,
            partition_locations,
        )

    def _read(self, name: str, write_ids: Sequence[str]) -> DataFrame:
        metadata_columns = AUDIT_COLUMNS | dict.fromkeys(_PARTITION_COLUMNS, "string")
        metadata_ddl = ", ".join(
            f"{column} {sql_type}" for column, sql_type in metadata_columns.items()
        )
        return self.files(name).read(f"{TABLES[name].ddl}, {metadata_ddl}", write_ids)

    def _published_in(self, name: str = "*") -> list[str]:
        marker_paths = glob_paths(
            self.spark, f"{self.root}/{name}/{_PUBLISHED_MARKER_PREFIX}*"
        )
        return [path.rpartition(_PUBLISHED_MARKER_PREFIX)[2] for path in marker_paths]


class Change:
    """An atomic multi-table write in which each table is written once.

    Write methods return the written rows. Creating a single manifest file commits all the writes.
    See ``Warehouse.stage`` for ``files_per_range``.
    """

    def __init__(self, warehouse: Warehouse, files_per_range: int | None = None):
        self.warehouse = warehouse
        self.files_per_range = files_per_range
        self._token = new_token()
        self._staged: dict[str, StagedWrite] = {}
        # Partitions being replaced in each table that retains its earlier writes.
        self._continued: dict[str, list[str]] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return the rows that a table will contain after the commit."""
        if name not in self._staged:
            return self.warehouse[name]
        dfs = [self._staged[name].rows]
        if name in self._continued:
            dfs.append(
                _exclude_partitions(self.warehouse.offered(name), self._continued[name])
            )
        return union_all(
            df.filter(f"section = '{_STORED}'").selectExpr(TABLES[name].columns)
            for df in dfs
        )

    def __contains__(self, name: str) -> bool:
        """Return whether this transaction has a staged write for a table."""
        return name in self._staged

    def load(
        self,
        name: str,
        rows: DataFrame,
        n_ranges: int | None = None,
        *,
        keys: DataFrame | None = None,
        **notes: Any,
    ) -> DataFrame:
        """Stage an overwrite that starts a new load. See ``partition_by_key_range`` for ``keys``."""
        return self._stage(
            name,
            _with_section(rows),
            REPLACE,
            n_ranges,
            {"load": self._token} | notes,
            keys,
        )

    def rewrite(
        self,
        name: str,
        rows: DataFrame,
        n_ranges: int | None = None,
        *,
        restart_ids: bool = False,
        **notes: Any,
    ) -> DataFrame:
        """Stage an overwrite that preserves the ledger and, unless ``restart_ids`` is set, the id high-water mark."""
        warehouse = self.warehouse
        if name not in warehouse:
            return self.load(name, rows, n_ranges, **notes)
        warehouse.ledger(name)
        if TABLES[name].identity and not restart_ids:
            notes["highest_id"] = warehouse.highest_id(name)
        if n_ranges is None and warehouse.is_large(name):
            n_ranges = warehouse.ranges_for(warehouse.offered(name).count())
        return self.load(
            name,
            rows,
            n_ranges,
            **notes | {"load": warehouse.files(name).notes().get("load", "first")},
        )

    def append(self, name: str, rows: DataFrame, label: str = "rows") -> DataFrame:
        self._continued[name] = []
        return self._stage(name, _with_section(rows), append_kind(label), None, {})

    def patch(
        self,
        name: str,
        old_rows: DataFrame,
        new_rows: DataFrame,
        *,
        is_snapshot: bool = False,
    ) -> None:
        """Replace ``old_rows``, as returned by ``Warehouse.find``, with ``new_rows``. Both are evaluated repeatedly.

        Only key ranges that contain an old row are rewritten. This is a no-op if both inputs are empty.
        """
        warehouse, spec = self.warehouse, TABLES[name]
        max_id_by_partition = dict(
            old_rows.groupBy(PART).agg(F.max(spec.primary_key[0])).collect()
        )
        if not max_id_by_partition and new_rows.isEmpty():
            return
        warehouse.ledger(name)
        partitions = sorted(max_id_by_partition)
        notes = warehouse.files(name).notes()
        notes |= {
            REPLACED_PARTS: [*notes.get(REPLACED_PARTS, ()), *partitions],
            "is_snapshot": is_snapshot,
        }
        if spec.identity:
            notes["highest_id"] = max(
                {notes.get("highest_id"), *max_id_by_partition.values()} - {None},
                default=None,
            )

        partition_rows = (
            warehouse.offered(name)
            .filter(_build_partition_filter(partitions))
            .withColumn(PART, F.expr(_PARTITION_PATH_EXPR))
            .drop(*_PARTITION_COLUMNS)
        )
        n_old = old_rows.count()
        unchanged_rows = _exclude_rows(
            partition_rows, old_rows, spec.primary_key, n_old
        )
        change_logs = (
            rows.filter("rejection IS NULL").select(
                *spec.columns, F.lit(section).alias("section")
            )
            for section, rows in ((_REMOVED, old_rows), (_ADDED, new_rows))
        )
        rows = union_all(
            [
                _with_section(union_all([unchanged_rows, new_rows]).drop(PART)),
                *change_logs,
            ]
        )
        is_large = warehouse.is_large(name, partitions)
        n_ranges = (
            warehouse.ranges_for(partition_rows.count() - n_old + new_rows.count())
            if is_large
            else None
        )
        self._continued[name] = partitions
        # Old rows are written only to the change log. New rows are both stored and logged, so they count twice.
        keys = union_all(
            df.select(*spec.primary_key) for df in (partition_rows, new_rows, new_rows)
        )
        self._stage(name, rows, PATCH, n_ranges, notes, keys)

    def record(
        self, table: VersionedTable, rows: DataFrame, **options: Any
    ) -> DataFrame:
        """Overwrite a report, ledger or copy atomically with the tables. See ``VersionedTable.stage``."""
        self._staged[table.folder] = table.stage(
            rows, REPLACE, token=self._token, **options
        )
        return self._staged[table.folder].rows

    def commit(self) -> None:
        """Commit by creating the manifest. The per-write markers set afterwards only save readers a manifest lookup."""
        touch(self.warehouse.spark, f"{self.warehouse.manifests}/{self._token}")
        staged, self._staged = self._staged, {}
        for write in staged.values():
            write.commit()
        for name in reversed(TABLES):
            if name in staged:
                self.warehouse.refresh_catalog(name)

    def _stage(
        self,
        name: str,
        rows: DataFrame,
        kind: str,
        n_ranges: int | None,
        notes: dict[str, Any],
        keys: DataFrame | None = None,
    ) -> DataFrame:
        self._staged[name] = self.warehouse.stage(
            name,
            rows,
            kind,
            n_ranges,
            self.files_per_range,
            keys,
            token=self._token,
            notes=notes,
        )
        return self._staged[name].rows.drop(*_PARTITION_COLUMNS)


def _build_partition_filter(partitions: Sequence[str]) -> str:
    """Build a predicate on partition columns only, so that Spark can prune all other partitions."""
    return (
        f"{_PARTITION_PATH_EXPR} IN ({sql_string_literals(*partitions)})"
        if partitions
        else "false"
    )


def _exclude_partitions(rows: DataFrame, partitions: Sequence[str]) -> DataFrame:
    return rows.filter(f"NOT {_build_partition_filter(partitions)}")


def _exclude_rows(
    rows: DataFrame, old_rows: DataFrame, key_columns: Sequence[str], n_old: int
) -> DataFrame:
    """Exclude ``old_rows``. If there are too many to broadcast, match on id alone unless a retained row shares one."""
    if len(key_columns) == 1 and not fits_broadcast(n_old):
        matched, unmatched = split_by_exact_keys(rows, old_rows, key_columns, n_old)
        if matched.count() == n_old:
            return unmatched
    join_columns = [PART, *key_columns]
    return split_by_exact_keys(
        rows, old_rows.select(join_columns).distinct(), join_columns, n_old
    )[1]


def _with_section(rows: DataFrame) -> DataFrame:
    is_rejected = "rejection IS NOT NULL" if "rejection" in rows.columns else "false"
    return rows.selectExpr(
        "*", f"if({is_rejected}, '{_QUARANTINE}', '{_STORED}') AS section"
    )
