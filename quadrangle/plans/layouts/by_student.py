"""Students, tickets and feedback co-bucketed and sorted by student id, so that joins on it need no shuffle.

Each bucket is read by a single task, and Spark cannot split it. To avoid skew, rows with a hot or null student id
are stored in an unbucketed *overflow* table, which uses a regular join.
Students whose rows change later are *moved* to the overflow too. Their ids are stored in a co-bucketed table, so
the anti join that excludes them needs no shuffle either.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.text import sql_string_literals
from quadrangle.model.tables import TABLES
from quadrangle.operators.bloom import apply_bloom_filter
from quadrangle.operators.deltas import apply_delta, apply_delta_by_key
from quadrangle.operators.joins import (
    distinct_keys,
    lookup_join,
    filter_not_null,
    with_join_hint,
    union_all,
)
from quadrangle.operators.parallel import map_concurrently
from quadrangle.plans.layouts.following import (
    REWRITE_THRESHOLD,
    Layout,
    sync_to_next_snapshot,
)
from quadrangle.plans.reports import definitions
from quadrangle.plans.reports.profile import build_student_profiles
from quadrangle.sources.key_ranges import build_id_range_predicate, compute_task_count
from quadrangle.sources.scratch import materialize
from quadrangle.sources.staged import Source, Tables, open_tables
from quadrangle.sources.versioned import WRITE_ID
from quadrangle.sources.warehouse import Change, Warehouse

HOT_STUDENT_THRESHOLD = 2_000
"""Students with more rows than this are stored in the overflow. Affects the query plan only, not the results."""

_MOVED = "moved"

# Sort columns within each bucket, by bucketed table.
_SORT_ORDERS = {
    "student": ("student_id",),
    "registration": ("student_id", "event_id"),
    "feedback": ("student_id", "event_id"),
    _MOVED: ("student_id",),
}


def bucketed_student_profile(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rebuild: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Write students, tickets and feedback as co-bucketed tables, and build the student profile from them.

    The result matches ``student_profile``. Data is shuffled by student only once, when the buckets are written.
    If ``rebuild`` is false, the existing buckets in ``target`` are used and only events are read from ``source``.
    """
    tables = open_tables(spark, source)
    layout = StudentBuckets(Warehouse(spark, target))
    if rebuild:
        layout.write(tables, buckets)
    return layout.profile(tables["campus_event"])


def refresh_bucketed_profile(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rewrite_above: float = REWRITE_THRESHOLD,
) -> DataFrame:
    """Apply the next snapshot, refresh the bucketed copies incrementally, and return the student profile.

    An empty ``target`` is first loaded from ``source`` and bucketed. The result matches the published profile.
    """
    layout = StudentBuckets(Warehouse(spark, target))
    sync_to_next_snapshot(layout, open_tables(spark, source), rewrite_above)
    return layout.profile(layout.warehouse["campus_event"])


class StudentBuckets(Layout):
    """The bucketed copies under ``<root>/by_student``."""

    folder = "by_student"
    copied = ("student", "registration", "feedback")

    def write(
        self,
        tables: Tables,
        n_buckets: int | None = None,
        busy_above: int = HOT_STUDENT_THRESHOLD,
        **notes: Any,
    ) -> None:
        """Overwrite all copies in one commit. By default, each bucket is sized for a single task to sort."""
        student_ids = union_all(
            tables[name].select("student_id") for name in self.copied
        )
        is_overflow = F.col("student_id").isNull() | (F.col("count") > busy_above)
        overflow_ids = materialize(
            student_ids.groupBy("student_id").count().filter(is_overflow).drop("count")
        )
        notes["settings"] = {"n_buckets": n_buckets, "busy_above": busy_above}
        if n_buckets is None:
            desired_buckets = max(
                compute_task_count(student_ids.count()),
                self.spark.sparkContext.defaultParallelism,
            )
            n_buckets = min(
                desired_buckets,
                int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
            )
        self.warehouse.create_database()
        txn = Change(self.warehouse)

        def write_table(name: str) -> None:
            df = tables[name].select(TABLES[name].columns)
            bucketed, overflow = (
                lookup_join(df, overflow_ids, ["student_id"], how)
                for how in ("anti", "semi")
            )
            self._record_buckets(txn, name, bucketed, notes | {"n_buckets": n_buckets})
            txn.record(self._files(f"{name}_overflow"), overflow)

        map_concurrently(self.spark, write_table, self.copied)
        txn.commit()

    def bucketed(self, name: str) -> DataFrame:
        """Return a table's bucketed rows, excluding students moved to the overflow."""
        df = self._buckets(name)
        if self.changes(name) is None:
            return df
        return df.join(self._buckets(_MOVED), "student_id", "anti").select(df.columns)

    def overflow(self, name: str) -> DataFrame:
        """Return a table's rows whose student id is null, is a hot key, or has been moved out of the buckets."""
        df = self._unbucketed(name)
        delta = self.changes(name)
        if delta is None:
            return df
        return apply_delta_by_key(
            df, delta.filter("student_id IS NULL"), TABLES[name].primary_key
        )

    def profile(self, events: DataFrame) -> DataFrame:
        """Build the student profile. Filtering on one ``student_id`` prunes each table to a single bucket."""
        # Stale tickets and feedback of moved students need no filtering: they match no student in the join.
        bucketed = {
            name: self.bucketed(name) if name == "student" else self._buckets(name)
            for name in self.copied
        }
        bucketed_profiles = self.spark.sql(
            definitions.BUCKETED_STUDENT_PROFILE, campus_event=events, **bucketed
        )
        overflow = {name: self._unbucketed(name) for name in self.copied}
        if overflow["student"].isEmpty():
            return bucketed_profiles
        return bucketed_profiles.union(
            build_student_profiles(overflow | {"campus_event": events})
        )

    def _rewrite(self, notes: Mapping[str, Any]) -> None:
        self.write(self.warehouse, **self._progress().get("settings", {}), **notes)

    def _keep(
        self, txn: Change, net_deltas: Mapping[str, DataFrame], notes: Mapping[str, Any]
    ) -> None:
        """Record the net deltas and the moved students' current rows. Scans the copy, but shuffles few other rows."""
        moved_ids = materialize(
            distinct_keys(
                union_all(delta.select("student_id") for delta in net_deltas.values()),
                "student_id",
            )
        )
        in_id_range = build_id_range_predicate(moved_ids, "student_id")
        hinted_ids = with_join_hint(moved_ids)

        def record_table_changes(name: str) -> None:
            candidates = (
                self._buckets(name)
                .union(self._plain(name, "overflow"))
                .filter(in_id_range)
            )
            base = lookup_join(
                apply_bloom_filter(candidates, moved_ids, ["student_id"]),
                hinted_ids,
                ["student_id"],
            )
            txn.record(
                self._files(f"{name}_{_MOVED}"),
                apply_delta(base, filter_not_null(net_deltas[name], "student_id")),
            )
            txn.record(self._files(f"{name}_changes"), net_deltas[name], notes=notes)

        map_concurrently(self.spark, record_table_changes, self.copied)
        self._record_buckets(txn, _MOVED, moved_ids, notes)

    def _unbucketed(self, name: str) -> DataFrame:
        """Return the ``overflow`` rows without applying changes for null student ids, which appear in no profile."""
        df = self._plain(name, "overflow")
        if self.changes(name) is None:
            return df
        return lookup_join(df, self._buckets(_MOVED), ["student_id"], "anti").union(
            self._plain(name, _MOVED)
        )

    def _plain(self, name: str, suffix: str) -> DataFrame:
        return self._files(f"{name}_{suffix}").read(TABLES[name].ddl).drop(WRITE_ID)

    def _record_buckets(
        self, txn: Change, name: str, df: DataFrame, notes: Mapping[str, Any]
    ) -> None:
        # Repartition to match the bucketing so that each bucket is written as one file.
        writer = df.repartition(notes["n_buckets"], "student_id").write.format(
            "parquet"
        )
        writer = writer.bucketBy(notes["n_buckets"], "student_id").sortBy(
            *_SORT_ORDERS[name]
        )

        def save(folder: str) -> None:
            writer.saveAsTable(self._table_name(name, folder), path=folder)

        txn.record(self._files(name), df, write=save, notes=notes)

    def _buckets(self, name: str) -> DataFrame:
        """Read a bucketed table as written, registering it if needed, since only the catalog stores bucket specs."""
        table = self._files(name)
        if not (write_ids := table.current_writes()):
            raise FileNotFoundError(f"no buckets have been written to {table.folder}")
        qualified_name = self._table_name(name, folder := table.path(write_ids[0]))
        schema_ddl = "student_id bigint" if name == _MOVED else TABLES[name].ddl
        self.warehouse.create_database()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({schema_ddl}) USING parquet CLUSTERED BY (student_id) "
            f"SORTED BY ({', '.join(_SORT_ORDERS[name])}) INTO {table.notes(write_ids)['n_buckets']} BUCKETS "
            f"LOCATION {sql_string_literals(folder)}"
        )
        return self.spark.table(qualified_name)

    def _table_name(self, name: str, folder: str) -> str:
        """Return a write's external table name. Each write gets its own, so a table never changes during a read."""
        return self.warehouse.qualified(f"{name}_by_student_{folder.split('-')[-2]}")
