"""A materialized summary of event totals and ranks, maintained incrementally from row-level changes.

The summary is derived from three aggregate tables: ticket and rating totals per event id, and net row counts for
each event version and each organizer version. A change subtracts its old row and adds its new one. Addition is
commutative, so changes can be split across refreshes and arrive out of order, even a ticket before its event.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.operators import deltas
from quadrangle.operators.joins import lookup_join, create_placeholder_rows, union_all
from quadrangle.operators.ordering import with_rank
from quadrangle.operators.parallel import map_concurrently
from quadrangle.plans.loading.full_load import ensure_loaded
from quadrangle.plans.loading.incremental import apply_snapshot
from quadrangle.sources.scratch import materialize
from quadrangle.sources.staged import NextSnapshot, Source, open_tables
from quadrangle.sources.versioned import WRITE_ID, VersionedTable, append_kind
from quadrangle.sources.warehouse import Change, Warehouse


class _AggregateSpec(NamedTuple):
    """An aggregate table's grouping ``key`` and, per source table, the SQL expression summed into each column."""

    key: tuple[str, ...]
    amounts: Mapping[str, Mapping[str, str]]


_AGGREGATE_SPECS = {
    "tallies": _AggregateSpec(
        ("event_id",),
        {
            "registration": {"tickets": "1"},
            "feedback": {
                "feedbacks": "1",
                "ratings": "int(rating IS NOT NULL)",
                "points": "rating",
            },
        },
    ),
    "events": _AggregateSpec(
        ("event_id", "title", "organizer_id"), {"campus_event": {"copies": "1"}}
    ),
    "organizers": _AggregateSpec(
        ("organizer_id", "name"), {"organizer": {"copies": "1"}}
    ),
}

SUMMARY_SOURCE_TABLES = [
    name for spec in _AGGREGATE_SPECS.values() for name in spec.amounts
]


def refresh_event_summary(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply the next snapshot and incrementally refresh the stored event summary.

    An empty ``target`` is first loaded from ``source`` and summarised. Returns each stored event with its totals,
    integer average rating and rank, along with its ticket total and rank from the initial summary.
    """
    staged = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    ensure_loaded(staged, warehouse, SUMMARY_SOURCE_TABLES)
    summary = EventSummary(warehouse)
    summary.catch_up()
    apply_snapshot(warehouse, staged, NextSnapshot(staged))
    return summary.catch_up()


class EventSummary:
    """The event summary stored under ``<root>/event_summary``. Each write method makes a single commit.

    Either keep it in sync with the warehouse using ``catch_up``, or initialize it with ``catch_up`` and then pass
    changes to ``refresh``. Both scale with the number of changes and events, not the total tickets and ratings.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def rows(self) -> DataFrame:
        """Return one row per event.

        Average and rank are null for unrated events. The ``*_before`` columns are null for events added after the
        initial summary.
        """
        baseline = self._read("first").selectExpr(
            "event_id",
            "total_registrations AS registrations_before",
            "rate_rank AS rank_before",
        )
        return self._read("current").join(baseline, "event_id", "left")

    def catch_up(self) -> DataFrame:
        """Apply the inserts, updates and deletes committed to the warehouse since the last call.

        Does a full rebuild on the first call, and after any source table has been reloaded or rewritten.
        """
        warehouse = self.warehouse
        watermarks = self._files("current").notes()
        latest_writes = {
            name: warehouse.files(name).current_writes()[-1]
            for name in SUMMARY_SOURCE_TABLES
        }
        changes = {
            name: warehouse.changes_since(name, watermarks[name])
            for name in watermarks
            if watermarks[name] != latest_writes[name]
        }
        if watermarks and not changes:
            return self.rows()
        transaction = Change(warehouse)
        if not watermarks or any(rows is None for rows in changes.values()):
            full_snapshot = {
                name: warehouse[name].withColumn("sign", F.lit(1))
                for name in SUMMARY_SOURCE_TABLES
            }
            summary = self._add(
                transaction, full_snapshot, latest_writes, from_nothing=True
            )
            if not watermarks:
                transaction.record(self._files("first"), summary)
        else:
            self._add(
                transaction,
                {name: deltas.to_signed_rows(rows) for name, rows in changes.items()},
                latest_writes,
            )
        transaction.commit()
        return self.rows()

    def refresh(self, changes: Mapping[str, DataFrame], label: str) -> DataFrame:
        """Apply a batch of changes from any of the ``SUMMARY_SOURCE_TABLES``, unless ``label`` was already applied.

        Each change row has two structs: ``old`` (null for an insert) and ``new`` (null for a delete).
        """
        if unknown_tables := sorted(changes.keys() - SUMMARY_SOURCE_TABLES):
            raise ValueError(
                f"the summary does not depend on {', '.join(unknown_tables)}"
            )
        commit_marker = self._files(f"applied/{append_kind(label)}")
        if not commit_marker.current_writes():
            transaction = Change(self.warehouse)
            signed_rows = {
                name: deltas.to_signed_rows(rows) for name, rows in changes.items()
            }
            self._add(transaction, signed_rows, self._files("current").notes())
            transaction.record(
                commit_marker,
                create_placeholder_rows(self.warehouse.spark, "table_name", changes),
            )
            transaction.commit()
        return self.rows()

    def _add(
        self,
        transaction: Change,
        signed_rows: Mapping[str, DataFrame],
        watermarks: Mapping[str, str],
        from_nothing: bool = False,
    ) -> DataFrame:
        """Apply ``signed_rows`` to the affected aggregates, and write them along with the rebuilt summary.

        ``watermarks`` maps each source table to its latest processed write and is stored with the summary.
        """

        def update_aggregate(table_name: str) -> DataFrame:
            key_cols, measures_by_source = _AGGREGATE_SPECS[table_name]
            increments = [
                signed_rows[name].selectExpr(
                    *key_cols,
                    *(
                        f"bigint(sign) * {expr} AS {alias}"
                        for alias, expr in measures.items()
                    ),
                )
                for name, measures in measures_by_source.items()
                if name in signed_rows
            ]
            if not increments:
                return self._read(table_name)
            combined = union_all(
                increments if from_nothing else [self._read(table_name), *increments]
            )
            columns = [
                column
                for measures in measures_by_source.values()
                for column in measures
            ]
            sums = combined.groupBy(*key_cols).agg(
                *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns)
            )
            return transaction.record(
                self._files(table_name),
                sums.filter(" OR ".join(f"{name} != 0" for name in columns)),
            )

        summary = _build_summary(
            *map_concurrently(self.warehouse.spark, update_aggregate, _AGGREGATE_SPECS)
        )
        return transaction.record(self._files("current"), summary, notes=watermarks)

    def _files(self, table_name: str) -> VersionedTable:
        return self.warehouse.files(f"event_summary/{table_name}")

    def _read(self, table_name: str) -> DataFrame:
        return self._files(table_name).read().drop(WRITE_ID)


def _build_summary(
    event_totals: DataFrame, events: DataFrame, organizers: DataFrame
) -> DataFrame:
    """Join the aggregate tables into one row per event, ranked by average rating.

    An id can have two versions while changes are still pending; the one that sorts highest is used.
    """

    def resolve_versions(versions: DataFrame) -> DataFrame:
        key_col, *value_cols, _ = versions.columns
        deduplicated = (
            versions.filter("copies > 0")
            .groupBy(key_col)
            .agg(F.max(F.struct(*value_cols)).alias("shown"))
        )
        return deduplicated.select(key_col, "shown.*")

    events_with_totals = resolve_versions(events).join(event_totals, "event_id", "left")
    summary = materialize(
        lookup_join(
            events_with_totals, resolve_versions(organizers), ["organizer_id"], "left"
        ).selectExpr(
            "event_id",
            "title",
            "name AS organizer_name",
            "int(coalesce(tickets, 0)) AS total_registrations",
            "int(coalesce(feedbacks, 0)) AS total_feedbacks",
            "int(points DIV if(ratings > 0, ratings, NULL)) AS average_rating",
        )
    )
    ranked = with_rank(summary, "average_rating", "rate_rank", band_width=1 << 16)
    return ranked.withColumn(
        "rate_rank", F.when(F.isnotnull("average_rating"), F.col("rate_rank"))
    )
