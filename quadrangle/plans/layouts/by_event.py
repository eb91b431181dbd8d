"""Tickets clustered by event, so that a single-event lookup scans only a small fraction of the data.

Tickets are range-partitioned and sorted by event; a large event can span several ranges. Data skipping works at two
levels: a min/max index of event ids prunes partitions, and Parquet statistics prune row groups within them.
Deltas are also sorted by event, so row group pruning applies to them too.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrangle.model.tables import REGISTRATION
from quadrangle.operators.deltas import SIGN, apply_delta_by_key
from quadrangle.operators.joins import filter_not_null, union_all
from quadrangle.plans.layouts.following import (
    REWRITE_THRESHOLD,
    Layout,
    sync_to_next_snapshot,
)
from quadrangle.plans.tickets.listings import get_event_tickets
from quadrangle.sources.key_ranges import (
    KEY_RANGE,
    partition_by_key_range,
    compute_task_count,
)
from quadrangle.sources.staged import Source, open_tables
from quadrangle.sources.versioned import VersionedTable
from quadrangle.sources.warehouse import Change, Warehouse

ROWS_PER_GROUP = 16_384

_SORT_ORDER = ("event_id", "registration_id")

_NET_REGISTRATIONS_FUNCTION = f"""
    (wanted_event_id BIGINT) RETURNS INT
    COMMENT 'The number of tickets of an event, whatever their status; 0 for a null id'
    RETURN SELECT CAST(coalesce(sum({SIGN}), 0) AS INT) FROM ticket_signs_by_event WHERE event_id = wanted_event_id
"""


def cluster_tickets_by_event(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rows_per_group: int = ROWS_PER_GROUP,
) -> DataFrame:
    """Write the tickets clustered by event, and report each event's lookup cost from the written files.

    Returns, per event id, the number of ``tickets``, the ``files`` and ``row_groups`` a lookup must scan, the
    ``rows_read`` from them, and their ``byte_share`` of all stored bytes, assuming equal row sizes within a file.
    """
    layout = ClusteredTickets(Warehouse(spark, target))
    layout.write(open_tables(spark, source)["registration"], rows_per_group)
    return layout.lookup_costs()


def refresh_clustered_tickets(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rewrite_above: float = REWRITE_THRESHOLD,
) -> DataFrame:
    """Apply the next snapshot, refresh the clustered copy incrementally, and return all its tickets.

    An empty ``target`` is first loaded from ``source`` and clustered. The result matches the warehouse table.
    """
    layout = ClusteredTickets(Warehouse(spark, target))
    sync_to_next_snapshot(layout, open_tables(spark, source), rewrite_above)
    return layout.tickets()


class ClusteredTickets(Layout):
    """The clustered copy under ``<root>/by_event``."""

    folder = "by_event"
    copied = ("registration",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._tickets, self._index = self._files("registration"), self._files("index")

    def write(
        self, tickets: DataFrame, rows_per_group: int = ROWS_PER_GROUP, **notes: Any
    ) -> None:
        """Overwrite the copy and its index in one commit. Smaller row groups mean cheaper lookups but larger footers."""
        txn = Change(self.warehouse)
        notes = notes | {"rows_per_group": rows_per_group}
        written = self._record_sorted(
            txn, self._tickets, tickets.select(REGISTRATION.columns), notes
        )
        index = written.groupBy(
            KEY_RANGE, "_metadata.file_name", "_metadata.file_size"
        ).agg(
            F.min("event_id").alias("first_event"),
            F.max("event_id").alias("last_event"),
            F.count("*").alias("n_rows"),
        )
        txn.record(self._index, index)
        txn.commit()

    def tickets(self) -> DataFrame:
        """Return all tickets as of the last ``write`` or ``catch_up``."""
        base = self._rows().select(REGISTRATION.columns)
        delta = self.changes("registration")
        return (
            base
            if delta is None
            else apply_delta_by_key(base, delta, REGISTRATION.primary_key)
        )

    def tickets_of(self, event_id: int | None) -> DataFrame:
        """Return all tickets for one event. A null id matches nothing."""
        matching_files = self._index.read().filter(
            F.lit(event_id).between(F.col("first_event"), F.col("last_event"))
        )
        first_range, last_range = matching_files.agg(
            F.min(KEY_RANGE), F.max(KEY_RANGE)
        ).first()
        candidates = self._rows().filter(
            F.col(KEY_RANGE).between(first_range, last_range)
        )
        base = get_event_tickets(candidates, event_id).select(REGISTRATION.columns)
        delta = self.changes("registration")
        if (
            delta is None
            or (
                event_delta := delta.filter(F.col("event_id") == F.lit(event_id))
            ).isEmpty()
        ):
            return base
        return apply_delta_by_key(base, event_delta, REGISTRATION.primary_key)

    def define_total_registrations(self) -> None:
        """Register the temporary SQL function ``fn_TotalRegistrations`` over the current version of this copy.

        A constant id enables row group pruning. The delta is applied by summing its signs, which avoids a join.
        """
        signed_dfs = (
            self._rows().withColumn(SIGN, F.lit(1)),
            self.changes("registration"),
        )
        signs = union_all(
            df.select("event_id", SIGN) for df in signed_dfs if df is not None
        )
        signs.createOrReplaceTempView("ticket_signs_by_event")
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION fn_TotalRegistrations {_NET_REGISTRATIONS_FUNCTION}"
        )

    def lookup_costs(self) -> DataFrame:
        """Return the per-event lookup costs described in ``cluster_tickets_by_event``, as of the last full write."""
        index = self._index.read()
        file_key = [KEY_RANGE, "file_name"]
        total_bytes = index.agg(F.sum("file_size")).first()[0]
        row_group = F.expr(
            f"_metadata.row_index DIV {self._tickets.notes()['rows_per_group']} AS row_group"
        )
        ticket_counts = (
            self._rows()
            .groupBy(KEY_RANGE, "_metadata.file_name", row_group, "event_id")
            .count()
        )
        group_stats = ticket_counts.withColumn(
            "group_rows",
            F.sum("count").over(Window.partitionBy(*file_key, "row_group")),
        )
        group_bytes = F.col("group_rows") / F.col("n_rows") * F.col("file_size")
        return (
            filter_not_null(group_stats.join(index, file_key), "event_id")
            .groupBy("event_id")
            .agg(
                F.sum("count").alias("tickets"),
                F.count_distinct(*file_key).alias("files"),
                F.count("*").alias("row_groups"),
                F.sum("group_rows").alias("rows_read"),
                (F.sum(group_bytes) / F.lit(total_bytes)).alias("byte_share"),
            )
        )

    def _rewrite(self, notes: Mapping[str, Any]) -> None:
        self.write(
            self.warehouse["registration"],
            self._progress().get("rows_per_group", ROWS_PER_GROUP),
            **notes,
        )

    def _keep(
        self, txn: Change, net_deltas: Mapping[str, DataFrame], notes: Mapping[str, Any]
    ) -> None:
        self._record_sorted(
            txn, self._files("registration_changes"), net_deltas["registration"], notes
        )

    def _record_sorted(
        self,
        txn: Change,
        table: VersionedTable,
        df: DataFrame,
        notes: Mapping[str, Any],
    ) -> DataFrame:
        n_rows = df.count()
        # Use at least one range per core and at least two overall, since a single range would be left unsorted.
        n_ranges = max(
            self.warehouse.ranges_for(n_rows),
            self.spark.sparkContext.defaultParallelism,
            2,
        )
        partitioned = partition_by_key_range(
            df,
            _SORT_ORDER,
            n_ranges,
            files_per_range=compute_task_count(n_rows / n_ranges),
        )
        writer = partitioned.write.partitionBy(KEY_RANGE).option(
            "parquet.block.row.count.limit", notes["rows_per_group"]
        )
        return txn.record(table, partitioned, write=writer.parquet, notes=notes)

    def _rows(self) -> DataFrame:
        return self._tickets.read(f"{REGISTRATION.ddl}, {KEY_RANGE} int")
