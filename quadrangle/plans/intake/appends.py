"""Jobs that apply the insert feed to the stored tables.

In every job, redelivered lines are deduplicated and one invalid line rejects its whole batch. Accepted
lines get consecutive keys ordered by ``batch_id`` and ``line_id``, starting after the highest key so far. A
table missing from ``target`` is initialized from the staged one. A line's parents must be staged, and
also stored if their table exists in ``target``, so no job inserts orphans. Rejected lines go to the table's
quarantine, and the outcomes and reasons of all batches are recorded under ``<target>/intake_ledger``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.numbers import or_zero
from quadrangle.model.spec import TableSpec
from quadrangle.model.tables import (
    CAMPUS_EVENT,
    EVENT_VOLUNTEER,
    FEEDBACK,
    REGISTRATION,
    SURVEY_RESPONSE,
)
from quadrangle.operators.joins import union_all
from quadrangle.operators.parallel import map_concurrently
from quadrangle.plans.intake.batches import (
    get_appended_rows,
    apply_batches,
    ensure_stored,
)
from quadrangle.plans.integrity.audit import verify
from quadrangle.plans.loading.full_load import load_tables
from quadrangle.plans.loading.judging import map_parents_first
from quadrangle.plans.reports import publishing
from quadrangle.plans.reports.computed import with_duration
from quadrangle.sources.feed import FEED_TARGETS
from quadrangle.sources.scratch import materialize
from quadrangle.sources.staged import Source, Tables, open_tables
from quadrangle.sources.warehouse import Warehouse


def _append(
    spark: SparkSession, source: Source, target: str | None, spec: TableSpec
) -> DataFrame:
    warehouse = Warehouse(spark, target)
    apply_batches(warehouse, open_tables(spark, source), spec)
    return get_appended_rows(warehouse, spec)


def append_registration_batches(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert ticket batches, and return the new tickets.

    An omitted date, status or price defaults to the received date, ``Pending`` or 0.00 respectively.
    """
    return _append(spark, source, target, REGISTRATION)


def append_event_batches(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert batches of new events, and return the new events with their duration."""
    return with_duration(_append(spark, source, target, CAMPUS_EVENT))


def append_feedback_batches(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert feedback batches, enforcing unique (event, student) pairs, and return the new rows.

    A batch is also rejected if it contains a duplicate pair, or a pair that is already stored
    or in an earlier accepted batch. Pairs seen only in rejected batches do not cause conflicts.
    """
    return _append(spark, source, target, FEEDBACK)


def append_volunteer_batches(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert volunteer batches, enforcing unique (event, student) pairs."""
    return _append(spark, source, target, EVENT_VOLUNTEER)


def append_survey_batches(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert batches of survey responses, and return the new rows. Answers need not be valid JSON."""
    return _append(spark, source, target, SURVEY_RESPONSE)


def resume_intake_after_stop(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    through_batch: int | None = None,
) -> DataFrame:
    """Start or resume applying the whole feed to its five tables, and return the ledger.

    Any number of restarts on the same ``target`` produces the same tables and ledger as a single
    uninterrupted run. Batches after ``through_batch`` are left for a later run.
    """
    staged = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    ledgers = map_concurrently(
        spark,
        lambda spec: apply_batches(warehouse, staged, spec, through_batch),
        FEED_TARGETS,
    )
    return union_all(ledgers).drop("reason")


def load_and_apply_feed(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    reload: bool = True,
) -> DataFrame:
    """Load all tables, then insert the feed's batches, validating keys against the stored tables.

    If ``reload`` is false, the feed is applied to the existing tables in ``target``, skipping batches already
    applied since they were loaded. New events are inserted first so other lines can reference them. An otherwise
    valid batch whose parent is not stored is ``orphaned``. The tables are audited afterwards. Returns the ledger.
    """
    staged = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    if reload:
        load_tables(staged, warehouse)
    ledger = apply_feed(warehouse, staged)
    verify(spark, warehouse)
    return ledger


def apply_feed(warehouse: Warehouse, staged: Tables) -> DataFrame:
    """Insert unprocessed batches into a loaded warehouse, validating against its keys, and return the ledger."""

    def apply_to_table(spec: TableSpec) -> DataFrame:
        if spec.name not in warehouse:
            raise ValueError(
                f"{warehouse.root} lacks {spec.name}; run a full load first"
            )
        return apply_batches(warehouse, staged, spec, stored_parents=True)

    return union_all(
        map_parents_first(warehouse.spark, FEED_TARGETS, apply_to_table)
    ).drop("reason")


def event_totals_after_append(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert ticket batches, and return each event's published registration total before and after."""
    staged = open_tables(spark, source)
    warehouse = _prepare_warehouse(
        spark, staged, target, "campus_event", "registration"
    )
    view = publishing.publish_computed_columns(warehouse)

    def read_totals(alias: str) -> DataFrame:
        return spark.table(view).select(
            "event_id", F.col("total_registrations").alias(alias)
        )

    before = materialize(read_totals("total_before"))
    apply_batches(warehouse, staged, REGISTRATION)
    return before.join(read_totals("total_after"), "event_id")


def event_ranking_after_append(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert feedback batches, and return each event's published average rating and rank before and after."""
    staged = open_tables(spark, source)
    warehouse = _prepare_warehouse(
        spark, staged, target, "campus_event", "organizer", "feedback"
    )
    view = publishing.publish_event_ranking(warehouse)

    def read_ranking(suffix: str) -> DataFrame:
        return spark.table(view).select(
            F.col("Event_id").alias("event_id"),
            F.col("AverageRating").alias(f"average_{suffix}"),
            F.col("RateRank").alias(f"rank_{suffix}"),
            F.col("TotalFeedbacks").cast("bigint").alias(f"feedbacks_{suffix}"),
        )

    before = materialize(read_ranking("before"))
    apply_batches(warehouse, staged, FEEDBACK)
    return (
        before.join(read_ranking("after"), "event_id", "right")
        .withColumn(
            "new_feedbacks", F.col("feedbacks_after") - or_zero("feedbacks_before")
        )
        .drop("feedbacks_before", "feedbacks_after")
    )


def _prepare_warehouse(
    spark: SparkSession, staged: Tables, target: str | None, *table_names: str
) -> Warehouse:
    warehouse = Warehouse(spark, target)
    map_concurrently(
        spark, lambda name: ensure_stored(warehouse, staged, name), table_names
    )
    return warehouse
