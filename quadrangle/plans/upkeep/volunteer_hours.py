"""Upsert reported hours into the volunteer table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.model.tables import EVENT_VOLUNTEER
from quadrangle.operators.joins import filter_not_null, union_all
from quadrangle.plans.facts import EVENT_STUDENT_KEY, filter_known_parents
from quadrangle.plans.intake.batches import get_valid_parent_ids
from quadrangle.plans.intake.lines import cell_value
from quadrangle.sources.feed import filter_lines_for_table
from quadrangle.sources.staged import Source, open_tables
from quadrangle.sources.warehouse import Warehouse


def merge_volunteer_hours(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert the feed's latest submitted timesheet for each (event, student) key into the volunteer table.

    A timesheet is any volunteer line with a known event and student and parseable hours, regardless
    of batch. Duplicate staged keys are deduplicated to the row with the most hours, and existing
    roles are preserved. Returns every key with its hours, its action (``kept``, ``updated`` or
    ``inserted``) and the id of the line applied. Reapplying the same lines leaves the hours unchanged.
    If the table exists in ``target``, that copy is updated and its quarantine and ledger are preserved.
    """
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    contents = warehouse.contents(EVENT_VOLUNTEER.name, tables)
    existing = filter_not_null(
        contents.filter("rejection IS NULL"), *EVENT_STUDENT_KEY
    ).select(
        *EVENT_STUDENT_KEY,
        F.struct("hours_worked", "role", "line_id", "batch_id").alias("held"),
    )
    hours = cell_value(EVENT_VOLUNTEER.field("hours_worked"))
    parent_ids = get_valid_parent_ids(warehouse, tables, EVENT_VOLUNTEER)
    timesheets = (
        filter_known_parents(
            filter_lines_for_table(tables["intake_line"], EVENT_VOLUNTEER),
            parent_ids,
            *EVENT_VOLUNTEER.parents,
        )
        .select(
            *EVENT_STUDENT_KEY,
            F.struct("submitted_at", "line_id", hours).alias("timesheet"),
        )
        .filter(F.col("timesheet.hours_worked").isNotNull())
    )

    # Union both sides so the upsert is a single aggregation, which also collapses duplicates and hot keys.
    aggregated = (
        union_all([existing, timesheets])
        .groupBy(*EVENT_STUDENT_KEY)
        .agg(F.max("held").alias("held"), F.max("timesheet").alias("latest"))
    )
    merged = aggregated.select(
        *EVENT_STUDENT_KEY,
        F.coalesce("latest.hours_worked", "held.hours_worked").alias("hours_worked"),
        "held.role",
        "held.line_id",
        "held.batch_id",
        F.when(F.col("held").isNull(), "inserted")
        .when(F.col("latest").isNull(), "kept")
        .otherwise("updated")
        .alias("action"),
        F.col("latest.line_id").alias("timesheet"),
    )
    written = warehouse.rewrite(
        EVENT_VOLUNTEER.name,
        union_all([merged, filter_not_null(contents, "rejection")]),
    )
    return written.filter("rejection IS NULL").selectExpr(
        *EVENT_STUDENT_KEY, "hours_worked", "action", "timesheet AS line_id"
    )
