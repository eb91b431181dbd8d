"""Streaming validation and monitoring of the insert feed. Duplicates are dropped however late they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.campus import is_valid_rating
from quadrangle.functions.times import hour_start
from quadrangle.model.tables import FEEDBACK, REGISTRATION
from quadrangle.operators.bloom import apply_bloom_filter
from quadrangle.operators.joins import distinct_keys, lookup_join, filter_not_null
from quadrangle.plans.facts import EVENT_STUDENT_KEY
from quadrangle.plans.intake.lines import cell_value, validate_lines
from quadrangle.sources.feed import (
    get_distinct_lines,
    filter_lines_for_table,
    deduplicate_lines,
)
from quadrangle.sources.scratch import temporary_copy
from quadrangle.sources.staged import Tables
from quadrangle.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamJob
from quadrangle.streaming.sinks import AppendOnceTable, UpsertTable


def stream_registration_intake(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Validate each incoming registration line independently and return every line's outcome.

    Lines are written exactly once to ``tickets``, partitioned by outcome. ``accepted`` holds the valid
    tickets. The four error partitions form the quarantine, which retains the raw cells and rejection reason.
    """
    job = StreamJob(spark, source, target, "registration_intake", pace)
    lines = get_distinct_lines(job.read("intake_line"), REGISTRATION)
    tickets_sink = AppendOnceTable(
        job.files("tickets"),
        _validate_registrations(lines, job.staged).schema,
        ["outcome"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Run the joins in the caller's session, because the streaming session cannot split skewed event partitions.
        with temporary_copy(batch_df, reader=spark) as new_lines:
            tickets_sink.append(
                _validate_registrations(new_lines, job.staged), batch_id
            )

    job.run(lines, process_batch)
    return tickets_sink.read().select(
        "line_id",
        "outcome",
        *EVENT_STUDENT_KEY,
        "registration_date",
        "ticket_status",
        "price",
    )


def _validate_registrations(lines: DataFrame, parent_tables: Tables) -> DataFrame:
    is_accepted = F.col("fault").isNull()
    return validate_lines(lines, REGISTRATION, parent_tables).select(
        "line_id",
        *EVENT_STUDENT_KEY,
        *(
            F.when(is_accepted, F.col(field.name)).alias(field.name)
            for field in REGISTRATION.value_fields
        ),
        F.when(~is_accepted, F.col("cells")).alias("cells"),
        "reason",
        F.coalesce("fault", F.lit("accepted")).alias("outcome"),
    )


def stream_one_feedback(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Keep the earliest submitted rating per student and event, regardless of arrival order.

    Keys already in the feedback table are skipped. ``attempts`` counts the valid lines per key.
    """
    job = StreamJob(spark, source, target, "one_feedback", pace)
    lines = filter_not_null(
        filter_lines_for_table(job.read("intake_line"), FEEDBACK), *EVENT_STUDENT_KEY
    )
    attempts = lines.select(
        "line_id",
        "submitted_at",
        *EVENT_STUDENT_KEY,
        cell_value(FEEDBACK.field("rating")),
    )
    sort_key = F.struct(F.isnull("submitted_at"), "submitted_at", "line_id", "rating")
    earliest_ratings = (
        deduplicate_lines(attempts.filter(is_valid_rating()))
        .groupBy(*EVENT_STUDENT_KEY)
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("attempts"))
        .select(*EVENT_STUDENT_KEY, "first.line_id", "first.rating", "attempts")
    )
    ratings_sink = UpsertTable(
        job.files("ratings"), earliest_ratings.schema, EVENT_STUDENT_KEY
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Bloom-filter the feedback table on the batch's keys to avoid shuffling the whole table for each batch.
        with temporary_copy(batch_df, reader=spark) as updates:
            existing_feedback = apply_bloom_filter(
                job.staged["feedback"], updates, EVENT_STUDENT_KEY
            )
            ratings_sink.upsert(
                lookup_join(
                    updates,
                    distinct_keys(existing_feedback, *EVENT_STUDENT_KEY),
                    EVENT_STUDENT_KEY,
                    "anti",
                )
            )

    job.run(earliest_ratings, process_batch)
    return ratings_sink.read()


def stream_intake_hourly(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Count all feed lines, and those received over an hour late, per target table and submission hour.

    A late line updates the stored aggregate for its submission hour.
    """
    job = StreamJob(spark, source, target, "intake_hourly", pace)
    lines = job.read("intake_line").select(
        "line_id", "target_table", "submitted_at", "received_at"
    )
    is_late = F.col("received_at") > F.col("submitted_at") + F.expr("INTERVAL 1 HOUR")
    hourly_stats = (
        deduplicate_lines(filter_not_null(lines, "submitted_at"))
        .groupBy("target_table", hour_start("submitted_at").alias("hour_start"))
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_late).alias("late_lines"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    hourly_sink = UpsertTable(
        job.files("hours"), hourly_stats.schema, ["target_table", "hour_start"]
    )
    job.run(hourly_stats, lambda batch_df, _: hourly_sink.upsert(batch_df))
    return hourly_sink.read()
