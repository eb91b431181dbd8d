"""Student activity tracking over the insert feed. Lines are deduplicated, and late data is never dropped."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrangle.functions.times import MINUTES_PER_DAY, epoch_minute
from quadrangle.model.tables import CAMPUS_EVENT, FEEDBACK, REGISTRATION
from quadrangle.operators.joins import filter_not_null
from quadrangle.plans.facts import EVENT_STUDENT_KEY
from quadrangle.sources.feed import filter_lines_for_table, deduplicate_lines
from quadrangle.sources.scratch import temporary_copy
from quadrangle.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamJob
from quadrangle.streaming.sinks import AppendOnceTable, UpsertTable

_SESSION_GAP_MINUTES = 30
_FEEDBACK_WINDOW_MINUTES = 30 * MINUTES_PER_DAY


def stream_student_sessions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Sessionize each student's bookings, ratings and sign-ups, splitting on gaps longer than 30 minutes.

    The stream aggregates by student and 30-minute bucket, whose lines always belong to one session.
    Buckets are merged into sessions on read, so a late line can merge two sessions, and each student
    has at most 48 rows per day. Spark's session window would require dropping late lines.
    """
    job = StreamJob(spark, source, target, "student_sessions", pace)
    lines = (
        filter_not_null(job.read("intake_line"), "student_id", "submitted_at")
        .filter(F.col("target_table") != CAMPUS_EVENT.name)
        .select("line_id", "student_id", "submitted_at", "target_table")
    )
    time_bucket = F.floor(epoch_minute("submitted_at") / _SESSION_GAP_MINUTES).alias(
        "slot"
    )
    bucket_stats = (
        deduplicate_lines(lines)
        .groupBy("student_id", time_bucket)
        .agg(
            F.min("submitted_at").alias("first_at"),
            F.max("submitted_at").alias("last_at"),
            F.count("*").alias("n_lines"),
            F.count_if(F.col("target_table") == REGISTRATION.name).alias(
                "ticket_lines"
            ),
        )
    )
    buckets_sink = UpsertTable(
        job.files("half_hours"), bucket_stats.schema, ["student_id", "slot"]
    )
    job.run(bucket_stats, lambda batch_df, _: buckets_sink.upsert(batch_df))
    return _sessionize(buckets_sink.read())


def _sessionize(bucket_stats: DataFrame) -> DataFrame:
    student_window = Window.partitionBy("student_id").orderBy("slot")
    gap = F.col("first_at") - F.lag("last_at").over(student_window)
    return (
        bucket_stats.withColumn(
            "is_start", gap > timedelta(minutes=_SESSION_GAP_MINUTES)
        )
        .withColumn("session", F.count_if("is_start").over(student_window))
        .groupBy("student_id", "session")
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("ticket_lines").alias("ticket_lines"),
        )
        .drop("session")
    )


def stream_ticket_feedback(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Join each ticket line to the matching feedback lines submitted within the next 30 days.

    Either side may arrive first; the pair is appended by the micro-batch that contains the second.
    Earlier lines are buffered in a table rather than in join state, so only a new line's own and adjacent
    30-day periods are reread, and Spark can split the join if it is skewed on one student and event.
    """
    job = StreamJob(spark, source, target, "ticket_feedback", pace)
    lines = deduplicate_lines(
        filter_not_null(job.read("intake_line"), *EVENT_STUDENT_KEY, "submitted_at")
        .filter(F.col("target_table").isin(REGISTRATION.name, FEEDBACK.name))
        .select("line_id", "target_table", *EVENT_STUDENT_KEY, "submitted_at")
        .withColumn(
            "period", F.floor(epoch_minute("submitted_at") / _FEEDBACK_WINDOW_MINUTES)
        )
    )

    def with_batch_id(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.withColumn("arrival", F.lit(batch_id).cast("bigint"))

    history_sink = AppendOnceTable(
        job.files("lines"), with_batch_id(lines, 0).schema, ["period"]
    )
    pairs_sink = AppendOnceTable(
        job.files("pairs"), _join_ticket_feedback(lines, lines).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_copy(
            with_batch_id(batch_df, batch_id), reader=spark
        ) as new_lines:
            pairs_sink.append(
                _find_new_pairs(
                    new_lines, history_sink.read().filter(F.col("arrival") < batch_id)
                ),
                batch_id,
            )
            history_sink.append(new_lines, batch_id)

    job.run(lines, process_batch)
    return pairs_sink.read()


def _find_new_pairs(new_lines: DataFrame, previous_lines: DataFrame) -> DataFrame:
    """Return pairs with at least one new line. Only the batch's periods (about 12 per year) are collected."""
    periods = {
        period + offset
        for (period,) in new_lines.select("period").distinct().collect()
        for offset in (-1, 0, 1)
    }
    candidates = previous_lines.filter(F.col("period").isin(sorted(periods)))
    return _join_ticket_feedback(
        new_lines, candidates.unionByName(new_lines)
    ).unionByName(_join_ticket_feedback(candidates, new_lines))


def _join_ticket_feedback(
    ticket_side: DataFrame, feedback_side: DataFrame
) -> DataFrame:
    """Range-join tickets to feedback, with the 30-day period in the join key to avoid comparing distant timestamps."""
    period = F.col("period")
    tickets = filter_lines_for_table(ticket_side, REGISTRATION).select(
        *EVENT_STUDENT_KEY,
        period,
        F.col("line_id").alias("ticket_line_id"),
        F.col("submitted_at").alias("booked_at"),
    )
    ratings = filter_lines_for_table(feedback_side, FEEDBACK).select(
        *EVENT_STUDENT_KEY,
        F.explode(F.array(period - 1, period)).alias("period"),
        F.col("line_id").alias("feedback_line_id"),
        F.col("submitted_at").alias("rated_at"),
    )
    delay = F.col("rated_at") - F.col("booked_at")
    return (
        tickets.join(ratings, [*EVENT_STUDENT_KEY, "period"])
        .filter(
            delay.between(timedelta(0), timedelta(minutes=_FEEDBACK_WINDOW_MINUTES))
        )
        .select(
            "ticket_line_id",
            "feedback_line_id",
            *EVENT_STUDENT_KEY,
            "booked_at",
            "rated_at",
        )
    )
