"""Per-student engagement, transcript and schedule conflict reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.campus import (
    amount_paid,
    duration_minutes,
    ends_after_start,
    is_active,
    is_attended,
)
from quadrangle.functions.numbers import as_money, or_zero
from quadrangle.operators.intervals import find_overlapping_pairs
from quadrangle.operators.joins import (
    distinct_keys,
    lookup_join,
    filter_not_null,
    union_all,
)
from quadrangle.plans.facts import EVENT_STUDENT_KEY, get_attendances, get_first_ratings
from quadrangle.sources.staged import Source, open_tables


def student_engagement(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each student's tickets, attendance, spending, feedback, surveys and volunteering."""
    tables = open_tables(spark, source)
    registration = tables["registration"]
    ticket_stats = registration.groupBy("student_id").agg(
        F.count("*").alias("tickets"),
        F.max("registration_date").alias("last_registration"),
        F.sum(amount_paid()).alias("spent"),
    )
    # Union the inputs of the four distinct counts so that they share the same shuffles.
    metric_sources = {
        "events_attended": (registration.filter(is_attended()), "event_id"),
        "events_rated": (tables["feedback"], "event_id"),
        "surveys": (tables["survey_response"], "survey_id"),
        "events_volunteered": (tables["event_volunteer"], "event_id"),
    }
    activities = union_all(
        filter_not_null(df, "student_id", id_col).select(
            "student_id", F.lit(kind).alias("kind"), F.col(id_col).alias("item")
        )
        for kind, (df, id_col) in enumerate(metric_sources.values())
    )
    activity_counts = (
        activities.distinct()
        .groupBy("student_id")
        .agg(
            *(
                F.count_if(F.col("kind") == kind).alias(name)
                for kind, name in enumerate(metric_sources)
            )
        )
    )
    return (
        tables["student"]
        .join(ticket_stats, "student_id", "left")
        .join(activity_counts, "student_id", "left")
        .select(
            "student_id",
            or_zero("tickets"),
            "last_registration",
            or_zero("events_attended"),
            as_money("spent"),
            *map(or_zero, ("events_rated", "surveys", "events_volunteered")),
        )
    )


def student_transcript(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per student with their attended events and ratings in chronological order.

    Tickets and ratings are first deduplicated by student and event, so row size grows only with the
    number of distinct events the student attended.
    """
    tables = open_tables(spark, source)
    events = tables["campus_event"].filter(ends_after_start())
    events = events.select("event_id", "title", "scheduled_start", duration_minutes())
    visits = get_attendances(tables).join(
        get_first_ratings(tables), list(EVENT_STUDENT_KEY), "left"
    )
    entry = F.struct("event_id", "title", "duration_minutes", "rating").alias("entry")
    transcripts = (
        lookup_join(visits, events, ["event_id"])
        .groupBy("student_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("scheduled_start", entry))).alias(
                "timed"
            ),
            F.sum("duration_minutes").alias("total_minutes"),
        )
    )
    students = tables["student"].join(transcripts, "student_id", "left")
    return students.select(
        "student_id",
        F.col("name").alias("student_name"),
        F.coalesce("timed.entry", F.array()).alias("attended"),
        or_zero("total_minutes"),
    )


def student_schedule_clashes(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of overlapping events among each student's active tickets and volunteer shifts."""
    tables = open_tables(spark, source)
    commitments = union_all(
        [tables["registration"].filter(is_active()), tables["event_volunteer"]]
    )
    events = tables["campus_event"].filter(ends_after_start())
    schedules = lookup_join(
        distinct_keys(commitments, *EVENT_STUDENT_KEY), events, ["event_id"]
    )
    return find_overlapping_pairs(
        schedules, "student_id", "event_id", "scheduled_start", "scheduled_end"
    )
