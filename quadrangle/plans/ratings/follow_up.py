"""Reports on suspicious, missing and negative feedback."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.campus import is_attended, is_valid_rating
from quadrangle.functions.numbers import exact_ratio
from quadrangle.functions.text import extract_words
from quadrangle.functions.times import midnight
from quadrangle.operators.joins import distinct_keys, lookup_join, filter_not_null
from quadrangle.operators.ordering import top_per_group
from quadrangle.plans.facts import EVENT_STUDENT_KEY, get_attendances
from quadrangle.sources.staged import Source, open_tables

_LOW_RATING_THRESHOLD = 2


def feedback_without_attendance(spark: SparkSession, source: Source) -> DataFrame:
    """Find feedback from students who had no ticket for the event, or did not attend."""
    tables = open_tables(spark, source)
    tickets = filter_not_null(tables["registration"], *EVENT_STUDENT_KEY)
    attendance_counts = tickets.groupBy(*EVENT_STUDENT_KEY).agg(
        F.count_if(is_attended()).alias("used")
    )
    reason = F.when(F.col("used").isNull(), "no_ticket").when(
        F.col("used") == 0, "not_attended"
    )
    return (
        lookup_join(
            filter_not_null(tables["feedback"], *EVENT_STUDENT_KEY),
            attendance_counts,
            EVENT_STUDENT_KEY,
            "left",
        )
        .select("feedback_id", *EVENT_STUDENT_KEY, "rating", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def feedback_reminders(
    spark: SparkSession, source: Source, *, ended_before: date = date(2025, 9, 1)
) -> DataFrame:
    """List students who attended finished events without rating them, with the count and latest such event."""
    tables = open_tables(spark, source)
    finished_events = tables["campus_event"].filter(
        F.col("scheduled_end") < midnight(ended_before)
    )
    rated = distinct_keys(tables["feedback"], *EVENT_STUDENT_KEY).withColumn(
        "rated", F.lit(True)
    )
    unrated = (
        get_attendances(tables)
        .join(rated, list(EVENT_STUDENT_KEY), "left")
        .filter(F.col("rated").isNull())
    )
    latest_end_then_min_id = F.struct("scheduled_end", F.bitwise_not("event_id"))
    pending_feedback = (
        lookup_join(unrated, finished_events, ["event_id"])
        .groupBy("student_id")
        .agg(
            F.count("*").alias("owed_events"),
            F.max_by("event_id", latest_end_then_min_id).alias("latest_event_id"),
        )
    )
    return (
        tables["student"]
        .select("student_id", "email")
        .join(pending_feedback, "student_id")
    )


def complaint_keywords(
    spark: SparkSession, source: Source, *, places: int = 10, min_comments: int = 5
) -> DataFrame:
    """Return each category's top words, ranked by the fraction of their comments rated 1 or 2."""
    tables = open_tables(spark, source)
    comments = filter_not_null(tables["feedback"], "comment").filter(is_valid_rating())
    n_comments = F.col("n_comments")
    low_comments = F.col("low_comments")
    candidates = (
        lookup_join(
            comments,
            filter_not_null(tables["campus_event"], "category_id"),
            ["event_id"],
        )
        .withColumn("word", F.explode(F.array_distinct(extract_words("comment"))))
        .groupBy("category_id", "word")
        .agg(
            F.count("*").alias("n_comments"),
            F.count_if(F.col("rating") <= _LOW_RATING_THRESHOLD).alias("low_comments"),
        )
        .filter((n_comments >= min_comments) & (low_comments > 0))
    )
    order_by = [exact_ratio(low_comments, n_comments).desc(), n_comments.desc(), "word"]
    return top_per_group(candidates, ["category_id"], order_by, places).select(
        "category_id", "place", "word", "n_comments", "low_comments"
    )
