"""The student profile report and the narrower reports derived from it."""

from pyspark.sql import DataFrame, SparkSession

from quadrangle.operators.joins import filter_not_null
from quadrangle.plans.reports import definitions
from quadrangle.sources.staged import Source, Tables, open_tables

_PROFILE_TABLES = ("student", "registration", "campus_event", "feedback")


def build_student_profiles(tables: Tables) -> DataFrame:
    """Build the ``student_profile`` DataFrame without registering a view."""
    inputs = {name: tables[name] for name in _PROFILE_TABLES}
    return inputs["student"].sparkSession.sql(definitions.STUDENT_PROFILE, **inputs)


def student_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return all students left-joined to their tickets, the ticketed events and their feedback on them.

    A student without tickets gets one row padded with nulls. Guest tickets and feedback without a
    ticket are excluded. The result is also registered as the temporary view ``student_profile``.
    """
    profile = build_student_profiles(open_tables(spark, source))
    profile.createOrReplaceTempView("student_profile")
    return profile


def student_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per student, using the profile's column names."""
    students = open_tables(spark, source)["student"]
    return students.withColumnsRenamed(
        {"name": "student_name", "email": "student_email"}
    )


def student_tickets(spark: SparkSession, source: Source) -> DataFrame:
    """Return all students left-joined to their tickets and the ticketed events, without feedback."""
    tables = open_tables(spark, source)
    inputs = {name: tables[name] for name in _PROFILE_TABLES}
    inputs["feedback"] = inputs["feedback"].filter("false")
    return build_student_profiles(inputs).drop(
        "feedback_id", "feedback_rating", "feedback_comment"
    )


def ticket_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the tickets of known students with the ticket holder's rating, if any."""
    profile = build_student_profiles(open_tables(spark, source))
    return filter_not_null(profile, "registration_id").select(
        "registration_id",
        "student_id",
        "event_id",
        "ticket_status",
        "feedback_id",
        "feedback_rating",
    )
