"""Audience composition and retention reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrangle.functions.text import empty_to_null, normalize_text
from quadrangle.functions.times import month_start, months_apart
from quadrangle.operators.joins import lookup_join, filter_not_null, with_group_totals
from quadrangle.plans.facts import get_attendances
from quadrangle.sources.scratch import materialize_with_metrics
from quadrangle.sources.staged import Source, open_tables


def returning_audience(spark: SparkSession, source: Source) -> DataFrame:
    """Count each event's new and returning attendees, based on prior attendance at its organizer's events."""
    tables = open_tables(spark, source)
    events = filter_not_null(tables["campus_event"], "organizer_id", "scheduled_start")
    visits = with_group_totals(
        lookup_join(get_attendances(tables), events, ["event_id"]),
        ["student_id", "organizer_id"],
        first_visit=F.min("scheduled_start"),
    )
    is_new = F.col("scheduled_start") == F.col("first_visit")
    return visits.groupBy("event_id", "organizer_id").agg(
        F.count("*").alias("attendees"),
        F.count_if(is_new).alias("new_attendees"),
        F.count_if(~is_new).alias("returning_attendees"),
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for student cohorts defined by first registration month."""
    tickets = filter_not_null(
        open_tables(spark, source)["registration"], "student_id", "registration_date"
    )
    # Each student's set holds distinct months rather than tickets, and is partially aggregated before the shuffle.
    active_months = F.collect_set(month_start("registration_date")).alias("months")
    return (
        tickets.groupBy("student_id")
        .agg(active_months)
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
        .groupBy(
            "cohort_month", months_apart("cohort_month", "month").alias("months_since")
        )
        .agg(F.count("*").alias("active_students"))
        .withColumn(
            "cohort_size",
            F.max("active_students").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_students") / F.col("cohort_size"))
    )


def major_category_affinity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each major's affinity for each event category, relative to all students.

    ``lift`` is the category's share of the major's attendances divided by its share of all attendances.
    Students without a major form one group.
    """
    tables = open_tables(spark, source)
    majors = tables["student"].select(
        "student_id", empty_to_null(normalize_text("major")).alias("major")
    )
    visits = lookup_join(
        get_attendances(tables),
        filter_not_null(tables["campus_event"], "category_id"),
        ["event_id"],
    )
    total = F.sum("attendances")
    counts, metrics = materialize_with_metrics(
        lookup_join(visits, majors, ["student_id"])
        .groupBy("major", "category_id")
        .agg(F.count("*").alias("attendances")),
        overall=total,
    )
    category_totals = counts.groupBy("category_id").agg(total.alias("of_category"))
    with_totals = lookup_join(
        with_group_totals(counts, ["major"], of_major=total),
        category_totals,
        ["category_id"],
    )
    major_share = F.col("attendances") / F.col("of_major")
    overall_share = F.col("of_category") / F.lit(metrics["overall"])
    return with_totals.select(
        *counts.columns, (major_share / overall_share).alias("lift")
    )
