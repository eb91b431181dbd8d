"""Contact tracing through shared event attendance."""

from datetime import date
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.campus import is_attended
from quadrangle.functions.times import day_of, midnight
from quadrangle.operators.joins import distinct_keys, lookup_join, filter_not_null
from quadrangle.plans.facts import EVENT_STUDENT_KEY
from quadrangle.sources.scratch import Generations, materialize
from quadrangle.sources.staged import Source, open_tables


def attendance_contact_chains(
    spark: SparkSession,
    source: Source,
    *,
    first_date: date = date(2025, 2, 3),
    days: int = 28
) -> DataFrame:
    """Trace which students are reachable from one day's events through shared attendance.

    Day zero is the first date on or after ``first_date`` with an attended event. A chain starts at an
    event on that day and continues through strictly later events, within ``days`` days, each sharing
    an attendee with the previous one. Returns each reached student's minimum ``hops`` and
    ``first_contact``, their earliest event start time across all chains.

    The search alternates between events and students to avoid generating attendee pairs.
    """
    tables = open_tables(spark, source)
    attended_tickets = (
        filter_not_null(tables["registration"], *EVENT_STUDENT_KEY)
        .filter(is_attended())
        .select(*EVENT_STUDENT_KEY)
    )
    events = (
        tables["campus_event"]
        .filter(F.col("scheduled_start") >= midnight(first_date))
        .select("event_id", "scheduled_start")
    )
    event_day = F.unix_date(day_of("scheduled_start"))
    attended_events = events.join(
        distinct_keys(attended_tickets, "event_id"), "event_id"
    )
    day_zero = F.lit(attended_events.agg(F.min(event_day)).first()[0]).cast("int")

    events = events.filter(event_day.between(day_zero, day_zero + days - 1))
    attendances = materialize(
        lookup_join(attended_tickets, events, ["event_id"]).distinct()
    )
    seed_events = events.filter(event_day == day_zero).select(
        "event_id", F.lit(0).alias("hops")
    )
    with Generations() as scratch:
        reached = materialize(_expand_breadth_first(attendances, seed_events, scratch))
    return (
        lookup_join(attendances, reached, ["event_id"])
        .groupBy("student_id")
        .agg(
            F.min("hops").alias("hops"), F.min("scheduled_start").alias("first_contact")
        )
    )


def _expand_breadth_first(
    attendances: DataFrame, reached: DataFrame, scratch: Generations
) -> DataFrame:
    """Expand ``reached`` (``event_id, hops``) by breadth-first search until no new event is reachable."""
    for hops in count(1):
        frontier = reached.filter(F.col("hops") == hops - 1)
        frontier_students = (
            lookup_join(attendances, frontier, ["event_id"], "semi")
            .groupBy("student_id")
            .agg(F.min("scheduled_start").alias("since"))
        )
        next_events = (
            lookup_join(attendances, frontier_students, ["student_id"])
            .filter(F.col("scheduled_start") > F.col("since"))
            .select("event_id", F.lit(hops).alias("hops"))
        )
        min_hops_by_event = (
            reached.unionByName(next_events)
            .groupBy("event_id")
            .agg(F.min("hops").alias("hops"))
        )
        reached = scratch.advance("reached", min_hops_by_event)
        if reached.agg(F.max("hops")).first()[0] != hops:
            return reached
