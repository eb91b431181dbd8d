"""Lists of individual tickets that need attention."""

from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.campus import guest_email, is_active
from quadrangle.functions.text import normalize_email
from quadrangle.operators.joins import lookup_join, filter_not_null
from quadrangle.operators.ordering import number_rows_per_group
from quadrangle.plans.facts import count_tickets, get_event_capacities
from quadrangle.sources.staged import Source, open_tables


class EventSelector(Enum):
    """A rule for selecting an event from the data instead of by id."""

    BUSIEST = "busiest"


def get_event_tickets(registration: DataFrame, event_id: int | None) -> DataFrame:
    """Return all tickets for one event. A null id matches nothing, not even tickets with a null ``event_id``."""
    return registration.filter(F.col("event_id") == F.lit(event_id))


def filter_by_event(
    spark: SparkSession,
    source: Source,
    *,
    event_id: int | EventSelector | None = EventSelector.BUSIEST
) -> DataFrame:
    """List all tickets for one event, by default the one with the most tickets. A null id returns no rows."""
    registration = open_tables(spark, source)["registration"]
    if event_id is EventSelector.BUSIEST:
        busiest_event = (
            count_tickets(registration).orderBy(F.desc("tickets"), "event_id").first()
        )
        event_id = busiest_event["event_id"] if busiest_event else None
    return get_event_tickets(registration, event_id)


def event_waitlist(spark: SparkSession, source: Source) -> DataFrame:
    """Rank active tickets in registration order and return those that exceed the venue's capacity.

    Tickets are ordered by date (nulls last), then by id. Only oversold events are sorted.
    """
    tables = open_tables(spark, source)
    active_tickets = tables["registration"].filter(is_active())
    oversold_events = (
        get_event_capacities(tables)
        .join(count_tickets(active_tickets), "event_id")
        .filter(F.col("tickets") > F.col("capacity"))
    )
    candidates = lookup_join(active_tickets, oversold_events, ["event_id"]).select(
        "registration_id", "event_id", "capacity", "registration_date"
    )
    order_by = [F.asc_nulls_last("registration_date"), "registration_id"]
    return (
        number_rows_per_group(candidates, ["event_id"], order_by, "seat")
        .withColumn("waitlist_position", F.col("seat") - F.col("capacity"))
        .filter(F.col("waitlist_position") > 0)
        .drop("registration_date", "seat")
    )


def duplicate_tickets(spark: SparkSession, source: Source) -> DataFrame:
    """Find active tickets that duplicate an earlier ticket for the same person and event.

    A person is identified by student id, or by email address for guests. The original is the ticket
    with the earliest date (nulls last), with ties broken by the smallest id.
    """
    dedup_keys = ["event_id", "student_id", "guest"]
    tickets = (
        filter_not_null(open_tables(spark, source)["registration"], "event_id")
        .withColumn("guest", guest_email())
        .filter(
            is_active() & (F.col("student_id").isNotNull() | F.col("guest").isNotNull())
        )
    )
    sort_key = F.struct(
        F.isnull("registration_date"), "registration_date", "registration_id"
    )
    originals = (
        tickets.groupBy(dedup_keys)
        .agg(F.min(sort_key).alias("original"), F.count("*").alias("held"))
        .filter(F.col("held") > 1)
        .select(
            *dedup_keys,
            F.col("original.registration_id").alias("original_registration_id")
        )
    )
    return (
        lookup_join(tickets, originals, dedup_keys)
        .filter(F.col("registration_id") != F.col("original_registration_id"))
        .select("registration_id", "event_id", "price", "original_registration_id")
    )


def guest_student_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Find guest tickets booked with a student's email address, along with the smallest matching student id."""
    tables = open_tables(spark, source)
    students_by_email = (
        filter_not_null(
            tables["student"].withColumn("email", normalize_email("email")), "email"
        )
        .groupBy("email")
        .agg(
            F.min("student_id").alias("student_id"),
            F.count("*").alias("matching_students"),
        )
    )
    guest_tickets = (
        filter_not_null(tables["registration"], "external_email")
        .filter(F.col("student_id").isNull())
        .select("registration_id", "event_id", guest_email().alias("email"))
    )
    return lookup_join(guest_tickets, students_by_email, ["email"])
