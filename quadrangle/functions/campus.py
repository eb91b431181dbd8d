"""Business definitions for tickets, ratings and events, shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadrangle.functions.text import (
    normalize_email,
    normalize_label_sql,
    sql_string_literals,
)
from quadrangle.functions.times import day_of, minutes_between
from quadrangle.model.tables import HIGHEST_RATING, LOWEST_RATING


def has_status(*statuses: str) -> Column:
    return F.expr(
        f"{normalize_label_sql('ticket_status')} IN ({sql_string_literals(*statuses).lower()})"
    )


def is_attended() -> Column:
    return has_status("Attended")


def is_active() -> Column:
    """Check whether the ticket counts towards seat capacity."""
    return has_status("Pending", "Confirmed", "Attended")


def is_paid() -> Column:
    """Check whether the ticket's price has been charged."""
    return has_status("Confirmed", "Attended")


def amount_paid() -> Column:
    """Return the ticket's revenue, or null if it is unpaid, free or has a negative price."""
    return F.when((F.col("price") > 0) & is_paid(), F.col("price"))


def guest_email() -> Column:
    """Return the normalized email that identifies a ticket holder with no ``student_id``."""
    return F.when(F.col("student_id").isNull(), normalize_email("external_email"))


def days_booked_ahead() -> Column:
    """Return the days from registration to event start; negative if registered after the start date."""
    return F.datediff(day_of("scheduled_start"), "registration_date")


def is_valid_rating() -> Column:
    return F.col("rating").between(LOWEST_RATING, HIGHEST_RATING)


def ends_after_start() -> Column:
    return F.col("scheduled_end") > F.col("scheduled_start")


def duration_minutes() -> Column:
    return minutes_between("scheduled_start", "scheduled_end").alias("duration_minutes")
