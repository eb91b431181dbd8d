"""Intermediate tables shared by jobs across subject areas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.functions.campus import is_attended, is_valid_rating
from quadrangle.model.tables import TABLES
from quadrangle.operators.joins import distinct_keys, lookup_join, filter_not_null
from quadrangle.sources.staged import Tables

EVENT_STUDENT_KEY = ("event_id", "student_id")


def filter_known_parents(df: DataFrame, tables: Tables, *parents: str) -> DataFrame:
    """Keep the rows whose foreign keys exist in each of the given parent tables."""
    for parent in parents:
        key = TABLES[parent].identity
        df = lookup_join(
            filter_not_null(df, key), tables[parent].select(key), [key], "semi"
        )
    return df


def count_tickets(registration: DataFrame) -> DataFrame:
    """Count ``tickets`` per event id, including cancelled, guest and duplicate tickets."""
    return (
        filter_not_null(registration, "event_id")
        .groupBy("event_id")
        .agg(F.count("*").alias("tickets"))
    )


def daily_tickets(registration: DataFrame) -> DataFrame:
    """Count ``tickets`` per event id and date. Rows per event are bounded by the number of dates."""
    return (
        filter_not_null(registration, "event_id", "registration_date")
        .groupBy("event_id", "registration_date")
        .agg(F.count("*").alias("tickets"))
    )


def get_attendances(tables: Tables) -> DataFrame:
    """Return the distinct (event, student) pairs with an Attended ticket, without checking foreign keys."""
    return distinct_keys(
        tables["registration"].filter(is_attended()), *EVENT_STUDENT_KEY
    )


def get_first_ratings(tables: Tables) -> DataFrame:
    """Return the valid ``rating`` (1 to 5) with the lowest feedback id for each (event, student) pair."""
    return (
        filter_not_null(tables["feedback"], *EVENT_STUDENT_KEY)
        .filter(is_valid_rating())
        .groupBy(*EVENT_STUDENT_KEY)
        .agg(F.min_by("rating", "feedback_id").alias("rating"))
    )


def get_event_capacities(tables: Tables) -> DataFrame:
    """Return ``event_id, capacity`` for events at a known venue with positive capacity."""
    venues = tables["venue"].filter(F.col("capacity") > 0)
    return lookup_join(tables["campus_event"], venues, ["venue_id"]).select(
        "event_id", "capacity"
    )
