"""Event columns computed at read time: duration and total registrations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.campus import duration_minutes
from quadrangle.functions.numbers import or_zero
from quadrangle.operators.joins import union_all
from quadrangle.operators.ordering import with_rank
from quadrangle.plans.facts import count_tickets
from quadrangle.plans.reports import definitions
from quadrangle.sources.staged import Source, open_tables


def with_duration(events: DataFrame) -> DataFrame:
    """Add or replace the ``duration_minutes`` column."""
    return events.withColumn("duration_minutes", duration_minutes())


def with_total_registrations(events: DataFrame, counts: DataFrame) -> DataFrame:
    """Add or replace the ``total_registrations`` column using the output of ``count_tickets``."""
    counts = counts.select("event_id", F.col("tickets").cast("int").alias("_tickets"))
    events_with_counts = events.join(counts, "event_id", "left").select(
        *events.columns, "_tickets"
    )
    return events_with_counts.withColumn(
        "total_registrations", or_zero("_tickets")
    ).drop("_tickets")


def define_total_registrations(registration: DataFrame) -> None:
    """Create or replace the temporary SQL function ``fn_TotalRegistrations`` over ``registration``."""
    view_name = "total_registrations_tickets"
    registration.select("event_id").createOrReplaceTempView(view_name)
    body = definitions.TOTAL_REGISTRATIONS_FUNCTION.format(registration=view_name)
    registration.sparkSession.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION fn_TotalRegistrations {body}"
    )


def event_list(spark: SparkSession, source: Source) -> DataFrame:
    """Read the event table's stored columns with their declared types."""
    return open_tables(spark, source)["campus_event"]


def event_computed_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Read every event with its duration in minutes and its total registrations."""
    tables = open_tables(spark, source)
    events = with_duration(tables["campus_event"])
    return with_total_registrations(events, count_tickets(tables["registration"]))


def event_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Return each event's start and end times and the number of minute boundaries between them."""
    events = open_tables(spark, source)["campus_event"]
    return with_duration(events.select("event_id", "scheduled_start", "scheduled_end"))


def ticket_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count tickets per referenced event id, including ids missing from the event table."""
    return count_tickets(open_tables(spark, source)["registration"])


def event_ticket_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each event's total registrations, or 0 if it has no tickets."""
    tables = open_tables(spark, source)
    events = tables["campus_event"].select("event_id")
    return with_total_registrations(events, count_tickets(tables["registration"]))


def event_popularity_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all events by total registrations; ties share a rank and leave gaps."""
    totals = event_ticket_totals(spark, source)
    return with_rank(
        totals, "total_registrations", "popularity_rank", band_width=65_536
    )


def total_registrations_function(spark: SparkSession, source: Source) -> DataFrame:
    """Define ``fn_TotalRegistrations`` and call it for null and for every event id in use.

    The count is 0 for an id without tickets, and for null even if some tickets have a null ``event_id``.
    """
    tables = open_tables(spark, source)
    define_total_registrations(tables["registration"])
    event_id_dfs = [
        tables[name].select("event_id")
        for name in ("campus_event", "registration", "feedback")
    ]
    null_id = spark.sql("SELECT CAST(NULL AS BIGINT) AS event_id")
    event_ids = union_all([*event_id_dfs, null_id]).distinct()
    return event_ids.selectExpr(
        "event_id", "fn_TotalRegistrations(event_id) AS total_registrations"
    )


def events_without_tickets(spark: SparkSession, source: Source) -> DataFrame:
    """List events with no registrations, using ``fn_TotalRegistrations`` as a filter."""
    tables = open_tables(spark, source)
    define_total_registrations(tables["registration"])
    unbooked_events = tables["campus_event"].filter(
        "fn_TotalRegistrations(event_id) = 0"
    )
    return unbooked_events.select(
        "event_id", "title", "organizer_id", "scheduled_start"
    )
