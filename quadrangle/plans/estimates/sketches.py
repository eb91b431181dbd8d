"""Approximate aggregations using mergeable sketches, which shuffle a few kilobytes per group instead of its rows."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.campus import days_booked_ahead, guest_email
from quadrangle.operators.joins import lookup_join, filter_not_null
from quadrangle.sources.staged import Source, open_tables

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_LEAD_TIME_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
_ACTIVE_DAYS = 30


def approx_organizer_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct registrants per organizer, including both students and guests."""
    tables = open_tables(spark, source)
    # Email addresses always contain an @, so they cannot collide with a student id cast to string.
    person_key = F.coalesce(F.col("student_id").cast("string"), guest_email())
    tickets = tables["registration"].select("event_id", person_key.alias("person"))
    return (
        lookup_join(
            tickets,
            filter_not_null(tables["campus_event"], "organizer_id"),
            ["event_id"],
        )
        .groupBy("organizer_id")
        .agg(
            F.count("*").alias("tickets"),
            F.hll_sketch_estimate(F.hll_sketch_agg("person", _REGISTER_BITS)).alias(
                "approx_people"
            ),
        )
    )


def approx_rolling_active_students(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the rolling 30-day count of distinct registering students for each day with tickets.

    Tickets are scanned once to build a sketch per day; only the sketches are replicated across the window.
    """
    tickets = filter_not_null(
        open_tables(spark, source)["registration"], "student_id", "registration_date"
    )
    daily_sketches = tickets.groupBy("registration_date").agg(
        F.count("*").alias("tickets"),
        F.hll_sketch_agg("student_id", _REGISTER_BITS).alias("students"),
    )
    rolling_counts = (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(_ACTIVE_DAYS - 1)))
        )
        .groupBy(F.date_add("registration_date", "age").alias("registration_date"))
        .agg(
            F.sum(F.when(F.col("age") == 0, F.col("tickets"))).alias("tickets"),
            F.hll_sketch_estimate(F.hll_union_agg("students")).alias(
                f"approx_students_{_ACTIVE_DAYS}d"
            ),
        )
    )
    return filter_not_null(rolling_counts, "tickets")


def approx_lead_time_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper percentiles of booking lead time in days for each category."""
    tables = open_tables(spark, source)
    events = filter_not_null(tables["campus_event"], "category_id", "scheduled_start")
    probabilities = list(_LEAD_TIME_QUANTILES.values())
    summaries = (
        lookup_join(
            filter_not_null(tables["registration"], "registration_date"),
            events,
            ["event_id"],
        )
        .groupBy("category_id")
        .agg(
            F.count("*").alias("tickets"),
            F.percentile_approx(
                days_booked_ahead(), probabilities, _QUANTILE_ACCURACY
            ).alias("days"),
        )
    )
    quantiles = (
        F.col("days")[index].alias(name)
        for index, name in enumerate(_LEAD_TIME_QUANTILES)
    )
    return summaries.select("category_id", "tickets", *quantiles)


def approx_popular_events(
    spark: SparkSession, source: Source, *, share: float = 0.002
) -> DataFrame:
    """Find the events with at least ``share`` of all tickets (heavy hitters), without counting every event.

    Every such event is returned, and no event below half that share is. The error of a frequent-items
    sketch with ``m`` counters is at most 3.5/m of all tickets, which here is under a fifth of ``share``.
    """
    tickets = filter_not_null(open_tables(spark, source)["registration"], "event_id")
    top_k = math.ceil(2 / share)
    n_counters = math.ceil(20 / share)
    sketch = F.call_function(
        "approx_top_k", "event_id", F.lit(top_k), F.lit(n_counters)
    )
    return (
        tickets.agg(F.count("*").alias("overall"), sketch.alias("frequent"))
        .select("overall", F.inline("frequent").alias("event_id", "approx_tickets"))
        .filter(F.col("approx_tickets") >= 0.75 * share * F.col("overall"))
        .drop("overall")
    )
