"""Venue occupancy reports. Events are treated as half-open intervals: [start, end)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrangle.functions.campus import ends_after_start
from quadrangle.functions.times import (
    MINUTES_PER_DAY,
    epoch_minute,
    month_start,
    months_apart,
)
from quadrangle.operators.intervals import find_overlapping_pairs
from quadrangle.operators.joins import filter_not_null
from quadrangle.plans.facts import filter_known_parents
from quadrangle.sources.staged import Source, open_tables


def venue_double_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of overlapping events at the same venue."""
    bookings = filter_not_null(
        open_tables(spark, source)["campus_event"], "venue_id"
    ).filter(ends_after_start())
    pairs = find_overlapping_pairs(
        bookings, "venue_id", "event_id", "scheduled_start", "scheduled_end"
    )
    return pairs.select(
        "event_id", "other_event_id", "venue_id", "overlap_start", "overlap_end"
    )


def venue_monthly_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each known venue's booked and busy minutes per calendar month.

    Booked minutes sum all event durations; busy minutes count overlapping time once. Timestamps are
    truncated to the minute, and events spanning multiple months are split at month boundaries.
    """
    tables = open_tables(spark, source)
    intervals = filter_known_parents(
        tables["campus_event"].filter(ends_after_start()), tables, "venue"
    ).select(
        "venue_id",
        epoch_minute("scheduled_start").alias("since"),
        epoch_minute("scheduled_end").alias("until"),
        month_start("scheduled_start").alias("first_month"),
        month_start("scheduled_end").alias("last_month"),
    )

    month_offsets = F.sequence(F.lit(0), months_apart("first_month", "last_month"))
    month = F.add_months("first_month", F.col("offset"))
    monthly_intervals = (
        intervals.withColumn("offset", F.explode(month_offsets))
        .select(
            "venue_id",
            month.alias("month_start"),
            F.greatest("since", _first_minute(month)).alias("since"),
            F.least("until", _first_minute(F.add_months(month, 1))).alias("until"),
        )
        .filter(F.col("until") > F.col("since"))
    )

    # Pre-aggregate by start minute to keep each window partition below 45,000 rows, however busy a venue is.
    totals_by_start = monthly_intervals.groupBy("venue_id", "month_start", "since").agg(
        F.count("*").alias("n_events"),
        F.sum(F.col("until") - F.col("since")).alias("booked_minutes"),
        F.max("until").alias("until"),
    )
    month_window = Window.partitionBy("venue_id", "month_start").orderBy("since")
    max_prior_end = F.max("until").over(
        month_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    incremental_minutes = F.greatest(
        F.col("until") - F.greatest("since", max_prior_end), F.lit(0)
    )
    return (
        totals_by_start.withColumn("busy_minutes", incremental_minutes)
        .groupBy("venue_id", "month_start")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_events", "booked_minutes", "busy_minutes")
            )
        )
    )


def _first_minute(day: Column) -> Column:
    return F.unix_date(day).cast("bigint") * MINUTES_PER_DAY
