"""Suggest alternative venues for oversold or double-booked events.

Venues are ranked by capacity and grouped into a tree of blocks. A block contains an available venue if and only if,
among its free intervals starting at or before the event's start, the maximum end is at or after the event's end. This
is an as-of lookup of a running maximum. Each event descends the tree with a bounded number of lookups per level, so
the cost does not depend on how many venues it skips.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.campus import ends_after_start, is_active
from quadrangle.functions.numbers import or_zero
from quadrangle.functions.times import epoch_micros
from quadrangle.operators.joins import lookup_join, union_all
from quadrangle.operators.ordering import number_rows, with_running_max_asof
from quadrangle.plans.facts import count_tickets
from quadrangle.sources.scratch import materialize, materialize_with_count
from quadrangle.sources.staged import Source, Tables, open_tables

# Each block has 2^4 child blocks. Time is partitioned into bands of 2^38 microseconds (about three days).
_BLOCK_BITS = 4
_TIME_BAND_BITS = 38
_MAX_TIMESTAMP = (1 << 63) - 1


def suggest_free_venues(spark: SparkSession, source: Source) -> DataFrame:
    """Find the smallest available venue with enough capacity for each oversold or double-booked event.

    The venue must be free for the whole event and have a seat per active ticket. Ties are broken by lowest venue id,
    and the suggestion is null if no venue qualifies. Venues are not reserved, so several events may get the same one.
    """
    tables = open_tables(spark, source)
    eligible_venues = (
        tables["venue"].filter("capacity > 0").select("venue_id", "capacity")
    )
    venues, n_venues = materialize_with_count(
        number_rows(eligible_venues, ["capacity", "venue_id"], "rank", start=0)
    )
    bookings = materialize(_get_bookings(tables))
    boundaries = materialize(_compute_booking_boundaries(bookings, venues))

    flagged = lookup_join(bookings, boundaries, ["venue_id", "since"]).selectExpr(
        "event_id",
        "venue_id",
        "seats_needed",
        "coalesce(capacity > 0 AND seats_needed > capacity, false) AS oversold",
        "coalesce(n_starting > 1 OR busy_until > since OR next_start < until, false) AS double_booked",
        "since",
        "until",
    )
    to_move = materialize(flagged.filter("oversold OR double_booked")).withColumn(
        "at", -F.col("seats_needed")
    )
    venue_ranks = venues.selectExpr("-bigint(capacity) AS at", "-rank AS value")
    queries = with_running_max_asof(
        to_move, venue_ranks, "lowest", band_bits=16
    ).withColumn("lowest", -F.col("lowest"))

    gaps = lookup_join(
        boundaries.filter("busy_until IS NULL OR busy_until < since"),
        venues,
        ["venue_id"],
    )
    free_intervals = gaps.selectExpr(
        "rank", f"coalesce(busy_until, -{_MAX_TIMESTAMP}) AS at", "since AS value"
    )
    matches = _find_first_available_venue(
        queries.withColumn("at", F.col("since")), free_intervals, n_venues
    )
    suggestions = venues.toDF("suggested_venue_id", "suggested_capacity", "best")
    return lookup_join(matches, suggestions, ["best"], "left").drop(
        "since", "until", "at", "lowest", "best"
    )


def _get_bookings(tables: Tables) -> DataFrame:
    events = lookup_join(
        tables["campus_event"].filter(ends_after_start()), tables["venue"], ["venue_id"]
    )
    return events.join(
        count_tickets(tables["registration"].filter(is_active())), "event_id", "left"
    ).select(
        "event_id",
        "venue_id",
        "capacity",
        or_zero("tickets").alias("seats_needed"),
        epoch_micros("scheduled_start").alias("since"),
        epoch_micros("scheduled_end").alias("until"),
    )


def _compute_booking_boundaries(bookings: DataFrame, venues: DataFrame) -> DataFrame:
    """Return each venue's distinct start times with the latest end of earlier bookings and the next start time.

    A sentinel row at ``_MAX_TIMESTAMP`` closes each venue's final free interval.
    """
    start_times = union_all(
        [bookings, venues.select("venue_id", F.lit(_MAX_TIMESTAMP).alias("since"))]
    )
    start_counts = start_times.groupBy("venue_id", "since").agg(
        F.count("*").alias("n_starting")
    )

    def add_max_asof(
        df: DataFrame, name: str, asof_expr: str, *point_exprs: str
    ) -> DataFrame:
        points = bookings.selectExpr("venue_id", *point_exprs).toDF(
            "venue_id", "at", "value"
        )
        probes = df.withColumn("at", F.expr(asof_expr))
        return with_running_max_asof(
            probes, points, name, band_bits=_TIME_BAND_BITS, within=["venue_id"]
        ).drop("at")

    prior_ends = materialize(
        add_max_asof(start_counts, "busy_until", "since - 1", "since", "until")
    )
    return add_max_asof(
        prior_ends, "later", "-since - 1", "-since", "-since"
    ).withColumn("next_start", -F.col("later"))


def _find_first_available_venue(
    queries: DataFrame, free_intervals: DataFrame, n_venues: int
) -> DataFrame:
    """Add ``best``, the minimum venue rank >= ``lowest`` with a free interval covering ``at`` to ``until``.

    At each level, a query probes the children of its current best block and the later siblings of the block
    containing ``lowest``. The block containing ``lowest`` is accepted only at the leaf level, because at higher
    levels its only available venues may be too small.
    """

    def get_siblings_from(first_block: Column) -> Column:
        return F.coalesce(
            F.sequence(first_block, first_block.bitwiseOR((1 << _BLOCK_BITS) - 1)),
            F.array(),
        )

    columns = queries.columns
    queries = materialize(queries.withColumn("best", F.lit(None).cast("bigint")))
    for shift in reversed(range(0, max((n_venues - 1).bit_length(), 1), _BLOCK_BITS)):
        lowest_block = F.shiftright("lowest", shift)
        candidates = F.concat(
            get_siblings_from(lowest_block),
            get_siblings_from(F.shiftleft("best", _BLOCK_BITS)),
        )
        probes = queries.select(*columns, F.explode_outer(candidates).alias("block"))
        points = free_intervals.withColumn("block", F.shiftright("rank", shift))
        availability = with_running_max_asof(
            probes, points, "free_until", band_bits=_TIME_BAND_BITS, within=["block"]
        )
        is_match = (F.col("free_until") >= F.col("until")) & (
            (F.col("block") > lowest_block) | F.lit(shift == 0)
        )
        queries = materialize(
            availability.groupBy(columns).agg(
                F.min(F.when(is_match, F.col("block"))).alias("best")
            )
        )
    return queries
