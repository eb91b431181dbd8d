"""Per-event metrics, updated incrementally as tickets and feedback arrive.

Each job is a streaming aggregation, so a hot event key is partially aggregated before the shuffle and uses
one row of state. Each micro-batch writes only the events that changed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrangle.functions.campus import is_active
from quadrangle.plans.facts import count_tickets, daily_tickets, get_event_capacities
from quadrangle.plans.reports.computed import with_total_registrations
from quadrangle.plans.reports.ranking import rank_events, aggregate_feedback
from quadrangle.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamJob
from quadrangle.streaming.sinks import UpsertTable


def stream_total_registrations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Update each event's total registrations as tickets arrive."""
    job = StreamJob(spark, source, target, "total_registrations", pace)
    ticket_counts = count_tickets(job.read("registration"))
    totals_sink = UpsertTable(job.files("totals"), ticket_counts.schema, ["event_id"])
    job.run(ticket_counts, lambda batch_df, _: totals_sink.upsert(batch_df))
    return with_total_registrations(
        job.staged["campus_event"].select("event_id"), totals_sink.read()
    )


def stream_event_ranking(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Update the event leaderboard in the ``live_event_ranking`` view as feedback arrives.

    A single rating can change every event's rank, so only per-event aggregates are stored and ranks
    are computed when the view is read.
    """
    job = StreamJob(spark, source, target, "event_ranking", pace)
    feedback_stats = aggregate_feedback(job.read("feedback"))
    stats_sink = UpsertTable(job.files("tallies"), feedback_stats.schema, ["event_id"])

    def refresh_ranking_view() -> DataFrame:
        ranking = rank_events(stats_sink.read(), job.staged)
        ranking.createOrReplaceTempView("live_event_ranking")
        return ranking

    def process_batch(batch_df: DataFrame, _: int) -> None:
        stats_sink.upsert(batch_df)
        refresh_ranking_view()

    job.run(feedback_stats, process_batch)
    return refresh_ranking_view()


def stream_sold_out_events(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain one alert per event whose active tickets with a registration date have reached venue capacity.

    Tickets are counted per day, so a backdated ticket can move ``sold_out_date`` earlier.
    """
    job = StreamJob(spark, source, target, "sold_out_events", pace)
    capacities = get_event_capacities(job.staged)
    daily_counts = daily_tickets(job.read("registration").filter(is_active()))
    daily_sink = UpsertTable(
        job.files("daily_tickets"),
        daily_counts.schema,
        ["event_id", "registration_date"],
    )
    alerts_sink = UpsertTable(
        job.files("alerts"),
        _find_sold_out_events(daily_sink.read(), capacities).schema,
        ["event_id"],
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_events = daily_sink.upsert(batch_df).select("event_id").distinct()
        alerts_sink.upsert(
            _find_sold_out_events(
                daily_sink.read().join(affected_events, "event_id", "semi"), capacities
            )
        )

    job.run(daily_counts, process_batch)
    return alerts_sink.read()


def _find_sold_out_events(daily_counts: DataFrame, capacities: DataFrame) -> DataFrame:
    cumulative_tickets = F.sum("tickets").over(
        Window.partitionBy("event_id").orderBy("registration_date")
    )
    return (
        daily_counts.join(capacities, "event_id")
        .withColumn("sold", cumulative_tickets)
        .filter(F.col("sold") >= F.col("capacity"))
        .groupBy("event_id", "capacity")
        .agg(
            F.max("sold").alias("active_tickets"),
            F.min("registration_date").alias("sold_out_date"),
        )
    )
