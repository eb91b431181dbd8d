"""The event ranking report and its intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.plans.reports import definitions
from quadrangle.sources.staged import Source, Tables, open_tables


def aggregate_feedback(feedback: DataFrame) -> DataFrame:
    """Compute ``average_rating`` (truncated to an integer) and the row count ``feedbacks`` per event id."""
    return feedback.sparkSession.sql(definitions.FEEDBACK_AGGREGATES, feedback=feedback)


def rank_events(feedback_aggregates: DataFrame, tables: Tables) -> DataFrame:
    """Rank events by average rating using the given feedback aggregates."""
    return _query_feedback_aggregates(
        definitions.EVENT_RANKING, feedback_aggregates, tables
    )


def _query_feedback_aggregates(
    query: str, feedback_aggregates: DataFrame, tables: Tables
) -> DataFrame:
    return feedback_aggregates.sparkSession.sql(
        query,
        tallies=feedback_aggregates,
        campus_event=tables["campus_event"],
        organizer=tables["organizer"],
    )


def event_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all rated events by average rating, truncated to an integer.

    Includes events with any feedback and a known organizer. Ties share a rank and leave gaps, so
    means of 5, 4.9, 4.0 and 3.5 rank 1, 2, 2 and 4; an event with only null ratings ranks last.
    The result is also registered as the temporary view ``event_ranking``.
    """
    tables = open_tables(spark, source)
    ranking = rank_events(aggregate_feedback(tables["feedback"]), tables)
    ranking.createOrReplaceTempView("event_ranking")
    return ranking


def rated_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return the events in ``event_ranking`` without ranks, so that filters can be pushed down to the scan."""
    tables = open_tables(spark, source)
    return _query_feedback_aggregates(
        definitions.RATED_EVENTS, aggregate_feedback(tables["feedback"]), tables
    )


def average_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the truncated average rating per event id in feedback, including unknown events."""
    return aggregate_feedback(open_tables(spark, source)["feedback"]).drop("feedbacks")


def feedback_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count feedback rows per event id, including unknown events."""
    feedback_aggregates = aggregate_feedback(open_tables(spark, source)["feedback"])
    return feedback_aggregates.select("event_id", F.col("feedbacks").cast("int"))


def organizer_feedback(spark: SparkSession, source: Source) -> DataFrame:
    """Return the feedback rows used in the ranking, joined to their event and organizer."""
    tables = open_tables(spark, source)
    return (
        tables["feedback"]
        .join(tables["campus_event"], "event_id")
        .join(
            tables["organizer"].withColumnRenamed("name", "organizer_name"),
            "organizer_id",
        )
        .select(
            "organizer_id",
            "organizer_name",
            "event_id",
            "title",
            "feedback_id",
            "rating",
            "comment",
        )
    )
