"""Event and organizer scores. Only feedback rows rated 1 to 5 count as ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.campus import amount_paid, is_attended, is_valid_rating
from quadrangle.functions.numbers import exact_ratio, as_money, or_zero
from quadrangle.model.tables import HIGHEST_RATING, LOWEST_RATING
from quadrangle.operators.effects import fit_adjusted_item_means
from quadrangle.operators.joins import filter_not_null
from quadrangle.operators.ordering import (
    number_rows_per_group,
    top_per_group,
    with_rank,
    with_trailing_sums,
)
from quadrangle.plans.facts import EVENT_STUDENT_KEY
from quadrangle.sources.scratch import materialize_with_metrics
from quadrangle.sources.staged import Source, Tables, open_tables


def _aggregate_ratings(tables: Tables) -> DataFrame:
    """Return the rating count (``ratings``) and rating sum (``stars``) per event id."""
    return (
        tables["feedback"]
        .filter(is_valid_rating())
        .groupBy("event_id")
        .agg(F.count("*").alias("ratings"), F.sum("rating").alias("stars"))
    )


def _mean_rating() -> Column:
    return (F.col("stars") / F.col("ratings")).alias("mean_rating")


def _exact_mean() -> Column:
    return exact_ratio(F.col("stars"), F.col("ratings"))


def event_ranking_exact_mean(spark: SparkSession, source: Source) -> DataFrame:
    """Rank events both by their exact mean rating and by the mean truncated to an integer."""
    tables = open_tables(spark, source)
    rated_events = _aggregate_ratings(tables).join(
        tables["campus_event"].select("event_id"), "event_id"
    )
    integer_mean = F.expr("stars DIV ratings")
    rating_scale = range(LOWEST_RATING, HIGHEST_RATING + 1)
    scored_events, counts_above = materialize_with_metrics(
        rated_events.withColumn("exact", _exact_mean()),
        **{str(mean): F.count_if(integer_mean > mean) for mean in rating_scale},
    )
    integer_mean_rank = F.coalesce(
        *(
            F.when(integer_mean == mean, counts_above[str(mean)] + 1)
            for mean in rating_scale
        )
    )
    return with_rank(scored_events, "exact", "exact_rank", band_width=0.0001).select(
        "event_id",
        "ratings",
        _mean_rating(),
        "exact_rank",
        integer_mean_rank.cast("bigint").alias("whole_rank"),
    )


def category_top_events(
    spark: SparkSession, source: Source, *, places: int = 10, min_ratings: int = 5
) -> DataFrame:
    """List the top-rated events in each known category, breaking ties by higher rating count."""
    tables = open_tables(spark, source)
    eligible_events = _aggregate_ratings(tables).filter(F.col("ratings") >= min_ratings)
    order_by = [_exact_mean().desc(), F.desc("ratings"), "event_id"]
    return (
        top_per_group(
            eligible_events.join(tables["campus_event"], "event_id"),
            ["category_id"],
            order_by,
            places,
        )
        .join(tables["event_category"], "category_id")
        .select("category_id", "place", "event_id", "title", "ratings", _mean_rating())
    )


def organizer_rating_trend(
    spark: SparkSession, source: Source, *, lookback: int = 5
) -> DataFrame:
    """Compare each rated event's mean with the pooled mean of its organizer's previous ``lookback`` rated events."""
    tables = open_tables(spark, source)
    events = tables["campus_event"].select(
        "event_id", "organizer_id", "scheduled_start"
    )
    rated_events = filter_not_null(events, "organizer_id", "scheduled_start").join(
        _aggregate_ratings(tables), "event_id"
    )
    trailing_sums = with_trailing_sums(
        number_rows_per_group(
            rated_events,
            ["organizer_id"],
            ["scheduled_start", "event_id"],
            "event_number",
        ),
        {"previous_stars": "stars", "previous_ratings": "ratings"},
        within=["organizer_id"],
        position="event_number",
        length=lookback,
    )
    previous_mean = (F.col("previous_stars") / F.col("previous_ratings")).alias(
        "previous_mean"
    )
    return trailing_sums.select(
        "event_id", "organizer_id", "event_number", _mean_rating(), previous_mean
    )


def organizer_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize every organizer's events, tickets, attendance, revenue and pooled rating."""
    tables = open_tables(spark, source)
    tickets = tables["registration"]
    sales = tickets.groupBy("event_id").agg(
        F.count("*").alias("tickets"),
        F.count_if(is_attended()).alias("attended"),
        F.sum(amount_paid()).alias("revenue"),
    )
    measures = ("tickets", "attended", "revenue", "ratings", "stars")
    totals = (
        tables["campus_event"]
        .join(sales, "event_id", "left")
        .join(_aggregate_ratings(tables), "event_id", "left")
        .groupBy("organizer_id")
        .agg(
            F.count("*").alias("n_events"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )
    organizers = tables["organizer"].join(totals, "organizer_id", "left")
    return organizers.select(
        "organizer_id",
        F.col("name").alias("organizer_name"),
        *map(or_zero, ("n_events", "tickets", "attended")),
        as_money("revenue"),
        or_zero("ratings"),
        _mean_rating(),
    )


def rater_adjusted_scores(
    spark: SparkSession,
    source: Source,
    *,
    penalty: float = 5.0,
    tolerance: float = 1e-7
) -> DataFrame:
    """Score events, adjusting for rater bias.

    Each rating is modelled as the global mean plus an event effect and a student effect.
    ``penalty`` regularizes like that many extra average ratings, shrinking events with few ratings
    toward the mean. Scores are within ``tolerance`` of the exact solution.
    """
    ratings = filter_not_null(
        open_tables(spark, source)["feedback"], *EVENT_STUDENT_KEY
    ).filter(is_valid_rating())
    observations = ratings.select(*EVENT_STUDENT_KEY, "rating").toDF(
        "item", "rater", "value"
    )
    return fit_adjusted_item_means(observations, penalty, tolerance).toDF(
        "event_id", "ratings", "adjusted_score"
    )
