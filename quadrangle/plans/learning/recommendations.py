"""Recommend the events a student is likely to book next.

Students mostly book with organizers they have booked with before. An event's likelihood is therefore
the organizer's share of the student's interactions times the event's share of the organizer's
interactions, blended with the event's share of all interactions.

Under this model, an organizer's more popular events always outscore its less popular ones. Events are
therefore ranked by popularity in candidate pools, one per organizer plus a global one, and a student's
exact top-k events lie near the top of their own pools. No other student-event pair is scored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.numbers import or_zero
from quadrangle.operators.joins import lookup_join, union_all, with_group_totals
from quadrangle.operators.ordering import top_per_group
from quadrangle.plans.facts import EVENT_STUDENT_KEY, filter_known_parents
from quadrangle.plans.learning.models import report_metrics
from quadrangle.sources.scratch import materialize, materialize_with_metrics
from quadrangle.sources.staged import Source, Tables, open_tables
from quadrangle.sources.warehouse import Warehouse

_MIN_INTERACTIONS_FOR_HOLDOUT = 3
# Smoothing strength: global popularity has the same weight as this many of the student's own interactions.
_PRIOR_INTERACTIONS = 3
_GLOBAL_POOL = "all"
# The page number is part of the join key, so each student is joined only to the part of a pool they need.
_PAGE_SIZE = 16


def recommend_events(
    spark: SparkSession, source: Source, target: str | None = None, *, top_k: int = 10
) -> DataFrame:
    """Recommend up to ``top_k`` unbooked events to every student with at least one ticket.

    An interaction is a pair of known student and known event with a ticket. For students with at least
    three interactions, the latest is held out from training. Recommendations are written to
    ``<target>/recommendations``. Their holdout hit rate, and that of a popularity baseline,
    are written to ``<target>/recommendation_quality``.
    """
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    pool_ids = F.array(
        F.lit(_GLOBAL_POOL), F.concat_ws(" ", F.lit("organizer"), "organizer_id")
    )
    event_pools = tables["campus_event"].select(
        "event_id", F.explode(pool_ids).alias("shelf")
    )

    interactions, split_metrics = materialize_with_metrics(
        _build_interactions(tables), training=F.count_if(~F.col("held_out"))
    )
    train_df = interactions.filter(~F.col("held_out")).select(*EVENT_STUDENT_KEY)
    student_pools, pool_metrics = materialize_with_metrics(
        train_df.join(event_pools, "event_id")
        .groupBy("student_id", "shelf")
        .agg(F.count("*").alias("booked")),
        most_booked=F.max("booked"),
    )
    pool_size = top_k + (pool_metrics["most_booked"] or 0)
    candidates = materialize(
        _build_candidate_pools(
            event_pools, train_df, split_metrics["training"], pool_size
        )
    )

    recommendations = warehouse.files("recommendations").replace(
        _recommend_unbooked_events(student_pools, candidates, train_df, top_k)
    )
    report_metrics(
        warehouse,
        "recommendation",
        _compute_hit_rates(interactions, recommendations, candidates, top_k),
    )
    return recommendations


def _build_interactions(tables: Tables) -> DataFrame:
    latest_tickets = (
        tables["registration"]
        .groupBy(*EVENT_STUDENT_KEY)
        .agg(F.max("registration_id").alias("ticket"))
    )
    valid_tickets = filter_known_parents(
        latest_tickets, tables, "student", "campus_event"
    )
    interactions = with_group_totals(
        valid_tickets, ["student_id"], interests=F.count("*"), newest=F.max("ticket")
    )
    is_held_out = (F.col("interests") >= _MIN_INTERACTIONS_FOR_HOLDOUT) & (
        F.col("ticket") == F.col("newest")
    )
    return interactions.select(*EVENT_STUDENT_KEY, is_held_out.alias("held_out"))


def _build_candidate_pools(
    event_pools: DataFrame, train_df: DataFrame, n_train: int, pool_size: int
) -> DataFrame:
    """Return the ``pool_size`` most popular events per pool, with the organizer and global shares used for scoring."""
    popularity = train_df.groupBy("event_id").agg(F.count("*").alias("fans"))
    events = event_pools.join(popularity, "event_id", "left").withColumn(
        "fans", or_zero("fans")
    )
    events = with_group_totals(
        events, ["shelf"], shelf_fans=F.greatest(F.sum("fans"), F.lit(1))
    )
    organizer_share = F.when(
        F.col("shelf") != _GLOBAL_POOL, F.col("fans") / F.col("shelf_fans")
    )
    return top_per_group(
        events, ["shelf"], [F.desc("fans"), "event_id"], pool_size
    ).select(
        "shelf",
        F.floor(F.col("place") / _PAGE_SIZE).alias("page"),
        F.col("place").alias("depth"),
        "event_id",
        organizer_share.otherwise(0.0).alias("organizer_share"),
        (F.col("fans") / max(n_train, 1)).alias("general_share"),
    )


def _recommend_unbooked_events(
    student_pools: DataFrame, candidates: DataFrame, train_df: DataFrame, top_k: int
) -> DataFrame:
    # Every student joins the global pool, so salt it to avoid skew: one copy per shuffle partition, chosen by student ID.
    n_partitions = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = F.when(F.col("shelf") == _GLOBAL_POOL, n_partitions).otherwise(1)
    student_pools = student_pools.withColumn(
        "copy", F.pmod(F.hash("student_id"), n_salts)
    )
    candidates = candidates.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    # Take one extra candidate per booked event, so that top_k remain after booked events are filtered out.
    max_rank = F.col("booked") + top_k
    score = F.col("booked") * F.col("organizer_share") + _PRIOR_INTERACTIONS * F.col(
        "general_share"
    )
    last_page = F.floor(max_rank / _PAGE_SIZE)
    # Any pool with max_rank events can fill the top-k alone, so prune candidates that score below its event at that rank.
    score_cutoffs = (
        student_pools.withColumn("depth", max_rank)
        .join(candidates, ["shelf", "copy", "depth"], "left")
        .groupBy("student_id")
        .agg(F.coalesce(F.max(score), F.lit(0.0)).alias("cutoff"))
    )
    scored_df = (
        lookup_join(student_pools, score_cutoffs, ["student_id"])
        .withColumn("page", F.explode(F.sequence(F.lit(0), last_page)))
        .join(candidates, ["shelf", "copy", "page"])
        .filter((F.col("depth") <= max_rank) & (score >= F.col("cutoff")))
        .select(*EVENT_STUDENT_KEY, score.alias("score"))
    )
    unbooked_df = (
        union_all([scored_df, train_df])
        .groupBy(*EVENT_STUDENT_KEY)
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.col("score").isNull()).alias("is_booked"),
        )
        .filter(~F.col("is_booked"))
    )
    top_events = top_per_group(
        unbooked_df, ["student_id"], [F.desc("score"), "event_id"], top_k
    )
    return top_events.select("student_id", "place", "event_id", "score")


def _compute_hit_rates(
    interactions: DataFrame,
    recommendations: DataFrame,
    candidates: DataFrame,
    top_k: int,
) -> DataFrame:
    """Compute the holdout hit rate at ``top_k`` for the model and the popularity baseline.

    A held-out event's baseline rank is its global rank minus the number of booked events ranked above it.
    """
    global_ranks = candidates.filter(F.col("shelf") == _GLOBAL_POOL).select(
        "event_id", "depth"
    )
    ranked_df = lookup_join(interactions, global_ranks, ["event_id"], "left")
    holdout_df = ranked_df.filter("held_out").join(
        recommendations, list(EVENT_STUDENT_KEY), "left"
    )
    holdout_df = holdout_df.selectExpr(
        "student_id", "depth AS hidden_depth", "place IS NOT NULL AS is_hit"
    )
    return (
        lookup_join(ranked_df, holdout_df, ["student_id"])
        .groupBy("student_id", "hidden_depth", "is_hit")
        .agg(F.count_if(F.col("depth") < F.col("hidden_depth")).alias("skipped"))
        .selectExpr(
            "count(*) AS held_out",
            "avg(int(is_hit)) AS hit_rate",
            f"avg(if(hidden_depth - skipped <= {top_k}, 1, 0)) AS baseline_hit_rate",
        )
    )
