"""Audience similarity between events and community detection among students."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.campus import is_active
from quadrangle.operators.communities import detect_member_communities
from quadrangle.operators.joins import distinct_keys, with_group_totals
from quadrangle.operators.similarity import find_most_similar_sets
from quadrangle.plans.facts import EVENT_STUDENT_KEY, filter_known_parents
from quadrangle.sources.staged import Source, open_tables


def audience_overlap(
    spark: SparkSession, source: Source, *, places: int = 5, min_shared: int = 2
) -> DataFrame:
    """For each event, list the events whose registered students overlap most with its own.

    The Jaccard similarities are exact: even the largest events and most active students are fully counted.
    """
    audiences = distinct_keys(
        open_tables(spark, source)["registration"], *EVENT_STUDENT_KEY
    )
    similar_events = find_most_similar_sets(
        audiences.toDF("set_id", "member"), places, min_shared
    )
    return similar_events.toDF(
        "event_id", "place", "other_event_id", "shared_students", "jaccard"
    )


def audience_communities(spark: SparkSession, source: Source) -> DataFrame:
    """Detect communities of students who tend to register for the same events.

    Covers each known student with an active ticket for a known event. A community is identified by its
    smallest student id. ``loyalty`` is the fraction of the student's ``events`` that belong to it.
    The search runs until no reassignment of a student or an event improves the grouping.
    """
    tables = open_tables(spark, source)
    tickets = filter_known_parents(
        tables["registration"].filter(is_active()), tables, "student", "campus_event"
    )
    memberships = distinct_keys(tickets, *EVENT_STUDENT_KEY).toDF("set_id", "member")
    organizer_communities = (
        tables["campus_event"]
        .select("event_id", "organizer_id")
        .toDF("set_id", "community")
    )
    members = with_group_totals(
        detect_member_communities(memberships, organizer_communities),
        ["community"],
        community_id=F.min("member"),
        community_size=F.count("*"),
    )
    return members.select(
        F.col("member").alias("student_id"),
        "community_id",
        "community_size",
        F.col("degree").alias("events"),
        (F.col("links") / F.col("degree")).alias("loyalty"),
    )
