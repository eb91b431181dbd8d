"""Attendee sampling for survey invitations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.operators.ordering import top_per_group
from quadrangle.plans.facts import (
    EVENT_STUDENT_KEY,
    get_attendances,
    filter_known_parents,
)
from quadrangle.sources.staged import Source, open_tables


def survey_invitation_sample(
    spark: SparkSession, source: Source, *, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a deterministic, uniform sample of each event's attendees, without replacement.

    Each (event, student) pair is hashed with the seed, and the ``sample_size`` lowest hashes per event
    are selected. ``weight`` is the number of attendees that each sampled student represents.
    """
    tables = open_tables(spark, source)
    attendees = filter_known_parents(
        get_attendances(tables), tables, "student", "campus_event"
    )
    attendee_counts = attendees.groupBy("event_id").agg(F.count("*").alias("attendees"))
    sampling_hash = F.xxhash64(F.lit(seed).cast("bigint"), *EVENT_STUDENT_KEY)
    sampled = top_per_group(
        attendees, ["event_id"], [sampling_hash, "student_id"], sample_size
    )
    weight = F.col("attendees") / F.least("attendees", F.lit(sample_size))
    return sampled.join(attendee_counts, "event_id").select(
        *EVENT_STUDENT_KEY, "attendees", weight.alias("weight")
    )
