"""Reports on hours worked by volunteers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.numbers import or_zero
from quadrangle.functions.times import day_of
from quadrangle.operators.joins import lookup_join, filter_not_null
from quadrangle.operators.ordering import with_rank
from quadrangle.plans.facts import EVENT_STUDENT_KEY
from quadrangle.sources.scratch import materialize
from quadrangle.sources.staged import Source, Tables, open_tables

_FIRST_MONTH_OF_ACADEMIC_YEAR = 9


def _get_volunteer_shifts(tables: Tables) -> DataFrame:
    """Deduplicate shifts by event and student, keeping the maximum hours (null if none are reported)."""
    grouped_shifts = filter_not_null(
        tables["event_volunteer"], *EVENT_STUDENT_KEY
    ).groupBy(*EVENT_STUDENT_KEY)
    return grouped_shifts.agg(F.max("hours_worked").alias("hours"))


def volunteer_credits(spark: SparkSession, source: Source) -> DataFrame:
    """Return the credited hours for each volunteer shift, defaulting to 0 when unreported."""
    return _get_volunteer_shifts(open_tables(spark, source)).select(
        *EVENT_STUDENT_KEY,
        or_zero("hours").cast("decimal(5,2)").alias("credited_hours"),
        F.col("hours").isNotNull().alias("is_reported"),
    )


def volunteer_leaderboard(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all known volunteers by hours in each academic year, which starts in September."""
    tables = open_tables(spark, source)
    year = F.year(
        F.add_months(day_of("scheduled_start"), 1 - _FIRST_MONTH_OF_ACADEMIC_YEAR)
    )
    events = filter_not_null(tables["campus_event"], "scheduled_start")
    totals = (
        lookup_join(
            _get_volunteer_shifts(tables),
            events.select("event_id", year.alias("academic_year")),
            ["event_id"],
        )
        .groupBy("academic_year", "student_id")
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(F.col("hours").isNull()).alias("unreported_events"),
            F.sum(or_zero("hours")).cast("decimal(15,2)").alias("total_hours"),
        )
    )
    matched_totals = materialize(
        lookup_join(totals, tables["student"].select("student_id"), ["student_id"])
    )
    return with_rank(
        matched_totals,
        "total_hours",
        "hours_rank",
        band_width=1000,
        within=["academic_year"],
    )
