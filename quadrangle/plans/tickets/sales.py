"""Ticket sales by status, by category and over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrangle.functions.campus import days_booked_ahead, is_paid
from quadrangle.functions.numbers import as_money, or_zero
from quadrangle.functions.text import normalize_label
from quadrangle.functions.times import month_start
from quadrangle.model.tables import TICKET_STATUSES
from quadrangle.operators.joins import (
    create_placeholder_rows,
    filter_not_null,
    union_all,
)
from quadrangle.plans.facts import daily_tickets
from quadrangle.sources.staged import Source, open_tables

# The grains of the revenue cube, indexed by Spark's grouping id.
_GRAINS = ["category_month", "category", "month", "total"]
_DAYS_PER_WEEK = 7


def event_ticket_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count each event's tickets by status and compute the attendance rate among active tickets."""
    tables = open_tables(spark, source)
    statuses = [status.lower() for status in TICKET_STATUSES]
    status = F.col("status")
    count_exprs = {
        "tickets": F.count("*"),
        **{name: F.count_if(status == name) for name in statuses},
        "other_status": F.count_if(status.isNull() | ~status.isin(statuses)),
        "guest_tickets": F.count_if(F.col("student_id").isNull()),
        "students": F.count_distinct("student_id"),
    }
    funnels = (
        tables["registration"]
        .withColumn("status", normalize_label("ticket_status"))
        .groupBy("event_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    n_active = F.col("pending") + F.col("confirmed") + F.col("attended")
    return (
        tables["campus_event"]
        .join(funnels, "event_id", "left")
        .select(
            "event_id",
            *map(or_zero, count_exprs),
            F.try_divide("attended", n_active).alias("attendance_rate")
        )
    )


def revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate paid tickets by category and registration month, with subtotals and a grand total.

    ``grain`` distinguishes subtotal rows from groups whose category or month is actually null.
    """
    tables = open_tables(spark, source)
    sum_exprs = [
        F.sum(name).alias(name) for name in ("tickets", "revenue", "guest_revenue")
    ]
    monthly_event_sales = (
        tables["registration"]
        .filter((F.col("price") >= 0) & is_paid())
        .groupBy("event_id", month_start("registration_date").alias("month_start"))
        .agg(
            F.count("*").alias("tickets"),
            F.sum("price").alias("revenue"),
            F.sum(F.when(F.col("student_id").isNull(), F.col("price"))).alias(
                "guest_revenue"
            ),
        )
    )
    cube = (
        monthly_event_sales.join(tables["campus_event"], "event_id")
        .cube("category_id", "month_start")
        .agg(
            F.get(F.lit(_GRAINS), F.grouping_id().cast("int")).alias("grain"),
            *sum_exprs
        )
    )
    group_keys = ("grain", "category_id", "month_start")
    return (
        union_all([cube, create_placeholder_rows(spark, "grain", ["total"])])
        .groupBy(*group_keys)
        .agg(*sum_exprs)
        .select(
            *group_keys,
            or_zero("tickets"),
            as_money("revenue"),
            as_money("guest_revenue")
        )
    )


def registration_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each event's cumulative registrations by number of days before it starts."""
    tables = open_tables(spark, source)
    event_window = Window.partitionBy("event_id")
    return (
        daily_tickets(tables["registration"])
        .join(filter_not_null(tables["campus_event"], "scheduled_start"), "event_id")
        .select("event_id", days_booked_ahead().alias("days_before"), "tickets")
        .withColumn(
            "cumulative_tickets",
            F.sum("tickets").over(event_window.orderBy(F.desc("days_before"))),
        )
        .withColumn(
            "cumulative_share",
            F.col("cumulative_tickets") / F.sum("tickets").over(event_window),
        )
    )


def daily_registration_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Build a gap-filled daily series per category, with a 7-day moving average and week-over-week change."""
    tables = open_tables(spark, source)
    category_window = Window.partitionBy("category_id").orderBy("day")
    daily_sales = (
        daily_tickets(tables["registration"])
        .join(filter_not_null(tables["campus_event"], "category_id"), "event_id")
        .groupBy("category_id", F.unix_date("registration_date").alias("day"))
        .agg(F.sum("tickets").alias("tickets"))
        .withColumn(
            "idle_days",
            F.coalesce(
                F.lead("day").over(category_window) - F.col("day") - 1, F.lit(0)
            ),
        )
    )
    gap_filled = daily_sales.withColumn(
        "later", F.explode(F.sequence(F.lit(0), "idle_days"))
    ).select(
        "category_id",
        (F.col("day") + F.col("later")).alias("day"),
        F.when(F.col("later") == 0, F.col("tickets")).otherwise(0).alias("tickets"),
    )
    return gap_filled.select(
        "category_id",
        F.date_from_unix_date("day").alias("registration_date"),
        "tickets",
        (
            F.sum("tickets").over(category_window.rowsBetween(1 - _DAYS_PER_WEEK, 0))
            / _DAYS_PER_WEEK
        ).alias("average_7d"),
        (
            F.col("tickets") - F.lag("tickets", _DAYS_PER_WEEK).over(category_window)
        ).alias("week_change"),
    )
