"""Equipment and staffing reports for events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.campus import duration_minutes, ends_after_start
from quadrangle.functions.numbers import or_zero
from quadrangle.functions.times import day_of, month_start
from quadrangle.operators.intervals import find_overlapping_pairs
from quadrangle.operators.joins import distinct_keys, lookup_join, filter_not_null
from quadrangle.operators.ordering import top_per_group, with_exclusive_prefix_sum
from quadrangle.plans.facts import count_tickets
from quadrangle.sources.staged import Source, Tables, open_tables


def _get_equipment_allocations(tables: Tables) -> DataFrame:
    """Deduplicate allocations by event and equipment item, keeping the maximum ``quantity``."""
    return (
        filter_not_null(tables["event_equipment"], "event_id", "equipment_id")
        .groupBy("event_id", "equipment_id")
        .agg(F.max("quantity_assigned").alias("quantity"))
    )


def equipment_peak_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each equipment item's stock with its peak concurrent demand.

    Equipment is allocated at an event's start and released at its end. ``peak_at`` is the earliest
    time the peak is reached, and ``shortfall`` is the amount by which the peak exceeds the stock.
    """
    tables = open_tables(spark, source)
    quantity = F.col("quantity")
    events = tables["campus_event"].filter(ends_after_start())
    start_delta = F.struct(
        F.col("scheduled_start").alias("moment"), quantity.alias("change")
    )
    end_delta = F.struct(
        F.col("scheduled_end").alias("moment"), (-quantity).alias("change")
    )
    demand_deltas = (
        lookup_join(
            _get_equipment_allocations(tables).filter(quantity > 0),
            events,
            ["event_id"],
        )
        .select("equipment_id", F.inline(F.array(start_delta, end_delta)))
        .groupBy("equipment_id", "moment")
        .agg(F.sum("change").alias("change"))
    )
    running_demand = with_exclusive_prefix_sum(
        demand_deltas,
        "change",
        "before",
        order_by="moment",
        band=day_of("moment"),
        within=["equipment_id"],
    ).withColumn("peak_demand", F.col("before") + F.col("change"))
    peaks = top_per_group(
        running_demand, ["equipment_id"], [F.desc("peak_demand"), "moment"], 1
    )

    shortfall = F.greatest(or_zero("peak_demand") - quantity, F.lit(0))
    equipment = tables["equipment"].join(peaks, "equipment_id", "left")
    return equipment.select(
        "equipment_id",
        quantity.alias("stock"),
        or_zero("peak_demand"),
        F.col("moment").alias("peak_at"),
        F.when(quantity.isNotNull(), shortfall).alias("shortfall"),
    )


def coordinator_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each known coordinator's events, scheduled minutes and tickets by event start month."""
    tables = open_tables(spark, source)
    events = (
        tables["campus_event"]
        .filter(ends_after_start())
        .select(
            "event_id",
            month_start("scheduled_start").alias("month_start"),
            duration_minutes(),
        )
        .join(count_tickets(tables["registration"]), "event_id", "left")
    )
    assignments = distinct_keys(
        tables["event_coordinator"], "event_id", "coordinator_id"
    )
    workload = (
        lookup_join(assignments, events, ["event_id"])
        .groupBy("coordinator_id", "month_start")
        .agg(
            F.count("*").alias("n_events"),
            F.sum("duration_minutes").alias("scheduled_minutes"),
            F.sum(or_zero("tickets")).alias("tickets"),
        )
    )
    return workload.join(
        distinct_keys(tables["coordinator"], "coordinator_id"), "coordinator_id"
    )


def coordinator_schedule_clashes(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of overlapping events assigned to the same coordinator."""
    tables = open_tables(spark, source)
    assignments = distinct_keys(
        tables["event_coordinator"], "event_id", "coordinator_id"
    )
    schedules = lookup_join(
        assignments, tables["campus_event"].filter(ends_after_start()), ["event_id"]
    )
    return find_overlapping_pairs(
        schedules, "coordinator_id", "event_id", "scheduled_start", "scheduled_end"
    )


def event_run_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """Return one denormalized row per event with its category, venue, organizer, staff, equipment and volunteers.

    Assignments are deduplicated before being collected into arrays, so row size grows only with the
    event's distinct coordinators and equipment items.
    """
    tables = open_tables(spark, source)
    dimensions = {
        "category_id": tables["event_category"],
        "venue_id": tables["venue"].withColumnRenamed("name", "venue_name"),
        "organizer_id": tables["organizer"].withColumnRenamed("name", "organizer_name"),
    }
    coordinators = (
        distinct_keys(tables["event_coordinator"], "event_id", "coordinator_id")
        .groupBy("event_id")
        .agg(F.collect_list("coordinator_id").alias("coordinator_ids"))
    )
    equipment = (
        _get_equipment_allocations(tables)
        .groupBy("event_id")
        .agg(
            F.collect_list(F.struct("equipment_id", "quantity")).alias("equipment_list")
        )
    )
    volunteer_counts = (
        tables["event_volunteer"]
        .groupBy("event_id")
        .agg(F.count_distinct("student_id").alias("volunteers"))
    )

    run_sheets = tables["campus_event"]
    for join_key, dimension in dimensions.items():
        run_sheets = lookup_join(run_sheets, dimension, [join_key], "left")
    for assignments in (coordinators, equipment, volunteer_counts):
        run_sheets = run_sheets.join(assignments, "event_id", "left")
    return run_sheets.select(
        "event_id",
        "title",
        "category_name",
        "venue_name",
        "organizer_name",
        F.coalesce(F.sort_array("coordinator_ids"), F.array()).alias("coordinator_ids"),
        F.coalesce(F.sort_array("equipment_list"), F.array()).alias("equipment_list"),
        or_zero("volunteers"),
    )
