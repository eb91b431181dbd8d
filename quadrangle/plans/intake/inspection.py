"""Read-only reports on each processing step of the insert feed. Redelivered lines are deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.cells import (
    CELL_NAMES_SQL,
    has_cell_sql,
    has_invalid_cell_name_sql,
)
from quadrangle.functions.conversion import parse_text_sql
from quadrangle.functions.times import day_of, minutes_between
from quadrangle.model.tables import REGISTRATION
from quadrangle.operators.joins import union_all
from quadrangle.operators.rules import any_of
from quadrangle.plans.intake.lines import ERROR_COLUMNS, validate_lines, pivot_cells
from quadrangle.plans.loading.inserts import with_identity
from quadrangle.sources.feed import (
    FEED_TARGETS,
    get_distinct_lines,
    filter_lines_for_table,
    deduplicate_lines,
)
from quadrangle.sources.staged import Source, open_tables

# Maps each declared base type to the name and type of its output column in coerce_types.
_VALUE_COLUMNS = {
    "int": ("int_value", "int"),
    "decimal": ("decimal_value", "decimal(10,2)"),
    "date": ("date_value", "date"),
    "timestamp_ntz": ("timestamp_value", "timestamp_ntz"),
}


def _explode_cells(lines: DataFrame) -> DataFrame:
    """Return one row per cell, with a lowercase ``column_name`` and ``is_first`` for its first occurrence in a line."""
    return (
        deduplicate_lines(lines.select("line_id", "target_table", "cells"))
        .withColumn("names", F.expr(CELL_NAMES_SQL))
        .select(
            "line_id",
            "target_table",
            "names",
            F.posexplode("cells").alias("offset", "cell"),
        )
        .withColumn("column_name", F.get("names", "offset"))
        .withColumn(
            "is_first",
            F.array_position("names", F.col("column_name")) == F.col("offset") + 1,
        )
    )


def check_column_list(spark: SparkSession, source: Source) -> DataFrame:
    """Report the cells that name an identity, computed, unknown or repeated column."""
    name = F.col("column_name")
    invalid_conditions, problems = [], []
    for spec in FEED_TARGETS:
        insertable = [field.name for field in spec.value_fields]
        problem = (
            F.when(name == F.lit(spec.identity), "identity")
            .when(name.isin(*spec.computed), "computed")
            .when(name.isNull() | ~name.isin(insertable), "unknown")
            .when(~F.col("is_first"), "repeated")
        )
        invalid_conditions.append(
            f"target_table = '{spec.name}' AND {has_invalid_cell_name_sql(CELL_NAMES_SQL, insertable)}"
        )
        problems.append(F.when(F.col("target_table") == spec.name, problem))
    cells = _explode_cells(
        open_tables(spark, source)["intake_line"].filter(any_of(invalid_conditions))
    )
    return cells.select(
        "line_id",
        (F.col("offset") + 1).alias("cell_position"),
        "target_table",
        F.col("cell.name").alias("cell_name"),
        F.coalesce(*problems).alias("problem"),
    ).filter(F.col("problem").isNotNull())


def coerce_types(spark: SparkSession, source: Source) -> DataFrame:
    """Cast each cell of a numeric, date or timestamp column, and flag conversion failures.

    Each result is in the value column for its type. Nulls are not failures, and ranges are not checked.
    """
    typed_fields = [
        (spec.name, field)
        for spec in FEED_TARGETS
        for field in spec.value_fields
        if field.type != "string"
    ]
    types = {
        f"target_table = '{table}' AND column_name = '{field.name}'": field.type
        for table, field in typed_fields
    }

    def parse_raw_value(base_type: str) -> Column:
        cases = (
            f"WHEN {condition} THEN {parse_text_sql('raw_value', sql_type)}"
            for condition, sql_type in types.items()
            if sql_type.startswith(base_type)
        )
        return F.expr(f"CASE {' '.join(cases)} END")

    values = {
        name: parse_raw_value(base_type).cast(output_type)
        for base_type, (name, output_type) in _VALUE_COLUMNS.items()
    }
    is_converted = any_of(f"{name} IS NOT NULL" for name in values)
    typed_names = [field.name for _, field in typed_fields]
    lines = (
        open_tables(spark, source)["intake_line"]
        .filter(F.col("target_table").isin([table for table, _ in typed_fields]))
        .withColumn(
            "cells",
            F.filter("cells", lambda cell: F.lower(cell["name"]).isin(typed_names)),
        )
    )
    return (
        _explode_cells(lines)
        .filter(f"is_first AND ({any_of(types)})")
        .withColumn("raw_value", F.col("cell.value"))
        .withColumns(values)
        .withColumn("failed", F.expr(f"raw_value IS NOT NULL AND NOT ({is_converted})"))
        .select("line_id", "column_name", "raw_value", *values, "failed")
    )


def intake_fault_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count invalid lines and affected batches per table and error type, before any batch is applied.

    ``good_lines_held_up`` counts the valid lines that would be rejected with those batches.
    """
    tables = open_tables(spark, source)
    lines = union_all(
        validate_lines(
            get_distinct_lines(tables["intake_line"], spec), spec, tables
        ).selectExpr(f"'{spec.name}' AS target_table", "batch_id", "fault")
        for spec in FEED_TARGETS
    )
    error_counts = [
        F.count_if(F.col("fault") == error_type).alias(error_type)
        for error_type in ERROR_COLUMNS
    ]
    return (
        lines.groupBy("target_table", "batch_id")
        .agg(F.count_if(F.isnull("fault")).alias("good"), *error_counts)
        .unpivot(["target_table", "good"], list(ERROR_COLUMNS), "fault", "n_lines")
        .filter("n_lines > 0")
        .groupBy("target_table", "fault")
        .agg(
            F.sum("n_lines").alias("faulty_lines"),
            F.count("*").alias("batches"),
            F.sum("good").alias("good_lines_held_up"),
        )
    )


def _read_ticket_lines(spark: SparkSession, source: Source) -> DataFrame:
    return get_distinct_lines(open_tables(spark, source)["intake_line"], REGISTRATION)


def _pivot_ticket_cells(lines: DataFrame, use_defaults: bool) -> DataFrame:
    columns = [field.name for field in REGISTRATION.supplied_fields]
    return pivot_cells(lines, REGISTRATION, use_defaults).select(
        "line_id", "batch_id", *columns
    )


def offered_tickets(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ticket line as a row of raw strings, with nulls for omitted columns."""
    return _pivot_ticket_cells(_read_ticket_lines(spark, source), use_defaults=False)


def defaulted_tickets(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ticket line as a row of strings, with defaults for omitted columns."""
    return _pivot_ticket_cells(_read_ticket_lines(spark, source), use_defaults=True)


def ticket_load_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Count ticket lines per load date, and those whose omitted registration date defaults to that date."""
    return (
        _read_ticket_lines(spark, source)
        .groupBy(day_of("received_at").alias("load_date"))
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(
                ~F.expr(has_cell_sql(CELL_NAMES_SQL, "registration_date"))
            ).alias("dated_on_load"),
        )
    )


def provisional_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the key that each ticket line would be assigned if every batch were accepted."""
    tables = open_tables(spark, source)
    order_by = ["batch_id", "line_id"]
    lines = deduplicate_lines(
        filter_lines_for_table(tables["intake_line"], REGISTRATION).select(order_by)
    )
    return with_identity(
        lines,
        REGISTRATION,
        tables["registration"].agg(F.max("registration_id")).first()[0],
        order_by,
    )


def intake_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Count lines per table and delay, measured as minute boundaries crossed between submission and receipt."""
    delay = minutes_between("submitted_at", "received_at").alias("delay_minutes")
    lines = deduplicate_lines(
        open_tables(spark, source)["intake_line"].select(
            "line_id", "target_table", delay
        )
    )
    return lines.groupBy("target_table", "delay_minutes").agg(
        F.count("*").alias("n_lines")
    )
