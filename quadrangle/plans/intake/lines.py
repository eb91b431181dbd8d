"""Parse feed lines into rows and validate each line independently."""

from collections.abc import Container

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrangle.functions.cells import (
    CELL_NAMES_SQL,
    cell_text_sql,
    has_cell_sql,
    has_invalid_cell_name_sql,
)
from quadrangle.functions.conversion import parse_text_sql
from quadrangle.model.spec import Field, TableSpec
from quadrangle.operators.binding import default_sql
from quadrangle.plans.loading.inserts import validate_incoming_rows
from quadrangle.sources.staged import Tables

# Line error types in order of precedence, mapped to the columns that hold their details.
ERROR_COLUMNS = {
    "bad_column": "stray_cells",
    "bad_conversion": "unconverted",
    "bad_value": "broken_rules",
    "bad_reference": "missing_parents",
}


def cell_value(field: Field) -> Column:
    """Return a line's cell cast to the field's type, or null if it is omitted, null or cannot be converted."""
    return F.expr(
        parse_text_sql(cell_text_sql(CELL_NAMES_SQL, field.name), field.type)
    ).alias(field.name)


def pivot_cells(
    lines: DataFrame, spec: TableSpec, use_defaults: bool = True
) -> DataFrame:
    """Add a string column for each of the table's value fields, and ``stray_cells`` to flag invalid cell names.

    With ``use_defaults``, omitted columns take their defaults, using the line's received date as the
    load date. Explicit nulls are preserved.
    """

    def value_sql(field: Field) -> str:
        supplied = cell_text_sql("_names", field.name)
        if not (use_defaults and field.default):
            return supplied
        default = default_sql(field, load_date="date(received_at)")
        return f"if({has_cell_sql('_names', field.name)}, {supplied}, {default})"

    value_exprs = [f"{value_sql(field)} AS {field.name}" for field in spec.value_fields]
    has_invalid_name = has_invalid_cell_name_sql(
        "_names", [field.name for field in spec.value_fields]
    )
    return (
        lines.selectExpr("*", f"{CELL_NAMES_SQL} AS _names")
        .selectExpr(
            "*",
            *value_exprs,
            f"if({has_invalid_name}, 'column_list', NULL) AS stray_cells",
        )
        .drop("_names")
    )


def validate_lines(
    lines: DataFrame,
    spec: TableSpec,
    parents: Tables,
    large_parents: Container[str] | None = None,
) -> DataFrame:
    """Return each line with its values in stored form, plus ``fault`` and ``reason`` if it fails validation."""
    error_cases = " ".join(
        f"WHEN {column} IS NOT NULL THEN '{error_type}'"
        for error_type, column in ERROR_COLUMNS.items()
    )
    return validate_incoming_rows(
        pivot_cells(lines, spec), spec, parents, large_parents
    ).selectExpr(
        "line_id",
        "batch_id",
        *(field.name for field in spec.supplied_fields),
        "cells",
        f"CASE {error_cases} END AS fault",
        f"coalesce({', '.join(ERROR_COLUMNS.values())}) AS reason",
    )
