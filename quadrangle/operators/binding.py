"""Align an input DataFrame with a table schema: validate columns, apply defaults and cast types."""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.functions.conversion import conversion_sql
from quadrangle.functions.text import sql_string_literals
from quadrangle.model.spec import LOAD_DATE, Field, TableSpec
from quadrangle.operators.rules import concat_matching_names


class ColumnListError(ValueError):
    """Raised when an insert includes an identity, computed, unknown or duplicate column."""


def default_sql(field: Field, load_date: str) -> str:
    """Return a string-typed SQL expression for an omitted column: its default, or null if it has none."""
    if field.default == LOAD_DATE:
        return f"string({load_date})"
    return (
        "string(NULL)" if field.default is None else sql_string_literals(field.default)
    )


def align_columns(
    df: DataFrame, spec: TableSpec, today: date | None = None
) -> DataFrame:
    """Match column names case-insensitively and fill missing columns with their defaults.

    Nulls in existing columns are preserved. The load date defaults to the current date; pass
    ``today`` to override it for a reproducible run.
    """
    columns = [name.lower() for name in df.columns]
    insertable = {field.name for field in spec.supplied_fields}
    invalid_columns = [
        name
        for name, count in Counter(columns).items()
        if count > 1 or name not in insertable
    ]
    if invalid_columns:
        raise ColumnListError(
            f"cannot insert into {spec.name} with columns {', '.join(invalid_columns)}"
        )
    load_date = "current_date()" if today is None else f"DATE '{today.isoformat()}'"
    return df.toDF(*columns).selectExpr(
        [
            (
                field.name
                if field.name in columns
                else f"{default_sql(field, load_date)} AS {field.name}"
            )
            for field in spec.supplied_fields
        ]
    )


def coerce_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast columns to their declared types and record conversion failures in ``unconverted``."""
    dtypes = dict(df.dtypes)
    raw_names = {
        field.name: f"_raw_{field.name}"
        for field in spec.supplied_fields
        if dtypes[field.name] != field.type
    }
    casts = {
        name: F.expr(
            conversion_sql(raw_names[name], dtypes[name], spec.field(name).type)
        )
        for name in raw_names
    }
    failure_conditions = {
        f"conversion:{name}": f"{raw_names[name]} IS NOT NULL AND {name} IS NULL"
        for name in raw_names
    }
    return (
        df.withColumnsRenamed(raw_names)
        .withColumns(casts)
        .withColumn("unconverted", concat_matching_names(failure_conditions))
        .drop(*raw_names.values())
    )
