"""Exact arithmetic for monetary amounts and for sorting by a ratio."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_zero(name: str) -> Column:
    """Replace nulls with 0 and keep the column name, typically after an outer join."""
    return F.coalesce(name, F.lit(0)).alias(name)


def as_money(name: str) -> Column:
    """Cast a price total to the decimal type used in reports, replacing null with 0.00."""
    return or_zero(name).cast("decimal(20,2)").alias(name)


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Return a sort key for a ratio of counts that preserves exact ordering and ties.

    Two different fractions with denominators below 10^12 differ by more than 10^-24, and these
    casts make Spark keep 24 decimal places. Doubles can collide once denominators reach about 10^8.
    """
    return numerator.cast("decimal(14,0)") / denominator.cast("decimal(23,0)")
