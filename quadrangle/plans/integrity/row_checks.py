"""Row-level constraint checks.

Most return ``table_name, column_name, row_id, member_id, n_rows``. ``row_id`` is a table's first
column, and ``member_id`` is the second key column of a link table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.model.spec import TableSpec
from quadrangle.model.tables import CAMPUS_EVENT, TABLES
from quadrangle.operators import rules
from quadrangle.operators.joins import union_all
from quadrangle.sources.staged import Source, Tables, open_tables


def _count_row_violations(
    tables: Tables, rule_family: Callable[[TableSpec], rules.RuleConditions]
) -> DataFrame:
    violation_dfs = []
    for spec in TABLES.values():
        if conditions := rule_family(spec):
            row_id, member_id = (*spec.primary_key, "bigint(NULL)")[:2]
            violation_dfs.append(
                rules.explode_violations(
                    tables[spec.name], conditions, "column_name"
                ).selectExpr(
                    f"'{spec.name}' AS table_name",
                    "column_name",
                    f"{row_id} AS row_id",
                    f"{member_id} AS member_id",
                )
            )
    violations = union_all(violation_dfs)
    return violations.groupBy(violations.columns).agg(F.count("*").alias("n_rows"))


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Report nulls in required columns. Empty strings pass, and column defaults are not applied to nulls."""
    return _count_row_violations(open_tables(spark, source), rules.missing_values)


def check_length(spark: SparkSession, source: Source) -> DataFrame:
    """Report strings that exceed their column's maximum length, ignoring trailing spaces."""
    return _count_row_violations(open_tables(spark, source), rules.overlong_text)


def check_value_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Report capacities, quantities, prices and ratings outside their allowed range."""
    return _count_row_violations(open_tables(spark, source), rules.out_of_range)


def check_lower_bound(spark: SparkSession, source: Source) -> DataFrame:
    """Report only the capacities, quantities and prices that are below their minimum."""
    return _count_row_violations(open_tables(spark, source), rules.below_minimum)


def check_between(spark: SparkSession, source: Source) -> DataFrame:
    """Report only the ratings that are outside their allowed range."""
    return _count_row_violations(open_tables(spark, source), rules.outside_interval)


def check_allowed_values(spark: SparkSession, source: Source) -> DataFrame:
    """Report statuses that are not among the allowed values, ignoring case and trailing spaces."""
    tables = open_tables(spark, source)
    return union_all(
        tables[spec.name]
        .filter(is_invalid)
        .selectExpr(
            f"'{spec.name}' AS table_name",
            f"{spec.identity} AS row_id",
            f"{column} AS bad_value",
        )
        for spec in TABLES.values()
        for column, is_invalid in rules.unlisted_values(spec).items()
    )


def check_time_order(spark: SparkSession, source: Source) -> DataFrame:
    """Report events that do not end after they start. Events with a null start or end time pass."""
    is_misordered = rules.any_of(rules.misordered_times(CAMPUS_EVENT).values())
    events = open_tables(spark, source)["campus_event"]
    return events.filter(is_misordered).select("event_id", *CAMPUS_EVENT.period)
