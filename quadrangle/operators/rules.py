"""A table spec's validation rules, expressed as Spark SQL conditions and joins.

Parquet does not enforce constraints, so loads, inserts and audits all validate rows with these rules.
Conditions are SQL strings, which are sent to the JVM in one call regardless of the number of rules.
"""

from collections.abc import Callable, Container, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrangle.functions.text import normalize_label_sql, sql_string_literals
from quadrangle.model.spec import Field, TableSpec
from quadrangle.operators.bitmaps import build_id_bitmap, with_membership
from quadrangle.operators.bloom import prefiltered_lookup
from quadrangle.operators.joins import (
    distinct_keys,
    fits_broadcast,
    lookup_join,
    filter_not_null,
    with_join_hint,
)
from quadrangle.sources.scratch import materialize_with_count
from quadrangle.sources.staged import Tables

RuleConditions = dict[str, str]
"""Maps each column a rule applies to onto a SQL condition that is true when the rule is violated."""


def missing_values(spec: TableSpec) -> RuleConditions:
    return {
        field.name: f"{field.name} IS NULL" for field in spec.fields if field.required
    }


def overlong_text(spec: TableSpec) -> RuleConditions:
    return {
        field.name: f"{_may_exceed_limit_sql(field)} AND {_trimmed_length_sql(field)} > {field.max_length}"
        for field in spec.fields
        if field.max_length
    }


def below_minimum(spec: TableSpec) -> RuleConditions:
    return {
        field.name: f"{field.name} < {field.at_least}"
        for field in spec.fields
        if field.at_least is not None
    }


def outside_interval(spec: TableSpec) -> RuleConditions:
    return {
        field.name: f"{field.name} NOT BETWEEN {field.between[0]} AND {field.between[1]}"
        for field in spec.fields
        if field.between
    }


def out_of_range(spec: TableSpec) -> RuleConditions:
    return below_minimum(spec) | outside_interval(spec)


def unlisted_values(spec: TableSpec) -> RuleConditions:
    return {
        field.name: f"{normalize_label_sql(field.name)} NOT IN ({sql_string_literals(*field.allowed).lower()})"
        for field in spec.fields
        if field.allowed
    }


def misordered_times(spec: TableSpec) -> RuleConditions:
    if not spec.period:
        return {}
    start, end = spec.period
    return {end: f"{end} <= {start}"}


# Row-level validation rules, keyed by rule type.
ROW_RULES: dict[str, Callable[[TableSpec], RuleConditions]] = {
    "required": missing_values,
    "length": overlong_text,
    "range": out_of_range,
    "status": unlisted_values,
    "time": misordered_times,
}


def any_of(conditions: Iterable[str]) -> str:
    return " OR ".join(f"({condition})" for condition in conditions) or "false"


def concat_matching_names(conditions: Mapping[str, str]) -> Column:
    """Return the comma-separated names of the matching conditions, or null if none match."""
    return F.expr(f"nullif(concat_ws(', ', {_matching_names_sql(conditions)}), '')")


def explode_violations(
    rows: DataFrame, conditions: Mapping[str, str], output_col: str
) -> DataFrame:
    """Return each row once per matching condition, with the condition's name in ``output_col``."""
    names = F.expr(f"explode(array_compact(array({_matching_names_sql(conditions)})))")
    return rows.filter(any_of(conditions.values())).withColumn(output_col, names)


def row_rule_violations(spec: TableSpec, ignoring: str | None = None) -> Column:
    """Return the row-level rules a row violates, e.g. ``required:name, length:email``, or null if there are none.

    ``ignoring`` names a column to exclude from validation, such as a key that has not been generated yet.
    """
    return concat_matching_names(
        {
            f"{rule_type}:{column}": condition
            for rule_type, build_conditions in ROW_RULES.items()
            for column, condition in build_conditions(spec).items()
            if column != ignoring
        }
    )


def find_large_parents(spec: TableSpec, parents: Tables) -> list[str]:
    """Return the names of the parent tables that have too many rows to broadcast."""
    return [name for name in spec.parents if not fits_broadcast(parents[name].count())]


def with_missing_parents(
    rows: DataFrame,
    spec: TableSpec,
    parents: Tables,
    large_parents: Container[str] | None = None,
) -> DataFrame:
    """Add ``missing_parents``: the non-null foreign keys with no matching parent row, or null if there are none.

    Keys must be unique within each parent table.
    """
    return build_foreign_key_checker(rows, spec, parents, large_parents)(rows)


def build_foreign_key_checker(
    rows: DataFrame,
    spec: TableSpec,
    parents: Tables,
    large_parents: Container[str] | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Build a reusable function that applies the ``with_missing_parents`` check to any subset of ``rows``.

    The ids of tables in ``large_parents`` are broadcast as a bitmap and other parent ids are broadcast directly, which
    avoids skew on heavily referenced parents. If the ids are too sparse for a bitmap, the missing ids are first
    computed from the key column alone. A small result is broadcast; otherwise only rows that may match it are shuffled.
    If ``large_parents`` is None, ``rows`` is read only once: each parent is counted, and large ones use a shuffle join.
    """
    bitmaps = {}
    missing_id_lookups = {}
    parent_id_lookups = {}
    conditions = {}
    for field in spec.foreign_keys:
        key, flag = field.name, f"_listed_{field.name}"
        ids = filter_not_null(parents[field.parent], key)
        if large_parents is not None and field.parent in large_parents:
            if (bitmap := build_id_bitmap(ids, key)) is not None:
                bitmaps[key, flag] = bitmap
                conditions[f"parent:{key}"] = f"{key} IS NOT NULL AND NOT {flag}"
                continue
            ids, n_ids = materialize_with_count(
                distinct_keys(rows, key).join(ids.hint("merge"), key, "anti")
            )
            missing_id_lookups[key] = ids.selectExpr(key, f"true AS {flag}"), n_ids
            conditions[f"parent:{key}"] = flag
        else:
            parent_id_lookups[key] = (
                with_join_hint(ids) if large_parents is None else F.broadcast(ids)
            ).selectExpr(key, f"true AS {flag}")
            conditions[f"parent:{key}"] = f"{key} IS NOT NULL AND {flag} IS NULL"

    def check_foreign_keys(df: DataFrame) -> DataFrame:
        flagged = df
        for (key, flag), bitmap in bitmaps.items():
            flagged = with_membership(flagged, bitmap, key, flag)
        for key, ids in parent_id_lookups.items():
            # A broadcast join needs no skew handling, and uses less memory with plain than with null-safe equality.
            flagged = (
                lookup_join(flagged, ids, [key], "left")
                if large_parents is None
                else flagged.join(ids, key, "left")
            )
        for key, (ids, n_ids) in missing_id_lookups.items():
            flagged = prefiltered_lookup(flagged, ids, [key], n_ids)
        return flagged.withColumn(
            "missing_parents", concat_matching_names(conditions)
        ).selectExpr(*df.columns, "missing_parents")

    return check_foreign_keys


def normalized_key_exprs(spec: TableSpec, key_cols: Iterable[str]) -> list[str]:
    """Return SQL expressions for the key columns, with string columns normalized for comparison."""
    return [
        normalize_label_sql(name) if spec.field(name).type == "string" else name
        for name in key_cols
    ]


def trim_excess_padding(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Trim trailing spaces beyond each column's length limit. Other characters are never truncated."""

    def trim_field(field: Field) -> Column:
        length_sql = f"length(rtrim({field.name})) + greatest({field.max_length} - {_trimmed_length_sql(field)}, 0)"
        return F.expr(
            f"if({_may_exceed_limit_sql(field)}, left({field.name}, {length_sql}), {field.name})"
        )

    return rows.withColumns(
        {field.name: trim_field(field) for field in spec.fields if field.max_length}
    )


def _matching_names_sql(conditions: Mapping[str, str]) -> str:
    return (
        ", ".join(
            f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
        )
        or "NULL"
    )


def _trimmed_length_sql(field: Field) -> str:
    """Return SQL for the length without trailing spaces, in the limit's unit (UTF-16 code units or characters)."""
    trimmed = f"rtrim({field.name})"
    return (
        f"int(octet_length(encode({trimmed}, 'UTF-16LE')) DIV 2)"
        if field.max_units
        else f"length({trimmed})"
    )


def _may_exceed_limit_sql(field: Field) -> str:
    """Return SQL for a constant-time byte length check that lets most values skip the exact length calculation."""
    return f"octet_length({field.name}) > {field.max_length}"
