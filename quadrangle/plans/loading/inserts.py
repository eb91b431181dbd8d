"""Insert an arbitrary DataFrame into a warehouse table atomically."""

from collections.abc import Container, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrangle.model.spec import TableSpec
from quadrangle.model.tables import TABLES
from quadrangle.operators import rules
from quadrangle.operators.binding import align_columns, coerce_types
from quadrangle.operators.bloom import apply_bloom_filter
from quadrangle.operators.duplicates import find_duplicate_keys
from quadrangle.operators.joins import lookup_join, filter_not_null
from quadrangle.operators.ordering import number_rows
from quadrangle.operators.parallel import map_concurrently
from quadrangle.sources.scratch import materialize, materialize_with_metrics
from quadrangle.sources.staged import Tables
from quadrangle.sources.warehouse import Warehouse


class RejectedInsert(ValueError):
    """An insert failed validation and wrote nothing. ``offenders`` contains the rejected rows and their reasons."""

    def __init__(self, table: str, n_rejected: int, example: str, offenders: DataFrame):
        super().__init__(
            f"{n_rejected} rows cannot be inserted into {table}, e.g. for {example}"
        )
        self.offenders = offenders


def validate_incoming_rows(
    df: DataFrame,
    spec: TableSpec,
    parents: Tables,
    large_parents: Container[str] | None = None,
) -> DataFrame:
    """Cast incoming rows to the table's types and check row-level rules and foreign keys.

    Adds ``unconverted``, ``broken_rules`` and ``missing_parents``, which are null for valid rows.
    See ``rules.build_foreign_key_checker`` for ``large_parents``.
    """
    typed_df = rules.trim_excess_padding(coerce_types(df, spec), spec)
    checked_df = typed_df.withColumn(
        "broken_rules", rules.row_rule_violations(spec, ignoring=spec.identity)
    )
    return rules.with_missing_parents(checked_df, spec, parents, large_parents)


def key_conflict_reason(spec: TableSpec) -> str:
    return f"duplicate:{'+'.join(spec.supplied_key)}"


def with_identity(
    df: DataFrame,
    spec: TableSpec,
    last_id: int | None,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Assign consecutive identity values after ``last_id``, starting at 1 if it is ``None``."""
    return number_rows(df, order_by, spec.identity, start=(last_id or 0) + 1)


def create_tables(warehouse: Warehouse) -> None:
    """Create any missing warehouse tables as empty tables."""

    def create_table(spec: TableSpec) -> None:
        columns = [
            f"CAST(NULL AS {field.type}) AS {field.name}" for field in spec.fields
        ]
        warehouse.replace(spec.name, warehouse.spark.range(0).selectExpr(columns))

    missing = [spec for spec in TABLES.values() if spec.name not in warehouse]
    map_concurrently(warehouse.spark, create_table, missing)


def insert(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    *,
    order_by: Sequence[Column | str] = (),
    today: date | None = None,
) -> DataFrame:
    """Append ``df`` to a warehouse table, enforcing all of its rules, and return the rows as stored.

    Columns are matched by name, omitted columns get their default, and strings are cast. Generated keys
    are assigned in order of ``order_by``, then of the row values. ``today`` pins the default registration date.
    Raises ``ColumnListError`` or ``RejectedInsert`` without writing anything or consuming an identity value.
    """
    spec = TABLES[table]
    existing_df = warehouse[table]
    incoming_df = align_columns(df, spec, today)
    validated_df = _with_key_conflicts(
        validate_incoming_rows(incoming_df, spec, warehouse), spec, existing_df
    )
    reason = F.coalesce(
        "unconverted", "broken_rules", "missing_parents", "key_conflict"
    )
    validated_df, metrics = materialize_with_metrics(
        validated_df.select(*incoming_df.columns, reason.alias("reason")),
        offenders=F.count("reason"),
        example=F.min("reason"),
    )
    if metrics["offenders"]:
        raise RejectedInsert(
            table,
            metrics["offenders"],
            metrics["example"],
            filter_not_null(validated_df, "reason"),
        )
    if spec.identity:
        validated_df = with_identity(
            validated_df,
            spec,
            warehouse.highest_id(table),
            [*order_by, *incoming_df.columns],
        )
    return warehouse.append(table, validated_df.select(spec.columns))


def _with_key_conflicts(
    df: DataFrame, spec: TableSpec, existing_df: DataFrame
) -> DataFrame:
    """Set ``key_conflict`` on rows whose key is duplicated in the input or already exists in the table."""
    key = spec.supplied_key
    if not key:
        return df.withColumn("key_conflict", F.lit(None))
    key_exprs = dict(
        zip(
            (f"_key_{name}" for name in key),
            map(F.expr, rules.normalized_key_exprs(spec, key)),
        )
    )
    incoming_df = materialize(df.withColumns(key_exprs))
    join_keys = list(key_exprs)
    candidate_matches = apply_bloom_filter(
        existing_df.withColumns(key_exprs), incoming_df, join_keys
    )
    conflicts = find_duplicate_keys(
        incoming_df.select(join_keys).unionByName(candidate_matches.select(join_keys)),
        join_keys,
    ).select(*join_keys, F.lit(key_conflict_reason(spec)).alias("key_conflict"))
    return lookup_join(incoming_df, conflicts, join_keys, "left").drop(*join_keys)
