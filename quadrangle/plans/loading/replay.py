"""Reprocess quarantined rows after their values or their parent rows have been corrected.

A correction specifies a table, a column and the primary key of the target rows. For a foreign key, the value
comes from the correction's id column of the same name. Otherwise it is ``new_value``, parsed like a feed field.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.conversion import parse_text_sql
from quadrangle.model.spec import Field, TableSpec
from quadrangle.model.tables import TABLES
from quadrangle.operators.joins import (
    distinct_keys,
    lookup_join,
    filter_not_null,
    with_join_hint,
    union_all,
)
from quadrangle.operators.rules import any_of
from quadrangle.plans.loading.full_load import ensure_loaded
from quadrangle.plans.loading.judging import (
    REJECTIONS,
    validate_rows,
    map_parents_first,
    row_key_columns,
)
from quadrangle.plans.reports import publishing
from quadrangle.sources.scratch import materialize_with_count
from quadrangle.sources.staged import Source, open_tables
from quadrangle.sources.warehouse import REPLAY, Change, Warehouse


def replay_quarantine(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Correct and revalidate the quarantined rows, leaving loaded rows unchanged.

    ``source`` contains the corrections, and an empty ``target`` is first loaded from it. Returns, for each
    quarantined primary key, the number of recovered rows and the remaining row counts by rejection type.
    """
    staged = open_tables(spark, source)
    warehouse = Warehouse(spark, target, database)
    ensure_loaded(staged, warehouse)
    summary = replay(warehouse, staged["correction"])
    publishing.publish_all(warehouse)
    return summary


def replay(warehouse: Warehouse, corrections: DataFrame) -> DataFrame:
    """Apply each column's latest valid correction to the quarantined rows, and load those that pass validation.

    Recovered parents satisfy their children's foreign keys, and loaded rows take precedence on key conflicts.
    Rows that still fail stay in quarantine with their corrected values and updated reason. Feed lines are not
    replayed, as they are accepted or rejected per batch. All tables are updated in one commit, together with
    ``<root>/unused_corrections``, which lists the corrections that are ``unusable`` or match no quarantined row.
    """
    transaction = Change(warehouse)
    applied_by_table = []
    n_corrections = corrections.count()

    def replay_table(spec: TableSpec) -> DataFrame:
        quarantine = warehouse.quarantine(spec.name)
        rows = quarantine.filter("line_id IS NULL")
        valid_corrections = corrections.filter(_is_valid_correction_sql(spec))
        corrected, n_rows = materialize_with_count(
            _corrected(rows, valid_corrections, spec, n_corrections)
        )
        applied_by_table.append(
            lookup_join(
                valid_corrections,
                with_join_hint(distinct_keys(rows, *spec.primary_key), n_rows),
                spec.primary_key,
                "semi",
            )
        )
        existing_by_constraint = dict.fromkeys(spec.keys, warehouse[spec.name])
        validated = validate_rows(
            corrected, spec, transaction, holders=existing_by_constraint
        )
        written = transaction.append(
            spec.name,
            union_all([validated, filter_not_null(quarantine, "line_id")]),
            REPLAY,
        )
        return (
            written.filter("line_id IS NULL")
            .groupBy(row_key_columns(spec))
            .agg(
                F.count("*").alias("quarantined_rows"),
                F.count_if(F.isnull("rejection")).alias("recovered_rows"),
                *(
                    F.count_if(F.col("rejection") == rejection).alias(
                        f"{rejection}_rows"
                    )
                    for rejection in REJECTIONS
                ),
            )
        )

    summaries = map_parents_first(warehouse.spark, TABLES.values(), replay_table)
    problem_sql = f"if({any_of(map(_is_valid_correction_sql, TABLES.values()))}, 'no_quarantined_row', 'unusable') AS problem"
    applied = with_join_hint(union_all(applied_by_table), n_corrections)
    unused = corrections.selectExpr("correction_id", problem_sql).join(
        applied, "correction_id", "anti"
    )
    transaction.record(warehouse.files("unused_corrections"), unused)
    transaction.commit()
    return union_all(summaries)


def _get_correctable_fields(spec: TableSpec) -> list[Field]:
    return [field for field in spec.fields if field.name not in spec.primary_key]


def _corrected_value_sql(field: Field) -> str:
    return field.name if field.parent else parse_text_sql("new_value", field.type)


def _is_valid_correction_sql(spec: TableSpec) -> str:
    def build_field_predicate(field: Field) -> str:
        is_parsable_sql = (
            "true"
            if field.parent
            else f"new_value IS NULL OR {_corrected_value_sql(field)} IS NOT NULL"
        )
        return f"column_name = '{field.name}' AND ({is_parsable_sql})"

    return f"table_name = '{spec.name}' AND ({any_of(map(build_field_predicate, _get_correctable_fields(spec)))})"


def _corrected(
    rows: DataFrame, valid_corrections: DataFrame, spec: TableSpec, n_corrections: int
) -> DataFrame:
    agg_exprs, select_exprs = [], []
    for field in _get_correctable_fields(spec):
        fix_column = f"_fix_{field.name}"
        correction_struct = (
            f"struct(correction_id, {_corrected_value_sql(field)} AS value)"
        )
        agg_exprs.append(
            F.expr(
                f"max({correction_struct}) FILTER (WHERE column_name = '{field.name}') AS {fix_column}"
            )
        )
        select_exprs.append(
            f"if({fix_column} IS NULL, {field.name}, {fix_column}.value) AS {field.name}"
        )
    latest_corrections = (
        filter_not_null(valid_corrections, *spec.primary_key)
        .groupBy(*spec.primary_key)
        .agg(*agg_exprs)
    )
    return lookup_join(
        rows,
        with_join_hint(latest_corrections, n_corrections),
        spec.primary_key,
        "left",
    ).selectExpr(*spec.primary_key, *select_exprs)
