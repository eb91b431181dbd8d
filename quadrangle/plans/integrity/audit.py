"""Violation counts per table and rule family."""

from collections.abc import Container

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.model.spec import TableSpec
from quadrangle.model.tables import TABLES
from quadrangle.operators import rules
from quadrangle.operators.duplicates import find_duplicate_keys
from quadrangle.operators.joins import (
    distinct_keys,
    fits_broadcast,
    create_placeholder_rows,
    filter_not_null,
    union_all,
)
from quadrangle.operators.parallel import map_concurrently
from quadrangle.plans.integrity.key_checks import compute_id_stats
from quadrangle.sources.staged import Tables

RULE_FAMILIES = (*rules.ROW_RULES, "primary_key", "unique", "reference")


def audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return ``table_name, rule_family, violating_rows`` for each table and rule family, including zero counts.

    Families are evaluated independently: every row with a duplicate key counts as a violation, and a
    foreign key is satisfied if its parent row exists, even if that row is invalid.
    """
    zero_counts = create_placeholder_rows(spark, "table_name", TABLES).withColumns(
        {"rule_family": F.explode(F.lit(list(RULE_FAMILIES))), "n_rows": F.lit(0)}
    )
    id_stats = compute_id_stats(tables)
    unique_id_tables = {
        name for name, stats in id_stats.items() if stats.largest_group <= 1
    }
    large_tables = {
        name for name, stats in id_stats.items() if not fits_broadcast(stats.n_rows)
    }
    violations = map_concurrently(
        spark,
        lambda spec: _find_violations(
            tables, spec, spec.name in unique_id_tables, large_tables
        ),
        TABLES.values(),
    )
    return (
        union_all([zero_counts, *violations])
        .groupBy("table_name", "rule_family")
        .agg(F.sum("n_rows").alias("violating_rows"))
    )


def verify(spark: SparkSession, tables: Tables) -> None:
    """Raise ``RuntimeError`` if the tables violate any declared rule."""
    if violations := audit(spark, tables).filter("violating_rows > 0").collect():
        raise RuntimeError(
            f"the stored tables break these rules: {sorted(map(tuple, violations))}"
        )


def _find_violations(
    tables: Tables, spec: TableSpec, has_unique_ids: bool, large_tables: Container[str]
) -> DataFrame:
    df = tables[spec.name]
    conditions = {
        name: rules.any_of(family(spec).values())
        for name, family in rules.ROW_RULES.items()
    }
    violations = [
        rules.explode_violations(df, conditions, "rule_family").selectExpr(
            "rule_family", "bigint(1) AS n_rows"
        )
    ]
    if spec.foreign_keys:
        parent_keys = {
            key.parent: distinct_keys(tables[key.parent], key.name)
            for key in spec.foreign_keys
        }
        orphans = filter_not_null(
            rules.with_missing_parents(df, spec, parent_keys, large_tables),
            "missing_parents",
        )
        violations.append(
            orphans.selectExpr("'reference' AS rule_family", "bigint(1) AS n_rows")
        )
    for family, key in spec.keys.items():
        if has_unique_ids and key == spec.primary_key:
            continue
        duplicate_keys = find_duplicate_keys(df, rules.normalized_key_exprs(spec, key))
        violations.append(
            duplicate_keys.selectExpr(f"'{family}' AS rule_family", "n_rows")
        )
    return union_all(violations).withColumn("table_name", F.lit(spec.name))
