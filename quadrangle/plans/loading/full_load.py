"""Rebuild the warehouse tables from staged data."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.model.spec import TableSpec
from quadrangle.model.tables import TABLES, with_ancestors
from quadrangle.operators import rules
from quadrangle.operators.duplicates import compute_key_stats
from quadrangle.operators.joins import (
    BROADCAST_ROWS,
    create_placeholder_rows,
    union_all,
)
from quadrangle.operators.parallel import map_concurrently
from quadrangle.plans.integrity.audit import audit
from quadrangle.plans.loading.judging import (
    REJECTIONS,
    validate_rows,
    map_parents_first,
)
from quadrangle.plans.reports import publishing
from quadrangle.sources.staged import Source, Tables, open_tables
from quadrangle.sources.warehouse import Change, Warehouse

# Approximate row count above which a parent table's keys are too large to broadcast.
LARGE_PARENT_ROWS = BROADCAST_ROWS


def load_tables(
    staged: Tables, warehouse: Warehouse, table_names: Collection[str] = TABLES
) -> None:
    """Overwrite the named tables and their ancestors, quarantining rows that fail validation.

    Foreign keys are checked against the loaded parent rows, so rejections cascade. All other existing
    warehouse tables are reloaded too, to avoid orphaning their rows. All tables are replaced in one commit.

    Key statistics are computed first, so validation shuffles full rows only if they may be duplicates or
    orphans. A table with more than one key range is then shuffled once, to partition it by range.
    """
    specs = with_ancestors(
        [
            *table_names,
            *(name for name in TABLES if name not in table_names and name in warehouse),
        ]
    )
    key_stats = compute_key_stats(
        {
            (spec.name, key_type): staged[spec.name].selectExpr(
                rules.normalized_key_exprs(spec, key)
            )
            for spec in specs
            for key_type, key in spec.keys.items()
        }
    )
    large_tables = [
        spec.name
        for spec in specs
        if key_stats[spec.name, "primary_key"].n_rows > LARGE_PARENT_ROWS
    ]
    txn = Change(warehouse)

    def load_table(spec: TableSpec) -> None:
        table_stats = {
            key_type: key_stats[spec.name, key_type] for key_type in spec.keys
        }
        validated_df = validate_rows(
            staged[spec.name], spec, txn, census=table_stats, large_parents=large_tables
        )
        n_ranges = warehouse.ranges_for(table_stats["primary_key"].n_rows)
        txn.load(
            spec.name, validated_df, n_ranges, keys=staged[spec.name], is_snapshot=True
        )

    map_parents_first(warehouse.spark, specs, load_table)
    txn.commit()


def ensure_loaded(
    staged: Tables, warehouse: Warehouse, table_names: Collection[str] = TABLES
) -> None:
    """Load the named tables if the warehouse is empty. Raises ``ValueError`` rather than overwrite a partial load."""
    existing_tables = [name for name in TABLES if name in warehouse]
    if not existing_tables:
        load_tables(staged, warehouse, table_names)
    elif missing := [
        spec.name
        for spec in with_ancestors(table_names)
        if spec.name not in existing_tables
    ]:
        raise ValueError(
            f"{warehouse.root} lacks {', '.join(missing)}; run a full load first"
        )


def load_summary(warehouse: Warehouse) -> DataFrame:
    """Count the input, loaded and rejected rows of each table's latest load, based on the written files."""

    def read_row_statuses(name: str) -> DataFrame:
        last_load = warehouse.offered(name, warehouse.files(name).current_writes()[:1])
        return last_load.selectExpr(
            f"'{name}' AS table_name", "coalesce(rejection, 'loaded') AS fate"
        )

    status_counts = [
        F.count_if(F.col("fate") == status).alias(f"{status}_rows")
        for status in ("loaded", *REJECTIONS)
    ]
    return (
        union_all(
            [
                *map(read_row_statuses, TABLES),
                create_placeholder_rows(warehouse.spark, "table_name", TABLES),
            ]
        )
        .groupBy("table_name")
        .agg(F.count("fate").alias("offered_rows"), *status_counts)
    )


def load_dataset(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Rebuild all warehouse tables, enforcing every declared rule, and publish the reports.

    In order of precedence, a row is invalid if it violates a row-level rule, orphaned if a parent was
    not loaded, or a duplicate if another row with its key is loaded. Rejected rows are quarantined with
    a reason. Returns those counts per table. The load is idempotent, even after an interrupted run.
    """
    warehouse = Warehouse(spark, target, database)
    load_tables(open_tables(spark, source), warehouse)
    publishing.publish_all(warehouse)
    return load_summary(warehouse)


def load_dataset_strict(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Audit all staged tables, and overwrite the warehouse tables only if there are no violations.

    Returns the number of violating rows per table and rule type, and whether the load was published. The
    audit is also written to ``<target>/load_audit``.
    """
    staged = open_tables(spark, source)
    warehouse = Warehouse(spark, target, database)
    report = warehouse.files("load_audit").replace(audit(spark, staged))
    is_clean = report.filter(F.col("violating_rows") > 0).isEmpty()
    if is_clean:
        txn = Change(warehouse)

        def load_table(spec: TableSpec) -> None:
            df = staged[spec.name]
            txn.load(
                spec.name,
                rules.trim_excess_padding(df, spec),
                warehouse.ranges_for(df.count()),
                is_snapshot=True,
            )

        map_concurrently(spark, load_table, TABLES.values())
        txn.commit()
        publishing.publish_all(warehouse)
    return report.withColumn("published", F.lit(is_clean))


def load_and_rank_events(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Load feedback and the tables it depends on, then publish and return the event ranking."""
    warehouse = Warehouse(spark, target, database)
    load_tables(open_tables(spark, source), warehouse, ["feedback"])
    return spark.table(publishing.publish_event_ranking(warehouse))


def load_and_profile_students(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Load registrations, feedback and the tables they depend on, then publish and return the student profiles."""
    warehouse = Warehouse(spark, target, database)
    load_tables(open_tables(spark, source), warehouse, ["registration", "feedback"])
    return spark.table(publishing.publish_student_profile(warehouse))
