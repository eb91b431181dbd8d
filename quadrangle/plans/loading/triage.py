"""Root cause analysis of rejected rows, for prioritizing fixes after a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.model.tables import TABLES
from quadrangle.operators.joins import union_all
from quadrangle.plans.loading.full_load import load_tables
from quadrangle.sources.staged import Source, open_tables
from quadrangle.sources.warehouse import Warehouse


def find_blocking_parents(warehouse: Warehouse) -> DataFrame:
    """Build the ``rejection_root_causes`` report from the quarantine tables of a loaded warehouse."""
    quarantines = {name: warehouse.quarantine(name) for name in TABLES}
    orphaned_references = union_all(
        quarantines[spec.name]
        .filter(
            f"rejection = 'orphaned' AND contains(reason, 'parent:{foreign_key.name}')"
        )
        .selectExpr(
            f"'{foreign_key.parent}' AS parent_table",
            f"{foreign_key.name} AS parent_id",
        )
        for spec in TABLES.values()
        for foreign_key in spec.foreign_keys
    )
    rejected_parents = union_all(
        quarantines[name].selectExpr(
            f"'{name}' AS parent_table",
            f"{TABLES[name].identity} AS parent_id",
            "rejection",
        )
        for name in sorted(
            {parent for spec in TABLES.values() for parent in spec.parents}
        )
    )
    return (
        union_all([orphaned_references, rejected_parents])
        .groupBy("parent_table", "parent_id")
        .agg(
            F.coalesce(F.min("rejection"), F.lit("absent")).alias("cause"),
            F.count_if(F.isnull("rejection")).alias("orphaned_rows"),
        )
        .filter("orphaned_rows > 0")
    )


def rejection_root_causes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load all tables and count the otherwise valid rows orphaned by each missing parent.

    ``cause`` says why the parent is missing: it is ``invalid``, a ``duplicate``, itself
    ``orphaned``, or ``absent`` from the staged rows. A row with two missing parents counts toward both.
    """
    warehouse = Warehouse(spark, target)
    load_tables(open_tables(spark, source), warehouse)
    return find_blocking_parents(warehouse)
