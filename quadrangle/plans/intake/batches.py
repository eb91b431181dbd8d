"""Apply each of the feed's batches to a stored table atomically and exactly once.

A run validates all pending batches of a table together and stores the result in a single write:
accepted rows go to the table, and the lines of rejected batches go to its quarantine. Each line's
outcome is then copied from that write to the ledger, which is retained until the table is reloaded. A run
interrupted before the write changes nothing. If it is interrupted after the write, the next run
only has to complete the ledger.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.model.spec import TableSpec
from quadrangle.operators.bloom import apply_bloom_filter
from quadrangle.operators.claims import find_rejected_batches
from quadrangle.operators.joins import (
    lookup_join,
    filter_not_null,
    with_join_hint,
    union_all,
)
from quadrangle.operators.parallel import run_concurrently
from quadrangle.operators.rules import find_large_parents
from quadrangle.plans.intake.lines import validate_lines
from quadrangle.plans.loading.inserts import key_conflict_reason, with_identity
from quadrangle.sources.feed import get_distinct_lines
from quadrangle.sources.scratch import materialize, materialize_with_count
from quadrangle.sources.staged import Tables
from quadrangle.sources.warehouse import INTAKE, Warehouse

LATE = "late"


def ensure_stored(warehouse: Warehouse, staged: Tables, name: str) -> None:
    """Initialize a stored table from the staged rows if it does not exist in the warehouse."""
    if name not in warehouse:
        warehouse.replace(
            name, staged[name], warehouse.ranges_for(staged[name].count())
        )


def get_valid_parent_ids(
    warehouse: Warehouse, staged: Tables, spec: TableSpec
) -> Tables:
    """Return each parent table's staged ids, restricted to its stored ids if the table is in the warehouse."""
    parents = {}
    for key in spec.foreign_keys:
        ids = staged[key.parent].select(key.name)
        if key.parent in warehouse:
            ids = ids.join(with_join_hint(warehouse[key.parent]), key.name, "semi")
        parents[key.parent] = ids
    return parents


def apply_batches(
    warehouse: Warehouse,
    staged: Tables,
    spec: TableSpec,
    through_batch: int | None = None,
    stored_parents: bool = False,
) -> DataFrame:
    """Apply a table's batches that are not yet in its ledger, and return all batch outcomes.

    The result is equivalent to applying them sequentially by ascending ``batch_id``, up to and including
    ``through_batch``. A line whose parent is not in ``get_valid_parent_ids`` makes its batch ``faulty``.
    With ``stored_parents``, parents are checked against the warehouse only, and the outcome is ``orphaned``.
    A batch is validated using the lines available at the time; later arrivals are quarantined as ``late``.
    """
    lines = get_distinct_lines(staged["intake_line"], spec)
    if through_batch is not None:
        lines = lines.filter(F.col("batch_id") <= through_batch)

    ledger, late_dfs = warehouse.ledger(spec.name), []
    if ledger is not None:
        lines, n_unprocessed = materialize_with_count(
            get_unprocessed_lines(lines, ledger)
        )
        if n_unprocessed == 0:
            warehouse.refresh_catalog(spec.name)
            return _summarise_batch_outcomes(ledger, spec)
        late_dfs = [lines.filter("rejection IS NOT NULL")]
        lines = lines.filter("rejection IS NULL")

    validated = validate_batches(warehouse, staged, spec, lines, stored_parents)
    warehouse.append(spec.name, union_all([validated, *late_dfs]), INTAKE)
    return _summarise_batch_outcomes(warehouse.ledger(spec.name), spec)


def get_appended_rows(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Return the stored rows that came from the feed, with the primary key and ``line_id`` columns first."""
    non_key_columns = [name for name in spec.columns if name not in spec.primary_key]
    return filter_not_null(warehouse.stored(spec.name), "line_id").select(
        *spec.primary_key, "line_id", *non_key_columns
    )


def get_unprocessed_lines(lines: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Return the lines not yet in the ledger, with ``rejection`` set to ``late`` if their batch already is."""
    if ledger is None:
        return lines.withColumn("rejection", F.lit(None).cast("string"))
    processed_batches = ledger.selectExpr(
        "batch_id", f"'{LATE}' AS rejection"
    ).distinct()
    return lookup_join(
        lines.join(ledger, "line_id", "anti"), processed_batches, ["batch_id"], "left"
    )


def validate_batches(
    warehouse: Warehouse,
    staged: Tables,
    spec: TableSpec,
    lines: DataFrame,
    stored_parents: bool = False,
) -> DataFrame:
    """Return accepted lines as keyed rows, and rejected lines with their cells and their batch's ``rejection``.

    A table missing from the warehouse is copied from the staged one concurrently with validation.
    """
    is_stored = spec.name in warehouse
    stored = (warehouse if is_stored else staged)[spec.name]
    parents = (
        warehouse if stored_parents else get_valid_parent_ids(warehouse, staged, spec)
    )

    def get_max_id() -> int | None:
        if not spec.identity:
            return None
        return (
            warehouse.highest_id(spec.name)
            if is_stored
            else stored.agg(F.max(spec.identity)).first()[0]
        )

    def resolve_outcomes() -> DataFrame:
        run_validation = partial(
            materialize,
            validate_lines(lines, spec, parents, find_large_parents(spec, parents)),
        )
        validated, max_id = run_concurrently(
            warehouse.spark, run_validation, get_max_id
        )
        return _resolve_line_outcomes(
            validated,
            spec,
            stored,
            max_id,
            without_parent="orphaned" if stored_parents else "faulty",
        )

    return run_concurrently(
        warehouse.spark,
        resolve_outcomes,
        partial(ensure_stored, warehouse, staged, spec.name),
    )[0]


def _resolve_line_outcomes(
    lines: DataFrame,
    spec: TableSpec,
    stored: DataFrame,
    max_id: int | None,
    without_parent: str,
) -> DataFrame:
    line_rejection = F.when(F.col("fault") == "bad_reference", without_parent).when(
        F.isnotnull("fault"), "faulty"
    )
    rejections = _find_batch_rejections(
        lines.withColumn("objection", line_rejection), spec, stored
    )
    accepted = lookup_join(
        lines.drop("cells", "fault", "reason"), rejections, ["batch_id"], "anti"
    )
    if spec.identity:
        accepted = with_identity(accepted, spec, max_id, ["batch_id", "line_id"])
    reason = F.expr(
        f"if(rejection = 'duplicate', '{key_conflict_reason(spec)}', reason)"
    )
    return union_all(
        [
            accepted,
            lookup_join(lines.drop("fault"), rejections, ["batch_id"]).withColumn(
                "reason", reason
            ),
        ]
    )


def _find_batch_rejections(
    lines: DataFrame, spec: TableSpec, stored: DataFrame
) -> DataFrame:
    """Return ``batch_id, rejection`` for rejected batches. Precedence is ``faulty``, ``orphaned``, ``duplicate``."""
    key = spec.supplied_key
    if not key:
        rejections = (
            filter_not_null(lines, "objection")
            .groupBy("batch_id")
            .agg(F.min("objection").alias("rejection"))
        )
        return with_join_hint(materialize(rejections))

    batch_keys = lines.groupBy("batch_id", *key).agg(
        F.min("objection").alias("objection"), (F.count("*") > 1).alias("repeated")
    )
    # Apply a Bloom filter at the table scan to keep the shuffle proportional to the feed size.
    stored_keys = (
        apply_bloom_filter(stored.select(*key), lines, key)
        .distinct()
        .withColumn("stored", F.lit(True))
    )
    rejection = F.coalesce(F.min("objection"), F.lit("duplicate"))
    invalid_batches, n_invalid = materialize_with_count(
        lookup_join(batch_keys, stored_keys, key, "left")
        .filter(F.isnotnull("objection") | F.col("repeated") | F.col("stored"))
        .groupBy("batch_id")
        .agg(rejection.alias("rejection"))
    )
    candidates = lookup_join(
        lines.select("batch_id", *key),
        with_join_hint(invalid_batches, n_invalid),
        ["batch_id"],
        "anti",
    )
    conflicting_batches = find_rejected_batches(candidates, key).withColumn(
        "rejection", F.lit("duplicate")
    )
    return with_join_hint(invalid_batches.unionByName(conflicting_batches))


def _summarise_batch_outcomes(ledger: DataFrame, spec: TableSpec) -> DataFrame:
    return (
        ledger.filter(F.col("outcome") != LATE)
        .groupBy(F.lit(spec.name).alias("target_table"), "batch_id", "outcome")
        .agg(
            F.count("*").alias("n_lines"),
            F.min("new_id").alias("first_id"),
            F.max("new_id").alias("last_id"),
            F.min("reason").alias("reason"),
        )
        .select(
            "target_table",
            "batch_id",
            "n_lines",
            "outcome",
            "first_id",
            "last_id",
            "reason",
        )
    )
