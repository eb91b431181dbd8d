"""Apply the feed incrementally, processing each batch once, at its deadline."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.times import epoch_micros
from quadrangle.model.spec import TableSpec
from quadrangle.operators.joins import lookup_join, union_all
from quadrangle.operators.ordering import number_rows
from quadrangle.operators.parallel import map_concurrently
from quadrangle.plans.intake.batches import (
    LATE,
    validate_batches,
    get_unprocessed_lines,
)
from quadrangle.sources.feed import FEED_TARGETS, get_distinct_lines
from quadrangle.sources.scratch import materialize
from quadrangle.sources.staged import Source, Tables, open_tables
from quadrangle.sources.warehouse import INTAKE, Change, Warehouse

PENDING_LINES = "intake_held"


def intake_late_lines(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    wait_hours: int = 24,
    final: bool = True,
) -> DataFrame:
    """Process each batch ``wait_hours`` after its first line is received, and quarantine late-arriving lines.

    Batches are applied in order of deadline, then id. Unless the feed is ``final``, a batch stays pending for a later
    run on the same ``target`` until the watermark (the latest ``received_at``) passes its deadline. Returns each line
    of a processed batch with its outcome in ``fate``: ``stored``, ``rejected`` with its batch, or ``late``.
    """
    staged = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    watermark = (
        None
        if final
        else staged["intake_line"].agg(F.max(epoch_micros("received_at"))).first()[0]
    )

    def apply_to_table(spec: TableSpec) -> DataFrame:
        lines = _get_undecided_lines(warehouse, staged, spec)
        deadline = F.min("received_at") + timedelta(hours=wait_hours)
        batches = (
            lines.filter("rejection IS NULL")
            .groupBy("batch_id")
            .agg(deadline.alias("decided_at"))
        )
        due = (
            batches
            if final
            else batches.filter(epoch_micros("decided_at") < F.lit(watermark))
        )
        _commit_due_batches(
            warehouse,
            staged,
            spec,
            lines,
            materialize(number_rows(due, ["decided_at", "batch_id"], "turn")),
        )
        return _get_line_outcomes(warehouse.ledger(spec.name), spec)

    return union_all(map_concurrently(spark, apply_to_table, FEED_TARGETS))


def _get_undecided_lines(
    warehouse: Warehouse, staged: Tables, spec: TableSpec
) -> DataFrame:
    """Return new and pending lines, with ``rejection`` set if an earlier run processed their batch."""
    lines = get_distinct_lines(staged["intake_line"], spec)
    pending = warehouse.files_of_load(PENDING_LINES, spec.name)
    if pending.current_writes():
        lines = lines.union(pending.read(lines.schema).select(lines.columns)).distinct()
    return materialize(get_unprocessed_lines(lines, warehouse.ledger(spec.name)))


def _commit_due_batches(
    warehouse: Warehouse,
    staged: Tables,
    spec: TableSpec,
    lines: DataFrame,
    due: DataFrame,
) -> None:
    """Commit the outcomes of the ``due`` batches and the remaining pending lines in one transaction."""
    rejection = F.coalesce(
        "rejection", F.when(F.col("received_at") > F.col("decided_at"), LATE)
    )
    with_deadlines = lookup_join(lines, due, ["batch_id"], "left").withColumn(
        "rejection", rejection
    )
    on_time = with_deadlines.filter("rejection IS NULL")

    # Batches are validated in id order, so temporarily replace each id with its position in deadline order.
    renumbered = on_time.filter("turn IS NOT NULL").withColumn(
        "batch_id", F.col("turn")
    )
    validated = validate_batches(warehouse, staged, spec, renumbered).withColumnRenamed(
        "batch_id", "turn"
    )
    outcomes = union_all(
        [
            lookup_join(validated, due, ["turn"]),
            with_deadlines.filter("rejection IS NOT NULL"),
        ]
    )

    transaction = Change(warehouse)
    transaction.append(spec.name, outcomes.drop("turn"), INTAKE)
    transaction.record(
        warehouse.files_of_load(PENDING_LINES, spec.name),
        on_time.filter("turn IS NULL"),
    )
    transaction.commit()


def _get_line_outcomes(ledger: DataFrame, spec: TableSpec) -> DataFrame:
    outcomes = ledger.filter(F.col("outcome") != LATE).selectExpr(
        "batch_id", "decided_at", "outcome AS batch_outcome"
    )
    return lookup_join(
        ledger.drop("decided_at"), outcomes.distinct(), ["batch_id"]
    ).selectExpr(
        "line_id",
        f"'{spec.name}' AS target_table",
        "batch_id",
        "decided_at",
        "batch_outcome",
        f"CASE outcome WHEN '{LATE}' THEN '{LATE}' WHEN 'accepted' THEN 'stored' ELSE 'rejected' END AS fate",
    )
