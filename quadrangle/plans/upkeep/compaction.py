"""Compaction of the small files produced by appends."""

import logging
import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.text import row_digest
from quadrangle.model.tables import TABLES
from quadrangle.operators.joins import create_placeholder_rows, union_all
from quadrangle.operators.parallel import map_concurrently
from quadrangle.plans.intake.appends import resume_intake_after_stop
from quadrangle.sources.folders import file_sizes
from quadrangle.sources.staged import Source
from quadrangle.sources.warehouse import Change, Warehouse

log = logging.getLogger(__name__)


def compact_stored_tables(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    file_mb: int = 128,
) -> DataFrame:
    """Compact each stored table into files of about ``file_mb``, without changing any rows.

    If ``target`` is empty, the feed in ``source`` is ingested first. Quarantines, ledgers and id high-water marks
    are preserved. Returns each table's row and data file counts before and after, including superseded files.
    Superseded files written by this run are removed. The library never deletes files from earlier runs: they are
    listed in ``<target>/compaction_leftovers`` for the caller to expire, and are counted until then.
    """
    warehouse = Warehouse(spark, target)
    if not any(name in warehouse for name in TABLES):
        resume_intake_after_stop(spark, source, warehouse.root)
    table_names = [name for name in TABLES if name in warehouse]
    report = union_all(
        map_concurrently(
            spark, lambda name: compact(warehouse, name, file_mb << 20), table_names
        )
    )
    superseded = [
        folder
        for name in table_names
        for folder in warehouse.files(name).superseded_folders()
    ]
    warehouse.files("compaction_leftovers").replace(
        create_placeholder_rows(spark, "folder", superseded)
    )
    if superseded:
        log.warning(
            "%d superseded folders can be expired; see %s/compaction_leftovers",
            len(superseded),
            warehouse.root,
        )
    return report


def compact(warehouse: Warehouse, name: str, file_bytes: int) -> DataFrame:
    """Compact one table if needed and return its report row."""
    table = warehouse.files(name)

    def get_file_sizes(part: str = "*/section=stored/*") -> list[int]:
        return file_sizes(warehouse.spark, f"{table.path(part)}/part-*.parquet")

    def get_current_file_sizes(section: str) -> list[int]:
        return [
            size
            for part in table.current_parts(f"section={section}/*")
            for size in get_file_sizes(part)
        ]

    def get_target_file_count(sizes: list[int]) -> int:
        return max(math.ceil(sum(sizes) / file_bytes), 1)

    n_files_before, checksum_before, sizes = (
        len(get_file_sizes()),
        _checksum(warehouse.contents(name)),
        get_current_file_sizes("stored"),
    )
    # Stop once files average half the target size. Tiny files can shrink enough when merged to need another pass.
    while (
        len(sizes) > get_target_file_count(sizes)
        and sum(sizes) < len(sizes) * file_bytes / 2
    ):
        stored = warehouse.stored(name)
        quarantine = warehouse.quarantine(name)
        n_files = get_target_file_count(sizes)
        if n_files == 1:
            stored = stored.coalesce(1)
            quarantine = quarantine.coalesce(
                get_target_file_count(get_current_file_sizes("quarantine"))
            )
        txn = Change(warehouse, files_per_range=1)
        compacted = txn.rewrite(
            name,
            stored.union(quarantine),
            n_files,
            is_snapshot=warehouse.holds_snapshot(name),
        )
        if _checksum(compacted) != checksum_before:
            raise RuntimeError(
                f"the merged files of {name} do not hold the same rows, so they were not committed"
            )
        txn.commit()
        n_previous_files, sizes = len(sizes), get_current_file_sizes("stored")
        if len(sizes) >= n_previous_files:
            break
    warehouse.refresh_catalog(name)
    table.expire()

    metrics = {
        "rows_before": checksum_before.n_stored,
        "rows_after": warehouse[name].count(),
    }
    metrics |= {"files_before": n_files_before, "files_after": len(get_file_sizes())}
    metric_exprs = (f"bigint({value}) AS {column}" for column, value in metrics.items())
    return warehouse.spark.range(1, numPartitions=1).selectExpr(
        f"'{name}' AS table_name", *metric_exprs
    )


def _checksum(df: DataFrame) -> Row:
    """Compute an order-independent checksum. Hashes are summed because XOR would cancel out duplicate rows."""
    hash_sum = F.sum(F.xxhash64(row_digest(df.columns)).cast("decimal(38, 0)"))
    return df.agg(
        F.count_if(F.isnull("rejection")).alias("n_stored"), hash_sum.alias("total")
    ).first()
