"""Merge and purge student accounts without orphaning child rows.

Tables that exist in ``target`` are updated in place, including quarantined rows; missing tables are read
from ``source``. All five tables are committed atomically, so an interrupted job can be completed by rerunning it.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.numbers import or_zero
from quadrangle.functions.text import normalize_email, normalize_text
from quadrangle.model.tables import TABLES
from quadrangle.operators.bloom import prefiltered_lookup
from quadrangle.operators.joins import (
    lookup_join,
    create_placeholder_rows,
    filter_not_null,
    union_all,
)
from quadrangle.operators.parallel import map_concurrently
from quadrangle.plans.intake.deadlines import PENDING_LINES
from quadrangle.sources.folders import glob_paths
from quadrangle.sources.scratch import materialize_with_count
from quadrangle.sources.staged import Source, Tables, open_tables
from quadrangle.sources.versioned import WRITE_ID, VersionedTable
from quadrangle.sources.warehouse import Change, Warehouse

log = logging.getLogger(__name__)

# Tables that reference a student, mapped to their row count column in the merge report.
_CHILD_TABLES = {
    "registration": "tickets",
    "feedback": "feedbacks",
    "survey_response": "surveys",
    "event_volunteer": "volunteer_rows",
}

_TICKET_HOLDER_COLUMNS = ("student_id", "external_name", "external_email", "cells")

# Folders written by other jobs that contain no student data. Any other folder is assumed to contain PII.
_NON_PII_FOLDERS = (
    "_commits",
    "campus_event_csv",
    "campus_event_id_map",
    "compaction_leftovers",
    "event_summary",
    "file_layouts",
    "intake_ledger",
    "load_audit",
    "purge_leftovers",
    "purge_report",
    "unused_corrections",
)


def merge_duplicate_students(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge accounts with the same name and email address into the one with the smallest id.

    All child rows of a duplicate account are reassigned to the surviving account. If a student ends up with
    two ratings or two volunteer rows for one event, both are kept and listed in ``<target>/merge_collisions``
    for manual review. Returns each duplicate account with the number of rows reassigned.
    """
    warehouse = Warehouse(spark, target)
    contents, tables_before = _snapshot_tables(warehouse, open_tables(spark, source))
    txn = Change(warehouse)
    id_map = txn.record(
        warehouse.files("retired_students"),
        _find_duplicate_accounts(tables_before["student"]),
    )
    n_duplicates = id_map.count()

    def join_id_map(df: DataFrame) -> DataFrame:
        return prefiltered_lookup(df, id_map, ["student_id"], n_duplicates)

    def with_surviving_id(df: DataFrame) -> DataFrame:
        return join_id_map(df).withColumn(
            "kept_student_id", F.coalesce("kept_student_id", "student_id")
        )

    def apply_merge(name: str) -> DataFrame:
        if name == "student":
            return (
                join_id_map(contents[name])
                .filter("kept_student_id IS NULL")
                .drop("kept_student_id")
            )
        return (
            with_surviving_id(contents[name])
            .withColumn("student_id", F.col("kept_student_id"))
            .drop("kept_student_id")
        )

    mapped_tables = {
        name: with_surviving_id(tables_before[name])
        for name in ("feedback", "event_volunteer")
    }
    txn.record(
        warehouse.files("merge_collisions"),
        _find_merge_collisions(mapped_tables, id_map, n_duplicates),
    )
    map_concurrently(
        spark,
        lambda name: _rewrite(txn, name, contents[name], apply_merge(name)),
        contents,
    )
    txn.commit()

    count_exprs = [
        F.count_if(F.col("table_name") == name).alias(column)
        for name, column in _CHILD_TABLES.items()
    ]
    references = _filter_by_account_ids(
        _get_student_references(tables_before, _CHILD_TABLES),
        id_map,
        "student_id",
        n_duplicates,
    )
    return id_map.join(
        references.groupBy("student_id").agg(*count_exprs), "student_id", "left"
    ).select("student_id", "kept_student_id", *map(or_zero, _CHILD_TABLES.values()))


def _find_duplicate_accounts(students: DataFrame) -> DataFrame:
    dedup_keys = {"name": normalize_text("name"), "email": normalize_email("email")}
    accounts = filter_not_null(students.withColumns(dedup_keys), *dedup_keys).select(
        "student_id", *dedup_keys
    )
    surviving_accounts = (
        accounts.groupBy(*dedup_keys)
        .agg(
            F.min("student_id").alias("kept_student_id"), F.count("*").alias("accounts")
        )
        .filter(F.col("accounts") > 1)
    )
    matched = lookup_join(accounts, surviving_accounts, list(dedup_keys)).select(
        "student_id", "kept_student_id"
    )
    return matched.filter(F.col("student_id") != F.col("kept_student_id"))


def _filter_by_account_ids(
    df: DataFrame, id_map: DataFrame, join_key: str, n_duplicates: int
) -> DataFrame:
    """Return the rows whose ``join_key`` value appears in ``id_map`` (a semi join)."""
    ids = id_map.select(join_key, F.lit(True).alias("is_named")).distinct()
    return (
        prefiltered_lookup(df, ids, [join_key], n_duplicates)
        .filter("is_named")
        .drop("is_named")
    )


def _find_merge_collisions(
    mapped_tables: dict[str, DataFrame], id_map: DataFrame, n_duplicates: int
) -> DataFrame:
    """Find (event, surviving student) keys shared by rows from different accounts after the merge."""
    combined = union_all(
        filter_not_null(table, "event_id").select(
            F.lit(name).alias("table_name"), "event_id", "kept_student_id", "student_id"
        )
        for name, table in mapped_tables.items()
    )
    return (
        _filter_by_account_ids(combined, id_map, "kept_student_id", n_duplicates)
        .groupBy("table_name", "event_id", "kept_student_id")
        .agg(
            F.count("*").alias("n_rows"),
            (F.min("student_id") < F.max("student_id")).alias("mixed"),
        )
        .filter("mixed")
        .drop("mixed")
    )


def purge_graduated_students(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    before_year: int = 2025,
) -> DataFrame:
    """Delete students who graduated before ``before_year``, cascading to the rows that reference them.

    Their tickets are anonymized instead, so event totals do not change. The written tables are
    checked for remaining references before the commit. Returns the before, deleted, anonymized
    and after row counts for each table.

    Their pending feed lines are also deleted. Superseded files are removed if this run wrote them, but the
    library never deletes files from earlier runs. ``<target>/purge_leftovers`` lists every folder that may still
    reference a purged student. The caller should expire the ``superseded`` folders, and regenerate or expire the
    ``derived`` ones, such as exports, copies, models and reports from other jobs.
    """
    warehouse = Warehouse(spark, target)
    contents, tables_before = _snapshot_tables(warehouse, open_tables(spark, source))
    is_graduate = has_graduated(before_year)
    # If an id is both stored and quarantined, the stored row takes precedence.
    should_purge = F.max(F.struct(F.isnull("rejection"), is_graduate.alias("purged")))[
        "purged"
    ]
    students = (
        filter_not_null(contents["student"], "student_id")
        .groupBy("student_id")
        .agg(should_purge.alias("purged"))
    )
    purged_ids, n_purged = materialize_with_count(students.filter("purged"))
    is_retained = F.col("purged").isNull()

    def apply_purge(name: str) -> DataFrame:
        flagged = prefiltered_lookup(
            contents[name], purged_ids, ["student_id"], n_purged
        )
        if name == "registration":
            masked_columns = {
                column: F.when(is_retained, F.col(column))
                for column in _TICKET_HOLDER_COLUMNS
            }
            return flagged.withColumns(masked_columns).drop("purged")
        return flagged.filter(
            is_retained & ~is_graduate if name == "student" else is_retained
        ).drop("purged")

    txn = Change(warehouse)
    map_concurrently(
        spark,
        lambda name: _rewrite(txn, name, contents[name], apply_purge(name)),
        contents,
    )
    pending_tables = [
        warehouse.files_of_load(PENDING_LINES, name) for name in _CHILD_TABLES
    ]
    for table in filter(VersionedTable.current_writes, pending_tables):
        txn.record(
            table,
            lookup_join(
                table.read().drop(WRITE_ID), purged_ids, ["student_id"], "anti"
            ),
        )
    report = txn.record(
        warehouse.files("purge_report"),
        _build_purge_report(tables_before, txn, purged_ids, n_purged),
    )
    if not report.filter(F.col("left_behind") > 0).isEmpty():
        raise RuntimeError(
            "written rows still name purged students, so the purge was not committed"
        )
    txn.commit()

    _expire_and_report_residual_pii(
        warehouse, [*map(warehouse.files, contents), *pending_tables]
    )
    return report.drop("left_behind")


def _expire_and_report_residual_pii(
    warehouse: Warehouse, purged_tables: list[VersionedTable]
) -> None:
    """Expire superseded files of ``purged_tables`` where possible, and report folders that may still contain PII."""
    spark, root = warehouse.spark, warehouse.root
    stale_pending_folders = set(
        glob_paths(spark, f"{root}/{PENDING_LINES}/{{{','.join(_CHILD_TABLES)}}}/*")
    )
    stale_pending_folders -= {table.folder for table in purged_tables}
    known_folders = {*TABLES, *_NON_PII_FOLDERS, PENDING_LINES}
    residual_folders = {
        "superseded": [
            *(folder for table in purged_tables for folder in table.expire()),
            *sorted(stale_pending_folders),
        ],
        "derived": [
            path
            for path in glob_paths(spark, f"{root}/*")
            if path.split("/")[-1] not in known_folders
        ],
    }
    reports = (
        create_placeholder_rows(spark, "folder", folders).withColumn(
            "kind", F.lit(kind)
        )
        for kind, folders in residual_folders.items()
    )
    warehouse.files("purge_leftovers").replace(union_all(reports))
    if n_folders := sum(map(len, residual_folders.values())):
        log.warning(
            "%d folders may still hold purged rows; see %s/purge_leftovers",
            n_folders,
            root,
        )


def has_graduated(before_year: int) -> Column:
    return F.coalesce(F.col("year") < before_year, F.lit(False))


def _build_purge_report(
    tables_before: dict[str, DataFrame],
    tables_after: Tables,
    purged_ids: DataFrame,
    n_purged: int,
) -> DataFrame:
    is_before = F.col("moment") == "before"
    is_after = F.col("moment") == "after"
    is_ticket = F.col("table_name") == "registration"
    references = union_all(
        _get_student_references(tables, tables_before).withColumn(
            "moment", F.lit(phase)
        )
        for phase, tables in (("before", tables_before), ("after", tables_after))
    )
    flagged = prefiltered_lookup(references, purged_ids, ["student_id"], n_purged)
    return (
        union_all(
            [
                flagged,
                create_placeholder_rows(
                    purged_ids.sparkSession, "table_name", tables_before
                ),
            ]
        )
        .groupBy("table_name")
        .agg(
            F.count_if(is_before).alias("rows_before"),
            F.count_if(is_before & F.col("purged") & ~is_ticket).alias("deleted_rows"),
            F.count_if(is_before & F.col("purged") & is_ticket).alias(
                "anonymized_rows"
            ),
            F.count_if(is_after).alias("rows_after"),
            F.count_if(is_after & F.col("purged")).alias("left_behind"),
        )
    )


def _snapshot_tables(
    warehouse: Warehouse, source: Tables
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Return snapshots of the five tables with and without quarantined rows, isolated from later writes."""
    contents = {
        name: warehouse.contents(name, source) for name in ("student", *_CHILD_TABLES)
    }
    return contents, {
        name: df.filter("rejection IS NULL") for name, df in contents.items()
    }


def _rewrite(txn: Change, name: str, old_df: DataFrame, new_df: DataFrame) -> None:
    """Rewrite a table so that deleted ids are never reused, even if it comes from outside the warehouse."""
    n_ranges = txn.warehouse.ranges_for(old_df.count())
    if name in txn.warehouse or not TABLES[name].identity:
        txn.rewrite(name, new_df, n_ranges)
    else:
        txn.load(
            name,
            new_df,
            n_ranges,
            highest_id=old_df.agg(F.max(TABLES[name].identity)).first()[0],
        )


def _get_student_references(tables: Tables, names: Iterable[str]) -> DataFrame:
    """Return ``table_name, student_id`` for every row in the given tables."""
    return union_all(
        tables[name].select(F.lit(name).alias("table_name"), "student_id")
        for name in names
    )
