"""Each task in a large write sorts a bounded number of rows, far fewer than a key range. All data is synthetic."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quadrangle import StagedTables, Warehouse
from quadrangle.jobs import JOBS
from quadrangle.model.tables import TABLES
from quadrangle.plans.intake.batches import ensure_stored
from quadrangle.plans.layouts.by_student import StudentBuckets
from quadrangle.sources.versioned import VersionedTable
from quadrangle.sources.warehouse import ROWS_PER_RANGE_SETTING
from tests.support.rows import make_feedback, parents, ticket

RANGE_ROWS = 300
TASK_ROWS = 100
IDS = range(1, 601)


@pytest.fixture
def source(stage, configure, monkeypatch) -> str:
    """Stage registration and feedback tables that each span two key ranges."""
    configure({ROWS_PER_RANGE_SETTING: str(RANGE_ROWS)})
    monkeypatch.setattr("quadrangle.sources.key_ranges.ROWS_PER_TASK", TASK_ROWS)
    return stage(
        **parents(events=24, students=25),
        registration=[ticket(key, key % 24 + 1, key % 25 + 1) for key in reversed(IDS)],
        feedback=[
            make_feedback(key, key % 24 + 1, key % 25 + 1, 4) for key in reversed(IDS)
        ],
    )


@pytest.fixture
def writes(monkeypatch) -> list[str]:
    """Record the table name of every write, including uncommitted writes."""
    written_tables = []
    original_stage = VersionedTable.stage

    def record_write(table, *args, **kwargs):
        written_tables.append(table.folder.rpartition("/target/")[2])
        return original_stage(table, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "stage", record_write)
    return written_tables


def assert_written_by_small_tasks(target: str, table: str = "registration") -> None:
    files = sorted(Path(target, table).glob("*/section=stored/*/*.parquet"))
    ids_per_file = [
        pq.ParquetFile(file).read()[f"{table}_id"].to_pylist() for file in files
    ]
    assert sum(ids_per_file, []) == list(IDS)
    assert len({file.parent for file in files}) == len(IDS) // RANGE_ROWS
    assert max(map(len, ids_per_file)) <= 2 * TASK_ROWS


def test_key_range_is_split_into_sorted_files(spark, source, target):
    Warehouse(spark, target).replace(
        "registration", StagedTables(spark, source)["registration"]
    )
    assert_written_by_small_tasks(target)


def test_bucket_count_is_large_enough_to_bound_task_size(spark, source, target):
    StudentBuckets(Warehouse(spark, target)).write(StagedTables(spark, source))
    assert (
        Warehouse(spark, target).files("by_student/student").notes()["n_buckets"]
        > 2 * len(IDS) / TASK_ROWS
    )


def test_purge_writes_registrations_once_in_small_tasks(spark, source, target, writes):
    JOBS["purge_graduated_students"](spark, source, target)
    assert writes.count("registration") == 1
    assert_written_by_small_tasks(target)


def test_renumber_keys_writes_registrations_once_in_small_tasks(
    spark, source, target, writes
):
    assert JOBS["renumber_keys"](spark, source, target).count() == len(IDS)
    assert writes.count("registration") == 1
    assert_written_by_small_tasks(target)


def test_append_after_purge_writes_registrations_once_in_small_tasks(
    spark, source, target, writes
):
    JOBS["append_after_purge"](spark, source, target)
    assert writes.count("registration") == 1
    assert_written_by_small_tasks(target)


def test_files_with_schema_drift_are_loaded_in_small_tasks(spark, source, target):
    JOBS["load_drifted_files"](spark, f"{source}/registration.parquet", target)
    assert_written_by_small_tasks(target)


def test_staged_table_is_copied_once_and_compacted_into_one_file(
    spark, source, target, writes
):
    ensure_stored(Warehouse(spark, target), StagedTables(spark, source), "registration")
    assert writes == ["registration"]
    report = JOBS["compact_stored_tables"](spark, source, target).first()
    assert (report.rows_after, report.files_before, report.files_after) == (
        len(IDS),
        len(IDS) // TASK_ROWS,
        1,
    )


def test_load_and_rank_events_writes_feedback_in_small_tasks(spark, source, target):
    assert JOBS["load_and_rank_events"](spark, source, target).count() == 24
    assert_written_by_small_tasks(target, "feedback")


def test_full_load_publishes_all_files_written_in_small_tasks(spark, source, target):
    JOBS["load_dataset"](spark, source, target)
    assert_written_by_small_tasks(target)
    assert spark.table(
        Warehouse(spark, target).qualified("registration")
    ).count() == len(IDS)


def test_event_ranking_after_append_copies_feedback_in_small_tasks(
    spark, source, target
):
    JOBS["event_ranking_after_append"](spark, source, target)
    assert_written_by_small_tasks(target, "feedback")


def test_student_merge_writes_registrations_once_in_small_tasks(
    spark, source, target, writes
):
    JOBS["merge_duplicate_students"](spark, source, target)
    assert writes.count("registration") == 1
    assert_written_by_small_tasks(target)


def test_load_and_profile_students_writes_both_large_tables_in_small_tasks(
    spark, source, target
):
    JOBS["load_and_profile_students"](spark, source, target)
    assert_written_by_small_tasks(target)
    assert_written_by_small_tasks(target, "feedback")


def test_rejection_root_causes_counts_quarantined_orphans_from_all_tasks(
    spark, source, target
):
    staged = StagedTables(spark, source)
    tables = {name: staged[name] for name in TABLES} | {
        "student": staged["student"].filter("student_id > 1")
    }
    assert JOBS["rejection_root_causes"](spark, tables, target).collect() == [
        ("student", 1, "absent", 48)
    ]
    files = Path(target, "registration").glob("*/section=quarantine/*/*.parquet")
    assert (
        list(Counter(file.parent for file in files).values())
        == [RANGE_ROWS // TASK_ROWS] * 2
    )


def test_append_feedback_batches_copies_table_in_small_tasks(spark, source, target):
    JOBS["append_feedback_batches"](spark, source, target)
    assert_written_by_small_tasks(target, "feedback")


def test_intake_late_lines_copies_tables_in_small_tasks(spark, source, target):
    JOBS["intake_late_lines"](spark, source, target)
    assert_written_by_small_tasks(target)


def test_resumable_intake_copies_tables_in_small_tasks(spark, source, target):
    JOBS["resume_intake_after_stop"](spark, source, target)
    assert_written_by_small_tasks(target)
