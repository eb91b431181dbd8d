"""Table maintenance: the output of merge, purge and compaction jobs."""

import subprocess
import sys
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quadrangle import StagedTables
from quadrangle.plans import intake, upkeep
from tests.support.compare import assert_rows, collect_sorted_rows, dump_warehouse
from tests.support.faults import Stopped, stopping_at
from tests.support.metrics import collect_plan_metrics
from tests.support.rows import NOON, make_feedback, line, parents, student, ticket


def test_volunteer_hours_upsert_uses_latest_timesheet_and_is_idempotent(
    spark, stage, target, warehouse
):
    existing_row = {
        "kind": "volunteer",
        "event_id": 1,
        "student_id": 1,
        "hours_worked": Decimal(9),
        "role": "Usher",
    }
    folder = stage(
        **parents(students=2),
        event_assignment=[existing_row],
        intake_line=[
            line(
                1,
                1,
                "event_volunteer",
                {"hours_worked": "2"},
                submitted_at=NOON + timedelta(days=1),
            ),
            line(2, 1, "event_volunteer", {"hours_worked": "3"}),
            line(
                3,
                1,
                "event_volunteer",
                {"hours_worked": "4"},
                student_id=2,
                submitted_at=None,
            ),
        ],
    )
    merged_df = upkeep.merge_volunteer_hours(spark, folder, target)
    assert_rows(
        merged_df, [(1, 1, Decimal(2), "updated", 1), (1, 2, Decimal(4), "inserted", 3)]
    )

    staged = StagedTables(spark, folder)
    rerun_tables = {
        name: staged[name] for name in ("intake_line", "campus_event", "student")
    }
    upkeep.merge_volunteer_hours(
        spark, rerun_tables | {"event_volunteer": warehouse["event_volunteer"]}, target
    )
    assert_rows(
        warehouse["event_volunteer"],
        [(1, 1, Decimal(2), "Usher"), (1, 2, Decimal(4), None)],
    )


def test_student_merge_remaps_foreign_keys_and_reports_collisions(
    spark, stage, target, warehouse
):
    folder = stage(
        student=[
            student(1),
            student(2, name=" STUDENT 1", email="S1@campus.example "),
            student(3),
        ],
        registration=[ticket(1, 1, 2), ticket(2, 1, None), ticket(3, 1, 3)],
        feedback=[
            make_feedback(1, 1, 1, 5),
            make_feedback(2, 1, 2, 4),
            make_feedback(3, 2, 2, 4),
            make_feedback(4, 2, 2, 4),
        ],
    )
    assert_rows(
        upkeep.merge_duplicate_students(spark, folder, target), [(2, 1, 1, 3, 0, 0)]
    )
    assert_rows(warehouse["student"].select("student_id"), [(1,), (3,)])
    assert_rows(warehouse["registration"].select("student_id"), [(1,), (None,), (3,)])
    assert_rows(warehouse["feedback"].select("student_id"), [(1,)] * 4)
    assert_rows(
        warehouse.files("merge_collisions").read().drop("write_id"),
        [("feedback", 1, 1, 2)],
    )
    assert upkeep.merge_duplicate_students(spark, warehouse, target).isEmpty()


def test_interrupted_in_place_purge_completes_on_rerun(spark, stage, target, warehouse):
    guest_fields = {"external_name": "Guest", "external_email": "g@post.example"}
    folder = stage(
        student=[student(1, year=2026), student(2, year=2027), student(3, year=None)],
        registration=[
            ticket(1, 1, 1, **guest_fields),
            ticket(2, 1, 2),
            ticket(3, 1, None, **guest_fields),
        ],
        feedback=[
            make_feedback(1, 1, 1, 5),
            make_feedback(2, 1, 3, 4),
            make_feedback(3, 1, None, 4),
        ],
    )
    upkeep.purge_graduated_students(spark, folder, target)
    with stopping_at("feedback"), pytest.raises(Stopped):
        upkeep.purge_graduated_students(spark, warehouse, target, before_year=2027)
    upkeep.purge_graduated_students(spark, warehouse, target, before_year=2027)

    assert_rows(warehouse["student"].select("student_id"), [(2,), (3,)])
    assert_rows(warehouse["feedback"].select("feedback_id"), [(2,), (3,)])
    assert_rows(
        warehouse["registration"].select(
            "registration_id", "student_id", *guest_fields
        ),
        [(1, None, None, None), (2, 2, None, None), (3, None, *guest_fields.values())],
    )


def test_purged_ids_are_not_reused(spark, stage, target):
    new_students = [
        student(50, year=2020),
        student(20, year=2024),
        student(30, year=None),
        student(10),
        student(40, name=None),
    ]
    folder = stage(
        student=[student(1), student(7, year=2019)],
        next_student=[student(1), *new_students],
    )
    expected = [
        (20, 8, 2024, False),
        (50, 9, 2020, False),
        (10, 10, 2026, True),
        (30, 11, None, True),
    ]
    with stopping_at("purge_leftovers"), pytest.raises(Stopped):
        upkeep.append_after_purge(spark, folder, target)
    assert_rows(upkeep.append_after_purge(spark, folder, target), expected)


def test_compaction_merges_files_and_preserves_rows_quarantine_and_batch_log(
    spark, stage, target, warehouse
):
    lines = [line(1, 1, "registration"), line(2, 2, "registration", {"price": "x"})]
    folder = stage(
        **parents(), registration=[ticket(7, None, None)] * 2, intake_line=lines
    )
    intake.append_registration_batches(spark, folder, target)
    view = warehouse.register("registration")
    rows_before = collect_sorted_rows(dump_warehouse(warehouse))
    unmanaged_file = Path(target, "registration", "README")
    unmanaged_file.write_text("not the library's")

    with stopping_at("target/registration"), pytest.raises(Stopped):
        upkeep.compact_stored_tables(spark, folder, target)
    writes = warehouse.files("registration").current_writes()
    assert_rows(
        upkeep.compact_stored_tables(spark, folder, target),
        [("registration", 3, 3, 3, 1)],
    )
    intake.append_registration_batches(spark, folder, target)
    assert writes == warehouse.files("registration").current_writes()
    assert_rows(dump_warehouse(warehouse), rows_before)
    assert spark.table(view).count() == 3 and unmanaged_file.exists()


EARLIER_RUN_SCRIPT = """
import sys
from quadrangle import build_session
from quadrangle.plans import intake, loading, upkeep

spark = build_session("earlier run", "local[4]", {"spark.sql.shuffle.partitions": "2"})
upkeep.merge_duplicate_students(spark, *sys.argv[1:])
intake.intake_late_lines(spark, *sys.argv[1:], final=False)
for _ in range(2):
    loading.export_student_profiles(spark, *sys.argv[1:])
"""


def test_files_from_another_process_are_retained_but_listed_for_expiry(
    spark, stage, target, warehouse
):
    graduate_id = 987_654
    duplicate_student = student(graduate_id) | {"student_id": 10**6}
    folder = stage(
        **parents()
        | {"student": [student(1), student(graduate_id, year=2020), duplicate_student]},
        registration=[ticket(1, 1, graduate_id)],
        intake_line=[
            line(1, 1, "registration"),
            line(
                2,
                2,
                "registration",
                student_id=graduate_id,
                received_at=NOON + timedelta(days=3),
            ),
        ],
    )
    command = [sys.executable, "-c", EARLIER_RUN_SCRIPT, folder, target]
    subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        check=True,
        capture_output=True,
        timeout=600,
    )

    def read_reported_folders(report_name: str) -> list[Path]:
        return [
            Path(row.folder.removeprefix("file:"))
            for row in warehouse.files(report_name).read().collect()
        ]

    report = (
        upkeep.compact_stored_tables(spark, folder, target)
        .filter("table_name = 'registration'")
        .first()
    )
    stale_files = [
        file
        for path in read_reported_folders("compaction_leftovers")
        for file in path.glob("section=stored/*/*.parquet")
    ]
    assert (
        report.files_before == len(stale_files) == 2
        and report.files_after - len(stale_files) == 1
    )

    upkeep.purge_graduated_students(spark, folder, target)
    files = Path(target).rglob("*.parquet")
    files_with_graduate = [
        file
        for file in files
        if f": {graduate_id}" in str(pq.ParquetFile(file).read().to_pylist())
    ]
    stale_folders = set(read_reported_folders("purge_leftovers"))
    assert len({file.relative_to(target).parts[0] for file in files_with_graduate}) == 6
    assert all(stale_folders.intersection(file.parents) for file in files_with_graduate)
    active_files = (
        warehouse["registration"].inputFiles() + warehouse["student"].inputFiles()
    )
    assert not any(
        stale_folders.intersection(Path(file.removeprefix("file:")).parents)
        for file in active_files
    )


@pytest.mark.parametrize("n_graduates", [10, 30])
def test_purge_does_not_shuffle_guest_registrations(
    spark, stage, target, warehouse, shuffles, n_graduates
):
    folder = stage(
        student=[
            student(key, year=2020 if key < n_graduates else 2030) for key in range(40)
        ],
        registration=[
            ticket(key, 1, key if key < 40 else None, external_name="Guest")
            for key in range(1_000)
        ],
    )
    report_df = upkeep.purge_graduated_students(spark, folder, target)
    assert_rows(
        report_df.filter("table_name = 'registration'"),
        [("registration", 1_000, 0, n_graduates, 1_000)],
    )
    stats_df = warehouse["registration"].selectExpr(
        "min(student_id)", "count(student_id)", "count(external_name)"
    )
    assert_rows(stats_df, [(n_graduates, 40 - n_graduates, 1_000 - n_graduates)])
    assert max(shuffles) < 200


@pytest.mark.parametrize("n_retired", [10, 30])
def test_student_merge_does_not_shuffle_guest_registrations(
    spark, stage, target, warehouse, shuffles, n_retired
):
    folder = stage(
        student=[
            student(0 if key <= n_retired else key) | {"student_id": key}
            for key in range(40)
        ],
        registration=[
            ticket(key, 1, key if key < 40 else None) for key in range(1_000)
        ],
    )
    report_df = upkeep.merge_duplicate_students(spark, folder, target)
    assert (
        max(
            shuffles
            + collect_plan_metrics(report_df, "Exchange", "shuffleRecordsWritten")
        )
        < 200
    )
    assert_rows(report_df, [(key, 0, 1, 0, 0, 0) for key in range(1, n_retired + 1)])
    stats_df = warehouse["registration"].selectExpr(
        "count_if(student_id = 0)", "count(student_id)", "count(*)"
    )
    assert_rows(stats_df, [(n_retired + 1, 40, 1_000)])
