"""Tests for feed ingestion: batch outcomes, the ledger, and resuming after an interruption."""

from datetime import timedelta

import pytest

from quadrangle import StagedTables
from quadrangle.cli import main
from quadrangle.model.tables import FEEDBACK, REGISTRATION
from quadrangle.plans import intake
from quadrangle.plans.intake.batches import get_appended_rows, apply_batches
from quadrangle.plans.integrity.audit import audit
from quadrangle.plans.loading import load_dataset
from quadrangle.sources.feed import FEED_TARGETS
from tests.support.compare import assert_matches_statement, assert_rows
from tests.support.faults import Stopped, stopping_at
from tests.support.rows import NOON, add_file, make_feedback, line, parents, ticket


def test_rejected_batch_does_not_block_later_batches_or_consume_ids(
    spark, stage, warehouse
):
    students_by_batch = {
        1: [2, 3],
        2: [3, 4],
        3: [4, 5],
        4: [5, 6],
        5: [6, 6],
        6: [6, 1],
        7: [6, 99],
        8: [6],
    }
    lines = [
        line(
            100 - 10 * batch + index,
            batch,
            "feedback",
            {"Rating": " 4"},
            student_id=student_id,
        )
        for batch, student_ids in students_by_batch.items()
        for index, student_id in enumerate(student_ids)
    ]
    folder = stage(
        **parents(students=6),
        feedback=[make_feedback(40, 1, 1, 5)],
        intake_line=lines + lines[:3]
    )
    ledger = apply_batches(warehouse, StagedTables(spark, folder), FEEDBACK)

    duplicate_reason = "duplicate:event_id+student_id"
    assert_rows(
        ledger.select("batch_id", "outcome", "first_id", "last_id", "reason"),
        [
            (1, "accepted", 41, 42, None),
            (2, "duplicate", None, None, duplicate_reason),
            (3, "accepted", 43, 44, None),
            (4, "duplicate", None, None, duplicate_reason),
            (5, "duplicate", None, None, duplicate_reason),
            (6, "duplicate", None, None, duplicate_reason),
            (7, "faulty", None, None, "parent:student_id"),
            (8, "accepted", 45, 45, None),
        ],
    )
    assert_rows(
        warehouse["feedback"].select("feedback_id", "student_id"),
        [(39 + n, n) for n in range(1, 7)],
    )
    quarantined = (
        warehouse.quarantine("feedback")
        .filter("cells[0].value = ' 4'")
        .groupBy("batch_id")
        .count()
    )
    assert_rows(quarantined, [(batch, 2) for batch in (2, 4, 5, 6, 7)])


def test_resumed_run_matches_uninterrupted_run(spark, messy, target, warehouse):
    with stopping_at("intake_ledger/feedback"), pytest.raises(Stopped):
        intake.resume_intake_after_stop(spark, messy, target, through_batch=60)
    with stopping_at("target/event_volunteer"), stopping_at(
        "target/registration", after_commit=True
    ):
        with pytest.raises(Stopped):
            intake.resume_intake_after_stop(spark, messy, target)

    ledger = intake.resume_intake_after_stop(spark, messy, target)
    assert_matches_statement(ledger, "resume_intake_after_stop", messy)
    assert_matches_statement(
        get_appended_rows(warehouse, FEEDBACK), "append_feedback_batches", messy
    )
    assert_matches_statement(
        get_appended_rows(warehouse, REGISTRATION), "append_registration_batches", messy
    )
    accepted_counts = dict(
        ledger.filter("outcome = 'accepted'")
        .groupBy("target_table")
        .sum("n_lines")
        .collect()
    )
    for spec in FEED_TARGETS:
        staged = StagedTables(spark, messy)[spec.name]
        assert staged.exceptAll(warehouse[spec.name]).isEmpty()
        assert (
            warehouse[spec.name].count() == staged.count() + accepted_counts[spec.name]
        )


def test_feed_keeps_loaded_warehouse_valid_and_published_view_current(
    spark, messy, target, warehouse
):
    load_dataset(spark, messy, target, database="fed")
    count_before = warehouse["registration"].count()
    main(["load_and_apply_feed", messy, "--target", target, "--no-reload"])

    assert audit(spark, warehouse).filter("violating_rows > 0").isEmpty()
    published_count = spark.sql(
        "SELECT sum(total_registrations) FROM fed.event"
    ).first()[0]
    assert published_count == warehouse["registration"].count() > count_before


def test_rerun_applies_new_batches_and_quarantines_late_lines(
    spark, stage, target, warehouse
):
    first_line = line(1, 1, "registration")
    folder = stage(
        **parents(), registration=[ticket(7, 1, 1)], intake_line=[first_line]
    )
    assert_rows(intake.event_totals_after_append(spark, folder, target), [(1, 1, 2)])
    assert_rows(intake.event_totals_after_append(spark, folder, target), [(1, 2, 2)])
    add_file(
        folder,
        "intake_line",
        [first_line, line(2, 2, "registration"), line(3, 1, "registration")],
    )
    assert_rows(intake.event_totals_after_append(spark, folder, target), [(1, 2, 3)])
    assert_rows(warehouse["registration"].select("registration_id"), [(7,), (8,), (9,)])
    assert_rows(
        warehouse.quarantine("registration").select("line_id", "rejection"),
        [(3, "late")],
    )

    warehouse.rewrite("registration", warehouse["registration"])
    ledger = apply_batches(warehouse, StagedTables(spark, folder), REGISTRATION)
    assert_rows(
        ledger.select("batch_id", "n_lines", "outcome"),
        [(1, 1, "accepted"), (2, 1, "accepted")],
    )
    assert warehouse.offered("registration").count() == 3


def test_batches_close_at_deadline_in_single_and_incremental_runs(
    spark, stage, target, warehouse
):
    def make_line(
        line_id: int, batch_id: int, student_id: int, rating: str = "4", **delay
    ) -> dict:
        fields = {"student_id": student_id, "received_at": NOON + timedelta(**delay)}
        return line(line_id, batch_id, "feedback", {"rating": rating}, **fields)

    first_lines = [
        make_line(1, 9, 1),
        make_line(2, 5, 2, hours=1),
        make_line(3, 9, 2, hours=24),
        make_line(4, 9, 3, "bad", hours=24, microseconds=1),
    ]
    next_lines = [
        make_line(5, 5, 3, hours=24.5),
        make_line(6, 9, 3, hours=25),
        make_line(7, 2, 3, hours=26),
        first_lines[0],
        first_lines[3],
    ]
    deadlines = {
        batch: NOON + timedelta(hours=hours)
        for batch, hours in [(9, 24), (5, 25), (2, 50)]
    }
    statuses = [
        (1, 9, "stored"),
        (3, 9, "stored"),
        (4, 9, "late"),
        (6, 9, "late"),
        (7, 2, "stored"),
    ]
    expected = [
        (line_id, "feedback", batch, deadlines[batch], "accepted", status)
        for line_id, batch, status in statuses
    ]
    expected += [
        (line_id, "feedback", 5, deadlines[5], "duplicate", "rejected")
        for line_id in (2, 5)
    ]

    def ingest(lines: list[dict], *args: str, **options):
        return intake.intake_late_lines(
            spark, stage(**parents(students=3), intake_line=lines), *args, **options
        )

    assert_rows(ingest(first_lines + next_lines), expected)
    assert_rows(ingest(first_lines, target, final=False), expected[:3])
    assert_rows(ingest(next_lines, target), expected)
    assert_rows(
        warehouse["feedback"].select("feedback_id", "student_id"),
        [(1, 1), (2, 2), (3, 3)],
    )
    quarantined = warehouse.quarantine("feedback").select("line_id", "rejection")
    assert_rows(
        quarantined, [(2, "duplicate"), (5, "duplicate"), (4, "late"), (6, "late")]
    )
