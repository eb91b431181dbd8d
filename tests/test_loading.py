"""Tests for full loads: storage, quarantine, publishing and recovery after an interruption."""

import pytest

from quadrangle import StagedTables, Warehouse
from quadrangle.model.tables import TABLES, with_ancestors
from quadrangle.plans import loading, reports
from quadrangle.plans.integrity.audit import audit
from quadrangle.plans.loading.full_load import load_tables
from quadrangle.plans.loading.judging import validate_rows
from tests.support.compare import assert_matches_statement, assert_rows
from tests.support.faults import Stopped, stopping_at
from tests.support.rows import (
    make_category,
    event,
    make_feedback,
    parents,
    student,
    ticket,
)


def test_tables_are_declared_in_dependency_order():
    names = list(TABLES)
    assert all(
        names.index(parent) < names.index(spec.name)
        for spec in TABLES.values()
        for parent in spec.parents
    )
    assert [spec.name for spec in with_ancestors(["campus_event"])] == [
        *("event_category", "venue", "organizer", "campus_event")
    ]


def test_rerun_completes_interrupted_load_and_stores_only_valid_rows(
    spark, messy, target
):
    with stopping_at("feedback"), pytest.raises(Stopped):
        loading.load_dataset(spark, messy, target, database="loaded")
    summary_df = loading.load_dataset(spark, messy, target, database="loaded")
    assert_matches_statement(summary_df, "load_dataset", messy)

    warehouse = Warehouse(spark, target)
    assert audit(spark, warehouse).filter("violating_rows > 0").isEmpty()
    assert_matches_statement(
        spark.table("loaded.event_ranking"), "load_and_rank_events", messy
    )
    assert_matches_statement(
        spark.table("loaded.student_profile"), "load_and_profile_students", messy
    )
    assert_rows(
        spark.newSession().table("loaded.event"),
        reports.event_computed_columns(spark, warehouse),
    )
    stored_columns = warehouse.files("campus_event").read().columns
    assert {"duration_minutes", "total_registrations"}.isdisjoint(stored_columns)


def test_large_parent_and_large_group_plans_load_same_rows(spark, messy, monkeypatch):
    monkeypatch.setattr("quadrangle.plans.loading.full_load.LARGE_PARENT_ROWS", 0)
    monkeypatch.setattr("quadrangle.plans.loading.judging.BROADCAST_KEYS", 0)
    monkeypatch.setattr("quadrangle.operators.duplicates.MAX_WINDOW_ROWS", 1)
    assert_matches_statement(loading.load_dataset(spark, messy), "load_dataset", messy)


def test_rejections_cascade_and_are_quarantined_with_reason(spark, stage, warehouse):
    tables = parents() | {
        "event_category": [
            make_category(1, category_name="Talk"),
            make_category(2, category_name="talk "),
        ],
        "campus_event": [
            event(1),
            event(2, category_id=2),
            event(3, minutes=0, title=None, venue_id=9),
        ],
        "student": [student(1, name="🎈" * 49 + " " * 5)],
        "feedback": [
            make_feedback(1, 1, 1, 6),
            make_feedback(3, 1, 1, 2),
            make_feedback(2, 1, 1, 5),
            make_feedback(4, 2, 1, 5),
        ],
    }
    load_tables(StagedTables(spark, stage(**tables)), warehouse, ["feedback"])

    def read_quarantine(table_name: str):
        return warehouse.quarantine(table_name).select(
            TABLES[table_name].identity, "rejection", "reason"
        )

    assert_rows(
        read_quarantine("event_category"), [(2, "duplicate", "unique:category_name")]
    )
    assert_rows(
        read_quarantine("campus_event"),
        [
            (2, "orphaned", "parent:category_id"),
            (3, "invalid", "required:title, time:scheduled_end"),
        ],
    )
    assert_rows(
        read_quarantine("feedback"),
        [
            (1, "invalid", "range:rating"),
            (3, "duplicate", "unique:event_id+student_id"),
            (4, "orphaned", "parent:event_id"),
        ],
    )
    assert_rows(warehouse["feedback"], [(2, 1, 1, 5, None)])
    assert warehouse["student"].first()["name"] == "🎈" * 49 + "  "


def test_strict_load_publishes_valid_tables_and_preserves_them_on_violation(
    spark, stage, target
):
    valid_folder = stage(
        **parents(), registration=[ticket(1, 1, 1), ticket(2, 1, None)]
    )
    report_df = loading.load_dataset_strict(
        spark, valid_folder, target, database="strict"
    )
    assert_rows(
        report_df.groupBy("violating_rows", "published").count(), [(0, True, 104)]
    )

    invalid_folder = stage(**parents(events=2), registration=[ticket(1, 1, 42)])
    report_df = loading.load_dataset_strict(
        spark, invalid_folder, target, database="strict"
    )
    assert_rows(
        report_df.filter("violating_rows > 0"),
        [("registration", "reference", 1, False)],
    )
    assert_rows(
        spark.table("strict.event").select("event_id", "total_registrations"), [(1, 2)]
    )


def test_renumbering_writes_contiguous_ids_and_id_maps(spark, stage, target, warehouse):
    folder = stage(
        campus_event=[event(2**40), event(-4)],
        student=[student(70), student(7)],
        registration=[ticket(30, 2**40, 7), ticket(10, 5, None)],
    )
    assert_rows(
        loading.renumber_keys(spark, folder, target),
        [(10, 1, None, None), (30, 2, 2, 1)],
    )
    assert_rows(
        warehouse["student"].select("student_id", "name"),
        [(1, "Student 7"), (2, "Student 70")],
    )
    assert_rows(
        warehouse.files("campus_event_id_map").read().drop("write_id"),
        [(-4, 1), (2**40, 2)],
    )


def test_many_missing_parents_do_not_cause_feedback_skew(
    spark, stage, warehouse, shuffles
):
    feedback = [
        make_feedback(key, 1 if key < 900 else key, key, 4) for key in range(1, 1_001)
    ]
    load_tables(
        StagedTables(spark, stage(**parents(30, 500), feedback=feedback)),
        warehouse,
        ["feedback"],
    )
    assert_rows(
        warehouse.offered("feedback").groupBy("reason").count(),
        [
            (None, 500),
            ("parent:student_id", 399),
            ("parent:event_id, parent:student_id", 101),
        ],
    )
    assert max(shuffles) < 200


def test_large_parents_with_sparse_ids_load_same_rows(spark, messy, monkeypatch):
    monkeypatch.setattr("quadrangle.plans.loading.full_load.LARGE_PARENT_ROWS", 0)
    monkeypatch.setattr("quadrangle.operators.bitmaps.MAX_STRETCHES", 0)
    assert_matches_statement(
        loading.load_and_rank_events(spark, messy), "load_and_rank_events", messy
    )


@pytest.fixture
def many_orphans(stage) -> str:
    """Stage 900 guest tickets for one event, 50 tickets with a missing event and 50 with a missing student."""
    orphans = [ticket(key, key, 1) for key in range(900, 950)] + [
        ticket(key, 1, key) for key in range(950, 1_000)
    ]
    return stage(
        **parents(30, 30),
        registration=[ticket(key, 1, None) for key in range(900)] + orphans,
    )


def test_full_load_counts_many_orphans_without_shuffling_tickets(
    spark, many_orphans, shuffles
):
    summary_df = loading.load_dataset(spark, many_orphans)
    assert_rows(
        summary_df.filter("table_name = 'registration'"),
        [("registration", 1_000, 900, 0, 100, 0)],
    )
    assert max(shuffles) < 200


def test_finds_many_root_causes_without_shuffling_tickets(
    spark, many_orphans, shuffles
):
    causes_df = loading.rejection_root_causes(spark, many_orphans)
    assert_rows(
        causes_df,
        [
            ("campus_event" if key < 950 else "student", key, "absent", 1)
            for key in range(900, 1_000)
        ],
    )
    assert max(shuffles) < 200


def test_deduplicating_many_keys_shuffles_only_affected_rows(
    spark, stage, warehouse, shuffles
):
    feedback = [
        make_feedback(key, key % 900 // 30 + 1, key % 30 + 1, 4) for key in range(950)
    ]
    staged = StagedTables(spark, stage(**parents(30, 30), feedback=feedback))
    validated_df = validate_rows(staged["feedback"], TABLES["feedback"], staged)
    # Ignore the key-column shuffle from duplicate detection.
    shuffles.clear()
    warehouse.replace("feedback", validated_df)
    assert_rows(
        warehouse["feedback"].select("feedback_id"), [(key,) for key in range(900)]
    )
    assert_rows(
        warehouse.quarantine("feedback").groupBy("rejection").count(),
        [("duplicate", 50)],
    )
    assert max(shuffles) < 200


def test_bloom_filter_false_positives_do_not_affect_deduplication(
    spark, messy, monkeypatch
):
    monkeypatch.setattr("quadrangle.plans.loading.judging.SORTED_WHOLE_ROWS", 0)
    monkeypatch.setattr("quadrangle.plans.loading.judging.BROADCAST_KEYS", 0)
    # With one block and the same bits for all keys, every row passes the Bloom filter.
    monkeypatch.setattr("quadrangle.operators.bloom.MAX_BYTES", 1)
    monkeypatch.setattr("quadrangle.operators.bloom._BITS", ["1L"])
    assert_matches_statement(loading.load_dataset(spark, messy), "load_dataset", messy)


@pytest.mark.parametrize(
    "limits",
    [
        {
            "plans.loading.full_load.LARGE_PARENT_ROWS": 30,
            "operators.joins.BROADCAST_ROWS": 30,
        },
        {"operators.bitmaps.MAX_STRETCHES": 0},
    ],
    ids=["small_parents", "scattered_parents"],
)
def test_parents_without_bitmap_avoid_full_ticket_shuffle(
    spark, many_orphans, shuffles, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(f"quadrangle.{name}", limit)
    causes_df = loading.rejection_root_causes(spark, many_orphans)
    assert_rows(
        causes_df,
        [
            ("campus_event" if key < 950 else "student", key, "absent", 1)
            for key in range(900, 1_000)
        ],
    )
    assert max(shuffles, default=0) < 200
