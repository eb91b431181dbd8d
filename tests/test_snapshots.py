"""Jobs that run after an initial load: incremental loads, quarantine replay, related inserts and feed ingestion."""

import random
from decimal import Decimal

import pytest

from quadrangle import StagedTables, Warehouse
from quadrangle.model.tables import TABLES
from quadrangle.operators.differences import count_row_versions
from quadrangle.plans import intake, loading
from quadrangle.plans.loading.full_load import load_tables
from quadrangle.sources.staged import NextSnapshot
from tests.support.compare import assert_rows, collect_sorted_rows, dump_warehouse
from tests.support.faults import Stopped, stopping_at
from tests.support.messy import generate_messy_tables
from tests.support.rows import (
    make_category,
    event,
    make_feedback,
    line,
    make_event_link,
    to_next_snapshot,
    parents,
    student,
    ticket,
    make_venue,
)


def test_incremental_load_reports_direct_and_cascaded_changes_once(
    spark, stage, target, warehouse
):
    old_tables = parents(students=2) | {
        "venue": [make_venue(1), make_venue(2, capacity=0), make_venue(3)],
        "campus_event": [event(1), event(2, venue_id=2), event(3, venue_id=3)],
        "event_assignment": [
            make_event_link("volunteer", 1, 1, role="b"),
            make_event_link("volunteer", 3, 1),
        ],
        "registration": [ticket(1, 2, 1), ticket(2, 3, 1)],
        "feedback": [
            make_feedback(1, 1, 1, 5),
            make_feedback(2, 1, 1, 3),
            make_feedback(8, 1, 2, 1),
        ],
    }
    new_tables = old_tables | {
        "venue": [make_venue(1), make_venue(1), make_venue(2)],
        "student": [student(1, name="Student 1 "), student(2)],
        "event_assignment": [
            *old_tables["event_assignment"],
            make_event_link("volunteer", 1, 1, role="B"),
        ],
        "feedback": [*old_tables["feedback"][1:], make_feedback(7, 1, 2, 4)],
    }
    folder = stage(**old_tables, **to_next_snapshot(new_tables))
    assert_rows(
        loading.incremental_load(spark, folder, target, database="advanced"),
        [
            ("venue", 2, None, "inserted", False),
            ("venue", 3, None, "deleted", False),
            ("student", 1, None, "updated", False),
            ("campus_event", 2, None, "inserted", True),
            ("campus_event", 3, None, "deleted", True),
            ("event_volunteer", 1, 1, "updated", False),
            ("event_volunteer", 3, 1, "deleted", True),
            ("registration", 1, None, "inserted", True),
            ("registration", 2, None, "deleted", True),
            ("feedback", 1, None, "deleted", False),
            ("feedback", 2, None, "inserted", True),
            ("feedback", 7, None, "inserted", False),
            ("feedback", 8, None, "deleted", True),
        ],
    )
    assert_rows(
        spark.table("advanced.event").select("event_id", "total_registrations"),
        [(1, 0), (2, 1)],
    )
    assert_rows(
        warehouse.quarantine("venue").select("venue_id", "rejection"),
        [(1, "duplicate")],
    )
    assert not warehouse.files("organizer").superseded_folders()

    writes = [warehouse.files(name).current_writes() for name in TABLES]
    assert loading.incremental_load(spark, folder, target).isEmpty()
    assert writes == [warehouse.files(name).current_writes() for name in TABLES]
    warehouse.append("student", warehouse["student"].limit(0))
    with pytest.raises(ValueError, match="full load"):
        loading.incremental_load(spark, folder, target)


def test_incremental_load_matches_full_load_on_messy_data(
    spark, stage, target, warehouse, tmp_path
):
    rng = random.Random(8)
    old_tables = generate_messy_tables()
    extra_tables = generate_messy_tables(2)
    new_tables = {
        name: [row for row in rows if rng.random() < 0.9]
        for name, rows in old_tables.items()
    }
    new_tables = {
        name: rows + extra_tables[name][::10] for name, rows in new_tables.items()
    }
    new_tables["feedback"] += [
        row | {"feedback_id": rng.choice(new_tables["feedback"])["feedback_id"]}
        for row in new_tables["feedback"][::9]
    ]
    folder = stage(**old_tables, **to_next_snapshot(new_tables))
    loading.incremental_load(spark, folder, target)
    reloaded = Warehouse(spark, tmp_path / "reloaded")
    load_tables(NextSnapshot(StagedTables(spark, folder)), reloaded)
    assert_rows(dump_warehouse(warehouse), dump_warehouse(reloaded))


def test_quarantine_replay_recovers_corrected_rows_and_their_children(
    spark, stage, target, warehouse
):
    corrections = [
        ("venue", "capacity", "0", {"venue_id": 2}),
        ("venue", "capacity", " 9", {"venue_id": 2}),
        ("venue", "capacity", "many", {"venue_id": 2}),
        ("venue", "capacity", "7", {"venue_id": 1}),
        ("venue", "venue_id", "7", {"venue_id": 2}),
        ("registration", "student_id", "ignored", {"registration_id": 2}),
        ("feedback", "rating", "4", {"feedback_id": 1}),
        ("feedback", "rating", None, {"feedback_id": 5}),
    ]
    tables = parents() | {
        "venue": [make_venue(1), make_venue(2, capacity=0)],
        "campus_event": [event(1), event(2, venue_id=2)],
        "event_assignment": [make_event_link("volunteer", 2, 1)] * 2
        + [make_event_link("volunteer", None, 1)] * 2,
        "registration": [ticket(1, 2, 1), ticket(2, 1, 99), ticket(3, 99, 1)],
        "feedback": [
            make_feedback(1, 1, 1, 9),
            make_feedback(2, 1, 1, 5),
            *(make_feedback(n, 2, 1, 3) for n in (3, 4, 5)),
        ],
        "correction": [
            {
                "correction_id": correction_id,
                "table_name": table,
                "column_name": column,
                "new_value": value,
            }
            | row_key
            for correction_id, (table, column, value, row_key) in enumerate(corrections)
        ],
    }
    folder = stage(**tables)
    assert_rows(
        loading.replay_quarantine(spark, folder, target, database="replayed"),
        [
            ("venue", 2, None, 1, 1, 0, 0, 0),
            ("campus_event", 2, None, 1, 1, 0, 0, 0),
            ("event_volunteer", 2, 1, 2, 1, 0, 0, 1),
            ("event_volunteer", None, 1, 2, 0, 2, 0, 0),
            ("registration", 1, None, 1, 1, 0, 0, 0),
            ("registration", 2, None, 1, 1, 0, 0, 0),
            ("registration", 3, None, 1, 0, 0, 1, 0),
            ("feedback", 1, None, 1, 0, 0, 0, 1),
            ("feedback", 3, None, 1, 1, 0, 0, 0),
            ("feedback", 4, None, 1, 0, 0, 0, 1),
            ("feedback", 5, None, 1, 0, 1, 0, 0),
        ],
    )
    assert_rows(warehouse["venue"].select("venue_id", "capacity"), [(1, 50), (2, 9)])
    assert_rows(
        warehouse.quarantine("registration").select("registration_id", "reason"),
        [(3, "parent:event_id")],
    )
    assert_rows(
        spark.table("replayed.event").select("event_id", "total_registrations"),
        [(1, 1), (2, 1)],
    )
    unused_df = warehouse.files("unused_corrections").read().drop("write_id")
    assert_rows(
        unused_df, [(2, "unusable"), (3, "no_quarantined_row"), (4, "unusable")]
    )

    rows_before = collect_sorted_rows(dump_warehouse(warehouse))
    loading.replay_quarantine(spark, folder, target)
    assert_rows(dump_warehouse(warehouse), rows_before)


def test_insert_related_rows_assigns_surrogate_keys_and_remaps_foreign_keys(
    spark, stage, target, warehouse
):
    existing_tables = parents() | {
        "student": [student(1), student(5, name=None)],
        "feedback": [make_feedback(3, 1, 1, 5)],
    }
    incoming_tables = {
        "event_category": [
            make_category(1, category_name="Not new"),
            make_category(70, category_name="KIND 1 "),
            make_category(80),
        ],
        "student": [student(5), student(90), student(-3), student(91, email=None)],
        "campus_event": [event(50, category_id=80), event(51, category_id=70)],
        "event_assignment": [
            make_event_link("volunteer", 50, 90, hours_worked=Decimal(2)),
            make_event_link("volunteer", 50, 90),
        ],
        "registration": [
            ticket(20, 50, None),
            ticket(10, 1, 90),
            ticket(30, 1, 91),
            ticket(40, 1, 5),
        ],
        "feedback": [
            make_feedback(1, 1, 1, 2),
            make_feedback(9, 50, -3, 1),
            make_feedback(8, 50, -3, 4),
        ],
    }
    folder = stage(**existing_tables, **to_next_snapshot(incoming_tables))
    with stopping_at("ids"), pytest.raises(Stopped):
        loading.insert_related_rows(spark, folder, target)
    assert_rows(
        loading.insert_related_rows(spark, folder, target),
        [
            ("event_category", 80, None, 2, []),
            ("student", -3, None, 6, []),
            ("student", 90, None, 7, []),
            ("campus_event", 50, None, 2, [2, 1, 1]),
            ("event_volunteer", 50, 90, None, [2, 7]),
            ("registration", 10, None, 1, [1, 7]),
            ("registration", 20, None, 2, [2, None]),
            ("feedback", 8, None, 4, [2, 6]),
        ],
    )
    assert_rows(
        warehouse["student"].select("student_id", "name"),
        [(1, "Student 1"), (6, "Student -3"), (7, "Student 90")],
    )
    assert_rows(warehouse["event_volunteer"], [(2, 7, None, None)])
    rejected_df = warehouse.files_of_load(
        "inserts/append-next-snapshot/rejected", "event_category"
    ).read()
    assert_rows(
        rejected_df.groupBy("rejection").count(),
        [("duplicate", 4), ("orphaned", 3), ("invalid", 1)],
    )


def test_feed_is_validated_against_stored_parent_tables(spark, stage, target):
    event_fields = {
        "scheduled_start": "2025-10-01 10:00:00",
        "scheduled_end": "2025-10-01 11:00:00",
        "title": "New",
    }
    tables = parents(students=2) | {
        "campus_event": [event(1), event(2, title=None)],
        "feedback": [make_feedback(5, 1, 1, 5), make_feedback(6, 1, 2, 0)],
        "intake_line": [
            line(
                1,
                9,
                "campus_event",
                event_fields,
                category_id=1,
                venue_id=1,
                organizer_id=1,
            ),
            line(2, 1, "registration", event_id=2),
            line(3, 2, "registration", event_id=2),
            line(4, 2, "registration", {"price": "-1"}),
            line(5, 3, "registration", event_id=3),
            line(6, 1, "feedback", {"rating": "3"}),
            line(7, 2, "feedback", {"rating": "3"}),
            line(8, 2, "feedback", {"rating": "3"}, student_id=9),
            line(9, 3, "feedback", {"rating": "3"}, student_id=2),
        ],
    }
    assert_rows(
        intake.load_and_apply_feed(spark, stage(**tables), target),
        [
            ("campus_event", 9, 1, "accepted", 3, 3),
            ("registration", 1, 1, "orphaned", None, None),
            ("registration", 2, 2, "faulty", None, None),
            ("registration", 3, 1, "accepted", 1, 1),
            ("feedback", 1, 1, "duplicate", None, None),
            ("feedback", 2, 2, "orphaned", None, None),
            ("feedback", 3, 1, "accepted", 7, 7),
        ],
    )


def test_count_row_versions_distinguishes_rows_with_similar_serializations(spark):
    strings_expr = (
        "explode(array(NULL, '', ',', '1', '0:', '1:,', ',0:', 'a,1:a', 'a'))"
    )
    ints_expr = "explode(array(NULL, 0, 1, 11))"
    dates_expr = "explode(array(NULL, DATE '1970-01-02', DATE '1970-01-12'))"
    df = spark.range(1).selectExpr(
        f"{strings_expr} AS a",
        f"{strings_expr} AS b",
        f"{ints_expr} AS n",
        f"{dates_expr} AS day",
    )
    versions_df = count_row_versions(
        df, df.withColumn("n", df["n"].cast("bigint")), df.columns
    )
    assert_rows(
        versions_df.groupBy("n_earlier", "n_later").count(), [(1, 1, 9 * 9 * 4 * 3)]
    )
