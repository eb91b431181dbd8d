"""Running different jobs sequentially against the same target preserves data integrity."""

from pathlib import Path

import pyarrow.parquet as pq

from quadrangle.model.tables import TABLES
from quadrangle.plans import intake, integrity, loading, upkeep
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.rows import (
    event,
    make_feedback,
    line,
    make_event_link,
    parents,
    student,
    ticket,
)

GRADUATE, TWIN = 300, 400

CAMPUS_TABLES = parents() | {
    "student": [
        student(100),
        student(200),
        student(GRADUATE, year=2020),
        student(100) | {"student_id": TWIN},
    ],
    "campus_event": [event(10), event(20), event(15, title=None)],
    "event_assignment": [
        make_event_link("volunteer", 20, TWIN),
        make_event_link("volunteer", 15, 200),
    ],
    "registration": [
        ticket(5, 10, GRADUATE),
        ticket(6, 20, TWIN),
        ticket(7, 15, TWIN),
        ticket(8, 15, GRADUATE),
    ],
    "feedback": [
        make_feedback(1, 10, 200, 5),
        make_feedback(2, 20, TWIN, 2),
        make_feedback(9, 20, GRADUATE, 1),
    ],
    "intake_line": [
        line(1, 1, "registration", event_id=20, student_id=200),
        line(
            2,
            2,
            "registration",
            {"external_name": "The Graduate"},
            event_id=15,
            student_id=GRADUATE,
        ),
        line(
            3, 1, "event_volunteer", {"hours_worked": "2"}, event_id=15, student_id=100
        ),
    ],
}


def test_load_append_purge_merge_renumber_reload_and_append(
    spark, stage, target, warehouse
):
    folder = stage(**CAMPUS_TABLES)

    def assert_consistent(appended_ticket_id: int) -> None:
        assert integrity.check_foreign_key(spark, warehouse).isEmpty()
        accepted_df = (
            warehouse.ledger("registration")
            .filter("outcome = 'accepted'")
            .select("line_id", "new_id")
        )
        appended_df = (
            warehouse.stored("registration")
            .filter("line_id IS NOT NULL")
            .select("line_id", "registration_id")
        )
        assert (
            collect_sorted_rows(accepted_df)
            == collect_sorted_rows(appended_df)
            == [(1, appended_ticket_id)]
        )
        assert warehouse.quarantine("registration").count() == 3

    def collect_event_metrics() -> list[tuple]:
        ranked_df = spark.table("shared.event").join(
            spark.table("shared.event_ranking"), "event_id"
        )
        return collect_sorted_rows(
            ranked_df.select(
                "title", "total_registrations", "AverageRating", "RateRank"
            )
        )

    loading.load_dataset(spark, folder, target, database="shared")
    intake.append_registration_batches(spark, folder, target)
    assert_consistent(9)

    upkeep.purge_graduated_students(spark, folder, target)
    assert_consistent(9)
    assert warehouse.highest_id("feedback") == 9
    files = [path for name in TABLES for path in Path(target, name).rglob("*.parquet")]
    rows = [row for path in files for row in pq.ParquetFile(path).read().to_pylist()]
    assert not [
        row
        for row in rows
        if row.get("student_id") == GRADUATE or "The Graduate" in str(row)
    ]

    upkeep.merge_duplicate_students(spark, warehouse, target)
    upkeep.merge_volunteer_hours(spark, folder, target)
    assert_consistent(9)
    assert (
        warehouse.highest_id("student") == TWIN
        and warehouse.quarantine("event_volunteer").count() == 1
    )
    assert collect_event_metrics() == [("Event 10", 1, 5, 1), ("Event 20", 2, 2, 2)]

    loading.renumber_keys(spark, folder, target)
    assert intake.append_registration_batches(spark, folder, target).count() == 1
    assert_consistent(3)
    assert collect_event_metrics() == [("Event 10", 1, 5, 1), ("Event 20", 2, 2, 2)]
    quarantined_df = warehouse.quarantine("registration").select(
        "registration_id", "event_id", "student_id"
    )
    assert_rows(quarantined_df, [(4, 3, 1), (5, 3, None), (None, 3, None)])

    loading.load_and_rank_events(spark, folder, target)
    assert warehouse.ledger("registration") is None
    assert intake.append_registration_batches(spark, folder, target).count() == 1
    assert_consistent(9)
