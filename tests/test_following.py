"""Tests that bucketed and clustered layouts refresh incrementally and keep their efficient query plans."""

import random
import re
from collections import Counter
from unittest.mock import patch

import pytest

from quadrangle import StagedTables, Warehouse
from quadrangle.operators.deltas import compute_net_delta, apply_delta_by_key
from quadrangle.plans import layouts
from quadrangle.plans.editing.deletes import delete_rows
from quadrangle.plans.editing.updates import update_rows
from quadrangle.plans.layouts.by_event import ClusteredTickets
from quadrangle.plans.layouts.by_student import StudentBuckets
from quadrangle.plans.loading.full_load import load_tables
from quadrangle.plans.reports.profile import build_student_profiles
from quadrangle.sources.warehouse import Change
from tests.support.compare import (
    assert_matches_statement,
    assert_rows,
    collect_sorted_rows,
)
from tests.support.faults import Stopped, stopping_at
from tests.support.metrics import collect_plan_metrics
from tests.support.rows import make_feedback, parents, ticket


@pytest.fixture
def loaded(spark, stage, warehouse) -> Warehouse:
    """Load a warehouse with 40 events of 50 tickets each, including some guest tickets."""
    tickets = [ticket(key, 1 + key % 40, key % 101 or None) for key in range(2_000)]
    ratings = [make_feedback(key, 1 + key % 40, key, 4) for key in range(1, 101)]
    staged = StagedTables(
        spark, stage(**parents(40, 100), registration=tickets, feedback=ratings)
    )
    load_tables(staged, warehouse, StudentBuckets.copied)
    return warehouse


def update_ticket(warehouse: Warehouse, key: int, values: str, label: str) -> None:
    update_rows(
        warehouse,
        {
            "registration": warehouse.spark.sql(
                f"SELECT {key} AS registration_id, {values}"
            )
        },
        label,
    )


def forbid_stored_table_reads():
    return patch.object(
        Warehouse, "offered", side_effect=AssertionError("a stored table was read")
    )


def test_delta_handles_duplicate_rows_and_null_keys(spark):
    rng = random.Random(4)
    before, after = (
        [
            (rng.choice([None, *range(30)]), rng.choice([None, "a", "A", "a "]))
            for _ in range(150)
        ]
        for _ in range(2)
    )
    signed_rows = [*((*row, -1) for row in before), *((*row, 1) for row in after)]
    delta_df = compute_net_delta(
        [spark.createDataFrame(signed_rows, "id int, value string, sign int")]
    )
    assert delta_df.count() == len(
        (Counter(before) - Counter(after)) + (Counter(after) - Counter(before))
    )
    assert_rows(
        apply_delta_by_key(
            spark.createDataFrame(before, "id int, value string"), delta_df, ["id"]
        ),
        after,
    )


def test_both_layouts_refresh_incrementally_to_next_snapshot(spark, messy, target):
    warehouse = Warehouse(spark, target)
    load_tables(StagedTables(spark, messy), warehouse, StudentBuckets.copied)
    ClusteredTickets(warehouse).catch_up()
    StudentBuckets(warehouse).write(warehouse, busy_above=5)
    for job in (layouts.refresh_bucketed_profile, layouts.refresh_clustered_tickets):
        assert_matches_statement(
            job(spark, messy, target, rewrite_above=100), job.__name__, messy
        )
    assert all(
        layout(warehouse).changes("registration").count()
        for layout in (StudentBuckets, ClusteredTickets)
    )


def test_only_affected_students_move_to_overflow(
    spark, stage, loaded, configure, capsys
):
    layout = StudentBuckets(loaded)
    layout.catch_up()
    writes_before = loaded.files("by_student/registration").current_writes()
    update_ticket(loaded, 5, "6 AS student_id", "passed-on")
    update_ticket(loaded, 0, "7 AS student_id", "claimed")
    delete_rows(loaded, {"feedback": spark.sql("SELECT 8 AS feedback_id")}, "withdrawn")
    with forbid_stored_table_reads():
        layout.catch_up()
    assert_rows(
        layout.overflow("student").select("student_id"), [(5,), (6,), (7,), (8,)]
    )

    update_ticket(loaded, 5, "5 AS student_id", "passed-back")
    loaded.append(
        "registration",
        StagedTables(spark, stage(registration=[ticket(9_000, 3, 9)]))["registration"],
    )
    with forbid_stored_table_reads():
        layout.catch_up()
    assert_rows(layout.overflow("student").select("student_id"), [(7,), (8,), (9,)])
    assert loaded.files("by_student/registration").current_writes() == writes_before

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Use a different database to simulate a session where the bucketed tables are not registered in the catalog.
    layout = StudentBuckets(Warehouse(spark, loaded.root, "followed"))
    assert_rows(
        layout.bucketed("registration").union(layout.overflow("registration")),
        loaded["registration"],
    )
    assert_rows(layout.profile(loaded["campus_event"]), build_student_profiles(loaded))
    layout.bucketed("student").join(
        layout.bucketed("registration"), "student_id"
    ).explain()
    assert not re.search("Exchange|Bucketed: false", capsys.readouterr().out)


def test_event_lookup_prunes_row_groups_after_incremental_refresh(spark, loaded):
    layout = ClusteredTickets(loaded)
    layout.write(loaded["registration"], rows_per_group=50)
    layout.catch_up()
    updates_df = (
        loaded["registration"]
        .filter("registration_id % 23 = 0")
        .selectExpr("registration_id", "7 AS event_id")
    )
    update_rows(loaded, {"registration": updates_df}, "merged")
    delete_rows(
        loaded,
        {"registration": loaded["registration"].filter("event_id = 9")},
        "called-off",
    )
    with forbid_stored_table_reads(), patch.object(
        ClusteredTickets, "_rows", side_effect=AssertionError
    ):
        layout.catch_up()

    layout.define_total_registrations()
    for event_id in (7, 9, 20, -1, None):
        expected = loaded["registration"].filter(f"event_id = {event_id or 'NULL'}")
        assert_rows(layout.tickets_of(event_id), expected)
        assert (
            spark.sql(f"SELECT fn_TotalRegistrations({event_id or 'NULL'})").first()[0]
            == expected.count()
        )
    assert (
        sum(
            collect_plan_metrics(
                spark.sql("SELECT fn_TotalRegistrations(20)"),
                "Scan parquet",
                "numOutputRows",
            )
        )
        <= 250
    )


def test_interrupted_refresh_applies_changes_once_and_rewrite_clears_them(loaded):
    layout = ClusteredTickets(loaded)
    layout.catch_up()
    before = collect_sorted_rows(layout.tickets())
    update_ticket(loaded, 1, "9 AS price", "dearer")
    with pytest.raises(Stopped), patch.object(Change, "commit", side_effect=Stopped):
        layout.catch_up()
    assert_rows(layout.tickets(), before)
    with pytest.raises(Stopped), stopping_at("registration_changes"):
        layout.catch_up()
    layout.catch_up()
    assert_rows(
        layout.changes("registration").select("price", "sign"), [(0, -1), (9, 1)]
    )

    loaded.rewrite(
        "registration", loaded.contents("registration").filter("registration_id > 1")
    )
    layout.catch_up()
    assert layout.changes("registration") is None
    update_ticket(loaded, 2, "9 AS price", "dearer-too")
    layout.catch_up(rewrite_above=0)
    assert layout.changes("registration") is None
    assert_rows(layout.tickets(), loaded["registration"])


def test_refresh_raises_on_empty_warehouse(warehouse):
    with pytest.raises(ValueError, match="lacks registration"):
        ClusteredTickets(warehouse).catch_up()
