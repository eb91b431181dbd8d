"""Tests that incrementally refreshing the event summary matches a full recomputation."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from quadrangle import StagedTables, Warehouse
from quadrangle.plans import reports
from quadrangle.plans.editing.deletes import delete_rows
from quadrangle.plans.editing.summary import SUMMARY_SOURCE_TABLES, EventSummary
from quadrangle.plans.editing.updates import update_rows
from quadrangle.plans.loading.full_load import load_tables
from quadrangle.plans.loading.inserts import insert
from tests.support.compare import assert_rows
from tests.support.faults import Stopped, stopping_at
from tests.support.metrics import collect_plan_metrics
from tests.support.rows import make_feedback, make_organizer, parents, ticket


@pytest.fixture
def summary(spark, stage, warehouse) -> EventSummary:
    tables = parents(events=3, students=2) | {
        "organizer": [make_organizer(1), make_organizer(2)],
        "registration": [ticket(key, 1, 1) for key in range(50)],
        "feedback": [
            make_feedback(1, 1, 1, 5),
            make_feedback(2, 1, 2, 4),
            make_feedback(3, 2, 1, 5),
            make_feedback(4, 3, 1, 4),
        ],
    }
    load_tables(StagedTables(spark, stage(**tables)), warehouse, SUMMARY_SOURCE_TABLES)
    summary = EventSummary(warehouse)
    assert_rows(
        summary.catch_up().select("event_id", "rate_rank"), [(1, 2), (2, 1), (3, 2)]
    )
    return summary


def test_summary_applies_inserts_updates_and_deletes_without_full_scan(
    spark, warehouse, summary
):
    (initial_write,) = warehouse.files("registration").current_writes()
    insert(warehouse, "registration", spark.sql("SELECT 2 AS event_id"))
    updates = {
        "registration": spark.sql(
            "SELECT explode(array(0, 50)) AS registration_id, 3 AS event_id"
        ),
        "feedback": spark.sql("SELECT 2 AS feedback_id, 1 AS rating"),
        "campus_event": spark.sql("SELECT 3 AS event_id, 2 AS organizer_id"),
    }
    update_rows(warehouse, updates, "moves")
    delete_rows(
        warehouse, {"feedback": spark.sql("SELECT 3 AS feedback_id")}, "last-rating"
    )

    with patch.object(
        Warehouse, "offered", side_effect=AssertionError("a stored table was read")
    ):
        refreshed_df = summary.catch_up()
    expected = [
        (1, "Event 1", "Host 1", 49, 2, 3, 2, 50, 2),
        (2, "Event 2", "Host 1", 0, 0, None, None, 0, 1),
        (3, "Event 3", "Host 2", 2, 1, 4, 1, 0, 2),
    ]
    assert_rows(refreshed_df, expected)
    assert_rows(
        reports.event_ranking(spark, warehouse).select("Event_id", "RateRank"),
        [(1, 2), (3, 1)],
    )
    assert collect_plan_metrics(
        warehouse.changes_since("registration", initial_write),
        "Scan parquet",
        "numOutputRows",
    ) == [5]

    warehouse.rewrite(
        "registration", warehouse.contents("registration").filter("event_id = 3")
    )
    assert_rows(
        summary.catch_up().select("total_registrations", "registrations_before"),
        [(0, 50), (0, 0), (2, 0)],
    )


def test_out_of_order_changes_are_applied_exactly_once(spark, summary):
    def make_change(schema: str, old: str | None, new: str | None):
        df = spark.sql(
            f"SELECT struct({new or old}) AS new, struct({old or new}) AS old"
        )
        images = {"old": old, "new": new}
        return df.select(
            *(
                F.when(F.lit(bool(images[name])), F.col(name).cast(schema)).alias(name)
                for name in images
            )
        )

    event_schema = "struct<event_id long, title string, organizer_id long>"
    feedback_schema = "struct<event_id long, rating int>"
    dependent_changes = {
        "feedback": make_change(feedback_schema, "2, 5", "9, 3"),
        "campus_event": make_change(event_schema, "9, 'Draft', 2", "9, 'Final', 2"),
    }
    parent_changes = {
        "campus_event": make_change(event_schema, None, "9, 'Draft', 2").union(
            make_change(event_schema, "2, 'Event 2', 1", None)
        ),
        "organizer": make_change(
            "struct<organizer_id long, name string>", "1, 'Host 1'", "1, 'Guild'"
        ),
    }
    with stopping_at("current"), pytest.raises(Stopped):
        summary.refresh(dependent_changes, "second")
    summary.refresh(parent_changes, "first")
    assert_rows(
        summary.refresh(dependent_changes, "second"),
        [
            (1, "Event 1", "Guild", 50, 2, 4, 1, 50, 2),
            (3, "Event 3", "Guild", 0, 1, 4, 1, 0, 2),
            (9, "Final", "Host 2", 0, 1, 3, 3, None, None),
        ],
    )
