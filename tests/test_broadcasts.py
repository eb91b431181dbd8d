"""Tests that large key sets are never broadcast, regardless of file size. All rows are synthetic."""

import pytest
from pyspark.sql import DataFrameWriter

from quadrangle import StagedTables
from quadrangle.model.tables import TABLES
from quadrangle.operators.deltas import apply_delta_by_key
from quadrangle.operators.differences import edited_rows, vanished_keys
from quadrangle.operators.parallel import map_concurrently
from quadrangle.plans.editing.deletes import delete_rows
from quadrangle.plans.editing.summary import refresh_event_summary
from quadrangle.plans.editing.updates import update_rows
from quadrangle.plans.intake.batches import apply_batches
from quadrangle.plans.integrity.audit import audit
from quadrangle.plans.loading.full_load import load_tables
from quadrangle.plans.loading.incremental import apply_snapshot
from quadrangle.plans.loading.related import insert_related
from quadrangle.plans.loading.replay import replay
from tests.support.compare import assert_rows
from tests.support.metrics import collect_plan_metrics
from tests.support.rows import line, to_next_snapshot, parents, student, ticket

MAX_BROADCAST_ROWS = 50
IDS = range(1, 201)
CAMPUS_TABLES = parents(students=len(IDS)) | {
    "registration": [ticket(key, 1, key) for key in IDS]
}


@pytest.fixture
def staged(spark, stage):
    return lambda **overrides: StagedTables(spark, stage(**CAMPUS_TABLES | overrides))


@pytest.fixture
def stocked(spark, staged, warehouse):
    tables = staged()
    map_concurrently(spark, lambda name: warehouse.replace(name, tables[name]), TABLES)
    return warehouse


@pytest.fixture
def broadcasts(monkeypatch) -> list[int]:
    """Record the row count of every broadcast in subsequent Parquet writes."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_with_metrics(writer, *args, **options) -> None:
        row_counts.extend(
            collect_plan_metrics(writer._df, "BroadcastExchange", "numOutputRows")
        )
        original_write(writer, *args, **options)

    monkeypatch.setattr("quadrangle.operators.joins.BROADCAST_ROWS", MAX_BROADCAST_ROWS)
    monkeypatch.setattr(
        "quadrangle.plans.loading.full_load.LARGE_PARENT_ROWS", MAX_BROADCAST_ROWS
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_metrics)
    return row_counts


def test_related_inserts_and_audit_do_not_broadcast_large_parents(
    spark, staged, stocked, broadcasts
):
    registrations = [
        ticket(1, 1, 1_001),
        ticket(2, 1, 7),
        ticket(3, 1, 999),
        ticket(4, 1, None),
    ]
    new_tables = staged(
        student=[student(1_000 + key) for key in IDS], registration=registrations
    )
    inserted_df = insert_related(
        stocked, {name: new_tables[name] for name in ("student", "registration")}, "one"
    )
    id_mapping_df = inserted_df.filter("table_name = 'registration'").selectExpr(
        "supplied_id", "new_id", "parent_ids[1]"
    )
    assert_rows(id_mapping_df, [(1, 201, 201), (2, 202, 7), (4, 203, None)])
    assert (
        stocked.files("audit")
        .replace(audit(spark, stocked))
        .filter("violating_rows > 0")
        .isEmpty()
    )
    assert max(broadcasts) <= MAX_BROADCAST_ROWS


def test_intake_does_not_broadcast_large_parents_or_rejection_lists(
    staged, stocked, broadcasts
):
    feed = staged(
        intake_line=[line(key, key, "registration", student_id=2 * key) for key in IDS]
    )
    ledger_df = apply_batches(
        stocked, feed, TABLES["registration"], stored_parents=True
    )
    assert_rows(
        ledger_df.select("batch_id", "outcome"),
        [(key, "accepted" if key <= 100 else "orphaned") for key in IDS],
    )
    assert max(broadcasts) <= MAX_BROADCAST_ROWS


def test_updates_do_not_broadcast_keys_or_large_parents(staged, stocked, broadcasts):
    new_snapshot = staged(registration=[ticket(key, 1, 2 * key) for key in IDS])
    updates_df = edited_rows(
        stocked["registration"], new_snapshot["registration"], ["registration_id"]
    )
    report_df = update_rows(stocked, {"registration": updates_df}, "one")
    assert_rows(
        report_df.groupBy("outcome").count(), [("updated", 100), ("orphaned", 100)]
    )
    expected = [(key, 2 * key if key <= 100 else key) for key in IDS]
    assert_rows(
        stocked["registration"].select("registration_id", "student_id"), expected
    )
    assert max(broadcasts) <= MAX_BROADCAST_ROWS


def test_replay_does_not_broadcast_quarantine_or_corrections(
    staged, stocked, broadcasts
):
    base_correction = {"table_name": "registration", "column_name": "student_id"}
    tables = staged(
        registration=[ticket(500 + key, 1, 999) for key in IDS],
        correction=[
            base_correction
            | {
                "correction_id": key,
                "registration_id": 500 + key,
                "student_id": 2 * key,
            }
            for key in IDS
        ],
    )
    stocked.append(
        "registration",
        tables["registration"].selectExpr("*", "'orphaned' AS rejection"),
    )
    outcomes_df = replay(stocked, tables["correction"])
    assert_rows(
        outcomes_df.selectExpr("sum(recovered_rows)", "sum(orphaned_rows)"),
        [(100, 100)],
    )
    assert max(broadcasts) <= MAX_BROADCAST_ROWS


def test_deletes_do_not_broadcast_deleted_or_retained_keys(staged, stocked, broadcasts):
    new_snapshot = staged(
        student=CAMPUS_TABLES["student"][:60],
        registration=CAMPUS_TABLES["registration"][:120],
    )
    table_names = ("student", "registration")
    delete_keys = {
        name: vanished_keys(stocked[name], new_snapshot[name], TABLES[name].primary_key)
        for name in table_names
    }
    outcomes_df = (
        delete_rows(stocked, delete_keys, "one")
        .groupBy("table_name", "outcome")
        .count()
    )
    assert_rows(
        outcomes_df,
        [
            ("registration", "deleted", 80),
            ("student", "deleted", 80),
            ("student", "refused", 60),
        ],
    )
    assert_rows(stocked["student"].select("student_id"), [(key,) for key in IDS[:120]])
    assert max(broadcasts) <= MAX_BROADCAST_ROWS


def test_large_snapshot_diff_uses_key_filter(staged, warehouse, broadcasts):
    old_snapshot = staged()
    new_snapshot = staged(student=[student(key, year=2026 + key % 2) for key in IDS])
    load_tables(old_snapshot, warehouse, ["student"])
    changes_df = apply_snapshot(warehouse, old_snapshot, new_snapshot)
    assert_rows(
        changes_df.select("row_id", "action"), [(key, "updated") for key in IDS[::2]]
    )
    assert_rows(warehouse["student"], new_snapshot["student"])
    assert max(broadcasts) <= MAX_BROADCAST_ROWS


def test_summary_refresh_does_not_broadcast_deleted_parents(spark, stage, broadcasts):
    staging_dir = stage(
        **CAMPUS_TABLES,
        **to_next_snapshot(CAMPUS_TABLES | {"student": CAMPUS_TABLES["student"][:80]}),
    )
    summary_df = refresh_event_summary(spark, staging_dir)
    assert_rows(
        summary_df.select("event_id", "registrations_before", "total_registrations"),
        [(1, 200, 80)],
    )
    assert max(broadcasts) <= MAX_BROADCAST_ROWS


def test_applying_large_delta_shuffles_only_affected_rows(spark, configure, broadcasts):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    base_df = spark.range(20_000).selectExpr("nullif(id, 0) AS key", "id AS value")
    merged_df = apply_delta_by_key(
        base_df, base_df.filter("value < 100").selectExpr("*", "-1 AS sign"), ["key"]
    )
    assert (
        sum(collect_plan_metrics(merged_df, "Exchange", "shuffleRecordsWritten"))
        < 2_000
    )
    assert_rows(merged_df, base_df.filter("value >= 100"))
