"""Tests for inserting DataFrames with table constraints enforced."""

from datetime import date
from decimal import Decimal

import pytest

from quadrangle import Warehouse
from quadrangle.operators.binding import ColumnListError
from quadrangle.plans.loading.inserts import RejectedInsert, create_tables, insert
from quadrangle.plans.reports.publishing import publish_computed_columns
from tests.support.compare import assert_rows


def values(spark, columns: str, rows: str):
    return spark.sql(f"SELECT * FROM VALUES {rows} AS offered({columns})")


@pytest.fixture(scope="module")
def campus(spark, tmp_path_factory) -> Warehouse:
    """Populate an empty warehouse using only inserts: one event, two students and one rating."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("campus"))
    create_tables(warehouse)
    for table, columns, rows in [
        ("event_category", "category_name", "('Talk')"),
        ("venue", "capacity, name, location", "('40', 'Hall', 'Quay')"),
        ("organizer", "org_type, NAME", "('Guild', 'Hosts')"),
        (
            "student",
            "name, email",
            "('Ada', 'a@campus.example'), ('Bo', 'b@campus.example')",
        ),
        (
            "campus_event",
            "title, category_id, venue_id, organizer_id, scheduled_start, scheduled_end",
            "('Opening', 1, 1, 1, '2025-03-09 01:30:00', '2025-03-09T02:30:00')",
        ),
        ("feedback", "event_id, student_id, rating", "(1, 1, 5)"),
    ]:
        insert(warehouse, table, values(spark, columns, rows))
    return warehouse


def test_omitted_columns_use_defaults_and_ids_stay_sequential(spark, campus):
    view = publish_computed_columns(campus)
    input_df = values(spark, "student_id, event_id", "(1, 1), (NULL, 1), (2, 1)")
    insert(campus, "registration", input_df, today=date(2025, 1, 1))
    with pytest.raises(RejectedInsert):
        insert(campus, "registration", values(spark, "event_id", "(1), (2)"))
    insert(
        campus,
        "registration",
        values(spark, "event_id, price, ticket_status", "(1, 1.005, 'attended ')"),
    )

    today = spark.sql("SELECT current_date()").first()[0]
    assert_rows(
        campus["registration"].drop("event_id", "external_name", "external_email"),
        [
            (1, None, date(2025, 1, 1), "Pending", Decimal("0.00")),
            (2, 1, date(2025, 1, 1), "Pending", Decimal("0.00")),
            (3, 2, date(2025, 1, 1), "Pending", Decimal("0.00")),
            (4, None, today, "attended ", Decimal("1.01")),
        ],
    )
    assert_rows(
        spark.table(view).select("duration_minutes", "total_registrations"), [(60, 4)]
    )


def test_ids_are_assigned_in_requested_order(spark, campus):
    input_df = values(
        spark,
        "name, quantity, status",
        "('Urn', 0, 'In Use'), ('Desk', 7, 'Available')",
    )
    inserted_df = insert(campus, "equipment", input_df, order_by=["quantity"])
    assert_rows(inserted_df.select("equipment_id", "name"), [(1, "Urn"), (2, "Desk")])


@pytest.mark.parametrize(
    ("table", "columns", "rows", "reason"),
    [
        (
            "feedback",
            "event_id, student_id, rating",
            "(1, 2, 4), (1, 1, 4)",
            "duplicate:event_id+student_id",
        ),
        (
            "event_volunteer",
            "event_id, student_id",
            "(1, 2), (1, 2)",
            "duplicate:event_id+student_id",
        ),
        (
            "event_category",
            "category_name",
            "('Fair'), ('talk ')",
            "duplicate:category_name",
        ),
        (
            "event_category",
            "category_name",
            "(repeat('🎈', 26))",
            "length:category_name",
        ),
        (
            "feedback",
            "event_id, student_id, rating",
            "(1, 2, 4.5)",
            "conversion:rating",
        ),
        (
            "event_volunteer",
            "event_id, student_id, hours_worked",
            "(1, 2, 999.995)",
            "conversion:hours_worked",
        ),
        (
            "registration",
            "event_id, ticket_status",
            "(1, NULL)",
            "required:ticket_status",
        ),
        (
            "registration",
            "event_id, ticket_status",
            "(1, 'Refunded')",
            "status:ticket_status",
        ),
        ("registration", "event_id, student_id", "(1, 3)", "parent:student_id"),
        ("venue", "name, location, capacity", "('Loft', 'Quay', 0)", "range:capacity"),
    ],
)
def test_invalid_row_rejects_entire_insert(spark, campus, table, columns, rows, reason):
    writes_before = campus.files(table).current_writes()
    with pytest.raises(RejectedInsert) as exc_info:
        insert(campus, table, values(spark, columns, rows))
    assert {row.reason for row in exc_info.value.offenders.collect()} == {reason}
    assert campus.files(table).current_writes() == writes_before


@pytest.mark.parametrize("column", ["event_id", "duration_minutes", "colour", "TITLE"])
def test_rejects_generated_computed_unknown_and_duplicate_columns(
    spark, campus, column
):
    with pytest.raises(ColumnListError, match=column.lower()):
        insert(campus, "campus_event", values(spark, f"title, {column}", "('Talk', 1)"))
