"""Helpers for building valid rows and writing staged tables. All names and addresses are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quadrangle.sources.staged import CELLS_TYPE, STAGED_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(10,2)": pa.decimal128(10, 2),
    "cells": pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())])),
}

NOON = datetime(2025, 2, 3, 12)


def write_file(path: Path, table: str, rows: list[dict]) -> None:
    columns = (
        column.split()
        for column in STAGED_SCHEMAS[table].replace(CELLS_TYPE, "cells").split(", ")
    )
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns])
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def add_file(staging_dir: str | Path, table: str, rows: list[dict]) -> None:
    """Append rows to a staged table as a new Parquet part file."""
    table_dir = Path(staging_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    write_file(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet", table, rows
    )


def write_tables(staging_dir: Path, **tables: list[dict]) -> str:
    assert set(tables) <= set(STAGED_SCHEMAS)
    for table in STAGED_SCHEMAS:
        add_file(staging_dir, table, tables.get(table, []))
    return str(staging_dir)


def make_category(category_id: int, **values) -> dict:
    return {"category_id": category_id, "category_name": f"Kind {category_id}"} | values


def make_venue(venue_id: int, **values) -> dict:
    return {
        "venue_id": venue_id,
        "name": "Hall",
        "location": "North lawn",
        "capacity": 50,
    } | values


def make_organizer(organizer_id: int, **values) -> dict:
    return {
        "organizer_id": organizer_id,
        "org_type": "Guild",
        "name": f"Host {organizer_id}",
    } | values


def student(student_id: int, **values) -> dict:
    email = f"s{student_id}@campus.example"
    return {
        "student_id": student_id,
        "name": f"Student {student_id}",
        "email": email,
        "year": 2026,
    } | values


def event(event_id: int, start: datetime = NOON, minutes: float = 60, **values) -> dict:
    return {
        "event_id": event_id,
        "title": f"Event {event_id}",
        "category_id": 1,
        "venue_id": 1,
        "organizer_id": 1,
        "scheduled_start": start,
        "scheduled_end": start + timedelta(minutes=minutes),
    } | values


def ticket(
    registration_id: int, event_id: int | None, student_id: int | None, **values
) -> dict:
    return {
        "registration_id": registration_id,
        "event_id": event_id,
        "student_id": student_id,
        "registration_date": date(2025, 1, 20),
        "ticket_status": "Attended",
        "price": Decimal("0.00"),
    } | values


def make_feedback(
    feedback_id: int,
    event_id: int | None,
    student_id: int | None,
    rating: int | None,
    **values,
):
    return {
        "feedback_id": feedback_id,
        "event_id": event_id,
        "student_id": student_id,
        "rating": rating,
    } | values


def make_event_link(
    kind: str, event_id: int | None, member_id: int | None, **values
) -> dict:
    member_column = "student_id" if kind == "volunteer" else f"{kind}_id"
    return {"kind": kind, "event_id": event_id, member_column: member_id} | values


def line(
    line_id: int, batch_id: int, target_table: str, cells: dict | None = None, **values
) -> dict:
    return {
        "line_id": line_id,
        "batch_id": batch_id,
        "target_table": target_table,
        "submitted_at": NOON,
        "received_at": NOON,
        "event_id": 1,
        "student_id": 1,
        "cells": [
            {"name": name, "value": value} for name, value in (cells or {}).items()
        ],
    } | values


def parents(events: int = 1, students: int = 1) -> dict[str, list[dict]]:
    """Build valid events and students with IDs starting at 1, plus the parent rows the events reference."""
    return {
        "event_category": [make_category(1)],
        "venue": [make_venue(1)],
        "organizer": [make_organizer(1)],
        "campus_event": [event(event_id) for event_id in range(1, events + 1)],
        "student": [student(student_id) for student_id in range(1, students + 1)],
    }


def to_next_snapshot(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Convert staged tables to the ``next_*`` tables that represent the next snapshot."""
    dedicated_tables = {
        f"next_{name}": tables.get(name, []) for name in ("student", "registration")
    }
    return dedicated_tables | {
        "next_record": [
            row | {"source_table": name}
            for name, rows in tables.items()
            for row in rows
        ]
    }
