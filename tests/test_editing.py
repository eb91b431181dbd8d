"""Tests for validated updates and deletes, against hand-computed results and a row-by-row reference."""

import random
from collections import Counter

import pytest

from quadrangle import StagedTables, Warehouse
from quadrangle.model.spec import Field, TableSpec
from quadrangle.model.tables import FOREIGN_KEYS, TABLES
from quadrangle.operators.handovers import find_conflicting_updates
from quadrangle.operators.parallel import map_concurrently
from quadrangle.plans import editing, intake
from quadrangle.plans.editing.deletes import delete_rows
from quadrangle.plans.editing.updates import update_rows
from quadrangle.plans.loading.full_load import load_tables
from quadrangle.plans.loading.inserts import insert
from quadrangle.plans.reports import publishing
from quadrangle.sources.staged import NextSnapshot
from quadrangle.sources.warehouse import ROWS_PER_RANGE_SETTING
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.faults import Stopped, stopping_at
from tests.support.rows import make_category, event, make_feedback, parents, ticket

KeyedTables = dict[str, dict[tuple, dict]]


@pytest.fixture
def campus(spark, stage, target, configure) -> Warehouse:
    """Load a warehouse with three rows per key range, so small tables exercise the large-table code paths."""
    configure({ROWS_PER_RANGE_SETTING: "3"})
    warehouse = Warehouse(spark, target)
    tables = parents(students=3) | {
        "event_category": [make_category(key) for key in range(1, 7)],
        "campus_event": [event(1), event(2), event(3), event(4, title=None)],
        "registration": [
            ticket(1, 1, 1),
            ticket(2, 2, 2, ticket_status="Cancelled"),
            ticket(3, 3, 3, price=None),
        ],
        "feedback": [make_feedback(1, 1, 1, 5)],
    }
    load_tables(
        StagedTables(spark, stage(**tables)), warehouse, ["registration", "feedback"]
    )
    insert(
        warehouse, "registration", spark.sql("SELECT 1 AS event_id, 2 AS student_id")
    )
    return warehouse


def values(spark, columns: str, rows: str):
    return spark.sql(f"SELECT * FROM VALUES {rows} AS requests({columns})")


def test_row_updates_are_atomic_and_idempotent(spark, campus):
    view = publishing.publish_computed_columns(campus)
    quarantined = collect_sorted_rows(campus.quarantine("registration"))
    ticket_rows = """
        (1, 2, '-1', NULL), (2, 4, '1', NULL), (3, 1, '1', NULL), (NULL, 1, '1', NULL),
        (4, 2, 'ignored', array('event_id'))
    """
    category_rows = "(1, 'KIND 2 '), (2, 'Free'), (3, 'Kind 2'), (4, 'Kind 3'), (5, 'kind 3'), (6, 'KIND 6')"
    updates = {
        "registration": values(
            spark, "Registration_Id, event_id, price, changed_columns", ticket_rows
        ),
        "event_category": values(spark, "category_id, category_name", category_rows),
        "student": values(
            spark,
            "student_id, year, name",
            f"(1, 'soon', 'A'), (2, NULL, 'B{' ' * 200}')",
        ),
    }
    with stopping_at("event_category"), pytest.raises(Stopped):
        update_rows(campus, updates, "monday")
    assert_rows(
        update_rows(campus, updates, "monday").drop("member_id"),
        [
            ("registration", 1, ["event_id", "price"], "invalid", "range:price"),
            ("registration", 2, ["event_id", "price"], "orphaned", "parent:event_id"),
            ("registration", 3, ["event_id", "price"], "not_found", None),
            ("registration", None, ["event_id", "price"], "not_found", None),
            ("registration", 4, ["event_id"], "updated", None),
            *(
                (
                    "event_category",
                    key,
                    ["category_name"],
                    "duplicate",
                    "unique:category_name",
                )
                for key in (1, 5)
            ),
            *(
                ("event_category", key, ["category_name"], "updated", None)
                for key in (2, 3, 4, 6)
            ),
            ("student", 1, ["name", "year"], "invalid", "conversion:year"),
            ("student", 2, ["name", "year"], "updated", None),
        ],
    )
    expected_names = ["Kind 1", "Free", "Kind 2", "Kind 3", "Kind 5", "KIND 6"]
    assert_rows(campus["event_category"], list(enumerate(expected_names, start=1)))
    assert_rows(
        campus["student"].selectExpr("length(name)", "year"),
        [(9, 2026), (100, None), (9, 2026)],
    )
    assert_rows(
        spark.table(view).select("event_id", "total_registrations"),
        [(1, 1), (2, 2), (3, 0)],
    )
    assert_rows(campus.quarantine("registration"), quarantined)

    for columns, rows in [
        ("event_id, title", "(1, 'A'), (1, 'B')"),
        ("event_id, duration_minutes", "(1, 5)"),
    ]:
        with pytest.raises(ValueError, match="campus_event"):
            update_rows(
                campus, {"campus_event": values(spark, columns, rows)}, "tuesday"
            )


def test_deletes_enforce_foreign_keys_and_ids_are_not_reused(spark, campus):
    view = publishing.publish_computed_columns(campus)
    delete_keys = {
        "campus_event": values(spark, "event_id", "(1), (2), (3), (3), (4), (NULL)"),
        "student": values(spark, "student_id", "(2), (3)"),
        "registration": values(spark, "registration_id", "(2), (3)"),
    }
    with stopping_at("campus_event"), pytest.raises(Stopped):
        delete_rows(campus, delete_keys, "monday")
    assert_rows(
        delete_rows(campus, delete_keys, "monday").drop("member_id"),
        [
            ("campus_event", 1, "refused", 3, ["feedback", "registration"]),
            ("campus_event", 2, "deleted", 0, []),
            ("campus_event", 3, "deleted", 0, []),
            ("campus_event", 4, "not_found", 0, []),
            ("student", 2, "refused", 1, ["registration"]),
            ("student", 3, "deleted", 0, []),
            ("registration", 2, "deleted", 0, []),
            ("registration", 3, "not_found", 0, []),
        ],
    )
    assert_rows(spark.table(view).select("event_id", "total_registrations"), [(1, 2)])
    delete_rows(campus, {"registration": campus["registration"]}, "tuesday")
    assert_rows(spark.table(view).select("event_id", "total_registrations"), [(1, 0)])
    assert (
        insert(campus, "registration", spark.sql("SELECT 1 AS event_id"))
        .first()
        .registration_id
        == 5
    )


def test_update_conflicts_match_sequential_execution(spark):
    rng = random.Random(5)
    current_values = {key: key for key in range(400)}
    # The first update chain ends at an unused value; the second is blocked by a row that is not updated.
    new_values = {key: key - 1 for key in [*range(40), *range(41, 80)]}
    new_values |= {
        key: value
        for key in range(100, 400)
        if (value := rng.randrange(100, 500)) != key and key % 5
    }
    dfs = [
        spark.createDataFrame(list(rows.items()), "id long, value long")
        for rows in (new_values, current_values)
    ]
    expected_conflicts = []
    for key, value in sorted(new_values.items()):
        if value in current_values.values():
            expected_conflicts.append((key,))
        else:
            current_values[key] = value
    assert_rows(find_conflicting_updates(*dfs), expected_conflicts)


def collect_rows_by_table(spark, tables) -> dict[str, list[dict]]:
    return dict(
        zip(
            TABLES,
            map_concurrently(
                spark, lambda name: tables[name].toArrow().to_pylist(), TABLES
            ),
        )
    )


def group_versions_by_key(rows: list[dict], spec: TableSpec) -> dict[tuple, list[dict]]:
    versions_by_key = {}
    for row in rows:
        versions = versions_by_key.setdefault(
            tuple(row[name] for name in spec.primary_key), []
        )
        versions += [row] * (row not in versions)
    return {
        key: versions for key, versions in versions_by_key.items() if None not in key
    }


def read_stored_rows(spark, warehouse: Warehouse) -> KeyedTables:
    rows = collect_rows_by_table(spark, warehouse)
    keyed = {
        name: {tuple(map(row.get, TABLES[name].primary_key)): row for row in rows[name]}
        for name in TABLES
    }
    assert list(map(len, keyed.values())) == list(map(len, rows.values()))
    return keyed


def measure_length(field: Field, text: str) -> int:
    return len(text.encode("utf-16-le")) // 2 if field.max_units else len(text)


def trim_value(field: Field, value):
    while (
        field.max_length
        and value
        and value.endswith(" ")
        and measure_length(field, value) > field.max_length
    ):
        value = value[:-1]
    return value


def is_valid_value(field: Field, value) -> bool:
    if value is None:
        return not field.required
    low, high = field.between or (
        value if field.at_least is None else field.at_least,
        value,
    )
    is_allowed = not field.allowed or value.rstrip(" ").lower() in map(
        str.lower, field.allowed
    )
    return (
        low <= value <= high
        and is_allowed
        and (not field.max_length or measure_length(field, value) <= field.max_length)
    )


def apply_reference_update(
    stored: KeyedTables, spec: TableSpec, key: tuple, changes: dict
) -> str:
    def get_unique_key(row: dict) -> list:
        return [str(row[name]).rstrip(" ").lower() for name in spec.unique]

    if key not in stored[spec.name]:
        return "not_found"
    row = stored[spec.name][key] | {
        name: trim_value(spec.field(name), value) for name, value in changes.items()
    }
    if not all(is_valid_value(field, row[field.name]) for field in spec.fields):
        return "invalid"
    if spec.period and row[spec.period[1]] <= row[spec.period[0]]:
        return "invalid"
    if any(
        row[fk.name] is not None and (row[fk.name],) not in stored[fk.parent]
        for fk in spec.foreign_keys
    ):
        return "orphaned"
    if spec.unique and any(
        get_unique_key(other) == get_unique_key(row)
        for pk, other in stored[spec.name].items()
        if pk != key
    ):
        return "duplicate"
    stored[spec.name][key] = row
    return "updated"


def test_update_and_delete_jobs_match_row_by_row_reference(
    spark, request, messy, target, warehouse
):
    datasets = request.config.getoption("tables")
    folder = (
        str(request.getfixturevalue("data_root") / datasets[-1]) if datasets else messy
    )
    intake.load_and_apply_feed(spark, folder, target)
    staged = StagedTables(spark, folder)
    stored = read_stored_rows(spark, warehouse)
    old_snapshot, new_snapshot = (
        {
            name: group_versions_by_key(rows, TABLES[name])
            for name, rows in collect_rows_by_table(spark, tables).items()
        }
        for tables in (staged, NextSnapshot(staged))
    )

    expected_updates = []
    for name, spec in TABLES.items():
        for key in sorted(old_snapshot[name].keys() & new_snapshot[name].keys()):
            (old, *old_conflicts), (new, *new_conflicts) = (
                old_snapshot[name][key],
                new_snapshot[name][key],
            )
            if (
                changes := {c: new[c] for c in spec.columns if old[c] != new[c]}
            ) and not old_conflicts + new_conflicts:
                expected_updates.append(
                    (
                        name,
                        *(*key, None)[:2],
                        list(changes),
                        apply_reference_update(stored, spec, key, changes),
                    )
                )
    assert_rows(editing.update_stored_rows(spark, folder, target), expected_updates)
    assert read_stored_rows(spark, warehouse) == stored

    expected_deletes = []
    for name in reversed(TABLES):
        references = [
            (child.name, field.name)
            for child, field in FOREIGN_KEYS
            if field.parent == name
        ]
        for key in old_snapshot[name].keys() - new_snapshot[name].keys():
            child_tables = (
                child
                for child, column in references
                for row in stored[child].values()
                if (row[column],) == key
            )
            child_counts = Counter(child_tables)
            outcome = (
                "refused"
                if child_counts
                else "deleted" if stored[name].pop(key, None) else "not_found"
            )
            expected_deletes.append(
                (
                    name,
                    *(*key, None)[:2],
                    outcome,
                    child_counts.total(),
                    sorted(child_counts),
                )
            )
    assert_rows(
        editing.delete_stored_rows(spark, folder, target, feed=False), expected_deletes
    )
    assert read_stored_rows(spark, warehouse) == stored
    assert {row[4] for row in expected_updates} >= {
        "not_found",
        "invalid",
        "orphaned",
        "updated",
    }
    assert {row[3] for row in expected_deletes} == {"not_found", "refused", "deleted"}
