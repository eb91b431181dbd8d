"""Generate small staged tables with a high rate of edge cases and invalid rows.

All data here, including the deliberately malformed JSON, is synthetic.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from quadrangle.sources.staged import STAGED_SCHEMAS

# Timestamps near both DST transitions, a month end, the start of the academic year and the Unix epoch.
TIMESTAMPS = [
    datetime(2025, 3, 9, 1, 30),
    datetime(2024, 11, 3, 0, 59, 59),
    datetime(2025, 1, 31, 23, 0, 0, 250000),
    datetime(2025, 2, 4, 9),
    datetime(2025, 2, 4, 9),
    datetime(2025, 3, 3, 22),
    datetime(2025, 8, 31, 23),
    datetime(1969, 12, 31, 23, 58, 30),
]
STATUSES = [
    "ATTENDED",
    "attended" + " " * 30,
    " Attended",
    "Canceled",
    "",
    None,
    "Attended\t",
    "pending ",
]
ANSWERS = [
    '{"q1":"Solid","q2":"Probably","q3":"Open earlier, more chairs","q4":"The signs"}',
    '{"q1":" SOLID ","q2":"","q3":"  ","q4":null}',
    '\n{ "q1" : "Weak", "q5" : "x", "Q2" : "y" }\t',
    '{"q1":"first","q1":"last","q2":"kept","q2":4}',
    '{"q1":4,"q2":true,"q3":["Solid"],"q4":{"q1":"inner","q1":"again"}}',
    r'{"q\u0031":"\"Na\u00efve\" \ud83c\udfb2 \\","q2":"4","q3":"\ttab","q4":"s"}',
    '{"q1":1e999,"q2":"ÉCLAIR","digest":"x","sq1":"no"}',
    '{"q1":"Solid"} trailing',
    '{"q1":"Solid"}]',
    '{"q1":"Solid"},{"q1":"Weak"}',
    '{"q1":"Solid",}',
    "{'q1':'Solid'}",
    '{"q1":"Solid","q2":NaN}',
    '{"q1":"Solid","x":01}',
    '{"q1":"raw\ttab"}',
    r'{"q1":"Solid","x":"\q"}',
    '{"q1":"Solid","q2":"cut of',
    '[{"q1":"Solid"}]',
    "null",
    "{}",
    "",
    None,
]
COMMENTS = [
    "Dull, dull talk",
    "GRÜN café; dull",
    "loud2room",
    "Шум и dull",
    "",
    "  ",
    None,
    "fine room",
]


def _make_boundary_strings(max_length: int) -> list[str | None]:
    half = max_length // 2
    return [
        *(
            "x" * max_length,
            "x" * (max_length + 1),
            "x" * (max_length - 2) + " " * 9,
            " " * (max_length + 5),
            "x" * max_length + "\t",
        ),
        *(
            "🎈" * half + "  ",
            "🎈" * (half + 1),
            "🎈" * (half - 1) + " " * 9,
            "é" * max_length,
            "",
            None,
        ),
    ]


# (typical values, edge cases) for each cell field of each target table.
_EDGE_CASE_TIMESTAMPS = [
    "2025-03-09 24:00:00",
    "2025-03-09 10:00",
    "2025-03-09",
    "2025-03-09 10:00:00.1234567",
    None,
]
_FIELD_SAMPLES = {
    "registration": {
        "external_name": (["Guest", None], _make_boundary_strings(100)),
        "external_email": (["g@post.example", None], _make_boundary_strings(100)),
        "registration_date": (
            ["2025-09-01", " 2024-02-29 ", "1582-10-10"],
            [
                "2025-02-29",
                "2025-9-1",
                "0000-01-01",
                "2025-09-01\n",
                "2025-09-01T00:00:00",
                "",
                None,
            ],
        ),
        "ticket_status": (["Confirmed", "cancelled" + " " * 20], STATUSES),
        "price": (
            ["7", "1.005", "-0.004", ".75", "5.", "+3.25", " 006.50 ", "99999999.994"],
            [
                "-0.005",
                "99999999.995",
                "1e2",
                "4,50",
                ".",
                "-",
                "",
                "\t5",
                "٣",
                "1.2.3",
                None,
            ],
        ),
    },
    "feedback": {
        "rating": (
            ["1", "5", "+3", " 04 "],
            ["0", "6", "4.5", "4.", "3000000000", "-2147483648", "", None],
        ),
        "comment": (COMMENTS, COMMENTS),
    },
    "survey_response": {"answers": (ANSWERS[:3] + [""], [None])},
    "event_volunteer": {
        "hours_worked": (
            ["1.005", "-0.125", "999.994", "2", None],
            ["999.995", "2h", ""],
        ),
        "role": (["Usher", None], _make_boundary_strings(100)),
    },
    "campus_event": {
        "title": (["Talk", ""], _make_boundary_strings(200)),
        "description": (["Long\r\ntext", None], [""]),
        "scheduled_start": (
            ["2025-03-09 02:30:59.5", "2025-03-09T01:00:00 "],
            _EDGE_CASE_TIMESTAMPS,
        ),
        "scheduled_end": (
            ["2025-03-09 02:31:00", "2025-03-10T03:00:00.000001"],
            _EDGE_CASE_TIMESTAMPS + ["2025-03-09 01:00:00"],
        ),
    },
}
_UNEXPECTED_FIELD_NAMES = [
    None,
    "event_id",
    "Feedback_ID",
    "registration_id",
    "survey_id",
    "duration_minutes",
    " price",
]


class _MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.ids = {
            "category_id": self.some_ids(9),
            "venue_id": self.some_ids(7),
            "equipment_id": self.some_ids(9),
            "organizer_id": self.some_ids(7),
            "coordinator_id": self.some_ids(9),
            "student_id": self.some_ids(45),
            "event_id": self.some_ids(50),
        }

    def some_ids(self, count: int) -> list[int]:
        ids = self.random.sample(range(-3, 3 * count), count - 1) + [2**40 + count]
        return self.random.sample(ids, count)

    def mostly(self, typical_values: list, edge_cases: list, rate: float = 0.12):
        return self.random.choice(
            edge_cases if self.random.random() < rate else typical_values
        )

    def text(self, typical_values: list, max_length: int):
        return self.mostly(typical_values, _make_boundary_strings(max_length))

    def keys(self, *columns: str, rate: float = 0.06) -> dict:
        """Generate skewed foreign keys: about a third use one hot key, and a few are null or orphaned."""
        pools = {
            name: self.ids[name] + self.ids[name][:1] * (len(self.ids[name]) // 2)
            for name in columns
        }
        return {
            name: self.mostly(pool, [None, 9_000_000_001], rate)
            for name, pool in pools.items()
        }

    def moment(self) -> datetime:
        return self.random.choice(TIMESTAMPS) + timedelta(
            minutes=30 * self.random.randrange(4)
        )

    def email(self):
        address = f"p{self.random.randrange(70)}@post.example"
        return self.mostly(
            [address, f" {address.upper()} "], ["n/a", "", None, "x" * 99 + "@x"], 0.2
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8) + rows[:1] * 5
        return self.random.sample(rows, len(rows))

    def event(self, event_id: int) -> dict:
        start = self.moment()
        duration_seconds = self.mostly(
            [1, 59, 1800, 3600, 7200, 86400, 45 * 86400], [0, -90]
        )
        return {
            "event_id": event_id,
            "title": self.text(["Talk", 'Say "hi", \\ok'], 200),
            "description": self.random.choice(
                [None, "", "NULL", " a\r\nb\rc\n", '"', "\\N", "🎈," * 9000]
            ),
            "scheduled_start": self.mostly([start], [None], 0.05),
            "scheduled_end": self.mostly(
                [start + timedelta(seconds=duration_seconds)], [None], 0.05
            ),
        } | self.keys("category_id", "venue_id", "organizer_id")

    def assignment(self) -> dict:
        return {
            "kind": self.mostly(
                ["coordinator", "volunteer", "equipment"],
                ["Volunteer", "caterer"],
                0.05,
            ),
            "role_description": self.text(["Doors"], 200),
            "role": self.text(["Usher"], 100),
            "hours_worked": self.random.choice(
                [None, *map(Decimal, ("-1", "0", "2.5", "2.5", "999.99"))]
            ),
            "quantity_assigned": self.mostly([1, 2, 5, 2**31 - 1], [0, -1, None]),
        } | self.keys("event_id", "coordinator_id", "student_id", "equipment_id")

    def ticket(self, registration_id: int) -> dict:
        is_guest = self.random.random() < 0.2
        registration_date = date(2024, 12, 20) + timedelta(
            days=self.random.randrange(0, 120, 3)
        )
        row = {
            "registration_id": registration_id,
            "external_name": self.text([None], 100),
            "external_email": (
                self.email() if is_guest or self.random.random() < 0.04 else None
            ),
            "registration_date": self.mostly([registration_date], [None], 0.05),
            "ticket_status": self.mostly(
                ["Attended"] * 3 + ["Pending", "Confirmed", "Cancelled"], STATUSES
            ),
            "price": self.mostly(
                [Decimal("0"), Decimal("4.5")],
                [Decimal("-0.01"), Decimal("99999999.99"), None],
            ),
        } | self.keys("event_id", "student_id")
        return row | {"student_id": None} if is_guest else row

    def cells(self, target_table: str) -> list | None:
        cells = [
            {
                "name": self.mostly([name], [name.upper()]),
                "value": self.mostly(typical_values, edge_cases, 0.08),
            }
            for name, (typical_values, edge_cases) in _FIELD_SAMPLES.get(
                target_table, _FIELD_SAMPLES["feedback"]
            ).items()
            if self.random.random() > (0.2 if target_table == "registration" else 0.03)
        ]
        extra_cells = [
            [{"name": name, "value": "1"}]
            for name in _UNEXPECTED_FIELD_NAMES
            + list(_FIELD_SAMPLES.get(target_table, ()))
        ]
        cells += self.mostly([[]], [*extra_cells, [None]], 0.06)
        return self.mostly([self.random.sample(cells, len(cells))], [None, []], 0.02)

    def line(self, line_id: int) -> dict:
        target_table = self.mostly(
            [*_FIELD_SAMPLES, "registration", "feedback", "event_volunteer"],
            ["Feedback", "venue"],
            0.03,
        )
        submitted_at = self.moment() + self.mostly(
            [timedelta(0)], [timedelta(hours=720), timedelta(microseconds=1)], 0.3
        )
        return {
            "line_id": line_id,
            "batch_id": self.random.randrange(-5, 140),
            "target_table": target_table,
            "submitted_at": self.mostly([submitted_at], [None], 0.05),
            "received_at": submitted_at
            + timedelta(
                seconds=self.random.choice([-5, 20, 3600, 3600.000001, 300000])
            ),
            "cells": self.cells(target_table),
        } | self.keys(
            "event_id",
            "student_id",
            "category_id",
            "venue_id",
            "organizer_id",
            rate=0.03,
        )


def generate_messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _MessyDataGenerator(seed)
    ids = generator.ids
    choice = generator.random.choice
    category_names = [
        "Fair",
        "Talk",
        "talk ",
        "Café",
        "CAFÉ",
        "Cafe",
        " Talk",
        None,
        "🎈" * 26,
    ]
    return {
        "event_category": [
            {"category_id": key, "category_name": name}
            for key, name in zip(ids["category_id"], category_names)
        ],
        "venue": [
            {
                "venue_id": key,
                "name": generator.text(["Hall"], 100),
                "location": "Quay",
                "capacity": capacity,
            }
            for key, capacity in zip(ids["venue_id"], [5, 1, 3, 8, 500, 0, None])
        ],
        "equipment": [
            {
                "equipment_id": key,
                "name": generator.text(["Urn"], 100),
                "quantity": choice([0, 3, 9, -1, None]),
                "status": choice(["Available", "IN USE  ", "In  Use", None]),
            }
            for key in ids["equipment_id"]
        ],
        "organizer": [
            {
                "organizer_id": key,
                "org_type": generator.text(["Guild"], 50),
                "name": generator.text(["Host" + " " * 99], 100),
            }
            for key in ids["organizer_id"]
        ],
        "coordinator": generator.with_copies(
            [
                {
                    "coordinator_id": key,
                    "name": generator.text(["Kim", "kim "], 100),
                    "email": generator.email(),
                    "department": generator.text([None], 100),
                    "role_title": generator.text([None], 100),
                    "phone": generator.text(["ext. 1"], 20),
                }
                for key in ids["coordinator_id"] + ids["coordinator_id"][:3]
            ]
        ),
        "student": [
            {
                "student_id": key,
                "name": generator.text(["Zoë Ash", " ZOË ASH", "Zoe Ash"], 100),
                "email": generator.email(),
                "major": generator.text(["Optics", " optics", "Law", " ", None], 100),
                "year": choice([2024, 2025, 2026, 2026, 0, -7, None]),
            }
            for key in ids["student_id"]
        ],
        "campus_event": [generator.event(key) for key in ids["event_id"]],
        "event_assignment": generator.with_copies(
            [generator.assignment() for _ in range(330)]
        ),
        "registration": [generator.ticket(key) for key in generator.some_ids(900)],
        "feedback": [
            {
                "feedback_id": key,
                "rating": generator.mostly(
                    [1, 2, 3, 4, 5, 5],
                    [0, 6, -1, None, None, 2**31 - 1, -(2**31)],
                    0.08,
                ),
                "comment": choice(COMMENTS),
            }
            | generator.keys("event_id", "student_id")
            for key in generator.some_ids(380)
        ],
        "survey_response": generator.with_copies(
            [
                {
                    "survey_id": key,
                    "answers": generator.mostly(ANSWERS[:7], ANSWERS, 0.6),
                }
                | generator.keys("event_id", "student_id")
                for key in generator.some_ids(260)
            ]
        ),
        "intake_line": generator.with_copies(
            [generator.line(key) for key in generator.some_ids(1800)]
        ),
    }


def generate_revised_snapshot(
    snapshot: dict[str, list[dict]], seed: int = 1
) -> dict[str, list[dict]]:
    """Return ``snapshot`` with random deletes, inserts and updates that set a column to null or another row's value."""
    rng, revised = random.Random(seed), {}
    for name, rows in snapshot.items():
        key_column = STAGED_SCHEMAS[name].split()[0]

        def perturb_row(row: dict) -> dict:
            column = rng.choice(
                [column for column in row if column not in (key_column, "kind")]
            )
            return row | {
                column: rng.choice(rows).get(column) if rng.random() < 0.8 else None
            }

        revised[name] = [
            perturb_row(row) if rng.random() < 0.3 else row
            for row in rows
            if rng.random() < 0.93
        ]
        revised[name] += [
            perturb_row(row) | {key_column: 7_000_000 + index}
            for index, row in enumerate(rows[::12])
        ]
    return revised
