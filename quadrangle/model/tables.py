"""Schemas for the thirteen stored tables of the campus event model, in dependency order."""

from collections.abc import Iterable

from quadrangle.model.spec import LOAD_DATE, Field, TableSpec

# Allowed values for the two status columns.
EQUIPMENT_STATUSES = ("Available", "In Use")
TICKET_STATUSES = ("Pending", "Confirmed", "Cancelled", "Attended")

LOWEST_RATING = 1
HIGHEST_RATING = 5


def _entity_table(name: str, key: str, *fields: Field, **constraints) -> TableSpec:
    return TableSpec(
        name, (Field(key, "bigint", required=True), *fields), (key,), **constraints
    )


def _foreign_key(parent: str, key: str, required: bool = True) -> Field:
    return Field(key, "bigint", required=required, parent=parent)


_EVENT_FK = _foreign_key("campus_event", "event_id")
_STUDENT_FK = _foreign_key("student", "student_id")


def _event_junction_table(name: str, entity_fk: Field, *fields: Field) -> TableSpec:
    return TableSpec(
        name, (_EVENT_FK, entity_fk, *fields), (_EVENT_FK.name, entity_fk.name)
    )


EVENT_CATEGORY = _entity_table(
    "event_category",
    "category_id",
    Field("category_name", "string", required=True, max_units=50),
    unique=("category_name",),
)

VENUE = _entity_table(
    "venue",
    "venue_id",
    Field("name", "string", required=True, max_units=100),
    Field("location", "string", required=True, max_units=200),
    Field("capacity", "int", required=True, at_least=1),
)

EQUIPMENT = _entity_table(
    "equipment",
    "equipment_id",
    Field("name", "string", required=True, max_units=100),
    Field("quantity", "int", required=True, at_least=0),
    Field("status", "string", required=True, max_chars=20, allowed=EQUIPMENT_STATUSES),
)

ORGANIZER = _entity_table(
    "organizer",
    "organizer_id",
    Field("org_type", "string", required=True, max_chars=50),
    Field("name", "string", required=True, max_units=100),
)

COORDINATOR = _entity_table(
    "coordinator",
    "coordinator_id",
    Field("name", "string", required=True, max_units=100),
    Field("email", "string", required=True, max_chars=100),
    Field("department", "string", max_units=100),
    Field("role_title", "string", max_units=100),
    Field("phone", "string", max_chars=20),
)

STUDENT = _entity_table(
    "student",
    "student_id",
    Field("name", "string", required=True, max_units=100),
    Field("email", "string", required=True, max_chars=100),
    Field("major", "string", max_units=100),
    Field("year", "int"),
)

CAMPUS_EVENT = _entity_table(
    "campus_event",
    "event_id",
    Field("title", "string", required=True, max_units=200),
    Field("description", "string"),
    _foreign_key("event_category", "category_id"),
    _foreign_key("venue", "venue_id"),
    _foreign_key("organizer", "organizer_id"),
    Field("scheduled_start", "timestamp_ntz", required=True),
    Field("scheduled_end", "timestamp_ntz", required=True),
    period=("scheduled_start", "scheduled_end"),
    computed=("duration_minutes", "total_registrations"),
)

EVENT_COORDINATOR = _event_junction_table(
    "event_coordinator",
    _foreign_key("coordinator", "coordinator_id"),
    Field("role_description", "string", max_units=200),
)

EVENT_VOLUNTEER = _event_junction_table(
    "event_volunteer",
    _STUDENT_FK,
    Field("hours_worked", "decimal(5,2)"),
    Field("role", "string", max_units=100),
)

EVENT_EQUIPMENT = _event_junction_table(
    "event_equipment",
    _foreign_key("equipment", "equipment_id"),
    Field("quantity_assigned", "int", required=True, at_least=1),
)

REGISTRATION = _entity_table(
    "registration",
    "registration_id",
    _EVENT_FK,
    _foreign_key("student", "student_id", required=False),
    Field("external_name", "string", max_units=100),
    Field("external_email", "string", max_chars=100),
    Field("registration_date", "date", required=True, default=LOAD_DATE),
    Field(
        "ticket_status",
        "string",
        required=True,
        max_chars=20,
        allowed=TICKET_STATUSES,
        default="Pending",
    ),
    Field("price", "decimal(10,2)", required=True, at_least=0, default="0.00"),
)

FEEDBACK = _entity_table(
    "feedback",
    "feedback_id",
    _EVENT_FK,
    _STUDENT_FK,
    Field("rating", "int", required=True, between=(LOWEST_RATING, HIGHEST_RATING)),
    Field("comment", "string"),
    unique=("event_id", "student_id"),
)

SURVEY_RESPONSE = _entity_table(
    "survey_response",
    "survey_id",
    _EVENT_FK,
    _STUDENT_FK,
    Field("answers", "string", required=True),
)

TABLES = {
    spec.name: spec
    for spec in (
        EVENT_CATEGORY,
        VENUE,
        EQUIPMENT,
        ORGANIZER,
        COORDINATOR,
        STUDENT,
        CAMPUS_EVENT,
        EVENT_COORDINATOR,
        EVENT_VOLUNTEER,
        EVENT_EQUIPMENT,
        REGISTRATION,
        FEEDBACK,
        SURVEY_RESPONSE,
    )
}

FOREIGN_KEYS = [
    (spec, field) for spec in TABLES.values() for field in spec.foreign_keys
]


def with_ancestors(table_names: Iterable[str]) -> list[TableSpec]:
    """Return the named tables and their transitive foreign key dependencies, parents first."""
    selected_names = {TABLES[name].name for name in table_names}
    for spec in reversed(TABLES.values()):
        if spec.name in selected_names:
            selected_names.update(spec.parents)
    return [spec for spec in TABLES.values() if spec.name in selected_names]
