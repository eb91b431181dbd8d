"""Dataclasses for declaring table schemas and constraints."""

from dataclasses import dataclass

LOAD_DATE = "<load date>"
"""Sentinel default that resolves to the date the row is loaded."""


@dataclass(frozen=True)
class Field:
    """A stored column and its constraints. Nulls can violate only ``required``."""

    name: str
    type: str
    required: bool = False
    max_units: int | None = None  # length limit in UTF-16 code units
    max_chars: int | None = None  # length limit in code points
    at_least: int | None = None
    between: tuple[int, int] | None = None  # inclusive bounds
    allowed: tuple[str, ...] = ()  # compared ignoring case and trailing spaces
    parent: str | None = (
        None  # table referenced by this foreign key; its key column has the same name
    )
    default: str | None = None  # string value used when an insert omits the column

    @property
    def max_length(self) -> int | None:
        return self.max_units or self.max_chars


@dataclass(frozen=True)
class TableSpec:
    """A stored table's schema and table-level constraints."""

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...]
    unique: tuple[
        str, ...
    ] = ()  # unique key; strings are compared ignoring case and trailing spaces
    period: tuple[str, str] | None = (
        None  # (start, end) columns; end must be later than start
    )
    computed: tuple[str, ...] = ()  # columns computed on read; not allowed in inserts

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def identity(self) -> str | None:
        """The identity column, or None for junction tables, whose primary key is a pair of foreign keys."""
        return self.primary_key[0] if len(self.primary_key) == 1 else None

    @property
    def keys(self) -> dict[str, tuple[str, ...]]:
        """The primary and unique key columns, by constraint type."""
        keys = {"primary_key": self.primary_key, "unique": self.unique}
        return {constraint_type: key for constraint_type, key in keys.items() if key}

    @property
    def supplied_key(self) -> tuple[str, ...]:
        """The key whose values are supplied by the caller and can therefore conflict on insert."""
        return self.unique if self.identity else self.primary_key

    @property
    def supplied_fields(self) -> list[Field]:
        """The columns allowed in an insert."""
        return [field for field in self.fields if field.name != self.identity]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def parents(self) -> list[str]:
        return [field.parent for field in self.foreign_keys]

    @property
    def value_fields(self) -> list[Field]:
        """The columns other than the identity column and foreign keys."""
        return [field for field in self.supplied_fields if not field.parent]
