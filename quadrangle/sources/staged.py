"""Readers for unvalidated staged input, stored as one Parquet file or folder per table."""

import os
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from quadrangle.model.tables import TABLES
from quadrangle.sources.folders import is_file

CELLS_TYPE = "array<struct<name: string, value: string>>"

# The three link tables are staged together in event_assignment, with kind as the discriminator column.
LINK_KINDS = {
    "event_coordinator": "coordinator",
    "event_volunteer": "volunteer",
    "event_equipment": "equipment",
}

STAGED_SCHEMAS = {
    **{name: spec.ddl for name, spec in TABLES.items() if name not in LINK_KINDS},
    "event_assignment": (
        "event_id bigint, kind string, coordinator_id bigint, student_id bigint, "
        "equipment_id bigint, role_description string, hours_worked decimal(5,2), role string, "
        "quantity_assigned int"
    ),
    "intake_line": (
        "line_id bigint, batch_id bigint, target_table string, submitted_at timestamp_ntz, "
        "received_at timestamp_ntz, event_id bigint, student_id bigint, category_id bigint, "
        f"venue_id bigint, organizer_id bigint, cells {CELLS_TYPE}"
    ),
    "correction": "correction_id bigint, table_name string, column_name string, new_value string, "
    + ", ".join(f"{spec.identity} bigint" for spec in TABLES.values() if spec.identity),
}

# The next snapshot stages two tables separately and combines the rest in next_record. Surveys are not resent.
_NEXT_TABLES = ("student", "registration")
_NEXT_RECORDS = "event_category venue equipment organizer coordinator campus_event event_assignment feedback".split()
_RECORD_COLUMNS = dict.fromkeys(
    column for name in _NEXT_RECORDS for column in STAGED_SCHEMAS[name].split(", ")
)
STAGED_SCHEMAS |= {f"next_{name}": STAGED_SCHEMAS[name] for name in _NEXT_TABLES}
STAGED_SCHEMAS["next_record"] = ", ".join(["source_table string", *_RECORD_COLUMNS])


class Tables(Protocol):
    """A lookup from table name to DataFrame, such as staged files, a warehouse or a dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


Source = str | os.PathLike | Tables


class StagedTables:
    """Tables stored as ``<name>.parquet`` entries in a folder, read with their declared schemas.

    Each table's files are listed once, so all steps of a job see the same rows.
    """

    def __init__(self, spark: SparkSession, folder: str | os.PathLike):
        self.spark = spark
        self.folder = os.fspath(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in LINK_KINDS:
            return _extract_link_table(self["event_assignment"], name)
        if name not in self._opened:
            reader = self.spark.read.schema(STAGED_SCHEMAS[name])
            self._opened.setdefault(
                name, reader.parquet(f"{self.folder}/{name}.parquet")
            )
        return self._opened[name]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming DataFrame that picks up new files as they arrive."""
        path = f"{self.folder}/{name}.parquet"
        if is_file(self.spark, path):
            # The file stream source accepts a folder or a glob pattern, but not a plain file path.
            path = f"{self.folder}/{{{name}.parquet}}"
        # By default, Spark skips files last modified more than a week before the newest file seen.
        reader = self.spark.readStream.schema(STAGED_SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path)


class NextSnapshot:
    """The input snapshot for a subsequent load, exposed under the staged table names."""

    def __init__(self, staged: Tables):
        self.staged = staged

    def __getitem__(self, name: str) -> DataFrame:
        if name in LINK_KINDS:
            return _extract_link_table(self["event_assignment"], name)
        if name in _NEXT_RECORDS:
            columns = [column.split()[0] for column in STAGED_SCHEMAS[name].split(", ")]
            return (
                self.staged["next_record"]
                .filter(f"source_table = '{name}'")
                .selectExpr(columns)
            )
        return self.staged[f"next_{name}" if name in _NEXT_TABLES else name]


def _extract_link_table(assignments_df: DataFrame, name: str) -> DataFrame:
    return assignments_df.filter(f"kind = '{LINK_KINDS[name]}'").selectExpr(
        TABLES[name].columns
    )


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve a job's ``source`` argument to a ``Tables`` lookup."""
    return (
        StagedTables(spark, source) if isinstance(source, str | os.PathLike) else source
    )
