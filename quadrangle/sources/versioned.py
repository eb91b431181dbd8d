"""Versioned Parquet tables with atomic replace and append.

Each write goes to a new numbered subfolder and becomes visible only once a commit marker is added, or once
a manifest atomically commits all writes sharing its token. Files are never overwritten, so a job can be
interrupted at any point and can replace the table it is reading. Concurrent writers to the same table
are not supported.

A *part* is one partition folder of a write. A *patch* is a write that replaces some parts of earlier writes.
"""

import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quadrangle.sources.folders import (
    is_file,
    glob_paths,
    read_text,
    remove_if_owned,
    touch,
    write_new_folder,
    write_text,
)

WRITE_ID = "write_id"
"""Partition column identifying a row's write as ``<version>-<token>-<kind>``. Later writes sort higher."""

REPLACED_PARTS = "replaced_parts"
"""Metadata key listing the parts replaced by a patch and by earlier patches, as ``<write id>/<partition path>``."""

REPLACE = "replace"
PATCH = "patch"
_MERGE = "merge-"
_COMMIT_MARKER = "_COMMITTED"
_METADATA_FILE = "_notes.json"


def new_token() -> str:
    return uuid.uuid4().hex[:16]


def append_kind(label: str) -> str:
    if not re.fullmatch(r"[\w-]+", label):
        raise ValueError(
            f"a label may hold only letters, digits, '_' and '-': {label!r}"
        )
    return f"append-{label}"


def kind_of(write_id: str) -> str:
    return write_id.split("-", 2)[2]


def parse_version_range(write_id: str) -> range:
    """Return the versions that a write covers: its own and any that it replaced or merged."""
    kind = kind_of(write_id)
    version = int(write_id.partition("-")[0])
    if kind.startswith(_MERGE):
        return range(int(kind.removeprefix(_MERGE)), version + 1)
    return range(1 if kind == REPLACE else version, version + 1)


class VersionedTable:
    """A table consisting of its latest committed replace and all subsequent committed appends and patches.

    ``manifests`` is the folder where multi-table commits are recorded.
    """

    def __init__(self, spark: SparkSession, folder: str, manifests: str | None = None):
        self.spark = spark
        self.folder = folder
        self.manifests = manifests

    def path(self, write_id: str) -> str:
        return f"{self.folder}/{WRITE_ID}={write_id}"

    def current_writes(self) -> list[str]:
        """Return the ids of the writes that make up the table, oldest first."""
        marked_ids = set(self._write_ids(f"*/{_COMMIT_MARKER}"))
        current_ids = []
        for write_id in reversed(self._write_ids("*")):
            is_superseded = (
                current_ids
                and parse_version_range(write_id)[-1]
                >= parse_version_range(current_ids[-1])[0]
            )
            if not is_superseded and (
                write_id in marked_ids or self._has_manifest(write_id)
            ):
                current_ids.append(write_id)
        return current_ids[::-1]

    def notes(self, write_ids: Sequence[str] | None = None) -> dict[str, Any]:
        """Return the metadata of the latest patch among the current writes, falling back to the base write."""
        write_ids = self.current_writes() if write_ids is None else write_ids
        candidate_ids = [
            *write_ids[:1],
            *(write_id for write_id in write_ids if kind_of(write_id) == PATCH),
        ]
        paths = [
            f"{self.path(write_id)}/{_METADATA_FILE}" for write_id in candidate_ids[-1:]
        ]
        return (
            json.loads(read_text(self.spark, paths[0]))
            if paths and is_file(self.spark, paths[0])
            else {}
        )

    def replaced_parts(self, write_ids: Sequence[str]) -> list[str]:
        """Return the parts replaced by the patches in ``write_ids``."""
        return (
            self.notes(write_ids)[REPLACED_PARTS]
            if PATCH in map(kind_of, write_ids)
            else []
        )

    def parts(self, pattern: str) -> list[str]:
        """List the existing parts, across all writes, whose partition path matches a glob pattern."""
        paths = glob_paths(self.spark, self.path(f"*/{pattern}"))
        return [path.rpartition(f"/{WRITE_ID}=")[2] for path in paths]

    def current_parts(self, pattern: str) -> list[str]:
        write_ids = self.current_writes()
        current_ids = set(write_ids)
        replaced = set(self.replaced_parts(write_ids))
        return [
            part
            for part in self.parts(pattern)
            if part.partition("/")[0] in current_ids and part not in replaced
        ]

    def superseded_folders(self) -> list[str]:
        """List the folders of replaced or abandoned writes and parts, which can be expired once no query reads them."""
        current_ids = self.current_writes()
        stale = {
            name for name in self._write_ids("*") if name < max(current_ids, default="")
        }.difference(current_ids)
        if replaced := self.replaced_parts(current_ids):
            stale |= set(replaced).intersection(
                self.parts("/".join("*" * replaced[0].count("/")))
            )
        return [self.path(name) for name in sorted(stale)]

    def expire(self) -> list[str]:
        """Delete superseded folders written by this run. Return those from earlier runs, which are retained."""
        return [
            folder
            for folder in self.superseded_folders()
            if not remove_if_owned(self.spark, folder)
        ]

    def appends(self, label: str) -> list[str]:
        """Return the ids of the current appends with this label, so a rerun can skip them."""
        return [
            write_id
            for write_id in self.current_writes()
            if kind_of(write_id) == append_kind(label)
        ]

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table's contents with ``rows``, and return them as read from the new files."""
        return self.stage(rows, REPLACE, partition_by).commit()

    def append(
        self, rows: DataFrame, label: str = "rows", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``rows`` to the table, and return them as read from the new files."""
        return self.stage(rows, append_kind(label), partition_by).commit()

    def merge(
        self, rows: DataFrame, start_write_id: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace ``start_write_id`` and all later writes with a single write containing ``rows``."""
        return self.stage(
            rows, f"{_MERGE}{parse_version_range(start_write_id)[0]}", partition_by
        ).commit()

    def stage(
        self,
        rows: DataFrame,
        kind: str,
        partition_by: Sequence[str] = (),
        token: str | None = None,
        notes: Mapping[str, Any] | None = None,
        write: Callable[[str], None] | None = None,
    ) -> "StagedWrite":
        """Write files without committing them. ``write`` is an optional custom writer that takes the target folder."""
        latest_version = max(
            (parse_version_range(name)[-1] for name in self._write_ids("*")), default=0
        )
        write_id = f"{latest_version + 1:010d}-{token or new_token()}-{kind}"
        write_new_folder(
            self.path(write_id), write or rows.write.partitionBy(*partition_by).parquet
        )
        if notes:
            write_text(
                self.spark, f"{self.path(write_id)}/{_METADATA_FILE}", json.dumps(notes)
            )
        written_df = self.read(rows.schema, [write_id]).selectExpr(
            [f"`{column}`" for column in rows.columns]
        )
        return StagedWrite(self.path(write_id), written_df)

    def read(
        self,
        schema: StructType | str | None = None,
        write_ids: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the table, or only the given writes, with a ``write_id`` column. Replaced parts are included."""
        write_ids = self.current_writes() if write_ids is None else write_ids
        if not write_ids:
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        reader = self.spark.read.option("basePath", self.folder)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*map(self.path, write_ids))

    def _has_manifest(self, write_id: str) -> bool:
        return bool(self.manifests) and is_file(
            self.spark, f"{self.manifests}/{write_id.split('-')[1]}"
        )

    def _write_ids(self, pattern: str) -> list[str]:
        paths = glob_paths(self.spark, self.path(pattern))
        return sorted(
            path.rpartition(f"/{WRITE_ID}=")[2].partition("/")[0] for path in paths
        )


@dataclass(frozen=True)
class StagedWrite:
    """A completed write that is not visible to readers of the table until committed."""

    folder: str
    rows: DataFrame

    @property
    def write_id(self) -> str:
        return self.folder.rpartition(f"/{WRITE_ID}=")[2]

    def commit(self) -> DataFrame:
        """Commit the write to its table and return its rows."""
        touch(self.rows.sparkSession, f"{self.folder}/{_COMMIT_MARKER}")
        return self.rows
