"""Idempotent table sinks for micro-batches.

Both sinks use compaction to bound the number of live directories. Superseded directories written by the running
stream are deleted one compaction later, which gives in-flight readers time to finish.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadrangle.sources.versioned import WRITE_ID, VersionedTable, parse_version_range


class UpsertTable:
    """A merge-on-read table with one row per key. Each micro-batch writes only the changed rows.

    Reads return the latest version of each key. Every ``compact_after`` batches the table is compacted
    into a single write, so no key has more than that many versions.
    """

    def __init__(
        self,
        files: VersionedTable,
        schema: StructType,
        key: Sequence[str],
        compact_after: int = 16,
    ):
        self.files = files
        self.schema = schema
        self.key = key
        self.compact_after = compact_after

    def upsert(self, updates: DataFrame) -> DataFrame:
        """Upsert ``updates`` by key and return the written rows."""
        written = self.files.append(updates)
        if len(self.files.current_writes()) > self.compact_after:
            self.files.expire()
            self.files.replace(self.read())
        return written

    def read(self) -> DataFrame:
        write_ids = self.files.current_writes()
        versions = _read(self.files, self.schema, write_ids)
        if len(write_ids) > 1:
            version_rank = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(F.desc(WRITE_ID))
            )
            versions = versions.withColumn("_age", version_rank).filter(
                F.col("_age") == 1
            )
        return versions.select(self.schema.names)


class AppendOnceTable:
    """An append-only table that writes each micro-batch exactly once.

    Compaction is tiered: at ``compact_after`` directories, the newer half are merged, along with any preceding
    ones that span no more batches than those being merged. Large, old directories are thus rewritten less often.
    """

    def __init__(
        self,
        files: VersionedTable,
        schema: StructType,
        partition_by: Sequence[str] = (),
        compact_after: int = 16,
    ):
        self.files = files
        self.schema = schema
        self.partition_by = partition_by
        self.compact_after = compact_after

    def append(self, rows: DataFrame, batch_id: int) -> None:
        # Compact before appending, so the latest batch (the only one that can be replayed) keeps its own directory.
        label = f"batch-{batch_id}"
        if not self.files.appends(label):
            self._compact()
            self.files.append(rows, label, self.partition_by)

    def _compact(self) -> None:
        write_ids = self.files.current_writes()
        if len(write_ids) < self.compact_after:
            return
        batch_counts = [len(parse_version_range(write_id)) for write_id in write_ids]
        merge_start = len(write_ids) // 2
        while merge_start and batch_counts[merge_start - 1] <= sum(
            batch_counts[merge_start:]
        ):
            merge_start -= 1
        self.files.expire()
        rows = self.files.read(self.schema, write_ids[merge_start:]).select(
            self.schema.names
        )
        self.files.merge(rows, write_ids[merge_start], self.partition_by)

    def read(self) -> DataFrame:
        return _read(self.files, self.schema, self.files.current_writes()).select(
            self.schema.names
        )


def _read(table: VersionedTable, schema: StructType, write_ids: list[str]) -> DataFrame:
    """Read the given writes, or return an empty DataFrame if the stream has not written anything yet."""
    return (
        table.read(schema, write_ids)
        if write_ids
        else table.spark.createDataFrame([], schema)
    )
