"""Output directory, checkpoint and trigger handling shared by all streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quadrangle.sources.folders import is_local, output_folder
from quadrangle.sources.staged import StagedTables
from quadrangle.sources.versioned import VersionedTable

_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_MIN_CLUSTER_PARTITIONS = 200


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query. The default processes all available files, then stops."""

    files_per_batch: int | None = None
    every: str | None = (
        None  # Processing-time interval, e.g. "1 minute"; the query runs until stopped
    )
    read_only: bool = (
        False  # Only return the stored result, even while another application runs the stream
    )


AVAILABLE_NOW = TriggerConfig()


class StreamJob:
    """One run of a streaming job, which stores its checkpoint and tables in ``<target>/<name>``."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str | None,
        name: str,
        pace: TriggerConfig,
    ):
        self.spark = spark
        self.staged = StagedTables(spark, source)
        self.folder = f"{output_folder(spark, target)}/{name}"
        self.pace = pace

    def read(self, table_name: str) -> DataFrame:
        """Read a staged table as a streaming DataFrame."""
        return self.staged.stream(table_name, self.pace.files_per_batch)

    def files(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}")

    def run(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch`` with each micro-batch of new or updated rows and its batch id.

        The last batch may be replayed after a restart, so ``process_batch`` must be idempotent. It
        must also consume the whole batch exactly once, since that is what updates the streaming state.
        """
        if self.pace.read_only:
            return
        trigger = (
            {"processingTime": self.pace.every}
            if self.pace.every
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        with _use_state_store_defaults(self.spark):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply defaults for unset state store settings to queries started inside the block.

    These jobs never drop late data, so their state is unbounded and is kept on disk rather than on the
    heap. The state partition count is fixed on the first run, so default to at least one per core.
    """
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _STATE_STORE_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": (
            cores if is_local(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)
        ),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
