"""Register stored tables in the SQL catalog.

Key ranges are partitions of an external table, ``<name>_files``, and ``<name>`` is a view over the current
ones. New partitions are added before the view is atomically updated, and stale ones are dropped afterwards,
so queries never see duplicate or missing rows. Dropping a partition does not delete its files.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from quadrangle.functions.text import sql_string_literals
from quadrangle.model.spec import TableSpec
from quadrangle.sources.key_ranges import KEY_RANGE
from quadrangle.sources.versioned import WRITE_ID

Partition = tuple[str, str]
"""A (write id, key range number) pair."""


def sync_partitions(
    spark: SparkSession,
    table: str,
    spec: TableSpec,
    folder: str,
    partition_paths: Mapping[Partition, str],
) -> None:
    """Create or update the view ``table`` to expose exactly the given partitions."""
    external_table = f"{table}_files"
    view_exists = spark.catalog.tableExists(table)
    if not view_exists:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {external_table} ({spec.ddl}, {WRITE_ID} string, {KEY_RANGE} string) USING parquet "
            f"PARTITIONED BY ({WRITE_ID}, {KEY_RANGE}) LOCATION {sql_string_literals(folder)}"
        )
    registered = {
        parse_partition(row.partition)
        for row in spark.sql(f"SHOW PARTITIONS {external_table}").collect()
    }
    to_add = partition_paths.keys() - registered
    to_drop = registered - partition_paths.keys()
    if to_add:
        add_clauses = (
            f"{_partition_clause(partition)} LOCATION {sql_string_literals(partition_paths[partition])}"
            for partition in to_add
        )
        spark.sql(f"ALTER TABLE {external_table} ADD {' '.join(add_clauses)}")
    query = f"SELECT {', '.join(spec.columns)} FROM {external_table} WHERE {_current_partitions_predicate(partition_paths, to_drop)}"
    spark.sql(f"{'ALTER' if view_exists else 'CREATE'} VIEW {table} AS {query}")
    if to_drop:
        spark.sql(
            f"ALTER TABLE {external_table} DROP {', '.join(map(_partition_clause, to_drop))}"
        )


def parse_partition(path: str) -> Partition:
    values = dict(
        segment.split("=", 1) for segment in path.split("/") if "=" in segment
    )
    return values[WRITE_ID], values[KEY_RANGE]


def _partition_clause(partition: Partition) -> str:
    return f"PARTITION ({WRITE_ID} = '{partition[0]}', {KEY_RANGE} = '{partition[1]}')"


def _current_partitions_predicate(
    current: Iterable[Partition], stale: Iterable[Partition]
) -> str:
    """Build a predicate for the current writes minus their stale ranges, which is far shorter than listing all ranges."""
    write_ids = {write_id for write_id, _ in current}
    excluded = sorted(
        "/".join(partition) for partition in stale if partition[0] in write_ids
    )
    write_filter = (
        f"{WRITE_ID} IN ({sql_string_literals(*sorted(write_ids))})"
        if write_ids
        else "false"
    )
    return write_filter + (
        f" AND {WRITE_ID} || '/' || {KEY_RANGE} NOT IN ({sql_string_literals(*excluded)})"
        if excluded
        else ""
    )
