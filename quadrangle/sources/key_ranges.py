"""Range-partition and sort large writes by primary key, and skip irrelevant ranges on read."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_RANGE = "key_range"
"""Partition column holding the range index within a write. Ranges from different writes may overlap."""

ROWS_PER_RANGE = 4_000_000

ROWS_PER_TASK = 500_000
"""Approximate maximum number of rows that each task of a large write receives and sorts."""

MAX_RANGES = 1 << 16
"""Maximum ranges per write, which bounds the number of partition folders. Beyond this, ranges get larger."""

_SPAN_BITS = 20
_MAX_SPANS = 64
_SAMPLES_PER_FILE = 1_000


def compute_task_count(n_rows: float) -> int:
    return max(math.ceil(n_rows / ROWS_PER_TASK), 1)


def partition_by_key_range(
    df: DataFrame,
    key_columns: Sequence[str],
    n_ranges: int,
    partition_by: Sequence[str] = (),
    files_per_range: int = 1,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Add ``key_range`` and sort each range for a write partitioned by ``partition_by`` and then by range.

    A single range needs no shuffle. Duplicate keys are salted with their source partition id, so even a skewed
    key can be split across ranges. Each file in a range covers a contiguous key interval, sorted by its own task.

    Sampling the range boundaries evaluates ``df`` a second time. To avoid that, pass as ``keys`` a DataFrame that
    is cheap to read and has roughly the same ids. It only affects how evenly rows are distributed across files.
    """
    if n_ranges <= 1:
        return df.withColumn(KEY_RANGE, F.lit(0))
    n_files = min(n_ranges, MAX_RANGES) * files_per_range
    if (
        keys is None
        or (
            partitioned_df := _partition_by_quantiles(df, keys, key_columns[0], n_files)
        )
        is None
    ):
        salted_df = df.withColumn("_origin", F.spark_partition_id())
        partitioned_df = salted_df.repartitionByRange(
            n_files, *key_columns, "_origin"
        ).drop("_origin")
    range_id = F.expr(f"int(spark_partition_id() DIV {files_per_range})")
    return partitioned_df.withColumn(KEY_RANGE, range_id).sortWithinPartitions(
        *partition_by, KEY_RANGE, *key_columns
    )


def _partition_by_quantiles(
    df: DataFrame, keys: DataFrame, column: str, n_files: int
) -> DataFrame | None:
    """Range-partition ``df`` on the quantiles of ``column`` in ``keys``, or return None if it is too skewed."""
    numeric_key = F.coalesce(F.col(column).cast("double"), F.lit(-math.inf)).alias(
        "_position"
    )
    sample_df = keys.sample(
        min(n_files * _SAMPLES_PER_FILE / max(keys.count(), 1), 1.0), seed=0
    ).select(numeric_key)
    bounds = sample_df.approxQuantile(
        "_position", [i / n_files for i in range(n_files + 1)], 0.02 / n_files
    )
    if len(set(bounds)) <= n_files:
        return None
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds[1:-1], math.inf],
        inputCol="_position",
        outputCol="_file",
    )
    bucketed_df = bucketizer.transform(df.select("*", numeric_key))
    return bucketed_df.repartitionById(n_files, F.col("_file").cast("int")).drop(
        "_position", "_file"
    )


def build_id_range_predicate(ids_df: DataFrame, column: str) -> str:
    """Build a SQL predicate covering all ids in ``ids_df``, so Parquet predicate pushdown skips other ranges.

    The predicate lists a bounded number of spans, which suits either a few scattered ids or many clustered ones.
    For more widely scattered ids it falls back to ``true``.
    """
    spans_df = ids_df.groupBy(F.shiftright(column, _SPAN_BITS)).agg(
        F.min(column), F.max(column)
    )
    spans = spans_df.limit(_MAX_SPANS + 1).collect()
    if len(spans) > _MAX_SPANS:
        return "true"
    clauses = (
        f"{column} IS NULL" if low is None else f"{column} BETWEEN {low}L AND {high}L"
        for _, low, high in spans
    )
    return " OR ".join(clauses) or "false"
