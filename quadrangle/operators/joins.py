"""Join and union helpers that tolerate skewed keys."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.text import sql_string_literals

BROADCAST_ROWS = 250_000
"""Maximum row count that ``with_join_hint`` lets Spark broadcast. Even one id takes about 100 bytes in a broadcast."""


def fits_broadcast(n_rows: int) -> bool:
    return n_rows <= BROADCAST_ROWS


def with_join_hint(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a sort-merge join hint if ``df`` has too many rows to broadcast.

    Triggers a count unless ``n_rows`` gives an upper bound. Spark's own size estimate is a fraction of the
    compressed file size, which can make millions of ids look small enough to broadcast.
    """
    return (
        df
        if fits_broadcast(df.count() if n_rows is None else n_rows)
        else df.hint("merge")
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup table with one row per key.

    The join is null-safe: null keys match each other, as they do in ``groupBy``.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle
    and no later step relies on the join's partitioning. A plain join to an aggregate violates the first
    condition, and one followed by a ``groupBy`` on the join key violates the second. Null-safe equality
    hashes the keys differently from any ``groupBy``, so this join gets its own shuffles and meets both.
    Consecutive lookups on the same keys would share a shuffle, so join the two lookup tables first instead.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row, avoiding a window that would move a whole group into one task."""
    group_totals = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup_join(rows, group_totals, keys)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    frames = list(frames)
    if len(frames) <= 1:
        return frames[0]
    # Each union analyses its whole subplan, so a balanced tree is much faster than a linear chain.
    mid = len(frames) // 2
    return union_all(frames[:mid]).unionByName(
        union_all(frames[mid:]), allowMissingColumns=True
    )


def create_placeholder_rows(
    spark: SparkSession, column: str, names: Iterable[str]
) -> DataFrame:
    """Create one row per name. Union these in before aggregating so that empty groups appear in the result."""
    array_sql = f"CAST(array({sql_string_literals(*names)}) AS array<string>)"
    return spark.range(1, numPartitions=1).selectExpr(
        f"explode({array_sql}) AS {column}"
    )


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the file scan."""
    return rows.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def distinct_keys(rows: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of ``columns``, excluding any that contain a null."""
    return filter_not_null(rows, *columns).select(*columns).distinct()


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, with an explicit partition count so AQE does not coalesce small partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def sharded_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_shard: int
) -> DataFrame:
    """Run a salted inner join, for many-to-many keys whose input is too small in bytes for AQE to split.

    Each key's ``left`` rows are split into shards, and its ``right`` rows are replicated to every shard.
    The sides are aliased ``a`` and ``b``.
    """
    shard_counts = left.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_shard).alias("_shards")
    )
    salted = lookup_join(left, shard_counts, keys).withColumn(
        "_shard", F.pmod(F.xxhash64(*left.columns), "_shards")
    )
    replicated = lookup_join(right, shard_counts, keys).withColumn(
        "_shard", F.expr("explode(sequence(0, _shards - 1))")
    )
    a, b = (
        repartition_for_fanout(side.drop("_shards"), *keys, "_shard")
        for side in (salted, replicated)
    )
    return a.alias("a").join(b.alias("b"), [*keys, "_shard"]).drop("_shard")
