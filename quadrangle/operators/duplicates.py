"""Duplicate key detection and row selection for deduplication. Keys are SQL expressions."""

from collections.abc import Hashable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.operators.joins import filter_not_null, union_all

MAX_WINDOW_ROWS = 10_000
"""Maximum number of rows per key to process in a single task without salting."""

_NUM_SALTS = 4096


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur in multiple rows, with their count as ``n_rows``. Keys containing a null are ignored."""
    groups = filter_not_null(rows, *key).groupBy(*map(F.expr, key))
    return groups.agg(F.count("*").alias("n_rows")).filter("n_rows > 1")


class KeyStats(NamedTuple):
    n_rows: int = 0
    largest_group: int = 0  # Upper bound on the number of rows per key


def compute_key_stats(keys: Mapping[Hashable, DataFrame]) -> dict[Hashable, KeyStats]:
    """Compute ``KeyStats`` for a small number of key-column DataFrames in a single job.

    Keys are grouped into buckets of 64 consecutive values, each with a bitmap of the values present.
    This compresses dense IDs by up to 64x before the shuffle. A bucket contains a duplicate if and
    only if it has more rows than set bits, and the difference bounds the size of its largest group.
    """
    encoded_keys = union_all(
        _encode_keys(rows, index) for index, rows in enumerate(keys.values())
    )
    stats_df = (
        encoded_keys.groupBy("number", F.shiftright("code", 6))
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("bit_or(shiftleft(1L, int(code & 63)))").alias("seen"),
        )
        .groupBy("number")
        .agg(F.sum("n_rows"), F.max(F.col("n_rows") - F.bit_count("seen") + 1))
    )
    stats_by_index = {index: KeyStats(*stats) for index, *stats in stats_df.collect()}
    return {
        name: stats_by_index.get(index, KeyStats()) for index, name in enumerate(keys)
    }


def _encode_keys(keys: DataFrame, index: int) -> DataFrame:
    """Pass a single bigint key through and hash any other key. Collisions can only increase the upper bound."""
    is_single_bigint = [sql_type for _, sql_type in keys.dtypes] == ["bigint"]
    return keys.selectExpr(
        f"{index} AS number",
        f"{keys.columns[0] if is_single_bigint else 'xxhash64(*)'} AS code",
    )


def flag_repeats(
    rows: DataFrame,
    key: Sequence[str],
    *,
    order_by: Sequence[str],
    among: str,
    largest_group: int,
) -> DataFrame:
    """Add ``is_repeat``, which flags all but the first row per key among the rows matching ``among``.

    ``largest_group`` is an upper bound on the rows per key. If it is small, a single window is used. Otherwise,
    to handle skew, rows are first ranked within salted buckets, and only the top row of each is ranked again by key.
    """
    order_sql = ", ".join(order_by)
    # Exact duplicates have identical values, so the salt must include the partition ID to spread them out.
    salt = F.expr(f"pmod(xxhash64(spark_partition_id(), {order_sql}), {_NUM_SALTS})")
    rows = rows.withColumns({"is_repeat": F.lit(False), "_salt": salt})
    is_candidate = f"(({among}) AND NOT is_repeat)"
    final_salt = f"if({is_candidate}, NULL, _salt)"
    for stage_salt in (
        ("_salt", final_salt) if largest_group > MAX_WINDOW_ROWS else (final_salt,)
    ):
        row_number = f"row_number() OVER (PARTITION BY {', '.join(key)}, {is_candidate}, {stage_salt} ORDER BY {order_sql})"
        rows = rows.withColumn(
            "is_repeat", F.expr(f"is_repeat OR ({is_candidate} AND {row_number} > 1)")
        )
    return rows.drop("_salt")
