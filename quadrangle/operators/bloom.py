"""Prefilter a large table against a set of keys at scan time, before any shuffle.

Implements a split block Bloom filter (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom
filters", 2007) as a DataFrame: each key hashes to one row and to one bit in each of that row's eight words. It is
built with an aggregation and probed with a broadcast join on a dense integer key, so both steps use Spark codegen.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from quadrangle.operators.bitmaps import build_id_bitmap, with_membership
from quadrangle.operators.joins import (
    fits_broadcast,
    lookup_join,
    with_join_hint,
    union_all,
)

BITS_PER_KEY = 16
"""Gives a false positive rate of about 0.1%."""

MAX_BYTES = 32 << 20
"""Maximum broadcast filter size. Above 16 million keys false positives increase, but there are no false negatives."""

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK
_BITS = [
    f"shiftleft(1L, int(shiftright(_bits, {6 * word}) & 63))"
    for word in range(_WORDS_PER_BLOCK)
]


def filter_by_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    key_cols: Sequence[str],
    n_keys: int | None = None,
) -> DataFrame:
    """Return exactly the rows of ``df`` whose key is in ``lookup_df``. See ``split_by_exact_keys``."""
    return split_by_exact_keys(df, lookup_df, key_cols, n_keys)[0]


def split_by_exact_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    key_cols: Sequence[str],
    n_keys: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with and without a matching key in ``lookup_df``. Matching is null-safe.

    Small key sets are broadcast directly, and large sets of dense ids as a bitmap. Otherwise a Bloom filter is
    broadcast and only the rows that pass it are shuffled for the join. Both inputs are then scanned more than once.
    """
    n_keys = lookup_df.count() if n_keys is None else n_keys
    keys_df = lookup_df.select(*key_cols)
    if fits_broadcast(n_keys):
        return lookup_join(df, keys_df, key_cols, "semi"), lookup_join(
            df, keys_df, key_cols, "anti"
        )
    is_integer_key = len(key_cols) == 1 and all(
        isinstance(side.schema[key_cols[0]].dataType, IntegralType)
        for side in (df, keys_df)
    )
    if (
        is_integer_key
        and (bitmap_df := build_id_bitmap(keys_df, key_cols[0])) is not None
    ):
        flagged_df = with_membership(df, bitmap_df, key_cols[0], "_wanted")
        return flagged_df.filter("_wanted").drop("_wanted"), flagged_df.filter(
            "NOT _wanted"
        ).drop("_wanted")
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, key_cols, n_keys)
    # Use a left join: Spark would push a semi join below the Bloom filter and shuffle every row.
    flagged_df = lookup_join(
        candidates_df,
        with_join_hint(keys_df.distinct().withColumn("_wanted", F.lit(True)), n_keys),
        key_cols,
        "left",
    )
    matched_df, false_positives_df = (
        flagged_df.filter(f"_wanted IS {null_check}").drop("_wanted")
        for null_check in ("NOT NULL", "NULL")
    )
    return matched_df, unmatched_df.union(false_positives_df)


def prefiltered_lookup(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], n_keys: int
) -> DataFrame:
    """Run a left ``lookup_join`` against ``lookup_df`` (``n_keys`` rows), optimized for a low match rate.

    Rows rejected by the prefilter skip the shuffle, so a hot key absent from the lookup, such as null, causes no skew.
    """
    if fits_broadcast(n_keys):
        return lookup_join(df, F.broadcast(lookup_df), key_cols, "left")
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, key_cols, n_keys)
    return union_all(
        [
            unmatched_df,
            lookup_join(
                candidates_df, with_join_hint(lookup_df, n_keys), key_cols, "left"
            ),
        ]
    )


def apply_bloom_filter(
    df: DataFrame,
    lookup_df: DataFrame,
    key_cols: Sequence[str],
    n_keys: int | None = None,
) -> DataFrame:
    """Return all rows of ``df`` whose key is in ``lookup_df``, plus a few false positives. Matching is null-safe.

    ``lookup_df`` may contain duplicate keys. It is counted to size the filter unless ``n_keys`` provides an estimate.
    """
    return split_by_bloom_filter(df, lookup_df, key_cols, n_keys)[0]


def split_by_bloom_filter(
    df: DataFrame,
    lookup_df: DataFrame,
    key_cols: Sequence[str],
    n_keys: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate matches, as in ``apply_bloom_filter``, and definite non-matches."""
    n_bytes = min(
        (lookup_df.count() if n_keys is None else n_keys) * BITS_PER_KEY / 8, MAX_BYTES
    )
    n_blocks = max(math.ceil(n_bytes / _BLOCK_BYTES), 1)
    # Cast before hashing: equal values need the same type to produce the same hash.
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in key_cols)
    )
    hashes = {
        "_block": F.pmod(key_hash, F.lit(n_blocks)),
        "_bits": F.xxhash64(key_hash),
    }

    words = (
        F.expr(f"bit_or({mask}) AS _word_{word}") for word, mask in enumerate(_BITS)
    )
    blocks_df = lookup_df.withColumns(hashes).groupBy("_block").agg(*words)
    all_bits_set = " AND ".join(
        f"_word_{word} & {mask} != 0" for word, mask in enumerate(_BITS)
    )
    joined_df = df.withColumns(hashes).join(F.broadcast(blocks_df), "_block", "left")
    temp_cols = ["_bits", *blocks_df.columns]
    return joined_df.filter(all_bits_set).drop(*temp_cols), joined_df.filter(
        f"({all_bits_set}) IS NOT TRUE"
    ).drop(*temp_cols)
