"""Id bitmaps for exact membership tests without a shuffle.

Each bitmap row covers a block of 512 consecutive ids, with one bit per id. Generated keys are dense, so a
bitmap of millions of them is small enough to broadcast. No bitmap is built if the ids span too many blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_STRETCHES = 1 << 19
"""Approximate limit on the number of blocks (rows) in a bitmap, equivalent to 32 MB of bits."""

_WORDS_PER_BLOCK = 8
_BLOCK_OFFSET_BITS = 9
# Sentinel block for nulls; no non-null id maps to it.
_NULL_BLOCK_ID = 1 << (64 - _BLOCK_OFFSET_BITS)


def build_id_bitmap(ids_df: DataFrame, id_col: str) -> DataFrame | None:
    """Build a bitmap from an integer column, or return None if too large. Duplicates and nulls are allowed."""
    block_id, word_index, bit_index = _bit_address(id_col)
    if ids_df.agg(F.approx_count_distinct(block_id)).first()[0] > MAX_STRETCHES:
        return None
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    words = (
        F.bit_or(F.when(word_index == i, mask).otherwise(0))
        for i in range(_WORDS_PER_BLOCK)
    )
    return ids_df.groupBy(block_id.alias("_stretch")).agg(
        F.array(*words).alias("_words")
    )


def with_membership(
    df: DataFrame, bitmap_df: DataFrame, id_col: str, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` indicating whether ``id_col`` is in the bitmap. Matching is null-safe."""
    block_id, word_index, bit_index = _bit_address(id_col)
    is_set = F.getbit(F.col("_words")[word_index], bit_index).eqNullSafe(1)
    joined_df = df.join(F.broadcast(bitmap_df), block_id == F.col("_stretch"), "left")
    return joined_df.withColumn(output_col, is_set).drop(*bitmap_df.columns)


def _bit_address(id_col: str) -> tuple[Column, Column, Column]:
    """Return an id's block id, word index within the block and bit index within the word."""
    value = F.col(id_col).cast("bigint")
    offset = (
        F.coalesce(value, F.lit(0))
        .bitwiseAND((1 << _BLOCK_OFFSET_BITS) - 1)
        .cast("int")
    )
    block_id = F.coalesce(
        F.shiftright(value, _BLOCK_OFFSET_BITS), F.lit(_NULL_BLOCK_ID)
    )
    return block_id, F.shiftright(offset, 6), offset.bitwiseAND(63)
