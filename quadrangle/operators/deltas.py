"""Row-level deltas as signed counts, which can be summed in any order and applied to an earlier table snapshot."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.operators.bloom import split_by_exact_keys
from quadrangle.operators.joins import union_all

SIGN = "sign"
"""Column holding the number of copies of a row that were inserted (positive) or deleted (negative)."""


def to_signed_rows(changes: DataFrame) -> DataFrame:
    """Expand each change's ``old`` and ``new`` structs into separate rows with a ``sign`` of -1 and 1, respectively."""
    return union_all(
        changes.filter(f"{side} IS NOT NULL").selectExpr(
            f"{side}.*", f"{sign} AS {SIGN}"
        )
        for side, sign in (("old", -1), ("new", 1))
    )


def compute_net_delta(signed_rows: Iterable[DataFrame]) -> DataFrame:
    """Sum the signs for each distinct row, dropping rows whose changes cancel out."""
    combined = union_all(signed_rows)
    return (
        combined.groupBy(combined.drop(SIGN).columns)
        .agg(F.sum(SIGN).alias(SIGN))
        .filter(F.col(SIGN) != 0)
    )


def apply_delta(rows: DataFrame, delta: DataFrame) -> DataFrame:
    """Apply the inserts and deletes in ``delta`` to ``rows`` with multiset semantics. Shuffles all rows."""
    row_counts = compute_net_delta([rows.withColumn(SIGN, F.lit(1)), delta]).filter(
        F.col(SIGN) > 0
    )
    return row_counts.withColumn(SIGN, F.explode(F.sequence(F.lit(1), SIGN))).drop(SIGN)


def apply_delta_by_key(
    rows: DataFrame, delta: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Like ``apply_delta``, but compare only rows that share a ``key`` with a deleted row. Allows duplicate and null keys."""
    deleted_keys = delta.filter(F.col(SIGN) < 0).select(*key)
    matched, unmatched = split_by_exact_keys(
        rows, deleted_keys.distinct(), key, deleted_keys.count()
    )
    return unmatched.unionByName(apply_delta(matched, delta))
