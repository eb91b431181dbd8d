"""Change detection between two snapshots of a table. Comparisons are exact and null-safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrangle.operators.bloom import filter_by_keys
from quadrangle.operators.joins import (
    distinct_keys,
    filter_not_null,
    with_join_hint,
    union_all,
)
from quadrangle.sources.scratch import materialize_with_count

CHANGED_COLUMNS = "changed_columns"

# Digests are truncated because they dominate the shuffle size and only need to distinguish versions of the same key.
_ROW_DIGEST_BYTES = 16

# The string form of these types is never empty and never contains a comma.
_PLAIN_TYPES = ("int", "bigint", "decimal", "date", "timestamp_ntz")


def count_row_versions(
    earlier: DataFrame, later: DataFrame, columns: Sequence[str], *group_columns: str
) -> DataFrame:
    """Count each distinct row version per group as ``n_earlier`` and ``n_later``. ``columns`` are shuffled only as a digest."""
    shared_types = dict(set(earlier.dtypes) & set(later.dtypes))
    serialized_row = F.concat_ws(
        ",",
        *(
            _serialize_column(name, shared_types.get(name, "string"))
            for name in columns
        ),
    )
    row_digest = F.unhex(
        F.substring(F.sha2(serialized_row, 256), 1, 2 * _ROW_DIGEST_BYTES)
    ).alias("version")
    combined = union_all(
        rows.select(*group_columns, row_digest, F.lit(is_later).alias("is_later"))
        for rows, is_later in ((earlier, False), (later, True))
    )
    counts = F.count_if(~F.col("is_later")).alias("n_earlier"), F.count_if(
        "is_later"
    ).alias("n_later")
    return combined.groupBy(*group_columns, "version").agg(*counts)


def _serialize_column(name: str, sql_type: str) -> Column:
    """Serialize a column to a string that is empty only for null and unambiguous when concatenated. Much cheaper than JSON."""
    text = (F.unix_date(name) if sql_type == "date" else F.col(name)).cast("string")
    if sql_type.partition("(")[0] not in _PLAIN_TYPES:
        text = F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
    return F.coalesce(text, F.lit(""))


def edited_rows(earlier: DataFrame, later: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the updated rows from ``later`` with their ``changed_columns``.

    Only keys that contain no nulls and have exactly one version in each snapshot are compared.
    """
    value_columns = [name for name in earlier.columns if name not in key]
    versions = count_row_versions(
        filter_not_null(earlier, *key),
        filter_not_null(later, *key),
        value_columns,
        *key,
    )
    is_edited = F.expr(
        "count(*) = 2 AND count_if(n_later = 0) = 1 AND count_if(n_earlier = 0) = 1 AS is_edited"
    )
    edited_keys, n_edited = materialize_with_count(
        versions.groupBy(*key).agg(is_edited).filter("is_edited").select(*key)
    )

    old_rows = (
        filter_by_keys(earlier, edited_keys, key, n_edited)
        .select(*key, F.struct(*value_columns).alias("_old"))
        .distinct()
    )
    changed_columns_sql = ", ".join(
        f"if({name} <=> _old.{name}, NULL, '{name}')" for name in value_columns
    )
    new_rows = filter_by_keys(later, edited_keys, key, n_edited).distinct()
    joined = new_rows.join(with_join_hint(old_rows, n_edited), list(key))
    return joined.selectExpr(
        *key,
        *value_columns,
        f"array_compact(array({changed_columns_sql})) AS {CHANGED_COLUMNS}",
    )


def vanished_keys(
    earlier: DataFrame, later: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the distinct, fully non-null keys found only in the earlier snapshot. Neither side is ever broadcast."""
    return distinct_keys(earlier, *key).join(
        distinct_keys(later, *key).hint("merge"), list(key), "anti"
    )
