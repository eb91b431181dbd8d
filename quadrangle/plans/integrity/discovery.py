"""Discovery of candidate keys and foreign keys from the data, independent of declared constraints."""

from pyspark.sql import DataFrame, SparkSession

from quadrangle.model.tables import TABLES
from quadrangle.operators.dependencies import (
    find_approximate_keys,
    find_approximate_foreign_keys,
)
from quadrangle.sources.staged import Source, open_tables


def discover_keys(
    spark: SparkSession, source: Source, *, threshold: float = 0.05
) -> DataFrame:
    """Find the minimal column sets that are unique, or approximately unique, in each table.

    A set qualifies if removing at most a ``threshold`` fraction of the rows would make it unique. If ``source``
    is a dict of DataFrames, those are searched instead of the thirteen declared tables.
    """
    return find_approximate_keys(
        spark, _open_discovery_tables(spark, source), threshold
    )


def discover_references(
    spark: SparkSession, source: Source, *, threshold: float = 0.05
) -> DataFrame:
    """Find candidate foreign keys: columns whose values nearly all occur in a key column of another table.

    At most a ``threshold`` fraction of the values may be missing. Small ids match by chance, so look for a high
    ``parent_coverage``. If ``source`` is a dict of DataFrames, those are searched instead of the thirteen
    declared tables.
    """
    return find_approximate_foreign_keys(
        spark, _open_discovery_tables(spark, source), threshold
    )


def _open_discovery_tables(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    tables = open_tables(spark, source)
    return {
        name: tables[name] for name in (source if isinstance(source, dict) else TABLES)
    }
