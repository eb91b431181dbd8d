"""Uniqueness and referential integrity checks."""

from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.text import normalize_label
from quadrangle.model.spec import Field, TableSpec
from quadrangle.model.tables import EVENT_VOLUNTEER, FEEDBACK, FOREIGN_KEYS, TABLES
from quadrangle.operators.bloom import apply_bloom_filter
from quadrangle.operators.duplicates import (
    KeyStats,
    find_duplicate_keys,
    compute_key_stats,
)
from quadrangle.operators.joins import lookup_join, filter_not_null, union_all
from quadrangle.operators.parallel import map_concurrently
from quadrangle.sources.feed import filter_lines_for_table
from quadrangle.sources.scratch import materialize_with_count
from quadrangle.sources.staged import Source, Tables, open_tables


def compute_id_stats(tables: Tables) -> dict[str, KeyStats]:
    """Compute key statistics for tables with a single-column key, in one pass over only the id columns."""
    ids = {
        spec.name: tables[spec.name].selectExpr(spec.identity)
        for spec in TABLES.values()
        if spec.identity
    }
    return compute_key_stats(ids)


def find_tables_with_unique_ids(tables: Tables) -> set[str]:
    """Return the names of tables whose single-column key has no duplicates."""
    return {
        name
        for name, stats in compute_id_stats(tables).items()
        if stats.largest_group <= 1
    }


def check_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate ids, distinguishing exact duplicates (``n_versions`` is 1) from conflicting rows.

    Tables with unique ids are never read in full. In the others, only rows with a duplicate id are compared.
    """
    tables = open_tables(spark, source)
    unique_id_tables = find_tables_with_unique_ids(tables)

    def count_rows_per_version(spec: TableSpec) -> DataFrame:
        df = tables[spec.name].filter(F.lit(spec.name not in unique_id_tables))
        duplicates = lookup_join(
            df, find_duplicate_keys(df, spec.primary_key), spec.primary_key, "semi"
        )
        version_counts = duplicates.groupBy(spec.columns).count()
        return version_counts.selectExpr(
            f"'{spec.name}' AS table_name", f"{spec.identity} AS row_id", "count"
        )

    return (
        union_all(
            count_rows_per_version(spec) for spec in TABLES.values() if spec.identity
        )
        .groupBy("table_name", "row_id")
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_versions"))
    )


def check_unique_name(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate category names, ignoring case and trailing spaces."""
    return (
        filter_not_null(open_tables(spark, source)["event_category"], "category_name")
        .groupBy(normalize_label("category_name").alias("name_key"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min("category_id").alias("first_category_id"),
        )
        .filter(F.col("n_rows") > 1)
    )


def check_composite_key(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate composite keys in link tables, across staged rows and feed lines."""
    tables = open_tables(spark, source)

    def to_link_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
        tagged = df.withColumn("table_name", F.lit(spec.name))
        return tagged.withColumnRenamed(spec.primary_key[1], "member_id")

    link_specs = [spec for spec in TABLES.values() if not spec.identity]
    staged = [
        to_link_schema(tables[spec.name].select(*spec.primary_key), spec)
        for spec in link_specs
    ]
    incoming = to_link_schema(
        _get_incoming_keys(tables, EVENT_VOLUNTEER), EVENT_VOLUNTEER
    )
    return _find_key_collisions(
        union_all([*staged, incoming]), ["table_name", "event_id", "member_id"]
    )


def check_one_feedback(spark: SparkSession, source: Source) -> DataFrame:
    """Report students who rate an event more than once, across staged rows and feed lines."""
    tables = open_tables(spark, source)
    ratings = union_all([tables["feedback"], _get_incoming_keys(tables, FEEDBACK)])
    return _find_key_collisions(
        ratings, FEEDBACK.unique, F.min("feedback_id").alias("first_feedback_id")
    )


def check_offered_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Report feedback and volunteer keys in the feed that already exist in their target table.

    Each table is pre-filtered at scan time with a Bloom filter of the incoming keys, so shuffle size scales
    with the feed rather than the table. An exact aggregation then removes the few false positives.
    """
    tables = open_tables(spark, source)

    def find_existing_keys(spec: TableSpec) -> DataFrame:
        incoming, n_incoming = materialize_with_count(
            filter_not_null(_get_incoming_keys(tables, spec), *spec.supplied_key)
        )
        candidates = apply_bloom_filter(
            tables[spec.name].select(*spec.supplied_key),
            incoming,
            spec.supplied_key,
            n_incoming,
        )
        collisions = _find_key_collisions(
            union_all([candidates, incoming]), spec.supplied_key
        )
        return collisions.filter("staged_rows > 0 AND offered_lines > 0").selectExpr(
            f"'{spec.name}' AS table_name", "*"
        )

    return union_all(
        map_concurrently(spark, find_existing_keys, (FEEDBACK, EVENT_VOLUNTEER))
    )


def _get_incoming_keys(tables: Tables, spec: TableSpec) -> DataFrame:
    return (
        filter_lines_for_table(tables["intake_line"], spec)
        .select("line_id", *spec.supplied_key)
        .distinct()
    )


def _find_key_collisions(
    df: DataFrame, key_columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys in ``df``, ignoring keys that contain a null. Only feed lines have a ``line_id``."""
    return (
        filter_not_null(df, *key_columns)
        .groupBy(*key_columns)
        .agg(
            F.count_if(F.col("line_id").isNull()).alias("staged_rows"),
            F.count("line_id").alias("offered_lines"),
            *extra_aggs,
        )
        .filter(F.col("staged_rows") + F.col("offered_lines") > 1)
    )


def check_foreign_key(spark: SparkSession, source: Source) -> DataFrame:
    """Report foreign key values missing from their parent table, with the number of rows referencing each.

    Nulls pass, and an invalid parent row still counts as present, so violations do not cascade.
    """
    return find_missing_parent_ids(open_tables(spark, source), FOREIGN_KEYS)


def check_optional_foreign_key(spark: SparkSession, source: Source) -> DataFrame:
    """Report missing parents for the only nullable foreign key, the student id on tickets."""
    optional_keys = [
        (spec, field) for spec, field in FOREIGN_KEYS if not field.required
    ]
    return find_missing_parent_ids(open_tables(spark, source), optional_keys)


def find_missing_parent_ids(
    tables: Tables, foreign_keys: list[tuple[TableSpec, Field]]
) -> DataFrame:
    """Check any number of foreign keys with one scan per child table and a single join on pre-aggregated ids."""

    def unpivot_ids(table: str, columns: list[str]) -> DataFrame:
        unpivoted = tables[table].unpivot([], columns, "column_name", "missing_id")
        return filter_not_null(unpivoted, "missing_id").selectExpr(
            f"'{table}' AS table_name", "*"
        )

    child_ids = union_all(
        unpivot_ids(spec.name, [field.name for _, field in group])
        for spec, group in groupby(foreign_keys, itemgetter(0))
    )
    parents = {field.parent: [field.name] for _, field in foreign_keys}
    parent_ids = (
        union_all(unpivot_ids(*parent) for parent in parents.items())
        .drop("table_name")
        .distinct()
    )
    child_counts = child_ids.groupBy(child_ids.columns).agg(
        F.count("*").alias("n_rows")
    )
    joined = child_counts.join(
        parent_ids.withColumn("present", F.lit(True)).hint("merge"),
        parent_ids.columns,
        "left",
    )
    return joined.filter(F.col("present").isNull()).select(child_counts.columns)
