"""Discovery of approximate candidate keys and foreign keys by data profiling.

Comparisons are exact and null-safe. Long strings are replaced by their SHA-256 digest before shuffling. All counting
runs in Spark, and only a few statistics per column set or column pair are collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.operators.joins import union_all
from quadrangle.operators.parallel import map_concurrently
from quadrangle.sources.scratch import temporary_copy

ColumnSet = frozenset[str]

_DIGEST_BYTES = 32
_SETS_PER_PASS = 32
_SKETCH_BITS = 16
_SKETCH_MARGIN = 1 / (1 - 8 * 1.04 / math.sqrt(1 << _SKETCH_BITS))
_KEYS_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "column_names": pa.string(),
        "n_rows": pa.int64(),
        "surplus_rows": pa.int64(),
        "violation_rate": pa.float64(),
    }
)
_REFERENCES_SCHEMA = pa.schema(
    dict.fromkeys(
        ["child_table", "child_column", "parent_table", "parent_column"], pa.string()
    )
    | dict.fromkeys(["child_rows", "missing_rows"], pa.int64())
    | dict.fromkeys(["violation_rate", "parent_coverage"], pa.float64())
)


def find_approximate_keys(
    spark: SparkSession, tables: Mapping[str, DataFrame], threshold: float
) -> DataFrame:
    """Find the minimal column sets in each table whose duplicate rate is at most ``threshold``.

    Returns ``table_name, column_names, n_rows, surplus_rows, violation_rate``, where ``surplus_rows`` is the row count
    minus the number of distinct value combinations. The threshold is inclusive, and an empty table has no keys.
    """
    tolerance = _to_exact_fraction(threshold)

    def find_table_keys(table_name: str) -> list[tuple]:
        rows = _normalize_columns(tables[table_name])
        original_names = dict(zip(rows.columns, tables[table_name].columns))
        lattice = _LatticeSearch(rows, tolerance)
        return [
            (
                table_name,
                ",".join(sorted(map(original_names.get, key))),
                lattice.n_rows,
                n_duplicates,
                n_duplicates / lattice.n_rows,
            )
            for key, n_duplicates in lattice.minimal_keys()
        ]

    return _create_dataframe(
        spark, _KEYS_SCHEMA, sum(map_concurrently(spark, find_table_keys, tables), [])
    )


class _LatticeSearch:
    """Level-wise search over one table's column sets (Huhtala et al., "TANE", 1999).

    An exact distinct count requires a shuffle, so it is computed only for sets that could be minimal keys. A set is
    pruned if it contains a key, if its columns' cardinalities are too low, or if it omits a required column (one without
    which all the other columns together are not a key). It is also pruned if its HyperLogLog estimate, which needs no
    shuffle of the values, is more than eight standard errors below the required distinct count.
    """

    def __init__(self, rows: DataFrame, tolerance: Fraction):
        self.rows, self.n_rows = rows, rows.count()
        self.needed = self.n_rows - math.floor(tolerance * self.n_rows)
        self._at_most: dict[ColumnSet, float] = {frozenset(): 1}

    def minimal_keys(self) -> Iterator[tuple[ColumnSet, int]]:
        """Yield each minimal key with its exact number of duplicate rows."""
        singletons = (
            [frozenset([name]) for name in self.rows.columns] if self.n_rows else []
        )
        keys = self._keys_among(singletons)
        yield from keys.items()
        eligible = frozenset().union(
            *(
                column
                for column in singletons
                if column not in keys and self._at_most[column] >= 2
            )
        )
        if len(eligible) < 2 or not (
            candidates := self._hopeful(
                [eligible, *(eligible - {name} for name in eligible)]
            )
        ):
            return
        required = frozenset(
            name for name in eligible if eligible - {name} not in candidates
        )
        level = {required}
        while level:
            keys = self._keys_among([columns for columns in level if len(columns) > 1])
            yield from keys.items()
            non_keys = level - keys.keys()
            supersets = {
                columns | {name} for columns in non_keys for name in eligible - columns
            }
            level = {
                columns
                for columns in supersets
                if all(columns - {name} in non_keys for name in columns - required)
            }

    def _keys_among(self, candidates: list[ColumnSet]) -> dict[ColumnSet, int]:
        distinct_counts = (
            result
            for batch in _batch_candidates(self._hopeful(candidates))
            for result in self._count(batch)
        )
        return {
            columns: self.n_rows - n_distinct
            for columns, n_distinct in distinct_counts
            if n_distinct >= self.needed
        }

    def _hopeful(self, candidates: list[ColumnSet]) -> list[ColumnSet]:
        bounds = {
            columns: self._bound(columns)
            for columns in candidates
            if columns not in self._at_most
        }
        self._at_most |= bounds
        for batch in _batch_candidates(
            [columns for columns, bound in bounds.items() if bound >= self.needed]
        ):
            # Hash each column separately first, so that nulls in different columns remain distinguishable.
            hash_args = (
                ", ".join(f"xxhash64({name})" for name in sorted(columns))
                for columns in batch
            )
            estimate_exprs = (
                f"hll_sketch_estimate(hll_sketch_agg(xxhash64({args}), {_SKETCH_BITS}))"
                for args in hash_args
            )
            self._at_most |= {
                columns: estimate * _SKETCH_MARGIN
                for columns, estimate in zip(
                    batch, self.rows.selectExpr(*estimate_exprs).first()
                )
            }
        return [
            columns for columns in candidates if self._at_most[columns] >= self.needed
        ]

    def _bound(self, columns: ColumnSet) -> float:
        column_bounds = {
            name: self._at_most.get(frozenset([name]), math.inf) for name in columns
        }
        subset_bounds = (
            self._at_most.get(columns - {name}, math.inf) * bound
            for name, bound in column_bounds.items()
        )
        return min([math.prod(column_bounds.values()), *subset_bounds])

    def _count(self, batch: list[ColumnSet]) -> list[tuple[ColumnSet, int]]:
        batch_columns = sorted(frozenset.union(*batch))
        projections = (
            ", ".join(
                [
                    str(index),
                    *(name if name in columns else "NULL" for name in batch_columns),
                ]
            )
            for index, columns in enumerate(batch)
        )
        stacked = self.rows.selectExpr(
            f"stack({len(batch)}, {', '.join(projections)}) AS (number, {', '.join(batch_columns)})"
        )
        return [
            (batch[index], n_distinct)
            for index, n_distinct in stacked.distinct()
            .groupBy("number")
            .count()
            .collect()
        ]


def _batch_candidates(candidates: list[ColumnSet]) -> Iterator[list[ColumnSet]]:
    return (
        candidates[start : start + _SETS_PER_PASS]
        for start in range(0, len(candidates), _SETS_PER_PASS)
    )


class _ColumnRef(NamedTuple):
    table: str
    column: str
    alias: str


def find_approximate_foreign_keys(
    spark: SparkSession, tables: Mapping[str, DataFrame], threshold: float
) -> DataFrame:
    """Find columns where at most a ``threshold`` fraction of the non-null values is missing from another table's key.

    A parent column must be an approximate single-column key at the same threshold and have the child's type. Returns
    ``child_table, child_column, parent_table, parent_column, child_rows, missing_rows, violation_rate, parent_coverage``.
    ``parent_coverage`` is the fraction of parent values that the child references, which helps distinguish real foreign
    keys from coincidental matches.

    To avoid pairwise joins, all columns of a type share one inverted index from each value to the columns containing it
    (Kruse, Papenbrock and Naumann, "Scaling out the discovery of inclusion dependencies", 2015).
    """
    tolerance = _to_exact_fraction(threshold)
    normalized_tables = {
        table_name: _normalize_columns(rows) for table_name, rows in tables.items()
    }
    columns_by_type = defaultdict(list)
    for table_name, rows in tables.items():
        for (column, sql_type), alias in zip(
            rows.dtypes, normalized_tables[table_name].columns
        ):
            columns_by_type[sql_type].append(_ColumnRef(table_name, column, alias))

    def find_references(column_refs: list[_ColumnRef]) -> list[tuple]:
        stack_args = defaultdict(list)
        for index, ref in enumerate(column_refs):
            stack_args[ref.table].append(f"{index}, {ref.alias}")
        if len(stack_args) < 2:
            return []
        stacked = union_all(
            normalized_tables[table_name].selectExpr(
                f"stack({len(args)}, {', '.join(args)}) AS (number, value)"
            )
            for table_name, args in stack_args.items()
        )
        with temporary_copy(
            stacked.groupBy("number", "value").count(), spark
        ) as value_counts:
            return list(
                _find_inclusion_dependencies(value_counts, column_refs, tolerance)
            )

    return _create_dataframe(
        spark,
        _REFERENCES_SCHEMA,
        sum(map_concurrently(spark, find_references, columns_by_type.values()), []),
    )


def _find_inclusion_dependencies(
    value_counts: DataFrame, column_refs: list[_ColumnRef], tolerance: Fraction
) -> Iterator[tuple]:
    stats_df = value_counts.groupBy("number").agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.col("count") - 1).alias("surplus"),
        F.sum(F.when(F.isnotnull("value"), F.col("count"))).alias("n_filled"),
        F.count("value").alias("n_values"),
    )
    column_stats = {row.number: row for row in stats_df.collect() if row.n_values}
    parents = [
        index
        for index, stats in column_stats.items()
        if stats.surplus <= tolerance * stats.n_rows
    ]
    if not parents:
        return
    posting_list = F.collect_list(F.struct("number", "count")).alias("holders")
    inverted_index = (
        value_counts.filter("value IS NOT NULL")
        .groupBy("value")
        .agg(posting_list)
        .filter("size(holders) > 1")
    )
    overlaps = (
        inverted_index.select("holders", F.explode("holders.number").alias("parent"))
        .filter(F.col("parent").isin(parents))
        .select("parent", F.inline("holders"))
        .groupBy("number", "parent")
        .agg(F.sum("count"), F.count("*"))
    )
    overlap_counts = {
        (child, parent): counts for child, parent, *counts in overlaps.collect()
    }
    for child, stats in column_stats.items():
        for parent in parents:
            n_matched, n_shared = overlap_counts.get((child, parent), (0, 0))
            n_missing = stats.n_filled - n_matched
            if (
                column_refs[child].table != column_refs[parent].table
                and n_missing <= tolerance * stats.n_filled
            ):
                rates = (
                    n_missing / stats.n_filled,
                    n_shared / column_stats[parent].n_values,
                )
                yield *column_refs[child][:2], *column_refs[parent][
                    :2
                ], stats.n_filled, n_missing, *rates


def _to_exact_fraction(threshold: float) -> Fraction:
    """Convert the threshold to a fraction without floating-point error, so that a rate of exactly 1/20 passes 0.05."""
    if not 0 <= threshold < 1:
        raise ValueError("the threshold must be at least 0 and below 1")
    return Fraction(threshold).limit_denominator(10**12)


def _normalize_columns(rows: DataFrame) -> DataFrame:
    """Rename columns to positional aliases and hash long strings.

    Strings at least as long as a digest are always hashed, so a raw value cannot be mistaken for a digest.
    """
    renamed = rows.toDF(*(f"c{position}" for position in range(len(rows.columns))))
    encoded_strings = {
        name: F.expr(
            f"if(octet_length({name}) < {_DIGEST_BYTES}, binary({name}), unhex(sha2({name}, 256)))"
        )
        for name, sql_type in renamed.dtypes
        if sql_type == "string"
    }
    return renamed.withColumns(encoded_strings)


def _create_dataframe(
    spark: SparkSession, schema: pa.Schema, rows: list[tuple]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
