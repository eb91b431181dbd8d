"""Row-level validation shared by full loads, incremental loads, replays and related inserts."""

from collections.abc import Callable, Container, Iterable, Mapping
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.model.spec import TableSpec
from quadrangle.operators import rules
from quadrangle.operators.bloom import apply_bloom_filter, split_by_bloom_filter
from quadrangle.operators.duplicates import KeyStats, flag_repeats, find_duplicate_keys
from quadrangle.operators.joins import lookup_join, with_join_hint, union_all
from quadrangle.operators.parallel import map_concurrently
from quadrangle.sources.scratch import materialize, materialize_with_metrics
from quadrangle.sources.staged import Tables

Result = TypeVar("Result")

# Rejection categories in order of precedence. Only the first that applies is recorded.
REJECTIONS = ("invalid", "orphaned", "duplicate")

BROADCAST_KEYS = 1_000_000

# Up to this row count, sorting all rows is cheaper than finding the duplicate keys first.
SORTED_WHOLE_ROWS = 100_000


def map_parents_first(
    spark: SparkSession, specs: Iterable[TableSpec], work: Callable[[TableSpec], Result]
) -> list[Result]:
    """Apply ``work`` to each table, parents first. Tables in the same dependency level run concurrently."""
    return [
        result
        for level in _group_by_dependency_level(specs)
        for result in map_concurrently(spark, work, level)
    ]


def map_children_first(
    spark: SparkSession, specs: Iterable[TableSpec], work: Callable[[TableSpec], Result]
) -> list[Result]:
    """Apply ``work`` to each table, children first. Tables in the same dependency level run concurrently."""
    return [
        result
        for level in reversed(_group_by_dependency_level(specs))
        for result in map_concurrently(spark, work, level)
    ]


def _group_by_dependency_level(specs: Iterable[TableSpec]) -> list[list[TableSpec]]:
    pending_specs, levels = list(specs), []
    while pending_specs:
        pending_names = {spec.name for spec in pending_specs}
        levels.append(
            [spec for spec in pending_specs if pending_names.isdisjoint(spec.parents)]
        )
        pending_specs = [spec for spec in pending_specs if spec not in levels[-1]]
    return levels


def row_key_columns(spec: TableSpec) -> list[Column]:
    """Return the primary key as ``table_name, row_id, member_id``, a format common to all tables."""
    row_id, member_id, *_ = (*map(F.col, spec.primary_key), F.lit(None).cast("bigint"))
    return [
        F.lit(spec.name).alias("table_name"),
        row_id.alias("row_id"),
        member_id.alias("member_id"),
    ]


def validate_rows(
    rows: DataFrame,
    spec: TableSpec,
    parents: Tables,
    *,
    holders: Mapping[str, DataFrame] | None = None,
    census: Mapping[str, KeyStats] | None = None,
    large_parents: Container[str] | None = None,
) -> DataFrame:
    """Return the rows in their stored form with ``rejection`` and ``reason`` columns, both null for valid rows.

    ``holders`` maps a key's rule name to existing rows, which take precedence over incoming rows with the same key.
    Among the remaining rows that share a key, the first in column sort order (the smallest id) is accepted.
    ``census`` and ``large_parents`` optionally supply precomputed key statistics and large parent table names.
    """
    rows = rules.trim_excess_padding(rows.select(spec.columns), spec)
    for key_name in spec.keys:
        rows = rows.withColumns(_normalized_key_columns(spec, key_name))
    unique_df, candidates_df, max_group_sizes = _split_duplicate_candidates(
        rows, spec, census or {}
    )
    large_parents = (
        rules.find_large_parents(spec, parents)
        if large_parents is None
        else large_parents
    )
    check_foreign_keys = rules.build_foreign_key_checker(
        rows, spec, parents, large_parents
    )
    existing_keys = {
        key_name: _find_existing_keys(
            stored, rows, _normalized_key_columns(spec, key_name)
        )
        for key_name, stored in (holders or {}).items()
    }

    def apply_checks(df: DataFrame) -> DataFrame:
        checked_df = check_foreign_keys(df).withColumn(
            "broken_rules", rules.row_rule_violations(spec)
        )
        result_df = checked_df.selectExpr(
            *rows.columns,
            "CASE WHEN broken_rules IS NOT NULL THEN 'invalid'"
            " WHEN missing_parents IS NOT NULL THEN 'orphaned' END AS rejection",
            "coalesce(broken_rules, missing_parents) AS reason",
        )
        for key_name, keys_df in existing_keys.items():
            flagged_df = lookup_join(
                result_df,
                keys_df.withColumn("is_repeat", F.lit(True)),
                keys_df.columns,
                "left",
            )
            result_df = _reject_duplicates(flagged_df, spec, key_name)
        return result_df

    def reject_batch_duplicates(df: DataFrame) -> DataFrame:
        for key_name, max_group_size in max_group_sizes.items():
            key_columns = list(_normalized_key_columns(spec, key_name))
            df = flag_repeats(
                df,
                key_columns,
                order_by=spec.columns,
                among="rejection IS NULL",
                largest_group=max_group_size,
            )
            df = _reject_duplicates(df, spec, key_name)
        return df

    result_dfs = [apply_checks(unique_df)] if unique_df is not None else []
    result_dfs += (
        [reject_batch_duplicates(apply_checks(candidates_df))]
        if candidates_df is not None
        else []
    )
    return union_all(result_dfs).selectExpr(*spec.columns, "rejection", "reason")


def _normalized_key_columns(spec: TableSpec, key_name: str) -> dict[str, Column]:
    key_columns = spec.keys[key_name]
    return {
        f"_key_{name}": F.expr(expr)
        for name, expr in zip(
            key_columns, rules.normalized_key_exprs(spec, key_columns)
        )
    }


def _find_existing_keys(
    stored: DataFrame, rows: DataFrame, key: dict[str, Column]
) -> DataFrame:
    """Return the distinct stored keys that also appear in ``rows``, plus any Bloom filter false positives."""
    return with_join_hint(
        materialize(
            apply_bloom_filter(stored.withColumns(key), rows, list(key))
            .select(*key)
            .distinct()
        )
    )


def _split_duplicate_candidates(
    rows: DataFrame, spec: TableSpec, census: Mapping[str, KeyStats]
) -> tuple[DataFrame | None, DataFrame | None, dict[str, int]]:
    """Return the unique rows, the duplicate candidates to sort, and the maximum group size per duplicated key.

    Duplicates are detected from the key columns only, and the rows are split at scan time.
    An empty side of the split is returned as None.
    """
    if census and census["primary_key"].n_rows <= SORTED_WHOLE_ROWS:
        max_group_sizes = {
            key_name: stats.largest_group
            for key_name, stats in census.items()
            if stats.largest_group > 1
        }
        return (None, rows, max_group_sizes) if max_group_sizes else (rows, None, {})
    unique_df, candidate_dfs, max_group_sizes = rows, [], {}
    for key_name in (
        key_name
        for key_name in spec.keys
        if not census or census[key_name].largest_group > 1
    ):
        key_columns = list(_normalized_key_columns(spec, key_name))
        if census and census[key_name].n_rows <= BROADCAST_KEYS:
            duplicate_keys_df, max_group_size = (
                F.broadcast(find_duplicate_keys(rows, key_columns)),
                census[key_name].largest_group,
            )
            candidates_df, remaining_df = (
                lookup_join(unique_df, duplicate_keys_df, key_columns, how)
                for how in ("semi", "anti")
            )
        else:
            duplicate_keys_df, metrics = materialize_with_metrics(
                find_duplicate_keys(rows, key_columns),
                largest=F.max("n_rows"),
                n=F.count("*"),
            )
            if not (max_group_size := metrics["largest"]):
                continue
            # No exact join is needed: the sort finds no duplicate for a Bloom filter false positive.
            candidates_df, remaining_df = split_by_bloom_filter(
                unique_df, duplicate_keys_df, key_columns, metrics["n"]
            )
        max_group_sizes[key_name] = max_group_size
        candidate_dfs.append(candidates_df)
        unique_df = remaining_df
    return (
        unique_df,
        union_all(candidate_dfs) if candidate_dfs else None,
        max_group_sizes,
    )


def _reject_duplicates(
    flagged_df: DataFrame, spec: TableSpec, key_name: str
) -> DataFrame:
    return flagged_df.selectExpr(
        "* EXCEPT (is_repeat, rejection, reason)",
        "coalesce(rejection, if(is_repeat, 'duplicate', NULL)) AS rejection",
        f"coalesce(reason, if(is_repeat, '{key_name}:{'+'.join(spec.keys[key_name])}', NULL)) AS reason",
    )
