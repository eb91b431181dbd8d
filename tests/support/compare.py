"""Helpers for comparing Spark results with DuckDB results or expected rows, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from quadrangle import Warehouse
from quadrangle.model.tables import TABLES
from quadrangle.operators.joins import union_all
from quadrangle.sources.staged import STAGED_SCHEMAS
from quadrangle.statements import load_sql


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a query against the staged tables in ``data_dir`` using in-process DuckDB."""
    with duckdb.connect() as connection:
        for name in STAGED_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def _plain(value):
    if isinstance(value, dict):
        return tuple(map(_plain, value.values()))
    return tuple(map(_plain, value)) if isinstance(value, list | tuple) else value


def _sort_key(row: tuple) -> str:
    return repr(
        [f"{value:.6g}" if isinstance(value, float) else value for value in row]
    )


def collect_sorted_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Return the rows as plain tuples, sorted in a canonical order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    return sorted(map(_plain, result), key=_sort_key)


def _values_match(a, b) -> bool:
    return (
        math.isclose(a, b, rel_tol=1e-9)
        if isinstance(a, float) and isinstance(b, float)
        else a == b
    )


def assert_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    actual, expected = collect_sorted_rows(actual), collect_sorted_rows(expected)
    if len(actual) != len(expected) or not all(
        len(a) == len(b) and all(map(_values_match, a, b))
        for a, b in zip(actual, expected)
    ):
        unexpected = list(set(actual) - set(expected))
        missing = list(set(expected) - set(actual))
        raise AssertionError(
            f"{len(actual)} rows for {len(expected)} expected\nsurplus: {unexpected[:3]}\nmissing: {missing[:3]}"
        )


def assert_matches_statement(
    result_df: DataFrame, statement_name: str, data_dir: str | Path
) -> None:
    """Assert that the column names, types and rows match the output of the named SQL statement."""
    expected = run_sql(data_dir, load_sql(statement_name))
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result_df.schema.simpleString() == expected_schema.simpleString()
    assert_rows(result_df, expected)


def dump_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return every stored and quarantined warehouse row as a string, along with its table name."""
    existing_tables = (name for name in TABLES if name in warehouse)
    return union_all(
        warehouse.contents(name).selectExpr(
            f"'{name}' AS name", "string(struct(*)) AS row"
        )
        for name in existing_tables
    )
