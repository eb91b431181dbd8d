"""Test queries on full sample tables: results match the reference SQL, and native queries use no Python UDFs."""

import re

import duckdb
import pytest
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.readwriter import DataFrameWriter

from quadrangle.cli import main
from quadrangle.llm import queries
from quadrangle.statements import load_sql, statement_files
from tests.support.compare import assert_rows


@pytest.mark.parametrize(
    "name", [name for name in queries.JOBS if name in statement_files()]
)
def test_query_matches_reference_sql(spark, corpus, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark", "embeddings"):
            connection.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
        expected = connection.sql(load_sql(name)).to_arrow_table()
    result_df = getattr(queries, name)(spark, corpus)
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows(result_df, expected)


@pytest.mark.parametrize(
    "name",
    ["secret_scan", "url_verdicts", "benchmark_leaks", "tool_chats", "source_mix"],
)
def test_plans_avoid_python_udfs_and_use_only_equi_joins(
    spark, corpus, monkeypatch, capsys, name
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        writer._df.explain()
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    getattr(queries, name)(spark, corpus).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1 and not re.search(
        "Python|Arrow|CartesianProduct|NestedLoop", plans
    )
    shingle_filter_pattern = (
        r"Filter .*transform\(array\(regexp_extract_all.*\n.*FileScan parquet \[doc_id"
    )
    assert name != "benchmark_leaks" or not re.search(shingle_filter_pattern, plans)


def test_job_runs_from_cli(spark, corpus, tmp_path, capsys):
    main(["warc_round_trip", corpus, "--target", str(tmp_path)], queries.JOBS)
    assert "response" in capsys.readouterr().out and list(tmp_path.glob("*.warc.gz"))
