"""Materialize intermediate results in the cluster's shared folder.

A materialized table survives executor loss and truncates the lineage of iterative jobs. Unlike
an RDD checkpoint, it supports column pruning and gives the optimizer accurate size statistics.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from quadrangle.sources.folders import make_scratch_folder, temporary_folder

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


@cache
def _session_folder(spark: SparkSession) -> str:
    return make_scratch_folder(spark)


def _write_and_read(
    rows: DataFrame, path: str, reader: SparkSession, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return reader.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. The files last until the application or scratch scope exits."""
    spark = rows.sparkSession
    folder = _scope_folder.get() or _session_folder(spark)
    return _write_and_read(rows, f"{folder}/{uuid.uuid4().hex}", spark, partition_by)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything that this thread materialized within the context."""
    with temporary_folder(spark) as folder:
        reset_token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(reset_token)


@contextmanager
def temporary_copy(rows: DataFrame, reader: SparkSession) -> Iterator[DataFrame]:
    """Yield a materialized copy of ``rows`` in the ``reader`` session, and delete it on exit."""
    with temporary_folder(reader) as folder:
        yield _write_and_read(rows, f"{folder}/rows", reader)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return the result along with its aggregate metrics.

    Metrics are computed from the written files. An ``Observation`` would avoid that small job, but it blocks on
    a listener event, which a busy application may drop.
    """
    written_df = materialize(rows)
    return (
        written_df,
        written_df.agg(*(metric.alias(name) for name, metric in metrics.items()))
        .first()
        .asDict(),
    )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result along with its row count."""
    written_df = materialize(rows)
    return written_df, written_df.count()


class Generations:
    """Checkpoints for an iterative job's intermediate tables, retaining only the latest version of each.

    Use it as a context manager, and ``materialize`` the job's result before the context exits.
    """

    def __init__(self) -> None:
        self._copies: dict[str, ExitStack] = {}

    def __enter__(self) -> "Generations":
        return self

    def __exit__(self, *_) -> None:
        while self._copies:
            self._copies.popitem()[1].close()

    def advance(self, name: str, rows: DataFrame) -> DataFrame:
        """Write the next version of table ``name``, then delete the previous one, which ``rows`` may depend on."""
        with ExitStack() as stack:
            written_df = stack.enter_context(temporary_copy(rows, rows.sparkSession))
            self._copies.pop(name, ExitStack()).close()
            self._copies[name] = stack.pop_all()
        return written_df
