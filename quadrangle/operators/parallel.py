"""Concurrent submission of independent Spark jobs, so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_THREADS = 32


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Result]) -> list[Result]:
    """Run ``funcs`` in a thread pool under the caller's job group, and return their results in order."""
    with ThreadPoolExecutor(max_workers=_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item of a small collection using ``run_concurrently``."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
