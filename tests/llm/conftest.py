import random

import pytest


@pytest.fixture
def rng() -> random.Random:
    return random.Random(11)


@pytest.fixture(scope="session")
def corpus(request, data_root) -> str:
    """Return the directory of sample tables that the queries run against."""
    return str(data_root / (request.config.getoption("tables") or ["sf0.01"])[-1])


@pytest.fixture(scope="module", autouse=True)
def forget_cached_tables(spark):
    """Clear the cache after each module, since Spark compares every new plan with each cached plan."""
    yield
    spark.catalog.clearCache()
