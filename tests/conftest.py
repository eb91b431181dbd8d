import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from quadrangle import Warehouse, build_session
from tests.support.messy import generate_messy_tables, generate_revised_snapshot
from tests.support.metrics import collect_plan_metrics
from tests.support.rows import to_next_snapshot, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="folder under TEST_DATA_DIR on which to compare the jobs with their SQL (default: sf0.001)",
    )
    parser.addoption(
        "--messy-seed",
        type=int,
        default=1,
        help="compare the jobs with their SQL on other messy rows",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
            # Thousands of tiny queries run faster with the optimizing JIT compiler disabled.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(request, tmp_path_factory) -> str:
    """Return a directory of small staging tables with many edge-case rows."""
    tables = generate_messy_tables(request.config.getoption("messy_seed"))
    return write_tables(
        tmp_path_factory.mktemp("messy"),
        **tables,
        **to_next_snapshot(generate_revised_snapshot(tables))
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return a directory of empty staging tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stage(tmp_path_factory):
    """Return a function that writes the given tables to a new staging directory, leaving the others empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("staged"), **tables)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def warehouse(spark, target) -> Warehouse:
    return Warehouse(spark, target)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small inputs span all shuffle partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def shuffles(configure, monkeypatch) -> list[int]:
    """Record the row count of every shuffle in each Parquet write, with broadcasts limited to 20 keys."""
    shuffle_row_counts = []
    original_parquet = DataFrameWriter.parquet

    def write_with_metrics(writer, *args, **kwargs) -> None:
        shuffle_row_counts.extend(
            collect_plan_metrics(writer._df, "Exchange", "shuffleRecordsWritten")
        )
        original_parquet(writer, *args, **kwargs)

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("quadrangle.operators.joins.BROADCAST_ROWS", 20)
    monkeypatch.setattr("quadrangle.plans.loading.full_load.LARGE_PARENT_ROWS", 20)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_metrics)
    return shuffle_row_counts
