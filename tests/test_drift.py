"""Tests for loading files with schema drift. The edge-case values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quadrangle.plans import loading
from quadrangle.sources.task_files import task_file_system, to_pyarrow_uri
from tests.support.compare import assert_rows

DAY, ZERO = date(2025, 3, 9), Decimal(0)
FILES = {
    "a.parquet": {
        "PRICE": ["1.005", " n/a", None],
        "Registration_ID": pa.array([1, 2, 3], pa.int32()),
    },
    "b [1] 100%.bin": {
        "PRICE": ["-1.005"],
        "Registration_ID": pa.array([4], pa.int32()),
    },
    "event_id=7/c.parquet": {
        "registration_id": [5, 6, 7],
        "registration_date": [
            datetime(2025, 3, 9, 23, 30),
            datetime(2025, 3, 9, 2, 30),
            None,
        ],
        "ticket_status": pa.array([None, "Odd", "Attended"], pa.string()),
        "price": [Decimal("99999999.994"), Decimal("99999999.995"), None],
        "_metadata": ["extra"] * 3,
    },
    "f.parquet": {
        "registration_id": [8, 9],
        "event_id": [2.0, 2.5],
        "price": [None, [1]],
        "external_name": [5, 6],
    },
    "g.parquet": {"file.name": ["nothing in common"]},
    "_hidden.parquet": {"registration_id": [99]},
}


def unreachable(folder: str):
    raise OSError("only Spark can read this store")


@pytest.mark.parametrize("tasks_reach_files", [True, False])
def test_loads_files_with_added_missing_and_retyped_columns(
    spark, tmp_path, target, warehouse, monkeypatch, tasks_reach_files
):
    if not tasks_reach_files:
        monkeypatch.setattr(
            "quadrangle.sources.file_layouts.task_file_system", unreachable
        )
    (tmp_path / "in/event_id=7").mkdir(parents=True)
    for name, columns in FILES.items():
        pq.write_table(pa.table(columns), tmp_path / "in" / name)

    loaded_df = loading.load_drifted_files(spark, str(tmp_path / "in"), target)
    assert_rows(
        loaded_df.drop("student_id", "external_email"),
        [
            (1, None, None, None, "Pending", Decimal("1.01"), None),
            (2, None, None, None, "Pending", None, "price"),
            (3, None, None, None, "Pending", None, None),
            (4, None, None, None, "Pending", Decimal("-1.01"), None),
            (5, None, None, DAY, None, Decimal("99999999.99"), None),
            (6, None, None, DAY, "Odd", None, "price"),
            (7, None, None, None, "Attended", None, None),
            (8, 2, "5", None, "Pending", None, None),
            (9, None, "6", None, "Pending", None, "event_id"),
            (None, None, None, None, "Pending", ZERO, None),
        ],
    )
    assert_rows(
        warehouse["registration"],
        loaded_df.filter("misfit_column IS NULL").drop("misfit_column"),
    )
    assert_rows(
        warehouse.quarantine("registration").selectExpr(
            "substring_index(source_file, '/', -1)", "reason", "cells"
        ),
        [
            ("a.parquet", "conversion:price", [("price", " n/a")]),
            ("c.parquet", "conversion:price", [("price", "99999999.995")]),
            (
                "f.parquet",
                "conversion:event_id, conversion:price",
                [("event_id", "2.5"), ("price", "[1]")],
            ),
        ],
    )
    first, second, *_ = report = (
        warehouse.files("file_layouts/registration").read().orderBy("layout").collect()
    )
    assert [layout.n_files for layout in report] == [2, 1, 1, 1]
    assert first.retyped_columns == [
        "registration_id int",
        "price string",
    ] and second.added_columns == ["_metadata"]
    assert second.missing_columns == [
        "event_id",
        "student_id",
        "external_name",
        "external_email",
    ]


def test_load_fails_on_unreadable_files_and_ambiguous_columns(
    spark, tmp_path, target, warehouse
):
    (tmp_path / "in").mkdir()
    assert loading.load_drifted_files(
        spark, str(tmp_path / "in"), target, table="venue"
    ).isEmpty()
    pq.write_table(
        pa.table({"name": ["Hall"], "NAME": ["Loft"]}), tmp_path / "in/twice.parquet"
    )
    with pytest.raises(Exception, match="`?name`?"):
        loading.load_drifted_files(spark, str(tmp_path / "in"), target, table="venue")
    (tmp_path / "in/notes.txt").write_text("not a table at all")
    with pytest.raises(Exception, match="notes.txt is no Parquet file"):
        loading.load_drifted_files(spark, str(tmp_path / "in"), target, table="venue")
    assert warehouse["venue"].isEmpty()


def test_converts_hadoop_paths_to_pyarrow_uris():
    assert (
        to_pyarrow_uri("s3a://bucket/dean's office") == "s3://bucket/dean%27s%20office"
    )
    assert to_pyarrow_uri("hdfs://host:8020/data") == "hdfs://host:8020/data"
    assert task_file_system("file:/a b")[1] == "/a b"
    with pytest.raises(OSError, match="cannot reach other://store"):
        task_file_system("other://store/data")
