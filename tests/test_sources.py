"""Versioned tables, scratch storage, and file import and export."""

from datetime import datetime
from itertools import cycle, product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from quadrangle import StagedTables, Warehouse
from quadrangle.plans import loading
from quadrangle.plans.loading.exchange import import_csv
from quadrangle.sources.folders import shared_folder
from quadrangle.sources.scratch import Generations, materialize_with_count
from quadrangle.sources.versioned import VersionedTable
from quadrangle.sources.warehouse import Change
from tests.support.compare import assert_rows
from tests.support.faults import Stopped, stopping_at
from tests.support.rows import event, student


def ids(table: VersionedTable) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_read_returns_latest_overwrite_and_subsequent_appends(spark, target):
    table = VersionedTable(spark, target)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    table.append(spark.range(5, 6), "monday")
    assert ids(table) == [0, 1, 5]
    assert table.appends("monday") and not table.appends("day")

    table.replace(table.read().selectExpr("id * 10 AS id"))
    assert ids(table) == [0, 10, 50]
    assert [Path(folder).is_dir() for folder in table.superseded_folders()] == [
        True,
        True,
    ]


def test_uncommitted_writes_are_not_visible(spark, target):
    table = VersionedTable(spark, target)
    table.replace(spark.range(1))
    table.stage(spark.range(7, 8), "replace")
    table.stage(spark.range(7, 8), "append-late")
    assert ids(table) == [0] and not table.appends("late")
    table.append(spark.range(7, 8), "late")
    assert ids(table) == [0, 7]


def test_multi_table_transaction_is_atomic_when_interrupted(spark, stage, warehouse):
    staged = StagedTables(spark, stage(student=[student(1)], campus_event=[event(1)]))
    warehouse.replace("student", staged["student"].filter("false"))
    transaction = Change(warehouse)
    for name in ("student", "campus_event"):
        transaction.load(name, staged[name])
    assert (transaction["student"].count(), warehouse["student"].count()) == (1, 0)
    assert "campus_event" not in warehouse
    with stopping_at("student", after_commit=True), pytest.raises(Stopped):
        transaction.commit()
    assert (warehouse["student"].count(), warehouse["campus_event"].count()) == (1, 1)


def test_expire_deletes_only_superseded_folders_from_current_run(
    spark, target, monkeypatch
):
    table = VersionedTable(spark, target)
    table.replace(spark.range(1))
    monkeypatch.setattr("quadrangle.sources.folders._own_folders", set())
    table.replace(spark.range(2))
    table.replace(spark.range(3))
    previous_run_folder, current_run_folder = table.superseded_folders()
    assert table.expire() == [previous_run_folder] and ids(table) == [0, 1, 2]
    assert Path(previous_run_folder).is_dir() and not Path(current_run_folder).exists()


def test_iterative_job_retains_only_latest_scratch_table_version(spark):
    def input_file_exists(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    with Generations() as scratch:
        first_df = scratch.advance("state", spark.range(3))
        second_df = scratch.advance("state", first_df.selectExpr("id + 1 AS id"))
        assert (input_file_exists(first_df), input_file_exists(second_df)) == (
            False,
            True,
        )
        assert_rows(second_df, [(1,), (2,), (3,)])
    assert not input_file_exists(second_df)


def test_registered_table_reflects_writes_when_database_is_omitted(
    spark, stage, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "dean's office", database="deanery")
    students_df = StagedTables(spark, stage(student=[student(1)]))["student"]
    warehouse.replace("student", students_df)
    table_name = warehouse.register("student")
    warehouse = Warehouse(spark, warehouse.root)
    assert warehouse.database == "deanery"
    warehouse.append("student", students_df)
    assert spark.table(table_name).count() == 2
    warehouse.replace("student", students_df.filter("false"))
    assert spark.table(table_name).count() == 0


def test_database_can_be_repointed_to_another_warehouse(spark, stage, tmp_path):
    for student_id in (1, 2):
        warehouse = Warehouse(spark, tmp_path / str(student_id), database="moved")
        warehouse.replace(
            "student",
            StagedTables(spark, stage(student=[student(student_id)]))["student"],
        )
        assert_rows(
            spark.table(warehouse.register("student")).select("student_id"),
            [(student_id,)],
        )
    assert Warehouse(spark, tmp_path / "1")["student"].count() == 1


def test_scratch_tables_are_written_to_shared_folder(spark):
    materialized_df, n_rows = materialize_with_count(spark.range(3))
    assert n_rows == 3
    assert all(
        shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_default_and_explicit_warehouse_roots_normalize_to_same_path(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "quadrangle.sources.folders.shared_folder", lambda _: str(tmp_path)
    )
    root = Warehouse(spark).root
    assert Warehouse(spark, root).root == root


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_csv_round_trip_preserves_special_characters_and_edge_values(spark, stage):
    special_chars = "a,\"\\\r\n\t #'\x00﻿🎈"
    strings = [
        "".join(chars)
        for length in range(4)
        for chars in product(special_chars, repeat=length)
    ]
    strings += [None, "NULL", "x" * 2_000_000]
    timestamps = [
        None,
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(1582, 10, 10),
        datetime.min,
        datetime.max,
    ]
    events = [
        event(event_id, title=title, description=description, scheduled_end=end)
        for event_id, (title, description, end) in enumerate(
            zip(strings, reversed(strings), cycle(timestamps))
        )
    ]
    folder = stage(campus_event=events)
    assert_rows(
        loading.load_events_from_files(spark, folder),
        StagedTables(spark, folder)["campus_event"],
    )


def test_malformed_csv_records_are_quarantined(warehouse, tmp_path):
    # The last three records are intentionally malformed.
    malformed = ["2,Loft,Quay,many", "3,Shed", "4,Barn,Quay,5,extra"]
    (tmp_path / "venues.csv").write_text(
        "\n".join(["venue_id,name,location,capacity", '1,"",,9', *malformed])
    )
    assert_rows(
        import_csv(warehouse, "venue", str(tmp_path / "venues.csv")), [(1, "", None, 9)]
    )
    assert (
        sorted(row.reason.strip() for row in warehouse.quarantine("venue").collect())
        == malformed
    )


def test_export_is_partitioned_by_year_and_overwrites_previous_export(
    spark, stage, target
):
    loading.export_student_profiles(
        spark, stage(student=[student(1, year=1999)]), target
    )
    counts_df = loading.export_student_profiles(
        spark, stage(student=[student(1), student(2, year=None)]), target
    )
    assert_rows(counts_df, [(2026, 1, 1, 0, 0), (None, 1, 1, 0, 0)])
    exported_df = spark.read.parquet(f"{target}/student_profile_export")
    assert (len(exported_df.columns), exported_df.count()) == (19, 2)
    partition_dirs = {Path(file).parent.name for file in exported_df.inputFiles()}
    assert partition_dirs == {"year=2026", "year=__HIVE_DEFAULT_PARTITION__"}
