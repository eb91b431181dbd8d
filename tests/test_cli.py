"""Tests that the CLI parses options and passes them to jobs."""

from datetime import date

import pytest

from quadrangle import StagedTables
from quadrangle.cli import build_parser, main
from quadrangle.jobs import JOBS
from tests.support.compare import assert_rows
from tests.support.rows import parents, ticket


def test_every_job_has_a_command_with_help(capsys):
    parser = build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in parser.format_help() and "--output" in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types():
    options = build_parser().parse_args(
        "predict_attendance in --split-date 2025-01-31 --no-retrain".split()
    )
    assert (options.split_date, options.retrain, options.target) == (
        date(2025, 1, 31),
        False,
        None,
    )


def test_job_reads_stored_tables_and_writes_output(
    spark, stage, target, warehouse, tmp_path
):
    staging_dir = stage(
        registration=[ticket(1, 5, 1), ticket(2, 5, 1), ticket(3, 6, 1)]
    )
    warehouse.replace("registration", StagedTables(spark, staging_dir)["registration"])
    main(
        [
            "filter_by_event",
            target,
            "--stored",
            "--event-id",
            "6",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")).select("registration_id"), [(3,)]
    )


def test_streaming_job_processes_available_data_and_prints_result(
    spark, stage, target, capsys
):
    staging_dir = stage(**parents(), registration=[ticket(1, 1, 1)])
    main(
        [
            "stream_total_registrations",
            staging_dir,
            "--target",
            target,
            "--files-per-batch",
            "1",
        ]
    )
    assert "|1|1|" in capsys.readouterr().out.replace(" ", "")
