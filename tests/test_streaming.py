"""Streaming jobs produce the same result regardless of micro-batch boundaries and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from quadrangle import streaming
from quadrangle.sources.versioned import VersionedTable
from quadrangle.streaming.runner import TriggerConfig
from quadrangle.streaming.sinks import AppendOnceTable, UpsertTable
from tests.support.compare import assert_matches_statement, assert_rows
from tests.support.faults import stopping_at
from tests.support.messy import generate_messy_tables
from tests.support.rows import NOON, add_file, make_feedback, line, parents, write_file

# (job name, streaming source table, first sink table written by each micro-batch)
STREAMS = [
    ("stream_total_registrations", "registration", "totals"),
    ("stream_sold_out_events", "registration", "daily_tickets"),
    ("stream_event_ranking", "feedback", "tallies"),
    ("stream_registration_intake", "intake_line", "tickets"),
    ("stream_one_feedback", "intake_line", "ratings"),
    ("stream_intake_hourly", "intake_line", "hours"),
    ("stream_student_sessions", "intake_line", "half_hours"),
    ("stream_ticket_feedback", "intake_line", "pairs"),
]


@pytest.mark.parametrize(("name", "streamed", "sink"), STREAMS)
def test_stream_is_exactly_once_when_interrupted_after_commit(
    spark, stage, target, configure, name, streamed, sink
):
    configure({"spark.sql.shuffle.partitions": "2"})
    job = getattr(streaming, name)
    tables = generate_messy_tables()
    rows = random.Random(3).sample(tables[streamed], len(tables[streamed]))
    folder = stage(**tables | {streamed: rows[0::3]})
    job(spark, folder, target)

    add_file(folder, streamed, rows[1::3])
    with stopping_at(sink, after_commit=True), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job(spark, folder, target)

    add_file(folder, streamed, rows[2::3])
    assert_matches_statement(job(spark, folder, target), name, folder)


def test_late_arriving_record_merges_two_sessions(spark, stage, target):
    def make_line_at(line_id: int, **offset) -> dict:
        return line(line_id, 1, "registration", submitted_at=NOON + timedelta(**offset))

    folder = stage(intake_line=[make_line_at(1), make_line_at(2, minutes=60)])
    add_file(folder, "intake_line", [make_line_at(3, minutes=90, microseconds=1)])
    sessions_df = streaming.stream_student_sessions(
        spark, folder, target, pace=TriggerConfig(files_per_batch=1)
    )
    assert_rows(sessions_df.select("n_lines"), [(1,), (1,), (1,)])
    add_file(folder, "intake_line", [make_line_at(4, minutes=30), make_line_at(1)])
    assert (
        streaming.stream_student_sessions(
            spark, folder, target, pace=TriggerConfig(read_only=True)
        ).count()
        == 3
    )
    assert_rows(
        streaming.stream_student_sessions(spark, folder, target).select("n_lines"),
        [(3,), (1,)],
    )


def test_running_stream_ingests_new_file_with_old_modification_time(
    spark, stage, target, tmp_path
):
    folder = stage(**parents(), feedback=[make_feedback(1, 1, 1, 5)])
    spark.catalog.dropTempView("live_event_ranking")

    def wait_for_average(expected: int) -> None:
        query = f"SELECT 1 FROM live_event_ranking WHERE AverageRating = {expected}"
        deadline = time.monotonic() + 120
        while (
            not spark.catalog.tableExists("live_event_ranking")
            or spark.sql(query).isEmpty()
        ):
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            streaming.stream_event_ranking,
            spark,
            folder,
            target,
            pace=TriggerConfig(every="1 second"),
        )
        try:
            wait_for_average(5)
            old_file = tmp_path / "old.parquet"
            write_file(old_file, "feedback", [make_feedback(2, 1, 2, 1)])
            os.utime(old_file, (1e9, 1e9))
            os.link(old_file, f"{folder}/feedback.parquet/old.parquet")
            wait_for_average(3)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows(future.result().select("TotalFeedbacks"), [(2,)])


def test_upsert_preserves_latest_values_after_compaction(spark, target):
    def make_batch(batch_id: int):
        return spark.range(batch_id, batch_id + 2).selectExpr(
            "id", f"{batch_id} AS version"
        )

    table = UpsertTable(
        VersionedTable(spark, target), make_batch(0).schema, ["id"], compact_after=2
    )
    assert table.read().isEmpty()
    for batch_id in range(4):
        table.upsert(make_batch(batch_id))
    assert len(table.files.current_writes()) == 2
    assert_rows(table.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)])


def test_micro_batch_appends_are_idempotent_and_keep_folder_count_bounded(
    spark, target
):
    def make_batch(batch_id: int):
        return spark.range(batch_id, batch_id + 1, numPartitions=1).selectExpr(
            "id", "id % 2 AS side"
        )

    table = AppendOnceTable(
        VersionedTable(spark, target), make_batch(0).schema, ["side"], compact_after=8
    )
    for batch_id in range(50):
        table.append(make_batch(batch_id), batch_id)
        table.append(make_batch(batch_id), batch_id)
        assert len(table.files.current_writes()) <= 8 and len(os.listdir(target)) <= 16
    assert_rows(table.read(), [(batch_id, batch_id % 2) for batch_id in range(50)])
