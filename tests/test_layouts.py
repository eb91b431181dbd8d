"""Bucketing, clustering and Bloom filters reduce shuffle and scan volume without changing results."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quadrangle import StagedTables, Warehouse
from quadrangle.operators.bloom import apply_bloom_filter, split_by_bloom_filter
from quadrangle.plans import integrity, layouts, reports, tickets
from quadrangle.plans.layouts.by_event import ClusteredTickets
from quadrangle.plans.layouts.by_student import StudentBuckets
from quadrangle.sources.warehouse import ROWS_PER_RANGE_SETTING
from tests.support.compare import assert_rows
from tests.support.metrics import collect_plan_metrics
from tests.support.rows import make_feedback, line, ticket


@pytest.fixture(autouse=True)
def without_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_bucketed_profile_shuffles_only_for_event_join(
    spark, messy, target, warehouse, capsys
):
    layouts.bucketed_student_profile(spark, messy, target, buckets=5)
    # Use a different database to simulate a session whose catalog has no bucketing metadata.
    profile_df = StudentBuckets(Warehouse(spark, target, "rebucketed")).profile(
        StagedTables(spark, messy)["campus_event"]
    )
    profile_df.explain()
    plan = capsys.readouterr().out
    assert (
        re.findall(r"Exchange \w+\((\w+)", plan) == ["event_id", "event_id"]
        and plan.count("Bucketed: true") == 3
    )
    assert_rows(profile_df, reports.student_profile(spark, messy))

    profile_df.filter("student_id = 1").explain()
    assert capsys.readouterr().out.count("SelectedBucketsCount: 1 out of 5") == 3
    buckets = [
        pq.ParquetFile(file).read()
        for file in Path(target, "by_student/registration").rglob("*.parquet")
    ]
    assert len(buckets) == 5 and all(
        bucket.equals(bucket.sort_by("student_id")) for bucket in buckets
    )


def test_hot_student_keys_and_guests_go_to_overflow(spark, messy, warehouse):
    staged = StagedTables(spark, messy)
    layout = StudentBuckets(warehouse)
    layout.write(staged, busy_above=25)
    bucketed_df = layout.bucketed("registration")
    overflow_df = layout.overflow("registration")
    assert (
        0
        < bucketed_df.groupBy("student_id").count().groupBy().max("count").first()[0]
        <= 25
    )
    assert not layout.overflow("student").isEmpty()
    assert_rows(bucketed_df.union(overflow_df), staged["registration"])
    assert_rows(
        layout.profile(staged["campus_event"]), reports.student_profile(spark, messy)
    )


def test_clustered_event_lookup_scans_small_fraction_of_bytes(
    spark, stage, target, configure
):
    configure({ROWS_PER_RANGE_SETTING: "10000"})
    rng = random.Random(2)
    event_ids = [
        rng.choice([7, rng.randrange(900), rng.randrange(900), None])
        for _ in range(60_000)
    ]
    folder = stage(
        registration=[
            ticket(key, event_id, rng.randrange(10**6))
            for key, event_id in enumerate(event_ids)
        ]
    )
    report_df = layouts.cluster_tickets_by_event(
        spark, folder, target, rows_per_group=500
    )
    costs = {row.event_id: row for row in report_df.collect()}
    layout = ClusteredTickets(Warehouse(spark, target))
    assert costs.keys() == set(event_ids) - {None} and costs[7].files > 1

    footers = [
        pq.read_metadata(file)
        for file in Path(target, "by_event/registration").rglob("*.parquet")
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    id_ranges = [
        (group, stats.min, stats.max)
        for group in row_groups
        if (stats := group.column(1).statistics).has_min_max
    ]
    for event_id, cost in costs.items():
        scanned = [
            group for group, min_id, max_id in id_ranges if min_id <= event_id <= max_id
        ]
        byte_share = sum(group.total_byte_size for group in scanned) / sum(
            group.total_byte_size for group in row_groups
        )
        assert (cost.row_groups, cost.rows_read) == (
            len(scanned),
            sum(group.num_rows for group in scanned),
        )
        assert cost.byte_share == pytest.approx(byte_share, abs=0.005) and (
            byte_share < 0.02 or event_id == 7
        )

    for event_id in (450, 7, -1, None):
        assert_rows(
            layout.tickets_of(event_id),
            tickets.filter_by_event(spark, folder, event_id=event_id),
        )
    assert collect_plan_metrics(layout.tickets_of(450), "Scan parquet", "numFiles") == [
        costs[450].files
    ]
    assert collect_plan_metrics(
        layout.tickets_of(450), "Scan parquet", "numOutputRows"
    ) == [costs[450].rows_read]
    layout.define_total_registrations()
    total_df = spark.sql("SELECT fn_TotalRegistrations(450)")
    assert collect_plan_metrics(total_df, "Scan parquet", "numOutputRows") == [
        costs[450].rows_read
    ]
    assert total_df.first()[0] == costs[450].tickets == event_ids.count(450)


@pytest.mark.parametrize(
    ("max_bytes", "most_false_hits"), [(1 << 20, 500), (640, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, max_bytes, most_false_hits
):
    monkeypatch.setattr("quadrangle.operators.bloom.MAX_BYTES", max_bytes)
    df = spark.range(100_000).selectExpr("id", "nullif(string(id % 7), '0') AS part")
    keys_df = df.filter("id % 20 = 0").selectExpr("int(id) AS id", "part")
    candidates_df, excluded_df = split_by_bloom_filter(df, keys_df, ["id", "part"])
    assert (
        candidates_df.columns == excluded_df.columns == df.columns
        and candidates_df.filter("id % 20 = 0").count() == 5_000
    )
    assert (
        100_000 - excluded_df.count()
        == candidates_df.count()
        <= 5_000 + most_false_hits
    )
    assert apply_bloom_filter(df, keys_df.limit(0), ["id"]).isEmpty()


def test_key_check_shuffle_scales_with_feed_size(spark, stage):
    stored_rows = [
        make_feedback(key, key % 100, key // 100, 5) for key in range(100_000)
    ]
    intake_lines = [
        line(i, 1, "feedback", event_id=i % 100, student_id=4 * i) for i in range(500)
    ]
    conflicts_df = integrity.check_offered_keys(
        spark, stage(feedback=stored_rows, intake_line=intake_lines * 2)
    )
    assert (
        sum(collect_plan_metrics(conflicts_df, "Exchange", "shuffleRecordsWritten"))
        < 1_200
    )
    assert_rows(conflicts_df, [("feedback", i % 100, 4 * i, 1, 1) for i in range(250)])
