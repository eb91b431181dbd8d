"""Test the event ranking, student profile and computed columns against hand-calculated results."""

from datetime import datetime

from pyspark.sql import functions as F

from quadrangle import StagedTables
from quadrangle.plans import reports
from quadrangle.plans.facts import count_tickets
from quadrangle.plans.reports.computed import with_duration, with_total_registrations
from quadrangle.plans.tickets.listings import filter_by_event, get_event_tickets
from tests.support.compare import assert_rows
from tests.support.metrics import collect_plan_metrics
from tests.support.rows import event, make_feedback, parents, ticket


def ratings(ratings_by_event: dict[int, list[int | None]]) -> list[dict]:
    pairs = [
        (event_id, rating)
        for event_id, values in ratings_by_event.items()
        for rating in values
    ]
    return [
        make_feedback(i, event_id, i, rating)
        for i, (event_id, rating) in enumerate(pairs)
    ]


def test_ranking_truncates_averages_and_leaves_gaps_after_ties(spark, stage):
    ratings_by_event = {
        1: [5],
        2: [5] * 9 + [4],
        3: [4, 4],
        4: [3, 4],
        5: [-1, 0],
        6: [None],
        99: [5],
    }
    ranking_df = reports.event_ranking(
        spark, stage(**parents(events=7), feedback=ratings(ratings_by_event))
    )
    assert_rows(
        ranking_df.select("Event_id", "AverageRating", "TotalFeedbacks", "RateRank"),
        [
            (1, 5, 1, 1),
            (2, 4, 10, 2),
            (3, 4, 2, 2),
            (4, 3, 2, 4),
            (5, 0, 2, 5),
            (6, None, 1, 6),
        ],
    )


def test_ranking_orders_averages_across_full_int_range(spark, stage):
    ratings_by_event = {
        1: [2**31 - 1] * 2,
        2: [65536],
        3: [65535],
        4: [65535],
        5: [-1],
        6: [-(2**31)],
        7: [None],
    }
    ranking_df = reports.event_ranking(
        spark, stage(**parents(events=7), feedback=ratings(ratings_by_event))
    )
    assert dict(ranking_df.select("Event_id", "RateRank").collect()) == {
        1: 1,
        2: 2,
        3: 3,
        4: 3,
        5: 5,
        6: 6,
        7: 7,
    }


def test_ranking_orders_averages_at_rating_scale_and_band_boundaries(spark, stage):
    averages_desc = [
        131_072,
        131_071,
        65_536,
        7,
        6,
        6,
        5,
        1,
        0,
        0,
        -1,
        -65_536,
        -65_537,
    ]
    ratings_by_event = {
        event_id: [average] for event_id, average in enumerate(averages_desc, start=1)
    }
    ranking_df = reports.event_ranking(
        spark,
        stage(
            **parents(events=len(ratings_by_event)), feedback=ratings(ratings_by_event)
        ),
    )
    expected = [
        (average, averages_desc.index(average) + 1) for average in averages_desc
    ]
    assert_rows(ranking_df.select("AverageRating", "RateRank"), expected)


def test_republishing_replaces_views_and_sql_function(spark, stage):
    for n in (1, 2):
        folder = stage(
            **parents(events=n, students=n),
            registration=[ticket(i, 1, None) for i in range(n)]
            + [ticket(9, None, None)],
            feedback=ratings({i + 1: [3] for i in range(n)}),
        )
        for publish in (
            reports.event_ranking,
            reports.student_profile,
            reports.total_registrations_function,
        ):
            publish(spark, folder)
        assert (
            spark.table("event_ranking").count()
            == spark.table("student_profile").count()
            == n
        )
        query = "SELECT fn_TotalRegistrations(1), fn_TotalRegistrations(77), fn_TotalRegistrations(NULL)"
        assert tuple(spark.sql(query).first()) == (n, 0, 0)


def test_profile_null_pads_students_without_tickets_and_excludes_guests(spark, stage):
    folder = stage(
        **parents(events=2, students=3),
        registration=[
            ticket(1, 1, 1),
            ticket(2, 1, 1, ticket_status="Cancelled"),
            ticket(3, 1, None),
            ticket(4, 99, 2),
        ],
        feedback=[
            make_feedback(1, 1, 1, 5),
            make_feedback(2, 99, 2, 4),
            make_feedback(3, 2, 3, 3),
        ],
    )
    profile_df = reports.student_profile(spark, folder)
    assert_rows(
        profile_df.select("student_id", "registration_id", "event_id", "feedback_id"),
        [(1, 1, 1, 1), (1, 2, 1, 1), (2, 4, None, None), (3, None, None, None)],
    )
    assert profile_df.filter("student_id = 3").first()[5:] == (None,) * 14


def test_duration_counts_wall_clock_minute_boundaries(spark, stage):
    events = [
        event(1, datetime(2025, 1, 1, 10, 0, 59), minutes=1 / 60),
        event(2, datetime(2025, 1, 1, 10), minutes=59 / 60),
        event(3, datetime(2023, 3, 12, 1, 30)),
        event(4, datetime(2023, 11, 5, 0, 30), minutes=120),
        event(5, minutes=-90),
        event(6, scheduled_end=None),
    ]
    durations_df = reports.event_durations(spark, stage(campus_event=events))
    expected = {1: 1, 2: 0, 3: 60, 4: 120, 5: -90, 6: None}
    assert (
        dict(durations_df.select("event_id", "duration_minutes").collect()) == expected
    )


def test_adding_computed_columns_is_idempotent(spark, messy):
    computed_df = reports.event_computed_columns(spark, messy)
    counts_df = count_tickets(StagedTables(spark, messy)["registration"])
    recomputed_df = with_total_registrations(with_duration(computed_df), counts_df)
    assert recomputed_df.dtypes == computed_df.dtypes
    assert_rows(recomputed_df, computed_df)


def test_filters_tickets_by_event(spark, stage):
    folder = stage(
        registration=[
            ticket(1, 5, 1),
            ticket(2, 5, None),
            ticket(3, 6, 1),
            ticket(4, None, 1),
        ]
    )
    assert_rows(
        filter_by_event(spark, folder, event_id=6).select("registration_id"), [(3,)]
    )
    assert_rows(filter_by_event(spark, folder).select("registration_id"), [(1,), (2,)])
    assert get_event_tickets(
        StagedTables(spark, folder)["registration"], None
    ).isEmpty()
    assert filter_by_event(spark, folder, event_id=None).isEmpty()


def test_job_accepts_dict_of_dataframes(spark):
    tables = {
        "campus_event": spark.range(3).toDF("event_id"),
        "registration": spark.range(5).select((F.col("id") % 2).alias("event_id")),
    }
    assert_rows(reports.event_ticket_totals(spark, tables), [(0, 3), (1, 2), (2, 0)])


def test_profile_shuffles_tickets_only_by_event_and_by_student(spark, stage, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tickets = [ticket(key, key % 251 + 1, key % 20 + 1) for key in range(3_000)]
    pairs = [(event_id, 1) for event_id in (1, *range(1, 221), 251)] + [
        (2, 2),
        (2, 2),
        (3, 3),
        (251, 11),
    ]
    feedback = [make_feedback(key, *pair, 4) for key, pair in enumerate(pairs)]
    profile_df = reports.student_profile(
        spark, stage(**parents(250, 21), registration=tickets, feedback=feedback)
    )
    assert (
        sum(
            n >= len(tickets)
            for n in collect_plan_metrics(
                profile_df, "Exchange", "shuffleRecordsWritten"
            )
        )
        == 2
    )

    expected = [(21, None, None)]
    for row in tickets:
        feedback_ids = [
            key
            for key, pair in enumerate(pairs)
            if pair == (row["event_id"], row["student_id"]) and pair[0] <= 250
        ]
        expected += [
            (row["student_id"], row["registration_id"], key)
            for key in feedback_ids or [None]
        ]
    assert_rows(
        profile_df.select("student_id", "registration_id", "feedback_id"), expected
    )
