"""Tests that sketches and samples stay within their stated error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from statistics import mean

import pytest

from quadrangle import StagedTables
from quadrangle.plans import estimates
from quadrangle.plans.surveys import survey_invitation_sample
from quadrangle.statements import load_sql
from tests.support.compare import assert_rows, collect_sorted_rows, run_sql


@pytest.fixture(params=["sf0.01", "messy", "empty"])
def folder(request, data_root, messy, empty) -> str:
    return {"messy": messy, "empty": empty}.get(
        request.param, str(data_root / request.param)
    )


def collect_by_key(result) -> dict:
    return {key: values for key, *values in collect_sorted_rows(result)}


def test_organizer_reach(spark, folder):
    query = f"""
        SELECT organizer_id, count(*), count(DISTINCT coalesce(student_id::VARCHAR, address))
        FROM ({load_sql("classified_tickets")}) JOIN campus_event USING (event_id)
        WHERE organizer_id IS NOT NULL GROUP BY ALL
    """
    exact = collect_by_key(run_sql(folder, query))
    estimated = collect_by_key(estimates.approx_organizer_reach(spark, folder))
    assert estimated == {
        key: [n, pytest.approx(n_distinct, rel=0.05, abs=2)]
        for key, (n, n_distinct) in exact.items()
    }


def test_rolling_active_students(spark, folder):
    query = """
        WITH days AS (
            SELECT registration_date AS day, count(*) AS n FROM registration
            WHERE student_id IS NOT NULL GROUP BY ALL
        )
        SELECT day, n, count(DISTINCT student_id)
        FROM days JOIN registration ON registration_date BETWEEN day - 29 AND day GROUP BY ALL
    """
    exact = collect_by_key(run_sql(folder, query))
    estimated = collect_by_key(estimates.approx_rolling_active_students(spark, folder))
    assert estimated == {
        day: [n, pytest.approx(n_distinct, rel=0.06, abs=3)]
        for day, (n, n_distinct) in exact.items()
    }


def test_lead_time_quantiles(spark, folder):
    query = """
        SELECT category_id, list_sort(list(days))
        FROM (SELECT *, scheduled_start::DATE - registration_date AS days
              FROM registration JOIN campus_event USING (event_id))
        WHERE category_id IS NOT NULL AND days IS NOT NULL GROUP BY ALL
    """
    exact = dict(collect_sorted_rows(run_sql(folder, query)))
    estimated = collect_by_key(estimates.approx_lead_time_quantiles(spark, folder))
    assert estimated.keys() == exact.keys()
    for category, (n, *quantiles) in estimated.items():
        lead_times = exact[category]
        assert n == len(lead_times) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in lead_times
            assert bisect_right(lead_times, value) >= (probability - 0.005) * n - 1
            assert bisect_left(lead_times, value) <= (probability + 0.005) * n + 1


def test_popular_events(spark, folder):
    exact = dict(collect_sorted_rows(run_sql(folder, load_sql("ticket_counts"))))
    assert_heavy_hitters(
        dict(collect_sorted_rows(estimates.approx_popular_events(spark, folder))), exact
    )


def test_popular_events_when_cardinality_exceeds_sketch_capacity(spark):
    skewed_key = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 = 1 THEN -2 WHEN id % 1200 = 2 THEN -3 ELSE id END"
    tickets = spark.range(240_000).selectExpr(f"{skewed_key} AS event_id")
    estimated = dict(
        collect_sorted_rows(
            estimates.approx_popular_events(spark, {"registration": tickets})
        )
    )
    assert_heavy_hitters(
        estimated, dict(collect_sorted_rows(tickets.groupBy("event_id").count()))
    )


def assert_heavy_hitters(estimated: dict, exact: dict) -> None:
    error_bound = sum(exact.values()) / 1000
    assert {key for key, n in exact.items() if n >= 2 * error_bound} <= estimated.keys()
    assert all(
        exact[key] >= error_bound >= abs(estimate - exact[key])
        for key, estimate in estimated.items()
    )


def test_invitations_are_a_uniform_sample_of_attendees_per_event(spark, folder):
    query = f"""
        SELECT event_id, list(student_id ORDER BY student_id) FROM ({load_sql("attendances")})
        SEMI JOIN student USING (student_id) SEMI JOIN campus_event USING (event_id) GROUP BY ALL
    """
    attendees = dict(collect_sorted_rows(run_sql(folder, query)))
    sampled = {event_id: set() for event_id in attendees}
    relative_ranks = []
    for event_id, student_id, n, weight in collect_sorted_rows(
        survey_invitation_sample(spark, folder)
    ):
        assert (n, weight) == (len(attendees[event_id]), n / min(n, 20))
        assert student_id in attendees[event_id] and student_id not in sampled[event_id]
        sampled[event_id].add(student_id)
        if n > 20:
            relative_ranks.append((attendees[event_id].index(student_id) + 0.5) / n)
    assert all(len(sampled[key]) == min(len(attendees[key]), 20) for key in attendees)
    assert not relative_ranks or abs(mean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(relative_ranks)
    )


def test_invitations_depend_on_the_seed_but_not_on_row_order(spark, messy):
    staged = StagedTables(spark, messy)
    shuffled = {
        name: staged[name].repartition(5)
        for name in ("registration", "student", "campus_event")
    }
    baseline = collect_sorted_rows(
        survey_invitation_sample(spark, messy, sample_size=3, seed=1)
    )
    assert_rows(
        survey_invitation_sample(spark, shuffled, sample_size=3, seed=1), baseline
    )
    assert (
        collect_sorted_rows(
            survey_invitation_sample(spark, messy, sample_size=3, seed=2)
        )
        != baseline
    )
