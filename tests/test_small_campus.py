"""End-to-end test: load one term of data for a small campus and check reports against hand-calculated results."""

from collections import Counter

from quadrangle.plans.loading import load_dataset
from tests.support.compare import assert_rows
from tests.support.rows import event, make_feedback, make_organizer, parents, ticket

GUEST = None

# Event ID -> (organizer ID, duration in minutes, ticket holder IDs, ratings by student ID).
TERM_EVENTS = {
    1: (1, 120, [1, 7, 12, 15], {1: 5, 7: 4, 12: 5, 15: 4}),
    2: (3, 180, [2, 5, 10, GUEST, GUEST], {2: 5, 5: 4, 10: 5}),
    3: (5, 120, [3, 8, 13, 14], {3: 5, 8: 4, 13: 5, 14: 4}),
    4: (2, 360, [1, 6, 11], {}),
    5: (1, 120, [7, 12, 1], {7: 4, 12: 5, 1: 5}),
    6: (8, 120, [4, 9, 14], {4: 3, 9: 4, 14: 5}),
    7: (8, 240, [2, 10], {}),
    8: (6, 360, [5, GUEST], {}),
    9: (6, 120, [11, 3, GUEST], {}),
    10: (7, 1440, [1, 7, 12, 15], {}),
    11: (4, 120, [15], {}),
    12: (3, 240, [2, 6], {}),
    13: (5, 180, [], {}),
    14: (2, 120, [], {9: 5}),
    15: (10, 420, [], {}),
}


def test_published_reports_match_expected_results(spark, stage, target):
    registrations = [
        (key, student_id)
        for key, (_, _, holders, _) in TERM_EVENTS.items()
        for student_id in holders
    ]
    ratings = [
        (key, *rating)
        for key, (*_, event_ratings) in TERM_EVENTS.items()
        for rating in event_ratings.items()
    ]
    tables = parents(students=15) | {
        "organizer": [make_organizer(key) for key in range(1, 11)],
        "campus_event": [
            event(key, organizer_id=row[0], minutes=row[1])
            for key, row in TERM_EVENTS.items()
        ],
        "registration": [ticket(i, *pair) for i, pair in enumerate(registrations, 1)],
        "feedback": [make_feedback(i, *rating) for i, rating in enumerate(ratings, 1)],
    }
    summary_df = load_dataset(spark, stage(**tables), target, database="term")
    assert summary_df.filter("loaded_rows <> offered_rows").isEmpty()

    assert_rows(
        spark.sql(
            "SELECT Event_id, AverageRating, TotalFeedbacks, RateRank FROM term.event_ranking"
        ),
        [
            (14, 5, 1, 1),
            (1, 4, 4, 2),
            (2, 4, 3, 2),
            (3, 4, 4, 2),
            (5, 4, 3, 2),
            (6, 4, 3, 2),
        ],
    )
    assert_rows(
        spark.sql(
            "SELECT event_id, duration_minutes, total_registrations FROM term.event"
        ),
        [
            (key, minutes, len(holders))
            for key, (_, minutes, holders, _) in TERM_EVENTS.items()
        ],
    )
    assert spark.sql("SELECT term.fn_TotalRegistrations(2)").first()[0] == 5

    profile_rows = spark.table("term.student_profile").collect()
    rows_per_student = Counter(row.student_id for row in profile_rows)
    assert [rows_per_student[key] for key in range(1, 16)] == [
        4,
        3,
        2,
        1,
        2,
        2,
        3,
        1,
        1,
        2,
        2,
        3,
        1,
        2,
        3,
    ]
    assert sum(row.feedback_id is not None for row in profile_rows) == 17
