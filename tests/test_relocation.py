"""Venue suggestions find an available venue regardless of how many others are booked."""

import random
from datetime import datetime, timedelta

from quadrangle.plans import scheduling
from tests.support.compare import assert_matches_statement, assert_rows
from tests.support.rows import NOON, event, ticket, make_venue


def test_suggests_smallest_free_venue_and_allows_adjacent_bookings(spark, stage):
    hour = timedelta(hours=1)
    folder = stage(
        venue=[
            make_venue(key, capacity=capacity)
            for key, capacity in enumerate([1, 2, 2, 2, 0, None], start=1)
        ],
        campus_event=[
            event(1),
            event(2, NOON + hour - timedelta(microseconds=1), venue_id=2),
            event(3, NOON - hour, venue_id=3),
            event(4, NOON + hour, venue_id=3),
            event(5, datetime(1, 1, 1), venue_id=6, scheduled_end=datetime(9999, 1, 1)),
            event(6, NOON + 9 * hour, venue_id=6),
            event(7, minutes=0),
        ],
        registration=[
            ticket(key, event_id, 1)
            for key, event_id in enumerate([1, 1, 2, 2, 2, 3, 3])
        ],
    )
    assert_rows(
        scheduling.suggest_free_venues(spark, folder),
        [
            (1, 1, 2, True, False, 3, 2),
            (2, 2, 3, True, False, None, None),
            (5, 6, 0, False, True, 4, 2),
            (6, 6, 0, False, True, 1, 1),
        ],
    )


def test_dense_schedule_with_three_block_levels_matches_reference_sql(spark, stage):
    rng = random.Random(4)
    start_times = (NOON + timedelta(hours=rng.randrange(200)) for _ in range(3_000))
    folder = stage(
        venue=[make_venue(key, capacity=rng.randrange(12)) for key in range(400)],
        campus_event=[
            event(key, start, rng.choice([60, 600, 3_000]), venue_id=rng.randrange(400))
            for key, start in enumerate(start_times)
        ],
        registration=[ticket(key, rng.randrange(3_000), 1) for key in range(15_000)],
    )
    assert_matches_statement(
        scheduling.suggest_free_venues(spark, folder), "suggest_free_venues", folder
    )
