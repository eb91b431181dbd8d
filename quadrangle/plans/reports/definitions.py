"""Spark SQL definitions for the published reports.

The reports are defined as SQL strings because catalog views require it. DataFrame callers reuse them through
``spark.sql(QUERY, feedback=...)``; the placeholders in braces name each query's input relations.
"""

from quadrangle.functions.times import minutes_between_sql
from quadrangle.model.tables import HIGHEST_RATING, LOWEST_RATING

DURATION_MINUTES = minutes_between_sql("scheduled_start", "scheduled_end")

# DIV truncates toward zero, so a mean rating of 4.9 gives an average_rating of 4.
FEEDBACK_AGGREGATES = """
    SELECT event_id,
           CAST(sum(rating) DIV nullif(count(rating), 0) AS INT) AS average_rating,
           count(*) AS feedbacks
    FROM {feedback}
    WHERE event_id IS NOT NULL
    GROUP BY event_id
"""

_RATED_COLUMNS = """
    e.event_id AS Event_id,
    e.title AS EventName,
    o.organizer_id,
    o.name AS OrganizerName,
    t.average_rating AS AverageRating,
    CAST(t.feedbacks AS INT) AS TotalFeedbacks
"""
_EVENT_ORGANIZER_JOINS = """
    JOIN {campus_event} e ON e.event_id = t.event_id
    JOIN {organizer} o ON o.organizer_id = e.organizer_id
"""
RATED_EVENTS = f"SELECT {_RATED_COLUMNS} FROM {{tallies}} t {_EVENT_ORGANIZER_JOINS}"

_IN_RATING_RANGE = f"BETWEEN {LOWEST_RATING} AND {HIGHEST_RATING}"

# Bands preserve the sort order of the averages. Null and each in-range value get their own band.
# Unvalidated averages can be any int, and map to 65,537 additional bands of at most 65,536 values each.
_RATING_BAND = f"""
    CASE WHEN average_rating {_IN_RATING_RANGE} THEN average_rating
         ELSE shiftright(average_rating, 16) + if(average_rating > {HIGHEST_RATING}, {HIGHEST_RATING + 1}, 0)
    END
"""

# A global RANK() would sort all events in a single task. Instead, ranks are derived from the event counts
# per band, a bounded table that is broadcast. Only events with an out-of-range average are shuffled
# by average, to add the number of higher-ranked events within their band.
# Counting via `feedbacks` rather than count(*) makes every consumer of `tallies` require the same aggregates,
# so the feedback table is scanned only once.
EVENT_RANKING = f"""
    WITH banded AS (SELECT *, {_RATING_BAND} AS band FROM {{tallies}}),
    rated AS (SELECT t.band, t.average_rating, int(t.feedbacks > 0) AS events FROM banded t {_EVENT_ORGANIZER_JOINS}),
    bands AS (
        SELECT band, sum(sum(events)) OVER (ORDER BY band DESC) - sum(events) AS ahead
        FROM rated
        GROUP BY band
    ),
    off_scale AS (
        SELECT average_rating,
               sum(sum(events)) OVER (PARTITION BY band ORDER BY average_rating DESC) - sum(events) AS ahead
        FROM rated
        WHERE average_rating NOT {_IN_RATING_RANGE}
        GROUP BY band, average_rating
    ),
    placed AS (
        SELECT *, 0 AS ahead FROM banded WHERE average_rating IS NULL OR average_rating {_IN_RATING_RANGE}
        UNION ALL
        SELECT t.*, s.ahead
        FROM banded t
        JOIN off_scale s ON s.average_rating <=> t.average_rating
        WHERE t.average_rating NOT {_IN_RATING_RANGE}
    )
    SELECT /*+ BROADCAST(b) */ {_RATED_COLUMNS}, 1 + b.ahead + t.ahead AS RateRank
    FROM placed t {_EVENT_ORGANIZER_JOINS}
    JOIN bands b ON b.band <=> t.band
"""

_PROFILE_EVENTS = f"""
    SELECT event_id, title AS event_title, category_id, organizer_id,
           scheduled_start, scheduled_end, {DURATION_MINUTES} AS duration_minutes
    FROM {{campus_event}}
"""

MAX_LISTED_RATINGS = 200
"""Maximum number of ratings per student to collect into an array."""

# Equivalent to left-joining students to tickets, events and feedback. Ratings are collected into an array per student,
# so one shuffle of the tickets serves both the student and feedback joins. Only the tickets of the few students who
# exceed MAX_LISTED_RATINGS are shuffled again to join their ratings. Spark cannot split a skewed key on the right side
# of a left join, so each one-to-many join is an inner join (splittable on both sides) unioned with the unmatched rows.
# Null-safe equality gives those joins their own shuffles, which skew join splitting requires.
# `tickets` preserves its column names and order so that all of its consumers reuse one shuffle.
STUDENT_PROFILE = f"""
    WITH events AS ({_PROFILE_EVENTS}),
    tickets AS (
        SELECT r.registration_id, r.student_id, r.registration_date, r.ticket_status, r.price, e.*
        FROM {{registration}} r
        LEFT JOIN events e ON e.event_id = r.event_id
        WHERE r.student_id IS NOT NULL
    ),
    ratings AS (
        SELECT * FROM {{feedback}} WHERE student_id IS NOT NULL AND event_id IS NOT NULL
    ),
    students AS (
        SELECT student_id, name AS student_name, email AS student_email, major, year
        FROM {{student}}
    ),
    prolific AS (SELECT student_id FROM ratings GROUP BY student_id HAVING count(*) > {MAX_LISTED_RATINGS}),
    listed AS (SELECT /*+ BROADCAST(p) */ * FROM ratings ANTI JOIN prolific p USING (student_id)),
    unlisted AS (SELECT /*+ BROADCAST(p) */ * FROM ratings SEMI JOIN prolific p USING (student_id)),
    lists AS (
        SELECT student_id, collect_list(struct(event_id, feedback_id, rating, comment)) AS given
        FROM (SELECT * FROM listed DISTRIBUTE BY student_id)
        GROUP BY student_id
    ),
    ordinary AS (
        SELECT s.*, l.given
        FROM lists l
        RIGHT JOIN (SELECT /*+ BROADCAST(p) */ * FROM students ANTI JOIN prolific p USING (student_id)) s
            ON s.student_id = l.student_id
    ),
    of_ordinary AS (
        SELECT s.* EXCEPT (given), t.* EXCEPT (student_id),
               f.feedback_id, f.rating AS feedback_rating, f.comment AS feedback_comment
        FROM ordinary s
        JOIN tickets t ON t.student_id <=> s.student_id
        LATERAL VIEW OUTER inline(filter(s.given, one -> one.event_id = t.event_id)) f
    ),
    of_prolific AS (
        SELECT s.*, t.* EXCEPT (student_id)
        FROM (SELECT /*+ BROADCAST(p) */ * FROM students SEMI JOIN prolific p USING (student_id)) s
        JOIN tickets t ON t.student_id <=> s.student_id
    )
    SELECT * FROM of_ordinary
    UNION ALL
    SELECT t.*, f.feedback_id, f.rating, f.comment
    FROM of_prolific t
    JOIN unlisted f ON f.student_id <=> t.student_id AND f.event_id <=> t.event_id
    UNION ALL
    SELECT t.*, NULL, NULL, NULL
    FROM of_prolific t
    ANTI JOIN (SELECT DISTINCT student_id, event_id FROM unlisted) f
        ON f.student_id <=> t.student_id AND f.event_id <=> t.event_id
    UNION ALL
    SELECT s.*, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
    FROM students s
    ANTI JOIN (SELECT DISTINCT student_id FROM {{registration}}) r ON r.student_id = s.student_id
"""

# Equivalent to STUDENT_PROFILE for tables bucketed by student. Events are joined last so the earlier joins can use
# the bucketing; a ticket with an unknown event then has its feedback nulled out and is deduplicated to one row.
# Feedback uses a range predicate on event_id: an equality would become a second join key and shuffle both sides.
BUCKETED_STUDENT_PROFILE = f"""
    WITH events AS ({_PROFILE_EVENTS}),
    ratings AS (
        SELECT *, row_number() OVER (PARTITION BY student_id, event_id ORDER BY feedback_id) AS nth FROM {{feedback}}
    )
    SELECT /*+ MERGE(r, f) */
           s.student_id, s.name AS student_name, s.email AS student_email, s.major, s.year,
           r.registration_id, r.registration_date, r.ticket_status, r.price, e.*,
           nvl2(e.event_id, f.feedback_id, NULL) AS feedback_id,
           nvl2(e.event_id, f.rating, NULL) AS feedback_rating,
           nvl2(e.event_id, f.comment, NULL) AS feedback_comment
    FROM {{student}} s
    LEFT JOIN {{registration}} r ON r.student_id = s.student_id
    LEFT JOIN ratings f ON f.student_id = s.student_id AND f.event_id >= r.event_id AND f.event_id <= r.event_id
    LEFT JOIN events e ON e.event_id = r.event_id
    WHERE e.event_id IS NOT NULL OR coalesce(f.nth, 1) = 1
"""

# Spark inlines the function and rewrites its subquery as one aggregation and one outer join.
TOTAL_REGISTRATIONS_FUNCTION = """
    (wanted_event_id BIGINT) RETURNS INT
    COMMENT 'The number of tickets of an event, whatever their status; 0 for a null id'
    RETURN SELECT CAST(count(*) AS INT) FROM {registration} WHERE event_id = wanted_event_id
"""
