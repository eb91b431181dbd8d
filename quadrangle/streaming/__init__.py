"""Structured Streaming jobs over the staging directories.

Each job processes new files, updates its tables under ``target`` and returns the current result.
Rerunning it with the same ``target`` resumes from its checkpoint with exactly-once semantics.
Results are independent of arrival order.
"""

from quadrangle.streaming.intake import (
    stream_intake_hourly,
    stream_one_feedback,
    stream_registration_intake,
)
from quadrangle.streaming.journeys import (
    stream_student_sessions,
    stream_ticket_feedback,
)
from quadrangle.streaming.totals import (
    stream_event_ranking,
    stream_sold_out_events,
    stream_total_registrations,
)

__all__ = [
    "stream_event_ranking",
    "stream_intake_hourly",
    "stream_one_feedback",
    "stream_registration_intake",
    "stream_sold_out_events",
    "stream_student_sessions",
    "stream_ticket_feedback",
    "stream_total_registrations",
]
