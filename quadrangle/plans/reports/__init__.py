"""Reports for event rankings, student profiles and computed event columns."""

from quadrangle.plans.reports.computed import (
    event_computed_columns,
    event_durations,
    event_list,
    event_popularity_ranking,
    event_ticket_totals,
    events_without_tickets,
    ticket_counts,
    total_registrations_function,
)
from quadrangle.plans.reports.profile import (
    student_directory,
    student_profile,
    student_tickets,
    ticket_ratings,
)
from quadrangle.plans.reports.ranking import (
    average_ratings,
    event_ranking,
    feedback_counts,
    organizer_feedback,
    rated_events,
)

__all__ = [
    "average_ratings",
    "event_computed_columns",
    "event_durations",
    "event_list",
    "event_popularity_ranking",
    "event_ranking",
    "event_ticket_totals",
    "events_without_tickets",
    "feedback_counts",
    "organizer_feedback",
    "rated_events",
    "student_directory",
    "student_profile",
    "student_tickets",
    "ticket_counts",
    "ticket_ratings",
    "total_registrations_function",
]
