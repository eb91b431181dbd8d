"""Ticket listings, waitlists and sales."""

from quadrangle.plans.tickets.listings import (
    duplicate_tickets,
    event_waitlist,
    filter_by_event,
    guest_student_matches,
)
from quadrangle.plans.tickets.sales import (
    daily_registration_trend,
    event_ticket_funnel,
    registration_curve,
    revenue_rollup,
)

__all__ = [
    "daily_registration_trend",
    "duplicate_tickets",
    "event_ticket_funnel",
    "event_waitlist",
    "filter_by_event",
    "guest_student_matches",
    "registration_curve",
    "revenue_rollup",
]
