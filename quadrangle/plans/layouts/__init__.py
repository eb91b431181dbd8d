"""Clustered and bucketed copies of the large tables, optimized for common queries and refreshed incrementally."""

from quadrangle.plans.layouts.by_event import (
    cluster_tickets_by_event,
    refresh_clustered_tickets,
)
from quadrangle.plans.layouts.by_student import (
    bucketed_student_profile,
    refresh_bucketed_profile,
)

__all__ = [
    "bucketed_student_profile",
    "cluster_tickets_by_event",
    "refresh_bucketed_profile",
    "refresh_clustered_tickets",
]
