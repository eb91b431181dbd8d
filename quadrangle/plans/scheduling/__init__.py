"""Scheduling reports for venues, equipment and staff."""

from quadrangle.plans.scheduling.relocation import suggest_free_venues
from quadrangle.plans.scheduling.resources import (
    coordinator_schedule_clashes,
    coordinator_workload,
    equipment_peak_demand,
    event_run_sheet,
)
from quadrangle.plans.scheduling.venues import (
    venue_double_bookings,
    venue_monthly_usage,
)

__all__ = [
    "coordinator_schedule_clashes",
    "coordinator_workload",
    "equipment_peak_demand",
    "event_run_sheet",
    "suggest_free_venues",
    "venue_double_bookings",
    "venue_monthly_usage",
]
