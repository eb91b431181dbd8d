"""Fast estimates with bounded error."""

from quadrangle.plans.estimates.sketches import (
    approx_lead_time_quantiles,
    approx_organizer_reach,
    approx_popular_events,
    approx_rolling_active_students,
)

__all__ = [
    "approx_lead_time_quantiles",
    "approx_organizer_reach",
    "approx_popular_events",
    "approx_rolling_active_students",
]
