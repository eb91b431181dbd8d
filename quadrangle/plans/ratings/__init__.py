"""Rating and comment analyses for events and organizers."""

from quadrangle.plans.ratings.follow_up import (
    complaint_keywords,
    feedback_reminders,
    feedback_without_attendance,
)
from quadrangle.plans.ratings.scores import (
    category_top_events,
    event_ranking_exact_mean,
    organizer_rating_trend,
    organizer_scorecard,
    rater_adjusted_scores,
)

__all__ = [
    "category_top_events",
    "complaint_keywords",
    "event_ranking_exact_mean",
    "feedback_reminders",
    "feedback_without_attendance",
    "organizer_rating_trend",
    "organizer_scorecard",
    "rater_adjusted_scores",
]
