"""Prediction, recommendation and segmentation models trained on historical activity."""

from quadrangle.plans.learning.attendance import predict_attendance
from quadrangle.plans.learning.comments import predict_rating_from_comment
from quadrangle.plans.learning.demand import forecast_event_demand
from quadrangle.plans.learning.recommendations import recommend_events
from quadrangle.plans.learning.segments import student_segments

__all__ = [
    "forecast_event_demand",
    "predict_attendance",
    "predict_rating_from_comment",
    "recommend_events",
    "student_segments",
]
