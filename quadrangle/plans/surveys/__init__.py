"""Survey answer statistics, topic analysis and invitation sampling."""

from quadrangle.plans.surveys.answers import (
    survey_answer_counts,
    survey_rating_agreement,
)
from quadrangle.plans.surveys.invitations import survey_invitation_sample
from quadrangle.plans.surveys.topics import survey_suggestion_topics

__all__ = [
    "survey_answer_counts",
    "survey_invitation_sample",
    "survey_rating_agreement",
    "survey_suggestion_topics",
]
