"""Student attendance, spending and volunteering reports."""

from quadrangle.plans.students.audiences import (
    cohort_retention,
    major_category_affinity,
    returning_audience,
)
from quadrangle.plans.students.records import (
    student_engagement,
    student_schedule_clashes,
    student_transcript,
)
from quadrangle.plans.students.volunteers import (
    volunteer_credits,
    volunteer_leaderboard,
)

__all__ = [
    "cohort_retention",
    "major_category_affinity",
    "returning_audience",
    "student_engagement",
    "student_schedule_clashes",
    "student_transcript",
    "volunteer_credits",
    "volunteer_leaderboard",
]
