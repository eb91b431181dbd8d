"""Jobs that apply and inspect the insert feed."""

from quadrangle.plans.intake.appends import (
    append_event_batches,
    append_feedback_batches,
    append_registration_batches,
    append_survey_batches,
    append_volunteer_batches,
    event_ranking_after_append,
    event_totals_after_append,
    load_and_apply_feed,
    resume_intake_after_stop,
)
from quadrangle.plans.intake.deadlines import intake_late_lines
from quadrangle.plans.intake.inspection import (
    check_column_list,
    coerce_types,
    defaulted_tickets,
    intake_delays,
    intake_fault_summary,
    offered_tickets,
    provisional_keys,
    ticket_load_dates,
)

__all__ = [
    "append_event_batches",
    "append_feedback_batches",
    "append_registration_batches",
    "append_survey_batches",
    "append_volunteer_batches",
    "check_column_list",
    "coerce_types",
    "defaulted_tickets",
    "event_ranking_after_append",
    "event_totals_after_append",
    "intake_delays",
    "intake_fault_summary",
    "intake_late_lines",
    "load_and_apply_feed",
    "offered_tickets",
    "provisional_keys",
    "resume_intake_after_stop",
    "ticket_load_dates",
]
