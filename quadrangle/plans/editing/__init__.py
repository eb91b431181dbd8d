"""Validated updates and deletes of stored rows by key, and an incrementally maintained event summary."""

from quadrangle.plans.editing.deletes import delete_stored_rows
from quadrangle.plans.editing.summary import refresh_event_summary
from quadrangle.plans.editing.updates import update_stored_rows

__all__ = ["delete_stored_rows", "refresh_event_summary", "update_stored_rows"]
