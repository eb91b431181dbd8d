"""Maintenance of stored tables: upserts, merges, purges and compaction."""

from quadrangle.plans.upkeep.accounts import (
    merge_duplicate_students,
    purge_graduated_students,
)
from quadrangle.plans.upkeep.compaction import compact_stored_tables
from quadrangle.plans.upkeep.enrolment import append_after_purge
from quadrangle.plans.upkeep.volunteer_hours import merge_volunteer_hours

__all__ = [
    "append_after_purge",
    "compact_stored_tables",
    "merge_duplicate_students",
    "merge_volunteer_hours",
    "purge_graduated_students",
]
