"""Full and incremental loads, quarantine replay, inserts, key renumbering, and file import and export."""

from quadrangle.plans.loading.drift import load_drifted_files
from quadrangle.plans.loading.exchange import (
    export_student_profiles,
    load_events_from_files,
)
from quadrangle.plans.loading.full_load import (
    load_and_profile_students,
    load_and_rank_events,
    load_dataset,
    load_dataset_strict,
)
from quadrangle.plans.loading.incremental import incremental_load
from quadrangle.plans.loading.related import insert_related_rows
from quadrangle.plans.loading.renumbering import renumber_keys
from quadrangle.plans.loading.replay import replay_quarantine
from quadrangle.plans.loading.triage import rejection_root_causes

__all__ = [
    "export_student_profiles",
    "incremental_load",
    "insert_related_rows",
    "load_and_profile_students",
    "load_and_rank_events",
    "load_dataset",
    "load_dataset_strict",
    "load_drifted_files",
    "load_events_from_files",
    "rejection_root_causes",
    "renumber_keys",
    "replay_quarantine",
]
