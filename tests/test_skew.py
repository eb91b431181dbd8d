"""No task is handed a hot key whole. ``tests.support.skew`` runs the same check on any job."""

import json
import subprocess
import sys
from pathlib import Path

# One job per skew mitigation strategy.
JOBS = [
    "student_profile",
    "event_waitlist",
    "duplicate_tickets",
    "survey_invitation_sample",
]


def test_hot_key_with_third_of_rows_is_distributed_across_tasks(data_root, tmp_path):
    command = [
        sys.executable,
        "-m",
        "tests.support.skew",
        str(data_root / "sf0.1"),
        str(tmp_path),
        "keys",
        *JOBS,
    ]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=900,
    )
    assert result.returncode == 0, result.stderr
    max_task_share = {
        record["job"]: record["share"]
        for record in map(json.loads, result.stdout.splitlines())
    }
    assert all(0 < max_task_share[job] < 0.2 for job in JOBS), max_task_share
