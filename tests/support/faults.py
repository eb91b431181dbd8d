"""Fault injection helpers that simulate an application crash partway through a job."""

from contextlib import contextmanager
from unittest.mock import patch

from quadrangle.sources.versioned import StagedWrite


class Stopped(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stopping_at(folder_part: str, after_commit: bool = False):
    """Raise ``Stopped`` just before or just after committing any write with ``folder_part`` in its path."""
    original_commit = StagedWrite.commit

    def commit_with_fault(write: StagedWrite):
        if f"/{folder_part}/" not in write.folder:
            return original_commit(write)
        if after_commit:
            original_commit(write)
        raise Stopped(write.folder)

    with patch.object(StagedWrite, "commit", commit_with_fault):
        yield
