"""Registry of jobs by name, used by the CLI and by schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from quadrangle import streaming
from quadrangle.plans import (
    editing,
    estimates,
    intake,
    integrity,
    layouts,
    learning,
    loading,
    networks,
    ratings,
    reports,
    scheduling,
    students,
    surveys,
    tickets,
    upkeep,
)

JOB_MODULES = (
    loading,
    reports,
    integrity,
    intake,
    editing,
    upkeep,
    layouts,
    scheduling,
    ratings,
    surveys,
    tickets,
    students,
    networks,
    estimates,
    learning,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
