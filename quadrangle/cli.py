"""Run any job from the command line: ``python -m quadrangle <job> <source> [options]``.

A job's options are derived from its function signature. Without ``--output`` the first rows of the
result are shown.
"""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from quadrangle.jobs import JOBS
from quadrangle.session import build_session
from quadrangle.sources.warehouse import Warehouse
from quadrangle.streaming.runner import TriggerConfig


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quadrangle", description="Data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("source", help="folder of staged <table>.parquet files")
        subparser.add_argument(
            "--output", help="new folder to write the result to as Parquet"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit supplies it"
        )
        parameters = inspect.signature(job).parameters
        if "source" in parameters and "pace" not in parameters:
            subparser.add_argument(
                "--stored", action="store_true", help="source is the target of a load"
            )
        for parameter in list(parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option_type = next(
        iter(typing.get_args(parameter.annotation)), parameter.annotation
    )
    if option_type is TriggerConfig:
        subparser.add_argument(
            "--files-per-batch", type=int, help="most files in one micro-batch"
        )
        subparser.add_argument(
            "--every",
            help="keep running with a micro-batch this often, e.g. '1 minute'",
        )
        subparser.add_argument(
            "--read-only",
            action="store_true",
            help="show the stored result without streaming",
        )
        return
    kwargs_by_type = {
        bool: {"action": argparse.BooleanOptionalAction},
        date: {"type": date.fromisoformat},
    }
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        default=parameter.default,
        help="default: %(default)s",
        **kwargs_by_type.get(option_type, {"type": option_type}),
    )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("quadrangle").setLevel(logging.INFO)

    name, source, output = (
        options.pop(option) for option in ("job", "source", "output")
    )
    spark = build_session(f"quadrangle {name}", options.pop("master"))
    if options.pop("stored", False):
        source = Warehouse(spark, source)
    if "every" in options:
        options["pace"] = TriggerConfig(
            *(options.pop(field.name) for field in dataclasses.fields(TriggerConfig))
        )

    result = jobs[name](spark, source, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)
