"""Run one job on an extract, and store or show its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_origin, get_type_hints

from pickpace.catalog import discover_jobs
from pickpace.session import build_session
from pickpace.sources.stored import StoredTable

_ARGUMENT_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    folder = options.pop("input")
    output = options.pop("output")
    job = discover_jobs()[job_name]
    spark = build_session()
    if "output" in inspect.signature(job).parameters:
        job(spark, folder, output, **options).show()
    elif output:
        StoredTable(spark, f"{output}/{job_name}").replace(
            job(spark, folder, **options)
        )
    else:
        job(spark, folder, **options).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pickpace", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for job_name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job_name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input",
            required=True,
            help="the tables' folder, or catalog:<namespace>,...",
        )
        subparser.add_argument("--output", help="the folder to store the result in")
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each keyword-only parameter of the job.

    ``as_of`` and any ``*until`` bound with a fixed default are required, because those defaults would soon go stale.
    """
    type_hints = get_type_hints(job)
    for name, default in (job.__kwdefaults__ or {}).items():
        value_type = (get_args(type_hints[name]) or (type_hints[name],))[0]
        is_sequence = get_origin(type_hints[name]) is Sequence
        display_default = " ".join(map(str, default)) if is_sequence else default
        is_required = name == "as_of" or (
            name.endswith("until") and default is not None
        )
        required_help = (
            "the time of the extract"
            if name == "as_of"
            else "the upper bound, included"
        )
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            type=_ARGUMENT_PARSERS[value_type],
            nargs="*" if is_sequence else None,
            required=is_required,
            default=default,
            help=required_help if is_required else f"default: {display_default}",
        )
