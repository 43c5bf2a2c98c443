"""Command-line interface with one subcommand per job and the job's parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin

from carelens.jobs import (
    assessment,
    daily,
    erasure,
    feature_store,
    loading,
    promotion,
    risk,
    summaries,
)
from carelens.model import (
    baselines,
    diagnostics,
    explanation,
    inputs,
    segments,
    validation,
)
from carelens.notes import citations, index, patient_summaries, search
from carelens.plans import (
    clinical,
    labels,
    monitoring,
    outreach,
    quality,
    rule_review,
    sketches,
    views,
    visits,
)
from carelens.session import build_session
from carelens.streaming import alerts, encounters, labs, versioned
from carelens.streaming.feeds import Pace

_MODULES = (
    *(loading, erasure, quality, views, labels, feature_store, rule_review),
    *(
        inputs,
        risk,
        explanation,
        validation,
        diagnostics,
        baselines,
        segments,
        monitoring,
    ),
    *(
        index,
        search,
        citations,
        patient_summaries,
        summaries,
        assessment,
        daily,
        promotion,
    ),
    *(outreach, visits, clinical, sketches),
    *(labs, encounters, versioned, alerts),
)

# A job is a public function that takes (spark, folder, ...) and returns a DataFrame.
JOBS: dict[str, Callable] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(job).parameters)[:2] == ["spark", "folder"]
    and inspect.signature(job).return_annotation is not None
}

_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: lambda text: date.today() if text == "today" else date.fromisoformat(text),
    datetime: lambda text: (
        datetime.now() if text == "now" else datetime.fromisoformat(text)
    ),
    Pace: Pace,
}


def _get_argument_options(annotation) -> dict | None:
    """Return the argparse options for a type annotation, or None if the CLI can't parse it."""
    for arg_type in (
        get_args(annotation) if isinstance(annotation, UnionType) else [annotation]
    ):
        if arg_type is bool:
            return {"action": "store_true"}
        if get_origin(arg_type) in (Sequence, Iterable):
            return {"type": _PARSERS[get_args(arg_type)[0]], "nargs": "*"}
        if arg_type in _PARSERS:
            return {"type": _PARSERS[arg_type]}
    return None


def _is_required(parameter: inspect.Parameter) -> bool:
    """Return whether a parameter is required on the command line.

    Parameters with date defaults are required too, so no command silently uses the baseline period.
    """
    defaults = (
        parameter.default
        if isinstance(parameter.default, tuple)
        else [parameter.default]
    )
    return any(
        value is parameter.empty or isinstance(value, date) for value in defaults
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its subcommand's help text."""
    parser = argparse.ArgumentParser(prog="carelens")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.split("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("folder", help="the folder to read")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if options := _get_argument_options(parameter.annotation):
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=_is_required(parameter),
                    default=argparse.SUPPRESS,
                    **options,
                )
        subparser.add_argument(
            "--save-to", help="a new folder for the result, instead of a preview"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(arguments))
    job = JOBS[options.pop("job")]
    destination = options.pop("save_to")
    logging.basicConfig()
    logging.getLogger("carelens").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if destination:
        result_df.write.parquet(destination)
    else:
        result_df.show()
