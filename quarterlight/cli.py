"""Command-line interface for running any job, directly or with ``spark-submit``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from dataclasses import fields, replace
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from quarterlight import plans
from quarterlight.policy import DEFAULT_POLICY, Policy
from quarterlight.session import build_session

Job = Callable[..., DataFrame]


def jobs_in(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Return jobs by name: functions defined in the modules that take ``spark, data_dir`` first."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def find_jobs() -> dict[str, Job]:
    """Return all jobs in ``quarterlight.plans``, keyed by name."""
    plan_modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return jobs_in(importlib.import_module(module.name) for module in plan_modules)


def _parse_dates(value: object) -> object:
    if isinstance(value, list):
        return [_parse_dates(item) for item in value]
    try:
        return date.fromisoformat(value)
    except (TypeError, ValueError):
        return value


def _assignment(text: str) -> tuple[str, object]:
    name, separator, raw_value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, _parse_dates(json.loads(raw_value))
    except json.JSONDecodeError:
        return name, _parse_dates(raw_value)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quarterlight", description="Run a job on a data folder."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    assignment_kwargs = {
        "type": _assignment,
        "action": "append",
        "metavar": "NAME=VALUE",
    }
    for name, job in sorted(jobs.items()):
        docstring = inspect.getdoc(job)
        parameters = list(inspect.signature(job).parameters)[2:]
        command = commands.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.set_defaults(output=None, set=[], policy=[])
        command.add_argument(
            "--data", required=True, help="folder with the source tables"
        )
        command.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        if "output_dir" in parameters:
            command.add_argument(
                "--output", required=True, help="folder for what the job stores"
            )
        if "policy" in parameters:
            policy_fields = ", ".join(field.name for field in fields(Policy))
            command.add_argument(
                "--policy", help=f"one of: {policy_fields}", **assignment_kwargs
            )
        if options := [
            option for option in parameters if option not in ("output_dir", "policy")
        ]:
            command.add_argument(
                "--set", help=f"one of: {', '.join(options)}", **assignment_kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run the job named in ``argv``. Option values are parsed as JSON, ISO dates or plain text."""
    jobs = jobs or find_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job, options = jobs[args.job], dict(args.set)
    try:
        if args.output:
            options["output_dir"] = args.output
        if args.policy:
            options["policy"] = replace(DEFAULT_POLICY, **dict(args.policy))
        inspect.signature(job).bind_partial(**options)
    except TypeError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quarterlight").setLevel(logging.INFO)
    result = job(build_session(f"quarterlight {args.job}"), args.data, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(50, truncate=60)
