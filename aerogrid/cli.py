"""Run a job: ``python -m aerogrid <job> ...``.

A job prints its report and exits with status 1 if its load was rejected, so a scheduler can skip
downstream jobs. Watch jobs process the available input and exit, or run continuously with
``--every "1 minute"``.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from aerogrid import commands
from aerogrid.plans.cities import MODES
from aerogrid.plans.loading import LoadReport
from aerogrid.queries.catalog import get_named_queries, get_public_functions
from aerogrid.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("aerogrid").setLevel(logging.INFO)
    report = options.pop("job")(
        SparkSession.getActiveSession() or build_session(), **options
    )
    if report is not None:
        print(report)
    return int(isinstance(report, LoadReport) and not report.published)


def _build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per job from its signature. Parameters with defaults become options."""
    arg_overrides = {
        "name": {
            "choices": sorted(get_named_queries()),
            "metavar": "name",
            "help": "%(choices)s",
        },
        "mode": {"choices": MODES},
        "run_date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    }
    parser = argparse.ArgumentParser(prog="aerogrid", description=__doc__)
    jobs = parser.add_subparsers(required=True, metavar="job")
    for name, job in get_public_functions(commands).items():
        command = jobs.add_parser(
            _to_kebab_case(name), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for key, parameter in list(inspect.signature(job).parameters.items())[1:]:
            if parameter.default is parameter.empty:
                command.add_argument(key, **arg_overrides.get(key, {}))
            else:
                flag = f"--{_to_kebab_case(key)}"
                command.add_argument(
                    flag, default=parameter.default, **arg_overrides.get(key, {})
                )
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
