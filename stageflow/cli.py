"""Command-line interface: ``stageflow JOB DATA_DIR [options]``.

Each job in ``stageflow.jobs`` is a subcommand. Its optional parameters with supported types become CLI options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime

from stageflow.jobs import JOBS
from stageflow.session import build_session

OPTION_TYPES = {
    str: str,
    str | None: str,
    int: int,
    int | None: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Unlike in the job functions, ``run_time`` defaults to now."""
    parser = argparse.ArgumentParser(
        prog="stageflow", description="Load, check and report on staged tickets."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="a warehouse, or a folder of <table>.parquet files"
        )
        subparser.add_argument(
            "--output",
            help="a new Parquet folder for the whole result, in place of a preview",
        )
        for param in inspect.signature(job).parameters.values():
            if param.default is not param.empty and param.annotation in OPTION_TYPES:
                default = (
                    datetime.now(UTC) if param.name == "run_time" else param.default
                )
                flag = f"--{param.name.replace('_', '-')}"
                converter = OPTION_TYPES[param.annotation]
                subparser.add_argument(
                    flag, type=converter, default=default, help="default: %(default)s"
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run one job. Exceptions propagate, so a failure exits with a non-zero status."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stageflow").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show()
