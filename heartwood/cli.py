"""CLI: ``python -m heartwood <job> <data_dir> [options]``. Options are derived from each job's signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from heartwood.catalog import JOBS
from heartwood.errors import HeartwoodError
from heartwood.session import build_session


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    _, *params = inspect.signature(job).parameters.values()
    for param in params:
        flag = "--" + param.name.replace("_", "-")
        if param.default is param.empty:
            parser.add_argument(param.name)
        elif param.default is False:
            parser.add_argument(flag, action="store_true")
        elif param.default is None:
            parser.add_argument(flag)
        else:
            parser.add_argument(
                flag,
                type=type(param.default),
                default=param.default,
                help="default: %(default)s",
            )
    parser.add_argument(
        "--save-result",
        metavar="PATH",
        help="write the returned table to this new Parquet folder",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: %(default)s)",
    )


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="heartwood", description="Run one job over its input and show the result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run one job and show the first rows of its result. On invalid input, print a one-line error and return 1."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    result_path = options.pop("save_result")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("heartwood").setLevel(logging.INFO)
    try:
        result = job(build_session(), **options)
    except HeartwoodError as error:
        print(f"heartwood: {error}", file=sys.stderr)
        return 1
    if result_path:
        result.write.parquet(result_path)
        result = result.sparkSession.read.parquet(result_path)
    if rows_to_show:
        result.show(rows_to_show, truncate=60)
    return 0
