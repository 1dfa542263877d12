"""Run any job from the command line: ``python -m runrate <job> <input folder> [options]``."""

import argparse
import inspect
import types
import typing
from collections.abc import Mapping, Sequence
from datetime import date

from runrate.catalog import JOBS, Job, get_job_parameters
from runrate.session import build_session
from runrate.sources.scratch import stage

_PARSERS = {date: date.fromisoformat, int: int, float: float, str: str}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the job named on the command line, then show or export its result."""
    args = build_parser(jobs).parse_args(argv)
    job = jobs[args.job]
    kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in get_job_parameters(job)
    }
    result_df = job(build_session(args.master), args.data_dir, **kwargs)
    if args.fail_if:
        result_df = stage(result_df)
    if args.export:
        result_df.write.format(args.format).option("header", True).save(args.export)
    else:
        result_df.orderBy(*result_df.columns).show(args.show, truncate=False)
    if args.fail_if and (failure_count := result_df.filter(args.fail_if).count()):
        raise SystemExit(f"{failure_count} rows of {args.job} match: {args.fail_if}")


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing keyword-only parameters as options."""
    parser = argparse.ArgumentParser(
        prog="runrate", description="Subscription metrics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="an extract or a loaded warehouse")
        _add_job_options(subparser, job)
        _add_common_options(subparser)
    return parser


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--export", metavar="PATH", help="write the result to this new folder"
    )
    parser.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json", "orc"]
    )
    parser.add_argument(
        "--fail-if",
        metavar="SQL",
        help="exit with status 1 if any result row meets this condition",
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add options for parameters of simple types. Others, like a price list, are Python-only."""
    for name, param in get_job_parameters(job).items():
        param_type = param.annotation
        flag = "--" + name.replace("_", "-")
        kwargs = {"default": param.default, "help": "default: %(default)s"}
        if name == "output_dir":
            kwargs = {"required": True, "help": "the folder to publish to"}
        origin_type = typing.get_origin(param_type)
        if origin_type in (types.UnionType, tuple):
            param_type = typing.get_args(param_type)[0]
        if param_type is bool:
            parser.add_argument(flag, action="store_true", **kwargs)
        elif param_type in _PARSERS:
            nargs = "+" if origin_type is tuple else None
            parser.add_argument(flag, type=_PARSERS[param_type], nargs=nargs, **kwargs)
