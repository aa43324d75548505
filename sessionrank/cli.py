"""Command-line interface for running a single job on a data directory."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Sequence

from sessionrank.jobs import Job, discover_jobs, get_job_defaults
from sessionrank.session import build_session, create_local_session


def _value(text: str) -> object:
    """Parse an option value as JSON, converting a list to a tuple. Fall back to the raw string if parsing fails."""
    try:
        value = json.loads(text)
    except json.JSONDecodeError:
        return text
    return tuple(value) if isinstance(value, list) else value


def _flatten_options(job: Job) -> dict[str, object]:
    """Return a job's default options, with each config dataclass flattened into its fields."""
    options: dict[str, object] = {}
    for name, default in get_job_defaults(job).items():
        options |= (
            vars(default) if dataclasses.is_dataclass(default) else {name: default}
        )
    return options


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one flag per job option."""
    parser = argparse.ArgumentParser(
        "sessionrank", description="Run one job. Option values are JSON."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--local-cores",
            type=int,
            help="run on this machine rather than through spark-submit",
        )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder rather than show it",
        )
        for option, default in _flatten_options(job).items():
            parse = str if option.endswith("_dir") else _value
            flag = f"--{option.replace('_', '-')}"
            default_json = json.dumps(
                default, default=lambda function: function.__name__
            )
            subparser.add_argument(
                flag,
                type=parse,
                default=default,
                metavar="X",
                help=f"default: {default_json}",
            )
    return parser


def parse_job_options(job: Job, args: argparse.Namespace) -> dict[str, object]:
    """Convert parsed flags to a job's keyword arguments, rebuilding its config dataclasses."""

    def resolve_option(name: str, default: object) -> object:
        if dataclasses.is_dataclass(default):
            return dataclasses.replace(
                default, **{field: getattr(args, field) for field in vars(default)}
            )
        return getattr(args, name)

    return {
        name: resolve_option(name, default)
        for name, default in get_job_defaults(job).items()
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, and show or write its result."""
    args = build_parser().parse_args(argv)
    job = discover_jobs()[args.job]
    options = parse_job_options(job, args)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("sessionrank").setLevel(logging.INFO)
    spark = (
        create_local_session(args.local_cores) if args.local_cores else build_session()
    )
    result_df = job(spark, args.data_dir, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)
