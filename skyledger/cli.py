"""Command-line interface. Each job is a subcommand, with its parameters exposed as options."""

import argparse
import inspect
import textwrap
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import JOBS
from skyledger.session import build_session

JobRegistry = Mapping[str, Sequence[Callable[..., DataFrame]]]


def build_parser(by_topic: JobRegistry = JOBS) -> argparse.ArgumentParser:
    overview = "\n\n".join(
        f"{topic}:\n"
        + textwrap.indent(textwrap.fill(", ".join(j.__name__ for j in jobs)), "  ")
        for topic, jobs in by_topic.items()
    )
    parser = argparse.ArgumentParser(
        prog="skyledger",
        description="Run one job, and print or store its result.",
        epilog=overview,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        metavar="JOB", required=True, help="see JOB --help"
    )
    for jobs in by_topic.values():
        for job in jobs:
            _add_options(
                subparsers.add_parser(job.__name__, description=inspect.getdoc(job)),
                job,
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    by_topic: JobRegistry = JOBS,
) -> None:
    options = vars(build_parser(by_topic).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    n_rows = options.pop("show")
    result = job(spark or build_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(n_rows, truncate=False)


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
        kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if arg_type is bool
            else {"type": arg_type}
        )
        if parameter.default is inspect.Parameter.empty:
            parser.add_argument(flag, required=True, **kwargs)
        else:
            help_text = None if parameter.default is None else "default: %(default)s"
            parser.add_argument(
                flag, default=parameter.default, help=help_text, **kwargs
            )
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--show", type=int, default=20, help="otherwise print this many rows"
    )
