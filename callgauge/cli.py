"""Command-line interface. Each job is a subcommand whose arguments are derived from the job's signature."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from callgauge.plans import (
    ad_hoc,
    api_scoring,
    arena,
    checks,
    clusters,
    custom_replies,
    decoding,
    finetune,
    function_docs,
    inference,
    leaderboard,
    memory,
    pages,
    provider_tools,
    ratings,
    refusal,
    retrieval,
    tasks,
    testset,
)
from callgauge.sources import imports, votes
from callgauge.streaming import live

_MODULES = (
    imports,
    votes,
    testset,
    function_docs,
    provider_tools,
    inference,
    decoding,
    checks,
    leaderboard,
    custom_replies,
    arena,
    ratings,
    memory,
    retrieval,
    api_scoring,
    finetune,
    pages,
    tasks,
    refusal,
    clusters,
    live,
    ad_hoc,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs keyed by name. A job is a public function that takes `spark` and returns a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if "spark" in function.__annotations__
        and function.__annotations__["return"] is DataFrame
    }


class _Assignments(argparse.Action):
    """Collects `NAME=VALUE` arguments into a dict."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes NAME=VALUE")
        setattr(namespace, self.dest, dict(value.rsplit("=", 1) for value in values))


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if get_origin(param_type) is UnionType:
        param_type = next(
            member for member in get_args(param_type) if member is not NoneType
        )
    option = "--" + parameter.name.replace("_", "-")
    help_text = None if parameter.default is None else "default: %(default)s"
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, type=param_type)
    elif param_type is bool:
        subparser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif get_origin(param_type) is Mapping:
        subparser.add_argument(
            option, nargs="+", action=_Assignments, metavar="NAME=VALUE"
        )
    elif get_origin(param_type) is Sequence:
        subparser.add_argument(
            option, nargs="+", default=parameter.default, help=help_text
        )
    else:
        subparser.add_argument(
            option, type=param_type, default=parameter.default, help=help_text
        )


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_group = common_parser.add_argument_group("options of every job")
    common_group.add_argument(
        "--master", help="the Spark master, if spark-submit does not name one"
    )
    common_group.add_argument(
        "--save",
        metavar="PATH",
        help="write the job's table to a new .parquet or .jsonl path",
    )
    common_group.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="how many rows to print"
    )
    parser = argparse.ArgumentParser(
        prog="callgauge", description="Run one of the jobs below."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run the job named in `argv`, optionally save its result, and print the first rows."""
    options = vars(build_parser(modules).parse_args(argv))
    job_name, master, output_path, num_rows = (
        options.pop(name) for name in ("job", "master", "save", "show")
    )
    builder = (
        SparkSession.builder.appName(f"callgauge {job_name}")
        .config("spark.ui.enabled", False)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", True)
        # Recording the Python call site of every column operation triples the time to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        # There is only one session, and a per-session class loader would slow down code generation.
        .config("spark.sql.artifact.isolation.enabled", False)
    )
    spark = (builder.master(master) if master else builder).getOrCreate()

    result_df = discover_jobs(modules)[job_name](spark, **options)
    if output_path:
        file_format = "json" if output_path.endswith(".jsonl") else "parquet"
        result_df.write.save(output_path, file_format)
        result_df = spark.read.load(output_path, file_format, result_df.schema)
    result_df.show(num_rows, truncate=60)
