"""Command-line interface. Each command's options are generated from its function signature."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from caselake import jobs, maintenance
from caselake.session import build_session
from caselake.sources.releases import NotPublished

_HELP = {
    "data_dir": "folder of the input tables, or a lake",
    "lake_dir": "folder of the stored layers",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, or one of the maintenance commands under ``lake``."""
    run_command(build_cli_parser(), argv)


def build_cli_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and the maintenance commands under ``lake``."""
    return build_job_parser(
        "caselake", "Adverse-event jobs on Spark.", jobs, lake=maintenance
    )


def build_job_parser(
    program: str, description: str, module: types.ModuleType, **groups: types.ModuleType
) -> argparse.ArgumentParser:
    """Build a parser for the functions ``module`` exports, with nested commands for ``groups``."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for group_name, group_module in groups.items():
        group = subparsers.add_parser(
            group_name, help=inspect.getdoc(group_module).splitlines()[0]
        )
        group_subparsers = group.add_subparsers(required=True, metavar="command")
        for name in group_module.__all__:
            _add_command(group_subparsers.add_parser, getattr(group_module, name))
    for name in module.__all__:
        _add_command(subparsers.add_parser, getattr(module, name))
    return parser


def run_command(
    parser: argparse.ArgumentParser, argv: Sequence[str] | None = None
) -> None:
    """Run one command, and show its result or write it as Parquet.

    Exits with status 1 on missing input, an invalid argument, a failed fetch or a rejected publish.
    """
    options = vars(parser.parse_args(argv))
    job, output_dir, num_rows = map(options.pop, ("run", "output", "show"))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("caselake").setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    spark.sparkContext.setLogLevel(options.pop("spark_log"))
    try:
        result_df = job(spark, **options)
        if output_dir:
            result_df.write.parquet(output_dir)
        else:
            result_df.show(num_rows, truncate=120)
    except (NotPublished, ValueError, ConnectionError, AnalysisException) as exc:
        raise SystemExit(f"caselake: {str(exc).strip().splitlines()[0]}") from exc


def _add_command(
    add_parser: Callable[..., argparse.ArgumentParser], job: Callable[..., DataFrame]
) -> None:
    description = inspect.getdoc(job).replace("``", "")
    summary = description.splitlines()[0].replace("%", "%%")
    parser = add_parser(job.__name__, help=summary, description=description)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        name = parameter.name
        arg_options = _argparse_options(parameter.annotation)
        if parameter.default is parameter.empty:
            parser.add_argument(name, help=_HELP.get(name), **arg_options)
        else:
            flag = f"--{name.replace('_', '-')}"
            help_text = _HELP.get(name, f"default: {parameter.default}")
            parser.add_argument(
                flag, default=argparse.SUPPRESS, help=help_text, **arg_options
            )
    parser.add_argument("--master", help="Spark master; default: the launcher's")
    parser.add_argument(
        "--spark-log", default="ERROR", help="Spark's log level; default: ERROR"
    )
    parser.add_argument("--output", help="new folder to write the whole result to")
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print; default: 20"
    )
    parser.set_defaults(run=job)


def _argparse_options(annotation: object) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin in (types.UnionType, typing.Union):
        return _argparse_options(type_args[0])
    if origin is tuple:
        return {"type": type_args[0], "nargs": len(type_args)}
    if origin is Sequence and typing.get_origin(type_args[0]) is Sequence:
        return {"nargs": "*", "action": "append"}
    if origin is Sequence:
        return {"type": type_args[0], "nargs": "+"}
    return {"action": "store_true"} if annotation is bool else {"type": annotation}
