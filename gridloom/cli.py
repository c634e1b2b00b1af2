"""Command-line interface: `gridloom JOB INPUT [OUTPUT] [options]`.

Each job's options are generated from its function's keyword arguments, and its help text from the docstring.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from enum import Enum
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from gridloom.analytics import (
    audits,
    generation,
    network,
    prices,
    scenarios,
    transmission,
)
from gridloom.errors import GridloomError
from gridloom.models import congestion, demand, pricing
from gridloom.plans import (
    case_folders,
    catalogs,
    dimensions,
    documents,
    history,
    ingest,
    json_lines,
    maintenance,
    migration,
    packed_lines,
    relational,
    series,
    topology,
)
from gridloom.session import build_session
from gridloom.sources import inspection, loaders, undeclared
from gridloom.sources.case import CaseSource, open_case
from gridloom.sources.case_files import RowKey
from gridloom.sources.lines import scan_case_folders
from gridloom.streaming import follow

_CONVERSION_MODULES = (
    documents,
    relational,
    json_lines,
    packed_lines,
    series,
    ingest,
    case_folders,
    topology,
)
_READER_MODULES = (loaders, undeclared)
_MAINTENANCE_MODULES = (maintenance, dimensions, migration, history)
_REPORT_MODULES = (
    catalogs,
    inspection,
    audits,
    prices,
    scenarios,
    generation,
    transmission,
    network,
)
_MODEL_MODULES = (demand, pricing, congestion)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions that take `spark` and `source` and return a DataFrame, keyed by name."""
    jobs = {}
    for module in (
        *_CONVERSION_MODULES,
        *_READER_MODULES,
        *_MAINTENANCE_MODULES,
        *_REPORT_MODULES,
        *_MODEL_MODULES,
        follow,
    ):
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                signature = inspect.signature(function)
                if (
                    list(signature.parameters)[:2] == ["spark", "source"]
                    and signature.return_annotation is DataFrame
                ):
                    jobs[name] = function
    return jobs


def _add_source(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation is str:
        parser.add_argument("source", help="the folder or file to read")
        return
    parser.add_argument(
        "--encoding", default="UTF-8", help="of the CSV files; default: %(default)s"
    )
    parser.add_argument(
        "--multiline", action="store_true", help="quoted cells may hold line breaks"
    )
    if parameter.annotation == CaseSource:
        parser.add_argument(
            "source", help="a case folder with CSV files or Parquet tables"
        )
        parser.add_argument(
            "--quarantine",
            metavar="DIR",
            help="set bad CSV lines aside here instead of failing",
        )
        parser.add_argument(
            "--row-key",
            type=RowKey,
            default=RowKey.LINE,
            metavar="{line,byte}",
            help="what the number of a row counts",
        )
    else:
        parser.add_argument("source", help="a folder of case folders")


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    arg_type = (get_args(parameter.annotation) or (parameter.annotation,))[0]
    if parameter.name == "output_dir":
        parser.add_argument(
            "output_dir",
            nargs="?",
            help="output folder; without it the job is a trial run",
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=arg_type, required=True)
    elif arg_type is bool:
        parser.add_argument(flag, action="store_true")
    elif isinstance(parameter.default, tuple):
        parser.add_argument(
            flag,
            type=arg_type,
            nargs="*",
            default=parameter.default,
            help="default: %(default)s",
        )
    elif arg_type in (int, float, str):
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help="default: %(default)s"
        )
    elif isinstance(parameter.default, Enum):
        choices = ",".join(member.value for member in arg_type)
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, metavar=f"{{{choices}}}"
        )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridloom", description="Load, export and analyse power-system studies."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.set_defaults(job=job)
        _, source, *options = inspect.signature(job).parameters.values()
        _add_source(command, source)
        for option in options:
            _add_option(command, option)
        command.add_argument(
            "--save",
            metavar="DIR",
            help="store the returned rows as Parquet instead of showing some",
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job specified by the parsed command-line arguments."""
    kwargs = dict(vars(args))
    job, source, save_dir = (kwargs.pop(name) for name in ("job", "source", "save"))
    read_options = {
        name: kwargs.pop(name)
        for name in list(kwargs)
        if name not in inspect.signature(job).parameters
    }
    if "quarantine" in read_options:
        source = open_case(
            spark, source, quarantine_dir=read_options.pop("quarantine"), **read_options
        )
    elif read_options and (
        read_options["multiline"] or read_options["encoding"].upper() != "UTF-8"
    ):
        source = scan_case_folders(spark, source, **read_options)
    result_df = job(spark, source, **kwargs)
    if save_dir:
        result_df.write.parquet(save_dir)
    else:
        result_df.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments and run one job. On `GridloomError`, print the message and exit with status 1."""
    parser = _parser()
    args = parser.parse_args(argv)
    try:
        run(build_session(), args)
    except GridloomError as error:
        parser.exit(1, f"gridloom: {error}\n")
