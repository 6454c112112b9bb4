"""Command-line interface: ``python -m tillhouse <command> --help``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

import tillhouse
from tillhouse.commands import COMMANDS, REGISTRY_BY_COMMAND
from tillhouse.functions.clock import utc_now
from tillhouse.plans.lake import Lake
from tillhouse.session import get_spark_session
from tillhouse.sources.delimited import STANDARD_DIALECT, Dialect
from tillhouse.sources.landing import LoadOptions
from tillhouse.storage.workspace import temporary_scratch

LAYERS = ("bronze", "silver", "gold")
OPTION_HELP = {
    "landing": "folder of CSV deliveries",
    "resume": "keep the stages that an earlier attempt with the same --run-time completed",
    "source": "path of the table or folder to read",
    "across_files": "keep a line once even if several files delivered it",
    "rebuild": "then rebuild silver and the marts",
    "feed": "path of the change feed",
    "loaded_since": "first load date that is new, as YYYY-MM-DD",
    "loaded_before": "first load date that is left for a later load, as YYYY-MM-DD",
    "number": "number of this update or load, which is stored with the rows that it writes",
    "set_aside": "keep malformed lines and unloadable files in a quarantine, for a later replay",
    "require": "name of a file that must be there and loadable; may be repeated",
    "customers": "path of a table with the column customer_id",
    "cutoff": "first day that the model may not learn from, as YYYY-MM-DD",
    "target": "folder to write to",
    "pattern": "shell pattern for the file names",
    "sep": "delimiter of the fields",
    "quote": "what encloses a field",
    "escape": "what stands before a quote within quotes",
    "expected": "path of the list of expected files",
    "data": "folder of Parquet datasets",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result. Exit with a non-zero status on error."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(tillhouse.__name__).setLevel(logging.INFO)

    spark = get_spark_session(args.local_cores)
    arg_values = vars(args) | {"spark": spark}
    if "root" in arg_values:
        layer_dirs = {layer: arg_values[f"{layer}_folder"] for layer in LAYERS}
        arg_values["lake"] = Lake(
            spark, args.root, args.format, layer_dirs, args.bronze_in_use
        )
    if "time_format" in arg_values:
        dialect = Dialect(args.sep, args.quote, args.escape)
        time_formats = tuple(args.time_format)
        arg_values["options"] = LoadOptions(dialect, time_formats, args.byte_order_mark)
    command_params = inspect.signature(args.command).parameters

    with temporary_scratch(spark):
        result = args.command(**{name: arg_values[name] for name in command_params})
        if not isinstance(result, DataFrame):
            _print_report(vars(result))
        elif args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each registered command."""
    parser = argparse.ArgumentParser(prog="tillhouse", description=tillhouse.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        signature = inspect.signature(command)
        for parameter in signature.parameters.values():
            _add_option(subparser.add_argument, command, parameter)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="write all result rows to this new folder"
            )
            subparser.add_argument(
                "--show", type=int, default=50, help="rows to print otherwise"
            )
        subparser.add_argument(
            "--local-cores", type=int, help="run on this machine's cores"
        )
    return parser


def _print_report(fields: dict) -> None:
    dataframes = {
        name: value for name, value in fields.items() if isinstance(value, DataFrame)
    }
    for name, df in dataframes.items():
        print(name)
        df.show(truncate=False)
    if metrics := {
        name: value for name, value in fields.items() if name not in dataframes
    }:
        print(json.dumps(metrics, indent=2, default=str, ensure_ascii=False))


def _add_option(
    add_arg: Callable, command: Callable, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    flag = "--" + parameter.name.replace("_", "-")
    if name == "lake":
        add_arg("--root", required=True, help="root folder of the lake")
        add_arg(
            "--format",
            default="parquet",
            help="file format of its tables (default: parquet)",
        )
        for layer in LAYERS:
            add_arg(
                f"--{layer}-folder",
                help=f"folder of that layer (default: ROOT/{layer})",
            )
        add_arg(
            "--bronze-in-use",
            choices=("bronze", "arrivals"),
            help="needed if the lake has both",
        )
    elif name == "options":
        for option, default in STANDARD_DIALECT.options().items():
            add_arg(f"--{option}", default=default, help=OPTION_HELP[option])
        add_arg(
            "--time-format",
            action="append",
            default=[],
            help="further pattern; may be repeated",
        )
        add_arg(
            "--byte-order-mark",
            action="store_true",
            help="accept a header that starts with one",
        )
    elif parameter.annotation == Sequence[str]:
        add_arg(flag, action="append", default=[], help=OPTION_HELP.get(name))
    elif name == "run_time":
        add_arg(
            flag,
            type=datetime.fromisoformat,
            default=utc_now(),
            help="default: now, in UTC",
        )
    elif name == "name":
        add_arg(
            name,
            choices=sorted(REGISTRY_BY_COMMAND[command]),
            metavar="name",
            help="one of: %(choices)s",
        )
    elif parameter.annotation is bool:
        add_arg(flag, action="store_true", help=OPTION_HELP.get(name))
    elif name != "spark":
        required = parameter.default is parameter.empty
        kwargs = {"required": True} if required else {"default": parameter.default}
        arg_type = (
            date.fromisoformat if parameter.annotation is date else parameter.annotation
        )
        add_arg(flag, type=arg_type, help=OPTION_HELP.get(name), **kwargs)
