"""CLI with one subcommand per report, model and job, exposing its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from rankdrift import jobs, models, plans, streaming
from rankdrift.runtime import run_with_retries
from rankdrift.session import build_session
from rankdrift.sinks.exports import write_csv, write_json

# argparse settings for each parameter type. Parameters of other types can only be set from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    Sequence[str]: {"nargs": "*"},
    Sequence[date]: {"nargs": "*", "type": date.fromisoformat},
    Sequence[tuple[str, str]]: {
        "nargs": 2,
        "action": "append",
        "metavar": ("TYPE", "NAME"),
    },
    timedelta: {
        "type": lambda hours: timedelta(hours=float(hours)),
        "metavar": "HOURS",
    },
}

_WRITERS: dict[str, Callable[[DataFrame, str], None]] = {
    "parquet": lambda df, output_dir: df.write.parquet(output_dir),
    "csv": write_csv,
    "json": write_json,
}


def discover_commands() -> dict[str, Callable]:
    """Return the public functions whose required parameters can all be passed as CLI options."""
    packages = (jobs, streaming, plans, models)
    public_api = {
        name: getattr(package, name) for package in packages for name in package.__all__
    }
    return {
        name: function
        for name, function in public_api.items()
        if all(
            p.annotation in _ARGPARSE_KWARGS_BY_TYPE or p.default is not p.empty
            for p in _get_command_params(function)
        )
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and save its result if ``--save`` is set; otherwise show the first rows."""
    options = vars(_build_parser().parse_args(argv))
    function = options.pop("function")
    data_dir = options.pop("data_dir")
    output_dir = options.pop("save")
    write = _WRITERS[options.pop("format")]
    retries = options.pop("retries")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rankdrift").setLevel(logging.INFO)
    session = spark or build_session()
    result = run_with_retries(lambda: function(session, data_dir, **options), retries)
    if result is None:
        return
    if output_dir:
        write(result, output_dir)
    else:
        result.show(truncate=40)


def _get_command_params(function: Callable) -> list[inspect.Parameter]:
    """Return a command's parameters, excluding the leading SparkSession and data directory."""
    return list(inspect.signature(function).parameters.values())[2:]


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("data_dir", help="the folder of the raw feeds")
    common.add_argument("--save", metavar="FOLDER", help="a new folder for the result")
    common.add_argument(
        "--format", choices=_WRITERS, default="parquet", help="of the saved result"
    )
    common.add_argument(
        "--retries", type=int, default=0, help="how often to repeat a failed job"
    )

    parser = argparse.ArgumentParser(
        "rankdrift", description="Rank-based DeFi market analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in discover_commands().items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(function=function)
        for parameter in _get_command_params(function):
            if parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE:
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=required,
                    default=argparse.SUPPRESS,
                    help=None if required else f"default: {parameter.default}",
                    **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
                )
    return parser
