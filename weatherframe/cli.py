"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from weatherframe.plans import (
    climate,
    modelling,
    payload_tables,
    prediction_quality,
    prediction_service,
    request_cleaning,
    service_reports,
    stored_history,
    streams,
    weather_service,
)
from weatherframe.storage.snapshots import Output

_JOB_MODULES = (
    prediction_service,
    weather_service,
    request_cleaning,
    payload_tables,
    stored_history,
    climate,
    service_reports,
    prediction_quality,
    modelling,
    streams,
)
_ARGUMENT_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    converter = _ARGUMENT_PARSERS.get(parameter.annotation, str)
    if parameter.default is parameter.empty:
        return {"type": converter, "required": True}
    return {
        "type": converter,
        "default": parameter.default,
        "help": "default: %(default)s",
    }


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="weatherframe", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--output-dir", required=True, help="where the job keeps its tables"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "output_dir"):
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    **_build_option_kwargs(parameter),
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run a job. If it takes no ``output_dir``, save its result to a table named after the job."""
    options = vars(_build_parser(modules).parse_args(argv))
    name = options.pop("job")
    output_dir = options.pop("output_dir")
    job = discover_jobs(modules)[name]
    spark = SparkSession.builder.appName(f"weatherframe {name}").getOrCreate()
    if "output_dir" in inspect.signature(job).parameters:
        job(spark, output_dir=output_dir, **options)
    else:
        Output(spark, output_dir).table(name).replace(job(spark, **options))
    for table, location in Output(spark, output_dir).describe().items():
        print(f"{table}\t{location}")
