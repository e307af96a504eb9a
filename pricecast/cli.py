"""Run a job from the command line: ``python -m pricecast JOB --help`` lists its options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from pricecast.plans import (
    bars,
    daily,
    deliveries,
    direction,
    forecasts,
    pooled_training,
    refitting,
    scoring,
    series,
    similarity,
    study,
    training,
)
from pricecast.plans.inputs import shared_model
from pricecast.session import build_session
from pricecast.sources.catalog import read_table_stream, read_table
from pricecast.sources.tables import Table
from pricecast.streaming import bars as bar_streams
from pricecast.streaming import deliveries as delivery_streams
from pricecast.streaming import windows as window_streams
from pricecast.streaming.runner import RunningJob

BATCH_MODULES = (
    study,
    daily,
    deliveries,
    bars,
    series,
    direction,
    similarity,
    scoring,
    forecasts,
    refitting,
    training,
    pooled_training,
)
STREAM_MODULES = (delivery_streams, bar_streams, window_streams)
JOB_MODULES = (*BATCH_MODULES, *STREAM_MODULES)

# Streaming job inputs, keyed by parameter name: stream source tables and static side inputs.
STREAM_SOURCES = {
    "files": "price_files",
    "updates": "bar_updates",
    "windows": "model_windows",
}
SIDE_INPUTS = {
    "history": lambda spark, data_dir: read_table(spark, data_dir, "price_bars"),
    "model": shared_model,
}


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    """Return the modules' public functions whose first parameter is a session or stream source."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters))
        in ("spark", *STREAM_SOURCES)
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pricecast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-as", help="keep the result as a table in this folder"
        )
    return parser


def run_job(
    spark: SparkSession, job: Callable, save_as: str | None, **options
) -> DataFrame:
    for name in options.keys() & STREAM_SOURCES.keys():
        options[name] = read_table_stream(spark, options[name], STREAM_SOURCES[name])
    for name in options.keys() & SIDE_INPUTS.keys():
        options[name] = SIDE_INPUTS[name](spark, options[name])
    if "spark" in inspect.signature(job).parameters:
        options["spark"] = spark
    result = job(**options)
    result = result.wait() if isinstance(result, RunningJob) else result
    return Table(spark, save_as).replace(result) if save_as else result


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    run_job(build_session(), **options).show(truncate=60)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name, default = parameter.name, parameter.default
    flag = "--" + name.replace("_", "-")
    if name == "spark":
        return
    if name in STREAM_SOURCES:
        parser.add_argument(
            flag,
            required=True,
            help=f"folder in which {STREAM_SOURCES[name]} files land",
        )
    elif name == "data_dir" or name in SIDE_INPUTS:
        parser.add_argument(flag, required=True, help="folder of the input tables")
    elif default is parameter.empty or default is None:
        arg_type = int if parameter.annotation.startswith("int") else str
        parser.add_argument(flag, type=arg_type, required=default is not None)
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        help_text = "default: " + " ".join(map(str, default))
        parser.add_argument(
            flag, nargs="+", type=type(default[0]), default=default, help=help_text
        )
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )
