"""CLI that exposes each public function in :mod:`driftscope.plans` as a subcommand, with its options as flags."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from driftscope.plans import (
    alerts,
    briefings,
    corpus,
    detectors,
    drift,
    impact,
    messages,
    storage,
    streams,
    topics,
    windows,
)
from driftscope.plans.common import WIDTH_SETTING
from driftscope.reporting import logger
from driftscope.session import build_session
from driftscope.sources.tables import SCHEMAS, table_path

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        corpus,
        windows,
        drift,
        detectors,
        alerts,
        topics,
        impact,
        messages,
        storage,
        streams,
        briefings,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected job, creating a Spark session if none is given."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)

    inputs = {name: table_path(args["data"], name) for name in SCHEMAS if args["data"]}
    inputs |= {name: args[name] for name in SCHEMAS if args[name]}
    job = JOBS[args["job"]]
    spark = spark or build_session(args["master"])
    if args["vector_width"]:
        spark.conf.set(WIDTH_SETTING, args["vector_width"])
    result = job(spark, inputs, **_build_kwargs(job, args))
    if args["save"]:
        result.write.parquet(args["save"])
    else:
        result.show(args["show"])


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "driftscope", description="Detect, explain and monitor semantic drift."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        command = subparsers.add_parser(
            name,
            help=_get_help_text(job).splitlines()[0],
            description=_get_help_text(job),
        )
        _add_flags(command, job)
        input_group = command.add_argument_group("input tables")
        input_group.add_argument(
            "--data",
            metavar="FOLDER",
            help="holds <table>.parquet for tables not named below",
        )
        for table in SCHEMAS:
            input_group.add_argument(_to_flag(table), metavar="PATH")
        input_group.add_argument(
            "--vector-width",
            type=int,
            metavar="N",
            help="numbers in a usable vector; default: 64",
        )
        run_group = command.add_argument_group("run")
        run_group.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        run_group.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as a new Parquet table instead of showing it",
        )
        run_group.add_argument(
            "--show", type=int, default=40, metavar="ROWS", help="default: %(default)s"
        )
    return parser


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _options(target: Callable[..., Any]) -> dict[str, tuple[Any, Any]]:
    """Map each option of a job or dataclass to its type and default, unwrapping optional types."""
    hints = typing.get_type_hints(target).items()
    param_types = {
        name: typing.get_args(hint)[0] if isinstance(hint, types.UnionType) else hint
        for name, hint in hints
    }
    params = inspect.signature(target).parameters.items()
    return {
        name: (param_types[name], param.default)
        for name, param in params
        if name not in ("spark", "inputs")
    }


def _add_flags(
    parser: argparse.ArgumentParser,
    target: Callable[..., Any],
    title: str = "job options",
) -> None:
    """Add a flag for each option, skipping those that can only be passed programmatically, such as DataFrames."""
    group = parser.add_argument_group(
        title, _get_help_text(target) if dataclasses.is_dataclass(target) else None
    )
    for name, (param_type, default) in _options(target).items():
        help_text = None if default is None else "default: %(default)s"
        if default is inspect.Parameter.empty:
            group.add_argument(_to_flag(name), type=param_type, required=True)
        elif dataclasses.is_dataclass(param_type):
            _add_flags(parser, param_type, name)
        elif typing.get_origin(param_type) is Sequence:
            group.add_argument(
                _to_flag(name),
                type=typing.get_args(param_type)[0],
                nargs="*",
                default=default,
                help=help_text,
            )
        elif param_type in (int, float, str):
            group.add_argument(
                _to_flag(name), type=param_type, default=default, help=help_text
            )


def _get_help_text(target: Callable[..., Any]) -> str:
    return inspect.getdoc(target).replace("``", "")


def _build_kwargs(target: Callable[..., Any], args: dict[str, Any]) -> dict[str, Any]:
    return {
        name: (
            param_type(**_build_kwargs(param_type, args))
            if dataclasses.is_dataclass(param_type)
            else args.get(name, default)
        )
        for name, (param_type, default) in _options(target).items()
    }
