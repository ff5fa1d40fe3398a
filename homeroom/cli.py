"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from pkgutil import iter_modules
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from homeroom import plans, streaming
from homeroom.model.encoding import TrainingSetError
from homeroom.session import start_session
from homeroom.sources.schemas import SchemaError
from homeroom.sources.storage import replace_table

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return the job packages' public functions taking ``spark`` and ``data_dir``, by name."""
    modules = [
        import_module(module.name)
        for package in (plans, streaming)
        for module in iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser for the ``job``, its ``result`` output path and its arguments."""
    parser = argparse.ArgumentParser(
        prog="homeroom", description="Student retention analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(jobs().items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder that holds the source tables")
        subparser.add_argument(
            "--result", help="Parquet table to replace with the returned rows"
        )
        type_hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            option = subparser.add_argument(
                flag, **_argparse_options(type_hints[parameter.name])
            )
            option.default, option.help = parameter.default, _format_default_help(
                parameter.default
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print its row count. Rows contain personal data and are never printed."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("homeroom").setLevel(logging.INFO)
    job = args.pop("job")
    result_path = args.pop("result")
    try:
        result = job(start_session(), **args)
    except (SchemaError, TrainingSetError, FileExistsError) as error:
        raise SystemExit(f"{job.__name__}: {error}") from None
    if result_path:
        result = replace_table(result, result_path)
    print(f"{job.__name__}: {result.count()} rows")


def _format_default_help(default: object) -> str | None:
    values = default if isinstance(default, tuple) else [default]
    return None if default is None else "default: " + " ".join(map(str, values))


def _argparse_options(annotation: object) -> dict:
    """Map a bool, scalar, optional or tuple type annotation to ``add_argument`` options."""
    if annotation is bool:
        return {"action": "store_true"}
    value_type = (get_args(annotation) or [annotation])[0]
    return {
        "type": date.fromisoformat if value_type is date else value_type,
        "nargs": "+" if get_origin(annotation) is tuple else None,
    }
