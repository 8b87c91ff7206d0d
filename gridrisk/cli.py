"""Command-line interface with one subcommand per job and its keyword arguments as options."""

import argparse
import datetime as dt
import importlib
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence

from gridrisk import plans, streaming
from gridrisk.session import build_session
from gridrisk.workspace import SHARED_FOLDER_SETTING

_PARSERS = {dt.date: dt.date.fromisoformat, dt.datetime: dt.datetime.fromisoformat}


def discover_jobs() -> dict[str, Callable]:
    """Return jobs by name: public functions whose first parameters are ``(spark, data_dir)``."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_argparse_kwargs(parameter: inspect.Parameter) -> dict:
    """Infer ``add_argument`` keyword arguments from a parameter's type annotation."""
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(annotation) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    value_type = next(iter(typing.get_args(annotation)), annotation)
    nargs_kwargs = {"nargs": "+"} if typing.get_origin(annotation) is Sequence else {}
    return {"type": _PARSERS.get(value_type, value_type), **nargs_kwargs}


def build_parser(
    jobs: Mapping[str, Callable] | None = None,
    prog: str = "gridrisk",
    description: str = "Wildfire-risk jobs on Spark.",
) -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each of ``jobs``, defaulting to ``discover_jobs()``."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("data_dir", help="folder of the source tables")
    common.add_argument("--master", help="Spark master; leave out under spark-submit")
    common.add_argument("--shared-dir", help=f"sets {SHARED_FOLDER_SETTING}")
    common.add_argument("--result", help="new folder to write the result to as Parquet")
    parser = argparse.ArgumentParser(prog=prog, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((jobs or discover_jobs()).items()):
        doc = inspect.getdoc(job)
        summary = doc.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_get_argparse_kwargs(parameter),
            )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run a job and write its output to ``--result`` if given, otherwise show the first rows."""
    options = vars((parser or build_parser()).parse_args(argv))
    job, master, shared_dir, out_dir = map(
        options.pop, ("job", "master", "shared_dir", "result")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridrisk").setLevel(logging.INFO)
    result_df = job(
        build_session(
            master, {SHARED_FOLDER_SETTING: shared_dir} if shared_dir else {}
        ),
        **options,
    )
    if out_dir:
        result_df.write.parquet(out_dir)
    else:
        result_df.show(40, truncate=40)
