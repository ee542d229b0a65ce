"""Command-line interface: one subcommand per job, with the job's keyword-only parameters as its options."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from tuneloom import plans, streaming
from tuneloom.runtime import build_session
from tuneloom.sources import names
from tuneloom.sources.warehouse import Warehouse
from tuneloom.streaming.landing import Landing

log = logging.getLogger("tuneloom")

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs by name. A job's first parameters are ``spark, data_dir, output_dir``."""
    jobs = {}
    for package in [plans, streaming]:
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:3] == [
                    "spark",
                    "data_dir",
                    "output_dir",
                ]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _import_function(name: str) -> Callable:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    if isinstance(annotation, UnionType):
        annotation = next(
            member_type
            for member_type in get_args(annotation)
            if member_type is not NoneType
        )
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Sequence:
        return {"nargs": "*", "type": get_args(annotation)[0]}
    if get_origin(annotation) is Callable:
        return {"type": _import_function, "metavar": "MODULE:FUNCTION"}
    return {"type": annotation}


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    is_streaming = "landing" in inspect.signature(job).parameters
    subparser.set_defaults(job=job)
    subparser.add_argument(
        "--data", help="folder of input tables, each named <table>.parquet"
    )
    subparser.add_argument(
        "--output", required=is_streaming, help="folder in which jobs keep their tables"
    )
    subparser.add_argument(
        "--namespace",
        help="keep the output folder's tables named in this Spark catalog namespace",
    )
    subparser.add_argument(
        "--save-as", metavar="TABLE", help="store the job's result under this name"
    )
    subparser.add_argument(
        "--save-to-catalog",
        metavar="TABLE",
        help="replace this Spark catalog table by the result",
    )
    subparser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
    )
    subparser.add_argument(
        "--master", help="Spark master URL, unless spark-submit gives one"
    )
    if is_streaming:
        subparser.add_argument(
            "--landing", required=True, help="folder into which files are delivered"
        )
        subparser.add_argument(
            "--files-per-batch", type=int, default=Landing.files_per_batch
        )
        subparser.add_argument(
            "--poll-seconds", type=int, help="keep watching the folder at this interval"
        )
    for option in _get_job_options(job):
        if option.default is option.empty:
            kwargs = {"required": True}
        else:
            kwargs = {"default": option.default, "help": "default: %(default)s"}
        subparser.add_argument(
            f"--{option.name.replace('_', '-')}",
            **kwargs,
            **_get_argparse_kwargs(option.annotation),
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tuneloom", description="Listening analytics and group playlists."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in find_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        _add_job_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print the first rows of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if (args.save_as or args.namespace) and not args.output:
        parser.error("--save-as and --namespace need --output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if not args.output:
        log.warning(
            "Without --output, the tables that this job stores are discarded when it ends."
        )

    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    if "landing" in args:
        options["landing"] = Landing(
            args.landing, args.files_per_batch, args.poll_seconds
        )
    spark = build_session(args.master)
    try:
        if args.namespace:
            names.register_tables(
                Warehouse(spark, args.data, args.output), args.namespace
            )
        result_df = args.job(spark, args.data, args.output, **options)
    except (ValueError, FileNotFoundError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
    if args.save_as:
        result_df = Warehouse(spark, args.data, args.output).replace(
            args.save_as, result_df
        )
    if args.save_to_catalog:
        result_df.write.saveAsTable(args.save_to_catalog, mode="overwrite")
        result_df = spark.table(args.save_to_catalog)
    if args.show:
        result_df.show(args.show)
