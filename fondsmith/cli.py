"""Command-line interface to apply a folder of sheets, retry or undo a run, or run a job by name."""

import argparse
import dataclasses
import datetime
import inspect
import logging
import typing
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from fondsmith.config import ApplyConfig
from fondsmith.jobs import all_jobs
from fondsmith.plans import editing
from fondsmith.plans.editing.apply import apply_folder, retry_folder
from fondsmith.plans.editing.undo import undo_run
from fondsmith.session import build_session
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.outputs import Run


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _get_job_options(job: Callable) -> Iterator[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return (
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    )


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: type, default: object
) -> None:
    flag = "--" + name.replace("_", "-")
    if arg_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    converter = datetime.date.fromisoformat if arg_type is datetime.date else arg_type
    help_text = None if default is None else "default: %(default)s"
    parser.add_argument(flag, type=converter, default=default, help=help_text)


def _add_job(subparsers, name: str, job: Callable) -> None:
    """Add a job subcommand with one option per keyword-only parameter or dataclass field."""
    subparser = subparsers.add_parser(
        name, help=_get_job_summary(job), description=inspect.getdoc(job)
    )
    subparser.add_argument("data_dir", help="the folder of catalogue tables")
    subparser.add_argument(
        "--save", metavar="PATH", help="write the result there as Parquet"
    )
    for option in _get_job_options(job):
        if option.name == "output_dir" and job.__module__.startswith(editing.__name__):
            subparser.add_argument(
                "--output-dir", required=True, help="keeps backups and snapshots"
            )
        elif dataclasses.is_dataclass(option.default):
            for field, default in dataclasses.asdict(option.default).items():
                _add_option(subparser, field, type(default), default)
        else:
            arg_type, *_ = typing.get_args(option.annotation) or [option.annotation]
            _add_option(subparser, option.name, arg_type, option.default)
    subparser.set_defaults(action=_run_job, job=job)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    def resolve_option(option: inspect.Parameter) -> object:
        if not dataclasses.is_dataclass(option.default):
            return getattr(args, option.name)
        fields = dataclasses.asdict(option.default)
        return type(option.default)(**{field: getattr(args, field) for field in fields})

    options = {
        option.name: resolve_option(option) for option in _get_job_options(args.job)
    }
    result: DataFrame = args.job(spark, args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def _apply(spark: SparkSession, args: argparse.Namespace) -> None:
    outcomes = apply_folder(spark, args.settings)
    outcomes.groupBy("mode", "status").count().orderBy("mode", "status").show()


def _retry(spark: SparkSession, args: argparse.Namespace) -> None:
    retry_log = retry_folder(spark, args.settings)
    retry_log.groupBy("first_status", "status").count().orderBy(
        "first_status", "status"
    ).show()


def _undo(spark: SparkSession, args: argparse.Namespace) -> None:
    run = Run(spark, args.settings.output_folder, args.settings.run_id)
    for outcome, count in undo_run(
        run, Catalogue(spark, args.settings.catalogue_folder)
    ).items():
        print(f"Records {outcome}: {count}")


def _settings(path: str) -> ApplyConfig:
    try:
        return ApplyConfig.load(path)
    except (OSError, TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fondsmith", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job, action in (
        ("apply", apply_folder, _apply),
        ("retry", retry_folder, _retry),
        ("undo", undo_run, _undo),
    ):
        subparser = subparsers.add_parser(
            name, help=_get_job_summary(job), description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "settings", type=_settings, help="a JSON file; see the README"
        )
        subparser.set_defaults(action=action)
    for name, job in sorted(all_jobs().items()):
        _add_job(subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("fondsmith").setLevel(logging.INFO)
    args.action(build_session(args.master), args)
