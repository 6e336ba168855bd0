"""Run one of the library's jobs on Spark."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tacklewise.operators.classifiers import ALL_CLASSIFIERS
from tacklewise.plans import (
    balancing,
    baselines,
    cleaning,
    clusters,
    comparison,
    deliveries,
    features,
    importance,
    imputation,
    leaderboards,
    merging,
    named_files,
    predictions,
    quality,
    storage,
    study,
    tuning,
)
from tacklewise.plans.examples import NoExamplesError
from tacklewise.session import session_builder
from tacklewise.sources.csv_headers import UnfitFileError
from tacklewise.streaming import leaderboards as streamed_boards
from tacklewise.streaming import tables as streamed_tables

JOB_MODULES = (
    study,
    leaderboards,
    deliveries,
    named_files,
    storage,
    quality,
    merging,
    cleaning,
    imputation,
    balancing,
    features,
    predictions,
    comparison,
    tuning,
    importance,
    clusters,
    baselines,
    streamed_tables,
    streamed_boards,
)


def week_number(text: str) -> int | None:
    return None if text == "none" else int(text)


# Job parameters exposed as command-line options.
OPTIONS = {
    "source_dir": {
        "help": "folder of source tables, as Parquet or as headed CSV files"
    },
    "output_dir": {"help": "folder that the job's datasets are saved into"},
    "sets_dir": {"help": "folder that holds the saved sets 'train' and 'test'"},
    "file_list": {"help": "a CSV file with the columns path, table and week"},
    "classifier": {"choices": list(ALL_CLASSIFIERS), "help": "the classifier to train"},
    "week": {
        "type": week_number,
        "help": "a week's number, or 'none' for files without one",
    },
    "files_per_batch": {
        "type": int,
        "help": "the most files to take into one micro-batch",
    },
    "places": {"type": int, "help": "how many leaders to name on each board"},
    "named_clubs_only": {
        "action": "store_true",
        "help": "do not rank the rows without a club",
    },
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` that require only a session and ``OPTIONS``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and _is_job(function)
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="tacklewise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "'")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job, result_dir=None)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in OPTIONS:
                # Require output_dir so that datasets don't end up in the checkpoint directory.
                required = (
                    parameter.default is parameter.empty
                    or parameter.name == "output_dir"
                )
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag, required=required, **OPTIONS[parameter.name]
                )
        subparser.add_argument(
            "--result-dir",
            help="a new folder for all returned rows, instead of showing a few",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    try:
        result = job(session_builder().getOrCreate(), **options)
    except (
        NoExamplesError,
        UnfitFileError,
        FileNotFoundError,
        FileExistsError,
    ) as error:
        print(error, file=sys.stderr)
        return 1
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=60)
    return 0


def _is_job(function: Callable) -> bool:
    first, *rest = inspect.signature(function).parameters.values()
    params_supported = all(p.name in OPTIONS or p.default is not p.empty for p in rest)
    return first.name == "spark" and params_supported
