"""Command-line interface. Each job is a subcommand whose keyword arguments are exposed as options."""

import argparse
import dataclasses
import inspect
import logging
import pkgutil
import types
import typing
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame

from splitline.plans import (
    cleaning,
    crawl,
    datasets,
    end_to_end,
    evaluation,
    feeds,
    imputation,
    publishing,
    reports,
    studies,
    training,
)
from splitline.session import build_session
from splitline.streaming import jobs as streaming

Jobs = Mapping[str, Callable[..., DataFrame]]

_DIR_ARG_HELP = {
    "data_dir": "folder that holds the input tables",
    "study_dir": "folder that holds a published study",
}


def discover_jobs(*modules: types.ModuleType) -> Jobs:
    """Return the public functions whose first two parameters are ``spark`` and an input directory, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and any(
            list(inspect.signature(function).parameters)[:2] == ["spark", dir_arg]
            for dir_arg in _DIR_ARG_HELP
        )
    }


JOBS = discover_jobs(
    *(crawl, feeds, cleaning, imputation, publishing, end_to_end),
    *(studies, datasets, training, evaluation, reports, streaming),
)


def build_parser(
    jobs: Jobs = JOBS, program: str = "splitline"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description="Runs one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description, (_, dir_param, *option_params) = inspect.getdoc(
            job
        ), _flatten_parameters(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(dir_param.name, help=_DIR_ARG_HELP[dir_param.name])
        for param in option_params:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **_build_argument_kwargs(param)
            )
        subparser.add_argument(
            "--result-dir",
            help="new folder for the whole result as Parquet, instead of a preview",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS, program: str = "splitline"
) -> None:
    """Run the job selected on the command line, then show its result or write it as Parquet."""
    options = vars(build_parser(jobs, program).parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("splitline").setLevel(logging.INFO)
    result_df = _call_with_options(
        jobs[options["job"]], options | {"spark": build_session()}
    )
    if options["result_dir"]:
        result_df.write.parquet(options["result_dir"])
    else:
        result_df.show()


def _flatten_parameters(function: Callable) -> Iterator[inspect.Parameter]:
    """Yield the function's parameters, recursively expanding dataclass parameters into their fields."""
    for param in inspect.signature(function).parameters.values():
        yield from (
            _flatten_parameters(arg_type)
            if dataclasses.is_dataclass(arg_type := param.annotation)
            else [param]
        )


def _call_with_options(function: Callable, options: Mapping[str, object]):
    def resolve_argument(param: inspect.Parameter) -> object:
        is_dataclass = dataclasses.is_dataclass(param.annotation)
        return (
            _call_with_options(param.annotation, options)
            if is_dataclass
            else options[param.name]
        )

    return function(
        *map(resolve_argument, inspect.signature(function).parameters.values())
    )


def _build_argument_kwargs(param: inspect.Parameter) -> dict:
    arg_type = param.annotation
    if isinstance(arg_type, types.UnionType):
        arg_type = typing.get_args(arg_type)[0]
    if typing.get_origin(arg_type) is Callable:
        return {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"}
    if arg_type is bool:
        return {"action": "store_true"}
    kwargs = (
        {"type": typing.get_args(arg_type)[0], "nargs": "+"}
        if typing.get_origin(arg_type) is Sequence
        else {"type": arg_type}
    )
    if param.default is inspect.Parameter.empty:
        return kwargs | {"required": True}
    help_text = None if param.default is None else "default: %(default)s"
    return kwargs | {"default": param.default, "help": help_text}
