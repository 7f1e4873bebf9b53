"""Command-line interface: ``stayrank JOB --data DIR [--output DIR] [options]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Mapping, Sequence
from dataclasses import asdict, is_dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from stayrank import plans, streaming
from stayrank.plans.steps import StepFailed
from stayrank.registry import JOBS, Job
from stayrank.session import build_session
from stayrank.sources.scratch import scratch_scope
from stayrank.sources.workspace import Workspace

log = logging.getLogger("stayrank")

EXIT_FAILURE = 1
EXIT_REJECTED = 2


def available_jobs() -> dict[str, Job]:
    """Import all job modules to register their jobs, and return the registry."""
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            if not module.name.endswith("_sql"):
                importlib.import_module(module.name)
    return JOBS


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got '{text}'")
    return key, value


def _keyword_defaults(job: Job) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def _option_defaults(job: Job) -> dict[str, object]:
    """Return the job's keyword-only defaults with dataclasses flattened. Arguments override same-named fields."""
    options = {}
    for name, default in _keyword_defaults(job).items():
        options = (
            asdict(default) | options
            if is_dataclass(default)
            else options | {name: default}
        )
    return options


def _build_job_kwargs(job: Job, options: Mapping[str, object]) -> dict[str, object]:
    kwargs = _keyword_defaults(job)
    for name, default in kwargs.items():
        if is_dataclass(default):
            fields = asdict(default).keys() - kwargs.keys()
            kwargs[name] = replace(
                default, **{field: options[field] for field in fields}
            )
        else:
            kwargs[name] = options[name]
    return kwargs


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {"type": type(default[0]), "nargs": "+"}
    else:
        kwargs = {"type": str if default is None else type(default)}
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help=f"default: {default}",
        **kwargs,
    )


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stayrank", description="Run one Spark job over a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data", required=True, metavar="DIR", help="folder with the input tables"
        )
        subparser.add_argument("--output", metavar="DIR", help="folder for the results")
        subparser.add_argument(
            "--master", help="Spark master, if the Spark configuration names none"
        )
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for option, default in _option_defaults(job).items():
            _add_option(subparser, option, default)
    return parser


def _run_job(
    spark: SparkSession, job: Job, data: str, output: str | None, **options
) -> DataFrame:
    options = _build_job_kwargs(job, options)
    if "output_dir" not in inspect.signature(job).parameters:
        report_df = job(spark, data, **options)
        return (
            Workspace(spark, output).write(report_df, f"reports/{job.__name__}")
            if output
            else report_df
        )
    workspace = Workspace(spark, output)
    log.info("Results go to %s", workspace.root)
    return job(spark, data, workspace.root, **options)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one of ``jobs`` (default: the recommender jobs), show the first result rows and return the exit code."""
    jobs = jobs or available_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(options.pop("master"), dict(options.pop("conf")))
    try:
        with scratch_scope(spark):
            _run_job(spark, jobs[options.pop("job")], **options).show()
    except StepFailed as exc:
        log.error("%s", exc, exc_info=exc.__cause__)
        return EXIT_FAILURE
    except ValueError as exc:
        log.error("%s", exc)
        return EXIT_REJECTED
    return 0
