"""Registry of the jobs exposed by the CLI."""

from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function taking (spark, data_dir) as a CLI command; keyword-only arguments become options."""
    JOBS[function.__name__] = function
    return function
