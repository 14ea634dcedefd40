"""What makes a function a job."""

import importlib
import pkgutil
from collections.abc import Callable, Sequence
from functools import wraps
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from wickline import plans, streaming
from wickline.sources.scratch import run_with_cleanup

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Offers a function on the command line, and frees its scratch tables when it returns."""

    @wraps(function)
    def run(spark: SparkSession, *args, **options) -> DataFrame:
        return run_with_cleanup(spark, lambda: function(spark, *args, **options))

    _JOBS[function.__name__] = run
    return run


def all_jobs(packages: Sequence[ModuleType] = (plans, streaming)) -> dict[str, Job]:
    """Every job of some packages, by name."""
    modules = {
        importlib.import_module(f"{package.__name__}.{module.name}").__name__
        for package in packages
        for module in pkgutil.iter_modules(package.__path__)
    }
    return {
        name: function
        for name, function in _JOBS.items()
        if function.__module__ in modules
    }
