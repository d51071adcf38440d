"""Job registry for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from parcelval.plans import (
    branches,
    demand,
    experiments,
    listings,
    quotes,
    report,
    sessions,
    statistics,
    steps,
    streams,
    training,
    valuation,
)

JOB_MODULES = (
    listings,
    statistics,
    training,
    experiments,
    report,
    quotes,
    sessions,
    valuation,
    demand,
    branches,
    streams,
    steps,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
