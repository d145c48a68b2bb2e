"""Registry of jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from loadloom.plans import (
    assessment,
    backtests,
    encoding,
    features,
    forests,
    ingest,
    linear_forecasts,
    profiling,
    series,
    streams,
    study,
    tabular,
)

_MODULES = (
    ingest,
    series,
    features,
    linear_forecasts,
    backtests,
    forests,
    study,
    assessment,
    profiling,
    encoding,
    tabular,
    streams,
)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function, eval_str=True)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and _is_job(function)
}
