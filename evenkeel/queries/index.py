"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from evenkeel.queries import (
    data_checks,
    differences,
    gaps,
    history,
    planning,
    streams,
    table_runs,
    whole_runs,
)


def get_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in (
            whole_runs,
            table_runs,
            differences,
            data_checks,
            planning,
            gaps,
            history,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
