"""Registry of the built-in jobs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stayflow.queries import (
    files,
    graph,
    layers,
    models,
    quality,
    recommendations,
    reports,
    runs,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: function
        for module in (
            files,
            layers,
            runs,
            quality,
            reports,
            graph,
            recommendations,
            models,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
