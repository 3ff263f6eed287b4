"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starledger.queries import (
    curated,
    loading,
    quality,
    reports,
    samples,
    sentiment,
    streams,
    text,
    upkeep,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions by name. Each takes a session and a folder first."""
    return {
        name: function
        for module in (
            loading,
            curated,
            upkeep,
            quality,
            reports,
            samples,
            text,
            sentiment,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }
