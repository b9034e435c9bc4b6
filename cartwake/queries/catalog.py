"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cartwake.queries import (
    audience,
    audits,
    effectiveness,
    inputs,
    learning,
    streams,
    targeting,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name, in workflow order."""
    return {
        name: member
        for module in (
            inputs,
            audience,
            effectiveness,
            targeting,
            audits,
            streams,
            learning,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
