"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickerpulse.plans import (
    cleaning,
    community,
    feeds,
    language,
    learning,
    market,
    results,
    trends,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        results,
        feeds,
        cleaning,
        language,
        trends,
        community,
        market,
        learning,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
