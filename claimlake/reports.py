"""Registry of reports that run directly on a folder of Parquet extracts."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from claimlake.analytics import overview
from claimlake.analytics import queries as analytics
from claimlake.plans import queries as plans
from claimlake.quality import previews
from claimlake.quality import queries as quality


def available_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions by name. Each takes a session and a folder, then its own options."""
    return {
        name: function
        for module in (plans, quality, previews, analytics, overview)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
