"""Catalog for looking up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ridewait.plans.forecasts import queries as forecasts
from ridewait.plans.live import queries as live
from ridewait.plans.logs import queries as logs
from ridewait.plans.places import queries as places
from ridewait.plans.quality import queries as quality
from ridewait.plans.stages import queries as stages
from ridewait.plans.typical import queries as typical
from ridewait.plans.waits import queries as waits


def query_catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all query modules, keyed by name."""
    return {
        name: function
        for module in (typical, logs, live, quality, waits, places, forecasts, stages)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
