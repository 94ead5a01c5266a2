"""Registry for looking up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candlemill.plans import (
    bars,
    feed,
    indicators,
    market,
    models,
    quality,
    stored_bars,
    streams,
    ticks,
)

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in (
            bars,
            feed,
            indicators,
            market,
            models,
            quality,
            stored_bars,
            streams,
            ticks,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
