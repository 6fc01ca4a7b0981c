"""Registry of named queries from all packages. Each takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyport.cleaning import queries as cleaning
from tallyport.drops import queries as drops
from tallyport.learning import queries as learning
from tallyport.marts import queries as marts
from tallyport.plans import queries as plans
from tallyport.quality import queries as quality
from tallyport.sources import queries as sources

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (sources, quality, cleaning, drops, plans, marts, learning)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
