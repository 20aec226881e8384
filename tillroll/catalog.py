"""Registry of built-in queries: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import queries as analytics
from tillroll.models import queries as models
from tillroll.operators import queries as operators
from tillroll.plans import queries as plans
from tillroll.quality import queries as quality
from tillroll.sketches import queries as sketches
from tillroll.sources import queries as sources
from tillroll.streaming import queries as streaming
from tillroll.synthetic import queries as synthetic

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    plans,
    sources,
    operators,
    synthetic,
    quality,
    analytics,
    streaming,
    sketches,
    models,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
