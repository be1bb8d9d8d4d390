"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordertide.queries import (
    capture,
    curation,
    estimates,
    lifecycle,
    quality,
    runs,
    sales,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    runs,
    capture,
    curation,
    warehouse,
    quality,
    sales,
    lifecycle,
    streams,
    estimates,
)

# Register every public function defined in these modules as a query.
QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
