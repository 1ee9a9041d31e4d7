"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lanewatch.plans import detection, loading, preprocessing, reporting, streams

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (preprocessing, loading, detection, reporting, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
