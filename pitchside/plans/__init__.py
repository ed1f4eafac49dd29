"""Query registry. Each query takes a SparkSession and the folder of a stored season, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pitchside.plans import (
    live,
    loads,
    matches,
    metrics,
    models,
    network,
    quality,
    ratings,
    reports,
    requests,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        matches,
        metrics,
        ratings,
        requests,
        reports,
        quality,
        network,
        models,
        loads,
        live,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
