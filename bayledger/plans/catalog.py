"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bayledger.plans import (
    building,
    checking,
    dashboards,
    loading,
    modelling,
    reporting,
    steps,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        loading,
        building,
        upkeep,
        checking,
        reporting,
        dashboards,
        streams,
        modelling,
        steps,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
