"""Registry for looking up and running predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paperkite.queries import (
    campaigns,
    captures,
    claims,
    creators,
    estimates,
    followers,
    orders,
    pages,
    payees,
    payouts,
    promotions,
    streams,
    uploads,
)
from paperkite.sinks.delivery import Report, deliver

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    payouts,
    payees,
    followers,
    campaigns,
    uploads,
    captures,
    orders,
    promotions,
    creators,
    pages,
    claims,
    streams,
    estimates,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(spark: SparkSession, query: str, data_dir: str, output: str) -> Report:
    """Run a predefined query on a data folder and write the result as a Parquet table."""
    if query not in QUERIES:
        raise ValueError(
            f"unknown query {query!r}; choose from {', '.join(sorted(QUERIES))}"
        )
    with deliver(spark, output) as delivery:
        delivery.table(query, QUERIES[query](spark, data_dir))
    return delivery.report
