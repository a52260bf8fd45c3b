"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cobasket.filesystem import child, list_names
from cobasket.plans.scratch import scratch_scope
from cobasket.queries import (
    baskets,
    candidates,
    estimates,
    graph,
    ingestion,
    itemsets,
    models,
    privacy,
    rules,
    similarity,
    stored,
    summaries,
    support,
    temporal,
    value,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    baskets,
    support,
    itemsets,
    candidates,
    stored,
    summaries,
    rules,
    temporal,
    similarity,
    graph,
    estimates,
    models,
    value,
    privacy,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(spark: SparkSession, name: str, data_dir: str, output_path: str) -> None:
    """Run a query and write its rows to ``output_path/result``, alongside any other outputs.

    Raises ``FileExistsError`` if ``output_path`` is not empty.
    """
    if list_names(spark, output_path):
        raise FileExistsError(f"{output_path} is not empty")
    query = QUERIES[name]
    output_args = (
        [output_path] if "output_dir" in inspect.signature(query).parameters else []
    )
    with scratch_scope(spark):
        query(spark, data_dir, *output_args).write.parquet(child(output_path, "result"))
