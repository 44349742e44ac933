"""Ready-to-run queries, each a function of ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<table>.parquet``. Queries that write data use a new
workspace under the session's shared directory and read their results back from it.

The ``*_sql`` modules provide independent reference implementations in DuckDB SQL; the tests compare the results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cdcflow.queries import (
    building_blocks,
    feed,
    history,
    loads,
    reports,
    streams,
    workflows,
)

MODULES = (workflows, feed, loads, history, reports, streams, building_blocks)


def _load_repeated_passage_queries() -> (
    dict[str, Callable[[SparkSession, str], DataFrame]]
):
    """Load the query that lists repeated passages in ``documents``, if its optional subpackage is available."""
    try:
        from cdcflow.llm.queries import maximal_repeat_tree
    except ImportError:
        return {}
    return {maximal_repeat_tree.__name__: maximal_repeat_tree}


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries, keyed by function name."""
    return _load_repeated_passage_queries() | {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
