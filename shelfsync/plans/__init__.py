"""Named queries over a directory of input tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write tables use a new directory under `spark.checkpoint.dir` and return the data read back from it.
Where a query can be expressed in SQL, `sql/NAME.sql` is a DuckDB reference implementation that tests compare against.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from shelfsync.plans import (
    catalog,
    matches,
    merges,
    models,
    operations,
    orders,
    pages,
    records,
    streams,
    syncs,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries in this package, keyed by name."""
    return {
        name: query
        for module in (
            syncs,
            pages,
            records,
            merges,
            catalog,
            orders,
            matches,
            operations,
            streams,
            models,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def parse_parameters(
    query: Callable[..., DataFrame], args: Sequence[str]
) -> dict[str, object]:
    """Parse `NAME=VALUE` strings into query kwargs, casting each to its default's type. Timestamps are ISO 8601."""
    _, _, *query_params = inspect.signature(query).parameters.values()
    param_types = {
        parameter.name: type(parameter.default) for parameter in query_params
    }
    parsed = {}
    for name, _, raw_value in (arg.partition("=") for arg in args):
        if name not in param_types:
            raise ValueError(
                f"{query.__name__} has no parameter {name!r}; it has: {', '.join(param_types) or 'none'}."
            )
        parsed[name] = (
            datetime.fromisoformat(raw_value)
            if param_types[name] is datetime
            else param_types[name](raw_value)
        )
    return parsed
