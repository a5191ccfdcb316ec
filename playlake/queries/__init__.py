"""Named queries. Each takes a session and a landing folder and returns a DataFrame of flat rows."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playlake.queries import ingest, learning, matching, reports, streams, tables

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Every query by name."""
    return {
        name: member
        for module in (ingest, matching, tables, reports, learning, streams)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
