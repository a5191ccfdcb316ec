"""Helpers for running the queries' SQL statements in DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa

from playlake.queries.sql import build_statement
from tests.support import LANDING_TABLES


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the landing tables registered as views."""
    connection = duckdb.connect()
    for name in LANDING_TABLES:
        path = Path(folder) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def run_named_statement(connection: duckdb.DuckDBPyConnection, name: str) -> pa.Table:
    return connection.sql(build_statement(name)).to_arrow_table()
