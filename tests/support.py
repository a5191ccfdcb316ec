"""Test helpers for building small landing folders and comparing results."""

import io
import json
import math
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter

from playlake.session import session_settings
from playlake.sources import schemas
from playlake.sources.files import HadoopPath
from playlake.sources.store import TableStore

LANDING_TABLES = {
    table.name: table
    for table in (
        *schemas.ALL_SOURCES,
        schemas.RATINGS,
        schemas.SHEETS,
        *schemas.LEGACY_DUMPS.values(),
    )
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def parse_utc(text: str) -> datetime:
    """Parse text like '03-01' or '03-01 12:30' as a UTC timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}").replace(tzinfo=UTC)


class LandingBuilder:
    """Builder for a landing folder. Each `deliver` call writes one file per table with new rows."""

    def __init__(self, folder: Path):
        self._folder = folder
        self._pending = defaultdict(list)
        self._delivered = defaultdict(list)
        self._ids = count(1)

    def respond(
        self, table, body, fetched="01-10", landed=None, status=200, copies=1, **request
    ):
        """Add a raw response. The body is serialized as JSON unless it is a string or None."""
        row = {
            "response_id": next(self._ids),
            "fetched_at": parse_utc(fetched),
            "landed_at": parse_utc(landed or fetched),
            "status": status,
            "body": body if body is None or isinstance(body, str) else json.dumps(body),
            **request,
        }
        self._pending[table] += [row] * copies
        return row["response_id"]

    def owned(self, account_id, *games, **kwargs):
        """Add a library response. Each game is a dict or (app ID, title, minutes, last played)."""
        fields = ("appid", "name", "playtime_forever", "rtime_last_played")
        games = [
            game if isinstance(game, dict) else dict(zip(fields, game))
            for game in games
        ]
        body = {"response": {"games": games}}
        return self.respond("raw_owned", body, account_id=account_id, **kwargs)

    def wishlist(self, account_id, page, titles, **kwargs):
        body = {str(app_id): {"name": title} for app_id, title in titles.items()} or []
        return self.respond(
            "raw_wishlist", body, account_id=account_id, page=page, **kwargs
        )

    def achievements(self, account_id, app_id, *entries, success=True, **kwargs):
        """Add an achievements response. Each entry is (name, achieved, unlock time)."""
        records = [dict(zip(("apiname", "achieved", "unlocktime"), e)) for e in entries]
        body = {"playerstats": {"success": success, "achievements": records}}
        request = {"account_id": account_id, "steam_appid": app_id}
        return self.respond("raw_achievements", body, **request, **kwargs)

    def page(self, app_id, html, **kwargs):
        return self.respond("raw_store_pages", html, steam_appid=app_id, **kwargs)

    def played(self, account_id, *titles, **kwargs):
        """Add a console played-titles response. Each title is a dict or (ID, name, duration)."""
        fields = ("titleId", "name", "playDuration")
        titles = [t if isinstance(t, dict) else dict(zip(fields, t)) for t in titles]
        body = {"titles": [{"category": "ps4_game", **title} for title in titles]}
        return self.respond("raw_played", body, account_id=account_id, **kwargs)

    def trophies(self, account_id, title_id, *trophy_sets, **kwargs):
        body = {"titles": [{"trophyTitles": trophy_sets}]}
        request = {"account_id": account_id, "ps_np_title_id": title_id}
        return self.respond("raw_trophies", body, **request, **kwargs)

    def game(self, game, name=None, fetched="01-10", landed=None, **fields):
        """Add a catalog record. Pass genres, themes, keywords and platforms as lists of names."""
        for field in ("genres", "themes", "keywords", "platforms"):
            if field in fields:
                fields[field] = [{"name": label} for label in fields[field]]
        body = {"id": game, "name": name, **fields}
        return self.respond("raw_catalog_games", body, fetched, landed)

    def link(self, link_id, game, path, category=13, **kwargs):
        url = f"https://shop.example{path}"
        body = {"id": link_id, "game": game, "url": url, "category": category}
        return self.respond("raw_catalog_links", body, **kwargs)

    def search(self, text, *games, **kwargs):
        body = [{"id": game, "name": name} for game, name in games]
        return self.respond("raw_title_searches", body, search_text=text, **kwargs)

    def rate(self, account_id, game, rating, rated_at="01-10", copies=1):
        row = {"rating_id": next(self._ids), "account_id": account_id, "igdb_id": game}
        row |= {
            "personal_rating": rating,
            "rated_at": parse_utc(rated_at),
            "landed_at": parse_utc(rated_at),
        }
        self._pending["ratings"] += [row] * copies

    def sheet(self, account_id, game, **values):
        self._pending["games_data"].append(
            {"account_id": account_id, "igdb_id": game, **values}
        )

    def dumped(self, table, account_id, **values):
        self._pending[f"dump_{table}"].append({"account_id": account_id, **values})

    def redeliver(self) -> None:
        """Queue all previously written rows again to simulate duplicate delivery."""
        for name, delivered_rows in self._delivered.items():
            self._pending[name] += delivered_rows

    def deliver(self) -> str:
        """Write the pending rows to Parquet and return the landing folder path."""
        for name, table in LANDING_TABLES.items():
            folder = self._folder / f"{name}.parquet"
            if self._pending[name] or not folder.exists():
                folder.mkdir(parents=True, exist_ok=True)
                columns = (column.split() for column in table.schema.split(","))
                schema = pa.schema(
                    [(column, _ARROW_TYPES[dtype]) for column, dtype in columns]
                )
                self._delivered[name] += self._pending[name]
                arrow_table = pa.Table.from_pylist(self._pending.pop(name), schema)
                pq.write_table(arrow_table, folder / f"part-{next(self._ids)}.parquet")
        return str(self._folder)


def make_store_page(reviews=(), description=None, tags=()) -> str:
    review_template = (
        '<span class="nonresponsive_hidden responsive_reviewdesc">{}</span>'
    )
    parts = [review_template.format(review) for review in reviews]
    if description is not None:
        parts.append(f'<div class="game_description_snippet">{description}</div>')
    parts += [f'<a class="app_tag">{tag}</a>' for tag in tags]
    return f"<html><body>{''.join(parts)}</body></html>"


def make_trophy_set(name: str, progress: float, earned: tuple[int, ...]) -> dict:
    """Build a set of 18 trophies. `earned` holds the counts per grade, from bronze to platinum."""
    grades = ("bronze", "silver", "gold", "platinum")
    return {
        "npCommunicationId": name,
        "progress": progress,
        "earnedTrophies": dict(zip(grades, earned)),
        "definedTrophies": dict(zip(grades, (10, 5, 2, 1))),
    }


def reference_similarity(a: str | None, b: str | None) -> int:
    """Score title similarity (0-100) using the textbook longest common subsequence algorithm."""
    if not a or not b:
        return 0
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(prev_row[j] + 1 if x == y else max(row[j], prev_row[j + 1]))
    return round(100 * (2 * row[-1] / (len(a) + len(b))))


class SimulatedCrash(Exception):
    """Raised to simulate a crash in tests."""


@contextmanager
def stop_at_commit(number: int, published: bool = False):
    """Simulate a crash during the block's n-th commit, after its table data is written.

    The crash occurs before the commit is published, or just after if `published` is true.
    """
    original_create_text = HadoopPath.create_text
    commit_counter = count(1)

    def create_text_or_crash(location: HadoopPath, text: str) -> None:
        should_crash = "/_commits/" in location.path and next(commit_counter) == number
        if published or not should_crash:
            original_create_text(location, text)
        if should_crash:
            raise SimulatedCrash

    with patch.object(HadoopPath, "create_text", create_text_or_crash):
        yield


@contextmanager
def committed_rows() -> Iterator[dict[str, DataFrame]]:
    """Capture the DataFrame of the latest change committed to each table within the block."""
    original_commit = TableStore.commit
    dfs_by_table = {}

    def spy_commit(store: TableStore, *changes, marks=None) -> None:
        dfs_by_table.update({change.table: change.rows for change in changes})
        original_commit(store, *changes, marks=marks)

    with patch.object(TableStore, "commit", spy_commit):
        yield dfs_by_table


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written within the block, to a table or to temporary storage."""
    original_init = DataFrameWriter.__init__
    written_dfs = []

    def spy_init(writer: DataFrameWriter, df: DataFrame) -> None:
        written_dfs.append(df)
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", spy_init):
        yield written_dfs


@contextmanager
def stored_rows_read() -> Iterator[list[int]]:
    """Capture the total row count of the input files for each table read within the block."""
    original_read, row_counts = TableStore.read, []

    def spy_read(store: TableStore, *args) -> DataFrame:
        df = original_read(store, *args)
        files = (urlparse(file).path for file in df.inputFiles())
        row_counts.append(sum(pq.read_metadata(file).num_rows for file in files))
        return df

    with patch.object(TableStore, "read", spy_read):
        yield row_counts


def count_scanned_rows(df: DataFrame, folder: str = "") -> int:
    """Run the query and count the rows output by Parquet scans under `folder`, before filters."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.toArrow()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaf.metrics().apply("numOutputRows").value()
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
        and folder in leaf.relation().location().rootPaths().toString()
    )


def count_file_scans(df: DataFrame, folder: str) -> int:
    """Count the Parquet scans under `folder` in the query's physical plan."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return sum(
        leaf.nodeName().startswith("Scan parquet")
        and folder in leaf.relation().location().rootPaths().toString()
        for leaf in map(leaves.apply, range(leaves.size()))
    )


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        [_normalize_to_utc(v) for v in table[name].to_pylist()]
        for name in columns or table.column_names
    ]
    return sorted(
        zip(*values), key=lambda row: [(v is not None, _to_sort_key(v)) for v in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring order and within floating-point tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    columns = actual.column_names
    assert sorted(columns) == sorted(expected.column_names)
    for actual_row, expected_row in zip(
        rows(actual, *columns), rows(expected, *columns)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}: {actual_row} is not {expected_row}"
    assert actual.num_rows == expected.num_rows


def get_explain_output(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final adaptive query execution (AQE) plan."""
    df.toArrow()
    return get_explain_output(df).rsplit("== Initial Plan ==", 1)[0]


def _normalize_to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _to_sort_key(value):
    return float(f"{value:.9g}") if isinstance(value, float) else value


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right and type(left) is type(right)
