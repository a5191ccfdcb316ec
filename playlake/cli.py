"""Command-line interface: `playlake JOB ...` or `spark-submit playlake/__main__.py JOB ...`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from playlake.operators.app_matching import DEFAULT_AS_OF
from playlake.plans import (
    backtest,
    crawl,
    export,
    incremental,
    legacy,
    recommend,
    refresh,
    sheets,
)
from playlake.plans.accounts import refresh_accounts
from playlake.plans.catalog_dump import load_catalog_dump
from playlake.plans.catch_up import catch_up
from playlake.plans.match_report import report_match_accuracy
from playlake.queries import get_all_queries
from playlake.session import build_session
from playlake.sources.store import TableStore
from playlake.streaming import console, health, pc_store, ratings, unlocks
from playlake.streaming.runner import Backfill, StreamRun

STREAMS = {
    "libraries": pc_store.track_libraries,
    "store-changes": pc_store.track_store_changes,
    "unlocks": unlocks.publish_unlocks,
    "sessions": unlocks.track_sessions,
    "fetch-health": health.watch_fetch_health,
    "played-trophies": console.pair_played_with_trophies,
    "game-ratings": ratings.track_game_ratings,
    "game-scores": ratings.score_new_games,
}


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed.replace(tzinfo=parsed.tzinfo or UTC)


_ARGUMENTS = {
    "landing": {"help": "the folder of landed tables"},
    "output": {"help": "the folder of the table store"},
    "dump": {"help": "the folder of JSON-lines files"},
    "folder": {"help": "the folder for the flat files"},
    "cut_off": {
        "type": instant,
        "help": "replay what had landed before this time (ISO, UTC)",
    },
    "accounts": {"nargs": "+", "type": int, "help": "the ids of the accounts"},
    "job": {"choices": STREAMS},
    "name": {
        "choices": get_all_queries(),
        "metavar": "name",
        "help": "see `playlake queries`",
    },
    "table": {"nargs": "?", "help": "by default, list the tables and their folders"},
    "--tables": {
        "nargs": "+",
        "choices": refresh.TABLES,
        "help": "by default, all five",
    },
    "--strict": {
        "action": "store_true",
        "help": "write nothing if anything is rejected",
    },
    "--as-of": {
        "type": int,
        "help": f"epoch second of undated releases (default {DEFAULT_AS_OF})",
    },
    "--landed-before": {
        "type": instant,
        "help": "leave out what landed from this time on",
    },
    "--since": {
        "type": instant,
        "help": "the tables hold all that landed before this time",
    },
    "--stop-after": {
        "type": int,
        "help": "stop once this many trees are saved; a rerun goes on",
    },
    "--interval": {
        "help": "keep running, with this time between batches, such as '1 minute'"
    },
    "--backfill": {
        "action": "store_true",
        "help": "the tables are complete; files may be single",
    },
    "--save": {"help": "write the result as Parquet to this new folder"},
    "--rows": {"type": int, "help": "how many rows to show (default 20)"},
}


def export_flat(spark: SparkSession, output: str, folder: str) -> None:
    """Export the five refreshed tables as flat text files and verify the round trip."""
    export.export_tables(TableStore(spark, output), folder)


def stream(
    spark: SparkSession,
    job: str,
    landing: str,
    output: str,
    interval: str | None = None,
    backfill: bool = False,
) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    if backfill and interval:
        raise SystemExit(
            "A backfill stops at the end of its tables, so it takes no interval."
        )
    if backfill:
        run = Backfill(spark, landing, output)
    else:
        run = StreamRun(spark, landing, output, interval)
    STREAMS[job](run).awaitTermination()


def query(
    spark: SparkSession,
    name: str,
    landing: str,
    save: str | None = None,
    rows: int = 20,
) -> None:
    """Run a named query and show its first rows or save the full result."""
    result = get_all_queries()[name](spark, landing)
    if save:
        result.write.parquet(save)
    else:
        result.show(rows, truncate=40)


def show(
    spark: SparkSession, output: str, table: str | None = None, rows: int = 20
) -> None:
    """Show a published table."""
    store = TableStore(spark, output)
    if table:
        store.read(table).show(rows, truncate=40)
    else:
        for name in store.tables():
            print(name, *store.folders(name))


COMMANDS: dict[str, Callable] = {
    "refresh": refresh.refresh_tables,
    "refresh-accounts": refresh_accounts,
    "catch-up": catch_up,
    "publish": refresh.publish_tables,
    "consolidate": refresh.consolidate_landing,
    "recommend": recommend.recommend_from_sheets,
    "refresh-and-recommend": recommend.refresh_and_recommend,
    "backtest": backtest.backtest_recommendations,
    "mend-sheets": sheets.mend_sheets,
    "import-legacy": legacy.import_dumps,
    "train": recommend.train_from_sheets,
    "update-model": recommend.update_from_sheets,
    "explain": recommend.explain_saved_model,
    "tune": recommend.tune_from_sheets,
    "export": export_flat,
    "load-dump": load_catalog_dump,
    "merge-libraries": incremental.merge_libraries,
    "merge-catalog": incremental.merge_catalog,
    "rematch": incremental.rematch_apps,
    "judge-matches": report_match_accuracy,
    "route": crawl.route_landing,
    "refetch": crawl.plan_refetch,
    "compact": crawl.compact_landing,
    "stream": stream,
    "query": query,
    "show": show,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    master = arguments.pop("master")
    if command == "queries":
        for name, function in get_all_queries().items():
            print(f"{name}: {_docstring_summary(function)}")
    else:
        COMMANDS[command](
            SparkSession.getActiveSession() or build_session(master), **arguments
        )


def _build_parser() -> argparse.ArgumentParser:
    """Build the parser, exposing each command's parameters that are defined in `_ARGUMENTS`."""
    parser = argparse.ArgumentParser(
        prog="playlake", description="Game-library jobs on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not name one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        summary = _docstring_summary(function)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        for parameter in inspect.signature(function).parameters:
            for argument in {
                parameter,
                f"--{parameter.replace('_', '-')}",
            } & _ARGUMENTS.keys():
                subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
