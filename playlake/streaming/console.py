"""Streaming jobs for console API responses."""

from pyspark.sql.streaming import StreamingQuery

from playlake.operators.console import (
    deduplicate_console_titles,
    scan_played_titles,
    trophy_totals,
)
from playlake.sources import routing, schemas
from playlake.sources.routing import FETCH_ORDER
from playlake.sources.store import Append
from playlake.streaming.repeats import deduplicate_stream
from playlake.streaming.runner import StreamRun

PLAYED_TROPHIES = "played_trophies"

_HOUR_MICROS = 3_600_000_000


def pair_played_with_trophies(run: StreamRun) -> StreamingQuery:
    """Join played titles to trophies fetched up to an hour later and append to `played_trophies`.

    Each played row is exploded into its own hourly bucket and the next. With the hour in the join
    key, a frequently polled title matches only two hours of responses, not its entire history.
    """
    played_responses_df = routing.read_usable_responses(
        run.read(schemas.PLAYED), schemas.PLAYED_MINUTES
    )
    trophy_responses_df = routing.read_usable_responses(
        run.read(schemas.TROPHIES), schemas.TROPHIES
    )
    title_keys = ["account_id", "ps_np_title_id"]
    played_df = scan_played_titles(
        deduplicate_console_titles(played_responses_df), *FETCH_ORDER
    ).selectExpr(
        *title_keys,
        "response_id AS played_response_id",
        "unix_micros(fetched_at) AS listed",
        "playtime",
    )
    trophies_df = trophy_totals(trophy_responses_df, *FETCH_ORDER).selectExpr(
        *title_keys,
        "response_id AS trophy_response_id",
        "unix_micros(fetched_at) AS answered",
        "completed_trophies",
        "trophy_weighted_progress",
    )
    played_df = deduplicate_stream(
        played_df, "played_response_id", "ps_np_title_id"
    ).selectExpr(
        "*",
        f"explode(array(listed DIV {_HOUR_MICROS}, listed DIV {_HOUR_MICROS} + 1)) AS hour",
    )
    trophies_df = deduplicate_stream(trophies_df, "trophy_response_id").selectExpr(
        "*", f"answered DIV {_HOUR_MICROS} AS hour"
    )
    joined_df = (
        played_df.join(trophies_df, [*title_keys, "hour"])
        .filter(f"answered - listed BETWEEN 0 AND {_HOUR_MICROS}")
        .select(
            "played_response_id",
            "trophy_response_id",
            *title_keys,
            "playtime",
            "completed_trophies",
            "trophy_weighted_progress",
        )
    )
    return run.publish(
        joined_df, PLAYED_TROPHIES, lambda batch_df: [Append(PLAYED_TROPHIES, batch_df)]
    )
