"""Streaming jobs that derive the unlock feed and play sessions from achievement polls."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from playlake.operators.pc_store import explode_achievements
from playlake.operators.sessions import (
    merge_session_fragments,
    pieces_of_spans,
    unlock_time_bucket,
)
from playlake.skew import skew_join
from playlake.sources import routing, schemas
from playlake.sources.store import Append, Change, ReplaceGroups, TableStore, Upsert
from playlake.streaming.repeats import aggregate_with_new_key_flag
from playlake.streaming.runner import StreamRun

UNLOCKS = "unlocks"
UNLOCK_FEED = "unlock_feed"
SESSIONS = "sessions"
_SESSION_BOUNDARIES = "session_borders"

_UNLOCK_KEY = ("account_id", "steam_appid", "apiname")
_SPAN_KEY = ("account_id", "span")


def publish_unlocks(run: StreamRun) -> StreamingQuery:
    """Append each unlock to `unlock_feed` once and upsert its earliest timestamps into `unlocks`."""
    agg_exprs = ("min(unlocktime) AS unlocktime", "min(fetched_at) AS first_seen_at")
    unlocks_df = aggregate_with_new_key_flag(
        _read_unlock_stream(run), _UNLOCK_KEY, *agg_exprs
    )

    def build_changes(batch_df: DataFrame) -> list[Change]:
        return [
            Append(UNLOCK_FEED, batch_df.filter("is_new").drop("is_new")),
            Upsert(UNLOCKS, batch_df.drop("is_new"), _UNLOCK_KEY),
        ]

    return run.publish(unlocks_df, UNLOCKS, build_changes, mode="update", reread=True)


def track_sessions(run: StreamRun) -> StreamingQuery:
    """Maintain each account's play sessions in `sessions`. Read them with `read_sessions`.

    An unlock can arrive years late and merge two sessions, so no session is ever final. That rules
    out session windows, which require a watermark. Instead, the streaming state holds events per
    account and time bucket, and each batch re-sessionizes only the buckets it has events for.
    The only stored rows it reads are the fragments at bucket boundaries, about 1 in 500.
    """

    def build_changes(fragments_df: DataFrame) -> list[Change]:
        boundaries_df = all_boundaries_df = fragments_df.filter("at_border")
        if _SESSION_BOUNDARIES in run.store.tables():
            accounts_df = boundaries_df.select("account_id")
            buckets_df = boundaries_df.select(*_SPAN_KEY)
            stored_df = skew_join(
                run.store.read(_SESSION_BOUNDARIES),
                accounts_df,
                "account_id",
                how="left_semi",
            )
            all_boundaries_df = boundaries_df.unionByName(
                stored_df.join(buckets_df, list(_SPAN_KEY), "left_anti")
            )
        # An account's boundary sessions form their own group (span -1), separate from any bucket.
        merged_df = merge_session_fragments(all_boundaries_df, "account_id").selectExpr(
            "*", "-1L span", "false at_border"
        )
        return [
            ReplaceGroups(_SESSION_BOUNDARIES, boundaries_df, _SPAN_KEY),
            ReplaceGroups(
                SESSIONS,
                fragments_df.unionByName(merged_df),
                _SPAN_KEY,
                deleted="at_border",
            ),
        ]

    events_df = (
        _read_unlock_stream(run)
        .filter("unlocktime IS NOT NULL")
        .groupBy("account_id", unlock_time_bucket())
        .agg(expr("collect_set(struct(steam_appid, apiname, unlocktime)) AS events"))
        .selectExpr(*_SPAN_KEY, "inline(events)")
    )
    return run.publish(
        events_df,
        SESSIONS,
        build_changes,
        "update",
        reread=True,
        prepare=pieces_of_spans,
    )


def read_sessions(store: TableStore) -> DataFrame:
    """Return each session's account, start and end times, and `unlocks` and `apps` counts."""
    return store.read(SESSIONS).selectExpr(
        "account_id",
        "session_start",
        "session_end",
        "unlocks",
        "bigint(size(apps)) AS apps",
    )


def _read_unlock_stream(run: StreamRun) -> DataFrame:
    polls_df = routing.read_usable_responses(
        run.read(schemas.ACHIEVEMENTS), schemas.ACHIEVEMENTS
    )
    return explode_achievements(polls_df).filter("achieved = 1")
