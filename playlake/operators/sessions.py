"""Gap-based sessionization of each account's unlock events.

Events are first sessionized within fixed time buckets (`span`). Only the few session fragments
near a bucket boundary can be part of a longer session.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# A gap of at least this many seconds between unlocks starts a new session.
SESSION_GAP_SECONDS = 1800

SPAN_SECONDS = 1024 * SESSION_GAP_SECONDS


def unlock_time_bucket() -> Column:
    return expr(f"unlocktime DIV {SPAN_SECONDS} AS span")


def pieces_of_spans(events: DataFrame) -> DataFrame:
    """Sessionize all distinct events per account and `span`, flagging fragments `at_border`."""
    event_fragments = events.selectExpr(
        *(
            "account_id",
            "span",
            "unlocktime AS session_start",
            "unlocktime AS session_end",
        ),
        *("1L AS unlocks", "array(steam_appid) AS apps"),
    )
    at_border_expr = f"""session_start % {SPAN_SECONDS} < {SESSION_GAP_SECONDS}
        OR session_end % {SPAN_SECONDS} > {SPAN_SECONDS - SESSION_GAP_SECONDS} AS at_border"""
    return merge_session_fragments(event_fragments, "account_id", "span").selectExpr(
        "*", at_border_expr
    )


def merge_session_fragments(fragments: DataFrame, *keys: str) -> DataFrame:
    """Merge each key's fragments separated by less than the session gap. They must not overlap."""
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY session_start)"
    return (
        fragments.selectExpr("*", f"session_start - lag(session_end) {window} AS pause")
        .selectExpr(
            "*", f"count_if(pause >= {SESSION_GAP_SECONDS}) {window} AS session"
        )
        .groupBy(*keys, "session")
        .agg(
            expr("min(session_start) AS session_start"),
            expr("max(session_end) AS session_end"),
            expr("sum(unlocks) AS unlocks"),
            expr("array_distinct(flatten(collect_set(apps))) AS apps"),
        )
        .drop("session")
    )
