"""Evaluate automatic matches against the game ids that players entered manually in their sheets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playlake.skew import skew_join

_ITEM_KEY = ("platform", "platform_id")
_LABELLED_VERDICTS = ("agree", "differ", "missed")


def majority_vote_sheet_ids(sheets: DataFrame) -> DataFrame:
    """Return the game entered by the most accounts for each store app id and console title id.

    `votes` is the number of those accounts. `sheet_id` is null if several games tie.
    """
    unpivot_expr = "stack(2, 'store', string(steam_appid), 'console', ps_np_title_id)"
    return (
        sheets.selectExpr(
            "account_id", "igdb_id", f"{unpivot_expr} AS ({', '.join(_ITEM_KEY)})"
        )
        .dropna()
        .groupBy(*_ITEM_KEY, "igdb_id")
        .agg(expr("count(DISTINCT account_id) AS votes"))
        .groupBy(*_ITEM_KEY)
        .agg(
            expr("max(votes) AS votes"),
            expr("max_by(igdb_id, struct(votes, igdb_id)) AS highest"),
            expr("max_by(igdb_id, struct(votes, ~igdb_id)) AS lowest"),
        )
        .selectExpr(
            *_ITEM_KEY, "IF(lowest = highest, lowest, NULL) AS sheet_id", "votes"
        )
    )


def evaluate_matches(
    apps: DataFrame, titles: DataFrame, sheets: DataFrame
) -> DataFrame:
    """Assign a `verdict` to the `igdb_id` of each distinct app and console (id, title) pair.

    The verdict is 'unlabelled' if no sheet has the id and 'disputed' if the vote is tied. Otherwise
    it is 'missed' if there is no match, or 'agree' or 'differ' by comparison with the sheets.
    """
    matches = apps.selectExpr("'store'", "string(steam_appid)", "''", "igdb_id").union(
        titles.selectExpr("'console'", "ps_np_title_id", "title", "igdb_id")
    )
    verdict_expr = """CASE WHEN votes IS NULL THEN 'unlabelled' WHEN sheet_id IS NULL THEN 'disputed'
        WHEN matched_id IS NULL THEN 'missed' WHEN matched_id = sheet_id THEN 'agree'
        ELSE 'differ' END AS verdict"""
    with_votes = skew_join(
        matches.toDF(*_ITEM_KEY, "title", "matched_id"),
        majority_vote_sheet_ids(sheets),
        *_ITEM_KEY,
    )
    return with_votes.selectExpr("*", verdict_expr).fillna({"votes": 0})


def summarize_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the labelled row count and each verdict's share of it, per platform."""
    format_share_expr = (
        "try_divide(count_if(verdict = '{0}'), count(sheet_id)) AS {0}_share".format
    )
    labelled_count = expr("count(sheet_id) AS labelled")
    return verdicts.groupBy("platform").agg(
        labelled_count,
        *(expr(format_share_expr(verdict)) for verdict in _LABELLED_VERDICTS),
    )
