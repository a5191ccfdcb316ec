"""Not-null and unique constraints for stored tables. Loads are all-or-nothing per account.

A library or console list is a single response, so it is validated per row without a shuffle.
A wishlist spans several pages, so it is validated by aggregation.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from playlake.operators.console import GAME_CATEGORIES, scan_played_titles
from playlake.operators.pc_store import explode_libraries
from playlake.skew import skew_join

_APP_RULES = {"null_id": "steam_appid", "null_title": "title"}
_VALID_LIBRARY_PREDICATE = """size(array_distinct(content.appid)) = size(content)
    AND forall(content, game -> game.appid IS NOT NULL AND game.name IS NOT NULL)"""
_VALID_CONSOLE_LIST_PREDICATE = f"""forall(content,
    title -> title.titleId IS NOT NULL OR (title.category IN {GAME_CATEGORIES}) IS NOT TRUE)"""


class DataQualityError(Exception):
    """Raised when a data quality check fails, stopping the job before it publishes any output."""


def check_constraints(
    entries: DataFrame,
    table: str,
    not_null: Mapping[str, str],
    unique: str | None = None,
) -> DataFrame:
    """Return one row per account and violated rule, with the number of violating entries.

    Args:
        entries: The rows to load, before deduplication.
        table: The name of the target table.
        not_null: A mapping from rule name to the column that must not be null.
        unique: A column that must be unique within an account (rule 'duplicate_id'). Every
            occurrence of a duplicate is counted, and nulls are not considered duplicates.
    """
    rules = list(not_null)
    null_counts = [
        expr(f"count_if({column} IS NULL) AS {rule}")
        for rule, column in not_null.items()
    ]
    if unique is None:
        violation_counts = entries.groupBy("account_id").agg(*null_counts)
    else:
        rules.append("duplicate_id")
        duplicate_count = expr(
            f"IF(count({unique}) > 1, count({unique}), 0) AS duplicate_id"
        )
        violation_counts = (
            entries.groupBy("account_id", unique)
            .agg(*null_counts, duplicate_count)
            .filter(f"{' + '.join(rules)} > 0")
            .groupBy("account_id")
            .agg(*(expr(f"sum({rule}) AS {rule}") for rule in rules))
        )
    # Unlike `unpivot`, `stack` preserves the output partitioning by account in the query plan.
    stack_expr = (
        f"stack({len(rules)}, {', '.join(f'{rule!r}, {rule}' for rule in rules)})"
    )
    return (
        violation_counts.selectExpr(
            "account_id", f"{stack_expr} AS (rule, entry_count)"
        )
        .filter("entry_count > 0")
        .select(lit(table).alias("table_name"), "*")
    )


def filter_valid_libraries(responses: DataFrame) -> DataFrame:
    """Keep library responses in which every app has a title and a unique, non-null id."""
    return responses.filter(_VALID_LIBRARY_PREDICATE)


def library_violations(responses: DataFrame) -> DataFrame:
    """Return library constraint violations. Only invalid responses are exploded."""
    entries = explode_libraries(responses.filter(f"NOT ({_VALID_LIBRARY_PREDICATE})"))
    return check_constraints(entries, "steam_library", _APP_RULES, unique="steam_appid")


def filter_valid_wishlists(
    entries: DataFrame, violations: DataFrame | None = None
) -> DataFrame:
    """Keep entries from wishlists with no constraint violations within or across pages.

    Pass the result of `wishlist_violations` as `violations` to avoid recomputing it.
    """
    if violations is None:
        violations = wishlist_violations(entries)
    return skew_join(
        entries, violations.select("account_id"), "account_id", how="left_anti"
    )


def wishlist_violations(entries: DataFrame) -> DataFrame:
    """Return wishlist constraint violations, using the same rules as for libraries."""
    return check_constraints(
        entries, "steam_wishlist", _APP_RULES, unique="steam_appid"
    )


def filter_valid_console_lists(responses: DataFrame) -> DataFrame:
    """Keep console responses in which every game has an id. Duplicate ids are allowed."""
    return responses.filter(_VALID_CONSOLE_LIST_PREDICATE)


def console_violations(responses: DataFrame) -> DataFrame:
    """Return console list constraint violations. Only invalid responses are exploded."""
    titles = scan_played_titles(
        responses.filter(f"NOT ({_VALID_CONSOLE_LIST_PREDICATE})")
    )
    return check_constraints(titles, "ps_played_titles", {"null_id": "ps_np_title_id"})


def require_empty(df: DataFrame, message: str) -> None:
    """Raise `DataQualityError` with sample rows if the DataFrame is not empty."""
    sample_rows = df.take(3)
    if sample_rows:
        raise DataQualityError(
            f"{message}, for example {[row.asDict() for row in sample_rows]}"
        )


def require_unique(df: DataFrame, *keys: str) -> None:
    """Raise `DataQualityError` if the DataFrame contains duplicate keys."""
    require_empty(
        df.groupBy(*keys).count().filter("count > 1"), f"Repeated {', '.join(keys)}"
    )
