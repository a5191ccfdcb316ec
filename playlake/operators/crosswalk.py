"""Build the crosswalk between catalog games, store apps and console titles.

Store rows have `account_id`, `steam_appid`, `title` and `igdb_id`; console rows have
`ps_np_title_id` instead of `steam_appid`. `igdb_id` is null for unresolved rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playlake.skew import skew_join, union_all


def build_crosswalk(store_df: DataFrame, console_df: DataFrame) -> DataFrame:
    """Full outer join store and console rows on account and game. Unmatched rows appear once.

    Unresolved rows never match. They are salted by platform id to distribute them across tasks
    and avoid skew on an account's null join key.
    """

    def add_salt(df: DataFrame, id_column: str) -> DataFrame:
        salt_expr = f"IF(igdb_id IS NULL, hash({id_column}), 0) AS salt"
        return df.selectExpr("account_id", "igdb_id", id_column, salt_expr)

    apps = add_salt(store_df, "steam_appid")
    titles = add_salt(console_df, "ps_np_title_id")
    return apps.join(titles, ["account_id", "igdb_id", "salt"], "full").drop("salt")


def report_unmatched(store_df: DataFrame, console_df: DataFrame) -> DataFrame:
    """Return platform ids and titles with no matching game, with their row and account counts."""
    common_columns = ["title", "account_id", "igdb_id"]
    combined = store_df.selectExpr(
        "'store' AS platform", "string(steam_appid) AS platform_id", *common_columns
    ).union(console_df.selectExpr("'console'", "ps_np_title_id", *common_columns))
    return (
        combined.filter("igdb_id IS NULL")
        .groupBy("platform", "platform_id", "title")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT account_id) AS account_count"),
        )
    )


def report_title_conflicts(console_df: DataFrame) -> DataFrame:
    """Return one row per game for each title id whose names resolve to multiple games.

    `majority` flags the game matched by the most accounts.
    """
    games = (
        console_df.dropna(subset=["ps_np_title_id", "igdb_id"])
        .groupBy("ps_np_title_id", "igdb_id")
        .agg(
            expr("min(title) AS title"),
            expr("count(DISTINCT account_id) AS account_count"),
        )
    )
    conflicts = (
        games.groupBy("ps_np_title_id")
        .agg(
            expr("count(*) AS games"),
            expr("max_by(igdb_id, struct(account_count, ~igdb_id)) AS usual"),
        )
        .filter("games > 1")
    )
    conflicting_games = skew_join(games, conflicts, "ps_np_title_id", how="inner")
    return conflicting_games.selectExpr(*games.columns, "igdb_id = usual AS majority")


def distinct_game_ids(*dfs: DataFrame) -> DataFrame:
    """Return the distinct non-null game ids across the DataFrames."""
    ids = union_all(df.select("igdb_id") for df in dfs)
    return ids.filter("igdb_id IS NOT NULL").distinct()


def count_accounts_per_game(*dfs: DataFrame) -> DataFrame:
    """Count distinct accounts per game across the DataFrames as `account_count`."""
    account_games = union_all(df.select("account_id", "igdb_id") for df in dfs).dropna()
    return (
        account_games.distinct()
        .groupBy("igdb_id")
        .agg(expr("count(*) AS account_count"))
    )


def select_mapped_games(catalog: DataFrame, game_ids: DataFrame) -> DataFrame:
    """Filter the catalog to the mapped game ids."""
    return catalog.join(game_ids, "igdb_id", "left_semi")


def report_uncatalogued(catalog: DataFrame, game_ids: DataFrame) -> DataFrame:
    """Return mapped games that are missing from the crawled catalog."""
    return game_ids.join(catalog, "igdb_id", "left_anti")
