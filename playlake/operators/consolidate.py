"""Consolidate both platforms, the catalog and ratings into one row per account and game."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, expr, inline_outer, sort_array

from playlake.functions.labels import concat_labels
from playlake.skew import skew_join
from playlake.sources.accounts import allow_bucketed_joins
from playlake.sources.scratch import materialize_all


def merge_platforms(
    store_df: DataFrame, console_df: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Merge play activity and ratings from both platforms per account and game.

    Inputs bucketed by account are not shuffled. Each platform is aggregated directly, because
    joining through the many-to-many crosswalk would fan out rows and overcount playtime.
    """
    join_keys = ["account_id", "igdb_id"]

    def aggregate_by_game(
        df: DataFrame, ids_expr: str, progress_column: str
    ) -> DataFrame:
        # Join ratings per platform, since Spark loses output partitioning after a full outer join.
        return (
            df.filter("igdb_id IS NOT NULL")
            .groupBy(join_keys)
            .agg(
                expr(f"{ids_expr} AS ids"),
                expr("sum(playtime) AS minutes"),
                expr("double(max(last_played)) AS latest"),
                expr(f"max({progress_column}) AS progress"),
            )
            .join(ratings.select(*join_keys, "personal_rating"), join_keys, "left")
        )

    app_set_expr = (
        f"sort_array(collect_set(struct(steam_appid, {_page_expr(store_df)})))"
    )
    pc = aggregate_by_game(store_df, app_set_expr, "achievement_progress").alias("pc")
    ps = aggregate_by_game(
        console_df, "min(ps_np_title_id)", "trophy_weighted_progress"
    ).alias("ps")
    return pc.join(ps, join_keys, "full").selectExpr(
        *join_keys,
        "coalesce(pc.ids, array()) AS apps",
        "ps.ids AS ps_np_title_id",
        "coalesce(pc.minutes + ps.minutes, pc.minutes, ps.minutes) / 60 AS playtime_hours",
        "greatest(pc.latest, ps.latest) AS last_played",
        "greatest(pc.progress, ps.progress) AS achievement_progress",
        "coalesce(pc.personal_rating, ps.personal_rating) AS personal_rating",
    )


def build_games_data(
    store_df: DataFrame,
    console_df: DataFrame,
    pages: DataFrame,
    catalog: DataFrame,
    ratings: DataFrame,
) -> DataFrame:
    """Merge resolved library, wishlist and console rows into the rating predictor's input.

    Account rows reference apps by id only. Metadata from the store `pages` and the catalog is
    aggregated once per game and app set, then joined back in the last step. If an app's page varies
    by account, both `store_df` and `pages` must have a `page` column identifying the version.
    """
    app_set_keys = ["igdb_id", "apps"]
    with allow_bucketed_joins(store_df.sparkSession):
        account_games, pages, games = materialize_all(
            merge_platforms(store_df, console_df, ratings),
            pages.selectExpr(
                "steam_appid", _page_expr(pages), "all_reviews_percent", "tags"
            ).distinct(),
            catalog.select(
                *("igdb_id", "name", "summary", "rating", "platforms"),
                concat_labels("genres", "themes", "keywords").alias("labels"),
            ),
        )
    exploded_apps = (
        account_games.select(app_set_keys).distinct().select("*", inline_outer("apps"))
    )
    store_metadata = (
        skew_join(exploded_apps, pages, "steam_appid", "page")
        .groupBy(app_set_keys)
        .agg(
            expr("max(all_reviews_percent) AS store_percent"),
            expr("flatten(collect_set(tags)) AS tags"),
        )
    )
    game_metadata = skew_join(store_metadata, games, "igdb_id").withColumn(
        "tags", sort_array(array_distinct(concat_labels("tags", "labels")))
    )
    return skew_join(account_games, game_metadata, *app_set_keys).selectExpr(
        "account_id",
        "igdb_id",
        "get(apps, 0).steam_appid AS steam_appid",
        "ps_np_title_id",
        "name AS title",
        "playtime_hours",
        "last_played",
        "achievement_progress",
        "coalesce(store_percent, rating) AS reviews_percent",
        "summary AS description",
        "platforms",
        "tags",
        "personal_rating",
    )


def _page_expr(df: DataFrame) -> str:
    return "page" if "page" in df.columns else "0 AS page"
