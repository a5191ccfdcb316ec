"""Reports on accounts, apps, achievements, platforms, the catalog and ratings."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playlake.analytics import accounts, achievements, apps, catalog, platforms, ratings
from playlake.lake import Lake
from playlake.models.offsets import fit_offsets
from playlake.operators.app_matching import with_app_game
from playlake.operators.catalog import catalog_label_set
from playlake.operators.cooccurrence import count_cooccurrences
from playlake.operators.pc_store import library_app_sets, unlock_events
from playlake.operators.similar_sets import find_similar_pairs
from playlake.operators.title_matching import with_title_game
from playlake.sources import schemas


def account_summary(spark: SparkSession, landing: str) -> DataFrame:
    """Summarize library, backlog, wishlist, hours and completion per account on both platforms."""
    lake = Lake(spark, landing, schemas.OWNED_MINUTES, schemas.PLAYED_MINUTES)
    return accounts.summarize_accounts(
        lake.owned_games,
        lake.achievement_totals,
        lake.wishlist_entries,
        lake.played_titles,
        lake.trophy_totals,
    )


def wishlist_already_held(spark: SparkSession, landing: str) -> DataFrame:
    """Find wishlist entries for games the account already owns, under any app or on console."""
    lake = Lake(
        spark, landing, schemas.OWNED_APPS, schemas.PLAYED_NAMES, schemas.CATALOG_INDEX
    )
    return accounts.find_owned_wishlist_items(
        with_app_game(lake.wishlist_entries, lake.app_matches),
        with_app_game(lake.owned_games, lake.app_matches),
        with_title_game(lake.played_titles, lake.title_matches),
    )


def tag_taste_profile(spark: SparkSession, landing: str) -> DataFrame:
    """Return each account's top five store tags by playtime."""
    lake = Lake(spark, landing, schemas.OWNED_MINUTES)
    return accounts.top_tags_by_playtime(lake.owned_games, lake.app_tags)


def playtime_at_rating(spark: SparkSession, landing: str) -> DataFrame:
    """Return each player's PC playtime per rated game, both as of the rating and to date."""
    lake = Lake(spark, landing, schemas.OWNED_MINUTES, schemas.CATALOG_INDEX)
    libraries = lake.usable(schemas.OWNED)
    return accounts.join_playtime_as_of_rating(
        lake.current_ratings, libraries, lake.app_matches
    )


def app_popularity(spark: SparkSession, landing: str) -> DataFrame:
    """Compute owner, player and wishlist counts and exact playtime percentiles per store app."""
    lake = Lake(spark, landing, schemas.OWNED_MINUTES)
    return apps.rank_apps(lake.owned_games, lake.wishlist_entries)


def wishlist_conversion(spark: SparkSession, landing: str) -> DataFrame:
    """Compute wishlist-to-ownership conversions and time to conversion per app."""
    lake = Lake(spark, landing, schemas.OWNED_APPS)
    return apps.wishlist_conversions(
        lake.usable(schemas.WISHLIST), lake.usable(schemas.OWNED)
    )


def weekly_playtime_gains(spark: SparkSession, landing: str) -> DataFrame:
    """Compute minutes played per app and week from the deltas between library snapshots."""
    return apps.weekly_playtime_deltas(
        Lake(spark, landing).usable(schemas.OWNED_MINUTES)
    )


def co_owned_apps(spark: SparkSession, landing: str) -> DataFrame:
    """Return each app's top ten co-owned apps by owner overlap (minimum two shared owners)."""
    libraries = library_app_sets(Lake(spark, landing, schemas.OWNED_APPS).libraries)
    return count_cooccurrences(
        libraries.toDF("basket", "items"), min_shared=2, top=10
    ).selectExpr(
        "item AS steam_appid",
        "rank",
        "partner AS other_appid",
        "shared AS shared_owners",
        "jaccard",
    )


def approx_similar_libraries(spark: SparkSession, landing: str) -> DataFrame:
    """Find account pairs with library Jaccard similarity >= 0.7 (minimum five apps each)."""
    libraries = library_app_sets(Lake(spark, landing, schemas.OWNED_APPS).libraries)
    pairs = find_similar_pairs(
        libraries.toDF("id", "items").filter("size(items) >= 5"), Fraction(7, 10)
    )
    return pairs.toDF("account_a", "account_b", "shared_apps", "jaccard")


def approx_tag_reach(spark: SparkSession, landing: str) -> DataFrame:
    """Estimate the number of accounts that own or wishlist an app with each store tag."""
    lake = Lake(spark, landing, schemas.OWNED_APPS)
    return apps.estimate_tag_reach(lake.store_titles, lake.app_tags)


def completion_standing(spark: SparkSession, landing: str) -> DataFrame:
    """Rank the players of each app by achievement progress."""
    return achievements.rank_completion(Lake(spark, landing).achievement_totals)


def achievement_rarity(spark: SparkSession, landing: str) -> DataFrame:
    """Compute each achievement's unlock rate among the players of its app."""
    polls = Lake(spark, landing).current(schemas.ACHIEVEMENTS)
    return achievements.achievement_unlock_rates(
        achievements.player_achievements(polls)
    )


def easiest_achievements(spark: SparkSession, landing: str) -> DataFrame:
    """Return each account's ten locked achievements that other players unlock most often."""
    polls = Lake(spark, landing).current(schemas.ACHIEVEMENTS)
    return achievements.easiest_locked_achievements(
        achievements.player_achievements(polls)
    )


def approx_active_players(spark: SparkSession, landing: str) -> DataFrame:
    """Estimate, per day, how many accounts had an unlock in the trailing 1, 7 and 30 days."""
    events = unlock_events(Lake(spark, landing).usable(schemas.ACHIEVEMENTS))
    return achievements.estimate_active_players(events)


def cross_platform_games(spark: SparkSession, landing: str) -> DataFrame:
    """Compare each catalog game's audience and hours on PC, on console and on both."""
    lake = Lake(spark, landing, schemas.OWNED_MINUTES, schemas.CATALOG_INDEX)
    return platforms.compare_platforms(
        with_app_game(lake.owned_games, lake.app_matches),
        with_title_game(lake.console_holdings, lake.title_matches),
        lake.catalog_games,
    )


def genre_year_playtime(spark: SparkSession, landing: str) -> DataFrame:
    """Aggregate PC ownership and hours by genre and release year, with subtotals."""
    fields = ("category", "first_release_date", "total_rating_count", "genres")
    lake = Lake(
        spark, landing, schemas.OWNED_MINUTES, schemas.CATALOG_GAMES.only(*fields)
    )
    owned_games = with_app_game(lake.owned_games, lake.app_matches)
    return platforms.genre_year_totals(owned_games, lake.catalog_games)


def console_monthly_activity(spark: SparkSession, landing: str) -> DataFrame:
    """Count titles started, active and last played per month and console generation."""
    return platforms.monthly_activity(Lake(spark, landing).console_holdings)


def approx_playtime_quantiles(spark: SparkSession, landing: str) -> DataFrame:
    """Estimate console playtime quantiles per genre and console generation."""
    return platforms.estimate_playtime_quantiles(Lake(spark, landing).played_titles)


def label_cooccurrence(spark: SparkSession, landing: str) -> DataFrame:
    """Find co-occurring catalog labels to help identify redundant features."""
    return catalog.label_pairs(
        Lake(spark, landing, schemas.CATALOG_LABELS).catalog_games
    )


def approx_similar_games(spark: SparkSession, landing: str) -> DataFrame:
    """Find game pairs with label Jaccard similarity >= 0.8 (minimum five labels each)."""
    lake = Lake(spark, landing, schemas.CATALOG_LABELS)
    games = lake.catalog_games.select("igdb_id", catalog_label_set())
    pairs = find_similar_pairs(
        games.toDF("id", "items").filter("size(items) >= 5"), Fraction(4, 5)
    )
    return pairs.toDF("igdb_id_a", "igdb_id_b", "shared_labels", "jaccard")


def game_identity_clusters(spark: SparkSession, landing: str) -> DataFrame:
    """Cluster catalog games that are connected by shared store apps."""
    return catalog.cluster_games_by_shared_apps(Lake(spark, landing).store_links)


def base_game_roots(spark: SparkSession, landing: str) -> DataFrame:
    """Resolve each add-on, mod, episode and season to its base game."""
    return catalog.resolve_base_games(
        Lake(spark, landing, schemas.CATALOG_INDEX).catalog_games
    )


def rating_source_agreement(spark: SparkSession, landing: str) -> DataFrame:
    """Measure how well catalog user and critic ratings agree with player ratings, per genre."""
    lake = Lake(
        spark,
        landing,
        schemas.CATALOG_GAMES.only("rating", "aggregated_rating", "genres"),
    )
    return ratings.compare_rating_sources(lake.current_ratings, lake.catalog_games)


def bias_adjusted_ratings(spark: SparkSession, landing: str) -> DataFrame:
    """Return each game's rating, adjusted for rater bias and small sample sizes."""
    fit = fit_offsets(Lake(spark, landing).current_ratings)
    return fit.games.withColumn("adjusted_rating", col("offset") + fit.mean).drop(
        "offset"
    )
