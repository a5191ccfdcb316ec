"""Reports that help editors maintain the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playlake.operators.catalog import catalog_label_set
from playlake.operators.cooccurrence import count_cooccurrences
from playlake.operators.graph import connected_components, find_forest_roots
from playlake.skew import skew_join
from playlake.sources.scratch import materialize


def label_pairs(catalog: DataFrame, min_games: int = 5) -> DataFrame:
    """Return label pairs that co-occur in at least `min_games` games, with their lift."""
    baskets = catalog.select("igdb_id", catalog_label_set()).toDF("basket", "items")
    return (
        count_cooccurrences(baskets, min_games)
        .filter("item < partner")
        .selectExpr(
            "item AS label_a",
            "partner AS label_b",
            "shared AS pair_count",
            "item_count AS count_a",
            "partner_count AS count_b",
            "lift",
        )
    )


def cluster_games_by_shared_apps(links: DataFrame) -> DataFrame:
    """Cluster games connected by shared store apps, using the lowest game id as the cluster id.

    Linking each game to its app's lowest game id gives the same components as linking all pairs.
    """
    links = materialize(
        links.filter("steam_appid IS NOT NULL").select("igdb_id", "steam_appid")
    )
    anchors = links.groupBy("steam_appid").agg(expr("min(igdb_id) AS anchor"))
    edges = skew_join(links, anchors, "steam_appid").selectExpr(
        "igdb_id AS a", "anchor AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "igdb_id")
    # Attribute each app to its lowest game id so it is counted only once in its cluster.
    games = (
        links.selectExpr("igdb_id", "0 AS apps")
        .union(anchors.selectExpr("anchor", "1"))
        .groupBy("igdb_id")
        .agg(expr("sum(apps) AS apps"))
        .join(components, "igdb_id", "left")
        .selectExpr("igdb_id", "apps", "coalesce(component, igdb_id) AS cluster")
    )
    games = materialize(games)
    clusters = games.groupBy("cluster").agg(
        expr("min(igdb_id) AS cluster_id"),
        expr("count(*) AS game_count"),
        expr("sum(apps) AS app_count"),
    )
    return skew_join(games, clusters, "cluster").drop("cluster", "apps")


def resolve_base_games(catalog: DataFrame) -> DataFrame:
    """Resolve each game to the root of its parent hierarchy, with the number of games per root."""
    roots = find_forest_roots(
        catalog.selectExpr("igdb_id AS node", "parent_game AS parent")
    )
    family_sizes = roots.groupBy("root").agg(expr("count(*) AS family_size"))
    return skew_join(roots, family_sizes, "root").selectExpr(
        "node AS igdb_id",
        "state",
        "root AS root_id",
        "int(depth) AS depth",
        "family_size",
    )
