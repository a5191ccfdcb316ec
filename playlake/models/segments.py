"""Clustering accounts by the tags of the apps they own."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from playlake.models.features import SEED
from playlake.models.training import fit
from playlake.models.vectors import Vocabulary, sparse_vector
from playlake.skew import skew_join
from playlake.sources.scratch import materialize, materialize_with_metrics

NUM_SEGMENTS = 8
MIN_TAGGED_APPS = 3


def segment_accounts(
    owned_apps: DataFrame, app_tags: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Assign a k-means `segment` and centroid `distance` to each account with enough tagged apps.

    An account's profile holds the fraction of its tagged apps that have each tag. `distance` is
    the squared Euclidean distance to the segment's mean profile.
    """
    profiles = materialize(_build_tag_profiles(owned_apps, app_tags))
    assignments = materialize(_assign_segments(profiles, num_segments))
    segmented_profiles = profiles.join(
        assignments.select("account_id", "segment"), "account_id"
    )

    # Segment sizes and squared norms have one row per segment, so they are safe to broadcast.
    segment_sizes = assignments.groupBy("segment").agg(expr("count(*) AS size"))
    centroids = (
        segmented_profiles.groupBy("segment", "tag")
        .agg(expr("sum(share) AS total"))
        .join(broadcast(segment_sizes), "segment")
        .selectExpr("segment", "tag", "total / size AS centre")
    )
    # |p - c|^2 = |c|^2 + sum of p * (p - 2c) over just the tags that the account has.
    squared_norms = centroids.groupBy("segment").agg(
        expr("sum(centre * centre) AS length")
    )
    return (
        skew_join(segmented_profiles, centroids, "segment", "tag", how="inner")
        .groupBy("account_id", "app_count", "segment")
        .agg(expr("sum(share * (share - 2 * centre)) AS own"))
        .join(broadcast(squared_norms), "segment")
        .selectExpr(
            "account_id",
            "app_count",
            "segment",
            "greatest(length + own, 0) AS distance",
        )
    )


def _build_tag_profiles(owned_apps: DataFrame, app_tags: DataFrame) -> DataFrame:
    """Return one row per account and tag, with the tag's `share` and the account's `app_count`."""
    tagged_apps = skew_join(
        owned_apps, app_tags.filter("size(tags) > 0"), "steam_appid", how="inner"
    )
    # Append a null sentinel tag to every app; its count is the account's number of tagged apps.
    tag_counts = (
        tagged_apps.selectExpr(
            "account_id", "explode(array_append(tags, string(NULL))) AS tag"
        )
        .groupBy("account_id", "tag")
        .agg(expr("count(*) AS apps"))
    )
    app_count = F.max("apps").over(Window.partitionBy("account_id"))
    return (
        tag_counts.withColumn("app_count", app_count)
        .filter(f"tag IS NOT NULL AND app_count >= {MIN_TAGGED_APPS}")
        .selectExpr("account_id", "app_count", "tag", "apps / app_count AS share")
    )


def _assign_segments(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Assign each account to a segment using k-means with one dimension per tag."""
    tag_features = profiles.withColumnRenamed("tag", "feature")
    vocabulary = Vocabulary.of(tag_features)
    vectors = vocabulary.cells(tag_features, ["account_id"], "share").select(
        "account_id", sparse_vector(col("cells"), vocabulary.size).alias("point")
    )
    vectors, metrics = materialize_with_metrics(vectors, accounts="count(*)")
    if metrics["accounts"] == 0:
        return vectors.selectExpr("account_id", "0 AS segment")
    estimator = KMeans(
        k=num_segments, featuresCol="point", predictionCol="segment", seed=SEED
    )
    model = fit(estimator, vectors, metrics["accounts"], ["account_id"])
    return model.transform(vectors).select("account_id", "segment")
