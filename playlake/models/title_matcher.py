"""Supervised matching of titles to search candidates, trained on apps already linked to games."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, lower

from playlake.functions.titles import clean_title, title_similarity, words
from playlake.models.features import with_split
from playlake.models.training import fit
from playlake.operators.catalog import SIDE_CONTENT_CATEGORIES
from playlake.operators.title_matching import distinct_titles, search_catalog
from playlake.skew import skew_join
from playlake.sources.scratch import materialize, materialize_all

# Features of a title-candidate pair, as SQL expressions over the columns built in `_compare`.
_FEATURE_EXPRS = (
    "score / 100",
    "folded_score / 100",
    "folded_score = 100",
    "score = best_score",
    "folded_score = best_folded_score",
    "(best_folded_score - folded_score) / 100",
    "IF(folded_score = best_folded_score, ln(equally_good), 0)",
    "shared_words / size(title_words)",
    "shared_words / size(name_words)",
    "startswith(folded_title, folded_name)",
    "ln(candidates)",
    f"(category IN {SIDE_CONTENT_CATEGORIES}) IS TRUE",
    "parent_game IS NOT NULL",
    "log1p(greatest(total_rating_count, 0))",
)


def learn_title_matches(linked_apps: DataFrame, catalog: DataFrame) -> DataFrame:
    """Predict each app's game from its `title`, training on 80% of the `linked_id` labels.

    Logistic regression estimates the probability that each search candidate is the linked game.
    The top candidate becomes `predicted_id`, with its probability as `confidence`.
    """
    linked_apps, games = materialize_all(
        linked_apps, _with_normalized_text(catalog, "name")
    )
    apps = with_split(linked_apps, ["steam_appid"], lit(True), "validation")
    pairs = materialize(_compare(search_catalog(distinct_titles(apps), games), games))
    best_matches = (
        _with_confidence(pairs, apps.filter("split = 'train'"))
        .groupBy("title")
        .agg(
            expr("max_by(igdb_id, struct(confidence, -search_rank)) AS predicted_id"),
            expr("max(confidence) AS confidence"),
        )
    )
    return skew_join(apps, best_matches, "title").select(
        "steam_appid", "split", "linked_id", "predicted_id", "confidence"
    )


def _with_confidence(pairs: DataFrame, train: DataFrame) -> DataFrame:
    """Fit on the training apps' pairs and score all pairs. Returns no rows if `train` is empty."""
    pairs = pairs.withColumn("features", array_to_vector("features"))
    examples = skew_join(train, pairs, "title", how="inner").selectExpr(
        "steam_appid", "igdb_id", "features", "double(igdb_id = linked_id) AS label"
    )
    num_examples = examples.count()
    if num_examples == 0:
        # No training app has a candidate, so fall back to title similarity as the confidence.
        scored = pairs.withColumn("confidence", vector_to_array("features")[0])
        return scored.limit(0) if train.isEmpty() else scored
    estimator = LogisticRegression(
        regParam=1e-4, maxIter=20, tol=1e-4, family="binomial"
    )
    model = fit(estimator, examples, num_examples, ["steam_appid", "igdb_id"])
    return model.transform(pairs).withColumn(
        "confidence", vector_to_array("probability")[1]
    )


def _with_normalized_text(df: DataFrame, text_col: str) -> DataFrame:
    """Add a lowercased copy of `text_col` without trademark symbols, and its word tokens."""
    normalized = df.withColumn(f"folded_{text_col}", lower(clean_title(text_col)))
    return normalized.withColumn(f"{text_col}_words", words(f"folded_{text_col}"))


def _compare(candidates: DataFrame, games: DataFrame) -> DataFrame:
    """Compute features for each title-candidate pair. A title has at most one page of candidates."""
    title_window = Window.partitionBy("title")
    features_sql = ", ".join(f"double({feature})" for feature in _FEATURE_EXPRS)
    return (
        skew_join(
            _with_normalized_text(candidates, "title"), games.drop("name"), "igdb_id"
        )
        .withColumns(
            {
                "score": title_similarity("title", "name"),
                "folded_score": title_similarity("folded_title", "folded_name"),
                "shared_words": expr("size(array_intersect(title_words, name_words))"),
            }
        )
        .withColumns(
            {
                "candidates": count("*").over(title_window),
                "best_score": F.max("score").over(title_window),
                "best_folded_score": F.max("folded_score").over(title_window),
                "equally_good": count("*").over(
                    title_window.orderBy("folded_score").rangeBetween(0, 0)
                ),
            }
        )
        .selectExpr(
            "title", "igdb_id", "search_rank", f"array({features_sql}) AS features"
        )
    )
