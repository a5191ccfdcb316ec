"""Reports on player ratings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Scores within this tolerance are treated as equal to allow for floating-point error.
_SCORE_TOLERANCE = 1e-9


def compare_rating_sources(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare catalog user and critic scores with player ratings by genre, on a 100-point scale."""
    player_scores = ratings.groupBy("igdb_id").agg(
        expr("10 * avg(personal_rating) AS player")
    )
    scores = catalog.join(player_scores, "igdb_id").selectExpr(
        "*", "stack(2, 'users', rating, 'critics', critics_rating) AS (source, score)"
    )
    has_variance = f"least(max(player) - min(player), max(score) - min(score)) > {_SCORE_TOLERANCE}"
    pearson_sql = "covar_pop(player, score) / (stddev_pop(player) * stddev_pop(score))"
    return (
        scores.filter("score IS NOT NULL")
        .selectExpr("*", "explode(array_distinct(genres)) AS genre")
        .groupBy("genre", "source")
        .agg(
            expr("count(*) AS game_count"),
            expr("avg(player) AS mean_player_score"),
            expr("avg(score) AS mean_source_score"),
            expr("avg(abs(player - score)) AS mean_abs_gap"),
            expr(
                f"IF(count(*) >= 3 AND {has_variance}, {pearson_sql}, NULL) AS correlation"
            ),
        )
    )
