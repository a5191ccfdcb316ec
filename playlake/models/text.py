"""Cold-start rating prediction from metadata available before a game is played or reviewed.

Every word and label in the training set gets its own coefficient.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, explode_outer

from playlake.functions.labels import prefix_labels
from playlake.functions.titles import words
from playlake.models.features import indicator_names
from playlake.models.rating import predict_ratings
from playlake.models.training import fit
from playlake.models.vectors import Vocabulary, sparse_vector
from playlake.operators.sheets import GAME_KEY
from playlake.sources.scratch import materialize_with_metrics

# Ridge penalty: a word that appears in this many games has its coefficient shrunk by half.
SHRINKAGE_GAMES = 30
MAX_ITERATIONS = 20


def predict_from_descriptions(games: DataFrame) -> DataFrame:
    """Return each game's split, rating and ridge `pred` from its description, title and labels."""
    terms = concat(
        prefix_labels("description", words("description")),
        prefix_labels("title", words("title")),
        indicator_names(),
    )
    passthrough_cols = [*GAME_KEY, "split", "personal_rating"]
    game_terms = games.select(*passthrough_cols, explode_outer(terms).alias("feature"))
    vocabulary = Vocabulary.of(game_terms.filter("split = 'train'"))
    features = sparse_vector(col("cells"), vocabulary.size).alias("features")
    encoded, metrics = materialize_with_metrics(
        vocabulary.cells(game_terms, passthrough_cols).select(
            *passthrough_cols, features
        ),
        train="count_if(split = 'train')",
    )
    if metrics["train"] == 0:
        return predict_ratings(None, encoded).drop("features")
    estimator = LinearRegression(
        labelCol="personal_rating",
        predictionCol="pred",
        regParam=SHRINKAGE_GAMES / metrics["train"],
        standardization=False,
        solver="l-bfgs",
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    model = fit(
        estimator, encoded.filter("split = 'train'"), metrics["train"], GAME_KEY
    )
    return model.transform(encoded).drop("features")
