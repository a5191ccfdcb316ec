"""Genre prediction for catalog games from their summary words, themes and keywords.

Each term votes for the genres that are more frequent among training games with the term than
without it. Votes are squared so that one informative word outweighs many uninformative ones, which
would dominate in naive Bayes. The model is a table of votes that is trained and applied with joins,
so it can be arbitrarily large.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, desc, expr

from playlake.functions.labels import normalize_labels, prefix_labels
from playlake.functions.titles import words
from playlake.models.features import with_split
from playlake.skew import skew_join, spread
from playlake.sources.scratch import materialize

# A term that appears in this many training games is shrunk to half of its observed effect.
SHRINKAGE_GAMES = 3

# Votes are scaled to integers so that their sum does not depend on aggregation order.
_VOTE_UNITS = 10**12


def predict_genres(catalog: DataFrame) -> DataFrame:
    """Return a `predicted_genre` for every game with a summary.

    Falls back to the most frequent genre if no term votes. Games with genres are split into 'train'
    and 'validation'; the others are 'missing'. The result is empty if there are no training games.
    """
    terms = concat(
        prefix_labels("summary", words("summary")),
        prefix_labels("themes", normalize_labels("themes")),
        prefix_labels("keywords", normalize_labels("keywords")),
    )
    games = catalog.filter("summary IS NOT NULL").select(
        "igdb_id", "genres", terms.alias("terms")
    )
    games = with_split(
        materialize(games), ["igdb_id"], col("genres").isNotNull(), "missing"
    )
    game_labels = games.select("igdb_id", "split", "genres")

    train = games.filter("split = 'train'")
    examples = train.selectExpr("terms", "explode(array_distinct(genres)) AS genre")
    priors = examples.groupBy("genre").agg(expr(f"count(*) / {train.count()} AS prior"))
    fallback = priors.orderBy(desc("prior"), "genre").first()
    if fallback is None:
        return game_labels.limit(0).selectExpr("*", "string(NULL) AS predicted_genre")

    game_terms = spread(games, "igdb_id").selectExpr(
        "igdb_id", "explode(terms) AS term"
    )
    preds = (
        skew_join(game_terms, _compute_term_votes(train, examples, priors), "term")
        .groupBy("igdb_id", "genre")
        .agg(expr(f"sum(bigint(excess * excess * {_VOTE_UNITS})) AS votes"))
        .groupBy("igdb_id")
        .agg(expr("max(struct(votes, genre)).genre AS predicted_genre"))
    )
    return game_labels.join(preds, "igdb_id", "left").fillna(
        {"predicted_genre": fallback.genre}
    )


def _compute_term_votes(
    train: DataFrame, examples: DataFrame, priors: DataFrame
) -> DataFrame:
    """Return, for each term, the genres whose frequency among its games exceeds their prior."""

    def count_by_term(df: DataFrame, count_col: str, *keys: str) -> DataFrame:
        by_term = df.selectExpr("explode(terms) AS term", *keys).groupBy("term", *keys)
        return by_term.agg(expr(f"count(*) AS {count_col}"))

    pair_counts = count_by_term(examples, "together", "genre")
    support = count_by_term(train, "support")
    excess = f"(together - support * prior) / (support + {SHRINKAGE_GAMES}) AS excess"
    votes = skew_join(
        skew_join(pair_counts, support, "term"), priors, "genre"
    ).selectExpr("*", excess)
    return votes.filter("excess > 0")
