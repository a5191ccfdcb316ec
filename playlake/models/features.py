"""Feature engineering and train/validation splitting for the rating model."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    when,
)

from playlake.functions.labels import prefix_labels
from playlake.operators.ordering import exact_sample_condition, with_index
from playlake.operators.sheets import (
    GAME_KEY,
    LABEL_COLUMNS,
    NUMERIC_FEATURES,
    clean_games,
    dedupe_games,
)
from playlake.skew import skew_join, union_all
from playlake.sources.scratch import materialize

SEED = 17
TRAIN_SHARE = Fraction(4, 5)


def prepare_games(games: DataFrame, extra_features: Sequence[str] = ()) -> DataFrame:
    """Clean, deduplicate and materialize games for reuse. Labels may be arrays or strings."""
    return materialize(dedupe_games(clean_games(games, extra_features)))


def indicator_names() -> Column:
    """Return the names of a cleaned game's active indicators, such as 'tags_co-op'."""
    return concat(*(prefix_labels(column, column) for column in LABEL_COLUMNS))


def distinct_indicators(games: DataFrame) -> DataFrame:
    """Return the distinct `indicator_names` as `feature`, deduplicating labels before prefixing."""

    def get_feature_names(column: str) -> DataFrame:
        labels = games.select(explode(column).alias("label")).distinct()
        return labels.selectExpr(f"'{column}_' || label AS feature")

    return union_all(map(get_feature_names, LABEL_COLUMNS)).distinct()


def build_label_vocabulary(games: DataFrame) -> DataFrame:
    """Index every indicator from 0 in name order, with its counts of games and rated games."""
    label_counts = (
        games.unpivot("personal_rating", list(LABEL_COLUMNS), "source", "labels")
        .selectExpr("source", "personal_rating", "explode(labels) AS label")
        .groupBy("source", "label")
        .agg(
            expr("count(*) AS row_count"), expr("count(personal_rating) AS rated_count")
        )
    )
    return with_index(label_counts, ["source", "label"], "index").selectExpr(
        "source",
        "label",
        "source || '_' || label AS feature",
        "int(index) AS feature_index",
        "row_count",
        "rated_count",
    )


def multi_hot_encode(games: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Encode each game as its numeric features, sorted active indicator indices and rating.

    The vocabulary is joined, not collected, so it may be of any size.
    """
    passthrough_cols = [*GAME_KEY, *NUMERIC_FEATURES]
    exploded = games.select("*", explode_outer(indicator_names()).alias("feature"))
    return (
        skew_join(exploded, vocabulary.select("feature", "feature_index"), "feature")
        .groupBy(*passthrough_cols, "personal_rating")
        .agg(expr("sort_array(collect_list(feature_index)) AS active_indices"))
        .selectExpr(
            *passthrough_cols,
            "active_indices",
            "size(active_indices) AS active_count",
            f"{vocabulary.count()} AS indicator_count",
            "personal_rating",
        )
    )


def attach_indicator_columns(games: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the label arrays with a 0/1 column per given indicator, for tools that need wide data."""
    names = indicator_names()
    indicator_cols = (
        array_contains(names, feature).cast("int").alias(feature)
        for feature in features
    )
    return games.select("*", *indicator_cols).drop(*LABEL_COLUMNS)


def playtime_weight() -> Column:
    """Return a rating's sample weight: 1 if unplayed, growing logarithmically with hours played."""
    return expr("1 + ln(1 + greatest(playtime_hours, 0))")


def with_split(
    df: DataFrame,
    keys: Sequence[str],
    is_labelled: Column,
    unlabelled_split: str,
    seed: int = SEED,
) -> DataFrame:
    """Add a `split` column: a random 80% of the labelled rows are 'train', the rest 'validation'.

    The training row count is exact, rounded down. Unlabelled rows get `unlabelled_split`.
    """
    is_train = exact_sample_condition(df.filter(is_labelled), keys, TRAIN_SHARE, seed)
    split = (
        when(~is_labelled, unlabelled_split)
        .when(is_train, "train")
        .otherwise("validation")
    )
    return df.withColumn("split", split)


def train_validation_split(games: DataFrame, seed: int = SEED) -> DataFrame:
    """Split all accounts' rated games into 'train' and 'validation'; the others are 'unrated'."""
    return with_split(
        games, GAME_KEY, col("personal_rating").isNotNull(), "unrated", seed
    )
