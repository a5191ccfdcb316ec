"""Clean manually maintained or consolidated game sheets into one row per account and game."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline_outer,
    lit,
    sort_array,
    when,
)

from playlake.functions.labels import (
    decode_list,
    list_state,
    normalize_label,
    normalize_labels,
    or_empty,
)
from playlake.functions.numbers import finite_or_null
from playlake.skew import skew_join, disable_broadcast

GAME_KEY = ("account_id", "igdb_id")
NUMERIC_FEATURES = ("playtime_hours", "achievement_progress", "reviews_percent")
LABEL_COLUMNS = ("platforms", "tags")
TEXT_COLUMNS = ("title", "description")


def profile_list_texts(sheets: DataFrame) -> DataFrame:
    """Return the parse state, labels and row count of each distinct serialized list."""
    text_counts = (
        sheets.unpivot([], list(LABEL_COLUMNS), "source", "list_text")
        .filter("list_text IS NOT NULL")
        .groupBy("source", "list_text")
        .agg(expr("count(*) AS row_count"))
    )
    list_text = col("list_text")
    return (
        text_counts.withColumns(
            {"state": list_state(list_text), "labels": decode_list(list_text)}
        )
        .withColumn("normalized", normalize_labels("labels"))
        .selectExpr(
            "* EXCEPT (row_count)", "size(normalized) AS label_count", "row_count"
        )
    )


def find_sheet_problems(sheets: DataFrame) -> DataFrame:
    """Return rows with a missing game id or a malformed list, once per `problem`."""
    problems = [when(col("igdb_id").isNull(), "no_igdb_id")] + [
        when(list_state(col(column)) == "malformed", f"malformed_{column}")
        for column in LABEL_COLUMNS
    ]
    return sheets.select(explode(array_compact(array(*problems))).alias("problem"), "*")


def decode_list_columns(sheets: DataFrame) -> DataFrame:
    """Parse string label columns into arrays (null if not a list). Array columns are unchanged."""
    string_cols = [
        column for column in LABEL_COLUMNS if (column, "string") in sheets.dtypes
    ]
    return sheets.withColumns(
        {column: decode_list(col(column)) for column in string_cols}
    )


def fill_defaults(games: DataFrame) -> DataFrame:
    """Apply the defaults and normalization of `clean_games` to each row, without merging rows."""
    return games.withColumns(
        {
            **{
                name: coalesce(finite_or_null(name), lit(0.0))
                for name in NUMERIC_FEATURES
            },
            **{column: normalize_labels(column) for column in LABEL_COLUMNS},
            "description": coalesce("description", lit("")),
            "personal_rating": finite_or_null("personal_rating"),
        }
    )


def clean_games(games: DataFrame, extra_features: Sequence[str] = ()) -> DataFrame:
    """Merge rows by account and game, fill defaults and normalize the label lists.

    Numeric columns take the maximum finite value and text columns the minimum. Numeric features,
    including `extra_features`, default to 0. Lists are normalized in place for single-row keys.
    Labels are exploded and re-aggregated only for duplicate keys, so the memory used by a hot key
    is bounded by its distinct labels.

    Lists may be arrays or serialized strings. Strings are shuffled as is and decoded only where
    needed, which halves the decoding compared with calling `decode_list_columns` first.
    """
    games = games.filter("account_id IS NOT NULL AND igdb_id IS NOT NULL")
    features = (*NUMERIC_FEATURES, *extra_features)
    merged = games.groupBy(*GAME_KEY).agg(
        expr("min(title) AS title"),
        expr("coalesce(min(description), '') AS description"),
        *(
            F.max(finite_or_null(name)).alias(name)
            for name in ("last_played", "personal_rating")
        ),
        *(
            coalesce(F.max(finite_or_null(name)), lit(0.0)).alias(name)
            for name in features
        ),
        *(any_value(column).alias(column) for column in LABEL_COLUMNS),
    )
    merged = decode_list_columns(merged).withColumnsRenamed(
        {c: f"only_{c}" for c in LABEL_COLUMNS}
    )
    label_exprs = (
        coalesce(column, normalize_labels(array_compact(f"only_{column}"))).alias(
            column
        )
        for column in LABEL_COLUMNS
    )
    return merged.join(
        disable_broadcast(_merge_duplicate_labels(games)), list(GAME_KEY), "left"
    ).select(
        *GAME_KEY,
        "title",
        "playtime_hours",
        "last_played",
        "achievement_progress",
        "reviews_percent",
        "description",
        *label_exprs,
        "personal_rating",
        *extra_features,
    )


def dedupe_games(cleaned_games: DataFrame) -> DataFrame:
    """Deduplicate an account's games that differ only in `igdb_id`, keeping the lowest id."""
    group_cols = [column for column in cleaned_games.columns if column != "igdb_id"]
    return (
        cleaned_games.groupBy(*group_cols)
        .agg(expr("min(igdb_id) AS igdb_id"))
        .select(*cleaned_games.columns)
    )


def report_duplicates(cleaned_games: DataFrame) -> DataFrame:
    """Return each game kept by `dedupe_games`, with its number of `copies` and `dropped_ids`."""
    group_cols = [column for column in cleaned_games.columns if column != "igdb_id"]
    groups = cleaned_games.groupBy(*group_cols).agg(
        expr("sort_array(collect_list(igdb_id)) AS ids")
    )
    return groups.selectExpr(
        "account_id",
        "ids[0] AS igdb_id",
        "title",
        "personal_rating",
        "bigint(size(ids)) AS copies",
        "slice(ids, 2, size(ids)) AS dropped_ids",
    )


def _merge_duplicate_labels(games: DataFrame) -> DataFrame:
    """Collect the distinct normalized labels for each account and game with multiple rows."""
    duplicate_keys = (
        games.groupBy(*GAME_KEY).count().filter("count > 1").select(*GAME_KEY)
    )
    duplicate_rows = decode_list_columns(
        skew_join(games, duplicate_keys, *GAME_KEY, how="left_semi")
    )
    zipped_labels = arrays_zip(
        *(or_empty(column).alias(column) for column in LABEL_COLUMNS)
    )
    label_sets = (
        sort_array(collect_set(normalize_label(col(c)))).alias(c) for c in LABEL_COLUMNS
    )
    return (
        duplicate_rows.select(*GAME_KEY, inline_outer(zipped_labels))
        .groupBy(*GAME_KEY)
        .agg(*label_sets)
    )
