"""Backfill missing values in manually maintained sheets from the catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, expr, struct, when

from playlake.functions.labels import concat_labels, encode_list, list_state
from playlake.operators.title_matching import distinct_titles, match_by_title
from playlake.skew import skew_join, union_all


def backfill_game_ids(
    sheets: DataFrame, app_matches: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Fill missing `igdb_id` values from app matches, falling back to title matching.

    `id_source` records the source of each id: 'sheet', 'link', 'title' or 'none'. Only rows with a
    missing id are joined, and each distinct title is looked up once.
    """
    with_ids = sheets.filter("igdb_id IS NOT NULL").selectExpr(
        "*", "'sheet' AS id_source"
    )
    links = app_matches.selectExpr("steam_appid", "igdb_id AS by_link")
    linked = skew_join(sheets.filter("igdb_id IS NULL"), links, "steam_appid")
    title_matches = match_by_title(
        distinct_titles(linked.filter("by_link IS NULL")), catalog
    )
    backfilled = skew_join(
        linked, title_matches.selectExpr("title", "igdb_id AS by_title"), "title"
    ).withColumns(
        {
            "igdb_id": coalesce("by_link", "by_title"),
            "id_source": expr("nvl2(by_link, 'link', nvl2(by_title, 'title', 'none'))"),
        }
    )
    return union_all([with_ids, backfilled.select(with_ids.columns)])


def backfill_from_catalog(sheets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Backfill null titles and descriptions, and missing or malformed lists, from the catalog.

    Values the catalog cannot supply become null, and `filled_count` counts those that were filled.
    Empty titles, descriptions and lists are not treated as missing.
    """
    catalog_values = catalog.select(
        "igdb_id",
        struct(
            col("name").alias("title"),
            col("summary").alias("description"),
            _encode_nonempty_list(col("platforms")).alias("platforms"),
            _encode_nonempty_list(concat_labels("genres", "themes", "keywords")).alias(
                "tags"
            ),
        ).alias("offer"),
    )
    sheet_columns = {name: col(name) for name in ("title", "description")} | {
        name: when(list_state(col(name)) == "list", col(name))
        for name in ("platforms", "tags")
    }
    filled_count_expr = " + ".join(
        f"int({name} IS NULL AND offer.{name} IS NOT NULL)" for name in sheet_columns
    )
    return (
        skew_join(sheets.withColumns(sheet_columns), catalog_values, "igdb_id")
        .withColumn("filled_count", expr(filled_count_expr))
        .withColumns({name: coalesce(name, f"offer.{name}") for name in sheet_columns})
        .select(*sheets.columns, "filled_count")
    )


def _encode_nonempty_list(labels: Column) -> Column:
    return when(array_size(labels) > 0, encode_list(labels))
