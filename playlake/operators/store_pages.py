"""Extract review stats, short descriptions and tags from the PC store's HTML pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
)

from playlake.functions.labels import normalize_labels
from playlake.functions.markup import extract_element_texts
from playlake.skew import get_latest_per_key, bloom_prefilter
from playlake.sources.routing import FETCH_ORDER

# HTML tag and exact class attribute for each store page field.
PAGE_SELECTORS = {
    "reviews": ("span", "nonresponsive_hidden responsive_reviewdesc"),
    "description": ("div", "game_description_snippet"),
    "tags": ("a", "app_tag"),
}

_INTEGER_PATTERN = r"(?U)(?<!\S)[0-9]++(?!\S)"
_OUTER_WHITESPACE_PATTERN = r"(?U)^\s++|(?<!\s)\s++\z"


def get_latest_store_pages(responses: DataFrame) -> DataFrame:
    """Parse the latest usable response for each app without shuffling any HTML.

    The latest responses are selected using only ids and timestamps. A Bloom filter on those ids
    skips parsing nearly all older pages, and the final deduplication drops its false positives.
    """
    latest_ids = get_latest_per_key(
        responses.select("steam_appid", *FETCH_ORDER), ["steam_appid"], FETCH_ORDER
    )
    candidates = bloom_prefilter(responses, latest_ids.select("response_id"))
    pages = extract_store_pages(candidates, *FETCH_ORDER)
    return get_latest_per_key(pages, ["steam_appid"], FETCH_ORDER).drop(*FETCH_ORDER)


def extract_store_pages(responses: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse each page once into four review columns, `short_description` and `tags`."""
    parsed = responses.select(
        "steam_appid",
        *extra_cols,
        extract_element_texts("content", PAGE_SELECTORS).alias("t"),
    )
    return parsed.select(
        "steam_appid",
        *extract_review_stats(col("t.reviews")),
        extract_description(col("t.description")).alias("short_description"),
        extract_tags(col("t.tags")).alias("tags"),
        *extra_cols,
    )


def extract_review_stats(texts: Column) -> list[Column]:
    """Parse recent and overall review percentages and counts from text like '91% of the 1,234 ...'.

    The first summary with a percent sign covers recent reviews and the second covers all reviews.
    A single summary is used for both, and no summary means zero reviews. Missing numbers are null.
    """
    summaries = F.filter(texts, lambda text: text.contains("%"))
    recent = coalesce(get(summaries, 0), lit("0% of 0"))
    overall = coalesce(get(summaries, 1), recent)
    columns = []
    for period, summary in (("recent", recent), ("all", overall)):
        numbers = regexp_extract_all(
            translate(summary, ",%", ""), lit(_INTEGER_PATTERN), 0
        )
        percent, count = (get(numbers, index).try_cast("bigint") for index in (0, 1))
        columns.append(percent.cast("double").alias(f"{period}_reviews_percent"))
        columns.append(count.alias(f"{period}_reviews_count"))
    return columns


def extract_description(texts: Column) -> Column:
    """Return the first text, trimmed and without line breaks, or an empty string if missing."""
    return coalesce(translate(_strip(get(texts, 0)), "\r\n", ""), lit(""))


def extract_tags(texts: Column) -> Column:
    """Return the trimmed tags in page order, including duplicates."""
    return transform(texts, _strip)


def app_tag_sets(pages: DataFrame) -> DataFrame:
    """Return each app's tags as a set of normalized labels."""
    return pages.select("steam_appid", normalize_labels("tags").alias("tags"))


def _strip(text: Column) -> Column:
    return regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")
