"""Fuzzy-match titles to catalog games: generate candidates, score them and select the best.

Candidates come from the catalog service's landed search responses or from a token search of the
crawled catalog. In both cases matching runs once per distinct title rather than once per account.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr

from playlake.functions.titles import clean_title, title_similarity, words
from playlake.skew import skew_join, spread, top_n_per_key
from playlake.sources.scratch import materialize_all

# Maximum number of results in a catalog service search response.
MAX_SEARCH_RESULTS = 500

# Tokens that appear in more names than this are not selective enough to search by.
MAX_TOKEN_FREQUENCY = 50


def distinct_titles(df: DataFrame) -> DataFrame:
    """Return the distinct non-null titles."""
    return df.select("title").filter("title IS NOT NULL").distinct()


def scan_search_candidates(titles: DataFrame, search_responses: DataFrame) -> DataFrame:
    """Return the catalog service's results for each cleaned title, ranked in response order."""
    queries = titles.withColumn("search_text", clean_title("title"))
    return (
        skew_join(
            queries,
            search_responses.select("search_text", "content"),
            "search_text",
            how="inner",
        )
        .selectExpr("title", "posexplode(content) AS (place, game)")
        .selectExpr(
            "title", "place + 1 AS search_rank", "game.id AS igdb_id", "game.name"
        )
        .filter("igdb_id IS NOT NULL")
    )


def search_catalog(
    titles: DataFrame,
    catalog: DataFrame,
    limit: int = MAX_SEARCH_RESULTS,
    max_token_frequency: int = MAX_TOKEN_FREQUENCY,
) -> DataFrame:
    """Return the top `limit` catalog games whose names share rare tokens with each title.

    A title's search tokens are those found in at most `max_token_frequency` names, falling back to
    its rarest token in the catalog. Exact matches of the cleaned title rank first, then names with
    more shared search tokens, then lower ids.

    A frequent token is only used as a title's sole search token, so its games tie on shared tokens
    and only its `limit` lowest ids and exact name matches can qualify. Joining only those gives
    the exact result without pairing every such title with every game that contains the token.
    """
    games = catalog.select("igdb_id", "name", words("name").alias("words"))
    token_counts = (
        games.selectExpr("explode_outer(words) AS token").groupBy("token").count()
    )
    search_keys = _build_search_keys(titles, token_counts, max_token_frequency)

    # Index each game by its tokens and its full name, prefixed with '=' to avoid token collisions.
    keys_expr = "explode(array_append(words, '=' || name)) AS key"
    postings = games.selectExpr("igdb_id", "name", keys_expr)
    inverted_index = top_n_per_key(
        postings, ["key"], ["igdb_id"], max(limit, max_token_frequency)
    )
    # Use an outer join: an inner join could broadcast the titles and undo their repartitioning.
    candidates = (
        skew_join(search_keys, inverted_index, "key")
        .groupBy("title", "igdb_id", "name")
        .agg(expr("least(int(count(igdb_id)), max(search_words)) AS shared_tokens"))
        .filter("shared_tokens > 0")
    )
    rank_order = [col("name") != clean_title("title"), desc("shared_tokens"), "igdb_id"]
    return top_n_per_key(candidates, ["title"], rank_order, limit, rank="search_rank")


def score_title_pairs(candidates: DataFrame) -> DataFrame:
    """Add the similarity `score` between each raw title and its candidate's name."""
    return candidates.withColumn("score", title_similarity("title", "name"))


def best_title_match(scored_candidates: DataFrame, min_score: int = 0) -> DataFrame:
    """Return each title's top-scoring candidate and candidate count, breaking ties by search rank.

    The match is null if it scores below `min_score`. The default accepts any score.
    """
    best_match_expr = f"""max_by(struct(igdb_id, name, score),
        IF(score >= {min_score:d}, struct(score, -search_rank), NULL)) AS best"""
    return (
        scored_candidates.groupBy("title")
        .agg(expr(best_match_expr), expr("count(*) AS candidate_count"))
        .selectExpr("title", "best.*", "candidate_count")
    )


def select_best_candidates(candidates: DataFrame, min_score: int = 0) -> DataFrame:
    """Compute `best_title_match` without scoring names that can be pruned by length alone."""
    score = title_similarity("title", "name", best_only=True)
    return best_title_match(candidates.withColumn("score", score), min_score)


def with_title_match(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Add each row's title match. Titles without candidates get a null match and a count of 0."""
    return skew_join(df, matches, "title").fillna({"candidate_count": 0})


def match_by_title(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Search the catalog for each row's title and add the best match."""
    df, catalog_names = materialize_all(df, catalog.select("igdb_id", "name"))
    candidates = search_catalog(distinct_titles(df), catalog_names)
    return with_title_match(df, select_best_candidates(candidates))


def with_title_game(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Add the `igdb_id` for each row's title, or null if it is unresolved."""
    return skew_join(df, matches.select("title", "igdb_id"), "title")


def _build_search_keys(
    titles: DataFrame, token_counts: DataFrame, max_frequency: int
) -> DataFrame:
    """Return each title's index lookup keys and its search token count (`search_words`)."""
    cleaned_titles = titles.select("title", clean_title("title").alias("cleaned"))
    title_tokens = cleaned_titles.withColumn("token", explode(words("cleaned")))
    return (
        spread(skew_join(title_tokens, token_counts, "token", how="inner"), "title")
        .groupBy("title", "cleaned")
        .agg(
            expr(f"collect_list(IF(count <= {max_frequency:d}, token, NULL)) AS rare"),
            expr("min(struct(count, token)).token AS rarest"),
        )
        .selectExpr(
            "title",
            "greatest(size(rare), 1) AS search_words",
            "explode(IF(size(rare) = 0, array(rarest, '=' || cleaned), rare)) AS key",
        )
    )
