"""Route raw responses to keep, skip or fail, then filter and deduplicate them."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat, expr, from_json, inline, lit

from playlake.functions.lists import pushdown_barrier_sql
from playlake.skew import get_latest_per_key
from playlake.sources.schemas import ACHIEVEMENTS, Source

LAST_SUCCESS_STATUS = 299
NO_STATS_STATUS = 400

# Responses are ordered by fetch time; on a tie, the higher response ID is the later one.
FETCH_ORDER = ("fetched_at", "response_id")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Randomized so that no field name in a response body can collide with it.
_JSON_SENTINEL = f"seal{uuid.uuid4().hex[:12]}"


def parse_bodies(df: DataFrame, schema: str) -> DataFrame:
    """Add `doc` (the parsed `body`) and `well_formed` (whether it is exactly one JSON value).

    Spark's parser ignores anything after the first value, so the body is wrapped in an array inside
    a map that ends with a sentinel key. A body that escapes the array either adds a map key or
    stops the parser from reaching the sentinel. Only bodies that do not match the schema are
    parsed again, to distinguish syntax errors from schema mismatches.
    """
    envelope = concat(
        lit(f'{{"{_JSON_SENTINEL}":{{"":['), "body", lit(f'],"{_JSON_SENTINEL}":[]}}}}')
    )
    envelope_schema = f"{_JSON_SENTINEL} map<string, array<{schema}>>, corrupt string"
    parsed = from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)
    build_array_sql = "concat('[', body, '{}]')".format
    # Filters are not pushed down through a generator, so they cannot trigger repeated parsing.
    return df.select("*", inline(array(parsed))).selectExpr(
        *df.columns,
        f"get({_JSON_SENTINEL}[''], 0) AS doc",
        f"""IF(corrupt IS NULL,
              map_keys({_JSON_SENTINEL}) = array('', '{_JSON_SENTINEL}') AND array_size({_JSON_SENTINEL}['']) = 1,
              try_parse_json({build_array_sql("")}) IS NOT NULL
                  AND json_array_length({build_array_sql("")}) = 1 AND json_array_length({build_array_sql(",0")}) = 2
           ) IS TRUE AS well_formed""",
    )


def route_responses(raw_df: DataFrame, source: Source) -> DataFrame:
    """Add the typed `content`, a `route` (keep, skip or fail) and its `reason` to raw responses.

    Failure reasons, in order of precedence, are a bad `status`, an `empty` body, invalid JSON
    `syntax` and a `shape` that lacks the source's content. A response is skipped only when the
    store reports that an app has no achievements (`no_stats`). Supports streaming DataFrames.
    """
    if source.is_json:
        parsed_df = parse_bodies(raw_df, source.body_schema)
    else:
        parsed_df = raw_df.selectExpr("*", "true AS well_formed")
    reason_sql = f"""CASE
        WHEN {_build_no_stats_predicate(source)} AND well_formed THEN 'no_stats'
        WHEN status IS NULL OR status > {LAST_SUCCESS_STATUS} THEN 'status'
        WHEN body IS NULL OR body = '' THEN 'empty'
        WHEN NOT well_formed THEN 'syntax'
        WHEN content IS NULL THEN 'shape'
        END"""
    route_sql = "IF(reason IS NULL, 'keep', IF(reason = 'no_stats', 'skip', 'fail'))"
    return (
        parsed_df.selectExpr("*", pushdown_barrier_sql(source.content, "content"))
        .selectExpr(*raw_df.columns, "content", f"{reason_sql} AS reason")
        .selectExpr("*", f"{route_sql} AS route")
    )


def filter_by_status(raw_df: DataFrame, source: Source) -> DataFrame:
    """Drop responses that fail on status alone. The filter is pushed down to the file scan.

    Request columns are never null. The explicit not-null filter stops joins from inferring it for
    only some consumers of a source, so all of them can share one parse.
    """
    status_filter = (
        f"(status <= {LAST_SUCCESS_STATUS} OR {_build_no_stats_predicate(source)})"
    )
    not_null_filters = [f"{column} IS NOT NULL" for column in source.request_columns]
    return raw_df.filter(" AND ".join([status_filter, *not_null_filters]))


def filter_usable_responses(routed_df: DataFrame, source: Source) -> DataFrame:
    """Return keep and skip responses without the raw body, including stale and duplicate ones."""
    columns = [*source.request_columns, *FETCH_ORDER, "route", "content"]
    return routed_df.filter("route != 'fail'").selectExpr(*columns)


def read_usable_responses(raw_df: DataFrame, source: Source) -> DataFrame:
    """Parse raw responses and return the usable ones, for jobs that ignore failures."""
    return filter_usable_responses(
        route_responses(filter_by_status(raw_df, source), source), source
    )


def get_latest_responses(usable_df: DataFrame, source: Source) -> DataFrame:
    """Return the latest usable response for each request."""
    keyed_df, request_keys = _prepare_request_keys(usable_df, source)
    return get_latest_per_key(keyed_df, request_keys, FETCH_ORDER)


def deduplicate_responses(routed_df: DataFrame, source: Source) -> DataFrame:
    """Keep the latest usable response per request and one row per failed response.

    Jobs that both load a source and quarantine its failures need only one parse and one shuffle.
    """
    keyed_df, request_keys = _prepare_request_keys(routed_df, source)
    keyed_df = keyed_df.withColumns(
        {
            "_failure": expr("IF(route = 'fail', response_id, NULL)"),
            "body": expr("IF(route = 'fail', body, NULL)"),
        }
    )
    return get_latest_per_key(keyed_df, [*request_keys, "_failure"], FETCH_ORDER).drop(
        "_failure"
    )


def build_request_id_exprs(source: Source) -> list[str]:
    """Build SQL for the `source` name and `request` (pipe-delimited columns, empty for crawls)."""
    concat_args = ", ".join(["'|'", *source.request_columns])
    return [f"'{source.name}' AS source", f"concat_ws({concat_args}) AS request"]


def build_quarantine_rows(routed_df: DataFrame, source: Source) -> DataFrame:
    """Return failed responses with the columns needed to debug or retry them."""
    failed_df = routed_df.filter("route = 'fail'")
    detail_columns = ["response_id", "fetched_at", "status", "reason", "body"]
    return failed_df.selectExpr(*build_request_id_exprs(source), *detail_columns)


def _build_no_stats_predicate(source: Source) -> str:
    return (
        f"status = {NO_STATS_STATUS}" if source.name == ACHIEVEMENTS.name else "false"
    )


def _prepare_request_keys(
    responses_df: DataFrame, source: Source
) -> tuple[DataFrame, list[str]]:
    """Return the responses and their deduplication keys. Crawled records use the ID in the body."""
    if source.request:
        return responses_df, source.request_columns
    return responses_df.selectExpr("*", "content.id AS record_id"), ["record_id"]
