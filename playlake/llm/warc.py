"""Resolve the "server not modified" revisit records of a web archive.

A crawler that receives HTTP 304 stores a revisit record without a payload. Resolving it requires an
as-of join to the latest earlier full response for the same canonical URL. The response is accepted
if its validators match the revisit's (RFC 9111, 4.3.4), and its headers are then updated with those
that a 304 may change (RFC 9111, 3.2).

The as-of join uses only record keys and timestamps, bucketed by hour, so a heavily fetched URL is
spread over many tasks. Payloads are shuffled once, to join them to their revisits, and hot keys are
salted to avoid skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exists,
    expr,
    floor,
    get,
    inline,
    instr,
    isnull,
    length,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    try_to_timestamp,
    unix_micros,
    when,
    xxhash64,
)

from playlake.operators.ordering import forward_fill
from playlake.skew import (
    MAX_BROADCAST_ROWS,
    skew_join,
    disable_broadcast,
    top_n_per_key,
)
from playlake.sources.scratch import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)

# The header fields of a 304 that replace the stored ones. None describes the payload's bytes.
ALLOWED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

# Query parameters that track a visitor and do not affect the content.
_TRACKING_PARAMETER = (
    r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|jsessionid|phpsessid)(=|$)"
)
_URL = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]+)([^?#]*)(?:\?([^#]*))?"
_NOT_MODIFIED_PROFILE = r"/revisit/server-not-modified>?$"
_HEADER_FIELDS_TYPE = "array<struct<name: string, value: string>>"
# Matches the type read back after materialization. A cast in the join would reshuffle the payloads.
_ORIGINAL_RECORD_TYPE = "struct<date: timestamp, record_id: string, checksum: bigint>"
_HEADER_TERMINATOR = "\r\n\r\n"
_MICROS_PER_BUCKET = 3_600_000_000
_REVISITS_PER_SALT = 100


def parse_records(raw_df: DataFrame, column: str = "record") -> DataFrame:
    """Parse uncompressed WARC records, one per row of a binary or string column.

    Returns `record_id`, `record_type`, `url`, `date`, `profile` and `payload_digest`, plus the HTTP
    message's `status`, `headers` as (lowercase name, value) pairs, and `payload` bytes.
    Missing fields are null, as is the payload of a record that is incomplete or marked truncated.
    Each input row produces one output row, which is all null if the record is null or unparseable.
    Other columns are ignored.
    """
    data = col("data")
    header_block = col("head")
    fields = col("fields")
    content_length = get_header(fields, "content-length").try_cast("int")
    is_complete = (length(data) >= content_length) & get_header(
        fields, "warc-truncated"
    ).isNull()
    df = _select_with_barrier(raw_df, data=col(column).cast("binary"))
    df = _select_with_barrier(df, data=data, head=_extract_header_block(data, "WARC/"))
    df = _select_with_barrier(
        df, data=_extract_body(data, header_block), fields=_fields(header_block)
    )
    df = _select_with_barrier(
        df, data=substring(data, 1, content_length), fields=fields, whole=is_complete
    )
    return _select_with_barrier(
        df.withColumn("head", _extract_header_block(data, "HTTP/")),
        record_id=get_header(fields, "warc-record-id"),
        record_type=lower(get_header(fields, "warc-type")),
        url=btrim(get_header(fields, "warc-target-uri"), lit("<>")),
        date=try_to_timestamp(get_header(fields, "warc-date")),
        profile=get_header(fields, "warc-profile"),
        payload_digest=get_header(fields, "warc-payload-digest"),
        status=regexp_extract(
            _decode_utf8(header_block), r"^\S+ +(\d{3})\b", 1
        ).try_cast("int"),
        headers=_fields(header_block),
        payload=when(col("whole"), _extract_body(data, header_block)),
    )


def resolve_revisits(
    records_df: DataFrame, allowed_headers: Sequence[str] = ALLOWED_HEADERS
) -> DataFrame:
    """Resolve each revisit to its original response, given records in the `parse_records` schema.

    Returns one row per revisit: its `record_id`, `url`, `canonical_url` and `date`; the
    `original_id` and `original_date` of the latest strictly earlier response with status 200 and a
    payload; and an `outcome`. The merged `headers` and the `payload` are populated only when the
    outcome is 'resolved'. The other outcomes are:

    - 'unsupported_profile': the record is not a "server not modified" revisit.
    - 'unusable': its date or URL is null or unparseable.
    - 'no_original': no qualifying earlier response exists.
    - 'validator_mismatch': the payload digests differ, or the first validator present on both
      records (ETag, then Last-Modified) differs. There is no fallback to an older response.
    - 'unverified': validators are present, but the records have no validator type in common. If
      neither has any, the server's "not modified" is trusted and the revisit is resolved.

    Timestamp ties between responses are broken by the greatest record id. Duplicate responses have
    no effect, while duplicate revisits each produce a row. Empty payloads are valid, and large ones
    are not truncated. Other columns are ignored. The result is empty if there are no revisits.
    """
    headers = coalesce("headers", array().cast(_HEADER_FIELDS_TYPE))
    is_full_response = expr(
        "record_type = 'response' AND status = 200 AND payload IS NOT NULL"
    )
    # The checksum breaks ties between responses with the same id, so reruns are deterministic.
    original_key = struct(
        "date", "record_id", xxhash64("url", "headers", "payload").alias("checksum")
    )
    keyed_df = records_df.filter(
        is_full_response | (col("record_type") == "revisit")
    ).select(
        *("record_id", "url", "date", "profile", "payload_digest", "payload"),
        transform(headers, lambda h: h.withField("name", lower(h["name"]))).alias(
            "headers"
        ),
        canonicalize_url(col("url")).alias("canonical_url"),
        when(is_full_response, original_key.cast(_ORIGINAL_RECORD_TYPE)).alias(
            "original"
        ),
    )
    metadata_df = materialize(keyed_df.drop("payload"))
    revisits_df = metadata_df.filter("original IS NULL").drop("original")
    linked_df, metrics = materialize_with_metrics(
        skew_join(
            revisits_df, _find_originals_as_of(metadata_df), "canonical_url", "date"
        ).withColumn("draw", xxhash64(monotonically_increasing_id())),
        revisits="count(*)",
    )
    release_materialized(metadata_df)
    responses_df = keyed_df.filter("original IS NOT NULL").select(
        "original", struct("headers", "payload_digest", "payload").alias("stored")
    )
    joined_df = _join_stored_responses(linked_df, responses_df, metrics["revisits"])

    is_resolved = col("outcome") == "resolved"
    merged_headers = _merge_headers(
        col("stored.headers"), col("headers"), allowed_headers
    )
    return joined_df.withColumn("outcome", _classify_outcome()).select(
        *("record_id", "url", "canonical_url", "date", "outcome"),
        col("original.record_id").alias("original_id"),
        col("original.date").alias("original_date"),
        when(is_resolved, merged_headers).alias("headers"),
        when(is_resolved, col("stored.payload")).alias("payload"),
    )


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of an absolute URL, or null for any other input.

    Lowercases the scheme and host, replaces an empty path with "/", and sorts the query parameters.
    Drops the user info, default port, tracking parameters and fragment.
    """
    scheme, host, path, query = (
        regexp_extract(trim(url), _URL, group) for group in range(1, 5)
    )
    origin = lower(concat(scheme, lit("://"), host))
    parameters = F.filter(
        split(query, "&"), lambda p: (p != "") & ~p.rlike(_TRACKING_PARAMETER)
    )
    base_url = concat(
        regexp_replace(origin, r"^(?:(http://.*):80|(https://.*):443)$", "$1$2"),
        coalesce(nullif(path, lit("")), lit("/")),
    )
    sorted_query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(scheme != "", concat_ws("?", base_url, sorted_query))


def get_header(fields: Column, name: str) -> Column:
    """Return the value of the first header field with the given lowercase name."""
    return get(F.filter(fields, lambda field: field["name"] == name), 0)["value"]


def _find_originals_as_of(metadata_df: DataFrame) -> DataFrame:
    """Find the latest earlier `original` for each URL and timestamp that has a revisit."""
    keys = ["canonical_url", "date"]
    timeline = metadata_df.dropna(subset=keys).groupBy(*keys)
    timeline = timeline.agg(
        F.max("original").alias("latest"),
        bool_or(isnull("original")).alias("revisited"),
    )
    time_bucket = floor(unix_micros("date") / _MICROS_PER_BUCKET)
    filled_df = forward_fill(
        timeline, ["canonical_url"], ["date"], time_bucket, "latest", "original"
    )
    return filled_df.filter("revisited").select(*keys, "original")


def _join_stored_responses(
    revisits_df: DataFrame, responses_df: DataFrame, num_revisits: int
) -> DataFrame:
    """Join each revisit to its `stored` response, deduplicating responses in the same shuffle."""
    # Scale the hot-key threshold with the input, so the hot keys stay few enough to broadcast.
    rows_per_salt = max(_REVISITS_PER_SALT, num_revisits // MAX_BROADCAST_ROWS)
    key_hash = xxhash64("original").alias("name")
    hot_keys_df = (
        revisits_df.groupBy(key_hash)
        .agg(ceil(count("*") / rows_per_salt).alias("salts"))
        .filter("salts > 1")
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts_df = df.select("*", key_hash).join(
            broadcast(hot_keys_df), "name", "left"
        )
        return with_salt_counts_df.fillna({"salts": 1}).selectExpr(
            *df.columns, f"{salt_sql} AS salt"
        )

    join_keys = ["original", "salt"]
    replicated_df = add_salt(responses_df, "explode(sequence(0, salts - 1))")
    deduplicated_df = top_n_per_key(
        replicated_df, join_keys, ["stored.payload_digest"], 1
    )
    return add_salt(revisits_df, "pmod(draw, salts)").join(
        disable_broadcast(deduplicated_df), join_keys, "left"
    )


def _classify_outcome() -> Column:
    header_columns = (col("headers"), col("stored.headers"))
    etag, stored_etag = (get_header(headers, "etag") for headers in header_columns)
    last_modified, stored_last_modified = (
        get_header(headers, "last-modified") for headers in header_columns
    )
    # A strong ETag matches only the same strong ETag. A weak ETag also matches its strong form.
    etags_match = (etag == stored_etag) | (etag == concat(lit("W/"), stored_etag))
    digests_match = lower("payload_digest") == lower("stored.payload_digest")
    validators_match = coalesce(
        etags_match, last_modified == stored_last_modified, digests_match
    )
    has_validator = coalesce(
        etag, stored_etag, last_modified, stored_last_modified
    ).isNotNull()
    is_supported = coalesce("profile", lit("")).rlike(_NOT_MODIFIED_PROFILE)
    return (
        when(~is_supported, "unsupported_profile")
        .when(col("canonical_url").isNull() | col("date").isNull(), "unusable")
        .when(col("original").isNull(), "no_original")
        .when(~validators_match | ~digests_match, "validator_mismatch")
        .when(validators_match.isNull() & has_validator, "unverified")
        .otherwise("resolved")
    )


def _merge_headers(
    stored_headers: Column, revisit_headers: Column, allowed_headers: Sequence[str]
) -> Column:
    """Append the allowed revisit headers, dropping any stored headers with the same names."""
    updates = F.filter(
        revisit_headers,
        lambda field: field["name"].isin([n.lower() for n in allowed_headers]),
    )
    unchanged = F.filter(
        stored_headers,
        lambda field: ~exists(
            updates, lambda update: update["name"].eqNullSafe(field["name"])
        ),
    )
    return concat(unchanged, updates)


def _select_with_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Select columns through a generator, so the optimizer cannot inline them downstream."""
    fields = (column.alias(name) for name, column in columns.items())
    return df.select(inline(array(struct(*fields))))


def _extract_header_block(message: Column, prefix: str) -> Column:
    """Return the bytes before the first blank line if the message has `prefix`, otherwise null."""
    raw_text = message.cast("string")
    header_block = substring_index(raw_text, _HEADER_TERMINATOR, 1).cast("binary")
    return when(raw_text.startswith(prefix), header_block)


def _extract_body(message: Column, header_block: Column) -> Column:
    return substring(
        message, length(header_block) + len(_HEADER_TERMINATOR) + 1, length(message)
    )


def _decode_utf8(data: Column) -> Column:
    return make_valid_utf8(data.cast("string"))


def _fields(header_block: Column) -> Column:
    """Parse the headers after the start line into (name, value) structs, joining folded lines."""
    lines = split(
        regexp_replace(_decode_utf8(header_block), r"\r\n[ \t]+", " "), "\r\n"
    )
    return transform(
        F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
        lambda line: struct(
            lower(trim(substring_index(line, ":", 1))).alias("name"),
            btrim(substr(line, instr(line, ":") + 1), lit(" \t")).alias("value"),
        ),
    )
