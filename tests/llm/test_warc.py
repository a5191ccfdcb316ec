"""Tests for WARC parsing and revisit resolution, using synthetic records."""

import random
import re
from collections import Counter
from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import col, unix_seconds

from playlake.llm.warc import canonicalize_url, parse_records, resolve_revisits
from playlake.session import create_local_df
from tests.llm.corpus import with_clashing_columns
from tests.support import get_final_plan

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
START = datetime(2024, 1, 1, tzinfo=UTC)


def make_warc_record(
    record_id, url, minute, *headers, payload=None, status=None, fields=(), cut=0
) -> bytes:
    """Build a WARC response record, or a revisit record if `payload` is None."""
    status = status or (304 if payload is None else 200)
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + (
        payload or b""
    )
    date = (
        "soon"
        if minute is None
        else f"{START + timedelta(minutes=minute):%Y-%m-%dT%H:%M:%SZ}"
    )
    warc_headers = [
        *(
            "WARC/1.1",
            *fields,
            f"WARC-Type: {'revisit' if payload is None else 'response'}",
        ),
        *(
            f"WARC-Record-ID: {record_id}",
            f"WARC-Target-URI: {url}",
            f"WARC-Date: {date}",
        ),
        *(f"WARC-Profile: {REVISIT_PROFILE}", f"Content-Length: {len(block)}", "", ""),
    ]
    record = "\r\n".join(warc_headers).encode() + block + b"\r\n\r\n"
    return record[: len(record) - cut]


def parse_test_records(spark, records):
    raw_df = create_local_df(spark, [(record,) for record in records], "record binary")
    return with_clashing_columns(parse_records(with_clashing_columns(raw_df)))


def test_records_are_parsed_byte_for_byte(spark):
    payload = bytes(range(256)) + b"\r\n\r\nmore"
    complete = make_warc_record(
        "é", "<http://a/>", 1, "A:b: c ", "Long: x", "\ty", payload=payload
    )
    truncated = make_warc_record("cut", "http://a/", 1, payload=b"0123456789", cut=8)
    parsed_df = parse_test_records(
        spark, [complete, truncated, b"\xff junk", b"", None]
    )
    first, second, *malformed = parsed_df.withColumn(
        "date", unix_seconds("date")
    ).collect()
    assert first[:4] == ("é", "response", "http://a/", START.timestamp() + 60)
    assert first[6:9] == (200, [("a", "b: c"), ("long", "x y")], payload)
    assert (second.status, second.payload) == (200, None)
    assert {value for row in malformed for value in row[:9]} == {None}


def test_canonicalizes_urls(spark):
    expected = {
        "HTTP://user@Example.COM:80?b=2&utm_source=x&a=1#top": "http://example.com/?a=1&b=2",
        "https://example.com:443/Path/?": "https://example.com/Path/",
        "https://example.com:80/#a?b": "https://example.com:80/",
        "example.com/page": None,
        None: None,
    }
    urls_df = create_local_df(spark, [(url,) for url in expected], "url string")
    assert (
        dict(urls_df.select("url", canonicalize_url(col("url"))).collect()) == expected
    )


def test_revisit_outcomes_and_merged_headers(spark):
    large_payload = b"x" * 3_000_000
    last_modified = "Last-Modified: Mon"
    original_headers = (
        'ETag: "1"',
        last_modified,
        "Vary: a",
        "Vary: b",
        "Content-Length: 3",
        "Content-Type: t",
    )
    revisit_headers = (
        'ETag: "1"',
        "VARY: c",
        "Content-Length: 0",
        "Connection: close",
        "Expires: later",
    )
    records = [
        *[make_warc_record("a", "http://a", 10, *original_headers, payload=b"one")] * 2,
        make_warc_record("error", "http://a", 11, payload=b"gone", status=404),
        make_warc_record(
            "cut", "http://a", 12, payload=b"half", fields=["WARC-Truncated: length"]
        ),
        *[make_warc_record("merged", "HTTP://A:80/#x", 500, *revisit_headers)] * 2,
        make_warc_record("weak", "http://a", 20, 'ETag: W/"1"'),
        make_warc_record("by date", "http://a", 20, last_modified),
        make_warc_record("other tag", "http://a", 20, 'ETag: "2"', last_modified),
        make_warc_record("other date", "http://a", 20, "Last-Modified: Tue"),
        make_warc_record("bare", "http://a", 20),
        make_warc_record("same instant", "http://a", 10, 'ETag: "1"'),
        make_warc_record("undated", "http://a", None),
        make_warc_record("nowhere", "", 20),
        make_warc_record(
            "digest", "http://a", 20, fields=["WARC-Profile: identical-payload-digest"]
        ),
        make_warc_record("b1", "http://b", 1, payload=b"loses the tie"),
        make_warc_record(
            "b2",
            "http://b",
            1,
            payload=large_payload,
            fields=["WARC-Payload-Digest: sha1:A"],
        ),
        make_warc_record("tie", "http://b", 2),
        make_warc_record(
            "other digest", "http://b", 2, fields=["WARC-Payload-Digest: sha1:B"]
        ),
        make_warc_record("c", "http://c", 1, 'ETag: W/"1"', payload=b""),
        make_warc_record("empty", "http://c", 2, 'ETag: W/"1"'),
        make_warc_record("strong", "http://c", 2, 'ETag: "1"'),
        None,
    ]
    actual = resolve_revisits(parse_test_records(spark, records)).collect()
    assert Counter(
        (r.record_id, r.outcome, r.original_id, r.payload) for r in actual
    ) == Counter(
        [
            *[
                (record_id, "resolved", "a", b"one")
                for record_id in ("merged", "merged", "weak", "by date")
            ],
            ("other tag", "validator_mismatch", "a", None),
            ("other date", "validator_mismatch", "a", None),
            ("bare", "unverified", "a", None),
            ("same instant", "no_original", None, None),
            ("undated", "unusable", None, None),
            ("nowhere", "unusable", None, None),
            ("digest", "unsupported_profile", "a", None),
            ("tie", "resolved", "b2", large_payload),
            ("other digest", "validator_mismatch", "b2", None),
            ("empty", "resolved", "c", b""),
            ("strong", "validator_mismatch", "c", None),
        ]
    )
    assert next(row.headers for row in actual if row.record_id == "merged") == [
        *(("last-modified", "Mon"), ("content-length", "3"), ("content-type", "t")),
        *(("etag", '"1"'), ("vary", "c"), ("expires", "later")),
    ]


def test_revisits_resolve_to_latest_prior_response(spark):
    rng = random.Random(1)
    hosts = ["hot"] * 20 + [f"host{i}" for i in range(20)]
    fetches = [
        (f"{i:04}", f"http://{rng.choice(hosts)}/", rng.randrange(3000), i % 8 == 0)
        for i in range(1200)
    ]
    records = [
        make_warc_record(*fetch, payload=fetch[0].encode() if is_response else None)
        for *fetch, is_response in fetches
    ]
    expected = {}
    for record_id, url, minute, is_response in fetches:
        prior_responses = [
            (m, rid.encode())
            for rid, u, m, is_resp in fetches
            if is_resp and u == url and m < minute
        ]
        if not is_response:
            expected[record_id] = max(prior_responses)[1] if prior_responses else None
    resolved_df = resolve_revisits(parse_test_records(spark, records))
    assert dict(resolved_df.select("record_id", "payload").collect()) == expected
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\([^\n]*salt", get_final_plan(resolved_df)
            )
        )
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert resolve_revisits(parse_test_records(spark, [])).collect() == []
