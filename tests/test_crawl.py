"""Tests for routing, refetching, compaction and dump loading. Malformed bodies are synthetic."""

import gzip

from playlake.lake import Lake
from playlake.plans import catalog_dump, crawl
from playlake.skew import union_all
from playlake.sources import schemas
from playlake.sources.landing import read_landed
from tests.support import parse_utc, rows

EMPTY_LIBRARY_BODY = '{"response": {"games": []}}'

# (source, status, body, expected routing reason)
CASES = [
    ("raw_owned", 200, EMPTY_LIBRARY_BODY, None),
    ("raw_owned", 299, f" {EMPTY_LIBRARY_BODY}\n", None),
    ("raw_owned", 302, EMPTY_LIBRARY_BODY, "status"),
    ("raw_owned", 400, EMPTY_LIBRARY_BODY, "status"),
    ("raw_owned", None, None, "status"),
    ("raw_owned", 200, None, "empty"),
    ("raw_owned", 200, "", "empty"),
    ("raw_owned", 200, " ", "syntax"),
    ("raw_owned", 200, EMPTY_LIBRARY_BODY[:-1], "syntax"),
    ("raw_owned", 200, f"{EMPTY_LIBRARY_BODY} trailing", "syntax"),
    ("raw_owned", 200, f"{EMPTY_LIBRARY_BODY}{EMPTY_LIBRARY_BODY}", "syntax"),
    ("raw_owned", 200, f"{EMPTY_LIBRARY_BODY},{EMPTY_LIBRARY_BODY}", "syntax"),
    ("raw_owned", 200, EMPTY_LIBRARY_BODY.replace('"', "'"), "syntax"),
    ("raw_owned", 200, EMPTY_LIBRARY_BODY.replace("[]", r'[{"name": "\q"}]'), "syntax"),
    ("raw_owned", 200, "<html>Busy</html>", "syntax"),
    ("raw_owned", 200, '{"response": {}}', "shape"),
    ("raw_owned", 200, f"[{EMPTY_LIBRARY_BODY}]", "shape"),
    ("raw_owned", 200, "null", "shape"),
    ("raw_owned", 200, "7", "shape"),
    ("raw_wishlist", 200, "[ ]", None),
    ("raw_wishlist", 200, "{}", None),
    ("raw_wishlist", 200, '{"10": null}', None),
    ("raw_wishlist", 200, '{"success": 2}', "shape"),
    ("raw_wishlist", 200, '{"10": {}, "success": 2}', "shape"),
    ("raw_wishlist", 200, '{"1234567890123456789": {}}', "shape"),
    ("raw_wishlist", 200, "[{}]", "shape"),
    ("raw_achievements", 400, '{"error": "none"}', "no_stats"),
    ("raw_achievements", 400, "Bad request", "status"),
    ("raw_achievements", 200, '{"playerstats": {}}', None),
    ("raw_achievements", 200, '{"playerstats": null}', "shape"),
    ("raw_store_pages", 200, " ", None),
    ("raw_store_pages", 200, "", "empty"),
    ("raw_played", 200, '{"titles": []}', None),
    ("raw_trophies", 200, '{"titles": []}', "shape"),
    ("raw_trophies", 200, '{"titles": [{"trophyTitles": []}]}', None),
    ("raw_catalog_games", 200, '{"id": 1, "rating": NaN}', "syntax"),
    ("raw_catalog_games", 200, '{"id":1}],"x":[2', "syntax"),
    ("raw_catalog_games", 200, '{"id":1}],"x":[{"id":2}', "syntax"),
    ("raw_catalog_games", 200, '{"id":1}],"":[{"id":2}', "syntax"),
    ("raw_catalog_games", 200, '{"id":1}]},"x":{"":[{"id":2}', "syntax"),
    ("raw_catalog_games", 200, '{"id":1}],"closed":true} <html>', "syntax"),
    ("raw_catalog_games", 200, '{"id":1}]}} <html>', "syntax"),
    ("raw_catalog_games", 200, '{"id":1}]},"corrupt":"x"}', "syntax"),
    ("raw_catalog_games", 200, '{"id":1}]', "syntax"),
    ("raw_catalog_games", 200, '{"id": 1, "corrupt": "]}}", "": []}', None),
    ("raw_catalog_games", 200, '{"id": 1, "rating": "of another type"}', None),
    ("raw_catalog_games", 200, '[{"id": 1}]', "shape"),
    ("raw_catalog_links", 200, '{"game": 1}', "shape"),
    ("raw_title_searches", 200, "[]", None),
    ("raw_title_searches", 200, '{"id": 1}', "shape"),
]


def test_routing_is_independent_of_parsed_fields(spark, landing, output):
    expected = [
        (landing.respond(source, body, status=status, copies=2), reason)
        for source, status, body, reason in CASES
    ]
    lake = Lake(spark, landing.deliver())
    store = crawl.route_landing(spark, lake.folder, output)
    assert (
        rows(store.read("routing").filter("deliveries = 2"), "response_id", "reason")
        == expected
    )
    fully_parsed_df = union_all(
        lake.routed(source).drop("content") for source in schemas.ALL_SOURCES
    )
    assert rows(fully_parsed_df, "response_id", "reason") == sorted(expected * 2)
    quarantined = rows(
        store.read("rejects"), "response_id", "source", "status", "body", "reason"
    )
    assert [row[1:] for row in quarantined] == [
        c for c in CASES if c[3] not in (None, "no_stats")
    ]


def test_refetch_worklist_lists_required_requests_without_valid_response(
    spark, landing, output
):
    landing.owned(1, (10, "A"), (20, "B"))
    landing.owned(2, status=500, fetched="01-01", copies=2)
    landing.owned(2, status=500, fetched="01-02")
    landing.achievements(1, 10, status=400)
    landing.achievements(1, 99, status=500)
    landing.wishlist(1, 0, {30: "C"})
    landing.wishlist(2, 0, {})
    landing.page(10, "<html>")
    landing.page(20, "<html>")
    landing.played(1, ("T", "Forge™"), (None, None))
    worklist = crawl.plan_refetch(spark, landing.deliver(), output).read(
        "refetch_worklist"
    )
    assert rows(worklist) == [
        ("raw_achievements", "1|20", 0, None),
        ("raw_owned", "2", 2, parse_utc("01-02")),
        ("raw_store_pages", "30", 0, None),
        ("raw_title_searches", "Forge", 0, None),
        ("raw_trophies", "1|T", 0, None),
        ("raw_wishlist", "1|1", 0, None),
    ]


def test_compaction_keeps_current_responses_and_reports_dropped_counts(
    spark, landing, output
):
    landing.achievements(1, 10, fetched="01-01", landed="02-01", copies=3)
    current_response_id = landing.respond(
        "raw_achievements",
        '"é"',
        "01-02",
        "02-01",
        400,
        2,
        account_id=1,
        steam_appid=10,
    )
    landing.achievements(1, 10, fetched="02-01 23:59", status=500)
    landing_dir = landing.deliver()
    store = crawl.compact_landing(spark, landing_dir, output)
    assert rows(store.read("compaction_report")) == [
        (parse_utc("02-01").date(), 6, 3, 1, 1, 1, 4)
    ]
    landed_df = read_landed(spark, landing_dir, schemas.ACHIEVEMENTS).filter(
        f"response_id = {current_response_id}"
    )
    assert rows(store.read("raw_achievements")) == rows(landed_df)[:1]


def test_dump_files_load_once_and_invalid_lines_are_quarantined_verbatim(
    spark, tmp_path, output
):
    dump_dir = tmp_path / "dump"
    (dump_dir / "may").mkdir(parents=True)
    valid_lines = [
        '{"id": 1, "keywords": [{}, {"name": "k"}], "unknown": [1]}',
        '{"id": 1}',
    ]
    invalid_lines = [
        '[{"id": 4}]',
        '{"id": 2, "name": "cut',
        '{"id": 3} and more',
        '{"id": 3}],"x":[2',
    ]
    invalid_lines.append('{"name": "no id"}')
    empty_store = catalog_dump.load_catalog_dump(spark, str(dump_dir), output)
    assert rows(catalog_dump.summarize_catalog_dump(empty_store)) == []
    (dump_dir / "may" / "a.jsonl.gz").write_bytes(
        gzip.compress("\n".join(valid_lines + invalid_lines).encode())
    )
    catalog_dump.load_catalog_dump(spark, str(dump_dir), output)
    (dump_dir / "may" / "a.jsonl.gz").write_text("Opening this file again would fail.")
    (dump_dir / "may" / "b.jsonl").write_text('{"id": 5}\n')
    store = catalog_dump.load_catalog_dump(spark, str(dump_dir), output)
    assert rows(catalog_dump.summarize_catalog_dump(store)) == [("may", 8, 3, 5, 2, 2)]
    rejects = rows(store.read(catalog_dump.REJECTS_TABLE), "line", "file")
    assert [
        line for line, file in rejects if file.endswith("may/a.jsonl.gz")
    ] == invalid_lines
