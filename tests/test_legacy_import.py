"""Tests for importing legacy database dumps. The malformed values are synthetic."""

import ast
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.types import StructType

from playlake.plans.legacy import DIFFERENCES, import_dumps
from playlake.sources.schemas import STORED_SCHEMAS
from playlake.sources.store import TableStore
from tests.support import LandingBuilder, rows


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> tuple[str, str]:
    """Return the paths of a populated landing directory and an empty output directory.

    Account 1 has a dump and responses, account 2 only responses, and account 3 only a dump.
    """
    landing = LandingBuilder(tmp_path_factory.mktemp("landing"))
    for account in (1, 2):
        landing.owned(
            account, (10, "Same", 5), (11, "Renamed", 9), (12, "New"), (13, "Twice")
        )
    landing.played(
        1, {"titleId": "A", "name": "Title", "concept": {"genres": ["x", "y"]}}
    )
    landing.game(7, "Game", genres=["It's"])
    landing.link(1, 7, "/app/10")

    def add_library_row(steam_appid, title, **values):
        landing.dumped(
            "steam_library", 1, steam_appid=steam_appid, title=title, **values
        )

    add_library_row(10, "Same", owned="Yes", playtime=5.0, tags="None")
    add_library_row(11, "renamed", tags="[]", playtime=9.0)
    add_library_row(13, "Twice", owned="Yes")
    add_library_row(13, None, owned="yes")
    add_library_row(14, "Sold", owned="No")
    add_library_row(None, "No id", tags="['cut")
    add_library_row(None, "No id")
    title = {"ps_np_title_id": "A", "title": "Title", "console": "ps4_game"}
    landing.dumped("ps_played_titles", 1, **title, genres="['x', 'y']")
    landing.dumped(
        "ps_played_titles", 1, **title, genres="['y', 'x']", last_played="17.52"
    )
    for invalid_timestamp in ("1e9", " 5", "5.", "-5", "5\n", ""):
        landing.dumped("ps_played_titles", 1, **title, first_played=invalid_timestamp)
    for _ in range(2):
        landing.dumped("id_mapping", 1, igdb_id=7, steam_appid=10)
        landing.dumped("igdb_data", 3, igdb_id=7)
        landing.dumped("igdb_data", 3)
    for steam_appid in (11, 12, 13, None):
        landing.dumped("id_mapping", 1, steam_appid=steam_appid, ps_np_title_id="A")
    landing.dumped(
        "igdb_data", 1, igdb_id=7, name="Game", genres='["It\'s"]', themes="None"
    )
    return landing.deliver(), str(tmp_path_factory.mktemp("output"))


@pytest.fixture(scope="module")
def imported(spark, folders) -> TableStore:
    return import_dumps(spark, *folders)


def test_reports_differences_between_dump_and_refresh(imported):
    assert rows(imported.read(DIFFERENCES)) == [
        ("id_mapping", 1, "(none)", 4, 0, 4, ["ps_np_title_id"]),
        ("id_mapping", 1, "7", 2, 0, 1, []),
        ("igdb_data", 3, "(none)", 2, 0, 0, []),
        ("igdb_data", 3, "7", 0, 2, 0, []),
        ("ps_played_titles", 1, "A", 2, 6, 1, ["genres", "last_played"]),
        ("steam_library", 1, "(none)", 0, 2, 0, []),
        ("steam_library", 1, "11", 1, 0, 1, ["owned", "tags", "title"]),
        ("steam_library", 1, "12", 0, 0, 1, []),
        ("steam_library", 1, "13", 0, 2, 1, []),
        ("steam_library", 1, "14", 1, 0, 0, []),
    ]


def reference_cast_row(table: str, row: dict, dtypes: dict) -> dict | None:
    """Cast a dump row to the stored types. Return None if malformed or missing a required value."""
    typed = dict(row)
    required = list(row)[1 : {"steam": 3, "ps": 2}.get(table.split("_")[0], 1)]
    for column, text in row.items():
        if isinstance(text, str) and dtypes[column] != "string":
            try:
                if dtypes[column] == "boolean":
                    typed[column] = {"Yes": True, "No": False}[text]
                elif dtypes[column] == "double":
                    typed[column] = float(re.fullmatch(r"[0-9]+(\.[0-9]+)?", text)[0])
                else:
                    typed[column] = (
                        None if text == "None" else [] + ast.literal_eval(text.strip())
                    )
            except (KeyError, SyntaxError, TypeError, ValueError):
                return None
    return None if any(row[column] is None for column in required) else typed


def test_generated_dump_differences_match_reference_implementation(
    spark, tables, duck, output
):
    import_store = import_dumps(spark, tables, output)
    refresh_store = TableStore(spark, output)
    dumped = {
        t: duck.table(f"dump_{t}").to_arrow_table().to_pylist() for t in STORED_SCHEMAS
    }
    current = {
        table: refresh_store.read(table).toArrow().to_pylist()
        for table in STORED_SCHEMAS
    }
    games = {game["igdb_id"]: game for game in current["igdb_data"]}
    pairs = {(row["account_id"], row["igdb_id"]) for row in current["id_mapping"]}
    current["igdb_data"] = [
        {"account_id": a, **games[game]} for a, game in pairs if game in games
    ]
    accounts = {row["account_id"] for table in dumped.values() for row in table}

    def get_group_key(table, row):
        account, key, *_ = row.values()
        return table, account, "(none)" if key is None else str(key)

    groups = defaultdict(lambda: ([], [], []))
    expected = []
    for table in STORED_SCHEMAS:
        dtypes = dict(refresh_store.read(table).dtypes)
        key_counts = Counter(get_group_key(table, row) for row in dumped[table])
        for row in dumped[table]:
            key, typed = get_group_key(table, row), reference_cast_row(
                table, row, dtypes
            )
            must_be_unique = table.startswith(("steam", "igdb")) and key[2] != "(none)"
            groups[key][typed is None or must_be_unique and key_counts[key] > 1].append(
                typed
            )
        for row in current[table]:
            groups[get_group_key(table, row)][2].append(row)
    for key, (loaded, rejected, fresh) in groups.items():
        columns = sorted(loaded[0]) if loaded and fresh else []
        changed = [
            c
            for c in columns
            if {repr(r[c]) for r in loaded} ^ {repr(r[c]) for r in fresh}
        ]
        if key[1] in accounts and (rejected or changed or len(loaded) != len(fresh)):
            expected.append((*key, len(loaded), len(rejected), len(fresh), changed))
    assert rows(import_store.read(DIFFERENCES)) == sorted(expected)


def test_imported_rows_are_typed_and_isolated_from_refreshed_tables(
    spark, folders, imported
):
    for table, schema in STORED_SCHEMAS.items():
        expected_fields = StructType.fromDDL(schema).fields
        assert (
            imported.read(table).schema.fields[-len(expected_fields) :]
            == expected_fields
        )
    assert rows(imported.read("steam_library"), "steam_appid", "owned", "tags") == [
        (10, True, None),
        (11, None, []),
        (14, False, None),
    ]
    assert rows(imported.read("ps_played_titles"), "last_played") == [(None,), (17.52,)]
    assert TableStore(spark, folders[1]).read("steam_library").count() == 8


def test_rejected_rows_keep_raw_values_and_list_all_reasons(imported):
    assert rows(imported.read("steam_library_rejects"), "owned", "tags", "reasons") == [
        (None, None, ["null_id"]),
        (None, "['cut", ["null_id", "malformed_tags"]),
        ("Yes", None, ["duplicate_id"]),
        ("yes", None, ["null_title", "malformed_owned", "duplicate_id"]),
    ]


def test_import_is_idempotent(spark, folders, imported):
    before = {table: rows(imported.read(table)) for table in imported.tables()}
    reimported = import_dumps(spark, *folders)
    assert {
        table: rows(reimported.read(table)) for table in reimported.tables()
    } == before
