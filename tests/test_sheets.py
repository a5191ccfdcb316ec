"""Tests for game sheet cleaning and encoding. The malformed rows are synthetic."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import udf

from playlake.functions.labels import decode_list
from playlake.lake import Lake
from playlake.models import features
from playlake.operators.sheets import clean_games, find_sheet_problems
from playlake.queries import learning
from playlake.session import session_settings
from tests.support import LandingBuilder, rows


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    landing = LandingBuilder(tmp_path_factory.mktemp("landing"))
    landing.sheet(
        1,
        1,
        title="b",
        playtime_hours=float("nan"),
        tags="['B', 'a']",
        platforms="None",
    )
    landing.sheet(
        1, 1, title="a", playtime_hours=-2.0, tags="['b']", personal_rating=7.0
    )
    landing.sheet(
        1, 1, tags="['cut", platforms="['PC (Desktop)']", personal_rating=float("inf")
    )
    for igdb_id, tags in ((10, "['B']"), (9, "['b', 'b']"), (100, '["b"]')):
        landing.sheet(1, igdb_id, tags=tags)
    landing.sheet(2, 9)
    landing.sheet(2, None, tags="['lost']")
    return landing.deliver()


def test_merges_rows_for_same_game(spark, folder):
    assert rows(learning.games_data_clean(spark, folder).filter("igdb_id < 10")) == [
        (1, 1, "a", -2.0, None, 0.0, 0.0, "", "pc desktop", "a|b", 7.0),
        (1, 9, None, 0.0, None, 0.0, 0.0, "", "", "b", None),
        (2, 9, None, 0.0, None, 0.0, 0.0, "", "", "", None),
    ]


def test_reports_malformed_tags_and_missing_ids(spark, folder):
    problems_df = find_sheet_problems(Lake(spark, folder).sheets)
    assert rows(problems_df, "problem", "account_id") == [
        ("malformed_tags", 1),
        ("no_igdb_id", 2),
    ]


def test_deduplication_keeps_lowest_id_within_account(spark, folder):
    assert rows(learning.games_data_dedupe(spark, folder)) == [
        (1, 1, "a", 7.0, 1, ""),
        (1, 9, None, None, 3, "10|100"),
        (2, 9, None, None, 1, ""),
    ]


def test_sparse_and_wide_encodings_agree(spark, folder):
    games_df = features.prepare_games(Lake(spark, folder).decoded_sheets)
    vocabulary_df = features.build_label_vocabulary(games_df)
    feature_names = ["platforms_pc desktop", "tags_a", "tags_b"]
    assert rows(vocabulary_df, "feature_index", "feature") == list(
        enumerate(feature_names)
    )
    sparse_df = features.multi_hot_encode(games_df, vocabulary_df)
    assert rows(
        sparse_df, "account_id", "igdb_id", "active_indices", "indicator_count"
    ) == [
        (1, 1, [0, 1, 2], 3),
        (1, 9, [2], 3),
        (2, 9, [], 3),
    ]
    wide_df = features.attach_indicator_columns(games_df, feature_names)
    assert rows(wide_df, "account_id", *feature_names) == [
        (1, 0, 0, 1),
        (1, 1, 1, 1),
        (2, 0, 0, 0),
    ]


def test_explodes_labels_only_for_duplicate_games(spark):
    numeric_columns = (*features.NUMERIC_FEATURES, "last_played", "personal_rating")
    games_df = spark.range(101).selectExpr(
        *(
            "1L AS account_id",
            "id % 100 AS igdb_id",
            "'' AS title",
            "'' AS description",
        ),
        *(f"0D AS {name}" for name in numeric_columns),
        "CAST(NULL AS array<string>) AS platforms",
        "array('Z', NULL, '(z)', 'A/' || id) AS tags",
    )

    def count_exploded(node) -> int:
        if node.nodeName() == "Generate":
            return node.metrics().apply("numOutputRows").value()
        return sum(
            count_exploded(node.children().apply(i))
            for i in range(node.children().size())
        )

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        cleaned_df = clean_games(games_df)
        assert rows(cleaned_df, "igdb_id", "platforms", "tags") == [
            (0, [], ["a 0", "a 100", "z"]),
            *((igdb_id, [], [f"a {igdb_id}", "z"]) for igdb_id in range(1, 100)),
        ]
    assert count_exploded(cleaned_df._jdf.queryExecution().executedPlan()) == 8


def test_decodes_lists_once_for_single_row_games(spark, landing):
    for igdb_id in [*range(40), 0]:
        landing.sheet(1, igdb_id, tags=f"['Tag {igdb_id}']", platforms="['PC']")
    decode_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def spy_udf(text):
        decode_count.add(int(text == "['Tag 7']"))
        return text

    with patch(
        "playlake.operators.sheets.decode_list", lambda text: decode_list(spy_udf(text))
    ):
        games_df = learning.load_and_split_sheets(spark, landing.deliver())
    assert rows(games_df, "igdb_id", "tags") == [(i, [f"tag {i}"]) for i in range(40)]
    assert decode_count.value == 1
