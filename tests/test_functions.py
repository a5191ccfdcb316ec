"""Tests for column-level parsing and comparison functions. Malformed inputs are synthetic."""

import ast
import random
from unittest.mock import patch

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from playlake.functions import labels, times
from playlake.functions.lists import dedupe_by_field_sql
from playlake.functions.numbers import finite_or_null, to_tenths
from playlake.functions.titles import clean_title, title_similarity, words
from playlake.session import create_local_df
from tests.support import reference_similarity

SPECIAL_CHARACTERS = "aAb /\\'\",[]\n\r\t\0\x7f\xa0éİΣ\ufeff😀\U000e0001"


def make_edge_case_lists(*lengths: int) -> list[list[str]]:
    """Generate random string lists of the given lengths to stress quoting and comparison."""
    rng = random.Random(12)

    def make_random_string():
        return "".join(rng.choices(SPECIAL_CHARACTERS, k=rng.randrange(12)))

    return [
        [make_random_string() for _ in range(rng.choice(lengths))] for _ in range(500)
    ]


def apply(spark, function, values, data_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_function_outputs(spark, function, cases: dict):
    assert dict(zip(cases, apply(spark, function, cases))) == cases


def test_parses_durations_to_minutes(spark):
    valid = {
        "PT14H5M57S": 846.0,
        "PT30S": 0.5,
        "PT2H": 120.0,
        "PT1.5H": 90.0,
        "PT": 0.0,
    }
    unsupported = [None, "", "P1DT2H", "PT5M2H", "PT-1H", "pt2h", "PT2H\n", "PT1.H"]
    assert_function_outputs(
        spark, times.parse_play_duration, valid | dict.fromkeys(unsupported)
    )


def test_parses_timestamps_to_utc_epoch_seconds(spark):
    valid = {
        "2023-01-02T03:04:05.12Z": 1672628645.12,
        "2023-01-02T03:04:05Z": 1672628645.0,
    }
    out_of_range = [
        "2023-02-30T03:04:05Z",
        "2023-01-02T24:00:00Z",
        "2023-01-02T03:04:60Z",
    ]
    unsupported = [
        None,
        "2023-01-02",
        "2023-01-02T03:04:05",
        "2023-01-02T03:04:05.1234567Z",
    ]
    assert_function_outputs(
        spark,
        times.parse_play_timestamp,
        valid | dict.fromkeys(out_of_range + unsupported),
    )


def test_day_of_epoch_returns_utc_dates_including_before_1970(spark):
    days = apply(spark, times.day_of_epoch, [-1, 0, 86399, 86400], "bigint")
    assert list(map(str, days)) == [
        "1969-12-31",
        "1970-01-01",
        "1970-01-01",
        "1970-01-02",
    ]


def test_to_tenths_matches_numpy_rounding(spark):
    percents = [
        completed / total * 100
        for total in (16, 80, 2000)
        for completed in range(total + 1)
    ]
    assert apply(spark, to_tenths, percents, "double") == np.round(percents, 1).tolist()


def test_nan_and_infinity_become_null(spark):
    values = [1.5, float("nan"), float("inf"), float("-inf"), None]
    assert (
        apply(spark, lambda _: finite_or_null("value"), values, "double")
        == [1.5] + [None] * 4
    )


def test_decodes_list_literals(spark):
    valid = {
        """['Action', "Beat 'em up"]""": ["Action", "Beat 'em up"],
        " [ 'a' ,\n'b, c' ] ": ["a", "b, c"],
        "[]": [],
        "['']": [""],
        r"['\\n\n\xe9\u00e9\U0001f600\ud83d\ude00']": ["\\n\néé😀😀"],
        r"['lone \ud800']": ["lone ?"],
    }
    unsupported = [
        None,
        "None",
        "",
        "['cut",
        "['a',]",
        "[a]",
        "['a' 'b']",
        r"['\q']",
        "['a'] x",
    ]
    assert_function_outputs(
        spark, labels.decode_list, valid | dict.fromkeys(unsupported)
    )


def test_list_states(spark):
    assert_function_outputs(
        spark,
        labels.list_state,
        {"[]": "list", "None": "none", "[": "malformed", None: None},
    )


def test_list_encoding_round_trips(spark):
    lists = make_edge_case_lists(0, 1, 3)
    encoded = apply(spark, labels.encode_list, [*lists, None], "array<string>")
    assert [ast.literal_eval(text) for text in encoded] == [*lists, None]
    assert apply(spark, labels.decode_list, [*encoded, *map(repr, lists)]) == [
        *lists,
        None,
        *lists,
    ]


def test_only_labels_with_punctuation_are_translated(spark):
    punctuated = {f"A{char}": "translated" for char in "/" + labels.DELETED_PUNCTUATION}
    with patch.object(F, "translate", return_value=lit("translated")):
        assert_function_outputs(
            spark,
            labels.normalize_label,
            punctuated | {"Co-Op É": "co-op é", None: None},
        )


def test_labels_are_normalized(spark):
    raw_labels = [
        "Hack/Slash",
        "RPG",
        "rpg",
        "Beat 'em up",
        " PC (Desktop)",
        "<:>",
        "ÉPOPÉE",
    ]
    normalized = ["", " pc desktop", "beat em up", "hack slash", "rpg", "épopée"]
    result = apply(spark, labels.normalize_labels, [raw_labels, None], "array<string>")
    assert result == [normalized, []]


def test_label_normalization_is_idempotent(spark):
    normalized = apply(
        spark, labels.normalize_labels, make_edge_case_lists(3), "array<string>"
    )
    assert (
        apply(spark, labels.normalize_labels, normalized, "array<string>") == normalized
    )


def test_titles_are_cleaned_and_tokenized(spark):
    cases = {
        "Star® Forge™ II: star": ["star", "forge", "ii"],
        "Été_2 星": ["été", "2", "星"],
    }
    assert_function_outputs(
        spark, lambda title: words(clean_title(title)), cases | {"!?": [], None: None}
    )


def test_similarity_matches_dynamic_programming_reference(spark):
    pairs = [*make_edge_case_lists(2), ("ab" * 90, "ba" * 70), (None, "a"), ("a", None)]
    scored_df = create_local_df(spark, pairs, "a string, b string").select(
        title_similarity("a", "b")
    )
    assert [row[0] for row in scored_df.collect()] == [
        reference_similarity(*pair) for pair in pairs
    ]


def test_similarity_is_case_sensitive_and_not_an_edit_distance(spark):
    assert_function_outputs(
        spark,
        lambda name: title_similarity(lit("ab"), name),
        {"ba": 50, "AB": 0, "ab": 100},
    )


def test_dedupe_by_field_keeps_first_occurrence(spark):
    lists = [
        [(2, "a"), (1, "b"), (2, "c"), (1, "d"), (3, "e")],
        [(2, "a"), (1, "b")],
        [],
    ]
    dedupe_expr = expr(f"sort_array(({dedupe_by_field_sql('value', 'id')}).text)")
    deduplicated = apply(
        spark, lambda _: dedupe_expr, lists, "array<struct<id: int, text: string>>"
    )
    assert deduplicated == [["a", "b", "e"], ["a", "b"], []]
