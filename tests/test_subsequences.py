"""Tests for vectorized title similarity against a dynamic programming reference."""

import random
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlake.functions import subsequences, titles
from playlake.functions.titles import batch_title_similarity
from tests.support import reference_similarity


def score_pairs(pairs, best_only: bool = False) -> list[int]:
    arrays = (pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1))
    return batch_title_similarity(*arrays, best_only).tolist()


@pytest.mark.parametrize("table_words", [20, 1 << 22])
def test_scores_match_reference_around_64_bit_word_boundaries(table_words):
    rng = random.Random(5)
    lengths = [0, 1, 63, 64, 65, 127, 128, 129, 200]
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for n in lengths
        for alphabet in ("ab", "aé中😀 X")
    ]
    pairs = [(a, b) for a in texts for b in rng.sample(texts, 4)] + [
        (None, "a"),
        ("a", None),
    ]
    # The carry from the first match must propagate through two 64-bit words with no matches.
    pairs += [
        ("a" + "x" * 200 + "b", "ba"),
        ("a" + "x" * 200 + "b", "bab"),
        ("a" * 300, "a" * 290),
    ]
    with patch.object(subsequences, "_MAX_TABLE_WORDS", table_words):
        assert score_pairs(pairs) == [reference_similarity(*pair) for pair in pairs]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["", "ab", "abcab", None]), st.text("abc", max_size=9)
        )
    )
)
def test_length_pruning_preserves_best_matches_and_ties(pairs):
    exact_scores = [reference_similarity(*pair) for pair in pairs]
    for (title, _), exact, actual in zip(
        pairs, exact_scores, score_pairs(pairs, best_only=True)
    ):
        best_score = max(
            score for (other, _), score in zip(pairs, exact_scores) if other == title
        )
        assert actual == exact or (actual == 0 and exact < best_score)


def test_length_pruning_skips_candidates_that_cannot_reach_best_score():
    pairs = [
        ("Iron Forge", "Iron Forge" + " II" * repeats) for repeats in range(50, -1, -1)
    ]
    with patch.object(
        titles, "common_lengths", wraps=subsequences.common_lengths
    ) as lcs_spy:
        assert score_pairs(pairs, best_only=True)[-1] == 100
    assert sum(len(call.args[0]) for call in lcs_spy.call_args_list) == 2
