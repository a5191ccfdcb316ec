"""Tests for splitting text into words and record batches into slices."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playlake.llm.text import split_words, iter_text_slices
from tests.llm.corpus import words_of

TEXTS_STRATEGY = st.lists(
    st.text("aAÉé \t\n\x0b\x0c\r\x1c\x85\xa0", max_size=12), max_size=8
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(pa.array(["cut off", *texts]).slice(1))
    word_bytes = words.vocabulary.take(words.codes).cast(pa.binary()).to_pylist()
    assert [word_bytes[a:b] for a, b in pairwise(words.offsets)] == list(
        map(words_of, texts)
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 40))
def test_slices_contain_every_row_once(texts, slice_size):
    slices = list(
        iter_text_slices(
            [pa.record_batch({"text": pa.array(texts, pa.string())})], slice_size
        )
    )
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts
    assert all(len(batch) for batch in slices)
