"""Cleaning, tokenizing and comparing game titles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    lit,
    lower,
    regexp_extract_all,
    translate,
)
from pyspark.sql.types import IntegerType

from playlake.functions.subsequences import common_lengths

# Symbols that stores add to titles but the catalog search does not expect.
TRADEMARK_SYMBOLS = "®™"


def clean_title(title: Column | str) -> Column:
    """Remove trademark symbols from a title."""
    return translate(title, TRADEMARK_SYMBOLS, "")


def words(text: Column | str) -> Column:
    """Split text into distinct lowercase tokens of Unicode letters and numbers."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0))


def title_similarity(
    title: Column | str, name: Column | str, best_only: bool = False
) -> Column:
    """Return the percentage of both strings covered by their longest common subsequence (LCS).

    The score is case-sensitive, counts code points, and is 0 if either string is null or empty.
    With `best_only`, a name may be skipped and scored 0 if its length rules it out as the title's
    best match.
    """
    return (_best_only_similarity_scores if best_only else _similarity_scores)(
        title, name
    )


def batch_title_similarity(
    titles: pa.Array, names: pa.Array, best_only: bool = False
) -> np.ndarray:
    """Compute `title_similarity` for a batch of pairs."""
    titles, names = titles.fill_null(""), names.fill_null("")
    text_lengths = np.array(
        [pc.utf8_length(texts).to_numpy() for texts in (titles, names)]
    )
    total_lengths = text_lengths.sum(axis=0).clip(1)
    lcs_lengths = np.zeros(len(titles), np.int32)

    def to_scores(lengths: np.ndarray) -> np.ndarray:
        return np.rint(100 * (2 * lengths / total_lengths)).astype(np.int32)

    def update_scores(mask: np.ndarray) -> np.ndarray:
        lcs_lengths[mask] = common_lengths(titles.filter(mask), names.filter(mask))
        return to_scores(lcs_lengths)

    if not best_only:
        return to_scores(common_lengths(titles, names))
    # The shorter string gives an upper bound on the LCS. Score each title's first candidate and the
    # one with the highest bound, then only the candidates that could match or beat those scores.
    title_ids = titles.dictionary_encode().indices.to_numpy()
    upper_bounds = to_scores(text_lengths.min(axis=0))
    reverse_positions = np.arange(len(titles), 0, -1)
    priority = upper_bounds.astype(np.int64) << 32 | reverse_positions
    in_first_pass = (
        reverse_positions == _max_per_group(reverse_positions, title_ids)
    ) | (priority == _max_per_group(priority, title_ids))
    return update_scores(
        ~in_first_pass
        & (upper_bounds >= _max_per_group(update_scores(in_first_pass), title_ids))
    )


def _max_per_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the group maximum for each element. Values must be non-negative."""
    group_max = np.zeros(len(values), values.dtype)
    np.maximum.at(group_max, groups, values)
    return group_max[groups]


@arrow_udf(IntegerType())
def _similarity_scores(titles: pa.Array, names: pa.Array) -> pa.Array:
    return pa.array(batch_title_similarity(titles, names))


@arrow_udf(IntegerType())
def _best_only_similarity_scores(titles: pa.Array, names: pa.Array) -> pa.Array:
    return pa.array(batch_title_similarity(titles, names, best_only=True))
