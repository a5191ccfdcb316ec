"""Tests for line deduplication, checked against a brute-force reference."""

import random
from collections import Counter, defaultdict

from playlake.llm import queries
from playlake.llm.line_dedup import remove_repeated_lines
from playlake.llm.suffix_array import build_prefix_doubling_levels
from playlake.session import create_local_df
from tests.llm.corpus import documents, with_clashing_columns, words_of
from tests.support import get_explain_output, rows


def brute_force_line_dedup(records, min_words, min_lines) -> dict:
    """Return the deduplicated text by document ID. Assumes non-null texts and unique IDs."""
    occurrences, deduplicated = defaultdict(list), {}
    for doc_id, text in sorted(records):
        lines, removed = text.split("\n"), set()
        for i, line in enumerate(lines):
            longest_match = 0
            for other_lines, start in occurrences[line]:
                matches = [a == b for a, b in zip(lines[i:], other_lines[start:])]
                longest_match = max(longest_match, [*matches, False].index(False))
            word_counts = [len(words_of(line)) for line in lines[i : i + longest_match]]
            if (
                sum(word_counts) >= min_words
                or sum(map(bool, word_counts)) >= min_lines
            ):
                removed |= set(range(i, i + longest_match))
            occurrences[line].append((lines, i))
        deduplicated[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
    return deduplicated


def test_query_matches_brute_force(spark, tables):
    docs = queries.read_table(spark, tables, "documents").filter("text IS NOT NULL")
    result_df = queries.deduplicated_lines(spark, tables)
    assert "Python" not in get_explain_output(result_df)
    expected = brute_force_line_dedup(rows(docs, "doc_id", "text"), 1, 1)
    assert (
        dict(rows(result_df.filter("text IS NOT NULL"), "doc_id", "text")) == expected
    )


def test_removes_overlapping_runs_with_few_distinct_lines(spark):
    rng = random.Random(1)
    lines = ["a", "b b", "c c c c c c", ""]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 30))) for _ in range(60)]
    texts += ["\n".join(["a", "b b"] * 12), texts[7] + "\n" + texts[9]]
    result_df = remove_repeated_lines(
        documents(spark, texts), min_words=16, min_lines=5
    )
    assert dict(rows(result_df, "doc_id", "text")) == brute_force_line_dedup(
        list(enumerate(texts)), 16, 5
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {i}" for i in range(50_000))
    records = [
        *(
            (None, "a\nb\nc"),
            (1, None),
            (2, ""),
            (3, "x\na\nb\nc\ny"),
            (4, "a\nb\nc"),
            (5, "a\nb"),
        ),
        *(
            (6, "c\nd"),
            (7, "p\nq\nr"),
            (7, "p\nq\nr"),
            (8, long_text),
            (9, "line 49998\nline 49999\ns"),
        ),
        (10, "z\nline 49997\nline 49998\nline 49999"),
    ]
    docs = with_clashing_columns(documents(spark, records))
    actual = remove_repeated_lines(docs, min_words=50, min_lines=3).collect()
    assert Counter((*row[:4], *row.runs) for row in actual) == Counter(
        [
            *((None, "a\nb\nc", 3, 0), (1, None, 0, 0), (2, "", 1, 0)),
            *((3, "x\ny", 5, 3, (1, 3, None, 0)), (4, "", 3, 3, (0, 3, None, 0))),
            (5, "a\nb", 2, 0),
            *(
                (6, "c\nd", 2, 0),
                (7, "p\nq\nr", 3, 0),
                (7, "p\nq\nr", 3, 0),
                (8, long_text, 50_000, 0),
            ),
            *(
                (9, "line 49998\nline 49999\ns", 3, 0),
                (10, "z", 4, 3, (1, 3, 8, 49_997)),
            ),
        ]
    )


def test_handles_empty_input_and_input_without_duplicates(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
    assert rows(remove_repeated_lines(documents(spark, ["a\nb"]))) == [
        (0, "a\nb", 2, 0, [])
    ]


def test_ranks_ascend_in_suffix_order(spark):
    text = "mississippi"
    symbols_df = create_local_df(
        spark, list(enumerate(text)), "position long, symbol string"
    )
    levels = build_prefix_doubling_levels(symbols_df)
    intervals = [
        [
            (text[position:][: 2**level], first)
            for _, position, first in rows(level_df, *columns)
        ]
        for level, level_df in enumerate(levels)
        for columns in [("rank", "position", "first")]
    ]
    assert intervals[1:] == [
        [("is", 1)] * 2 + [("si", 3)] * 2 + [("ss", 2)] * 2,
        [("issi", 1)] * 2,
    ]
