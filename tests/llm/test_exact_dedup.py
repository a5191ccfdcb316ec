"""Test exact deduplication against reference SQL and hand-computed results."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playlake.llm import queries
from playlake.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    MAX_FILTER_WORDS,
    RepeatFilter,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import documents, run_sql_on_table, with_clashing_columns
from tests.support import assert_same_rows, get_explain_output, rows

LONG_TEXT = "word " * 400_000
EDGE_CASE_DOCS = [
    *((1, "a"), (2, "A"), (3, "a "), (4, "a"), (None, "a")),
    *((5, None), (6, ""), (7, "twice"), (7, "twice")),
    *((8, LONG_TEXT), (9, LONG_TEXT), (10, LONG_TEXT + "!")),
]


def test_query_matches_reference_sql(spark, tables):
    expected = run_sql_on_table(tables, "documents", EXACT_DUPLICATES_SQL)
    assert_same_rows(queries.exact_duplicates(spark, tables), expected)


def test_reports_all_edge_case_rows(spark):
    result_rows = find_exact_duplicates(
        with_clashing_columns(documents(spark, EDGE_CASE_DOCS))
    ).collect()
    assert sorted(
        (tuple(row[:4]) for row in result_rows), key=lambda row: row[0] or 0
    ) == [
        *(
            (None, 4, 3, False),
            (1, 4, 3, False),
            (2, 2, 1, True),
            (3, 3, 1, True),
            (4, 4, 3, True),
        ),
        *((5, 6, 2, False), (6, 6, 2, True), (7, 7, 2, True), (7, 7, 2, True)),
        *((8, 9, 2, False), (9, 9, 2, True), (10, 10, 1, True)),
    ]
    digests = {
        doc_id: sha256((text or "").encode()).hexdigest()
        for doc_id, text in EDGE_CASE_DOCS
    }
    assert {row.doc_id: row.text_sha256 for row in result_rows} == digests


def test_deduplication_keeps_one_full_row_per_text(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_DOCS))
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df) == rows(
        docs_df.filter("doc_id IN (2, 3, 4, 6, 7, 9, 10)").distinct()
    )


def test_saturated_filter_does_not_affect_results(spark):
    docs_df = documents(spark, [f"text {min(i, 600) % 400}" for i in range(900)])
    deduplicated_df = drop_exact_duplicates(docs_df, max_filter_words=1)
    assert rows(deduplicated_df, "doc_id") == [(i,) for i in (*range(201, 600), 899)]


@pytest.mark.parametrize("copies", [2, 3, 4, 16])
def test_filter_never_classifies_duplicates_as_unique(spark, copies):
    values_df = spark.range(40_000).selectExpr(
        f"IF(id < 24000, id DIV {copies}, id) AS value"
    )
    unique_df, _ = RepeatFilter.build(values_df, col("value"), 3000).split(
        values_df, col("value")
    )
    assert unique_df.agg(F.min("value")).first()[0] >= 24_000


def test_nearly_all_unique_rows_skip_shuffle(spark):
    values_df = spark.range(30_000).selectExpr("IF(id < 10000, id % 2000, id) AS value")
    value_col = col("value")
    unique_df, candidates_df = RepeatFilter.build(
        values_df, value_col, MAX_FILTER_WORDS
    ).split(values_df, value_col)
    assert 10_000 <= candidates_df.count() < 10_400
    assert "hashpartitioning" not in get_explain_output(unique_df)


@pytest.mark.parametrize("operator", [find_exact_duplicates, drop_exact_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []
