"""Test curriculum mixing against hand-computed targets and the source weight schedules."""

from collections import Counter

import numpy as np
import pytest

from playlake.llm import queries
from playlake.llm.curriculum import MixConfig, order_by_curriculum, plan_curriculum
from playlake.session import create_local_df
from tests.llm.corpus import with_clashing_columns, words_of
from tests.support import get_explain_output, rows


def make_corpus_df(spark, records):
    return create_local_df(spark, records, "doc_id bigint, source string, text string")


def make_schedules_df(spark, weights: dict):
    return create_local_df(
        spark, list(weights.items()), "source string, weights array<double>"
    )


def reference_capped_allocation(sizes: dict, weights: dict) -> dict:
    """Cap targets and redistribute the excess until none exceeds twice its source's size."""
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_query_meets_targets_and_is_deterministic(spark, tables):
    mixed_df = queries.curriculum_mix(spark, tables)
    assert "Python" not in get_explain_output(mixed_df)
    plan_pdf = mixed_df.toPandas()
    docs_df = queries.read_table(spark, tables, "documents")
    expected = {
        doc_id: len(words_of(text)) for doc_id, text in rows(docs_df, "doc_id", "text")
    }
    assert dict(zip(plan_pdf.doc_id, plan_pdf["size"])) == expected
    sizes = plan_pdf.groupby("source")["size"].sum().to_dict()
    targets = reference_capped_allocation(
        sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes))}
    )
    for source, source_pdf in plan_pdf.groupby("source"):
        assert set(source_pdf.source_size) == {sizes[source]}
        assert source_pdf.target.to_numpy() == pytest.approx(targets[source])
        assert (
            abs(source_pdf.taken.sum() - targets[source])
            <= source_pdf["size"].max() / 2
        )
    assert (plan_pdf.taken <= 2 * plan_pdf["size"]).all()
    assert plan_pdf.first_position.dropna().is_monotonic_increasing

    rerun_df = plan_curriculum(
        docs_df.repartition(3), queries.assign_source_schedules(docs_df)
    )
    first_positions_df = rerun_df.selectExpr("doc_id", "taken", "array_min(positions)")
    assert rows(first_positions_df) == rows(
        mixed_df, "doc_id", "taken", "first_position"
    )


def test_copies_and_positions_match_sequential_reference(spark):
    records = [(i, "ab"[i % 3 == 0], "w " * (1 + i % 7)) for i in range(90)]
    weights = {"a": [6.0, 5.0, 1.0], "b": [0.5, 1.0, 4.0]}
    time_grid = np.linspace(0, 2, 200_001)
    docs_df = make_corpus_df(spark, records)
    sort_keys_df = docs_df.selectExpr(
        "xxhash64(0, doc_id, xxhash64(source, false, text))", "doc_id"
    )
    shuffled_records = [records[doc_id] for _, doc_id in rows(sort_keys_df)]
    sizes = {
        src: sum(len(words_of(t)) for _, s, t in records if s == src) for src in weights
    }
    integrals = {
        src: np.cumsum(np.interp(time_grid, range(3), weights[src])) for src in weights
    }
    targets = reference_capped_allocation(
        sizes, {src: integrals[src][-1] for src in weights}
    )
    demand = {
        src: integrals[src] * targets[src] / integrals[src][-1] for src in weights
    }

    consumed_words = Counter()
    expected = [[] for _ in records]
    for doc_id, source, text in shuffled_records * 2:
        if (midpoint := consumed_words[source] + len(words_of(text)) / 2) < targets[
            source
        ]:
            expected[doc_id].append(
                np.interp(midpoint, demand[source], demand["a"] + demand["b"])
            )
        consumed_words[source] += len(words_of(text))
    plan_df = plan_curriculum(docs_df, make_schedules_df(spark, weights))
    assert rows(plan_df, "doc_id", "taken", "positions") == [
        (
            doc_id,
            len(positions) * len(words_of(text)),
            pytest.approx(positions, abs=0.05),
        )
        for (doc_id, _, text), positions in zip(records, expected)
    ]


def test_output_order_follows_schedules(spark):
    docs_df = make_corpus_df(
        spark, [(i, "early" if i % 2 else "late", "two words") for i in range(2000)]
    )
    schedules_df = make_schedules_df(spark, {"early": [2, 1, 0], "late": [0, 1, 2]})
    config = MixConfig(budget=1)
    ordered_rows = order_by_curriculum(docs_df, schedules_df, config).collect()
    early_fractions = (
        np.array([row.source == "early" for row in ordered_rows])
        .reshape(10, -1)
        .mean(axis=1)
    )
    assert early_fractions == pytest.approx(np.linspace(0.95, 0.05, 10), abs=0.01)
    plan_rows = plan_curriculum(docs_df, schedules_df, config).collect()
    assert [row.doc_id for row in plan_rows] == [row.doc_id for row in ordered_rows]
    assert [row.positions[0] for row in plan_rows] == pytest.approx(
        np.arange(1, 4000, 2), abs=2
    )


def test_handles_edge_case_rows(spark):
    records = [
        *(
            (1, None, "a b c"),
            (2, "small", None),
            (3, "small", ""),
            (None, "small", "no id"),
        ),
        *((4, "small", "twice"), (4, "small", "twice"), (5, "blank", " ")),
        *((6, "unlisted", "a b c"), (7, "large", "word " * 99_990)),
    ]
    docs_df = with_clashing_columns(make_corpus_df(spark, records))
    schedules_df = make_schedules_df(
        spark, {None: [1, 1], "small": [0, 4], "blank": [9, 9], "large": [1, 1]}
    )
    plan_df = plan_curriculum(docs_df, schedules_df).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
    assert Counter(map(tuple, plan_df.collect())) == Counter(
        [
            *((1, 3, 3, 6, 6), (2, 0, 4, 8, 0), (3, 0, 4, 8, 0), (None, 2, 4, 8, 4)),
            *((4, 1, 4, 8, 2), (4, 1, 4, 8, 2), (5, 0, 0, 0, 0), (6, 3, 3, 0, 0)),
            (7, 99_990, 99_990, 149_986, 199_980),
        ]
    )
    ordered_df = order_by_curriculum(docs_df, schedules_df)
    assert ordered_df.columns == docs_df.columns
    sampled_rows = docs_df.where("doc_id IS NULL OR doc_id IN (1, 4, 7)").collect()
    assert Counter(ordered_df.collect()) == Counter(2 * sampled_rows)


def test_null_source_sorts_last_in_schedule_assignment(spark):
    docs_df = make_corpus_df(
        spark, [(1, source, "") for source in (None, "b", "é", "B", "b")]
    )
    weight_by_source = {
        row.source: row.weights[1]
        for row in queries.assign_source_schedules(docs_df).collect()
    }
    assert weight_by_source == {"B": 5, "b": 2, "é": 1, None: 5}


def test_empty_input_returns_no_rows(spark):
    docs_df = make_corpus_df(spark, [])
    schedules_df = queries.assign_source_schedules(docs_df)
    assert plan_curriculum(docs_df, schedules_df).collect() == []
    assert order_by_curriculum(docs_df, schedules_df).collect() == []


@pytest.mark.parametrize(
    "weights", [{"a": [1.0]}, {"a": [1, -1]}, {"a": [1, 1], "b": [1, 1, 1]}]
)
def test_rejects_invalid_schedules(spark, weights):
    with pytest.raises(ValueError):
        plan_curriculum(
            make_corpus_df(spark, [(1, "a", "x"), (2, "b", "y")]),
            make_schedules_df(spark, weights),
        )
