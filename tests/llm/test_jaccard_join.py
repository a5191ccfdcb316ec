"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from playlake.llm import jaccard_join, queries
from playlake.llm.block_census import BlockCensus
from playlake.llm.jaccard_join import (
    drop_near_duplicates,
    similarity_components,
    similarity_links,
)
from playlake.llm.parity_sketch import SimilarityConfig
from tests.llm.corpus import documents, prose, with_clashing_columns, words_of
from tests.support import rows


def shingles_of(text, words=5) -> frozenset:
    tokens = words_of(text)
    starts = range(max(len(tokens) - words + 1, min(len(tokens), 1)))
    return frozenset(b" ".join(tokens[i : i + words]) for i in starts)


def brute_force_clusters(records, threshold_pct=75) -> Counter:
    shingle_sets = [(doc_id, shingles_of(text)) for doc_id, text in records]
    component_ids = {doc_id: doc_id for doc_id, _ in shingle_sets}
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    for (left_id, left), (right_id, right) in combinations(candidates, 2):
        min_size, max_size = sorted([len(left), len(right)])
        overlap = len(left & right) if 100 * min_size >= threshold_pct * max_size else 0
        if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
            min_id, max_id = sorted([component_ids[left_id], component_ids[right_id]])
            component_ids = {
                key: min_id if value == max_id else value
                for key, value in component_ids.items()
            }
    return Counter(
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.choice([0, 1])] = [f"x{rng.randrange(3)}"]
    return " ".join(words[: len(words) - rng.randrange(len(words) // 5 + 1)])


def test_query_matches_brute_force(spark, tables):
    records = rows(queries.read_table(spark, tables, "documents"), "doc_id", "text")
    assert Counter(
        rows(queries.near_duplicate_components(spark, tables))
    ) == brute_force_clusters(records)


def test_finds_all_pairs_near_threshold_and_across_small_tiles(spark):
    rng, texts = random.Random(1), []
    for length in (6, 12, 20, 36, 68, 75, 132, 150, 270):
        original = prose(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(length // 25 + 2))
            for _ in range(25)
        ]
    shared_passage = prose(rng, 80)
    texts += [f"{shared_passage} {prose(rng, rng.randrange(8, 30))}" for _ in range(60)]
    source_words = prose(rng, 400).split()
    texts += [
        " ".join(source_words[start : start + 100]) for start in range(0, 300, 12)
    ]
    rng.shuffle(texts)
    components_df = similarity_components(documents(spark, texts), tile_sets=4)
    assert Counter(rows(components_df)) == brute_force_clusters(list(enumerate(texts)))

    shingle_sets = list(map(shingles_of, texts))
    expected = [
        (left_id, right_id, len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if 4 * len(left & right) >= 3 * len(left | right)
        and shingle_sets.index(left) == left_id
        and shingle_sets.index(right) in (left_id, right_id)
    ]
    assert rows(similarity_links(documents(spark, texts), tile_sets=16)) == expected


def test_handles_edge_case_rows(spark):
    long_text = prose(random.Random(2), 200_000)
    records = [
        *((1, None), (2, ""), (3, " \n"), (4, "Two words"), (5, "two\tWORDS")),
        (6, "two words more"),
        *(
            (7, "É"),
            (8, "é"),
            (None, "two words"),
            (-9, "a b c d e f g"),
            (10, "a b c d e f g h"),
        ),
        *(
            (11, long_text),
            (12, long_text[:-50_000]),
            (13, long_text[:500_000]),
            (14, "twice"),
            (14, "twice"),
        ),
        *((15, "k l m n o p q r s"), (15, "É"), (16, "k l m n o p q r s t")),
    ]
    docs_df = with_clashing_columns(documents(spark, records))
    assert Counter(
        map(tuple, similarity_components(docs_df).collect())
    ) == brute_force_clusters(records)
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    expected_filter = (
        "doc_id IS NULL OR doc_id IN (1, 2, 3, 4, 6, 7, 8, -9, 11, 13, 14)"
    )
    assert Counter(deduplicated_rows) == Counter(
        docs_df.filter(expected_filter).distinct().collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("percent", [30, 75, 90, 100])
def test_similar_sets_overlap_and_differ_by_at_most_slack_blocks(percent):
    rng = np.random.default_rng(percent)
    config = SimilarityConfig(percent=percent)
    for union_size in [*range(1, 200), 1000, 4097]:
        shingles = rng.integers(0, 2**64, union_size, np.uint64)
        symmetric_diff_size = union_size - -(-union_size * percent // 100)
        num_right_only = rng.integers(0, symmetric_diff_size + 1)
        left, right = (
            {
                band: (slack, set(blocks))
                for band, slack, blocks in config.banded_blocks(subset)
            }
            for subset in (
                shingles[num_right_only:],
                shingles[: union_size - symmetric_diff_size + num_right_only],
            )
        )
        band = max(min(left), min(right))
        (left_slack, left_blocks), (right_slack, right_blocks) = left[band], right[band]
        assert left_blocks & right_blocks
        assert (
            len(left_blocks - right_blocks) <= left_slack
            and len(right_blocks - left_blocks) <= right_slack
        )


def test_shared_passage_alone_produces_no_candidates(spark):
    rng = random.Random(3)
    shared_passage = prose(rng, 60)
    docs_df = documents(
        spark, [f"{prose(rng, 150)} {shared_passage}" for _ in range(500)]
    )
    block_counts_df = (
        BlockCensus(SimilarityConfig(), shards=8)
        .count(docs_df)
        .filter("doc_id IS NOT NULL")
    )
    margins = [
        margin
        for *_, margin in rows(block_counts_df.groupBy("doc_id", "band").sum("margin"))
    ]
    assert len(margins) >= 500 and min(margins) > 0


@pytest.fixture
def guests(monkeypatch) -> list[int]:
    """Record the number of full shingle sets shuffled in each comparison pass."""
    original_compare = jaccard_join._compare
    counts = []

    def compare_spy(tiled_df, *args, **kwargs):
        counts.append(tiled_df.count())
        return original_compare(tiled_df, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "_compare", compare_spy)
    return counts


def test_distinguishes_templated_pages_with_linear_shuffle_cost(spark, guests):
    rng = random.Random(6)
    template = prose(rng, 200)
    texts = [f"{template} {prose(rng, 40)}" for _ in range(1200)]
    texts += [f"{template} {prose(rng, suffix_length)}" for suffix_length in (28, 36)]
    components_df = similarity_components(documents(spark, texts), tile_sets=16)
    assert rows(
        components_df.filter("doc_id != component_id"), "doc_id", "component_id"
    ) == [(1201, 1200)]
    assert guests[-1] < 50 and sum(guests) <= 5 * len(texts)


def test_merges_large_cluster_across_size_bands_with_linear_shuffle_cost(spark, guests):
    words = prose(random.Random(5), 140).split()
    texts = [
        " ".join([*words[: (92, 114, 138)[i % 3]], f"own{i}"]) for i in range(1500)
    ]
    components_df = similarity_components(documents(spark, texts), tile_sets=16)
    assert set(rows(components_df, "component_id")) == {(0,)}
    assert sum(guests) <= 6 * len(texts)


def test_near_duplicate_cluster_emits_only_spanning_tree_edges():
    rng, config = random.Random(4), SimilarityConfig()
    original = prose(rng, 300)
    shingle_sets = config.shingle_sets(
        pa.array([f"{original} copy {i}" for i in range(200)])
    )
    assert (
        len(
            list(
                config.links(
                    shingle_sets, np.arange(200), np.arange(200), spanning=True
                )
            )
        )
        == 199
    )
