"""Tests for set similarity search and co-occurrence counts, checked against brute force."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, permutations

import pytest

from playlake.operators.cooccurrence import count_cooccurrences
from playlake.operators.similar_sets import find_lsh_candidates, find_similar_pairs
from playlake.queries import reports
from playlake.session import create_local_df
from tests.statements import run_named_statement
from tests.support import rows


def make_skewed_sets(seed: int) -> list[set[int]]:
    """Generate sets of varied sizes with skewed item frequencies and near and exact duplicates."""
    rng = random.Random(seed)
    items = range(1, 400)
    weights = [1 / item**1.5 for item in items]
    sets = [set(rng.choices(items, weights, k=rng.randint(1, 40))) for _ in range(400)]
    sets += [set(range(size)) for size in (7, 8, 15, 16, 17, 31, 33, 250, 260, 300)]
    sets += [base ^ {rng.randint(1, 20)} for base in sets[::3]]
    return sets + [{1, 2, 3, 4, 5}] * 30 + [set()] * 2


@pytest.mark.parametrize("threshold", [Fraction(2, 5), Fraction(7, 10), Fraction(4, 5)])
def test_every_similar_pair_is_found_once(spark, threshold):
    sets = make_skewed_sets(6)
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    ]
    df = create_local_df(
        spark, list(enumerate(map(list, sets))), "id bigint, items array<int>"
    )
    assert (
        rows(find_similar_pairs(df, threshold, miss_chance=1e-7, tile_members=8))
        == expected
    )


def test_lsh_prunes_dissimilar_large_sets_of_popular_items(spark):
    rng, threshold = random.Random(8), Fraction(7, 10)
    libraries = [rng.sample(range(3000), 400) for _ in range(600)]
    libraries += [
        library[:330] + list(range(3000, 3070)) for library in libraries[:100]
    ]
    df = create_local_df(
        spark, list(enumerate(libraries)), "id bigint, items array<int>"
    )
    assert (
        find_lsh_candidates(df.toDF("class", "items"), threshold).count()
        < 0.002 * 700 * 699 / 2
    )
    actual = set(rows(find_similar_pairs(df, threshold)))
    assert (
        actual <= {(i, 600 + i, 330, 330 / 470) for i in range(100)}
        and len(actual) >= 97
    )


@pytest.mark.parametrize("name", ["similar_libraries", "similar_games"])
def test_approximate_queries_have_high_recall_and_no_false_positives(
    spark, tables, duck, name
):
    actual = rows(getattr(reports, f"approx_{name}")(spark, tables))
    missed = Counter(rows(run_named_statement(duck, name)))
    missed.subtract(actual)
    assert not -missed and missed.total() <= 0.01 * len(actual)
    assert all(jaccard < 1 for *_, jaccard in +missed)


@pytest.mark.parametrize("min_shared, top", [(1, 2), (2, 3), (5, None)])
def test_cooccurrence_counts_are_exact_across_tiles_and_collectors(
    spark, min_shared, top
):
    baskets = make_skewed_sets(7)
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    ranked = sorted(
        (a, -n / (item_counts[a] + item_counts[b] - n), b, n)
        for (a, b), n in pair_counts.items()
        if n >= min_shared
    )
    expected, ranks = [], Counter()
    for item, negated_jaccard, partner, n in ranked:
        ranks[item] += 1
        if top is None or ranks[item] <= top:
            expected.append((item, partner, n, -negated_jaccard))

    df = create_local_df(
        spark, list(enumerate(map(list, baskets))), "basket int, items array<int>"
    )
    result_df = count_cooccurrences(
        df, min_shared, top, tile_items=50, collector_items=12
    )
    assert rows(result_df, "item", "partner", "shared", "jaccard") == sorted(expected)
