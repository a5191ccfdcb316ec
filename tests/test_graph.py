"""Tests for connected components and parent resolution against pure-Python references."""

import random
from collections import Counter

from playlake.analytics.catalog import cluster_games_by_shared_apps, resolve_base_games
from playlake.session import session_settings, create_local_df
from tests.support import rows


def test_clusters_are_exact_when_components_span_tasks(spark, monkeypatch):
    monkeypatch.setattr("playlake.operators.graph.EDGES_AT_ONCE", 10)
    rng = random.Random(5)
    chain = rng.sample(range(1000, 2000), 60)
    links = [
        (game, 5000 + index + offset)
        for index, game in enumerate(chain)
        for offset in (0, 1)
    ]
    links += [(game, 7) for game in range(100, 160)]
    links += [(rng.randrange(50), rng.randrange(50)) for _ in range(40)] + [
        (-1, 2**40)
    ] * 2

    clusters = []
    for game, app in links:
        overlapping = [c for c in clusters if game in c[0] or app in c[1]]
        clusters = [c for c in clusters if c not in overlapping]
        clusters.append(
            [set().union(*sets) for sets in zip([{game}, {app}], *overlapping)]
        )
    expected = [
        (g, min(games), len(games), len(apps))
        for games, apps in clusters
        for g in games
    ]

    links_df = create_local_df(
        spark, [*links, (999, None)], "igdb_id bigint, steam_appid bigint"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert rows(cluster_games_by_shared_apps(links_df)) == sorted(expected)


def test_parent_chains_of_any_length_resolve_to_root_or_cycle(spark):
    parents = {0: None, **{game: game - 1 for game in range(1, 70)}}
    parents |= {
        100: 999,
        101: 100,
        200: 200,
        201: 200,
        300: 301,
        301: 302,
        302: 300,
        303: 302,
    }
    parents |= dict.fromkeys(range(400, 450), 5)

    def find_root(game):
        path = [game]
        while (parent := parents[path[-1]]) in parents:
            if parent in path:
                return "cycle", None, None
            path.append(parent)
        return "rooted" if parent is None else "orphaned", path[-1], len(path) - 1

    tree_sizes = Counter(find_root(game)[1] for game in parents)
    del tree_sizes[None]
    parents_df = create_local_df(
        spark, list(parents.items()), "igdb_id bigint, parent_game bigint"
    )
    assert rows(resolve_base_games(parents_df)) == [
        (g, *find_root(g), tree_sizes.get(find_root(g)[1])) for g in parents
    ]
