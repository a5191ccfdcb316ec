"""Tests that sketch-based counts and percentiles are within tolerance of the exact values."""

import math

import pandas as pd
import pytest

from playlake.queries import reports
from tests.support import rows


def approx_counts(counts):
    return pytest.approx(counts, rel=0.05, abs=2)


def test_tag_reach(spark, world, exact):
    store_titles, tags = (exact(name) for name in ("store_titles", "app_tags"))
    by_tag = store_titles.merge(tags).groupby("tag")
    actual = rows(reports.approx_tag_reach(spark, world))
    assert len(actual) == by_tag.ngroups
    for tag, app_count, *estimates in actual:
        group = by_tag.get_group(tag)
        exact = [
            g.account_id.nunique()
            for g in (group[group.owned], group[~group.owned], group)
        ]
        assert app_count == group.steam_appid.nunique()
        assert estimates == approx_counts(exact)
        assert [n == 0 for n in estimates] == [n == 0 for n in exact]


def test_active_players(spark, world, exact):
    events = exact("unlock_events")
    days = pd.to_datetime(events.unlocktime, unit="s").dt.normalize()
    actual = rows(reports.approx_active_players(spark, world))
    assert len(actual) == days.nunique()
    for day, unlocks, *estimates in actual:
        age_days = (pd.Timestamp(day) - days).dt.days
        exact = [
            events.account_id[age_days.between(0, n - 1)].nunique() for n in (1, 7, 30)
        ]
        assert unlocks == (age_days == 0).sum()
        assert estimates == approx_counts(exact)


def test_playtime_quantiles(spark, world, exact):
    played = exact("played_elements")
    played = played[played.is_current].dropna(subset=["playtime", "genres"])
    played = played.assign(genre=played.genres.map(set)).explode("genre")
    groups = pd.concat([played, played.assign(console="all")]).groupby(
        ["genre", "console"]
    )
    actual = rows(reports.approx_playtime_quantiles(spark, world))
    assert len(actual) == groups.ngroups
    for genre, console, n, *estimates in actual:
        minutes = sorted(groups.get_group((genre, console)).playtime)
        assert n == len(minutes)
        for p, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((p - 0.01) * n), 1)
            max_rank = math.ceil((p + 0.01) * n)
            assert estimate in minutes[min_rank - 1 : max_rank]
