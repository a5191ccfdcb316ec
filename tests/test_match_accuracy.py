"""Tests for the automatic match accuracy report, checked against hand-computed results."""

from playlake.plans.match_report import (
    MATCH_SHARES,
    MATCH_VERDICTS,
    report_match_accuracy,
)
from tests.support import rows


def test_votes_are_deduplicated_and_sheets_do_not_override_matches(
    spark, landing, output
):
    landing.owned(1, *((app, "App") for app in (10, 20, 30, 40, 50)))
    for app in (10, 20, 30, 50):
        landing.link(app, 7, f"/app/{app}")
    landing.played(
        1, ("10", "Forge"), ("10", "Other name"), (None, "Forge"), ("B", None)
    )
    landing.search("Forge", (8, "Forge"))
    votes = [
        (1, 10, 7),
        (2, 10, 7),
        *[(3, 10, 9)] * 3,
        (1, 20, 9),
        (1, 30, 7),
        (1, 30, 9),
    ]
    for account, app, game in [*votes, (1, 40, 9), (1, 50, None)]:
        landing.sheet(account, game, steam_appid=app)
    landing.sheet(4, 8, ps_np_title_id="10")
    store = report_match_accuracy(spark, landing.deliver(), output)
    assert rows(store.read(MATCH_VERDICTS)) == [
        ("console", "10", "Forge", 8, 8, 1, "agree"),
        ("console", "10", "Other name", None, 8, 1, "missed"),
        ("store", "10", "", 7, 7, 2, "agree"),
        ("store", "20", "", 7, 9, 1, "differ"),
        ("store", "30", "", 7, None, 1, "disputed"),
        ("store", "40", "", None, 9, 1, "missed"),
        ("store", "50", "", 7, None, 0, "unlabelled"),
    ]
    assert rows(store.read(MATCH_SHARES)) == [
        ("console", 2, 0.5, 0, 0.5),
        ("store", 3, 1 / 3, 1 / 3, 1 / 3),
    ]
