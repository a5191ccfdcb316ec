"""A small synthetic landing dataset with learnable patterns and deliberately malformed rows.

There are eight styles. Each app has one style, and each account mostly owns apps of one style.
"""

import random

from tests.support import LandingBuilder, make_store_page

STYLES = "Arcade Builder Cards Dance Escape Flight Golf Horror".split()
APPS = range(96)
ACCOUNTS = range(64)


def build(landing: LandingBuilder) -> str:
    """Populate the landing folder, writing every row twice, and return its path."""
    rng = random.Random(13)
    for app_id in APPS:
        _add_app(landing, app_id)
    for account_id in ACCOUNTS:
        _add_account(landing, account_id, rng)
    landing.owned(99)
    landing.owned(98, (1, "Behind an error", 5, 5), status=500)
    landing.respond("raw_played", '{"titles": [{"cut', account_id=98)
    landing.sheet(98, None, tags="['cut")
    landing.deliver()
    landing.redeliver()
    return landing.deliver()


def _make_title(app_id: int) -> str:
    """Build an app title. Every sixth uses another style so it cannot match its game by chance."""
    return (
        STYLES[(app_id + 1) % 8]
        if app_id % 6 == 0
        else f"{STYLES[app_id % 8]} Saga{app_id}™"
    )


def _add_app(landing: LandingBuilder, app_id: int) -> None:
    style = STYLES[app_id % 8]
    if app_id % 10:
        landing.page(
            app_id,
            make_store_page(tags=[style, style.upper(), "Solo", " "][: app_id % 5]),
        )
    landing.game(app_id, f"{style} Saga{app_id}", category=0, genres=[style, None])
    landing.game(1000 + app_id, f"{style} Saga{app_id}", category=5, parent_game=app_id)
    landing.link(app_id, app_id, f"/app/{app_id}")


def _add_account(landing: LandingBuilder, account_id: int, rng: random.Random) -> None:
    app_ids = [*rng.sample(APPS[account_id % 8 :: 8], 8), *rng.sample(APPS, 3)]
    minutes = [None, 0, *[30, 600] * 5]
    games = [
        (app_id, _make_title(app_id), rng.choice(minutes), rng.randrange(3))
        for app_id in app_ids
    ]
    landing.owned(account_id, *games, *([(None, "No id")] if account_id == 0 else []))
    landing.wishlist(
        account_id, 0, {app_id: _make_title(app_id) for app_id in rng.sample(APPS, 2)}
    )

    def make_played_title(app_id: int) -> dict:
        return {
            "titleId": f"T{app_id}",
            "category": rng.choice(["ps4_game", "ps5_native_game", "unknown"]),
            "playDuration": rng.choice([f"PT{rng.randrange(900)}M"] * 9 + ["soon"]),
            "concept": rng.choice([{}, {"genres": []}, {"genres": ["A", "B", "A"]}]),
        }

    landing.played(account_id, *map(make_played_title, app_ids))
    for app_id in app_ids:
        unlock_times = [None, 0, 1_700_000_000 + rng.randrange(90) * 86_400]
        landing.achievements(
            account_id, app_id, *[("a", 1, rng.choice(unlock_times))] * 2, (None, 1, 5)
        )
        rating = rng.choice(
            [1 + app_id % 8 + account_id % 3] * 6 + [None, float("nan")]
        )
        landing.rate(
            account_id, app_id, rating, rng.choice(["03-01", "03-01", "06-15"])
        )
        landing.sheet(
            account_id,
            app_id,
            title=rng.choice([None, f"Game {app_id}"]),
            description=rng.choice(
                [None, "", *[f"A {STYLES[app_id % 8].upper()} game."] * 6]
            ),
            playtime_hours=rng.choice([None, -1.0, float("inf"), 40.0]),
            reviews_percent=app_id % 8 * 10.0,
            personal_rating=rating,
        )
