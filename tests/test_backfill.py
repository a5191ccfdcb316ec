"""Tests for backfilling sheets from the catalog. The malformed list strings are synthetic."""

from pyspark.sql.types import StructType

from playlake.plans.sheets import BACKFILLED_SHEETS, UNMATCHED_SHEETS, mend_sheets
from playlake.queries import learning
from playlake.sources import schemas
from playlake.sources.store import TableStore
from tests.support import rows


def test_matches_games_and_backfills_missing_values(spark, landing, output):
    labels = {"genres": ["B"], "keywords": ["It's", "B"], "platforms": ["PC"]}
    landing.game(7, "Star Forge", summary="Stars", **labels)
    landing.game(8, "Moon Farm")
    landing.link(1, 7, "/app/10")
    for _ in range(2):
        landing.sheet(1, 7, platforms="None", tags="['cut", personal_rating=9.0)
    landing.sheet(2, 7, title="", description="", platforms="[]", tags='["Own"]')
    landing.sheet(3, 99, steam_appid=10, tags="['cut")
    landing.sheet(4, None, steam_appid=10, title="Moon Farm", tags="[]")
    landing.sheet(5, None, steam_appid=11, title="Moon Farm", platforms="None")
    landing.sheet(6, None, ps_np_title_id="A", title="Unknown")
    landing.sheet(7, None)
    folder = landing.deliver()
    assert rows(learning.sheet_catalog_backfill(spark, folder)) == [
        *[(1, 7, "sheet", None, None, "Star Forge", "Stars", "PC", "B|It's|B", 4)] * 2,
        (2, 7, "sheet", None, None, "", "", "", "Own", 0),
        (3, 99, "sheet", 10, None, None, None, None, None, 0),
        (4, 7, "link", 10, None, "Moon Farm", "Stars", "PC", "", 2),
        (5, 8, "title", 11, None, "Moon Farm", None, None, None, 0),
        (6, None, "none", None, "A", "Unknown", None, None, None, 0),
        (7, None, "none", None, None, None, None, None, None, 0),
    ]

    mend_sheets(spark, folder, output)
    store = TableStore(spark, output)
    assert store.read(BACKFILLED_SHEETS).schema == StructType.fromDDL(
        schemas.SHEETS.schema
    )
    assert rows(
        store.read(BACKFILLED_SHEETS).filter("account_id < 3"),
        "tags",
        "personal_rating",
    ) == [
        ('["Own"]', None),
        *[(r"['B', 'It\'s', 'B']", 9.0)] * 2,
    ]
    assert rows(store.read(UNMATCHED_SHEETS), "account_id") == [(6,), (7,)]
