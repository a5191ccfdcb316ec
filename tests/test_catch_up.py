"""Tests for incremental catch-up of newly landed data, compared with a full refresh."""

from unittest.mock import patch

import pytest
from pyspark import SparkContext

from playlake.lake import Lake
from playlake.operators.constraints import DataQualityError
from playlake.plans import refresh
from playlake.plans.catch_up import catch_up
from playlake.sources import schemas
from playlake.sources.files import HadoopPath, StorageUsage
from playlake.sources.store import TableStore
from tests.support import (
    SimulatedCrash,
    parse_utc,
    rows,
    stop_at_commit,
    make_store_page,
)
from tests.test_accounts import read_store_contents


@pytest.fixture
def store(spark, landing, output) -> TableStore:
    """Return a store populated by an initial catch-up run.

    Accounts 1 and 3 have games on both platforms, accounts 2 and 4 violate a data quality
    constraint, and account 1 has the most recently landed response.
    """
    for account_id in (1, 3):
        landing.owned(
            account_id,
            (10, "Forge", 5, 0),
            (20, "No stats", 1, 0),
            (90, "Unlinked", 0, 0),
        )
        landing.achievements(account_id, 20, status=400)
        landing.wishlist(account_id, 0, {30: "Wished"})
        landing.played(account_id, ("Q", "Quest™", "PT1H"), ("R", "Rally", "PT2H"))
        landing.owned(account_id + 1, (10, "Forge"), (10, "Forge"))
    landing.owned(1, status=500, fetched="01-11")
    for game_id in (1, 2, 3, 4):
        landing.game(game_id, f"Game {game_id}")
        landing.link(game_id, game_id, f"/app/{game_id}0")
    landing.page(10, make_store_page(tags=["Old"]))
    landing.search("Quest", (4, "Quest"))
    return catch_up(spark, landing.deliver(), output)


def test_catch_up_matches_full_refresh(spark, landing, store, tmp_path):
    later_fetch = {"fetched": "02-01"}
    landing.owned(1, (10, "Forge", 60, 7), (30, "Wished", 0, 0), fetched="01-11")
    landing.owned(2, (10, "Forge", 0, 0), **later_fetch)
    landing.played(5, ("Q", "Quest™", "PT3H"), **later_fetch)
    landing.achievements(1, 10, status=503, copies=2, **later_fetch)
    landing.page(10, make_store_page(tags=["New"]), **later_fetch)
    landing.page(30, make_store_page(description="First page"), **later_fetch)
    landing.page(90, None, status=404, **later_fetch)
    landing.link(1, 2, "/app/10", **later_fetch)
    landing.link(9, 9, "/app/90", **later_fetch)
    landing.search("Rally", (3, "Rally"), **later_fetch)
    landing.game(4, "Renamed", **later_fetch)
    expected = read_store_contents(
        refresh.refresh_tables(spark, landing.deliver(), str(tmp_path / "full"))
    )

    # This backdated response would appear in the output if account 3 were reprocessed.
    landing.owned(3, (70, "Backdated", 0, 0), fetched="01-10 12:00")
    catch_up(spark, landing.deliver(), store.folder)
    assert read_store_contents(store) == expected
    assert (3, 2, 10, None) in expected["id_mapping"] and (3, 3, 30, "R") in expected[
        "id_mapping"
    ]
    assert store.mark(refresh.CATCH_UP_MARKER) == parse_utc("02-01").timestamp() * 1e6


def test_watermark_advances_only_after_successful_run(spark, landing, store):
    landing.owned(3, (10, "Forge", 99, 0), fetched="02-01")
    run_args = spark, landing.deliver(), store.folder
    folders_before = {name: store.folders(name) for name in store.tables()}
    with pytest.raises(DataQualityError):
        catch_up(*run_args, strict=True)
    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        catch_up(*run_args, since=parse_utc("03-01"))
    assert {name: store.folders(name) for name in store.tables()} == folders_before
    assert store.mark(refresh.CATCH_UP_MARKER) == parse_utc("01-11").timestamp() * 1e6

    refresh.refresh_tables(
        *run_args, ["ps_played_titles"], landed_before=parse_utc("01-01")
    )
    assert store.mark(refresh.CATCH_UP_MARKER) is None


@pytest.mark.parametrize(
    ("megabytes", "buckets"), [(0, 4), (100, 6), (800, 12), (4800, 24)]
)
def test_bucket_count_scales_with_input_size_and_parallelism(
    spark, landing, megabytes, buckets
):
    with (
        patch.object(SparkContext, "defaultParallelism", 12),
        patch.object(
            HadoopPath, "usage", return_value=StorageUsage(1, megabytes << 20)
        ),
    ):
        assert Lake(spark, landing.deliver(), schemas.OWNED).buckets == buckets
