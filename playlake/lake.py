"""Typed DataFrame views of the latest data in a landing folder."""

import math
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from playlake.functions.titles import clean_title
from playlake.operators import (
    app_matching,
    catalog,
    console,
    constraints,
    pc_store,
    ratings,
    store_pages,
    title_matching,
)
from playlake.operators.sheets import decode_list_columns
from playlake.session import run_concurrently
from playlake.skew import bloom_prefilter
from playlake.sources import routing, schemas
from playlake.sources.accounts import AccountSelection, allow_bucketed_joins
from playlake.sources.files import HadoopPath
from playlake.sources.landing import read_for_parsing, read_landed, get_table_path
from playlake.sources.schemas import Source
from playlake.sources.scratch import materialize, materialize_all, materialize_bucketed

# A bucket should cover enough landed bytes to justify a task, but no more than one task can handle.
_MIN_BUCKET_BYTES = 16 << 20
_TARGET_BUCKET_BYTES = 256 << 20
_MIN_BUCKETS = 4
_MAX_BUCKETS = 1 << 16

_STORE_APP_COLUMNS = ("account_id", "steam_appid", "title")


class Lake:
    """Connects the landed tables to the operators that read them. All DataFrames are lazy.

    Args:
        spark: The Spark session.
        folder: The landing folder.
        projections: Column-pruned sources (see `Source.only`) to read instead of the full ones.
            Columns derived from the pruned fields are omitted from the DataFrames.
        landed_before: Exclude responses and ratings that arrived at or after this timestamp.
        as_of: The release date assumed for undated games, in epoch seconds.
        accounts: Read only these accounts' responses, and the pages and searches for their games.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *projections: Source,
        landed_before: datetime | None = None,
        as_of: int = app_matching.DEFAULT_AS_OF,
        accounts: AccountSelection | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.landed_before = landed_before
        self.as_of = as_of
        self.accounts = accounts
        self._readings = {source.name: source for source in projections}
        self._staged: dict[str, DataFrame] = {}

    @classmethod
    def staged(
        cls, spark: SparkSession, folder: str, *projections: Source, **options
    ) -> "Lake":
        """Create a lake and eagerly parse its `projections` into scratch tables, in parallel.

        Use this for jobs that run several actions on the sources; a single query already shares
        its parsing. Per-account data is bucketed by account, so it is never shuffled again under
        `allow_bucketed_joins`. Only the latest responses are bucketed by account, so an account
        has no more rows in its bucket than it has games, however often it was crawled.
        """
        lake = cls(spark, folder, *projections, **options)
        # Pages and searches are filtered by the selected accounts' games, so stage the games first.
        deferred = [
            s
            for s in projections
            if lake.accounts and s.request and not s.is_per_account
        ]
        run_concurrently(
            spark,
            lake._stage,
            [source for source in projections if source not in deferred],
        )
        run_concurrently(spark, lake._stage, deferred)
        return lake

    def stage_matches(self) -> None:
        """Materialize `app_matches` and `title_matches`.

        Spark then knows their sizes and may broadcast them to avoid shuffling per-account rows.
        """
        self.app_matches, self.title_matches = materialize_all(
            self.app_matches, self.title_matches
        )

    def stage_wishlist_violations(self) -> None:
        """Materialize `wishlist_violations` so readers of `wishlist_rows` do not recompute it."""
        with allow_bucketed_joins(self.spark):
            self.wishlist_violations = materialize(self.wishlist_violations)

    def hold(
        self, store_rows: DataFrame, console_rows: DataFrame, num_buckets: int
    ) -> None:
        """Use the given store and console holdings instead of deriving them from responses."""
        self.store_rows, self.buckets = store_rows, num_buckets
        self.store_apps = store_rows.select(*_STORE_APP_COLUMNS)
        self.console_rows = self.played_titles = console_rows

    @cached_property
    def buckets(self) -> int:
        """The number of account buckets, based on the landed size of the projected sources.

        Each bucket is one task in every downstream stage, so aim for a multiple of the core count.
        """
        account_sources = (
            source for source in self._readings.values() if source.is_per_account
        )
        total_bytes = sum(
            HadoopPath(self.spark, get_table_path(self.folder, s)).usage().bytes
            for s in account_sources
        )
        max_buckets = (
            min(self.accounts.count, _MAX_BUCKETS) if self.accounts else _MAX_BUCKETS
        )
        cores = self.spark.sparkContext.defaultParallelism
        tasks_per_core = math.ceil(total_bytes / (cores * _TARGET_BUCKET_BYTES))
        return max(
            min(cores * tasks_per_core, total_bytes // _MIN_BUCKET_BYTES, max_buckets),
            _MIN_BUCKETS,
        )

    def by_account(self, df: DataFrame) -> DataFrame:
        """Repartition to match the account buckets. Spark skips the shuffle if it is redundant."""
        return df.repartition(self.buckets, "account_id")

    def bucketed(self, df: DataFrame, sorted_by: str | None = None) -> DataFrame:
        """Materialize a scratch copy, bucketed by account and cheap to filter on `sorted_by`."""
        return materialize_bucketed(
            self.by_account(df), self.buckets, "account_id", sorted_by
        )

    def routed(self, source: Source) -> DataFrame:
        """Return every landed row, tagged with its route."""
        return routing.route_responses(self._raw(source), self._reading(source))

    def usable(self, source: Source) -> DataFrame:
        """Return all responses that did not fail, including superseded ones."""
        return routing.read_usable_responses(self._raw(source), self._reading(source))

    def current(self, source: Source) -> DataFrame:
        """Return the latest usable response for each request."""
        if source.name in self._staged:
            return routing.filter_usable_responses(self._staged[source.name], source)
        return routing.get_latest_responses(self.usable(source), source)

    def rejects(self, source: Source) -> DataFrame:
        """Return the deduplicated failed responses in the quarantine schema."""
        if source.name in self._staged:
            staged_df = self._staged[source.name]
            if source.is_per_account:
                staged_df = staged_df.withColumn("account_id", col("requester"))
            return routing.build_quarantine_rows(staged_df, source)
        return routing.build_quarantine_rows(self.routed(source), source).distinct()

    @cached_property
    def libraries(self) -> DataFrame:
        """The latest library response for each account."""
        return self.current(schemas.OWNED)

    @cached_property
    def owned_games(self) -> DataFrame:
        """One row per account and owned app."""
        return pc_store.scan_owned_games(self.libraries)

    @cached_property
    def wishlist_page_entries(self) -> DataFrame:
        """Entries from the scanned wishlist pages, including duplicates."""
        return pc_store.scan_wishlist_pages(self.current(schemas.WISHLIST))

    @cached_property
    def wishlist_entries(self) -> DataFrame:
        """One row per account and wishlisted app."""
        return pc_store.deduplicate_wishlist_entries(self.wishlist_page_entries)

    @cached_property
    def store_titles(self) -> DataFrame:
        """All owned and wishlisted apps for each account."""
        return pc_store.union_store_titles(self.owned_games, self.wishlist_entries)

    @cached_property
    def achievement_totals(self) -> DataFrame:
        """Achievement counts and progress per account and app."""
        return pc_store.achievement_progress(self.current(schemas.ACHIEVEMENT_COUNTS))

    @cached_property
    def store_pages(self) -> DataFrame:
        """The reviews, description and tags from each app's latest store page."""
        return self.store_pages_where("true")

    def store_pages_where(self, condition: Column | str) -> DataFrame:
        """Return `store_pages` filtered by a condition on `steam_appid`."""
        return store_pages.get_latest_store_pages(
            self.usable(schemas.STORE_PAGES).filter(condition)
        )

    @cached_property
    def app_tags(self) -> DataFrame:
        """Each app's set of normalized tags."""
        return store_pages.app_tag_sets(self.store_pages)

    @cached_property
    def console_lists(self) -> DataFrame:
        """The latest console response for each account."""
        return self.current(schemas.PLAYED)

    @cached_property
    def played_titles(self) -> DataFrame:
        """One row per game in each account's console list, including duplicates."""
        return console.scan_played_titles(self.console_lists)

    @cached_property
    def console_holdings(self) -> DataFrame:
        """Played titles that have an id, deduplicated to the first occurrence per account."""
        deduplicated_df = console.deduplicate_console_titles(self.console_lists)
        return console.scan_played_titles(deduplicated_df).drop("position")

    @cached_property
    def trophy_totals(self) -> DataFrame:
        """Trophy counts and progress per account and console title."""
        return console.trophy_totals(self.current(schemas.TROPHIES))

    @cached_property
    def catalog_games(self) -> DataFrame:
        """The latest crawled record for each catalog game."""
        return catalog.scan_catalog_games(self.current(schemas.CATALOG_GAMES))

    @cached_property
    def store_links(self) -> DataFrame:
        """The catalog's current links to the PC store."""
        return catalog.scan_catalog_links(self.current(schemas.CATALOG_LINKS))

    @cached_property
    def app_matches(self) -> DataFrame:
        """The best catalog match for each linked app, whether or not any account has the app."""
        return app_matching.best_link_match(
            self.store_links, self.catalog_games, self.as_of
        )

    @cached_property
    def resolved_apps(self) -> DataFrame:
        """Every owned or wishlisted app, with its title and catalog match."""
        return app_matching.resolve_apps(
            pc_store.app_titles(self.store_titles), self.app_matches
        )

    @cached_property
    def console_titles(self) -> DataFrame:
        """The distinct names of played games."""
        return title_matching.distinct_titles(self.played_titles)

    @cached_property
    def title_candidates(self) -> DataFrame:
        """Each console title with the candidate games returned by its search."""
        searches_df = self.current(schemas.TITLE_SEARCHES)
        return title_matching.scan_search_candidates(self.console_titles, searches_df)

    @cached_property
    def title_scores(self) -> DataFrame:
        """Each console title scored against its candidates."""
        return title_matching.score_title_pairs(self.title_candidates)

    @cached_property
    def title_matches(self) -> DataFrame:
        """The best catalog match for each console title that has search results."""
        return title_matching.select_best_candidates(self.title_candidates)

    @cached_property
    def sound_games(self) -> DataFrame:
        """Owned games from libraries that pass validation."""
        return pc_store.scan_owned_games(
            constraints.filter_valid_libraries(self.libraries)
        )

    @cached_property
    def sound_library_rows(self) -> DataFrame:
        """Owned games from libraries that pass validation, enriched with achievement totals."""
        return pc_store.enrich_achievements(self.sound_games, self.achievement_totals)

    @cached_property
    def library_rows(self) -> DataFrame:
        """The owned games that a refresh loads. Apps without statistics are excluded."""
        return self.sound_library_rows.filter("skipped IS NOT TRUE").drop("skipped")

    @cached_property
    def wishlist_rows(self) -> DataFrame:
        """The wishlist entries that a refresh loads."""
        return constraints.filter_valid_wishlists(
            self.wishlist_page_entries, self.wishlist_violations
        )

    @cached_property
    def store_rows(self) -> DataFrame:
        """The union of the library and wishlist rows that a refresh loads."""
        return pc_store.union_store_titles(self.library_rows, self.wishlist_rows)

    @cached_property
    def store_apps(self) -> DataFrame:
        """The account, app and title columns of `store_rows`. Reads only skipped achievements."""
        skipped_df = self.achievement_totals.filter("skipped")
        owned_df = pc_store.enrich_achievements(self.sound_games, skipped_df).filter(
            "skipped IS NOT TRUE"
        )
        return pc_store.union_store_titles(owned_df, self.wishlist_rows).select(
            *_STORE_APP_COLUMNS
        )

    @cached_property
    def console_rows(self) -> DataFrame:
        """The played titles that a refresh loads."""
        return console.scan_played_titles(
            constraints.filter_valid_console_lists(self.console_lists)
        )

    @cached_property
    def library_violations(self) -> DataFrame:
        """Constraint violations in each current library."""
        return constraints.library_violations(self.libraries)

    @cached_property
    def wishlist_violations(self) -> DataFrame:
        """Constraint violations in each current wishlist."""
        return constraints.wishlist_violations(self.wishlist_page_entries)

    @cached_property
    def console_violations(self) -> DataFrame:
        """Constraint violations in each current console list."""
        return constraints.console_violations(self.console_lists)

    @cached_property
    def current_ratings(self) -> DataFrame:
        """The current rating per account and game."""
        ratings_df = read_landed(self.spark, self.folder, schemas.RATINGS)
        return ratings.current_ratings(self._landed_in_time(ratings_df))

    @cached_property
    def sheets(self) -> DataFrame:
        """The manually maintained game sheets, with list columns as raw strings."""
        return read_for_parsing(self.spark, self.folder, schemas.SHEETS)

    @cached_property
    def decoded_sheets(self) -> DataFrame:
        """The game sheets, with list columns parsed into arrays."""
        return decode_list_columns(self.sheets)

    def _reading(self, source: Source) -> Source:
        return self._readings.get(source.name, source)

    def _raw(self, source: Source) -> DataFrame:
        read = read_for_parsing if source.is_json else read_landed
        raw_df = self._landed_in_time(read(self.spark, self.folder, source))
        return self._for_accounts(raw_df, source) if self.accounts else raw_df

    def _for_accounts(self, raw_df: DataFrame, source: Source) -> DataFrame:
        """Prefilter for the selected accounts. Crawled records cannot be filtered until parsed."""
        if source.is_per_account:
            return self.accounts.own(raw_df)
        if source.name == schemas.STORE_PAGES.name:
            return bloom_prefilter(raw_df, self.store_titles.select("steam_appid"))
        if source.name == schemas.TITLE_SEARCHES.name:
            search_texts_df = self.played_titles.select(
                clean_title("title").alias("search_text")
            )
            return bloom_prefilter(raw_df, search_texts_df)
        return raw_df

    def _landed_in_time(self, df: DataFrame) -> DataFrame:
        if self.landed_before is None:
            return df
        return df.filter(col("landed_at") < self.landed_before)

    def _stage(self, source: Source) -> None:
        if not source.is_json:
            self.store_pages = materialize(self.store_pages)
            return
        deduplicated_df = routing.deduplicate_responses(self.routed(source), source)
        if source.is_per_account:
            # Failures per account are unbounded, so bucket them by response id to avoid skew.
            bucket_key = expr("IF(route = 'fail', response_id, account_id)")
            deduplicated_df = deduplicated_df.withColumns(
                {"requester": col("account_id"), "account_id": bucket_key}
            )
            # Sort by route so that readers of failed or skipped responses avoid a full scan.
            self._staged[source.name] = self.bucketed(
                deduplicated_df, sorted_by="route"
            )
        else:
            self._staged[source.name] = materialize(deduplicated_df)
