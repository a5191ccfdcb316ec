"""Schemas for the landing tables and the tables written by a refresh."""

import re
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class TypedTable:
    """A landing table whose columns are already typed."""

    name: str
    schema: str


@dataclass(frozen=True)
class Source:
    """A landing table of raw responses and the settings for parsing their bodies.

    Attributes:
        name: The table name.
        request: Name and type of each column that identifies the request.
        content: SQL expression over the parsed `doc` and the raw `body`. Extracts the payload
            that jobs use, or null if the response does not contain it.
        fields: The fields of the records in a JSON body; empty for non-JSON sources.
        layout: Schema template for a JSON body, with {} as the placeholder for the record.
    """

    name: str
    request: tuple[str, ...]
    content: str
    fields: tuple[str, ...] = ()
    layout: str = "{}"

    @property
    def schema(self) -> str:
        response_fields = (
            "fetched_at timestamp",
            "landed_at timestamp",
            "status int",
            "body string",
        )
        return ", ".join(("response_id bigint", *self.request, *response_fields))

    @property
    def request_columns(self) -> list[str]:
        return [column.split()[0] for column in self.request]

    @property
    def is_per_account(self) -> bool:
        return "account_id" in self.request_columns

    @property
    def is_json(self) -> bool:
        return bool(self.fields)

    @property
    def body_schema(self) -> str:
        return self.layout.format(f"struct<{', '.join(self.fields)}>")

    def only(self, *field_names: str) -> "Source":
        """Return a copy with the record schema pruned to its first field and the named fields.

        Spark cannot prune columns inside a JSON string automatically. Omitted fields are skipped
        by the parser and never shuffled. Response routing is unaffected.
        """
        optional_fields = {field.split(":")[0]: field for field in self.fields[1:]}
        return replace(
            self,
            fields=(*self.fields[:1], *(optional_fields[name] for name in field_names)),
        )


OWNED = Source(
    name="raw_owned",
    request=("account_id bigint",),
    layout="struct<response: struct<games: array<{}>>>",
    fields=(
        "appid: bigint",
        "name: string",
        "playtime_forever: bigint",
        "rtime_last_played: bigint",
    ),
    content="doc.response.games",
)

# The store returns [] instead of {} when paginating past the last page.
WISHLIST = Source(
    name="raw_wishlist",
    request=("account_id bigint", "page int"),
    layout="map<string, {}>",
    fields=("name: string",),
    content=r"""CASE
        WHEN body RLIKE r'^\s*\[\s*\]\s*$' THEN array()
        WHEN forall(map_keys(doc), id -> id RLIKE r'^[0-9]{1,18}\z') THEN map_entries(doc)
        END""",
)

ACHIEVEMENTS = Source(
    name="raw_achievements",
    request=("account_id bigint", "steam_appid bigint"),
    layout="struct<playerstats: {}>",
    fields=(
        "success: boolean",
        "achievements: array<struct<apiname: string, achieved: int, unlocktime: bigint>>",
    ),
    content="doc.playerstats",
)

STORE_PAGES = Source(
    name="raw_store_pages", request=("steam_appid bigint",), content="body"
)

PLAYED = Source(
    name="raw_played",
    request=("account_id bigint",),
    layout="struct<titles: array<{}>>",
    fields=(
        "category: string",
        "titleId: string",
        "name: string",
        "playDuration: string",
        "firstPlayedDateTime: string",
        "lastPlayedDateTime: string",
        "concept: struct<genres: array<string>>",
    ),
    content="doc.titles",
)

_TROPHY_GRADES_SCHEMA = (
    "struct<bronze: bigint, silver: bigint, gold: bigint, platinum: bigint>"
)
TROPHIES = Source(
    name="raw_trophies",
    request=("account_id bigint", "ps_np_title_id string"),
    layout="struct<titles: array<struct<trophyTitles: array<{}>>>>",
    fields=(
        "npCommunicationId: string",
        "progress: double",
        f"earnedTrophies: {_TROPHY_GRADES_SCHEMA}",
        f"definedTrophies: {_TROPHY_GRADES_SCHEMA}",
    ),
    content="get(doc.titles, 0).trophyTitles",
)

CATALOG_GAMES = Source(
    name="raw_catalog_games",
    request=(),
    fields=(
        "id: bigint",
        "name: string",
        "category: int",
        "parent_game: bigint",
        "first_release_date: bigint",
        "platforms: array<struct<name: string>>",
        "rating: double",
        "rating_count: bigint",
        "aggregated_rating: double",
        "aggregated_rating_count: bigint",
        "total_rating_count: bigint",
        "summary: string",
        "storyline: string",
        "genres: array<struct<name: string>>",
        "themes: array<struct<name: string>>",
        "keywords: array<struct<name: string>>",
    ),
    content="IF(doc.id IS NULL, NULL, doc)",
)

CATALOG_LINKS = Source(
    name="raw_catalog_links",
    request=(),
    fields=("id: bigint", "game: bigint", "url: string", "category: int"),
    content="IF(doc.id IS NULL, NULL, doc)",
)

TITLE_SEARCHES = Source(
    name="raw_title_searches",
    request=("search_text string",),
    layout="array<{}>",
    fields=("id: bigint", "name: string"),
    content="doc",
)

ALL_SOURCES = (
    OWNED,
    WISHLIST,
    ACHIEVEMENTS,
    STORE_PAGES,
    PLAYED,
    TROPHIES,
    CATALOG_GAMES,
    CATALOG_LINKS,
    TITLE_SEARCHES,
)

# Pruned schemas for jobs that need only a subset of the fields.
OWNED_APPS = OWNED.only()
OWNED_TITLES = OWNED.only("name")
OWNED_MINUTES = OWNED.only("playtime_forever")
PLAYED_NAMES = PLAYED.only("titleId", "name")
PLAYED_MINUTES = PLAYED.only("titleId", "playDuration")
CATALOG_LABELS = CATALOG_GAMES.only("genres", "themes", "keywords")
CATALOG_INDEX = CATALOG_GAMES.only(
    "name", "category", "parent_game", "first_release_date", "total_rating_count"
)

# Reduce each achievements array to two counts during parsing, so the arrays of the largest table
# are never shuffled.
ACHIEVEMENT_COUNTS = replace(
    ACHIEVEMENTS,
    fields=("success: boolean", "achievements: array<struct<achieved: int>>"),
    content="""IF(doc.playerstats IS NULL, NULL, struct(
        doc.playerstats.success AS success,
        aggregate(doc.playerstats.achievements.achieved, 0L, (n, a) -> n + coalesce(a, 0))
            AS completed,
        bigint(array_size(doc.playerstats.achievements)) AS total))""",
)

RATINGS = TypedTable(
    name="ratings",
    schema="""rating_id bigint, account_id bigint, igdb_id bigint, personal_rating double,
        rated_at timestamp, landed_at timestamp""",
)

SHEETS = TypedTable(
    name="games_data",
    schema="""account_id bigint, igdb_id bigint, steam_appid bigint, ps_np_title_id string,
        title string, playtime_hours double, last_played double, achievement_progress double,
        reviews_percent double, description string, platforms string, tags string,
        personal_rating double""",
)

_STEAM_APPS_SCHEMA = """account_id bigint, steam_appid bigint, title string, owned boolean,
    playtime double, last_played bigint, achievement_progress double,
    completed_achievements bigint, total_achievements bigint,
    recent_reviews_percent double, recent_reviews_count bigint,
    all_reviews_percent double, all_reviews_count bigint,
    short_description string, tags array<string>"""

STORED_SCHEMAS = {
    "steam_library": _STEAM_APPS_SCHEMA,
    "steam_wishlist": _STEAM_APPS_SCHEMA,
    "ps_played_titles": """account_id bigint, ps_np_title_id string, ps_np_comm_id string,
        title string, console string, playtime double, trophy_weighted_progress double,
        completed_trophies bigint, total_trophies bigint, first_played double, last_played double,
        genres array<string>""",
    "id_mapping": "account_id bigint, igdb_id bigint, steam_appid bigint, ps_np_title_id string",
    "igdb_data": """igdb_id bigint, name string, first_release_date bigint,
        platforms array<string>, rating double, rating_count bigint, critics_rating double,
        critics_rating_count bigint, summary string, storyline string, genres array<string>,
        themes array<string>, keywords array<string>""",
}


def _build_dump_table(table: str) -> TypedTable:
    """Define the legacy database export of a stored table: per account, some columns as strings."""
    schema = re.sub(
        r"boolean|array<string>|(?<=_played )double", "string", STORED_SCHEMAS[table]
    )
    account_prefix = "account_id bigint, "
    return TypedTable(
        f"dump_{table}", account_prefix + schema.removeprefix(account_prefix)
    )


LEGACY_DUMPS = {table: _build_dump_table(table) for table in STORED_SCHEMAS}
