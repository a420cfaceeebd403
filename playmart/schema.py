"""Warehouse table definitions: columns, constraints and physical layout."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Literal


@dataclass(frozen=True)
class Field:
    """A column definition. `byte_limit` is the declared width of a text column in UTF-8 bytes."""

    name: str
    type: str
    byte_limit: int | None = None
    required: bool = False

    @property
    def is_text(self) -> bool:
        return self.type == "string"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    Attributes:
        fields: The declared columns, in order.
        identity: The surrogate key, generated on write for rows that lack one.
        sort_key: The sort order of rows within each file.
        distribution: How rows are distributed across files: by a hash of the first sort column, by ranges of the full
            sort key, or by their existing partitioning.
        partition_by: Integer partition columns, each with the SQL expression that derives it from a row.
        provenance: Columns stored alongside the declared ones that record each row's source.
        upsert_key: The key columns on which a later row replaces an earlier one.
    """

    name: str
    fields: tuple[Field, ...]
    identity: str | None = None
    sort_key: tuple[str, ...] = ()
    distribution: Literal["hash", "range", "any"] = "any"
    partition_by: Mapping[str, str] = field(default_factory=dict)
    provenance: tuple[Field, ...] = ()
    upsert_key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return names(self.fields)

    @property
    def supplied_fields(self) -> tuple[Field, ...]:
        """The declared columns that a writer provides: all but the surrogate key."""
        return tuple(column for column in self.fields if column.name != self.identity)


def make_fields(**types: str) -> tuple[Field, ...]:
    """Build unconstrained fields from `name=type` pairs."""
    return tuple(Field(name, type_name) for name, type_name in types.items())


def names(items: Iterable[Field | TableSpec]) -> list[str]:
    return [item.name for item in items]


def to_ddl(fields: Iterable[Field]) -> str:
    return ", ".join(f"`{column.name}` {column.type}" for column in fields)


def key_buckets(key: str, num_buckets: int = 16) -> dict[str, str]:
    """Return a partition spec that hashes `key` into buckets, so an update reads and compacts only the affected ones."""
    return {"bucket": f"int(pmod(xxhash64({key}), {num_buckets}))"}


def quarantine_of(spec: TableSpec) -> TableSpec:
    """Return the quarantine table spec for rows missing a value that `spec` requires."""
    return TableSpec(
        f"{spec.name}_rejects",
        tuple(replace(column, required=False) for column in spec.supplied_fields),
    )


LINE_PROVENANCE_FIELDS = make_fields(file_path="string", line_no="bigint")
# When these are set, `line_no` is still a provisional position within that file block. See `sources.line_numbers`.
LINE_BLOCK_FIELDS = make_fields(reading="string", block_start="bigint")
FILE_PROVENANCE_FIELDS = make_fields(file_path="string", modified_at="timestamp_ntz")

STAGING_EVENTS = TableSpec(
    "staging_events_table",
    (
        Field("event_id", "bigint", required=True),
        Field("artist", "string", 256),
        Field("auth", "string", 256),
        Field("first_name", "string", 128),
        Field("gender", "string", 8),
        Field("item_in_session", "int"),
        Field("last_name", "string", 128),
        Field("length", "double"),
        Field("level", "string", 16),
        Field("location", "string", 256),
        Field("method", "string", 16),
        Field("page", "string", 32),
        Field("registration", "bigint"),
        Field("session_id", "bigint"),
        Field("song", "string", 256),
        Field("status", "int"),
        Field("ts", "bigint"),
        Field("user_agent", "string", 256),
        Field("user_id", "bigint"),
    ),
    identity="event_id",
    provenance=(*LINE_PROVENANCE_FIELDS, *LINE_BLOCK_FIELDS),
)

STAGING_SONGS = TableSpec(
    "staging_songs_table",
    (
        Field("song_id", "string", 256, required=True),
        Field("num_songs", "int"),
        Field("artist_id", "string", 256),
        Field("artist_latitude", "double"),
        Field("artist_longitude", "double"),
        Field("artist_location", "string", 1024),
        Field("artist_name", "string", 1024),
        Field("title", "string", 256),
        Field("duration", "double"),
        Field("year", "int"),
    ),
    provenance=FILE_PROVENANCE_FIELDS,
)

SONGPLAYS = TableSpec(
    "songplays",
    (
        Field("songplay_id", "bigint", required=True),
        Field("start_time", "timestamp_ntz"),
        Field("user_id", "bigint"),
        Field("level", "string", 16),
        Field("song_id", "string", 256),
        Field("artist_id", "string", 256),
        Field("session_id", "bigint"),
        Field("location", "string", 256),
        Field("user_agent", "string", 256),
    ),
    sort_key=("songplay_id", "start_time"),
    distribution="hash",
)

USERS = TableSpec(
    "users",
    (
        Field("id", "bigint", required=True),
        Field("user_id", "bigint"),
        Field("first_name", "string", 128),
        Field("last_name", "string", 128),
        Field("gender", "string", 8),
        Field("level", "string", 16),
    ),
    identity="id",
    sort_key=("user_id", "first_name", "last_name"),
    distribution="range",
)

SONGS = TableSpec(
    "songs",
    (
        Field("id", "bigint", required=True),
        Field("song_id", "string", 256, required=True),
        Field("title", "string", 256),
        Field("artist_id", "string", 256),
        Field("year", "int"),
        Field("duration", "double"),
    ),
    identity="id",
    sort_key=("song_id", "year", "title"),
    distribution="range",
)

ARTISTS = TableSpec(
    "artists",
    (
        Field("id", "bigint", required=True),
        Field("artist_id", "string", 256, required=True),
        Field("name", "string", 1024),
        Field("location", "string", 1024),
        Field("latitude", "double"),
        Field("longitude", "double"),
    ),
    identity="id",
    sort_key=("artist_id", "name"),
    distribution="range",
)

TIME = TableSpec(
    "time",
    (
        Field("start_time", "timestamp_ntz", required=True),
        *make_fields(
            hour="int", day="int", week="int", month="int", year="int", weekday="int"
        ),
    ),
    sort_key=("start_time",),
    distribution="range",
)

LOG_REJECTS = TableSpec(
    "log_rejects",
    (
        *LINE_PROVENANCE_FIELDS,
        *make_fields(reason="string", column_name="string", line="string"),
    ),
)
SONG_REJECTS = TableSpec(
    "song_rejects",
    make_fields(
        file_path="string", reason="string", column_name="string", body="string"
    ),
)
LINE_SHIFTS = TableSpec("log_line_shifts", make_fields(block="binary", shift="bigint"))

STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
WAREHOUSE_TABLES = (STAGING_EVENTS, STAGING_SONGS, *STAR_TABLES)

# The columns that a client logs. Events that match on all of them are duplicates.
LOGGED_COLUMNS = names(STAGING_EVENTS.supplied_fields)
