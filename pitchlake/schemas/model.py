"""Schemas for the normalized model and its metadata tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pitchlake.schemas.inputs import FEED_FILES
from pitchlake.schemas.landing import LANDING_TABLES
from pitchlake.schemas.table import (
    BINARY,
    DATE,
    BOOLEAN,
    TIMESTAMP_LTZ,
    INTEGER,
    LONG,
    DECIMAL,
    STRING,
    TIMESTAMP_NTZ,
    Field,
    Table,
    make_fields,
)


def _foreign_keys(parent: str, *columns: str) -> tuple[Field, ...]:
    return tuple(Field(column, LONG, parent=parent) for column in columns)


# Audit columns identifying the runs that inserted and last updated a row. Timestamps are UTC.
AUDIT_FIELDS = (
    *make_fields(TIMESTAMP_NTZ, "update_tms", "insert_tms"),
    *_foreign_keys("audit", "update_audit_id", "insert_audit_id"),
)

# The latest delivery that contained a row. Late-arriving deliveries are ordered against it, and
# drop folder uploads are assigned higher IDs.
LAST_DELIVERY = Field("last_delivery", LONG, parent="upload")

# Lineage columns tracking which deliveries contained and updated a dimension row.
LINEAGE_FIELDS = (
    LAST_DELIVERY,
    *make_fields(LONG, "first_delivery", "updated_by", "n_updates"),
    Field("last_row_no", INTEGER),
)

# The latest delivery that set the detail columns, which only some deliveries include.
DETAILS_DELIVERY_FIELD = Field("details_delivery", LONG)

COUNTRY = Table(
    "country",
    (
        Field("country_id", LONG),
        *make_fields(STRING, "name", "code"),
        *AUDIT_FIELDS,
        *LINEAGE_FIELDS,
        DETAILS_DELIVERY_FIELD,
    ),
    key=("name",),
    surrogate="country_id",
)

COMPETITION = Table(
    "competition",
    (
        Field("competition_id", LONG),
        *make_fields(STRING, "code", "name"),
        Field("number", LONG),
        Field("season", INTEGER),
        Field("season_name"),
        *AUDIT_FIELDS,
        *LINEAGE_FIELDS,
    ),
    key=("code", "season"),
    surrogate="competition_id",
)

TEAM = Table(
    "team",
    (
        Field("team_id", LONG),
        *make_fields(STRING, "official_name", "name", "short_name", "symid", "region"),
        Field("founded_year", INTEGER),
        *_foreign_keys("country", "country_id"),
        Field("src_team_uid"),
        *AUDIT_FIELDS,
        *LINEAGE_FIELDS,
        DETAILS_DELIVERY_FIELD,
    ),
    key=("src_team_uid",),
    surrogate="team_id",
)

PLAYER = Table(
    "player",
    (
        Field("player_id", LONG),
        *make_fields(STRING, "first_name", "middle_name", "last_name", "known_name"),
        Field("birth_date", DATE),
        Field("birth_city"),
        *_foreign_keys("country", "first_natlty_country_id", "country_id"),
        *make_fields(STRING, "deceased", "src_player_uid"),
        *AUDIT_FIELDS,
        *LINEAGE_FIELDS,
    ),
    key=("src_player_uid",),
    surrogate="player_id",
)

PLAYER_TEAM = Table(
    "player_team",
    (
        *_foreign_keys("player", "player_id"),
        *_foreign_keys("team", "team_id"),
        Field("on_loan", BOOLEAN),
        Field("join_date", DATE),
        *make_fields(STRING, "jersey_num", "position", "position_side"),
        *make_fields(INTEGER, "weight", "height"),
        *make_fields(STRING, "preferred_foot", "season_name"),
        Field("src_season_id", INTEGER),
        *AUDIT_FIELDS,
        *LINEAGE_FIELDS,
    ),
    key=("player_id", "team_id", "src_season_id"),
)

# A match's source team UIDs, used to resolve its foreign keys if an earlier team delivery is loaded after it.
SOURCE_TEAM_UID_FIELDS = make_fields(
    STRING, "src_home_uid", "src_away_uid", "src_winner_uid"
)

MATCH = Table(
    "match",
    (
        Field("match_id", LONG),
        Field("day", INTEGER),
        Field("type"),
        *_foreign_keys("team", "home_team_id", "away_team_id", "winner_team_id"),
        Field("period"),
        Field("date", TIMESTAMP_NTZ),
        *make_fields(STRING, "timezone", "venue", "city", "round_type", "leg"),
        *make_fields(
            STRING, "timing_type", "timing_detail_type", "timestamp_accuracy_type"
        ),
        *make_fields(STRING, "additional_info", "src_match_uid"),
        *_foreign_keys("competition", "competition_id"),
        *AUDIT_FIELDS,
        *LINEAGE_FIELDS,
        *SOURCE_TEAM_UID_FIELDS,
    ),
    key=("src_match_uid",),
    surrogate="match_id",
)


def _build_history_table(table: Table) -> Table:
    tracked_fields = (*LINEAGE_FIELDS, DETAILS_DELIVERY_FIELD, *SOURCE_TEAM_UID_FIELDS)
    fields = tuple(
        field
        for field in table.fields
        if field.name in table.key or field in tracked_fields
    )
    return Table(f"{table.name}_sighting", fields, key=table.key)


# An unchanged redelivery does not rewrite the dimension row; it only updates the lineage in a narrow history table.
HISTORY_TABLES = {
    table: _build_history_table(table)
    for table in (COUNTRY, COMPETITION, TEAM, PLAYER, PLAYER_TEAM, MATCH)
}

# Whether a row, or one that it replaced, was imported from another model and is therefore not archived.
WAS_IMPORTED_FIELD = Field("was_imported", BOOLEAN)

# Events also retain their source IDs, so nothing is lost when a dimension lookup finds no match.
EVENT = Table(
    "event",
    (
        Field("event_id", LONG),
        *_foreign_keys("code", "type_id"),
        Field("version"),
        *make_fields(DECIMAL, "x", "y"),
        *make_fields(INTEGER, "outcome", "min", "sec"),
        Field("period_id"),
        *_foreign_keys("team", "event_team_id"),
        *_foreign_keys("player", "event_player_id"),
        *_foreign_keys("match", "match_id"),
        *make_fields(STRING, "src_event_uid", "src_event_id"),
        *AUDIT_FIELDS,
        *make_fields(
            STRING, "src_type_id", "src_team_id", "src_player_id", "src_match_id"
        ),
        LAST_DELIVERY,
        Field("replaced_event_id", LONG),
        WAS_IMPORTED_FIELD,
    ),
    key=("src_event_uid",),
    surrogate="event_id",
    searched_by=("src_event_uid",),
).with_key_ranges()

# Qualifiers also store their event's UID, so they can be looked up when that event is redelivered.
QUALIFIER = Table(
    "qualifier",
    (
        Field("qualifier_id", LONG),
        *_foreign_keys("code", "qualifier_code_id"),
        *make_fields(STRING, "value", "src_qualifier_uid", "src_qualifier_id"),
        *_foreign_keys("event", "event_id"),
        *AUDIT_FIELDS,
        Field("src_event_uid"),
        LAST_DELIVERY,
        WAS_IMPORTED_FIELD,
    ),
    key=("src_qualifier_uid",),
    surrogate="qualifier_id",
    remembers_deletes=True,
    searched_by=("src_qualifier_uid", "src_event_uid"),
).with_key_ranges()

CODE = Table(
    "code",
    (
        Field("code_id", LONG),
        Field("type"),
        Field("source_id", INTEGER),
        *make_fields(STRING, "value", "description"),
        *make_fields(TIMESTAMP_NTZ, "update_tms", "insert_tms"),
    ),
    key=("code_id",),
    surrogate="code_id",
)

# A delivery submitted for loading. `route` and `upload_no` identify it if the sender numbers its own uploads.
# `origin` fingerprints the source location and `digest` the content, where known.
OFFER = Table(
    "offer",
    (
        *make_fields(STRING, "file_name", "feed"),
        *_foreign_keys("upload", "delivery_id"),
        Field("route"),
        Field("upload_no", LONG),
        Field("arrived_at", TIMESTAMP_NTZ),
        *make_fields(STRING, "origin", "digest"),
    ),
)

# One row per run. `fault` is set if the run rejected its delivery, but not if it failed because of an outage.
AUDIT = Table(
    "audit",
    (
        Field("audit_id", LONG),
        Field("status"),
        *make_fields(TIMESTAMP_LTZ, "start_tms", "end_tms"),
        Field("file_tms", TIMESTAMP_NTZ),
        *OFFER.fields,
        *make_fields(STRING, "message", "fault"),
        *make_fields(LONG, "n_rows", "n_team_rows", "n_keys"),
    ),
    key=("audit_id",),
    surrogate="audit_id",
)

MODEL_TABLES = (
    COUNTRY,
    COMPETITION,
    TEAM,
    PLAYER,
    PLAYER_TEAM,
    MATCH,
    EVENT,
    QUALIFIER,
    CODE,
    AUDIT,
)

# One row per foreign key that could not be resolved when its event was loaded.
ORPHAN_LEDGER = Table(
    "orphan_ledger",
    (
        *make_fields(STRING, "ref_table", "ref_column", "pk_value", "raw_value"),
        Field("delivery_id", LONG),
    ),
    key=("pk_value", "ref_table", "ref_column"),
    searched_by=("pk_value",),
).with_key_ranges()

# Secondary index of the ledger's event entries, ordered by unresolved UID. Only maintained for large ledgers.
ORPHANS_BY_UID = Table(
    "orphans_by_uid",
    make_fields(STRING, "raw_value", "pk_value", "ref_column"),
    key=("raw_value", "pk_value", "ref_column"),
    searched_by=("raw_value",),
).with_key_ranges()

# The landing rows of each loaded delivery, with its arrival time and the run that loaded it.
ARCHIVE_TABLES = {
    table: Table(
        table.name.replace("landed", "archived"),
        (
            *table.fields,
            Field("arrived_at", TIMESTAMP_NTZ),
            *_foreign_keys("audit", "audit_id"),
        ),
    )
    for table in LANDING_TABLES
}

# Snapshot of a migrated model's initial rows, unaffected by later updates.
IMPORTED_TABLES = {
    table: replace(table, name=f"imported_{table.name}")
    for table in (
        COUNTRY,
        COMPETITION,
        TEAM,
        PLAYER,
        PLAYER_TEAM,
        MATCH,
        EVENT,
        QUALIFIER,
        ORPHAN_LEDGER,
    )
}

# Every delivery that contained an event, including superseded versions.
EVENT_EDITION = Table(
    "event_edition",
    (Field("src_event_uid"), Field("delivery_id", LONG)),
    key=("src_event_uid", "delivery_id"),
)

# Maps uploads from drop folders and sender-numbered routes to their assigned delivery IDs.
UPLOAD = Table(
    "upload", (Field("delivery_id", LONG), Field("identity")), surrogate="delivery_id"
)

VALIDATION_ERROR_FIELDS = make_fields(STRING, "feed", "fault", "message")

# Files that a landing area has already ingested or rejected.
RECEIPT = Table(
    "receipt",
    (
        *OFFER.fields,
        Field("landed_at", TIMESTAMP_NTZ),
        Field("n_rows", LONG),
        *make_fields(STRING, "fault", "message"),
    ),
)

# The deliveries in each batch directory of a landing table.
LANDED_BATCH = Table(
    "landed_batch", (Field("batch"), *_foreign_keys("upload", "delivery_id"))
)

# The verbatim text of uploaded files.
ARCHIVED_FILES = Table(
    "archived_files",
    (*FEED_FILES.fields, *make_fields(STRING, "encoding_name", "digest")),
    searched_by=("delivery_id",),
)

# Result files rejected because of conflicting match IDs.
MATCH_CLASH = Table(
    "match_clash",
    (*make_fields(LONG, "delivery_id", "n_matches", "n_clashing"), Field("example")),
)

# Deliveries withdrawn from the model, and the run that withdrew each one.
WITHDRAWAL = Table(
    "withdrawal", (Field("delivery_id", LONG), *_foreign_keys("audit", "audit_id"))
)

# Rejected input, stored unmodified. For files received as binary, `content` holds the raw bytes.
QUARANTINED_FILES = Table(
    "quarantined_files",
    (
        *FEED_FILES.fields,
        *VALIDATION_ERROR_FIELDS,
        Field("content", BINARY),
        Field("origin"),
    ),
    key=("delivery_id",),
)
QUARANTINE_TABLES = {
    table: Table(f"quarantined_{table.name}", (*table.fields, *VALIDATION_ERROR_FIELDS))
    for table in LANDING_TABLES
}

# String length limits that were increased, and the run that last increased each one.
TEXT_LIMIT = Table(
    "text_limit",
    (
        Field("column_name"),
        Field("max_length", INTEGER),
        *_foreign_keys("audit", "audit_id"),
    ),
    key=("column_name",),
)

# File manifest for the latest version of the republished events.
PUBLISHED_FILE = Table(
    "published_file", (*make_fields(STRING, "file_name", "path"), Field("length", LONG))
)

# Denormalized table for analysts, with one row per event.
EVENT_DETAILS = Table(
    "event_details",
    (
        *make_fields(STRING, "e_uid", "g_id", "t_id", "p_id", "period_id"),
        *make_fields(INTEGER, "event_min", "event_sec"),
        *make_fields(DECIMAL, "x", "y"),
        Field("outcome", INTEGER),
        *make_fields(STRING, "event_type", "team_name", "player_name"),
        Field("match_date", TIMESTAMP_NTZ),
        Field("competition_code"),
        Field("season_id", INTEGER),
        *make_fields(STRING, "side", "opponent"),
        Field("n_qualifiers", LONG),
    ),
    folders_by=("season_id",),
)

METADATA_TABLES = (
    ORPHAN_LEDGER,
    ORPHANS_BY_UID,
    EVENT_EDITION,
    *ARCHIVE_TABLES.values(),
    *IMPORTED_TABLES.values(),
    *HISTORY_TABLES.values(),
    UPLOAD,
    RECEIPT,
    LANDED_BATCH,
    TEXT_LIMIT,
    PUBLISHED_FILE,
    ARCHIVED_FILES,
    MATCH_CLASH,
    WITHDRAWAL,
    QUARANTINED_FILES,
    *QUARANTINE_TABLES.values(),
)


@dataclass(frozen=True)
class EventForeignKey:
    """A foreign key from an event to a dimension. Prepending `prefix` to the source ID gives the dimension's UID."""

    dimension: Table
    prefix: str
    landed_column: str
    sent_column: str
    key_column: str
    ledger_column: str


TEAM_FK = EventForeignKey(
    TEAM, "t", "team_id", "src_team_id", "event_team_id", "team_id"
)
PLAYER_FK = EventForeignKey(
    PLAYER, "p", "player_id", "src_player_id", "event_player_id", "player_id"
)
MATCH_FK = EventForeignKey(MATCH, "g", "g_uid", "src_match_id", "match_id", "match_id")
EVENT_FOREIGN_KEYS = (TEAM_FK, PLAYER_FK, MATCH_FK)
EVENT_DIMENSIONS = tuple(fk.dimension for fk in EVENT_FOREIGN_KEYS)
