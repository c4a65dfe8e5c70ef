"""The four flat landing tables, with the validation rules a delivery must pass to be loaded into the model."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pitchlake.schemas.table import (
    DATE,
    INTEGER,
    LONG,
    DECIMAL,
    STRING,
    TIMESTAMP_NTZ,
    Field,
    Table,
    make_fields,
    names,
)


@dataclass(frozen=True)
class Entity:
    """An entity in a landing table. Within a delivery, rows with the same `key` must have identical `fields`."""

    name: str
    key: str
    fields: tuple[Field, ...]


@dataclass(frozen=True, eq=False, kw_only=True)
class LandingTable(Table):
    """A table of raw rows from one feed, uniquely identified and ordered by `(delivery_id, row_no)`.

    `required` columns must not be null, `code_columns` must hold integers, and `landed_only` columns
    are not loaded into any model table.
    """

    feed: str
    entities: tuple[Entity, ...]
    required: tuple[str, ...]
    code_columns: tuple[str, ...] = ()
    landed_only: tuple[str, ...] = ()

    @property
    def entity(self) -> Entity:
        """The table's primary entity."""
        return self.entities[0]

    @property
    def payload(self) -> tuple[Field, ...]:
        """The fields parsed from the file, excluding delivery metadata."""
        return self.fields[len(DELIVERY_FIELDS) :]


# The landed rows of a set of complete deliveries, keyed by landing table.
LandedFrames = dict[LandingTable, DataFrame]

FILE_NAME = Field("file_name", limit=50)
FILE_TIMESTAMP = Field("file_timestamp", TIMESTAMP_NTZ)
DELIVERY_FIELDS = (
    Field("delivery_id", LONG),
    Field("row_no", INTEGER),
    Field("landed_at", TIMESTAMP_NTZ),
    FILE_NAME,
)

EVENT_FIELDS = (
    Field("event_id", limit=25),
    Field("type_id"),
    Field("event_version", limit=50),
    *make_fields(DECIMAL, "x", "y"),
    *make_fields(INTEGER, "outcome", "event_min", "event_sec"),
    Field("period_id", limit=50),
    *make_fields(STRING, "team_id", "player_id", "g_uid"),
)
E_UID = Field("e_uid", limit=25)
QUALIFIER_FIELDS = (Field("qualifier_id", limit=25), Field("q_value"))
GAME_FIELDS = (
    *make_fields(
        STRING, "competition_id", "competition_name", "season_id", "season_name"
    ),
    *make_fields(STRING, "matchday", "game_date", "period_1_start", "period_2_start"),
    *make_fields(STRING, "home_team_id", "home_team_name", "home_score"),
    *make_fields(STRING, "away_team_id", "away_team_name", "away_score"),
)

LANDED_EVENTS = LandingTable(
    "landed_events",
    (
        *DELIVERY_FIELDS,
        FILE_TIMESTAMP,
        E_UID,
        *(field for field in EVENT_FIELDS if field.name != "g_uid"),
        *make_fields(TIMESTAMP_NTZ, "event_time", "last_modified"),
        Field("q_uid", limit=25),
        *QUALIFIER_FIELDS,
        Field("g_uid"),
        *GAME_FIELDS,
    ),
    feed="events",
    entities=(
        Entity("event", "e_uid", EVENT_FIELDS),
        Entity("qualifier", "q_uid", (*QUALIFIER_FIELDS, E_UID)),
    ),
    required=("e_uid", "file_timestamp"),
    code_columns=("type_id", "qualifier_id"),
    landed_only=("event_time", "last_modified", *names(GAME_FIELDS)),
)

MATCH_FIELDS = (
    Field("match_day", INTEGER),
    Field("match_type", limit=25),
    *make_fields(STRING, "home", "away", "match_winner"),
    Field("match_period", limit=25),
    Field("match_date", TIMESTAMP_NTZ),
    Field("match_tz", limit=3),
    *make_fields(
        STRING, "venue", "city", "round_type", "leg", "additional_info", limit=200
    ),
    Field("timing_detail_type", limit=50),
    Field("timestamp_accuracy_type", limit=100),
    Field("timing_type", limit=50),
    Field("competition_code", limit=10),
    Field("season_id", INTEGER),
)
COMPETITION_FIELDS = (
    Field("competition_id", LONG),
    Field("competition_name", limit=100),
    Field("season_name", limit=25),
)
_MATCH_EXTRA_COLUMNS = (
    *("game_system_id", "venue_id", "first_leg_id", "last_modified"),
    *("detail_id", "timestamp_accuracy_id", "timing_id"),
)

LANDED_MATCHES = LandingTable(
    "landed_matches",
    (
        *DELIVERY_FIELDS,
        FILE_TIMESTAMP,
        Field("g_id", limit=25),
        *MATCH_FIELDS,
        *COMPETITION_FIELDS,
        *make_fields(STRING, *_MATCH_EXTRA_COLUMNS),
    ),
    feed="results",
    entities=(Entity("match", "g_id", MATCH_FIELDS),),
    required=("g_id", "file_timestamp"),
    landed_only=_MATCH_EXTRA_COLUMNS,
)

LANDED_TEAMS = LandingTable(
    "landed_teams",
    (*DELIVERY_FIELDS, Field("t_id", limit=25), Field("team_name")),
    feed="results",
    entities=(Entity("result_team", "t_id", (Field("team_name"),)),),
    required=("t_id",),
)

PERSON_FIELDS = (
    *make_fields(
        STRING, "first_name", "middle_name", "last_name", "known_name", limit=50
    ),
    Field("birth_date", DATE),
    Field("birth_place", limit=50),
    *make_fields(STRING, "first_nationality", "player_country", limit=100),
    Field("deceased", limit=25),
)
# A membership row stores these fields plus a loan flag.
MEMBERSHIP_FIELDS = (
    Field("join_date", DATE),
    Field("jersey_num", limit=25),
    *make_fields(STRING, "real_position", "real_position_side", limit=50),
    *make_fields(INTEGER, "weight", "height"),
    *make_fields(STRING, "preferred_foot", "season_name", limit=25),
)
TEAM_FIELDS = (
    Field("team_name"),
    Field("official_club_name", limit=100),
    Field("short_club_name", limit=50),
    Field("symid", limit=10),
    Field("country", limit=100),
    Field("region_name", limit=25),
    Field("team_founded", INTEGER),
)
_SQUAD_EXTRA_COLUMNS = (
    "region_id",
    "doc_type",
    "competition_code",
    "competition_id",
    "competition_name",
)

LANDED_PLAYERS = LandingTable(
    "landed_players",
    (
        *DELIVERY_FIELDS,
        FILE_TIMESTAMP,
        Field("p_id", limit=25),
        *PERSON_FIELDS,
        Field("loan_ind", INTEGER),
        *MEMBERSHIP_FIELDS,
        Field("on_loan_from"),
        Field("t_id", limit=25),
        *TEAM_FIELDS,
        Field("country_id"),
        Field("country_iso", limit=2),
        *make_fields(STRING, *_SQUAD_EXTRA_COLUMNS),
        Field("season_id", INTEGER),
    ),
    feed="squads",
    entities=(Entity("player", "p_id", ()), Entity("squad_team", "t_id", TEAM_FIELDS)),
    required=("p_id", "file_timestamp", "season_id"),
    landed_only=("on_loan_from", "country_id", *_SQUAD_EXTRA_COLUMNS),
)

LANDING_TABLES = (LANDED_EVENTS, LANDED_MATCHES, LANDED_TEAMS, LANDED_PLAYERS)

# Maximum length of each length-limited column. Columns with the same name share one limit across all tables.
Limits = Mapping[str, int]
DECLARED_LIMITS: Limits = {
    field.name: field.limit
    for table in LANDING_TABLES
    for field in table.fields
    if field.limit
}
