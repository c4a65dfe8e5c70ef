"""Results feed: fixtures with their teams, goals and officials, plus per-file timing label lookups."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.feeds.faults import FaultType
from pitchlake.feeds.feed import (
    ROOT_TAG,
    Feed,
    holds,
    explode_with_row_numbers,
    cast_columns,
)
from pitchlake.functions.arrays import (
    flatten_path,
    flat_map,
    find_last,
    pad_empty_with_null,
)
from pitchlake.functions.conversions import as_hyphenated_time, null_if
from pitchlake.schemas.landing import LANDED_MATCHES, LANDED_TEAMS
from pitchlake.sources.xml_layout import Element, identity_mapping

# The three label lookups in each file, as id attribute -> (list tag, entry tag, landing column).
TIMING_LISTS = {
    "detail_id": ("DetailTypes", "DetailType", "timing_detail_type"),
    "timestamp_accuracy_id": (
        "TimestampAccuracyTypes",
        "TimestampAccuracyType",
        "timestamp_accuracy_type",
    ),
    "timing_id": ("TimingType", "TimingType", "timing_type"),
}

# XML layout: the elements and the mapping from their attributes to landing columns.
_INFO = Element(
    "MatchInfo",
    "infos",
    {
        "MatchDay": "match_day",
        "MatchType": "match_type",
        "MatchWinner": "match_winner",
        "Period": "match_period",
        "Venue_id": "venue_id",
        "AdditionalInfo": "additional_info",
        "Leg": "leg",
        "RoundType": "round_type",
        "FirstLegId": "first_leg_id",
    },
    (Element("Date", "dates", has_text=True), Element("TZ", "zones", has_text=True)),
)
_GOAL = Element(
    "Goal", "goals", {"Period": "goal_period", "PlayerRef": "p_id", "Type": "goal_type"}
)
_SIDE = Element(
    "TeamData",
    "sides",
    {"TeamRef": "t_id", "Side": "side", "Score": "score", "HalfScore": "half_score"},
    (_GOAL,),
)
_OFFICIAL = Element(
    "MatchOfficial",
    "officials",
    {
        "uID": "o_id",
        "FirstName": "first_name",
        "LastName": "last_name",
        "Type": "official_type",
    },
)
_MATCH = Element(
    "MatchData",
    "matches",
    {"uID": "g_id", **identity_mapping("last_modified", *TIMING_LISTS)},
    (
        _INFO,
        Element("Stat", "stats", {"Type": "type"}, has_text=True),
        _SIDE,
        Element("MatchOfficials", "crews", children=(_OFFICIAL,)),
    ),
)
_TIMING = Element(
    "TimingTypes",
    "timings",
    children=tuple(
        Element(
            list_tag,
            id_name,
            children=(Element(entry_tag, "entries", {id_name: "id", "name": "label"}),),
        )
        for id_name, (list_tag, entry_tag, _) in TIMING_LISTS.items()
    ),
)
_SECTION = Element(
    "SoccerDocument",
    "sections",
    {
        "timestamp": "file_timestamp",
        **identity_mapping("competition_code", "competition_id", "competition_name"),
        **identity_mapping("season_id", "season_name", "game_system_id"),
    },
    (
        _MATCH,
        Element(
            "Team", "teams", {"uID": "t_id"}, (Element("Name", "names", has_text=True),)
        ),
        _TIMING,
    ),
)
LAYOUT = Element(ROOT_TAG, "document", children=(_SECTION,))


def _select_attributes(value: Column, element: Element) -> Column:
    """Drop the child fields from an element's struct, leaving its attributes."""
    return value.dropFields(*(child.name for child in element.children))


def _extract_matches(document: Column) -> Column:
    """Return every `match` in document order, paired with the attributes of its `section`."""
    return flat_map(
        document["sections"],
        lambda section: F.transform(
            section["matches"],
            lambda match: F.struct(
                _select_attributes(section, _SECTION).alias("section"),
                match.alias("match"),
            ),
        ),
    )


def _extract_team_names(document: Column) -> Column:
    return flat_map(
        flatten_path(document["sections"], "teams"),
        lambda team: F.transform(
            team["names"],
            lambda name: F.struct(
                team["t_id"].alias("t_id"), name["text"].alias("team_name")
            ),
        ),
    )


def _extract_timing_entries(document: Column, id_name: str) -> Column:
    return flatten_path(document["sections"], "timings", id_name, "entries")


def _resolve_timing_labels(match: Column) -> Column:
    """Look up the match's three timing labels, returning every combination because lookup ids may repeat.

    The lookups are scoped to the file, so they are resolved within its row and need no join.
    """

    def add_label(combinations: Column, id_name: str, column: str) -> Column:
        entries = pad_empty_with_null(
            F.filter(
                F.col(f"listed_{id_name}"), lambda entry: entry["id"] == match[id_name]
            )
        )
        return flat_map(
            combinations,
            lambda labels: F.transform(
                entries, lambda entry: labels.withField(column, entry["label"])
            ),
        )

    combinations = F.array(F.struct())
    for id_name, (_, _, column) in TIMING_LISTS.items():
        combinations = add_label(combinations, id_name, column)
    return combinations


def _flatten(documents: DataFrame) -> DataFrame:
    """Zip each file's match records and team names into rows, padding the shorter list with nulls."""

    def build_match_rows(section_match: Column) -> Column:
        match = section_match["match"]
        return flat_map(
            match["infos"],
            lambda info: F.transform(
                _resolve_timing_labels(match),
                lambda labels: F.struct(
                    section_match["section"].alias("section"),
                    match.dropFields("infos", "crews").alias("match"),
                    info.alias("info"),
                    labels.alias("labels"),
                ),
            ),
        )

    def get_stat(stat_type: str) -> Column:
        return find_last(F.col("stats"), lambda stat: stat["type"] == stat_type)["text"]

    def get_team_id(side: str) -> Column:
        return find_last(F.col("sides"), lambda team: F.lower(team["side"]) == side)[
            "t_id"
        ]

    document = F.col("document")
    with_lookups_df = documents.withColumns(
        {
            f"listed_{name}": _extract_timing_entries(document, name)
            for name in TIMING_LISTS
        }
    )
    items = F.arrays_zip(
        flat_map(_extract_matches(document), build_match_rows).alias("fixture"),
        _extract_team_names(document).alias("team"),
    )
    df = explode_with_row_numbers(with_lookups_df, items).selectExpr(
        "* EXCEPT (item)",
        f"item.fixture IS NOT NULL AS {holds(LANDED_MATCHES)}",
        f"item.team IS NOT NULL AS {holds(LANDED_TEAMS)}",
        *(
            f"item.fixture.{struct_name}.*"
            for struct_name in ("section", "match", "info", "labels")
        ),
        "item.team.*",
    )
    df = df.withColumns(
        {
            "match_date": F.get("dates", 0)["text"],
            "match_tz": F.get("zones", 0)["text"],
            "venue": get_stat("Venue"),
            "city": get_stat("City"),
            "home": get_team_id("home"),
            "away": get_team_id("away"),
            **{id_name: null_if(id_name, "") for id_name in TIMING_LISTS},
        }
    )
    return cast_columns(
        cast_columns(df, LANDED_MATCHES, file_timestamp=as_hyphenated_time),
        LANDED_TEAMS,
    )


def _check_structure(document: Column) -> list[Column]:
    def check_required(path: tuple[str, ...], field: str, message: str) -> Column:
        elements = flatten_path(document["sections"], *path)
        return FaultType.MISSING.when(
            F.exists(elements, lambda element: element[field].isNull()), message
        )

    return [
        check_required((), "file_timestamp", "a SoccerDocument has no timestamp"),
        check_required(("matches", "infos"), "dates", "a MatchInfo has no Date"),
        check_required(("matches", "infos"), "zones", "a MatchInfo has no TZ"),
        check_required(("matches", "sides"), "side", "a TeamData has no Side"),
    ]


RESULTS = Feed(
    "results",
    "results-*.xml",
    LAYOUT,
    (LANDED_MATCHES, LANDED_TEAMS),
    _flatten,
    _check_structure,
)

_SEASON_COLUMNS = ("competition_code", "season_id")
_GOALS_PATH = ("sections", "matches", "sides", "goals")
_TIMING_LABELS_PATH = ("sections", "timings", *TIMING_LISTS, "entries")


def record_counts(files_df: DataFrame) -> DataFrame:
    """Count the matches, team names, goals and timing labels in each well-formed file."""
    document = F.col("document")
    matches = flatten_path(document["sections"], "matches")
    return RESULTS.counted(
        files_df,
        (*_GOALS_PATH, *_TIMING_LABELS_PATH, "infos", "teams", "names"),
        n_matches=F.size(flatten_path(matches, "infos")),
        n_team_names=F.size(flatten_path(document["sections"], "teams", "names")),
        n_goals=F.size(flatten_path(matches, "sides", "goals")),
        n_timing_entries=sum(
            F.size(_extract_timing_entries(document, id_name))
            for id_name in TIMING_LISTS
        ),
    )


def _parse_items(
    files_df: DataFrame,
    fields: Collection[str],
    items: Column,
    row_number_col: str,
    *columns: str,
) -> DataFrame:
    """Return one row per item in each well-formed file, numbered from 1 in document order."""
    exploded_df = RESULTS.documents(files_df, fields=fields).select(
        "delivery_id", F.posexplode(items).alias("pos", "item")
    )
    return exploded_df.selectExpr(
        "delivery_id",
        f"pos + 1 AS {row_number_col}",
        *(f"item.{column}" for column in columns),
    )


def goals(files_df: DataFrame) -> DataFrame:
    """Return raw goal records with their match, team and score. Identical goals are not deduplicated."""

    def extract_goals(match: Column, side: Column) -> Column:
        parent_cols = match["g_id"].alias("g_id"), _select_attributes(
            side, _SIDE
        ).alias("team")
        return F.transform(
            side["goals"], lambda goal: F.struct(*parent_cols, goal.alias("goal"))
        )

    matches = flatten_path(F.col("document.sections"), "matches")
    items = flat_map(
        matches,
        lambda match: flat_map(match["sides"], lambda side: extract_goals(match, side)),
    )
    fields = (
        *_GOALS_PATH,
        "g_id",
        *_SIDE.attributes.values(),
        *_GOAL.attributes.values(),
    )
    return _parse_items(files_df, fields, items, "goal_no", "g_id", "team.*", "goal.*")


def officials(files_df: DataFrame) -> DataFrame:
    """Return raw match official records with each official's own id and type, plus the match and competition."""

    def extract_officials(section_match: Column) -> Column:
        parent_cols = section_match["match"]["g_id"].alias("g_id"), section_match[
            "section"
        ].alias("section")
        match_officials = flatten_path(section_match["match"]["crews"], "officials")
        return F.transform(
            match_officials,
            lambda official: F.struct(*parent_cols, official.alias("official")),
        )

    items = flat_map(_extract_matches(F.col("document")), extract_officials)
    fields = (
        "sections",
        *_SEASON_COLUMNS,
        "matches",
        "g_id",
        "crews",
        "officials",
        *_OFFICIAL.attributes.values(),
    )
    return _parse_items(
        files_df, fields, items, "official_no", "g_id", "official.*", "section.*"
    )


def parse_scoresheets(files_df: DataFrame) -> DataFrame:
    """Return raw match records with their competition and a `goals` array."""
    fields = *_GOALS_PATH, *_SEASON_COLUMNS, "g_id", "p_id", "goal_type"
    matches_df = _parse_items(
        files_df,
        fields,
        _extract_matches(F.col("document")),
        "row_no",
        "match.*",
        "section.*",
    )
    return matches_df.withColumn("goals", flatten_path(F.col("sides"), "goals")).drop(
        "sides"
    )


def parse_timing_labels(files_df: DataFrame) -> DataFrame:
    """Return one row per entry across each file's three label lookups, including duplicates."""

    def extract_entries(id_name: str) -> Column:
        entries = _extract_timing_entries(F.col("document"), id_name)
        return F.transform(
            entries, lambda entry: entry.withField("id_name", F.lit(id_name))
        )

    items = F.concat(*map(extract_entries, TIMING_LISTS))
    return _parse_items(
        files_df,
        (*_TIMING_LABELS_PATH, "id", "label"),
        items,
        "entry_no",
        "id_name",
        "id",
        "label",
    )
