"""Pure Python reference parser that reads feeds one file at a time. It shares no code with the library."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

EVENT_COLUMNS = "event_id type_id event_version x y outcome event_min event_sec period_id team_id player_id g_uid".split()
QUALIFIER_COLUMNS = ["qualifier_id", "q_value", "e_uid"]
MATCH_COLUMNS = """match_day match_type home away match_winner match_period match_date match_tz venue city round_type leg
    additional_info timing_detail_type timestamp_accuracy_type timing_type competition_code season_id""".split()
PERSON_COLUMNS = """first_name middle_name last_name known_name birth_date birth_place first_nationality player_country
    deceased""".split()
MEMBERSHIP_COLUMNS = "join_date jersey_num real_position real_position_side weight height preferred_foot season_name".split()
TEAM_COLUMNS = "team_name official_club_name short_club_name symid country region_name team_founded".split()

FEED_BY_TABLE = {
    "events": "events",
    "matches": "results",
    "teams": "results",
    "players": "squads",
}
_REQUIRED_COLUMNS = {
    "events": ["e_uid", "file_timestamp"],
    "matches": ["g_id", "file_timestamp"],
    "teams": ["t_id"],
    "players": ["p_id", "file_timestamp", "season_id"],
}
_UNIQUE_CONSTRAINTS = {
    "events": {"e_uid": EVENT_COLUMNS, "q_uid": QUALIFIER_COLUMNS},
    "matches": {"g_id": MATCH_COLUMNS},
    "teams": {"t_id": ["team_name"]},
    "players": {"t_id": TEAM_COLUMNS},
}
_LENGTH_LIMITS = {
    "events": {
        25: "e_uid event_id q_uid qualifier_id",
        50: "file_name event_version period_id",
    },
    "matches": {
        3: "match_tz",
        10: "competition_code",
        25: "g_id match_type match_period season_name",
        50: "file_name timing_detail_type timing_type",
        100: "timestamp_accuracy_type competition_name",
        200: "venue city round_type leg additional_info",
    },
    "teams": {25: "t_id", 50: "file_name"},
    "players": {
        2: "country_iso",
        10: "symid",
        25: "p_id deceased jersey_num preferred_foot season_name t_id region_name",
        50: "file_name first_name middle_name last_name known_name birth_place real_position real_position_side "
        "short_club_name",
        100: "first_nationality player_country official_club_name country",
    },
}
_TEAM_RENAME_SPEC = """uID>t_id Name>team_name Founded>team_founded SYMID>symid official_club_name short_club_name country
    country_id country_iso region_id region_name"""
TIMING_LOOKUPS = {
    "detail_id": ("DetailTypes/DetailType", "timing_detail_type"),
    "timestamp_accuracy_id": (
        "TimestampAccuracyTypes/TimestampAccuracyType",
        "timestamp_accuracy_type",
    ),
    "timing_id": ("TimingType/TimingType", "timing_type"),
}


def _require_pattern_match(pattern: str, text: str) -> str:
    if not re.fullmatch(pattern, text, re.ASCII):
        raise ValueError(text)
    return text


def integer(text: str) -> int:
    return int(_require_pattern_match(r"-?\d{1,9}", text))


def number(text: str) -> Decimal:
    return Decimal(_require_pattern_match(r"-?\d{1,11}(\.\d+)?", text)).quantize(
        Decimal("0.000001"), ROUND_HALF_UP
    )


def time(text: str) -> datetime:
    return datetime.fromisoformat(
        _require_pattern_match(
            r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?", text
        )
    )


def hyphenated_time(text: str) -> datetime:
    return datetime(
        *map(
            int,
            re.split(
                "[- ]", _require_pattern_match(r"\d{4}-\d\d-\d\d \d\d-\d\d-\d\d", text)
            ),
        )
    )


def day_or_none(text: str) -> date | None:
    try:
        return date(
            *map(int, _require_pattern_match(r"\d{4}-\d\d?-\d\d?", text).split("-"))
        )
    except ValueError:
        return None


_COLUMN_TYPES = {
    "events": {
        time: "file_timestamp event_time last_modified",
        number: "x y",
        integer: "outcome event_min event_sec",
    },
    "matches": {
        hyphenated_time: "file_timestamp",
        time: "match_date",
        integer: "match_day season_id competition_id",
    },
    "teams": {},
    "players": {
        time: "file_timestamp",
        day_or_none: "birth_date join_date",
        integer: "loan_ind weight height team_founded season_id",
    },
}


def _parse_rename_spec(spec: str) -> dict[str, str]:
    return {entry.split(">")[0]: entry.split(">")[-1] for entry in spec.split()}


def attributes(element: Element, spec: str) -> dict:
    """Extract the XML attributes listed in `spec`, where each entry is `name` or `name>column`."""
    return {
        column: element.get(name) for name, column in _parse_rename_spec(spec).items()
    }


def _extract_event_rows(root: Element) -> dict[str, list[dict]]:
    game_spec = """id>g_uid competition_id competition_name season_id season_name matchday game_date period_1_start
        period_2_start home_team_id home_team_name home_score away_team_id away_team_name away_score"""
    event_spec = """id>e_uid event_id type_id version>event_version x y outcome min>event_min sec>event_sec period_id
        team_id player_id timestamp>event_time last_modified"""
    rows = [
        attributes(root, "timestamp>file_timestamp")
        | attributes(game, game_spec)
        | attributes(event, event_spec)
        | attributes(qualifier, "id>q_uid qualifier_id value>q_value")
        for game in root.iter("Game")
        for event in game.findall("Event")
        for qualifier in event.findall("Q") or [Element("Q")]
    ]
    for row in rows:
        if row["last_modified"] == "0000-00-00T00:00:00":
            row["last_modified"] = None
    return {"events": rows}


def _extract_result_rows(root: Element) -> dict[str, list[dict]]:
    document_spec = "timestamp>file_timestamp competition_code competition_id competition_name season_id season_name"
    info_spec = """MatchDay>match_day MatchType>match_type MatchWinner>match_winner Period>match_period Leg>leg
        Venue_id>venue_id AdditionalInfo>additional_info RoundType>round_type FirstLegId>first_leg_id"""
    matches = []
    for document in root.findall("SoccerDocument"):
        for match in document.findall("MatchData"):
            stats = {stat.get("Type"): stat.text for stat in match.findall("Stat")}
            sides = {
                side.get("Side", "").lower(): side.get("TeamRef")
                for side in match.findall("TeamData")
            }
            base_row = attributes(
                document, document_spec + " game_system_id"
            ) | attributes(match, "uID>g_id last_modified")
            base_row |= {"venue": stats.get("Venue"), "city": stats.get("City")}
            base_row |= {"home": sides.get("home"), "away": sides.get("away")}
            base_row |= {name: match.get(name) or None for name in TIMING_LOOKUPS}
            timing_labels = [
                [
                    (column, entry.get("name"))
                    for entry in root.findall(f"SoccerDocument/TimingTypes/{path}")
                    if match.get(name) is not None
                    and entry.get(name) == match.get(name)
                ]
                or [(column, None)]
                for name, (path, column) in TIMING_LOOKUPS.items()
            ]
            for info, *timing_fields in product(
                match.findall("MatchInfo"), *timing_labels
            ):
                date_fields = {
                    "match_date": info.findtext("Date") or None,
                    "match_tz": info.findtext("TZ") or None,
                }
                matches.append(
                    base_row
                    | attributes(info, info_spec)
                    | date_fields
                    | dict(timing_fields)
                )
    teams = [
        {"t_id": team.get("uID"), "team_name": name.text}
        for team in root.findall("SoccerDocument/Team")
        for name in team.findall("Name")
    ]
    return {"matches": matches, "teams": teams}


def squad_teams(root: Element) -> list[tuple[Element, dict]]:
    """Return each team element with its merged attribute and child fields, plus `n_wrappers` and `is_placeholder`."""
    teams = []
    renames = _parse_rename_spec(_TEAM_RENAME_SPEC)

    def visit(parent: Element, depth: int) -> None:
        for element in parent:
            if element.tag == "Team":
                fields = attributes(element, _TEAM_RENAME_SPEC)
                fields |= {
                    renames[c.tag]: c.text
                    for c in element
                    if c.tag in renames and not len(c) and c.text
                }
                is_placeholder = bool(
                    re.search("winner|finalist", element.get("Name", ""))
                )
                teams.append(
                    (
                        element,
                        fields
                        | {"n_wrappers": depth, "is_placeholder": is_placeholder},
                    )
                )
            visit(element, depth + 1)

    for document in root.findall("SoccerDocument"):
        visit(document, 0)
    return teams


def _extract_squad_rows(root: Element) -> dict[str, list[dict]]:
    document_spec = "Type>doc_type competition_code competition_id competition_name season_id season_name"
    rows_by_player, last_team_values = {}, {}
    for team, fields in squad_teams(root):
        for player in team.findall("Player"):
            if player.get("uID") in rows_by_player:
                continue
            stats = {stat.get("Type"): stat.text for stat in player.findall("Stat")}
            row = {
                name: stats.get(name)
                for name in [*PERSON_COLUMNS, *MEMBERSHIP_COLUMNS, "on_loan_from"]
            }
            row |= {
                name: None for name in ("weight", "height") if row[name] == "Unknown"
            }
            row |= {
                "player_country": stats.get("country"),
                "file_timestamp": root.get("timestamp"),
            }
            row |= attributes(player, "uID>p_id loan>loan_ind") | attributes(
                root.find("SoccerDocument"), document_spec
            )
            row |= {
                name: None if fields["is_placeholder"] else fields[name]
                for name in _parse_rename_spec(_TEAM_RENAME_SPEC).values()
            }
            for name in TEAM_COLUMNS if row["t_id"] is not None else ():
                if row[name] is None:
                    row[name] = last_team_values.get((row["t_id"], name))
                last_team_values[row["t_id"], name] = row[name]
            rows_by_player[row["p_id"]] = row
    return {"players": list(rows_by_player.values())}


def _is_missing_required_structure(feed: str, root: Element) -> bool:
    if feed != "results":
        return root.get("timestamp") is None
    match_infos = root.findall("SoccerDocument/MatchData/MatchInfo")
    return (
        any(
            document.get("timestamp") is None
            for document in root.findall("SoccerDocument")
        )
        or any(info.find(tag) is None for info in match_infos for tag in ("Date", "TZ"))
        or any(
            side.get("Side") is None
            for side in root.findall("SoccerDocument/MatchData/TeamData")
        )
    )


def _is_missing_required_values(tables: dict[str, list[dict]]) -> bool:
    return any(
        row[name] is None
        for table, rows in tables.items()
        for row in rows
        for name in _REQUIRED_COLUMNS[table]
    )


def find_validation_error(
    tables: dict[str, list[dict]], stretch: int = 1
) -> str | None:
    """Return the first validation error in a delivery's typed rows, or None. `stretch` multiplies every length limit."""
    if _is_missing_required_values(tables):
        return "missing"
    codes = [
        row[name]
        for row in tables.get("events", [])
        for name in ("type_id", "qualifier_id")
    ]
    if any(
        code is not None and not re.fullmatch("-?[0-9]{1,9}", code) for code in codes
    ):
        return "bad_value"
    for table, rows in tables.items():
        for limit, names in _LENGTH_LIMITS[table].items():
            if any(
                len(row[name] or "") > stretch * limit
                for name in names.split()
                for row in rows
            ):
                return "too_long"
    for table, rows in tables.items():
        for key, fields in _UNIQUE_CONSTRAINTS[table].items():
            distinct_records = {
                (row[key], *(row[name] for name in fields))
                for row in rows
                if row[key] is not None
            }
            if len(distinct_records) > len({record[0] for record in distinct_records}):
                return "conflict"
    return None


@dataclass
class Delivery:
    """A feed file with its XML tree (if well-formed), typed rows (if parsing succeeds), and any validation error."""

    id: int
    name: str
    feed: str | None
    arrived_at: datetime | None = None
    fault: str | None = None
    root: Element | None = None
    tables: dict[str, list[dict]] = field(default_factory=dict)
    timestamp: datetime | None = None


def parse_xml(text: str) -> Element:
    builder = ElementTree.TreeBuilder(insert_comments=True, insert_pis=True)
    return ElementTree.fromstring(text, ElementTree.XMLParser(target=builder))


def with_text(upload: dict) -> dict:
    """Decode a raw upload and return a copy with `encoding_name` and `xml_text` added."""
    content = upload["content"] or b""
    encoding = "UTF-8"
    if content.startswith(b"<?xml ") and b"encoding" in (
        declaration := content.partition(b"?>")[0]
    ):
        encoding = (
            re.split(rb"[\"']", declaration.partition(b"encoding")[2])[1]
            .decode()
            .upper()
        )
    for bom_encoding in ("UTF-8", "UTF-16LE", "UTF-16BE"):
        if content.startswith("\N{BOM}".encode(bom_encoding)):
            encoding = bom_encoding
    try:
        text = upload["content"].decode(encoding).removeprefix("\N{BOM}")
    except (AttributeError, LookupError, UnicodeError):
        text = None
    return upload | {"encoding_name": encoding, "xml_text": text}


def read_file(file: dict, stretch: int = 1) -> Delivery:
    feed_match = re.fullmatch(
        r"(events|results|squads)-.*\.xml", file["file_name"], re.DOTALL
    )
    delivery = Delivery(
        file["delivery_id"],
        file["file_name"],
        feed_match and feed_match[1],
        file.get("arrived_at"),
    )
    delivery.fault = (
        _populate_delivery(delivery, file["xml_text"], stretch)
        if feed_match
        else "unrouted"
    )
    return delivery


def _populate_delivery(
    delivery: Delivery, text: str | None, stretch: int
) -> str | None:
    try:
        root = parse_xml(text or "")
    except ElementTree.ParseError:
        return "malformed"
    if root.tag != "Feed":
        return "malformed"
    delivery.root = root
    tables = {
        "events": _extract_event_rows,
        "results": _extract_result_rows,
        "squads": _extract_squad_rows,
    }[delivery.feed](root)
    if _is_missing_required_structure(
        delivery.feed, root
    ) or _is_missing_required_values(tables):
        return "missing"
    try:
        for table, rows in tables.items():
            for row_no, row in enumerate(rows, 1):
                row |= {
                    "delivery_id": delivery.id,
                    "file_name": delivery.name,
                    "row_no": row_no,
                }
                for convert, names in _COLUMN_TYPES[table].items():
                    row |= {
                        name: convert(row[name])
                        for name in names.split()
                        if row[name] is not None
                    }
        if delivery.feed != "results":
            delivery.timestamp = time(root.get("timestamp"))
        elif tables["matches"]:
            delivery.timestamp = tables["matches"][0]["file_timestamp"]
    except ValueError:
        return "bad_value"
    error = find_validation_error(tables, stretch)
    if error in (None, "conflict") and len(delivery.name) > stretch * 50:
        error = "too_long"
    if error != "bad_value":
        delivery.tables = tables
    return error
