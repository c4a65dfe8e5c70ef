"""Generate a small fuzz dataset dominated by edge cases.

All data is synthetic, including the malformed XML. Values are sampled from small pools to produce duplicate
keys, tied timestamps and qualifiers that move between events. Sampling is heavily skewed to each pool's first value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random
from xml.sax.saxutils import escape, quoteattr

import pyarrow.parquet as pq

from pitchlake.schemas import inputs, landing
from pitchlake.schemas import table as types
from pitchlake.schemas.table import Field, Table
from tests.support.rows import make_arrow_table

# This hour does not exist in the test session's time zone.
START_TIME = datetime(2023, 3, 12, 2, 10)

_WORDS = [
    "Ash",
    "ash",
    " Ash ",
    "",
    "Élan",
    "E\u0301lan",
    "\U0001d538",
    "\uff21",
    "a & <b>",
]
_TEAM_IDS = ["7", "1", "2", "3", "07", "", "4", "5"]
_PLAYER_IDS = [str(number) for number in range(1, 15)] + [""]
_GAME_IDS = [str(number) for number in range(100, 170)]
_EVENT_IDS = [str(number) for number in range(600)]
_QUALIFIER_IDS = [str(number) for number in range(1500)]
_DELIVERY_IDS = [2**53 + offset for offset in range(1, 61)]
_FILE_NAMES = [
    "events-1.xml",
    "results-1.xml",
    "squads-1.xml",
    "events-.xml",
    "Events-1.xml",
    "squads.xml",
    "squads-.xmlx",
]
_TIMESTAMPS = [
    START_TIME + timedelta(seconds=seconds)
    for seconds in (0, 0.5, 20, 20.5, 41, 900, 901, 1800, 86400, 2e7)
]

_VALUES_BY_COLUMN = {
    "e_uid": _EVENT_IDS,
    "pk_value": _EVENT_IDS,
    "event_id": ["1", "2", "02", "5", "9", "0", "-3", "x"],
    "type_id": [
        "1",
        "1",
        "1",
        "2",
        "8",
        "9",
        "10",
        "12",
        "13",
        "14",
        "17",
        "18",
        "01",
        "77",
    ],
    "qualifier_id": [
        "3",
        "4",
        "4",
        "4",
        "1",
        "2",
        "5",
        "6",
        "7",
        "8",
        "10",
        "11",
        "03",
        "99",
    ],
    "q_value": [
        "55.5",
        "100",
        "0",
        "100.1",
        "12,5",
        "9.9999995",
        "red",
        "",
        "1, 2,,3",
        ",".join(_PLAYER_IDS),
    ],
    "team_id": _TEAM_IDS,
    "home_team_id": _TEAM_IDS,
    "away_team_id": _TEAM_IDS[::-1],
    "player_id": _PLAYER_IDS + ["99"],
    "g_uid": _GAME_IDS[:4] + ["999"],
    "period_id": ["1", "2"],
    "home_score": ["0", "1", "2", "-"],
    "away_score": ["0", "1", ""],
    "outcome": [1, 1, 0],
    "g_id": [f"g{game}" for game in _GAME_IDS] + ["h100"],
    "match_type": ["Regular", "Cup"],
    "match_period": ["FullTime", "FullTime", "fulltime", "PreMatch"],
    "match_tz": ["CET", "GMT"],
    "competition_code": ["L1", "L2"],
    "country_iso": ["AA", "BB", ""],
    "p_id": [f"p{player}" for player in _PLAYER_IDS],
    "run_status": ["running", "success", "success", "fail", "Success"],
    "file_name": _FILE_NAMES,
    "file_path": [
        f"{folder}{name}" for folder in ("in/", "", "events-a/") for name in _FILE_NAMES
    ],
    "code_type": ["event_type", "qualifier_type", "qualifier_type", "period"],
    "source_id": [1, 2, 3, 4, 10, 18],
    "ref_table": ["event", "event", "qualifier"],
    "ref_column": ["team_id", "player_id", "match_id", "type_id"],
    "raw_value": ["t7", "t1", "t5", "p1", "p2", "g100", "g101", "g999"],
    **dict.fromkeys(
        ["t_id", "home", "match_winner"], [f"t{team}" for team in _TEAM_IDS]
    ),
    "away": [f"t{team}" for team in ["6", *_TEAM_IDS]],
}
_VALUES_BY_TYPE = {
    types.STRING: _WORDS,
    types.INTEGER: [1, 0, 2, 45, 90, -1],
    types.LONG: list(range(1, 25)),
    types.DECIMAL: [
        Decimal(text)
        for text in ("95", "0", "100", "19.999999", "20", "55.5", "100.000001", "-1")
    ],
    types.DATE: [date(2000, 2, 29), date(1995, 1, 1), date(1500, 1, 1)],
    types.TIMESTAMP_NTZ: _TIMESTAMPS,
}


class _FuzzRandom(Random):
    def skewed(self, pool: Sequence):
        return pool[0] if self.random() < 1 / 3 else self.choice(pool)

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def row(self, table: Table, non_null_columns: Sequence[str] = ()) -> dict:
        return {
            field.name: self._value(field, field.name in non_null_columns)
            for field in table.fields
        }

    def _value(self, field: Field, required: bool):
        if not required and self.chance(0.08):
            return None
        if field.name == "season_id":
            return self.skewed(
                [2022, 2023]
                if field.type == types.INTEGER
                else ["2022", "2023", "02022", "2019", "x"]
            )
        return self.skewed(
            _VALUES_BY_COLUMN.get(field.name) or _VALUES_BY_TYPE[field.type]
        )

    def some(self, max_count: int, make_fragment: Callable[[], str]) -> str:
        return "".join(make_fragment() for _ in range(self.randint(0, max_count)))


def _generate_landed_rows(
    rng: _FuzzRandom, table: landing.LandingTable, max_rows: int
) -> list[dict]:
    """Generate landing rows. About half the deliveries are made loadable: no required nulls or duplicate keys."""
    rows, latest_by_key = [], {}
    for delivery_id in sorted(rng.sample(_DELIVERY_IDS, 40)):
        batch = [
            rng.row(table, ("p_id", "landed_at", "file_name"))
            for _ in range(rng.randint(1, max_rows))
        ]
        batch = [
            latest_by_key.get(row[table.entity.key], row) if rng.chance(0.4) else row
            for row in batch
        ]
        latest_by_key |= {row[table.entity.key]: row for row in batch}
        is_valid = rng.chance(0.5)
        if is_valid:
            batch = [
                row
                for row in batch
                if all(row[name] is not None for name in table.required)
            ]
            dedup_key = next(entity.key for entity in table.entities if entity.fields)
            batch = list({row[dedup_key]: row for row in batch}.values())
        if table is landing.LANDED_EVENTS:
            batch = _with_qualifiers(rng, batch, is_valid)
        if table is landing.LANDED_PLAYERS:
            batch = [row | {"file_timestamp": rng.choice(_TIMESTAMPS)} for row in batch]
        if batch and rng.chance(0.15):
            limited_field = rng.choice([field for field in table.fields if field.limit])
            batch[0] = batch[0] | {
                limited_field.name: "\U0001d538"
                * (limited_field.limit + rng.randint(0, 1))
            }
        rows += [
            row | {"delivery_id": delivery_id, "row_no": row_no}
            for row_no, row in enumerate(batch, 1)
        ]
    return rows + rng.sample(rows, len(rows) // 10)


def _with_qualifiers(
    rng: _FuzzRandom, events: list[dict], is_valid: bool
) -> list[dict]:
    unused_ids = rng.sample(_QUALIFIER_IDS, len(_QUALIFIER_IDS))
    rows = []
    for event in events:
        for index in range(rng.randint(1, 4)):
            q_uid = (
                unused_ids.pop()
                if is_valid or rng.chance(0.3)
                else f"{event['e_uid']}-{index}"
            )
            random_row = rng.row(landing.LANDED_EVENTS)
            content = {name: random_row[name] for name in ("qualifier_id", "q_value")}
            rows.append(event | content | {"q_uid": None if rng.chance(0.1) else q_uid})
    return rows


class RandomXmlGenerator:
    """Generate random feed XML with wrapper elements, near-duplicate names, unusual text and occasional errors."""

    def __init__(self, seed: int):
        self.dice = _FuzzRandom(seed)
        self.oddness = self.faultiness = 0.0

    def file(self, feed: str) -> str | None:
        rng = self.dice
        self.oddness, self.faultiness = rng.choice([0, 0, 0.02, 0.2]), rng.choice(
            [0, 0, 0.04]
        )
        body = {
            "events": self._games,
            "results": self._results,
            "squads": self._squads,
        }[feed]()
        timestamp = self._usually("2023-03-12T02:30:00", "2023-03-12 02:30:00.25")
        text = rng.choice(
            ["", '<?xml version="1.0"?>\n<!-- made up -->\n']
        ) + self._tag("Feed", body, timestamp=timestamp)
        edge_cases = [
            None,
            "",
            text[:-3],
            text + "<Feed/>",
            text + "x",
            f"<Other>{body}</Other>",
            text + "\n<!-- fine -->",
        ]
        return rng.choice(edge_cases) if rng.chance(0.08) else text

    def _usually(self, *valid_values: str | None) -> str | None:
        if self.dice.chance(self.faultiness):
            return self.dice.choice(
                [
                    None,
                    "",
                    " 1",
                    "1\n",
                    "1e3",
                    "2023-02-30 10:00:00",
                    "x" * 26,
                    "1234567890",
                ]
            )
        return self.dice.skewed(valid_values)

    def _tag(self, tag: str, content: str = "", **attributes: str | None) -> str:
        rng = self.dice
        if attributes and rng.chance(self.oddness):
            attributes[
                rng.choice(
                    [
                        *(name.swapcase() for name in attributes),
                        "_text",
                        "_depth",
                        "extra",
                    ]
                )
            ] = "decoy"
        if rng.chance(self.oddness):
            content += rng.choice(
                [
                    "<!-- -->",
                    "<Extra a='1'>x</Extra>",
                    "<Extra/>",
                    f"<{tag.swapcase()}/>",
                    "\n",
                ]
            )
        attrs_xml = "".join(
            f" {name}={quoteattr(value)}"
            for name, value in attributes.items()
            if value is not None
        )
        return (
            f"<{tag}{attrs_xml}>{content}</{tag}>"
            if content or rng.chance(0.3)
            else f"<{tag}{attrs_xml}/>"
        )

    def _text(self, tag: str, text: str | None, **attributes: str | None) -> str:
        inner_xml = (
            f"<![CDATA[{text}]]>"
            if text and self.dice.chance(0.1)
            else escape(text or "")
        )
        if text and self.dice.chance(self.oddness):
            inner_xml = self.dice.choice(
                [
                    f"{escape(text[0])}<!-- -->{escape(text[1:])}",
                    f"{inner_xml}<b>x</b>tail",
                ]
            )
        return self._tag(tag, inner_xml, **attributes)

    def _word(self) -> str | None:
        return self.dice.skewed([*_WORDS, None, " " if self.oddness else "Oak"])

    def _wrapped(self, element: str) -> str:
        while self.dice.chance(self.oddness * 2):
            element = self._tag(
                self.dice.choice(["Round", "Wrapper", "Game", "Team"]), element
            )
        return element

    def _games(self) -> str:
        rng = self.dice
        e_uids = rng.sample(_EVENT_IDS[:40], 40)
        q_uids = rng.sample(_QUALIFIER_IDS[:90], 90)

        def get_next_uid(unused_ids: list[str]) -> str:
            return (
                unused_ids[-1] if rng.chance(self.faultiness * 2) else unused_ids.pop()
            )

        def make_qualifier() -> str:
            q_uid = None if rng.chance(0.1) else get_next_uid(q_uids)
            return self._tag(
                "Q",
                id=q_uid,
                qualifier_id=self._usually("1", "02", "99", None),
                value=self._word(),
            )

        def make_event() -> str:
            event_xml = self._tag(
                "Event",
                rng.some(3, make_qualifier),
                id=self._usually(get_next_uid(e_uids)),
                type_id=self._usually("1", "18", "010", "77", None),
                x=self._usually("50", "-0.0000005", "12.3456785", None),
                min=self._usually("0", "-0", "090", None),
                team_id=rng.skewed([*_TEAM_IDS, None]),
                player_id=rng.skewed([*_PLAYER_IDS, None]),
                version=self._word(),
                last_modified=rng.choice(
                    ["0000-00-00T00:00:00", "2023-03-12T02:30:00.123456", None]
                ),
            )
            return event_xml * rng.choice([1, 1, 1, 2])

        def make_game() -> str:
            g_uid = rng.skewed([*_GAME_IDS[:3], "999", None])
            return self._wrapped(
                self._tag(
                    "Game", rng.some(6, make_event), id=g_uid, season_name=self._word()
                )
            )

        return rng.some(3, make_game)

    def _results(self) -> str:
        rng = self.dice
        g_ids = rng.sample(_GAME_IDS[:12], 12)
        t_ids = rng.sample(range(16), 16)

        def make_team_uid() -> str | None:
            return rng.choice([None, *(f"t{number}" for number in range(18))])

        def make_match_info() -> str:
            date_xml = self._text(
                "Date",
                self._usually("2023-03-12 02:30:00", "2023-04-01T15:00:00", None),
            )
            tz_xml = (
                ""
                if rng.chance(self.faultiness)
                else self._text("TZ", self._usually("CET", "", "GMT"))
            )
            return self._tag(
                "MatchInfo",
                date_xml + tz_xml + rng.some(1, lambda: self._text("Date", "ignored")),
                MatchDay=self._usually("1", "2", None),
                Period=rng.choice(["PreMatch", "FullTime", None]),
                MatchWinner=rng.choice([None, None, make_team_uid()]),
            )

        def make_goal() -> str:
            scorer = rng.choice([None, *(f"p{player}" for player in _PLAYER_IDS)])
            return self._tag(
                "Goal",
                PlayerRef=scorer,
                Type=rng.choice(["Goal", "Penalty", "Own", "own", None]),
            )

        def make_team_data() -> str:
            side = self._usually("Home", "AWAY", "away", "Neutral")
            return self._tag(
                "TeamData",
                rng.some(4, make_goal),
                Side=side,
                TeamRef=make_team_uid(),
                Score=self._word(),
            )

        def make_officials() -> str:
            return self._tag(
                "MatchOfficials",
                rng.some(2, lambda: self._tag("MatchOfficial", uID=self._word())),
            )

        def make_match() -> str:
            stats = rng.some(
                3,
                lambda: self._text(
                    "Stat", self._word(), Type=rng.choice(["Venue", "City", "city"])
                ),
            )
            info_xml = make_match_info() * rng.choice([1, 1, 1, 2, 0]) + (
                make_match_info() if rng.chance(self.faultiness * 2) else ""
            )
            content = (
                info_xml
                + stats
                + rng.some(3, make_team_data)
                + rng.some(2, make_officials)
            )
            ids = {
                name: rng.choice(["1", "2", "", None])
                for name in ("detail_id", "timing_id")
            }
            return self._tag(
                "MatchData", content, uID=self._usually(f"g{g_ids.pop()}"), **ids
            )

        def make_team() -> str:
            names = self._text("Name", self._word()) * rng.randint(0, 2)
            names += (
                self._text("Name", "Other") if rng.chance(self.faultiness * 2) else ""
            )
            return self._tag("Team", names, uID=self._usually(f"t{t_ids.pop()}"))

        def make_lookup(parent_tag: str, entry_tag: str, id_attribute: str) -> str:
            def make_entry() -> str:
                entry_id = rng.choice(["1", "2", "", None])
                return self._tag(
                    entry_tag,
                    **{
                        id_attribute: entry_id,
                        "name": self._usually(f"label {entry_id}"),
                    },
                )

            return self._tag(parent_tag, rng.some(3, make_entry))

        def make_document() -> str:
            lookups = make_lookup(
                "DetailTypes", "DetailType", "detail_id"
            ) + make_lookup("TimingType", "TimingType", "timing_id")
            return self._tag(
                "SoccerDocument",
                rng.some(4, make_match)
                + rng.some(2, make_team)
                + rng.choice(["", self._tag("TimingTypes", lookups)]),
                timestamp=self._usually("2023-03-12 02-30-00", "2023-05-01 10-00-00"),
                competition_code=rng.skewed(["L1", "L2", None]),
                competition_name=self._word(),
                season_id=self._usually("2023", "02023", "2024", None),
            )

        return rng.some(2, make_document) + rng.some(1, make_document)

    def _squads(self) -> str:
        rng = self.dice

        def make_stat() -> str:
            stat_type = rng.choice(
                [
                    "last_name",
                    "middle_name",
                    "country",
                    "Country",
                    "weight",
                    "birth_date",
                    None,
                ]
            )
            values = {
                "weight": self._usually("70", "Unknown", None),
                "birth_date": rng.choice(
                    ["1990-1-5", "1990-02-30", "0000-00-00", "1990", "1990-01-05 "]
                ),
            }
            return self._text(
                "Stat", values.get(stat_type, self._word()), Type=stat_type
            )

        def make_player() -> str:
            p_id = self._usually(f"p{rng.choice(_PLAYER_IDS)}")
            return self._tag(
                "Player",
                rng.some(5, make_stat),
                uID=p_id,
                loan=rng.choice([None, None, "1", "0"]),
            )

        def make_team() -> str:
            t_id = rng.choice([None, *(f"t{team}" for team in _TEAM_IDS)])
            children = rng.some(
                2, lambda: self._text("Name", rng.choice([f"Club {t_id}", None]))
            )
            children += rng.some(
                1, lambda: self._text("Founded", self._usually("1900"))
            )
            name = rng.choice(
                [None, None, f"Club {t_id}", "Cup winner", "semi-finalist", "Winner"]
            )
            content = rng.some(2, make_player) + children + rng.some(2, make_player)
            return self._wrapped(
                self._tag(
                    "Team",
                    content,
                    uID=t_id,
                    Name=name,
                    country=rng.choice(["Ash", None]),
                )
            )

        def make_document() -> str:
            season = self._usually("2023", "2024")
            return self._tag(
                "SoccerDocument",
                rng.some(3, make_team),
                season_id=season,
                season_name=self._word(),
            )

        return rng.some(2, make_document)


def random_files(count: int, seed: int) -> list[dict]:
    generator, files = RandomXmlGenerator(seed), []
    for index in range(count):
        feed = ("events", "results", "squads")[index % 3]
        name = generator.dice.choice(
            [f"{feed}-1.xml"] * 25 + [f"{feed}-{'long' * 12}.xml", f"{feed}.xml"]
        )
        metadata = {
            "delivery_id": _DELIVERY_IDS[0] + index,
            "arrived_at": START_TIME + timedelta(minutes=index),
        }
        files.append(metadata | {"file_name": name, "xml_text": generator.file(feed)})
    return files


def _generate_uploads(rng: _FuzzRandom, files: list[dict]) -> list[dict]:
    """Encode the files with random encodings and split them across two loads, uppercasing some match ID prefixes."""
    uploads = []
    for file in files:
        text = file["xml_text"]
        encoding = rng.choice(["utf-8", "utf-8", "utf-8-sig", "utf-16", "latin-1"])
        if text is not None:
            text = text.replace(
                'uID="g', rng.choice(['uID="g', 'uID="g', 'uID="G']), 1
            ).encode(encoding, "replace")
        uploads.append(file | {"content": text, "load_no": rng.choice([1, 2])})
    return uploads


def write_fuzz_dataset(output_dir: Path, seed: int = 1) -> str:
    rng = _FuzzRandom(seed)

    def make_keyed_rows(
        table: Table,
        key: str,
        overrides: Sequence[dict],
        non_null_columns: Sequence[str] = (),
    ) -> list[dict]:
        return [
            rng.row(table, non_null_columns) | {key: row_id} | override
            for row_id, override in enumerate(overrides, 1)
        ]

    def make_delivery_refs(count: int) -> list[dict]:
        return [
            {"delivery_id": rng.skewed([*_DELIVERY_IDS, 5, None])} for _ in range(count)
        ]

    uids = [
        ("team", "t7"),
        ("team", "t1"),
        ("team", "t"),
        ("player", "p1"),
        ("match", "g100"),
        ("Team", "t2"),
    ]
    notices = make_keyed_rows(
        inputs.FILE_NOTICES, "notice_id", make_delivery_refs(150), ["sent_at"]
    )
    entries = [
        rng.row(inputs.STORED_LEDGER, ["ref_table", "ref_column"]) for _ in range(300)
    ]
    entries = [
        entry | {"pk_value": rng.choice(_EVENT_IDS[:140:2])} for entry in entries
    ]
    runs = [row | {"audit_id": rng.randint(1, 80)} for row in make_delivery_refs(200)]
    tables = {
        inputs.FEED_FILES: random_files(150, seed),
        inputs.FILE_NOTICES: notices + notices[::4],
        inputs.RUN_LOG: make_keyed_rows(
            inputs.RUN_LOG, "entry_id", runs, ["logged_at", "run_status"]
        ),
        inputs.FEED_CODES: make_keyed_rows(inputs.FEED_CODES, "code_id", [{}] * 20),
        inputs.STORED_KEYS: make_keyed_rows(
            inputs.STORED_KEYS,
            "dim_key",
            [{"dim_name": d, "src_uid": u} for d, u in uids],
        ),
        inputs.STORED_EVENTS: make_keyed_rows(
            inputs.STORED_EVENTS,
            "event_key",
            [{"e_uid": u} for u in _EVENT_IDS[:120:6]],
        ),
        inputs.STORED_QUALIFIERS: make_keyed_rows(
            inputs.STORED_QUALIFIERS,
            "qualifier_key",
            [{"q_uid": uid} for uid in _QUALIFIER_IDS[:240:2]],
        ),
        inputs.STORED_LEDGER: list(
            {
                (e["pk_value"], e["ref_table"], e["ref_column"]): e for e in entries
            }.values()
        ),
        landing.LANDED_EVENTS: _generate_landed_rows(rng, landing.LANDED_EVENTS, 70),
        landing.LANDED_MATCHES: _generate_landed_rows(rng, landing.LANDED_MATCHES, 15),
        landing.LANDED_TEAMS: _generate_landed_rows(rng, landing.LANDED_TEAMS, 2),
        landing.LANDED_PLAYERS: _generate_landed_rows(rng, landing.LANDED_PLAYERS, 6),
        inputs.FEED_UPLOADS: _generate_uploads(
            _FuzzRandom(seed), random_files(150, seed + 1)
        ),
    }
    for table, rows in tables.items():
        pq.write_table(
            make_arrow_table(table, rng.sample(rows, len(rows))),
            output_dir / f"{table.name}.parquet",
        )
    return str(output_dir)
