"""In-memory reference model that loads one delivery at a time. It shares no code with the library."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from itertools import zip_longest

from tests.support.plain_feeds import (
    MATCH_COLUMNS,
    MEMBERSHIP_COLUMNS,
    PERSON_COLUMNS,
    TEAM_COLUMNS,
    Delivery,
)

FOREIGN_KEYS = {
    "team": ("t", "team_id"),
    "player": ("p", "player_id"),
    "match": ("g", "g_uid"),
}

# Columns included in the listing for each dimension: one display value, followed by its foreign keys.
DISPLAY_COLUMNS = {
    "country": ["country_iso"],
    "competition": ["competition_name"],
    "team": ["team_name", "country"],
    "player": ["last_name", "player_country", "first_nationality"],
    "player_team": ["jersey_num"],
    "match": ["venue", "home", "away", "match_winner"],
}


def pick(row: dict, columns: Iterable[str]) -> dict:
    return {column: row.get(column) for column in columns}


def get_referenced_uids(event: dict) -> dict[str, str]:
    """Return the UID the event references in each dimension, skipping null foreign keys."""
    return {
        name: prefix + event[column]
        for name, (prefix, column) in FOREIGN_KEYS.items()
        if event[column] is not None
    }


class ReferenceModel:
    def __init__(self, deliveries: Iterable[Delivery] = ()):
        self.dimensions: dict[str, dict] = defaultdict(dict)
        self.events: dict[str, dict] = {}
        self.qualifiers: dict[str, dict] = {}
        self.attached: dict[str, set[str]] = defaultdict(set)
        self.carriers: dict[str, set[int]] = defaultdict(set)
        for delivery in sorted(deliveries, key=lambda d: d.id):
            if delivery.fault is None:
                self.load(delivery)

    def load(self, delivery: Delivery) -> None:
        self._load_results(
            delivery.tables.get("matches", []), delivery.tables.get("teams", [])
        )
        self._load_squads(delivery.tables.get("players", []))
        self._load_events(delivery.tables.get("events", []))

    def attach(self, qualifier: dict) -> None:
        if existing := self.qualifiers.get(qualifier["q_uid"]):
            self.attached[existing["e_uid"]].discard(qualifier["q_uid"])
        self.qualifiers[qualifier["q_uid"]] = qualifier
        self.attached[qualifier["e_uid"]].add(qualifier["q_uid"])

    def _upsert(
        self,
        table: str,
        rows: Iterable[dict],
        key_columns: list[str],
        value_columns: list[str],
    ) -> None:
        for key, row in {
            tuple(row[name] for name in key_columns): row for row in rows
        }.items():
            if None in key:
                continue
            incoming = pick(row, [*key_columns, *value_columns])
            delivery_id = row["delivery_id"]
            stored = self.dimensions[table].setdefault(
                key, incoming | {"inserted_by": delivery_id, "updated_by": None}
            )
            if pick(stored, incoming) != incoming:
                stored |= incoming | {"updated_by": delivery_id}
            stored["last_delivery"] = delivery_id

    def _load_results(self, matches: list[dict], teams: list[dict]) -> None:
        season_key = ["competition_code", "season_id"]
        self._upsert(
            "competition",
            matches,
            season_key,
            ["competition_id", "competition_name", "season_name"],
        )
        self._upsert("team", teams, ["t_id"], ["team_name"])
        resolved_matches = []
        for row in matches:
            unmatched_roles = [
                role
                for role in ("home", "away", "match_winner")
                if (row[role],) not in self.dimensions["team"]
            ]
            resolved_matches.append(
                row
                | dict.fromkeys(
                    unmatched_roles
                    + (season_key if None in pick(row, season_key).values() else [])
                )
            )
        self._upsert("match", resolved_matches, ["g_id"], MATCH_COLUMNS)

    def _load_squads(self, players: list[dict]) -> None:
        for column in ("country", "player_country", "first_nationality"):
            self._upsert(
                "country",
                [row | {"name": row[column]} for row in players],
                ["name"],
                [],
            )
        rows_with_iso = sorted(
            (row for row in players if row["country_iso"] is not None),
            key=lambda row: row["country_iso"],
        )
        self._upsert(
            "country",
            [row | {"name": row["country"]} for row in rows_with_iso],
            ["name"],
            ["country_iso"],
        )
        self._upsert("team", players, ["t_id"], TEAM_COLUMNS)
        self._upsert("player", players, ["p_id"], PERSON_COLUMNS)
        memberships = [row | {"on_loan": row["loan_ind"] == 1} for row in players]
        self._upsert(
            "player_team",
            memberships,
            ["p_id", "t_id", "season_id"],
            ["on_loan", *MEMBERSHIP_COLUMNS],
        )

    def _load_events(self, rows: list[dict]) -> None:
        for row in rows:
            for q_uid in self.attached.pop(row["e_uid"], ()):
                del self.qualifiers[q_uid]
        for row in rows:
            self.events[row["e_uid"]] = row
            self.carriers[row["e_uid"]].add(row["delivery_id"])
            if row["q_uid"] is not None:
                self.attach(row)

    def listing(self) -> list[dict]:
        records = [
            (
                table,
                "|".join(map(str, key)),
                row["last_delivery"],
                *map(row.get, DISPLAY_COLUMNS[table]),
            )
            for table, rows in self.dimensions.items()
            for key, row in rows.items()
        ]
        for uid, row in self.qualifiers.items():
            records.append(
                ("qualifier", uid, row["delivery_id"], row["q_value"], row["e_uid"])
            )
        for e_uid, event in self.events.items():
            references, delivery_id = get_referenced_uids(event), event["delivery_id"]
            resolved = {
                name: uid
                for name, uid in references.items()
                if (uid,) in self.dimensions.get(name, {})
            }
            records.append(
                (
                    "event",
                    e_uid,
                    delivery_id,
                    event["event_version"],
                    *map(resolved.get, FOREIGN_KEYS),
                )
            )
            records += [
                ("orphan", f"{e_uid}|{uid}", delivery_id)
                for name, uid in references.items()
                if name not in resolved
            ]
        columns = (
            "model_table natural_key last_delivery shown link_1 link_2 link_3".split()
        )
        return [dict(zip_longest(columns, row)) for row in records]
