"""Pure-Python reference implementations of queries that SQL cannot express. Each is named after its query."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime
from functools import cache

from pitchlake.queries import with_shared_sql
from tests.support.plain_feeds import (
    EVENT_COLUMNS,
    FEED_BY_TABLE,
    MATCH_COLUMNS,
    MEMBERSHIP_COLUMNS,
    PERSON_COLUMNS,
    QUALIFIER_COLUMNS,
    TEAM_COLUMNS,
    TIMING_LOOKUPS,
    Delivery,
    attributes,
    find_validation_error,
    read_file,
    squad_teams,
    with_text,
)
from tests.support.plain_model import (
    FOREIGN_KEYS,
    ReferenceModel,
    get_referenced_uids,
    pick,
)
from tests.support.rows import read_rows, run_sql

REFERENCE_QUERIES: dict[str, Callable[[str], list[dict]]] = {}

_MAIN_TABLE_BY_FEED = {
    "events": ("events", "e_uid"),
    "results": ("matches", "g_id"),
    "squads": ("players", "p_id"),
}


def brute_force(
    function: Callable[[str], Iterable[dict]],
) -> Callable[[str], Iterable[dict]]:
    REFERENCE_QUERIES[function.__name__] = lambda data_dir: list(function(data_dir))
    return function


def select(data_dir: str, statement: str) -> list[dict]:
    return run_sql(data_dir, with_shared_sql(statement))


@cache
def _files(data_dir: str) -> list[Delivery]:
    return sorted(
        map(read_file, read_rows(data_dir, "feed_files")), key=lambda file: file.id
    )


def _get_well_formed_files(data_dir: str, *feeds: str) -> list[Delivery]:
    return [
        file
        for file in _files(data_dir)
        if file.root is not None and file.feed in (feeds or _MAIN_TABLE_BY_FEED)
    ]


def _get_landed_rows(data_dir: str, table: str) -> list[dict]:
    return [row for file in _files(data_dir) for row in file.tables.get(table, [])]


def _add_row_numbers(file: Delivery, column: str, rows: Iterable[dict]) -> list[dict]:
    return [
        row | {"delivery_id": file.id, column: row_number}
        for row_number, row in enumerate(rows, 1)
    ]


@brute_force
def land_event_files(data_dir):
    return _get_landed_rows(data_dir, "events")


@brute_force
def land_result_files(data_dir):
    return _get_landed_rows(data_dir, "matches")


@brute_force
def land_result_teams(data_dir):
    return _get_landed_rows(data_dir, "teams")


@brute_force
def land_squad_files(data_dir):
    return _get_landed_rows(data_dir, "players")


@brute_force
def extract_goals(data_dir):
    for file in _get_well_formed_files(data_dir, "results"):
        goals = (
            attributes(match, "uID>g_id")
            | attributes(
                side, "TeamRef>t_id Side>side Score>score HalfScore>half_score"
            )
            | attributes(goal, "Period>goal_period PlayerRef>p_id Type>goal_type")
            for match in file.root.findall("SoccerDocument/MatchData")
            for side in match.findall("TeamData")
            for goal in side.findall("Goal")
        )
        yield from _add_row_numbers(file, "goal_no", goals)


@brute_force
def extract_match_officials(data_dir):
    for file in _get_well_formed_files(data_dir, "results"):
        officials = (
            attributes(document, "competition_code season_id")
            | attributes(match, "uID>g_id")
            | attributes(
                official,
                "uID>o_id FirstName>first_name LastName>last_name Type>official_type",
            )
            for document in file.root.findall("SoccerDocument")
            for match in document.findall("MatchData")
            for official in match.findall("MatchOfficials/MatchOfficial")
        )
        yield from _add_row_numbers(file, "official_no", officials)


@brute_force
def extract_timing_labels(data_dir):
    for file in _get_well_formed_files(data_dir, "results"):
        entries = (
            {"id_name": name} | attributes(entry, f"{name}>id name>label")
            for name, (path, _) in TIMING_LOOKUPS.items()
            for entry in file.root.findall(f"SoccerDocument/TimingTypes/{path}")
        )
        yield from _add_row_numbers(file, "entry_no", entries)


@brute_force
def extract_squad_teams(data_dir):
    for file in _get_well_formed_files(data_dir, "squads"):
        teams = (
            fields
            | {
                "founded": fields["team_founded"],
                "n_players": len(team.findall("Player")),
            }
            for team, fields in squad_teams(file.root)
        )
        yield from _add_row_numbers(file, "team_no", teams)


@brute_force
def count_feed_records(data_dir):
    for file in _get_well_formed_files(data_dir):
        findall = file.root.findall
        counts = {
            "events": {
                "n_events": len(findall(".//Game/Event")),
                "n_event_rows": sum(
                    len(event.findall("Q")) or 1 for event in findall(".//Game/Event")
                ),
            },
            "results": {
                "n_matches": len(findall("SoccerDocument/MatchData/MatchInfo")),
                "n_team_names": len(findall("SoccerDocument/Team/Name")),
                "n_goals": len(findall("SoccerDocument/MatchData/TeamData/Goal")),
                "n_timing_entries": sum(
                    len(findall(f"SoccerDocument/TimingTypes/{path}"))
                    for path, _ in TIMING_LOOKUPS.values()
                ),
            },
            "squads": {
                "n_players": len(
                    {
                        player.get("uID")
                        for player in findall("SoccerDocument//Team/Player")
                    }
                    - {None}
                )
            },
        }
        zero_counts = {
            name: 0 for feed_counts in counts.values() for name in feed_counts
        }
        yield {"delivery_id": file.id, "feed": file.feed} | zero_counts | counts[
            file.feed
        ]


@brute_force
def profile_feed_fields(data_dir):
    occurrences = defaultdict(list)

    def visit(file, element, path):
        for field_path in [path, *(f"{path}/@{name}" for name in element.attrib)]:
            occurrences[file.feed, field_path].append(file)
        for child in element:
            if isinstance(child.tag, str):
                visit(file, child, f"{path}/{child.tag}")

    for file in _get_well_formed_files(data_dir):
        visit(file, file.root, "Feed")
    for (feed, path), files in occurrences.items():
        arrival_times = [file.arrived_at for file in files]
        counts = {
            "n_files": len({file.id for file in files}),
            "n_occurrences": len(files),
        }
        yield {
            "feed": feed,
            "field_path": path,
            "first_seen": min(arrival_times),
            "last_seen": max(arrival_times),
        } | counts


@brute_force
def quarantine_bad_files(data_dir):
    for file in _files(data_dir):
        if file.fault:
            yield {
                "delivery_id": file.id,
                "file_name": file.name,
                "feed": file.feed,
                "fault": file.fault,
            }


@brute_force
def top_scorers(data_dir):
    latest_matches = {
        match.get("uID"): (document, match)
        for file in _get_well_formed_files(data_dir, "results")
        for document in file.root.findall("SoccerDocument")
        for match in document.findall("MatchData[@uID]")
    }
    goals_by_season = defaultdict(lambda: defaultdict(list))
    for g_id, (document, match) in latest_matches.items():
        for goal in match.findall("TeamData/Goal[@PlayerRef]"):
            if goal.get("Type") != "Own":
                season = document.get("competition_code"), document.get("season_id")
                goals_by_season[season][goal.get("PlayerRef")].append(
                    (g_id, goal.get("Type"))
                )
    for (competition_code, season_id), goals_by_player in goals_by_season.items():
        for p_id, goals in goals_by_player.items():
            rank = 1 + sum(
                len(other_goals) > len(goals)
                for other_goals in goals_by_player.values()
            )
            if rank <= 10:
                yield {
                    "competition_code": competition_code,
                    "season_id": season_id,
                    "p_id": p_id,
                    "scorer_rank": rank,
                } | {
                    "goals": len(goals),
                    "penalties": sum(goal_type == "Penalty" for _, goal_type in goals),
                    "n_matches": len({g_id for g_id, _ in goals}),
                }


@brute_force
def ingest_event_files(data_dir):
    model = ReferenceModel()
    model.events = {
        row["e_uid"]: row | {"delivery_id": None}
        for row in read_rows(data_dir, "stored_events")
    }
    uid_by_event_key = {row["event_key"]: uid for uid, row in model.events.items()}
    for row in read_rows(data_dir, "stored_qualifiers"):
        model.attach(row | {"e_uid": uid_by_event_key.get(row["event_key"])})
    for file in _get_well_formed_files(data_dir, "events"):
        if file.fault is None:
            model.load(file)

    dim_keys = {
        (row["dim_name"], row["src_uid"]): row["dim_key"]
        for row in read_rows(data_dir, "stored_keys")
    }
    codes_desc = sorted(
        read_rows(data_dir, "feed_codes"), key=lambda row: -row["code_id"]
    )
    type_keys = {
        row["source_id"]: row["code_id"]
        for row in codes_desc
        if row["code_type"] == "event_type"
    }
    orphan_counts = Counter(
        row["pk_value"]
        for row in read_rows(data_dir, "orphan_ledger")
        if row["ref_table"] == "event"
    )
    for e_uid, event in model.events.items():
        row = event | {
            "n_qualifiers": len(model.attached[e_uid]),
            "n_orphans": orphan_counts[e_uid],
        }
        if event["delivery_id"] is not None:
            uids = get_referenced_uids(event)
            row |= {
                f"{name}_key": dim_keys.get((name, uids.get(name)))
                for name in FOREIGN_KEYS
            }
            row["type_key"] = (
                None
                if event["type_id"] is None
                else type_keys.get(int(event["type_id"]))
            )
            row["n_orphans"] = sum(
                reference not in dim_keys for reference in uids.items()
            )
        yield row


@brute_force
def ingest_result_files(data_dir):
    tables = ReferenceModel(_get_well_formed_files(data_dir, "results")).dimensions
    for match in tables["match"].values():
        competition = tables["competition"].get(
            (match["competition_code"], match["season_id"]), {}
        )
        team_names = {
            f"{side}_name": tables["team"].get((match[side],), {}).get("team_name")
            for side in ("home", "away")
        }
        yield match | team_names | pick(competition, ["competition_name"])


@brute_force
def ingest_squad_files(data_dir):
    tables = ReferenceModel(_get_well_formed_files(data_dir, "squads")).dimensions
    for (p_id, t_id, _), membership in tables["player_team"].items():
        yield membership | pick(tables["player"][p_id,], PERSON_COLUMNS) | pick(
            tables["team"][t_id,], TEAM_COLUMNS
        )
    null_fields = dict.fromkeys(
        [
            "t_id",
            "season_id",
            "on_loan",
            "inserted_by",
            "updated_by",
            *TEAM_COLUMNS,
            *MEMBERSHIP_COLUMNS,
        ]
    )
    for key in tables["player"].keys() - {key[:1] for key in tables["player_team"]}:
        yield tables["player"][key] | null_fields


@brute_force
def backfill_all_feeds(data_dir):
    return ReferenceModel(_files(data_dir)).listing()


@brute_force
def decode_uploads(data_dir):
    return map(with_text, read_rows(data_dir, "feed_uploads"))


@brute_force
def ingest_out_of_order(data_dir):
    return ReferenceModel(map(read_file, decode_uploads(data_dir))).listing()


@brute_force
def restore_model_as_of(data_dir):
    files = list(map(read_file, decode_uploads(data_dir)))
    for as_of in (datetime(2025, 1, 1), datetime(2025, 7, 1)):
        model = ReferenceModel(file for file in files if file.arrived_at < as_of)
        yield from (row | {"as_of": as_of} for row in model.listing())


@brute_force
def release_quarantined_files(data_dir):
    revalidated_files = {
        row["delivery_id"]: read_file(row, stretch=2)
        for row in read_rows(data_dir, "feed_files")
    }
    model = ReferenceModel(revalidated_files.values())
    current_counts = Counter(row["delivery_id"] for row in model.events.values())
    current_counts.update(
        row["last_delivery"]
        for table in ("match", "player")
        for row in model.dimensions[table].values()
    )
    qualifier_counts = Counter(row["delivery_id"] for row in model.qualifiers.values())
    for file in _files(data_dir):
        if file.feed:
            n_runs = 2 if file.fault == "too_long" else 1
            validation = {
                "first_fault": file.fault,
                "fault": revalidated_files[file.id].fault,
                "n_runs": n_runs,
            }
            counts = {
                "n_current": current_counts[file.id],
                "n_qualifiers": qualifier_counts[file.id],
            }
            yield {"delivery_id": file.id, "feed": file.feed} | validation | counts


@brute_force
def refuse_clashing_matches(data_dir):
    stored_ids = set()
    for file in sorted(
        map(read_file, decode_uploads(data_dir)), key=lambda delivery: delivery.id
    ):
        if file.feed == "results" and not file.fault:
            incoming_ids = {row["g_id"] for row in file.tables["matches"]}
            conflicts = {
                g_id
                for g_id in incoming_ids
                for other in incoming_ids | stored_ids
                if other != g_id and other[1:] == g_id[1:]
            }
            stored_ids |= set() if conflicts else incoming_ids
            counts = {"n_matches": len(incoming_ids), "n_clashing": len(conflicts)}
            yield {
                "delivery_id": file.id,
                "run_status": "fail" if conflicts else "success",
            } | counts


@brute_force
def sync_model_to_database(data_dir):
    def get_latest_rows(
        table: str, key_columns: list[str], before_year: int
    ) -> dict[tuple, dict]:
        rows = sorted(
            read_rows(data_dir, table),
            key=lambda row: (row["delivery_id"], row["row_no"]),
        )
        rows_by_key = {
            tuple(pick(row, key_columns).values()): row
            for row in rows
            if row["landed_at"].year < before_year
        }
        return {key: row for key, row in rows_by_key.items() if None not in key}

    def build_snapshot(before_year: int) -> dict[str, dict]:
        events = get_latest_rows("landed_events", ["e_uid"], before_year)
        event_versions = {(row["e_uid"], row["delivery_id"]) for row in events.values()}
        latest_qualifiers = get_latest_rows("landed_events", ["q_uid"], before_year)
        qualifiers = {
            key: row
            for key, row in latest_qualifiers.items()
            if (row["e_uid"], row["delivery_id"]) in event_versions
        }
        memberships = get_latest_rows(
            "landed_players", ["p_id", "t_id", "season_id"], before_year
        )
        tables = {
            "match": (
                get_latest_rows("landed_matches", ["g_id"], before_year),
                MATCH_COLUMNS,
            ),
            "player": (
                get_latest_rows("landed_players", ["p_id"], before_year),
                PERSON_COLUMNS,
            ),
            "player_team": (memberships, ["loan_ind", *MEMBERSHIP_COLUMNS]),
            "event": (events, EVENT_COLUMNS),
            "qualifier": (qualifiers, QUALIFIER_COLUMNS),
        }
        return {
            name: {key: pick(row, columns) for key, row in rows.items()}
            for name, (rows, columns) in tables.items()
        }

    snapshots = [
        defaultdict(dict),
        build_snapshot(before_year=2023),
        *[build_snapshot(before_year=9999)] * 2,
    ]
    for sync_no, (previous, current) in enumerate(zip(snapshots, snapshots[1:]), 1):
        for name, new_rows in current.items():
            old_rows = previous[name]
            yield {
                "sync_no": sync_no,
                "model_table": name,
                "n_inserted": len(new_rows.keys() - old_rows),
                "n_updated": sum(
                    new_rows[key] != old_rows[key] for key in new_rows.keys() & old_rows
                ),
                "n_deleted": len(old_rows.keys() - new_rows),
                "n_rows": len(new_rows),
            }


@brute_force
def ingest_on_arrival(data_dir):
    notified_ids = {
        notice["delivery_id"] for notice in read_rows(data_dir, "file_notices")
    }
    for file in _files(data_dir):
        if file.feed is None or file.id not in notified_ids:
            continue
        row = {"delivery_id": file.id, "feed": file.feed, "file_name": file.name}
        if file.fault:
            yield row | {"run_status": "fail", "n_rows": 0, "file_tms": None}
        else:
            rows = file.tables[_MAIN_TABLE_BY_FEED[file.feed][0]]
            yield row | {
                "run_status": "success",
                "n_rows": len(rows),
                "file_tms": file.timestamp,
            }


@brute_force
def stream_event_files(data_dir):
    model = ReferenceModel(_get_well_formed_files(data_dir, "events"))
    for e_uid, event in model.events.items():
        q_uids = sorted(model.attached[e_uid])
        counts = {
            "n_deliveries": len(model.carriers[e_uid]),
            "n_qualifiers": len(q_uids),
        }
        yield event | counts | {"q_uids": ",".join(q_uids)}


@brute_force
def stream_match_changes(data_dir):
    state_by_match = {}
    tracked_fields = ("period", "date", "winner")
    for file in _get_well_formed_files(data_dir, "results"):
        for row in file.tables["matches"] if file.fault is None else ():
            new_state = {
                f"old_{field}": row[f"match_{field}"] for field in tracked_fields
            }
            old_state = state_by_match.get(row["g_id"])
            if new_state != old_state:
                yield row | (old_state or dict.fromkeys(new_state)) | {
                    "change_kind": "update" if old_state else "insert"
                }
            state_by_match[row["g_id"]] = new_state


@brute_force
def process_landed_deliveries(data_dir):
    deliveries = defaultdict(lambda: defaultdict(dict))
    for table, feed in FEED_BY_TABLE.items():
        for row in read_rows(data_dir, f"landed_{table}"):
            deliveries[feed, row["delivery_id"]][table][row["row_no"]] = row
    loaded_keys = defaultdict(set)
    for (feed, delivery_id), rows_by_table in sorted(deliveries.items()):
        tables = {table: list(rows.values()) for table, rows in rows_by_table.items()}
        error, (main_table, key_column) = (
            find_validation_error(tables),
            _MAIN_TABLE_BY_FEED[feed],
        )
        keys = (
            set() if error else {row[key_column] for row in tables.get(main_table, [])}
        )
        yield {
            "feed": feed,
            "delivery_id": delivery_id,
            "run_status": "fail" if error else "success",
        } | {
            "fault": error,
            "n_rows": sum(map(len, tables.values())),
            "n_new": len(keys - loaded_keys[feed]),
            "n_resent": len(keys & loaded_keys[feed]),
        }
        loaded_keys[feed] |= keys


@brute_force
def replay_groups(data_dir):
    group_by_delivery, first_delivery_by_uid = {}, {}
    for row in select(
        data_dir,
        "SELECT delivery_id, 'e' || e_uid AS e, 'q' || q_uid AS q FROM landed_events",
    ):
        group = group_by_delivery.setdefault(row["delivery_id"], {row["delivery_id"]})
        for uid in filter(None, (row["e"], row["q"])):
            other_group = group_by_delivery[
                first_delivery_by_uid.setdefault(uid, row["delivery_id"])
            ]
            if other_group is not group:
                group |= other_group
                group_by_delivery |= dict.fromkeys(other_group, group)
    for delivery_id, group in group_by_delivery.items():
        replay_no = sum(other_id <= delivery_id for other_id in group)
        yield {
            "delivery_id": delivery_id,
            "group_id": min(group),
            "group_size": len(group),
            "replay_no": replay_no,
        }


@brute_force
def team_strength_ratings(data_dir):
    opponents_by_team = defaultdict(list)
    results = defaultdict(Counter)
    for row in select(
        data_dir, "SELECT season_id, t_id, opponent, match_result FROM team_results"
    ):
        opponents_by_team[row["season_id"], row["t_id"]].append(
            (row["season_id"], row["opponent"])
        )
        results[row["season_id"], row["t_id"]][row["match_result"]] += 1
    ratings = dict.fromkeys(opponents_by_team, 0.5)
    for _ in range(20):
        ratings = {
            team: (
                1
                + (results[team]["W"] - results[team]["L"]) / 2
                + sum(map(ratings.get, opponents))
            )
            / (2 + len(opponents))
            for team, opponents in opponents_by_team.items()
        }
    for team, opponents in opponents_by_team.items():
        counts = {
            "played": len(opponents),
            "won": results[team]["W"],
            "lost": results[team]["L"],
        }
        yield {"season_id": team[0], "t_id": team[1], "rating": ratings[team]} | counts


@brute_force
def pass_network_rank(data_dir):
    graph_by_team = defaultdict(dict)
    for edge in select(data_dir, "SELECT * FROM pass_links"):
        graph_by_team[edge["team_id"]].setdefault(edge["passer"], []).append(
            edge["receiver"]
        )
        graph_by_team[edge["team_id"]].setdefault(edge["receiver"], [])
    for team_id, graph in graph_by_team.items():
        scores = dict.fromkeys(graph, 1 / len(graph))
        for _ in range(20):
            contributions = Counter()
            for player, targets in graph.items():
                for target in targets or graph:
                    contributions[target] += scores[player] / len(targets or graph)
            scores = {
                player: 0.15 / len(graph) + 0.85 * contributions[player]
                for player in graph
            }
        yield from (
            {"team_id": team_id, "player_id": player, "score": score}
            for player, score in scores.items()
        )


@brute_force
def zone_threat_values(data_dir):
    def get_zone(x, y):
        on_pitch = x is not None and y is not None and 0 <= x <= 100 and 0 <= y <= 100
        return (min(9, int(x // 10)), min(4, int(y // 20))) if on_pitch else None

    actions = Counter()
    goals = Counter()
    moves = defaultdict(list)
    statement = """
        SELECT x, y, type_id, outcome, a.q_number AS end_x, b.q_number AS end_y FROM current_events e
        LEFT JOIN event_qualifiers a ON a.e_uid = e.e_uid AND a.qualifier_id = '3'
        LEFT JOIN event_qualifiers b ON b.e_uid = e.e_uid AND b.qualifier_id = '4'
        WHERE type_id IN ('1', '8', '9', '10')"""
    for row in select(data_dir, statement):
        if start_zone := get_zone(row["x"], row["y"]):
            actions[start_zone] += 1
            goals[start_zone] += row["type_id"] == "10"
            if (
                row["type_id"] == "1"
                and row["outcome"] == 1
                and (end_zone := get_zone(row["end_x"], row["end_y"]))
            ):
                moves[start_zone].append(end_zone)
    threat = {}
    for _ in range(10):
        threat = {
            zone: (
                goals[zone] + sum(threat.get(end_zone, 0) for end_zone in moves[zone])
            )
            / actions[zone]
            for zone in actions
        }
    for zone, value in threat.items():
        counts = {
            "n_actions": actions[zone],
            "n_moves": len(moves[zone]),
            "n_goals": goals[zone],
        }
        yield {"zone_x": zone[0], "zone_y": zone[1], "threat": value} | counts
