"""The event feed: games, their events, and each event's qualifiers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.feeds.feed import (
    FILE_COLUMNS,
    ROOT_TAG,
    Feed,
    holds,
    cast_columns,
    undated_root,
)
from pitchlake.functions.arrays import (
    flatten_path,
    flat_map,
    offsets,
    pad_empty_with_null,
)
from pitchlake.functions.conversions import null_if
from pitchlake.schemas.landing import GAME_FIELDS, LANDED_EVENTS
from pitchlake.schemas.table import names
from pitchlake.sources.xml_layout import Element, identity_mapping

# Sentinel value the feed sends as `last_modified` for events that were never modified.
NEVER_MODIFIED = "0000-00-00T00:00:00"

# XML layout: the elements and the mapping from their attributes to landing columns.
_QUALIFIER = Element(
    "Q",
    "qualifiers",
    {"id": "q_uid", "qualifier_id": "qualifier_id", "value": "q_value"},
)
_EVENT = Element(
    "Event",
    "events",
    {
        "id": "e_uid",
        "version": "event_version",
        "min": "event_min",
        "sec": "event_sec",
        "timestamp": "event_time",
        **identity_mapping(
            "event_id",
            "type_id",
            "x",
            "y",
            "outcome",
            "period_id",
            "team_id",
            "player_id",
        ),
        **identity_mapping("last_modified"),
    },
    (_QUALIFIER,),
)
_GAME = Element(
    "Game",
    "games",
    {"id": "g_uid", **identity_mapping(*names(GAME_FIELDS))},
    (_EVENT,),
    any_depth=True,
)
LAYOUT = Element(ROOT_TAG, "document", {"timestamp": "file_timestamp"}, (_GAME,))


def _flatten(documents: DataFrame) -> DataFrame:
    """Flatten documents to one row per qualifier, plus one row per event without qualifiers.

    Row offsets at each nesting level are prefix sums of sibling row counts, so rows are numbered
    without a shuffle. Event columns are cast once, before the qualifiers are exploded.
    """

    def count_rows_per_event(events: Column) -> Column:
        return F.transform(
            events,
            lambda event: F.greatest(F.array_size(event["qualifiers"]), F.lit(1)),
        )

    def count_rows_per_game(games: Column) -> Column:
        return F.transform(
            games,
            lambda game: F.aggregate(
                count_rows_per_event(game["events"]), F.lit(0), _add
            ),
        )

    def explode_with_offsets(
        items: Column, count_rows: Callable[[Column], Column]
    ) -> Column:
        return F.inline_outer(F.arrays_zip(items, offsets(count_rows(items))))

    games = F.filter("document.games", lambda game: game["events"].isNotNull())
    df = documents.withColumn(
        "n_sole_keys", _count_keys_if_consistent(F.col("document"))
    ).select(
        *(*FILE_COLUMNS, "n_sole_keys", "document.file_timestamp"),
        explode_with_offsets(games, count_rows_per_game).alias("game", "before_game"),
    )
    df = (
        df.selectExpr("* EXCEPT (game)", "game.*")
        .select(
            "*",
            explode_with_offsets(F.col("events"), count_rows_per_event).alias(
                "event", "before_event"
            ),
        )
        .selectExpr(
            "* EXCEPT (events, event)",
            f"event IS NOT NULL AS {holds(LANDED_EVENTS)}",
            "event.*",
        )
        .withColumn("last_modified", null_if("last_modified", NEVER_MODIFIED))
    )
    df = cast_columns(
        df, LANDED_EVENTS, ["file_timestamp", *_EVENT.attributes.values()]
    )

    first_row_no = F.expr("coalesce(before_game + before_event, 0) + 1")
    qualifiers = F.transform(
        pad_empty_with_null(F.col("qualifiers")),
        lambda qualifier, i: F.struct(qualifier, first_row_no + i),
    )
    df = df.select("*", F.inline(qualifiers).alias("qualifier", "row_no")).select(
        "*", "qualifier.*"
    )
    return cast_columns(df, LANDED_EVENTS, _QUALIFIER.attributes.values())


def _add(left: Column, right: Column) -> Column:
    return left + right


def _count_keys_if_consistent(document: Column) -> Column:
    """Return the distinct event count, or null if any event or qualifier id has conflicting contents.

    Conflicts are rare. Contents are only compared in files that contain duplicate ids.
    """

    def serialize_events(game: Column) -> Column:
        return F.transform(
            game["events"],
            lambda event: _serialize_element(
                game["g_uid"], event.dropFields("qualifiers")
            ),
        )

    def serialize_qualifiers(event: Column) -> Column:
        qualifiers_with_id = F.filter(
            event["qualifiers"], lambda qualifier: qualifier["q_uid"].isNotNull()
        )
        return F.transform(
            qualifiers_with_id,
            lambda qualifier: _serialize_element(event["e_uid"], qualifier),
        )

    def flat_map_events(func: Callable[[Column], Column]) -> Column:
        return flat_map(games, lambda game: flat_map(game["events"], func))

    games = document["games"]
    e_uids = flat_map(games, lambda game: game["events"]["e_uid"])
    q_uids = F.array_compact(
        flat_map_events(lambda event: event["qualifiers"]["q_uid"])
    )
    is_consistent = _has_consistent_contents(
        e_uids, flat_map(games, serialize_events)
    ) & _has_consistent_contents(q_uids, flat_map_events(serialize_qualifiers))
    return F.when(is_consistent, F.size(F.array_distinct(e_uids)))


def _serialize_element(parent_uid: Column, element: Column) -> Column:
    """Serialize an element and its parent id to JSON: `array_distinct` hashes strings but compares structs pairwise."""
    return F.to_json(F.struct(parent_uid.alias("parent"), element.alias("element")))


def _has_consistent_contents(uids: Column, contents: Column) -> Column:
    n_uids = F.size(F.array_distinct(uids))
    return (n_uids == F.size(uids)) | (n_uids == F.size(F.array_distinct(contents)))


EVENTS = Feed(
    "events", "events-*.xml", LAYOUT, (LANDED_EVENTS,), _flatten, undated_root
)


def record_counts(files: DataFrame) -> DataFrame:
    """Count the events in each well-formed file and the landing rows they produce."""
    events = flatten_path(F.col("document.games"), "events")
    event_rows = flat_map(
        events, lambda event: pad_empty_with_null(event["qualifiers"])
    )
    return EVENTS.counted(
        files,
        ("games", "events", "qualifiers"),
        n_events=F.size(events),
        n_event_rows=F.size(event_rows),
    )
