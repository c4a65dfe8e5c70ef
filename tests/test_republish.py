"""Tests for republishing events as XML. The edge-case values are synthetic."""

from __future__ import annotations

from datetime import datetime
from xml.etree import ElementTree

from pitchlake.plans.republish import read_published_files, republish
from pitchlake.schemas.landing import LANDED_EVENTS
from tests.support.rows import make_df, collect_tuples
from tests.support.samples import landed


def read_published_xml(spark, output_dir) -> dict[str, ElementTree.Element]:
    files = collect_tuples(
        read_published_files(spark, str(output_dir)), "file_name", "content"
    )
    return {name: ElementTree.fromstring(content) for name, content in files}


def test_values_round_trip_through_elementtree(spark, tmp_path):
    values = [' <a b="c">&amp; ]]> \'\t\r\n\x85 é\U0001d538 ', "", None, "\x00\x0b￿"]
    timestamped_event = {"e_uid": "b", "event_time": datetime(2023, 3, 12, 2, 30, 0, 1)}
    rows = landed(
        1,
        {"e_uid": "a"},
        *(
            timestamped_event | {"q_uid": str(-n), "q_value": value}
            for n, value in enumerate(values)
        ),
    )
    assert republish(make_df(spark, LANDED_EVENTS, rows), str(tmp_path)) == 1

    ((first_event, second_event),) = read_published_xml(spark, tmp_path)[
        "events-no-match.xml"
    ]
    assert (first_event.attrib, second_event.attrib) == (
        {"id": "b", "timestamp": "2023-03-12T02:30:00.000001"},
        {"id": "a"},
    )
    assert [qualifier.get("value") for qualifier in first_event] == [
        *values[:3],
        "�" * 3,
    ]


def test_rerun_omits_files_for_matches_with_no_remaining_events(spark, tmp_path):
    match_uids = ["1", "a", "A", "", "../x", "no-match", "9" * 60, None]
    rows = landed(
        1,
        *(
            {"e_uid": str(i), "g_uid": match_uid}
            for i, match_uid in enumerate(match_uids)
        ),
    )
    republish(make_df(spark, LANDED_EVENTS, rows), str(tmp_path))
    initial_files = read_published_xml(spark, tmp_path)
    assert len({name.lower() for name in initial_files if len(name) <= 50}) == len(
        match_uids
    )

    republish(
        make_df(spark, LANDED_EVENTS, rows + landed(2, {"e_uid": "0", "g_uid": "a"})),
        str(tmp_path),
    )
    assert read_published_xml(spark, tmp_path).keys() == initial_files.keys() - {
        "events-1.xml"
    }
    assert (
        republish(make_df(spark, LANDED_EVENTS, []), str(tmp_path)),
        read_published_xml(spark, tmp_path),
    ) == (0, {})
