"""Tests for event files with duplicate IDs. All test data is synthetic."""

from __future__ import annotations

from pitchlake.feeds import EVENTS, faults
from pitchlake.schemas.inputs import FEED_FILES
from pitchlake.session import materialize
from tests.support.rows import make_df, collect_tuples

_EVENT_XML = '<Event id="1" x="1.0"><Q id="5" value=""/></Event>'

# Each case is (XML following _EVENT_XML in its game, event count if known at parse time, expected file fault).
_SUBSEQUENT_EVENT_CASES = [
    (_EVENT_XML + '<Event id="2"/>', 2, None),
    ('<Event id="1" x="1.0"><Q id="6"/></Event>', 1, None),
    ('<Event id="2"><Q value="a"/><Q value="b"/></Event>', 2, None),
    ('<Event id="1" x="1.00"/>', None, None),
    ('<Event id="1" x="2.0"/>', None, "conflict"),
    ('<Event id="1" y="1.0"/>', None, "conflict"),
    ('<Event id="1" x="1.0"><Q id="5"/></Event>', None, "conflict"),
    ('<Event id="2"><Q id="5" value=""/></Event>', None, "conflict"),
    ('</Game><Game id="9">' + _EVENT_XML, None, "conflict"),
]


def test_only_files_with_differing_duplicates_need_conflict_detection(spark):
    xml_texts = [
        f'<Feed timestamp="2024-08-10T16:00:00"><Game>{_EVENT_XML}{extra_xml}</Game></Feed>'
        for extra_xml, *_ in _SUBSEQUENT_EVENT_CASES
    ]
    deliveries = [
        {"delivery_id": delivery_id, "file_name": "events-1.xml", "xml_text": text}
        for delivery_id, text in enumerate(xml_texts)
    ]
    staged_df = materialize(EVENTS.stage(make_df(spark, FEED_FILES, deliveries)))
    validation_df = materialize(faults.verdicts(EVENTS.findings(staged_df)))
    actual = collect_tuples(
        staged_df.where("row_no = 1").join(validation_df, "delivery_id"),
        "delivery_id",
        "n_sole_keys",
        "fault",
    )
    assert actual == [
        (delivery_id, n_events, fault)
        for delivery_id, (_, n_events, fault) in enumerate(_SUBSEQUENT_EVENT_CASES)
    ]
    assert collect_tuples(
        validation_df.where("fault IS NULL"), "delivery_id", "n_keys"
    ) == [(0, 2), (1, 1), (2, 2), (3, 1)]
