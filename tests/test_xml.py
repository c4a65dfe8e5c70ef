"""Tests for parsing well-formed and malformed XML. All test data is synthetic."""

from __future__ import annotations

import re
from random import Random
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from pitchlake.feeds import FEEDS, faults
from pitchlake.schemas.inputs import FEED_FILES
from pitchlake.session import materialize
from pitchlake.sources import xml
from pitchlake.sources.xml import read_documents
from pitchlake.sources.xml_layout import Element, build_simple_xml_pattern
from tests.support import samples
from tests.support.plain_feeds import parse_xml, read_file
from tests.support.rows import assert_same_rows, collect_dicts, make_df
from tests.support.tangled import random_files

LAYOUT = Element(
    "Feed",
    "document",
    children=(Element("Item", "items", {"id": "id"}, has_text=True, any_depth=True),),
)

# Maps each XML string to its expected items as (id, text, n_wrappers).
SIMPLE_XML_CASES = {
    "<Feed/>": [],
    '<?xml version="1.0" encoding="UTF-8"?>\n<!-- a - b -->\n<Feed>\n<!-- c -->\n<Item/>\n</Feed>\n': [
        (None,) * 3
    ],
    '<Feed other="1"><Item id="" more="a>b"> x </Item><Note a="1">n</Note><Note/></Feed>': [
        ("", " x ", None)
    ],
    "<Feed><Item>a &amp; <![CDATA[<b>]]></Item><Item></Item></Feed>": [
        (None, "a & <b>", None),
        (None,) * 3,
    ],
    "<Feed>" + '<Item id="1"/>' * 50_000 + "</Feed>": [("1", None, None)] * 50_000,
}
COMPLEX_XML_CASES = {
    '<Feed><A><B><Item id="1"/></B></A><Item id="2"/></Feed>': [
        ("1", None, "2"),
        ("2", None, None),
    ],
    '<Feed><Item id="1">a<Item id="2"/>b</Item></Feed>': [
        ("1", "a", None),
        ("2", None, "1"),
    ],
    '<Feed><item id="1"/><Item ID="2" _text="x" _depth="3"/></Feed>': [(None,) * 3],
    "<Feed><Item> </Item><Item>&#9;</Item></Feed>": [
        (None, " ", None),
        (None, "\t", None),
    ],
    "<Feed><Item><![CDATA[ ]]></Item><Item>a<!-- -->b</Item></Feed>": [
        (None, " ", None),
        (None, "a", None),
    ],
    '<Feed xmlns:n="urn:x"><n:Item/><Item n:id="1"/></Feed>': [(None,) * 3],
    "\ufeff<!DOCTYPE Feed [<!ENTITY e 'z'>]><Feed><Item id='a&#10;b'>&e;</Item></Feed><?x y?>": [
        ("a\nb", "z", None)
    ],
    "<Feed>"
    + "<W>" * 5000
    + "<Item/>"
    + "</W>" * 5000
    + "</Feed>": [(None, None, "5000")],
}
WRAPPED_XML = '<Feed><B x="/>"><C><Item>1</Item></C><C/></B><Item>2</Item><A ><Item>3</Item></A><Ab>.</Ab></Feed>'
MALFORMED = [
    *(
        None,
        "",
        " ",
        "<Feed>",
        "<Other/>",
        "<feed/>",
        "<Feed/><Feed/>",
        "<Feed/>x",
        ' <?xml version="1.0"?><Feed/>',
    ),
    *(
        '<Feed><Item id="1" id="2"/></Feed>',
        "<Feed><Item>&nbsp;</Item></Feed>",
        "<Feed><Item>\x01</Item></Feed>",
    ),
    *(
        '<Feed><Item id="a & b"/></Feed>',
        "<Feed><A></B></Feed>",
        "<Feed><!-- a -- b --></Feed>",
    ),
    '<!DOCTYPE Feed [<!ENTITY e SYSTEM "file:///etc/hostname">]><Feed><Item>&e;</Item></Feed>',
]


def make_xml_df(spark, xml_texts):
    return spark.createDataFrame([(text,) for text in xml_texts], "xml_text string")


def test_well_formed_xml_is_parsed_correctly(spark):
    expected = SIMPLE_XML_CASES | COMPLEX_XML_CASES
    documents = [
        row["document"]
        for row in collect_dicts(read_documents(make_xml_df(spark, expected), LAYOUT))
    ]
    assert [
        [tuple(item.values()) for item in doc["items"] or []] for doc in documents
    ] == list(expected.values())


def test_malformed_xml_returns_null_document(spark):
    assert collect_dicts(read_documents(make_xml_df(spark, MALFORMED), LAYOUT)) == [
        {"document": None}
    ] * len(MALFORMED)


def test_invalid_utf8_is_treated_as_malformed(spark):
    files_df = spark.sql(
        "SELECT '<Feed><Item>' || string(X'E9') || '</Item></Feed>' AS xml_text FROM range(1)"
    )
    assert collect_dicts(read_documents(files_df, LAYOUT)) == [{"document": None}]


def test_unwrapping_preserves_order_and_depth_without_python_fallback(
    spark, monkeypatch
):
    def parse_item_values(
        *xml_texts: str, field: str = "text"
    ) -> list[list[str] | None]:
        documents = [
            row["document"]
            for row in collect_dicts(
                read_documents(make_xml_df(spark, xml_texts), LAYOUT)
            )
        ]
        return [doc and [item[field] for item in doc["items"]] for doc in documents]

    cdata_xml = "<Feed><A><Item><![CDATA[</A>]]></Item></A></Feed>"
    misnested_xml = "<Feed><B><C><Item/></B></C></Feed>"
    assert parse_item_values(
        cdata_xml, misnested_xml, '<Feed><A x="1" x="2"><Item/></A></Feed>'
    ) == [["</A>"], None, None]
    monkeypatch.setattr(xml, "rewrite_plain", lambda *_: "")
    assert parse_item_values(WRAPPED_XML) == [["1", "2", "3"]]
    nested_xml = (
        "<Feed>"
        + "<Items><Item/>" * 6
        + "<Note>n</Note><!-- - -->"
        + "</Items><Item/>" * 6
        + "</Feed>"
    )
    assert parse_item_values(WRAPPED_XML, nested_xml, field="n_wrappers") == [
        ["2", None, "1"],
        [*"12345654321", None],
    ]


def test_only_complex_xml_needs_python_fallback(spark):
    flags_df = make_xml_df(spark, SIMPLE_XML_CASES | COMPLEX_XML_CASES).select(
        F.col("xml_text").rlike(build_simple_xml_pattern(LAYOUT)).alias("is_plain")
    )
    assert [row["is_plain"] for row in collect_dicts(flags_df)] == [True] * len(
        SIMPLE_XML_CASES
    ) + [False] * len(COMPLEX_XML_CASES)


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_document_is_parsed_once_and_not_copied_into_exploded_rows(spark, feed):
    files_df = materialize(
        make_df(
            spark,
            FEED_FILES,
            samples.make_delivery_rows((f"{feed.name}-1.xml", "<Feed/>")),
        )
    )
    plan = (
        feed.stage(files_df)
        .where("finding IS NULL")
        ._jdf.queryExecution()
        .sparkPlan()
        .toString()
    )
    assert plan.count("from_xml") == plan.count("ArrowEvalPython") == 1
    passthrough_columns = re.findall(r"Generate .*, \[(.*)\], (?:true|false), \[", plan)
    assert passthrough_columns
    assert not re.findall(
        r"(?:document|sections|games|\bevents|_extract_events)#",
        " ".join(passthrough_columns),
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_random_file_ingestion_matches_python_reference(spark, feed):
    files = random_files(1500, seed=7)
    expected = [
        delivery for delivery in map(read_file, files) if delivery.feed == feed.name
    ]
    assert {delivery.fault for delivery in expected} == {
        None,
        *(fault.label for fault in faults.FaultType),
    }

    staged_df = materialize(feed.stage(make_df(spark, FEED_FILES, files)))
    validation_rows = collect_dicts(faults.verdicts(feed.findings(staged_df)))
    assert {row["delivery_id"]: row["fault"] for row in validation_rows} == {
        delivery.id: delivery.fault for delivery in expected
    }

    loadable_ids = {delivery.id for delivery in expected if delivery.tables}
    for table, landed_df in feed.landed(staged_df).items():
        expected_rows = [
            row
            for delivery in expected
            for row in delivery.tables.get(table.name.removeprefix("landed_"), [])
        ]
        assert_same_rows(
            [
                row
                for row in collect_dicts(landed_df)
                if row["delivery_id"] in loadable_ids
            ],
            expected_rows,
        )


def corrupt_text(text: str, rng: Random) -> str:
    """Return the text with a few characters randomly inserted, deleted or replaced."""
    fuzz_tokens = [*"<>/&;\"'= \n\r\t:-_?!]aZ\x0b\x85\u2028\ufffe"]
    fuzz_tokens += ["<!--", "-->", "<![CDATA[", "]]>", "&lt;", "&#32;", "<a/>"]
    for _ in range(rng.randint(1, 2)):
        offset = rng.randrange(len(text))
        text = (
            text[:offset]
            + rng.choice(["", *fuzz_tokens])
            + text[offset + rng.choice([0, 0, 1, 2]) :]
        )
    return text


def test_fuzzed_xml_parsing_matches_elementtree(spark):
    def parse_expected_items(text: str) -> list[tuple] | None:
        try:
            root = parse_xml(text)
        except ElementTree.ParseError:
            return None
        return (
            [(item.get("id"), item.text) for item in root.iter("Item")]
            if root.tag == "Feed"
            else None
        )

    rng = Random(5)
    short_texts = [text for text in SIMPLE_XML_CASES if len(text) < 200]
    xml_texts = list(
        {corrupt_text(rng.choice(short_texts), rng): None for _ in range(40_000)}
    )
    xml_texts += sorted({corrupt_text(WRAPPED_XML, rng) for _ in range(15_000)})
    documents = [
        row["document"]
        for row in collect_dicts(read_documents(make_xml_df(spark, xml_texts), LAYOUT))
    ]
    parsed_items = [
        doc and [(item["id"], item["text"]) for item in doc["items"] or []]
        for doc in documents
    ]
    assert [
        (text, actual)
        for text, actual in zip(xml_texts, parsed_items, strict=True)
        if actual != parse_expected_items(text)
    ] == []
