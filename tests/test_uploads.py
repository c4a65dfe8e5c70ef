"""Tests for raw upload decoding and match ID conflicts. All test data is synthetic."""

from __future__ import annotations

import codecs
from random import Random
from unittest.mock import patch

import pytest
from pitchlake.model.clashes import refuse_clashing_matches
from pitchlake.operators import components
from pitchlake.operators.first_claims import find_rejected_claimants
from pitchlake.schemas import model
from pitchlake.schemas.inputs import FEED_FILES, FEED_UPLOADS
from pitchlake.sources.task_files import decode_xml
from tests.support.rows import collect_tuples
from tests.support.samples import make_delivery_rows


def make_xml_declaration(encoding: str, padding: int = 1) -> str:
    return f"<?xml version='1.0'{' ' * padding}encoding = '{encoding}'?>"


@pytest.mark.parametrize(
    ("content", "name", "text"),
    [
        (None, "UTF-8", None),
        (b"", "UTF-8", ""),
        (b"<a>\xe9</a>", "UTF-8", None),
        (b'<!-- encoding="cp1251" -->\r\n', "UTF-8", '<!-- encoding="cp1251" -->\r\n'),
        (
            b'<?xml-model encoding="cp1251"?>',
            "UTF-8",
            '<?xml-model encoding="cp1251"?>',
        ),
        (
            codecs.BOM_UTF8 + make_xml_declaration("latin1").encode(),
            "UTF-8",
            make_xml_declaration("latin1"),
        ),
        (codecs.BOM_UTF16_BE + b"\x00<\xd8\x00", "UTF-16BE", None),
        (make_xml_declaration("windows-1252").encode() + b"\x81", "WINDOWS-1252", None),
        (make_xml_declaration("x-unheard-of").encode(), "X-UNHEARD-OF", None),
        (make_xml_declaration("unicode_escape").encode(), "UNICODE_ESCAPE", None),
    ],
)
def test_decoding_never_inserts_replacement_characters(content, name, text):
    assert decode_xml(content) == (name, text)


def test_long_conflict_chain_converges_to_sequential_result_in_few_iterations(spark):
    rng, session = Random(1), spark.newSession()
    claims_by_claimant = {
        i: {f"link {i}": "g", f"link {i + 1}": "h"} for i in range(200)
    }
    claims_by_claimant |= {
        i: {str(rng.randrange(12)): rng.choice("ghx") for _ in range(2)}
        for i in range(200, 600)
    }
    accepted_claims, expected = {}, []
    for claimant, claims in claims_by_claimant.items():
        if all(
            accepted_claims.get(item, variant) == variant
            for item, variant in claims.items()
        ):
            accepted_claims |= claims
        else:
            expected.append((claimant,))

    rows = [
        (claimant, *claim)
        for claimant, claims in claims_by_claimant.items()
        for claim in claims.items()
    ]
    with patch.object(
        components, "materialize", wraps=components.materialize
    ) as materialize_spy:
        rejected_df = find_rejected_claimants(
            session.createDataFrame(rows, "claimant long, item string, variant string")
        )
    assert collect_tuples(rejected_df, "*") == expected
    assert (
        sum(
            call.args[0].sparkSession is session
            for call in materialize_spy.call_args_list
        )
        <= 10
    )
