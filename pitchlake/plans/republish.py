"""Publish one consolidated event file per match, superseding all of its partial resends.

Each run writes a new version to a subfolder of the output folder and then replaces the `published_file` manifest
there. Readers go through the manifest, so they never see a partially written version or a stale file for a match that
no longer has events. Cleanup of earlier versions is left to the retention policy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.analytics.current import get_current_events
from pitchlake.feeds import EVENTS
from pitchlake.operators.rows import get_last_rows, union_all
from pitchlake.schemas.landing import LANDED_EVENTS
from pitchlake.schemas.model import PUBLISHED_FILE
from pitchlake.session import materialize
from pitchlake.sources.drop_folder import decoded_in_python, with_contents
from pitchlake.sources.filesystem import ManagedDirectory
from pitchlake.sources.warehouse import Warehouse
from pitchlake.sources.xml_writer import (
    XML_DECLARATION,
    end_tag,
    start_tag,
    write_files,
)

_ROOT_LAYOUT = EVENTS.layout
(_GAME,) = _ROOT_LAYOUT.children
(_EVENT,) = _GAME.children
(_QUALIFIER,) = _EVENT.children

_HEAD, _BODY, _TAIL = range(3)


def republish(landed_events: DataFrame, folder: str) -> int:
    """Write the current events and qualifiers under `folder` in the event feed format, and return the file count.

    Events without a match share one file. Events are sorted by time and then UID; qualifiers keep their source order.
    The game and root elements take their attributes from the match's last event. All values are preserved exactly,
    except that characters not allowed in XML are replaced with U+FFFD.
    """
    output = Warehouse(landed_events.sparkSession, folder)
    version_dir = ManagedDirectory(output.spark, f"{output.location}/editions")
    try:
        with output.transaction() as txn:
            events = get_current_events(landed_events).drop(
                *_QUALIFIER.attributes.values()
            )
            events = materialize(
                events.withColumn("file_name", _file_name()), txn.scratch_folder()
            )
            fragments = union_all(
                [
                    _build_file_envelopes(events),
                    _build_event_elements(events, landed_events),
                ]
            )
            sort_order = "section", F.asc_nulls_last("event_time"), "e_uid"
            txn.replace(
                PUBLISHED_FILE, write_files(fragments, sort_order, version_dir.path)
            )
    except Exception:
        version_dir.remove()
        raise
    return txn.n_written(PUBLISHED_FILE)


def read_published_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version under `folder` as deliveries. No event spans files, so delivery ID order is irrelevant."""
    manifest = Warehouse(spark, folder).snapshot().read(PUBLISHED_FILE)
    with_ids = manifest.withColumn(
        "delivery_id", F.shiftrightunsigned(F.xxhash64("path"), 2)
    )
    return decoded_in_python(with_contents(with_ids))


def _file_name() -> Column:
    """Build the output file name from the match ID, hashing IDs that may not be portable across file systems."""
    match_uid = F.col("g_uid")
    digest = F.concat(F.lit("x-"), F.left(F.sha2(match_uid, 256), F.lit(32)))
    stem = (
        F.when(match_uid.isNull(), "no-match")
        .when(match_uid.rlike(r"\A[0-9a-z]{1,32}\z"), match_uid)
        .otherwise(digest)
    )
    return F.concat(F.lit(f"{EVENTS.name}-"), stem, F.lit(".xml"))


def _build_file_envelopes(events: DataFrame) -> DataFrame:
    header = F.concat(
        F.lit(XML_DECLARATION),
        start_tag(_ROOT_LAYOUT, LANDED_EVENTS),
        start_tag(_GAME, LANDED_EVENTS),
    )
    header_and_footer = F.stack(
        F.lit(2),
        F.lit(_HEAD),
        header,
        F.lit(_TAIL),
        F.concat(end_tag(_GAME), end_tag(_ROOT_LAYOUT)),
    )
    return get_last_rows(events, ["file_name"]).select(
        "file_name", header_and_footer.alias("section", "markup")
    )


def _build_event_elements(events: DataFrame, landed_events: DataFrame) -> DataFrame:
    """Render each event as XML. Its qualifiers all come from one file, which bounds the size of `collect_list`."""
    tags = F.collect_list(
        F.struct(
            "row_no", start_tag(_QUALIFIER, LANDED_EVENTS, is_empty=True).alias("tag")
        )
    )
    grouped_by_event = get_last_rows(landed_events, ["q_uid"]).groupBy(
        "e_uid", "delivery_id"
    )
    qualifiers = grouped_by_event.agg(F.sort_array(tags)["tag"].alias("tags"))
    markup = F.concat_ws(
        "", start_tag(_EVENT, LANDED_EVENTS), "tags", end_tag(_EVENT)
    ).alias("markup")
    with_qualifiers = events.join(qualifiers, ["e_uid", "delivery_id"], "left")
    return with_qualifiers.select(
        "file_name", F.lit(_BODY).alias("section"), "event_time", "e_uid", markup
    )
