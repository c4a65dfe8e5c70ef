"""Write XML files with a declared layout. Spark expressions build the markup, and tasks only stream it to files."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.schemas.table import STRING, TIMESTAMP_NTZ, Field, Table
from pitchlake.sources.filesystem import Path
from pitchlake.sources.task_files import write_file_atomically
from pitchlake.sources.xml_layout import Element

XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>\n'

# Characters that XML 1.0 forbids, and the escapes needed for attribute values to round-trip.
_INVALID_XML_CHARS_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}


def start_tag(element: Element, table: Table, is_empty: bool = False) -> Column:
    """Build the element's start tag plus a newline. Attributes come from the columns of `table`; nulls are omitted."""
    fields = {field.name: field for field in table.fields}
    attributes = (
        F.concat(
            F.lit(f'{attribute}="'), _format_attribute_value(fields[column]), F.lit('"')
        )
        for attribute, column in element.attributes.items()
    )
    return F.concat(
        F.concat_ws(" ", F.lit(f"<{element.tag}"), *attributes),
        F.lit("/>\n" if is_empty else ">\n"),
    )


def end_tag(element: Element) -> Column:
    return F.lit(f"</{element.tag}>\n")


def write_files(
    fragments_df: DataFrame, order_by: Sequence[Column | str], output_dir: str
) -> DataFrame:
    """Lazily write the `markup` of each `file_name`, sorted by `order_by`, and return each file's `path` and `length`.

    Each file is streamed and appears atomically under its final name, so task retries are safe.
    """
    output_dir = Path(fragments_df.sparkSession, output_dir).qualified()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for file_name, file_rows in groupby(rows, itemgetter(0)):
            length = write_file_atomically(
                f"{output_dir}/{file_name}", map(itemgetter(1), file_rows)
            )
            yield pa.record_batch(
                {
                    "file_name": [file_name],
                    "path": [f"{output_dir}/{file_name}"],
                    "length": [length],
                }
            )

    sorted_df = fragments_df.repartition("file_name").sortWithinPartitions(
        "file_name", *order_by
    )
    encoded_df = sorted_df.select("file_name", F.col("markup").cast("binary"))
    return encoded_df.mapInArrow(
        write_partition, "file_name string, path string, length long"
    )


def _format_attribute_value(field: Field) -> Column:
    text = F.col(field.name).cast(STRING)
    if field.type == TIMESTAMP_NTZ:
        return F.replace(text, F.lit(" "), F.lit("T"))
    if field.type == STRING:
        text = F.regexp_replace(
            F.make_valid_utf8(text),
            _INVALID_XML_CHARS_PATTERN,
            "\N{REPLACEMENT CHARACTER}",
        )
        for character, escape in _ESCAPES.items():
            text = F.replace(text, F.lit(character), F.lit(escape))
    return text
