"""Parse whole XML files against a declared layout."""

from __future__ import annotations

from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from pitchlake.functions.arrays import offsets
from pitchlake.session import configure_arrow_batch_size
from pitchlake.sources import xml_layout
from pitchlake.sources.task_files import map_files
from pitchlake.sources.xml_layout import (
    DEPTH_ATTRIBUTE,
    TEXT_ATTRIBUTE,
    Element,
    count_paths,
    build_simple_xml_pattern,
    rewrite_plain,
    build_unknown_tag_pattern,
)

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xml_layout)

# XML names cannot begin with '@' or '#', so these never collide with names in a file.
_CORRUPT_RECORD_COLUMN = "#corrupt"
_READER_OPTIONS = {
    "attributePrefix": "@",
    "valueTag": f"@{TEXT_ATTRIBUTE}",
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Wrapper elements of any name are flattened in the JVM up to this nesting depth.
MAX_WRAPPER_DEPTH = 6

# Patterns for a tag's attributes in a simple file, and for a comment or CDATA section containing tag-like text.
_ATTRIBUTES_PATTERN = r'(?:\s[^"/>]*+"[^"]*+")*+\s*+'
_TAG_IN_COMMENT_OR_CDATA_PATTERN = r"<!(?:--(?:[^<-]|-(?!-))*+|\[CDATA\[[^\]<]*+)<"


def build_xml_schema(element: Element, as_sent: bool = False) -> StructType:
    """Build the all-string schema of a layout, using its field names or, with `as_sent`, the source XML names."""
    attributes = dict(element.attributes)
    if element.has_text:
        attributes[TEXT_ATTRIBUTE] = "text"
    if element.any_depth:
        attributes[DEPTH_ATTRIBUTE] = "n_wrappers"
    return StructType(
        [
            StructField(f"@{xml_name}" if as_sent else field_name, StringType())
            for xml_name, field_name in attributes.items()
        ]
        + [
            StructField(
                child.tag if as_sent else child.name,
                ArrayType(build_xml_schema(child, as_sent)),
            )
            for child in element.children
        ]
    )


def read_documents(
    files_df: DataFrame,
    layout: Element,
    fields: Collection[str] = (),
    count_wrappers: bool = True,
) -> DataFrame:
    """Replace `xml_text` with the parsed struct `document`, which is null for a malformed file.

    A file is malformed if it is null, is not well-formed, or its root differs from the layout's. Spark
    does not prune XML schemas, so pass the required fields and child lists in `fields` if only some are used.
    `n_wrappers` is reliable only when `count_wrappers` is set.
    """
    read_layout = layout.pruned(fields) if fields else layout

    @F.arrow_udf("string")
    def normalize_xml(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map_files(
            lambda text: text and rewrite_plain(text, read_layout), batches, pa.string()
        )

    configure_arrow_batch_size(files_df.sparkSession)
    text = F.col("xml_text")
    # Simple files are passed to the UDF as null, so their content stays in the JVM.
    fallback_text = F.when(
        ~_is_simple_xml(text, layout), F.coalesce(F.try_validate_utf8(text), F.lit(""))
    )
    parsed = F.from_xml(
        F.when(text != "", text),
        build_xml_schema(read_layout, as_sent=True).add(
            _CORRUPT_RECORD_COLUMN, StringType()
        ),
        _READER_OPTIONS,
    ).cast(build_xml_schema(read_layout).add("corrupt", StringType()))
    document = F.col("document")
    return (
        files_df.withColumn(
            "xml_text",
            F.coalesce(
                normalize_xml(fallback_text),
                _flatten_wrappers(text, layout, count_wrappers),
            ),
        )
        .withColumn("document", _with_optimizer_barrier(parsed))
        .withColumn("document", F.when(document["corrupt"].isNull(), document))
        .drop("xml_text")
    )


def read_path_counts(files_df: DataFrame, root_tag: str) -> DataFrame:
    """Return one row per well-formed file and `field_path`, with its `n_occurrences`.

    A fixed schema cannot describe unknown paths, so every file is traversed in Python.
    """

    @F.arrow_udf("map<string,bigint>")
    def count_paths_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [count_paths(text, root_tag) for text in texts.to_pylist()],
            pa.map_(pa.string(), pa.int64()),
        )

    counts = F.explode(count_paths_udf(F.try_validate_utf8("xml_text"))).alias(
        "field_path", "n_occurrences"
    )
    return files_df.select("*", counts).drop("xml_text")


def _is_simple_xml(text: Column, layout: Element) -> Column:
    # XML forbids these two characters, but Spark's reader accepts them.
    has_valid_chars = (
        F.is_valid_utf8(text) & ~text.contains("\ufffe") & ~text.contains("\uffff")
    )
    without_wrappers, with_wrappers = (
        text.rlike(build_simple_xml_pattern(layout, max_depth))
        for max_depth in (0, MAX_WRAPPER_DEPTH)
    )
    return has_valid_chars & F.when(_can_unwrap(text, layout), with_wrappers).otherwise(
        without_wrappers
    )


def _can_unwrap(text: Column, layout: Element) -> Column:
    return (
        ~(text.contains("<!") & text.rlike(_TAG_IN_COMMENT_OR_CDATA_PATTERN))
        if layout.searched_tags()
        else F.lit(False)
    )


def _flatten_wrappers(text: Column, layout: Element, count_wrappers: bool) -> Column:
    """Replace wrapper start and end tags with empty elements, keeping their children in document order.

    Unknown leaf elements are preserved so that Spark's reader validates them.
    """
    unknown_tag = build_unknown_tag_pattern(layout)
    pattern = rf"(?=<)(?:(<{unknown_tag}{_ATTRIBUTES_PATTERN}>[^<]*+</[^>]*+>)|</?{unknown_tag}({_ATTRIBUTES_PATTERN})>)"
    flattened = F.regexp_replace(
        _add_wrapper_depths(text, layout) if count_wrappers else text,
        pattern,
        "$1<_$2/>",
    )
    return F.when(
        _can_unwrap(text, layout) & text.rlike(f"</{unknown_tag}"), flattened
    ).otherwise(text)


def _add_wrapper_depths(text: Column, layout: Element) -> Column:
    """Annotate each `any_depth` element with the number of unknown elements that enclose it."""
    unknown_tag = build_unknown_tag_pattern(layout)
    any_depth_tags = "|".join(sorted(layout.searched_tags()))
    segments = F.split(text, f"(?=</?{unknown_tag}{_ATTRIBUTES_PATTERN}>)")
    # Every segment after the first begins with a start tag (weight 3) or an end tag (weight 1).
    weights = F.transform(
        segments, lambda segment: F.when(segment.startswith("</"), 1).otherwise(3)
    )

    def annotate_depth(entry: Column, index: Column) -> Column:
        depth = entry["before"] + entry["step"] - 2 * index - 3
        replacement = F.format_string(f'$0 {DEPTH_ATTRIBUTE}="%d"', depth)
        annotated = F.regexp_replace(
            entry["stretch"], rf"<(?:{any_depth_tags})(?=[\s/>])", replacement
        )
        return F.when(depth > 0, annotated).otherwise(entry["stretch"])

    zipped = F.arrays_zip(
        segments.alias("stretch"),
        weights.alias("step"),
        offsets(weights).alias("before"),
    )
    return F.array_join(F.transform(zipped, annotate_depth), "")


def _with_optimizer_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that the optimizer cannot inline it into a filter."""
    return F.explode(F.array(expr))


def spread(files_df: DataFrame) -> DataFrame:
    """Repartition the files if there are fewer partitions than cores. Large inputs are not shuffled."""
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df.repartition(parallelism, "delivery_id")
        if files_df.rdd.getNumPartitions() < parallelism
        else files_df
    )
