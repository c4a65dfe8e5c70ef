"""Apply deduplication decisions to the source documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.bloom import filter_with_bloom
from pitchlake.session import materialize


def text_hash() -> Column:
    """Return a hash of `text`, used to distinguish rows with the same or a null `doc_id`."""
    return F.xxhash64("text")


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of `documents` that are marked as kept in `decisions`.

    `decisions` has one row of `doc_id`, `text_hash` and `kept` per document row. Rows with the same id and text
    are deduplicated to one if any of them is kept. Only dropped or duplicated keys are looked up, so no text is
    shuffled while those are few, and hardly any unaffected text is shuffled while they fit in a Bloom filter.
    """
    per_key = decisions.groupBy("doc_id", "text_hash").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n")
    )
    affected_keys = materialize(per_key.where("NOT kept OR n > 1"))
    n_affected, n_duplicated = affected_keys.agg(
        F.count("*"), F.count_if("kept")
    ).first()

    def filter_by_keys(lookup: DataFrame, n_keys: int, how: str) -> DataFrame:
        keys = lookup.select("doc_id", "text_hash")
        return filter_with_bloom(
            documents, [F.col("doc_id"), text_hash()], keys, n_keys, how
        )

    unaffected = filter_by_keys(affected_keys, n_affected, "left_anti")
    if not n_duplicated:
        return unaffected
    duplicates = filter_by_keys(affected_keys.where("kept"), n_duplicated, "left_semi")
    return unaffected.union(duplicates.dropDuplicates(["doc_id", "text"]))
