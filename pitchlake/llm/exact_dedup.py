"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each input partition produces a run: its distinct digests in sorted order, each with its smallest document id.
Each round shuffles and merges groups of `fan_in` consecutive runs, as in a binomial reduction. The merged run
is partitioned into `fan_in` times as many digest ranges, so every level, including the root, has the same
parallelism as the leaves. A merge receives each digest at most `fan_in` times, regardless of how many
duplicates the text has.

To guard against collisions, the deduplication key combines the digest with the text's byte length and a
second, independent hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.columns import sanitize_text
from pitchlake.llm.survivors import filter_kept_documents, text_hash
from pitchlake.operators.bloom import filter_with_bloom
from pitchlake.session import materialize

FAN_IN = 8

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

_DEDUP_KEY = ["digest", "n_bytes", "witness"]

# Digests are range-partitioned by their first four bytes.
_PREFIXES, _LEAF_RANGES = 1 << 32, 64


class DigestCollisionError(Exception):
    """Raised when different texts have the same digest, length and secondary hash."""


def find_exact_duplicates(
    documents: DataFrame, fan_in: int = FAN_IN, compare_texts: bool = True
) -> DataFrame:
    """Return `doc_id`, `keep_id` (the id of the retained row), `group_size`, `kept` and `text_sha256` for each row.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as empty.
    Exactly one row per duplicate group is kept: the one with the smallest id (nulls last), even if that row
    is repeated. Other columns are ignored, and empty input produces an empty result.

    If `compare_texts` is set, duplicates are reread and compared byte by byte, and a collision raises
    `DigestCollisionError` instead of dropping a distinct text.
    """
    return _mark_duplicates(documents, fan_in, compare_texts).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, fan_in: int = FAN_IN, compare_texts: bool = True
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all columns unchanged."""
    return filter_kept_documents(
        documents, _mark_duplicates(documents, fan_in, compare_texts)
    )


def _mark_duplicates(
    documents: DataFrame, fan_in: int, compare_texts: bool
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("a merge needs at least two runs")
    digests = materialize(_compute_digests(documents))
    leaf_runs = _build_leaf_runs(digests)
    n_runs = 1 + (digests.agg(F.max("run")).first()[0] or 0)
    duplicate_groups = (
        _merge_to_root(leaf_runs, n_runs, fan_in)
        .where("group_size > 1")
        .select(*_DEDUP_KEY, "keeper", "group_size")
    )

    # Join to the leaf runs first so that `run` salts the join key, avoiding skew on heavily duplicated texts.
    groups_by_run = materialize(
        leaf_runs.select("run", *_DEDUP_KEY).join(duplicate_groups, _DEDUP_KEY)
    )
    marked_rows = digests.join(groups_by_run, ["run", *_DEDUP_KEY], "left").selectExpr(
        "doc_id",
        "text_hash",
        *_DEDUP_KEY,
        "IF(keeper IS NULL, doc_id, keeper.doc_id) AS keep_id",
        "coalesce(group_size, 1L) AS group_size",
        "coalesce(keeper.row = row, true) AS kept",
    )
    if compare_texts:
        _verify_duplicate_texts(documents, marked_rows.where("group_size > 1"))
    return marked_rows


def _normalize_whitespace() -> Column:
    return F.regexp_replace(sanitize_text(), _IRREGULAR_WHITESPACE_PATTERN, " ")


def _identity(text: str) -> list[Column]:
    key_cols = F.unhex(F.sha2(text, 256)), F.octet_length(text), F.xxhash64(text)
    return [column.alias(name) for column, name in zip(key_cols, _DEDUP_KEY)]


def _compute_digests(documents: DataFrame) -> DataFrame:
    texts = documents.select(
        "doc_id",
        text_hash().alias("text_hash"),
        _normalize_whitespace().alias("normalized"),
    )
    position_cols = F.spark_partition_id().cast("long").alias(
        "run"
    ), F.monotonically_increasing_id().alias("row")
    return texts.select("doc_id", "text_hash", *_identity("normalized"), *position_cols)


def _build_leaf_runs(digests: DataFrame) -> DataFrame:
    candidate = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "row")
    return digests.groupBy("run", *_DEDUP_KEY).agg(
        F.min(candidate).alias("keeper"), F.count("*").alias("group_size")
    )


def _merge_to_root(runs: DataFrame, n_runs: int, fan_in: int) -> DataFrame:
    n_ranges = _LEAF_RANGES
    while n_runs > 1:
        n_runs = -(-n_runs // fan_in)
        n_ranges = n_ranges * fan_in
        runs = _merge_round(runs, fan_in, n_ranges)
    return runs


def _merge_round(runs: DataFrame, fan_in: int, n_ranges: int) -> DataFrame:
    """Repartition sibling runs by digest range, then sort each partition and aggregate entries with the same key."""
    keyed_runs = runs.withColumns(
        {
            "run": F.expr(f"run DIV {fan_in}"),
            "range": F.expr(
                f"bigint(conv(hex(left(digest, 4)), 16, 10)) DIV {max(_PREFIXES // n_ranges, 1)}"
            ),
        }
    )
    merge_keys = ["run", "range", *_DEDUP_KEY]
    sorted_runs = keyed_runs.repartition("run", "range").sortWithinPartitions(
        *merge_keys
    )
    return sorted_runs.groupBy(*merge_keys).agg(
        F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
    )


def _verify_duplicate_texts(documents: DataFrame, duplicates: DataFrame) -> None:
    """Raise `DigestCollisionError` if different texts share a deduplication key.

    Identical texts are deduplicated map-side, so a large group is never shuffled to a single task in full.
    """
    ids = materialize(duplicates.select("doc_id"))
    texts = filter_with_bloom(
        documents.select("doc_id", "text"),
        [F.col("doc_id")],
        ids,
        ids.count(),
        "left_semi",
    )
    distinct_counts = (
        texts.select(_normalize_whitespace().alias("normalized"))
        .distinct()
        .groupBy(*_identity("normalized"))
        .count()
    )
    if (
        colliding_digest := distinct_counts.where("count > 1")
        .agg(F.min(F.hex("digest")))
        .first()[0]
    ):
        raise DigestCollisionError(
            f"different texts have the digest {colliding_digest.lower()}"
        )
