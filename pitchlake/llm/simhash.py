"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and pivot distance tables.

Fingerprints are deduplicated, then partitioned into shards that fit in one task, and each shard is searched
using its pivot table (`pivots.py`). Sharding misses no pairs: the bits are split into `max_distance + 1`
sections, so by the pigeonhole principle close fingerprints match on some section and land in the same shard.
Oversized shards are split again on the bits that may still differ. Each shard emits a spanning forest rather
than all of its pairs, and a connected components pass merges the forests.
"""

from __future__ import annotations

from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.columns import sanitize_text
from pitchlake.llm.pivots import label_connected_components
from pitchlake.llm.survivors import filter_kept_documents, text_hash
from pitchlake.operators.components import component_roots
from pitchlake.operators.joins import attach, broadcast_if_small
from pitchlake.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_SHARD_ROWS = 16_384

_SEED = 42
_VOTE_BLOCK_SIZE = 1 << 15

# A shard is keyed by the mask of the bits on which its pairs match, and by the hash bucket of those bits.
_SHARD_KEY = ["agreed", "slot"]


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash, with each bit set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than a shingle is treated as one
    shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, skip, None)
                for skip in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BLOCK_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BLOCK_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)), "little", signed=True)


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Apply `compute_fingerprint` to the full text of each row. Null is treated as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return fingerprints(sanitize_text(text).cast("binary"))


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = MAX_SHARD_ROWS,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `text_hash`, `fingerprint`, `component_id` and `kept` per row.

    Fingerprints within Hamming distance `max_distance` are connected. `component_id` is the smallest id in the
    connected component, and is null only if all of its ids are null. `kept` flags that row and its duplicate rows.
    Null, empty and blank texts have fingerprint zero and are clustered like any other. Other columns are ignored,
    empty input gives an empty result, and `shard_rows` limits the work per task without affecting the result.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed = materialize(
        documents.select("doc_id", text_hash().alias("text_hash"), fingerprint)
    )
    edges = build_fingerprint_edges(
        hashed.select("fingerprint"), max_distance, shard_rows
    )
    roots = component_roots(edges).withColumnRenamed("node", "fingerprint")
    clustered = attach(hashed, roots, ["fingerprint"]).withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_hash")
    representatives = clustered.groupBy("root").agg(F.min(sort_key).alias("keeper"))
    return attach(clustered, representatives, ["root"]).select(
        *hashed.columns,
        F.col("keeper.doc_id").alias("component_id"),
        (sort_key == F.col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicates` component, with all columns unchanged."""
    return filter_kept_documents(
        documents, find_near_duplicates(documents, shingle_words, max_distance)
    )


def build_fingerprint_edges(
    df: DataFrame, max_distance: int = MAX_DISTANCE, shard_rows: int = MAX_SHARD_ROWS
) -> DataFrame:
    """Return edges (`fingerprint`, `linked`) with the same connected components as all pairs within `max_distance`."""
    if max_distance < 0 or shard_rows < 1 << max_distance:
        raise ValueError(
            "max_distance must be between zero and the binary logarithm of shard_rows"
        )

    def build_spanning_forest(shard: pa.Table) -> pa.Table:
        nodes = np.sort(shard["fingerprint"].to_numpy())
        roots = nodes[label_connected_components(nodes.view(np.uint64), max_distance)]
        return pa.table(
            {"fingerprint": nodes[nodes != roots], "linked": roots[nodes != roots]}
        )

    shards = _assign_shards(
        df.select("fingerprint").dropna().distinct(), max_distance + 1, shard_rows
    )
    return shards.groupBy(*_SHARD_KEY).applyInArrow(
        build_spanning_forest, "fingerprint long, linked long"
    )


def _assign_shards(
    fingerprints: DataFrame, n_sections: int, shard_rows: int
) -> DataFrame:
    """Replicate fingerprints to shards, splitting those larger than `shard_rows` until no more can be split."""
    pending = materialize(fingerprints.withColumn("agreed", F.lit(0).cast("long")))
    rows_by_mask, completed = {0: pending.count()}, []
    while True:
        sharded = _split_shards(pending, rows_by_mask, n_sections, shard_rows)
        # Stop splitting once so few free bits remain that a single key cannot exceed `shard_rows`.
        can_split = 64 - F.bit_count("agreed") >= shard_rows.bit_length()
        oversized = materialize(
            sharded.groupBy(*_SHARD_KEY)
            .count()
            .where((F.col("count") > shard_rows) & can_split)
        )
        # Safe to collect: there is one row per mask, and the number of masks is bounded by the parameters alone.
        totals = oversized.groupBy("agreed").agg(F.sum("count"), F.count("*")).collect()
        if not totals:
            return reduce(DataFrame.unionByName, completed, sharded)
        rows_by_mask = {mask: n_rows for mask, n_rows, _ in totals}
        oversized = broadcast_if_small(
            oversized, sum(n_shards for *_, n_shards in totals)
        )
        completed.append(sharded.join(oversized, _SHARD_KEY, "left_anti"))
        pending = materialize(sharded.join(oversized, _SHARD_KEY, "left_semi"))


def _split_shards(
    df: DataFrame, rows_by_mask: dict[int, int], n_sections: int, shard_rows: int
) -> DataFrame:
    """Replicate each row once per section of its free bits, into shards averaging a quarter of `shard_rows`."""
    splits = [
        (mask, mask | section, 1 + 4 * count // shard_rows)
        for mask, count in rows_by_mask.items()
        for section in _build_section_masks(~mask, n_sections)
    ]
    split_table = pa.table(dict(zip(["agreed", "narrowed", "n_slots"], zip(*splits))))
    return df.join(
        F.broadcast(df.sparkSession.createDataFrame(split_table)), "agreed"
    ).selectExpr(
        "fingerprint",
        "narrowed AS agreed",
        "pmod(xxhash64(fingerprint & narrowed), n_slots) AS slot",
    )


def _build_section_masks(free_mask: int, n_sections: int) -> list[int]:
    """Distribute the set bits of `free_mask` round-robin across `n_sections` signed 64-bit masks."""
    bits = [
        1 << bit if bit < 63 else -(1 << bit)
        for bit in range(64)
        if free_mask >> bit & 1
    ]
    return [sum(bits[section::n_sections]) for section in range(n_sections)]
