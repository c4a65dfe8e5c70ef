"""Build a trie of conversations to find shared prefixes and measure how much text deduplicating them would save.

Conversations are sorted by their turns and split into shards of bounded size, so each shard covers a contiguous range
of the trie and a common prefix can span many shards. Each shard builds and traverses a double-array trie. Only the
nodes on its first and last path can also appear in other shards; these boundary nodes are merged globally.
Turns are shuffled as a digest and a size rather than as text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.columns import sanitize_text
from pitchlake.llm.double_array import ABSENT, ROOT, DoubleArrayTrie
from pitchlake.llm.ragged import (
    iter_bounded_batches,
    from_binary,
    lengths_to_offsets,
    positions_in_rows,
)
from pitchlake.operators.joins import attach, broadcast_if_small, lookup
from pitchlake.session import materialize

TURNS_PER_SHARD = 200_000

# One encoded turn: the first 128 bits of the SHA-256 of its role and text, and the text size in bytes.
_TURN_DTYPE = np.dtype([("digest", "V16"), ("size", ">u4")])
TURN_BYTES = _TURN_DTYPE.itemsize

_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
_SHARD_NODES_SCHEMA = (
    "shard long, conv_id long, depth long, parent_conv_id long, text_bytes long, n_convs long, n_children long, "
    "n_leaves long, saved_bytes long, ends array<long>, prefix binary, parent_prefix binary, on_last_path boolean"
)


class PrefixTrie(NamedTuple):
    """A trie whose nodes are keyed by prefix length (`depth`) and the smallest `conv_id` that shares the prefix.

    `nodes` also has `parent_conv_id` (null for the root), the `text_bytes` of the last turn, `n_convs`, `n_children`,
    and the subtree totals `n_leaves` and `saved_bytes` (the size of the duplicated text). `endings` lists the
    conversations that end at a node in `ends`, as sorted arrays of bounded length, so a node has zero or more rows.
    """

    nodes: DataFrame
    endings: DataFrame


def build_conversation_paths(turns: DataFrame) -> DataFrame:
    """Encode each `conv_id` as a binary `path` with TURN_BYTES per input row, ordered by `turn`.

    A null `turn` sorts first, and ties are broken by role and then text. Duplicate rows count as separate turns.
    A null role or text is treated as empty, and the encoded size does not depend on the text length. Rows with a
    null `conv_id` are dropped, and other columns are ignored.
    """
    message_cols = sanitize_text("role").alias("role"), sanitize_text().alias("text")
    turns = turns.select(F.col("conv_id").cast("long"), "turn", *message_cols).where(
        "conv_id IS NOT NULL"
    )

    # Shuffle the text only where it is needed to break a tie.
    ties = materialize(turns.groupBy("conv_id", "turn").count().where("count > 1"))
    n_ties = ties.count()
    turns = (
        attach(turns, broadcast_if_small(ties, n_ties), ["conv_id", "turn"])
        if n_ties
        else turns
    )
    tie_break = "IF(count > 1, struct(role, text), NULL)" if n_ties else "0"

    digest = f"left(sha2(length(role) || ':' || role || text, 256), {2 * _TURN_DTYPE['digest'].itemsize})"
    entry = f"struct(turn, {tie_break}, unhex({digest} || lpad(hex(octet_length(text)), 8, '0')) AS record) AS entry"
    records = F.sort_array(F.collect_list("entry"))["record"]
    path = F.unhex(F.array_join(F.transform(records, lambda record: F.hex(record)), ""))
    return turns.selectExpr("conv_id", entry).groupBy("conv_id").agg(path.alias("path"))


def build_trie(paths: DataFrame, turns_per_shard: int = TURNS_PER_SHARD) -> PrefixTrie:
    """Build the trie from the output of `build_conversation_paths`. A null or empty path ends at the root.

    Empty input produces no nodes, not even a root. A conversation longer than `turns_per_shard` gets its own shard.
    """

    def build_partition_nodes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shards = iter_bounded_batches(batches, "path", turns_per_shard * TURN_BYTES)
        for shard_id, shard in enumerate(shards, TaskContext.get().partitionId() << 32):
            yield _build_shard_nodes(shard, shard_id)

    sorted_paths = paths.select(
        "conv_id", F.coalesce("path", F.lit(b"")).alias("path")
    ).orderBy("path", "conv_id")
    shard_nodes = materialize(
        sorted_paths.mapInArrow(build_partition_nodes, _SHARD_NODES_SCHEMA)
    )
    interior = shard_nodes.where("prefix IS NULL")
    boundary = shard_nodes.where("prefix IS NOT NULL")
    merged = materialize(_merge_shard_nodes(boundary))

    # Null and root prefixes are skewed join keys. AQE splits them if there are too many boundary nodes to broadcast.
    min_ids = broadcast_if_small(
        merged.selectExpr("prefix", "conv_id AS smallest"), merged.count()
    )
    node_cols = (
        "conv_id",
        "depth",
        "parent_conv_id",
        "text_bytes",
        *_SUM_COLUMNS,
        "parent_prefix",
    )
    nodes = lookup(
        interior.select(*node_cols).union(merged.select(*node_cols)),
        min_ids,
        prefix="parent_prefix",
    )
    endings = lookup(shard_nodes.where("size(ends) > 0"), min_ids, prefix="prefix")
    return PrefixTrie(
        nodes.withColumn(
            "parent_conv_id", F.coalesce("smallest", "parent_conv_id")
        ).drop("parent_prefix", "smallest"),
        endings.select(
            F.coalesce("smallest", "conv_id").alias("conv_id"), "depth", "ends"
        ),
    )


def _build_shard_nodes(shard: pa.RecordBatch, shard_id: int) -> pa.RecordBatch:
    """Build one shard's nodes with shard-local statistics. Boundary nodes get a `prefix` digest as a global key."""
    conv_ids = shard["conv_id"].to_numpy()
    turns, offsets = from_binary(shard["path"], _TURN_DTYPE)
    lengths = np.diff(offsets)
    codes = np.unique(turns["digest"], return_inverse=True)[1]
    trie = DoubleArrayTrie.of(codes, lengths)
    visited = trie.walk(codes, lengths)
    n_slots = len(trie.check)

    depths, text_bytes = np.zeros((2, n_slots), np.int64)
    depths[visited], text_bytes[visited] = positions_in_rows(lengths) + 1, turns["size"]
    n_convs = np.bincount(visited, minlength=n_slots)
    min_ids = np.full(n_slots, conv_ids.max())
    np.minimum.at(min_ids, visited, np.repeat(conv_ids, lengths))
    n_convs[ROOT], min_ids[ROOT] = len(conv_ids), conv_ids.min()
    n_children = np.bincount(trie.check[trie.check != ABSENT], minlength=n_slots)
    n_leaves, saved_bytes = trie.subtree_sums(
        np.stack([n_children == 0, (n_convs - 1) * text_bytes], 1), depths
    ).T

    prefixes = np.full(n_slots, None)
    for boundary_path in (slice(0, offsets[1]), slice(offsets[-2], None)):
        prefixes[[ROOT, *visited[boundary_path]]] = np.fromiter(
            _prefix_digests(turns[boundary_path]), object
        )
    last_nodes = np.where(lengths > 0, np.append(visited, ROOT)[offsets[1:] - 1], ROOT)

    nodes = np.flatnonzero(n_convs)
    parents = trie.check[nodes]
    is_root = nodes == ROOT
    n_ends = np.bincount(last_nodes, minlength=n_slots)[nodes]
    return pa.record_batch(
        {
            "shard": np.full(len(nodes), shard_id),
            "conv_id": min_ids[nodes],
            "depth": depths[nodes],
            "parent_conv_id": pa.array(min_ids[parents], mask=is_root),
            "text_bytes": text_bytes[nodes],
            "n_convs": n_convs[nodes],
            "n_children": n_children[nodes],
            "n_leaves": n_leaves[nodes],
            "saved_bytes": saved_bytes[nodes],
            "ends": pa.ListArray.from_arrays(
                lengths_to_offsets(n_ends), conv_ids[np.lexsort((conv_ids, last_nodes))]
            ),
            "prefix": pa.array(prefixes[nodes], pa.binary()),
            "parent_prefix": pa.array(prefixes[parents], pa.binary(), mask=is_root),
            "on_last_path": is_root | np.isin(nodes, visited[offsets[-2] :]),
        }
    )


def _prefix_digests(path: np.ndarray) -> Iterator[bytes]:
    digest = hashlib.sha256()
    yield digest.digest()
    for turn in path:
        digest.update(turn.tobytes())
        yield digest.digest()


def _merge_shard_nodes(boundary_nodes: DataFrame) -> DataFrame:
    """Merge the per-shard partial aggregates into one row per boundary node.

    A plain sum misses one duplicate of a node's text per additional shard, and overcounts the node as a leaf and as a
    child. The correction is propagated to its ancestors in the node's first shard, where it lies on the last path.
    """
    corrections = boundary_nodes.groupBy("prefix").agg(
        F.min("shard").alias("shard"),
        F.expr("count(1) - 1 AS n_further"),
        F.expr("count_if(n_children = 0) - int(max(n_children) = 0) AS false_leaves"),
    )
    bottom_up = Window.partitionBy("shard", "on_last_path").orderBy(F.desc("depth"))
    joined = boundary_nodes.join(corrections, ["prefix", "shard"], "left").fillna(
        0, ["n_further", "false_leaves"]
    )
    corrected = joined.withColumns(
        {
            "n_children": F.col("n_children")
            - F.lag("n_further", default=0).over(bottom_up),
            "n_leaves": F.col("n_leaves") - F.sum("false_leaves").over(bottom_up),
            "saved_bytes": F.col("saved_bytes")
            + F.sum(F.expr("n_further * text_bytes")).over(bottom_up),
        }
    )
    return corrected.groupBy("prefix", "parent_prefix", "depth", "text_bytes").agg(
        *(F.min(name).alias(name) for name in ("conv_id", "parent_conv_id")),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    )
