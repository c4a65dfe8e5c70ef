"""Bin packing of document pieces into as few training sequences as possible, with bounds on the optimality gap.

Pieces are hashed into partitions of bounded size, and each partition is packed with best-fit decreasing. A
partition that meets its lower bound is certified optimal and is final. The others are paired, and each pair
repacks the pieces of its partially filled sequences. This repeats while it saves a sequence or certifies a
partition. Packing uses only the lengths; the payloads are shuffled once.
"""

from __future__ import annotations

from functools import reduce
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.best_fit import best_fit_decreasing, bin_count_lower_bound
from pitchlake.operators.joins import broadcast_if_small, lookup
from pitchlake.session import materialize

CAPACITY = 2048
PIECES_PER_PARTITION = 20_000

_PACKED_SCHEMA = "item long, length long, part long, bin long, offset long, n_bins long, lower_bound long"

# Partitions are paired within groups of about this size, so that no single task has to list them all.
_PAIRING_RING_SIZE = 64


class PackingResult(NamedTuple):
    """The result of `pack_pieces`.

    `placed` has every piece with its `sequence_id` and `offset`. `certificates` has one row per partition, with
    its `n_tokens`, `n_sequences`, and a `lower_bound` on the number of sequences in any packing of its pieces.
    """

    placed: DataFrame
    certificates: DataFrame

    def with_certificates(self) -> DataFrame:
        """Return `placed` with each piece's partition (`part`) and that partition's `n_sequences` and `lower_bound`."""
        certificates = self.certificates.drop("n_tokens")
        placed_pieces = self.placed.drop(*certificates.columns).withColumn(
            "part", F.shiftright("sequence_id", 32)
        )
        return lookup(placed_pieces, certificates, part="part")


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    partition_pieces: int = PIECES_PER_PARTITION,
    rounds: int | None = None,
) -> PackingResult:
    """Pack rows by `length` into sequences that are contiguous from offset 0 and hold at most `capacity` tokens.

    Duplicate rows are separate pieces. Rows without a positive length get a null `sequence_id` and `offset`,
    and a length above `capacity` raises `ValueError`. Existing `sequence_id` and `offset` columns are
    overwritten and all others are preserved. Empty input produces an empty result. `rounds` limits the number
    of repacking rounds, which otherwise continue until there is no improvement.
    """
    item_id = F.monotonically_increasing_id().alias("item")
    items = materialize(
        pieces.select(
            item_id, F.col("length").cast("long"), F.struct("*").alias("piece")
        )
    )
    item_lengths = items.select("item", "length").where("length > 0")
    n_items, max_length = item_lengths.agg(F.count("*"), F.max("length")).first()
    if n_items and max_length > capacity:
        raise ValueError(f"a piece of {max_length} tokens does not fit into {capacity}")

    def pack_partition(key: tuple[pa.Scalar], partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("item")
        bins, offsets = best_fit_decreasing(partition["length"].to_numpy(), capacity)
        return _build_placement_table(
            partition, key[0].as_py(), bins, offsets, capacity
        )

    partitioned_items = item_lengths.withColumn(
        "part", F.pmod(F.xxhash64("item"), F.lit(1 + n_items // partition_pieces))
    )
    packed = materialize(
        partitioned_items.groupBy("part").applyInArrow(pack_partition, _PACKED_SCHEMA)
    )
    certified_dfs = []
    prev_counts = None
    for round_number in islice(count(), rounds):
        uncertified = packed.where("n_bins > lower_bound")
        partitions = uncertified.where("bin = 0 AND offset = 0")
        n_partitions, n_bins = partitions.agg(F.count("*"), F.sum("n_bins")).first()
        if n_partitions < 2 or (n_partitions, n_bins) == prev_counts:
            break
        prev_counts = n_partitions, n_bins
        certified_dfs.append(packed.where("n_bins = lower_bound"))
        pairs = uncertified.join(
            broadcast_if_small(
                _pair_partitions(partitions, n_partitions, round_number), n_partitions
            ),
            "part",
        ).groupBy("couple")
        packed = materialize(
            pairs.applyInArrow(
                lambda pair: _repack_partition_pair(pair, capacity), _PACKED_SCHEMA
            )
        )
    packed = reduce(DataFrame.unionByName, certified_dfs, packed)

    placements = packed.selectExpr(
        "item", "shiftleft(part, 32) + bin AS sequence_id", "offset"
    )
    payloads = items.select(
        "item", F.col("piece").dropFields("sequence_id", "offset").alias("piece")
    )
    agg_exprs = F.sum("length").alias("n_tokens"), F.max("n_bins").alias("n_sequences")
    return PackingResult(
        payloads.join(placements, "item", "left").select(
            "piece.*", "sequence_id", "offset"
        ),
        packed.groupBy("part").agg(
            *agg_exprs, F.max("lower_bound").alias("lower_bound")
        ),
    )


def assemble_sequences(
    placed_pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces with `doc_id` and `ids` columns into one row per `sequence_id`, dropping unplaced pieces.

    `ids` is padded to `capacity` tokens, so the column forms a token id matrix. `doc_ids` and `lengths` describe
    the pieces in each sequence.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))
    )
    sequences = (
        placed_pieces.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    return sequences.withColumn("ids", padded_ids).selectExpr(
        "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.length AS lengths"
    )


def _pair_partitions(
    partitions: DataFrame, n_partitions: int, round_number: int
) -> DataFrame:
    """Assign each partition a pair id (`couple`) shared with at most one other. The pairing varies by round."""
    partition_hash = F.xxhash64("part", F.lit(round_number))
    group_id = F.pmod(partition_hash, F.lit(1 + n_partitions // _PAIRING_RING_SIZE))
    index_in_group = (
        F.row_number().over(
            Window.partitionBy(group_id).orderBy(partition_hash, "part")
        )
        - 1
    )
    return partitions.select(
        "part",
        (F.shiftleft(group_id, 32) + F.shiftright(index_in_group, 1)).alias("couple"),
    )


def _repack_partition_pair(pair: pa.Table, capacity: int) -> pa.Table:
    """Repack two partitions' partially filled bins together, unless that needs more bins, then redistribute all bins.

    One partition gets the fullest bins and will usually be certified. The other carries the unused capacity into
    the next round. Each gets half of the pieces, so partitions do not grow.
    """
    pair = pair.sort_by("item")
    lengths, partition_ids, bins, offsets = (
        pair[name].to_numpy().copy() for name in ("length", "part", "bin", "offset")
    )
    bins = _to_dense_ids(partition_ids << 32 | bins)
    in_partial_bin = np.bincount(bins, lengths)[bins] < capacity
    new_bins, new_offsets = best_fit_decreasing(lengths[in_partial_bin], capacity)
    if len(np.unique(new_bins)) <= len(np.unique(bins[in_partial_bin])):
        bins[in_partial_bin], offsets[in_partial_bin] = (
            new_bins + bins.max() + 1,
            new_offsets,
        )

    target_partitions = np.unique(partition_ids)
    bins_by_fill_desc = np.argsort(-np.bincount(bins, lengths), kind="stable")
    piece_counts = np.bincount(bins)[bins_by_fill_desc]
    bin_to_target = np.empty_like(bins_by_fill_desc)
    bin_to_target[bins_by_fill_desc] = (
        (np.cumsum(piece_counts) - piece_counts) * len(target_partitions) // len(pair)
    )
    partition_masks = [
        (partition_id, bin_to_target[bins] == index)
        for index, partition_id in enumerate(target_partitions)
    ]
    return pa.concat_tables(
        _build_placement_table(
            pair.filter(mask), partition_id, bins[mask], offsets[mask], capacity
        )
        for partition_id, mask in partition_masks
    )


def _build_placement_table(
    partition: pa.Table,
    partition_id: int,
    bins: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
) -> pa.Table:
    """Build a table of a partition's placements, with its bin count and lower bound on every row."""
    bins = _to_dense_ids(bins)
    lengths = partition["length"].to_numpy()
    return pa.table(
        {
            "item": partition["item"],
            "length": lengths,
            "part": np.full_like(bins, partition_id),
            "bin": bins,
            "offset": offsets,
            "n_bins": np.full_like(bins, bins.max(initial=-1) + 1),
            "lower_bound": np.full_like(bins, bin_count_lower_bound(lengths, capacity)),
        }
    )


def _to_dense_ids(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]
