"""Weighted mixing of data sources, with a cap on the number of epochs per source.

Water-filling converts weights to target sizes: a source that would exceed the epoch cap is clamped, and the excess is
redistributed to the others by weight until none exceeds it. Each document is then repeated once per full epoch of its
source, and a seeded sample of whole documents covers the fractional epoch. Only sizes are shuffled, and no source has
to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.columns import sanitize_text
from pitchlake.operators.joins import attach, broadcast_if_small
from pitchlake.operators.timeline import Timeline, has_skewed_group, total
from pitchlake.session import materialize

# Each source is hashed into buckets of about this many documents, or the square root of its document count if larger.
DOCUMENTS_PER_BUCKET = 2_000

_ADDED_COLUMNS = ("size", "source_size", "target", "copies", "taken")


class MixResult(NamedTuple):
    """The result of `mix_sources`.

    `documents` has every input row with its number of `copies` in the mix. `sources` has each source's `weight`,
    `source_size` and `target`.
    """

    documents: DataFrame
    sources: DataFrame

    def repeated(self) -> DataFrame:
        """Return the mixed corpus, with each row repeated `copies` times and given a zero-based `epoch`."""
        sampled_documents = self.documents.where("copies > 0")
        return sampled_documents.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
        )


def word_count(column: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace in a text of any length. Null counts as 0."""
    return F.regexp_count(sanitize_text(column), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign the weights in `weight_cycle` round-robin to the sources, sorted by code point with nulls last."""
    sources = (
        documents.select("source")
        .distinct()
        .selectExpr("source", "source IS NULL AS is_null", "0 AS corpus")
    )
    ordered_sources = Timeline.of(
        sources,
        ["corpus"],
        ["is_null", "source"],
        has_skewed_group(sources, ["corpus"]),
    )
    cycle_index = (F.col("n_before") % len(weight_cycle)).cast("int")
    weight = F.get(F.lit([float(value) for value in weight_cycle]), cycle_index)
    return ordered_sources.look_back(n_before=total(F.lit(1))).rows.select(
        "source", weight.alias("weight")
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    lot_documents: int = DOCUMENTS_PER_BUCKET,
) -> MixResult:
    """Allocate `budget` times the total `size` of `documents` across sources by `weights` (`source`, `weight`).

    Adds `source_size`, `target`, `copies` and `taken` (`copies * size`) to every row, overwriting existing columns
    with those names and preserving the rest. Each source deviates from its target by at most half the size of one
    document, however large, and usually by far less. Sampling is determined by `seed`, `doc_id` and `size`.

    Duplicate rows are separate documents, null ids are sampled like any other, and null is a valid source. A null or
    negative size counts as 0. A source without a positive weight contributes nothing, and multiple weights for one
    source are summed. If every source is clamped, the mix falls short of the budget. Empty input produces an empty mix.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget must not be negative, and max_epochs must be positive"
        )
    items = materialize(
        documents.select(
            F.monotonically_increasing_id().alias("item"),
            "source",
            F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size"),
            F.xxhash64(F.lit(seed), "doc_id", "size").alias("draw"),
            F.struct("*").dropFields(*_ADDED_COLUMNS).alias("document"),
        )
    )
    source_sizes = items.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
    )
    source_weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(F.sum(F.col("weight").cast("double")).alias("weight"))
    )
    sources = materialize(
        attach(source_sizes, source_weights, ["source"]).fillna(0.0, ["weight"])
    )
    n_sources, corpus_size = sources.agg(F.count("*"), F.sum("source_size")).first()
    sources = sources.withColumn(
        "target", _water_fill_targets(sources, budget * (corpus_size or 0), max_epochs)
    )

    quotas = sources.selectExpr(
        *(
            "source",
            "source_size",
            "target",
            "coalesce(floor(try_divide(target, source_size)), 0) AS epochs",
        ),
        f"ceil(n_documents / greatest({lot_documents}, sqrt(n_documents))) AS n_lots",
    )
    bucketed_items = attach(
        items, broadcast_if_small(quotas, n_sources), ["source"]
    ).withColumn("lot", F.pmod("draw", "n_lots"))
    bucketed_items = attach(
        bucketed_items,
        broadcast_if_small(
            materialize(_find_boundary_buckets(bucketed_items)), n_sources
        ),
        ["source"],
    )

    boundary_items = bucketed_items.where("lot = split_lot").select(
        "source", "item", "draw", "size", "room"
    )
    selected_items = materialize(
        boundary_items.groupBy("source").applyInArrow(
            _select_from_bucket, "item long, is_picked boolean"
        )
    )
    flagged_items = bucketed_items.join(
        broadcast_if_small(selected_items, selected_items.count()), "item", "left"
    )
    with_copies = flagged_items.withColumn(
        "copies", F.expr("epochs + int((lot < split_lot OR is_picked) IS TRUE)")
    )
    return MixResult(
        with_copies.withColumn("taken", F.expr("copies * size")).select(
            "document.*", *_ADDED_COLUMNS
        ),
        sources,
    )


def _water_fill_targets(sources: DataFrame, budget: float, max_epochs: float) -> Column:
    """Compute each source's target by raising the level (target per unit of weight) until no new source is clamped."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    weighted_sources = sources.where(weight > 0)
    level = 0.0
    prev_n_clamped = None
    while True:
        is_clamped = weight * level >= cap
        agg_exprs = (
            F.count_if(is_clamped),
            F.sum(F.when(is_clamped, cap)),
            F.sum(F.when(~is_clamped, weight)),
        )
        n_clamped, clamped_size, unclamped_weight = weighted_sources.agg(
            *agg_exprs
        ).first()
        if n_clamped == prev_n_clamped or not unclamped_weight:
            return F.least(cap, weight * level)
        level = max(level, (budget - (clamped_size or 0)) / unclamped_weight)
        prev_n_clamped = n_clamped


def _find_boundary_buckets(bucketed_items: DataFrame) -> DataFrame:
    """Find the bucket where each source's fractional epoch ends, and the quota (`room`) left after earlier buckets."""
    buckets = bucketed_items.groupBy("source", "lot").agg(
        F.sum("size").alias("size"),
        F.max(F.expr("target - epochs * source_size")).alias("fraction"),
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("lot")
    ) - F.col("size")
    bucket_quotas = buckets.withColumn("room", F.col("fraction") - preceding_size)
    return bucket_quotas.where("room > 0 AND room <= size").selectExpr(
        "source", "lot AS split_lot", "room"
    )


def _select_from_bucket(lot: pa.Table) -> pa.Table:
    """Select documents from a bucket to fill the remaining quota.

    If the quota is more than half the bucket's size, choose the documents to exclude and return the complement.
    """
    lot = lot.sort_by([(name, "ascending") for name in ("draw", "size", "item")])
    sizes = lot["size"].to_numpy()
    quota = lot["room"][0].as_py()
    is_selected = (
        _first_fit(sizes, quota)
        if 2 * quota <= sizes.sum()
        else ~_first_fit(sizes, sizes.sum() - quota)
    )
    return pa.table({"item": lot["item"], "is_picked": is_selected}).filter(is_selected)


def _first_fit(sizes: np.ndarray, quota: float) -> np.ndarray:
    """Greedily select items that fit, in order, then add the smallest remaining one if that is closer to the quota."""
    is_selected = np.zeros(len(sizes), bool)
    for index, size in enumerate(sizes.tolist()):
        if size <= quota:
            is_selected[index], quota = True, quota - size
    unselected = np.flatnonzero(~is_selected)
    if len(unselected) and sizes[unselected].min() < 2 * quota:
        is_selected[unselected[sizes[unselected].argmin()]] = True
    return is_selected
