"""First-come, first-served conflict resolution, where each claimant's claims are accepted or rejected atomically."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.components import component_roots
from pitchlake.operators.joins import attach, lookup
from pitchlake.session import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_rejected_claimants(claims: DataFrame) -> DataFrame:
    """Given rows of `claimant`, `item` and `variant`, return the claimants rejected when processed in ascending order.

    A claimant is rejected if an earlier accepted claimant holds one of its items with a different variant. A rejection
    can unblock a later claimant, so outcomes depend on each other, but only within a connected component. Components
    are found in a logarithmic number of iterations, and each is then scanned once. Claimants with identical claims
    have the same outcome, so only the first of them is evaluated.
    """
    claim_sets = claims.groupBy("claimant").agg(
        F.sort_array(F.collect_set(F.struct("item", "variant"))).alias("wish")
    )
    claim_sets = materialize(
        claim_sets.withColumn("kind", F.sha2(F.to_json("wish"), 256))
    )
    first_claimants = claim_sets.groupBy("kind").agg(
        F.min("claimant").alias("claimant")
    )
    distinct_sets = claim_sets.join(
        first_claimants.select("claimant"), "claimant", "left_semi"
    )

    claimed_items = distinct_sets.select(
        "claimant", F.explode("wish.item").alias("item")
    )
    edges = attach(
        claimed_items,
        claimed_items.groupBy("item").agg(F.min("claimant").alias("earliest")),
        ["item"],
    )
    with_roots = lookup(
        distinct_sets,
        component_roots(edges.select("claimant", "earliest")),
        node="claimant",
    )
    partitioned = with_roots.withColumn(
        "root", F.coalesce("root", "claimant")
    ).repartition("root")
    rejected = partitioned.sortWithinPartitions("root", "claimant").mapInArrow(
        serve_in_order, "kind string"
    )
    return claim_sets.join(rejected, "kind", "left_semi").select("claimant")


def serve_in_order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the `kind` of each rejected row in a partition. Only one row's `wish` is converted to Python at a time."""
    current_root, granted = None, {}
    for batch in batches:
        is_rejected = []
        for root, arrow_claims in zip(
            batch["root"].to_pylist(), batch["wish"], strict=True
        ):
            current_root, granted, claims = (
                root,
                granted if root == current_root else {},
                arrow_claims.as_py(),
            )
            is_rejected.append(
                any(
                    granted.get(claim["item"], claim["variant"]) != claim["variant"]
                    for claim in claims
                )
            )
            if not is_rejected[-1]:
                granted.update((claim["item"], claim["variant"]) for claim in claims)
        yield batch.select(["kind"]).filter(pa.array(is_rejected, pa.bool_()))
