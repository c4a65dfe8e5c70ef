"""Enforce that match ids are unique without their one-character prefix, since events reference only the unprefixed id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.names import strip_uid_prefix
from pitchlake.model.load import LoadContext
from pitchlake.operators.first_claims import find_rejected_claimants
from pitchlake.operators.joins import attach
from pitchlake.schemas.landing import LANDED_MATCHES
from pitchlake.schemas.model import MATCH, MATCH_CLASH
from pitchlake.session import materialize

ID_CONFLICT_FAULT = "clash"


def refuse_clashing_matches(load: LoadContext) -> DataFrame:
    """Record and return the deliveries rejected for a match id conflict.

    An id can conflict with another in the same delivery, a stored id or an id in an earlier delivery. A rejected
    delivery does not block later ones. Only ids with multiple prefix variants take part in conflict resolution.
    """
    tables = load.tables
    if LANDED_MATCHES in load.landed:
        incoming_ids = (
            load.landed[LANDED_MATCHES].select("delivery_id", "g_id").distinct()
        )
        claims = materialize(
            _get_contested_claims(incoming_ids, tables.read(MATCH)),
            tables.scratch_folder(),
        )
        rejected = _get_conflicting_deliveries(claims, _get_rejected_deliveries(claims))
        match_counts = incoming_ids.groupBy("delivery_id").agg(
            F.count("*").alias("n_matches")
        )
        tables.write(MATCH_CLASH, rejected.join(match_counts, "delivery_id"))
    message = "'the match id ' || example || ' differs from another only in its first character' AS message"
    return tables.written(MATCH_CLASH).selectExpr(
        "delivery_id", f"'{ID_CONFLICT_FAULT}' AS fault", message
    )


def _get_contested_claims(
    incoming_ids: DataFrame, stored_matches: DataFrame
) -> DataFrame:
    """Return one claim per delivery and unprefixed id with multiple variants. Stored ids have a null `delivery_id`."""
    ids = incoming_ids.union(
        stored_matches.selectExpr("NULL", "src_match_uid")
    ).withColumn("bare", strip_uid_prefix("g_id"))
    claims = ids.groupBy("bare", "delivery_id").agg(
        F.min("g_id").alias("g_id"), F.count("*").alias("n_spellings")
    )
    conflict_flags = claims.groupBy("bare").agg(
        F.expr("min(g_id) != max(g_id) OR max(n_spellings) > 1 AS is_contested")
    )
    return attach(claims, conflict_flags, ["bare"]).where("is_contested")


def _get_rejected_deliveries(claims: DataFrame) -> DataFrame:
    """Return the deliveries that conflict internally or with stored ids, plus those that lose to an earlier delivery."""
    incoming_claims = claims.where("delivery_id IS NOT NULL")
    always_rejected = materialize(
        _get_conflicting_deliveries(
            claims, refused=incoming_claims.select("delivery_id")
        ).select("delivery_id")
    )
    remaining_claims = incoming_claims.join(always_rejected, "delivery_id", "left_anti")
    return always_rejected.union(
        find_rejected_claimants(
            remaining_claims.selectExpr(
                "delivery_id claimant", "bare item", "g_id variant"
            )
        )
    )


def _get_conflicting_deliveries(claims: DataFrame, refused: DataFrame) -> DataFrame:
    """Return the deliveries that conflict when each unprefixed id is owned by its first claimant not in `refused`."""
    first_claim = F.min(F.struct("delivery_id", "g_id", "n_spellings")).alias("owner")
    owners = (
        claims.join(refused, "delivery_id", "left_anti")
        .groupBy("bare")
        .agg(first_claim)
    )
    conflicts_with_owner = "coalesce(owner.delivery_id < delivery_id, true) AND (owner.g_id != g_id OR owner.n_spellings > 1)"
    return (
        attach(claims.where("delivery_id IS NOT NULL"), owners, ["bare"])
        .where(f"n_spellings > 1 OR {conflicts_with_owner}")
        .groupBy("delivery_id")
        .agg(F.sum("n_spellings").alias("n_clashing"), F.min("g_id").alias("example"))
    )
