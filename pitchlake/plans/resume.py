"""Resume a load that another system left unfinished, based on that system's run log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.analytics.operations import get_delivery_states
from pitchlake.model.audit import FAIL, SUCCESS
from pitchlake.model.load import MergeFunction
from pitchlake.model.merge import merge_all
from pitchlake.operators.rows import union_all
from pitchlake.plans.process import process_deliveries
from pitchlake.schemas.landing import LandedFrames
from pitchlake.sources.warehouse import Warehouse

DONE = "done"
REFUSED = "refused"
RESUMED = "resumed"


def classify_deliveries(landed: LandedFrames, run_log: DataFrame) -> DataFrame:
    """Return the `handling` of each landed delivery. Stalled and never-started deliveries are marked `RESUMED`."""
    deliveries = union_all(
        df.select("delivery_id") for df in landed.values()
    ).distinct()
    state = F.col("delivery_state")
    handling = (
        F.when(state == SUCCESS, DONE).when(state == FAIL, REFUSED).otherwise(RESUMED)
    )
    return deliveries.join(get_delivery_states(run_log), "delivery_id", "left").select(
        "delivery_id", handling.alias("handling")
    )


def resume(
    warehouse: Warehouse,
    landed: LandedFrames,
    run_log: DataFrame,
    merge: MergeFunction = merge_all,
) -> int:
    """Load the unfinished deliveries, each with its own audit run, and return their count.

    Resumed deliveries never overwrite data from a later delivery. Idempotent: a second call is a no-op.
    """
    unfinished = classify_deliveries(landed, run_log).where(
        F.col("handling") == RESUMED
    )
    return process_deliveries(
        warehouse, landed, only=unfinished, check_faults=False, merge=merge
    )
