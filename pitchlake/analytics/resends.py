"""Audit the effects of resent, late-arriving and overlapping deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.times import seconds_between
from pitchlake.model.keys import get_supplied_uids
from pitchlake.operators.bloom import KEYS_PER_BLOCK, split_by_bloom_filter
from pitchlake.operators.components import component_roots
from pitchlake.operators.joins import BROADCAST_ROWS, attach, lookup, match_large
from pitchlake.operators.rows import (
    get_versions_per_delivery,
    union_all,
    filter_not_null,
)
from pitchlake.operators.timeline import Timeline, has_skewed_group, previous_row, total
from pitchlake.schemas.landing import (
    EVENT_FIELDS,
    LANDED_EVENTS,
    LANDED_MATCHES,
    LANDED_PLAYERS,
    LANDED_TEAMS,
    MATCH_FIELDS,
    PERSON_FIELDS,
    LandedFrames,
)
from pitchlake.schemas.model import EVENT_FOREIGN_KEYS
from pitchlake.schemas.table import names
from pitchlake.session import materialize


def build_version_timeline(df: DataFrame, key: str) -> Timeline:
    """Build a timeline with one version per key and delivery, in delivery order."""
    is_skewed = has_skewed_group(filter_not_null(df, key), [key])
    return Timeline.of(
        get_versions_per_delivery(df, [key]), [key], ["delivery_id"], is_skewed
    )


def dimension_changes(landed: LandedFrames) -> DataFrame:
    """Count the new, changed and unchanged matches, teams and players in each delivery."""
    entities = {
        "match": (LANDED_MATCHES, names(MATCH_FIELDS)),
        "team": (LANDED_TEAMS, ["team_name"]),
        "player": (LANDED_PLAYERS, names(PERSON_FIELDS)),
    }
    comparisons = union_all(
        build_version_timeline(landed[table], table.entity.key)
        .look_back(before=previous_row(*fields))
        .rows.select(
            F.lit(entity).alias("entity"),
            "delivery_id",
            (F.struct(*fields) == F.col("before")).alias("same"),
        )
        for entity, (table, fields) in entities.items()
    )
    return comparisons.groupBy("entity", "delivery_id").agg(
        F.count_if(F.isnull("same")).alias("n_new"),
        F.count_if(~F.col("same")).alias("n_changed"),
        F.count_if("same").alias("n_unchanged"),
    )


def find_event_corrections(landed_events: DataFrame) -> DataFrame:
    """Diff each resent event against its previous version and return those that changed."""
    fields = sorted(names(EVENT_FIELDS))
    changed_fields_sql = ", ".join(
        f"IF({name} <=> before.{name}, NULL, '{name}')" for name in fields
    )
    resends = materialize(
        build_version_timeline(landed_events, "e_uid")
        .look_back(before=previous_row("delivery_id", *fields))
        .rows.where("before IS NOT NULL")
        .selectExpr(
            "e_uid",
            "delivery_id",
            "before.delivery_id AS previous_delivery",
            f"concat_ws(',', {changed_fields_sql}) AS changed_fields",
        )
    )
    return (
        resends.join(
            _diff_qualifiers(landed_events, resends), ["e_uid", "delivery_id"], "left"
        )
        .fillna(0, ["n_added", "n_dropped", "n_changed"])
        .where("changed_fields != '' OR n_added + n_dropped + n_changed > 0")
    )


def _diff_qualifiers(landed_events: DataFrame, resends: DataFrame) -> DataFrame:
    """Diff qualifiers individually to avoid collecting all of an event's qualifiers into one row."""
    # A version is the new side of at most one resend and the old side of at most one other.
    resends_by_version = (
        resends.selectExpr(
            "e_uid",
            "stack(2, delivery_id, delivery_id, previous_delivery, delivery_id) AS (edition, resend)",
        )
        .groupBy("e_uid", "edition")
        .agg(F.collect_list("resend").alias("resends"))
    )
    matched_qualifiers = match_large(
        filter_not_null(landed_events, "q_uid"),
        resends_by_version,
        e_uid="e_uid",
        edition="delivery_id",
    )
    exploded_df = matched_qualifiers.selectExpr(
        "*", "struct(qualifier_id, q_value) AS content", "explode(resends) AS resend"
    )
    version_pairs = exploded_df.groupBy("e_uid", "resend", "q_uid").agg(
        F.expr("max_by(content, IF(delivery_id = resend, row_no, NULL)) AS new"),
        F.expr("max_by(content, IF(delivery_id < resend, row_no, NULL)) AS old"),
    )
    return version_pairs.groupBy("e_uid", F.col("resend").alias("delivery_id")).agg(
        F.count_if(F.isnull("old")).alias("n_added"),
        F.count_if(F.isnull("new")).alias("n_dropped"),
        F.count_if(F.col("old") != F.col("new")).alias("n_changed"),
    )


def stale_overwrites(landed: LandedFrames) -> DataFrame:
    """Find events, matches and players whose current values come from a file older than one delivered earlier."""
    entities = {
        "event": LANDED_EVENTS,
        "match": LANDED_MATCHES,
        "player": LANDED_PLAYERS,
    }
    records = union_all(
        landed[table].selectExpr(
            f"'{entity}' AS entity",
            f"{table.entity.key} AS src_uid",
            "delivery_id",
            "row_no",
            "file_timestamp",
        )
        for entity, table in entities.items()
    )
    return (
        filter_not_null(records, "src_uid")
        .groupBy("src_uid", "entity")
        .agg(
            F.max(F.struct("delivery_id", "row_no", "file_timestamp")).alias("last"),
            F.max(F.struct("file_timestamp", "delivery_id")).alias("newest"),
        )
        .where("last.file_timestamp < newest.file_timestamp")
        .selectExpr(
            "entity",
            "src_uid",
            "last.delivery_id",
            "last.file_timestamp",
            "newest.file_timestamp AS newest_timestamp",
            "newest.delivery_id AS newest_delivery",
        )
    )


def find_late_arriving_dimensions(landed: LandedFrames) -> DataFrame:
    """Find teams, players and matches that events referenced before they were delivered, with the wait time.

    Late keys are identified from each uid's first reference. A Bloom filter of those keys then prunes the other
    references before the exact join, and events are deduplicated to one row per delivery, not one per qualifier.
    """
    stack_args = ", ".join(
        f"'{fk.dimension.name}', '{fk.prefix}' || {fk.landed_column}"
        for fk in EVENT_FOREIGN_KEYS
    )
    join_keys = ["dim_name", "src_uid"]
    is_early_reference = "(first_delivery IS NULL OR first_delivery > delivery_id)"

    def unpivot_foreign_keys(df: DataFrame, *id_columns: str) -> DataFrame:
        unpivoted_df = df.selectExpr(
            *id_columns,
            f"stack({len(EVENT_FOREIGN_KEYS)}, {stack_args}) AS (dim_name, src_uid)",
        )
        return filter_not_null(unpivoted_df, "src_uid")

    events = landed[LANDED_EVENTS]
    min_delivery_id = F.min("delivery_id").alias("delivery_id")
    key_combinations = events.groupBy(
        *(fk.landed_column for fk in EVENT_FOREIGN_KEYS)
    ).agg(min_delivery_id)
    first_references = (
        unpivot_foreign_keys(key_combinations, "delivery_id")
        .groupBy(*join_keys)
        .agg(min_delivery_id)
    )
    late_keys = materialize(
        first_references.join(get_supplied_uids(landed), join_keys, "left")
        .where(is_early_reference)
        .drop("delivery_id")
    )

    n_blocks = min(1 + late_keys.count() // KEYS_PER_BLOCK, BROADCAST_ROWS)
    references = unpivot_foreign_keys(events, "e_uid", "delivery_id", "landed_at")
    candidates, _ = split_by_bloom_filter(
        references,
        [F.col(name) for name in join_keys],
        late_keys.select(*join_keys),
        n_blocks,
    )
    return (
        attach(
            candidates.distinct(),
            late_keys.withColumn("is_late", F.lit(True)),
            join_keys,
        )
        .where(f"is_late AND {is_early_reference}")
        .groupBy("dim_name", "src_uid")
        .agg(
            F.count_distinct("e_uid").alias("n_events"),
            F.min("landed_at").alias("needed_at"),
            F.min("supplied_at").alias("supplied_at"),
        )
        .withColumn("wait_seconds", seconds_between("needed_at", "supplied_at"))
    )


def build_replay_groups(landed_events: DataFrame) -> DataFrame:
    """Group deliveries into connected components by shared event or qualifier, with each group's replay order.

    Each delivery of a uid is linked only to that uid's first delivery. This yields the same components
    as linking all pairs, with just one edge per delivery of the uid.
    """
    delivery_uids = filter_not_null(
        landed_events.selectExpr(
            "delivery_id", "explode(array('e' || e_uid, 'q' || q_uid)) AS uid"
        ),
        "uid",
    )
    shared_uids = (
        delivery_uids.groupBy("uid")
        .agg(F.min("delivery_id").alias("first"), F.max("delivery_id").alias("last"))
        .where("first < last")
    )
    edges = (
        match_large(delivery_uids, shared_uids, uid="uid")
        .where("first < delivery_id")
        .select("delivery_id", "first")
    )

    delivery_roots = lookup(
        landed_events.select("delivery_id").distinct(),
        component_roots(edges),
        node="delivery_id",
    )
    delivery_groups = materialize(
        delivery_roots.selectExpr(
            "delivery_id", "coalesce(root, delivery_id) AS group_id"
        )
    )
    timeline = Timeline.of(
        delivery_groups,
        ["group_id"],
        ["delivery_id"],
        has_skewed_group(delivery_groups, ["group_id"]),
    )
    group_sizes = delivery_groups.groupBy("group_id").agg(
        F.count("*").alias("group_size")
    )
    return attach(
        timeline.look_back(n_earlier=total(F.lit(1))).rows, group_sizes, ["group_id"]
    ).selectExpr("delivery_id", "group_id", "group_size", "n_earlier + 1 AS replay_no")
