"""The merge steps that write the model's tables, and their dependency order."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pitchlake.model import dimensions, facts, history, orphans
from pitchlake.model.load import LoadContext, MergeFunction
from pitchlake.schemas import model
from pitchlake.schemas.landing import (
    LANDED_EVENTS,
    LANDED_MATCHES,
    LANDED_PLAYERS,
    LANDED_TEAMS,
    LandingTable,
)
from pitchlake.schemas.table import Table
from pitchlake.session import run_in_dependency_order


class _MergeStep(NamedTuple):
    """One table's merge. `builds_on` lists required upstream tables; `links_to` are only awaited if they are written."""

    run: MergeFunction
    fed_by: tuple[LandingTable, ...]
    builds_on: tuple[Table, ...] = ()
    links_to: tuple[Table, ...] = ()


# In topological order: parents are listed before their children.
_MERGE_STEPS = {
    model.COUNTRY: _MergeStep(dimensions.merge_countries, (LANDED_PLAYERS,)),
    model.COMPETITION: _MergeStep(dimensions.merge_competitions, (LANDED_MATCHES,)),
    model.TEAM: _MergeStep(
        dimensions.merge_teams, (LANDED_TEAMS, LANDED_PLAYERS), (model.COUNTRY,)
    ),
    model.PLAYER: _MergeStep(
        dimensions.merge_players, (LANDED_PLAYERS,), (model.COUNTRY,)
    ),
    model.PLAYER_TEAM: _MergeStep(
        dimensions.merge_memberships, (LANDED_PLAYERS,), (model.PLAYER, model.TEAM)
    ),
    model.MATCH: _MergeStep(
        dimensions.merge_matches,
        (LANDED_MATCHES, LANDED_TEAMS, LANDED_PLAYERS),
        (model.TEAM, model.COMPETITION),
    ),
    model.EVENT: _MergeStep(
        facts.merge_events,
        (LANDED_EVENTS,),
        links_to=(model.TEAM, model.PLAYER, model.MATCH),
    ),
    model.EVENT_EDITION: _MergeStep(facts.record_editions, (LANDED_EVENTS,)),
    model.QUALIFIER: _MergeStep(
        facts.merge_qualifiers, (LANDED_EVENTS,), (model.EVENT,)
    ),
    model.ORPHAN_LEDGER: _MergeStep(
        orphans.record_orphans, (LANDED_EVENTS,), (model.EVENT,)
    ),
    **{
        archive: _MergeStep(partial(history.archive_rows, table), (table,))
        for table, archive in model.ARCHIVE_TABLES.items()
    },
}
MERGED_TABLES = tuple(_MERGE_STEPS)


def build_merge(*tables: Table) -> MergeFunction:
    """Build a merge function that maintains only `tables` and their dependencies, for a partial copy of the model."""
    required = set(tables)
    for table, step in reversed(_MERGE_STEPS.items()):
        if table in required:
            required.update(step.builds_on)

    def merge(load: LoadContext) -> None:
        steps = {
            table: step
            for table, step in _MERGE_STEPS.items()
            if table in required and load.landed.keys() & step.fed_by
        }
        run_in_dependency_order(
            load.tables.spark,
            {table: partial(step.run, load) for table, step in steps.items()},
            after={
                table: step.builds_on + step.links_to for table, step in steps.items()
            },
        )

    return merge


merge_all = build_merge(*MERGED_TABLES)
