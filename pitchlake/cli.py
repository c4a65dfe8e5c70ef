"""Load football XML feeds into a normalized model, and query it."""

from __future__ import annotations

import argparse
import csv
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitchlake.analytics.constraints import find_model_foreign_key_violations
from pitchlake.feeds import FEEDS, Feed
from pitchlake.functions.names import FEED_NAMES
from pitchlake.model.clashes import refuse_clashing_matches
from pitchlake.model.history import check_archive, read_active_archived_rows
from pitchlake.plans import (
    export,
    ingest,
    landing,
    maintenance,
    migrate,
    process,
    reconcile,
    resume,
    screen,
)
from pitchlake.plans.archive import archive_uploads
from pitchlake.plans.pull import COPIES, pull
from pitchlake.plans.release import release_quarantined
from pitchlake.plans.republish import republish
from pitchlake.plans.restore import restore
from pitchlake.plans.sync import sync_model
from pitchlake.plans.withdraw import withdraw
from pitchlake.queries import catalog
from pitchlake.schemas.inputs import (
    FEED_CODES,
    FEED_FILES,
    FEED_UPLOADS,
    FILE_NOTICES,
    RUN_LOG,
)
from pitchlake.schemas.landing import LANDED_EVENTS, LANDING_TABLES
from pitchlake.schemas.model import METADATA_TABLES, CODE, EVENT_DETAILS, MODEL_TABLES
from pitchlake.session import build_session
from pitchlake.sources.database import Database
from pitchlake.sources.dataset import read_landing_tables, read_table
from pitchlake.sources.warehouse import Warehouse
from pitchlake.streaming import live_totals, loads, match_changes, monitors
from pitchlake.streaming.runner import (
    KEEP_RUNNING,
    UNTIL_CAUGHT_UP,
    Trigger,
    read_stream,
)

ALL_TABLES = (
    *MODEL_TABLES,
    *METADATA_TABLES,
    *LANDING_TABLES,
    EVENT_DETAILS,
    *COPIES.values(),
    match_changes.MATCH_CHANGE,
    live_totals.MATCH_TOTALS,
    monitors.NOTICE_WINDOW,
    monitors.UNANSWERED_DELIVERY,
)

_OPTIONS = {
    "feed": {"choices": FEED_NAMES, "help": "handle this feed only"},
    "pattern": {"help": "the names of the feed's files, if not FEED-*.xml"},
    "root": {"metavar": "TAG", "help": "the root element of the files, if not Feed"},
    "refuse_clashes": {
        "action": "store_true",
        "help": "refuse files whose match ids clash without their prefix",
    },
    "tranches": {"type": int, "help": "commit this many times along the way"},
    "once": {
        "action": "store_true",
        "help": "stop when everything that has arrived is done",
    },
    "route": {
        "metavar": "NAME",
        "help": "the sender counts for itself; rank its deliveries after all earlier ones",
    },
    "from_export": {
        "metavar": "DATA_DIR",
        "help": "fill the new tables from this export of a model",
    },
}


class Commands:
    """CLI subcommands, one per method. Parameters with a default become options; the rest are positional."""

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def init(self, model: str, from_export: str | None = None) -> None:
        """Create the model's tables if they do not exist."""
        initial_data = (
            migrate.read_export(self._spark, from_export) if from_export else {}
        )
        migrate.create_model(self._at(model), initial_data)

    def set_codes(self, code_list: str, model: str) -> None:
        """Replace the event and qualifier codes with the Parquet table at CODE_LIST."""
        maintenance.replace_codes(
            self._at(model), self._spark.read.schema(FEED_CODES.ddl).parquet(code_list)
        )

    def ingest(
        self,
        folder: str,
        model: str,
        feed: str | None = None,
        pattern: str | None = None,
        root: str | None = None,
        refuse_clashes: bool = False,
    ) -> int:
        """Load new XML files under FOLDER."""
        if pattern and not feed:
            raise SystemExit("--pattern needs --feed")
        feeds = [
            selected_feed.configured(pattern, root)
            for selected_feed in _select_feeds(feed)
        ]
        collision_check = refuse_clashing_matches if refuse_clashes else None
        return ingest.ingest_folder(self._spark, folder, model, feeds, collision_check)

    def backfill(self, folder: str, model: str, tranches: int = 1) -> int:
        """Backfill XML files for all feeds, then resolve foreign keys to late-arriving dimensions."""
        return ingest.backfill_folder(self._spark, folder, model, tranches)

    def screen(self, folder: str, model: str) -> int:
        """Validate the files under FOLDER and quarantine invalid ones, without loading any data."""
        return screen.screen_folder(self._spark, folder, model)

    def land(self, folder: str, landing_area: str, feed: str | None = None) -> int:
        """Flatten new XML files under FOLDER into landing tables."""
        return landing.land_folder(
            self._spark, folder, landing_area, _select_feeds(feed)
        )

    def process(self, landing_area: str, model: str, route: str | None = None) -> int:
        """Merge landed deliveries into the model and purge them from the landing area."""
        return process.process_landing(self._at(landing_area), self._at(model), route)

    def resume(self, data_dir: str, model: str) -> int:
        """Load the landed deliveries in DATA_DIR that its run log shows as unfinished."""
        run_log = read_table(self._spark, data_dir, RUN_LOG)
        return resume.resume(
            self._at(model), read_landing_tables(self._spark, data_dir), run_log
        )

    def withdraw(self, delivery_ids: str, model: str) -> int:
        """Roll back the event deliveries in comma-separated DELIVERY_IDS and restore the rows they overwrote."""
        deliveries = self._spark.createDataFrame(
            [(int(delivery_id),) for delivery_id in delivery_ids.split(",")],
            "delivery_id long",
        )
        return withdraw(self._at(model), deliveries)

    def restore(self, model: str, as_of: str, target: str) -> None:
        """Restore the model to TARGET as of the ISO timestamp AS_OF (UTC unless a time zone is given)."""
        restore(self._at(model), datetime.fromisoformat(as_of), self._at(target))

    def release(self, limits: str, model: str) -> int:
        """Raise column length LIMITS, such as venue=400,symid=20, and retry deliveries quarantined as too long."""
        parsed_limits = (entry.partition("=") for entry in limits.split(","))
        return release_quarantined(
            self._at(model),
            {column: int(length) for column, _, length in parsed_limits},
        )

    def archive(self, uploads: str, location: str) -> int:
        """Decode new rows from the Parquet table of raw UPLOADS into the archived_files table."""
        return archive_uploads(
            self._at(location),
            self._spark.read.schema(FEED_UPLOADS.ddl).parquet(uploads),
        )

    def reconcile(self, model: str) -> int:
        """Resolve event foreign keys to late-arriving teams, players and matches."""
        return reconcile.reconcile(self._at(model))

    def export(self, landing_area: str, jdbc_url: str) -> DataFrame:
        """Append the landed rows to a relational database."""
        snapshot = self._at(landing_area).snapshot()
        landed = {table: snapshot.read(table) for table in LANDING_TABLES}
        return export.export_landed(landed, Database.configured(self._spark, jdbc_url))

    def sync(self, data_dir: str, jdbc_url: str) -> DataFrame:
        """Sync a relational database with the current rows of the landing tables in DATA_DIR."""
        return sync_model(
            read_landing_tables(self._spark, data_dir),
            Database.configured(self._spark, jdbc_url),
        )

    def pull(self, jdbc_url: str, location: str) -> int:
        """Refresh the replica at LOCATION of a relational database's events and qualifiers."""
        return pull(Database.configured(self._spark, jdbc_url), self._at(location))

    def republish(self, model: str, folder: str) -> int:
        """Write the model's loaded events to FOLDER as one XML file per match."""
        snapshot = self._at(model).snapshot()
        check_archive(snapshot, [LANDED_EVENTS])
        return republish(
            read_active_archived_rows(snapshot, [LANDED_EVENTS])[LANDED_EVENTS], folder
        )

    def publish(self, data_dir: str, model: str) -> None:
        """Rebuild the event details reporting table from the landed rows in DATA_DIR."""
        warehouse = self._at(model)
        export.publish_event_details(
            warehouse,
            read_landing_tables(self._spark, data_dir),
            warehouse.snapshot().read(CODE),
        )

    def compact(self, location: str) -> None:
        """Compact each table into a single part for faster reads."""
        maintenance.compact(self._at(location), ALL_TABLES)

    def check(self, model: str) -> DataFrame:
        """List the model's foreign key violations."""
        return find_model_foreign_key_violations(self._at(model).snapshot())

    def sql(self, location: str, statement: str) -> DataFrame:
        """Run a Spark SQL statement on the tables at LOCATION."""
        self._at(location).snapshot().register_views(ALL_TABLES)
        return self._spark.sql(statement)

    def query(self, name: str, data_dir: str) -> DataFrame:
        """Run a named query on the tables in DATA_DIR."""
        queries = catalog()
        if name not in queries:
            raise SystemExit(
                f"unknown query {name!r}; choose from {', '.join(sorted(queries))}"
            )
        return queries[name](self._spark, data_dir)

    def watch(self, folder: str, model: str, once: bool = False) -> StreamingQuery:
        """Load XML files as they arrive under FOLDER."""
        return loads.watch_folder(self._spark, folder, model, _select_trigger(once))

    def follow(
        self,
        notices: str,
        archive: str,
        model: str,
        once: bool = False,
        route: str | None = None,
    ) -> StreamingQuery:
        """Load files from ARCHIVE as their notifications arrive."""
        stream = read_stream(self._spark, notices, FILE_NOTICES)
        return loads.follow_notices(
            stream, archive, self._at(model), _select_trigger(once), route=route
        )

    def follow_folder(
        self, notices: str, folder: str, model: str, once: bool = False
    ) -> StreamingQuery:
        """Load XML files under FOLDER as their notifications arrive, without listing the directory."""
        stream = read_stream(self._spark, notices, FILE_NOTICES)
        return loads.follow_uploads(
            stream, folder, self._at(model), _select_trigger(once)
        )

    def stream_files(
        self,
        inbox: str,
        model: str,
        feed: str | None = None,
        once: bool = False,
        route: str | None = None,
    ) -> StreamingQuery:
        """Load deliveries from Parquet files as they arrive in INBOX."""
        stream = read_stream(self._spark, inbox, FEED_FILES)
        return loads.stream_files(
            stream, self._at(model), _select_feeds(feed), _select_trigger(once), route
        )

    def stream_landed(
        self, inbox: str, model: str, once: bool = False
    ) -> StreamingQuery:
        """Merge landed deliveries as they arrive in the four INBOX/<landing table> folders."""
        streams = {
            table: read_stream(self._spark, f"{inbox}/{table.name}", table)
            for table in LANDING_TABLES
        }
        return loads.stream_landed(
            streams, self._at(model), trigger=_select_trigger(once)
        )

    def match_changes(
        self, inbox: str, location: str, once: bool = False
    ) -> StreamingQuery:
        """Maintain a change feed of matches from the deliveries arriving in INBOX."""
        stream = read_stream(self._spark, inbox, FEED_FILES)
        return match_changes.stream_match_changes(
            stream, self._at(location), _select_trigger(once)
        )

    def live_totals(
        self, inbox: str, location: str, once: bool = False
    ) -> StreamingQuery:
        """Maintain running totals per match and team from the landed event rows arriving in INBOX."""
        stream = read_stream(self._spark, inbox, LANDED_EVENTS)
        return live_totals.stream_match_totals(
            stream, self._at(location), _select_trigger(once)
        )

    def count_notices(
        self, notices: str, location: str, once: bool = False
    ) -> StreamingQuery:
        """Maintain daily counts of notifications and uploads per feed."""
        stream = read_stream(self._spark, notices, FILE_NOTICES)
        return monitors.stream_notice_windows(
            stream, self._at(location), _select_trigger(once)
        )

    def flag_overdue(
        self, notices: str, run_log: str, location: str, once: bool = False
    ) -> StreamingQuery:
        """Maintain a table of files that were not loaded in time after their notification."""
        streams = read_stream(self._spark, notices, FILE_NOTICES), read_stream(
            self._spark, run_log, RUN_LOG
        )
        return monitors.stream_unanswered_deliveries(
            *streams, self._at(location), trigger=_select_trigger(once)
        )

    def _at(self, location: str) -> Warehouse:
        return Warehouse(self._spark, location)


def _select_feeds(name: str | None) -> list[Feed]:
    return [feed for feed in FEEDS if name in (None, feed.name)]


def _select_trigger(once: bool) -> Trigger:
    return UNTIL_CAUGHT_UP if once else KEEP_RUNNING


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pitchlake", description=__doc__)
    parser.add_argument(
        "--output",
        help="write a resulting table to this new Parquet folder instead of printing CSV",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, method in vars(Commands).items():
        if name.startswith("_"):
            continue
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=method.__doc__, description=method.__doc__
        )
        subparser.set_defaults(method=method)
        for parameter in list(inspect.signature(method).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, metavar=parameter.name.upper())
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag, default=parameter.default, **_OPTIONS[parameter.name]
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    session: Callable[[], SparkSession] = build_session,
) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    method = arguments.pop("method")
    output = arguments.pop("output")
    result = method(Commands(session()), **arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and output:
        result.write.parquet(output)
    elif isinstance(result, DataFrame):
        writer = csv.writer(sys.stdout, lineterminator="\n")
        writer.writerow(result.columns)
        writer.writerows(result.toLocalIterator())
    elif result is not None:
        print(f"{result} handled")
