"""Column expressions for file names, feed names and uids."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlake.schemas.model import EventForeignKey

FEED_NAMES = ("events", "results", "squads")


def base_name(path: Column) -> Column:
    """Return the part of the path after the last '/'."""
    return F.substring_index(path, "/", -1)


def matches_glob(file_name: Column, pattern: str) -> Column:
    """Return whether a file name matches a case-sensitive glob pattern. Only the `*` wildcard is supported."""
    return file_name.like(re.sub(r"[%_\\]", r"\\\g<0>", pattern).replace("*", "%"))


def infer_feed(file_name: Column) -> Column:
    """Infer the feed from a standard `<feed>-*.xml` file name, or return null."""
    prefix = F.substring_index(file_name, "-", 1)
    return F.when(prefix.isin(*FEED_NAMES) & file_name.endswith(".xml"), prefix)


def infer_feed_or_other(file_name: Column) -> Column:
    """Infer the feed for reporting, labelling unrecognized files as 'other'."""
    return F.coalesce(infer_feed(file_name), F.lit("other"))


def add_uid_prefix(foreign_key: EventForeignKey, column: str | None = None) -> Column:
    """Convert an unprefixed id from the events feed to a uid. Nulls are preserved."""
    return F.concat(F.lit(foreign_key.prefix), column or foreign_key.landed_column)


def strip_uid_prefix(uid: str) -> Column:
    """Remove the one-character prefix from a uid."""
    return F.substr(uid, F.lit(2))
