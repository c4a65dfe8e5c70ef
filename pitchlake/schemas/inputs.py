"""External input tables: archived files, queue and run logs, codes and a model export."""

from __future__ import annotations

from pitchlake.schemas.table import (
    BINARY,
    INTEGER,
    LONG,
    DECIMAL,
    STRING,
    TIMESTAMP_NTZ,
    Field,
    Table,
    make_fields,
)

# One row per delivery (a single file upload). `delivery_id` increases in arrival order.
FEED_FILES = Table(
    "feed_files",
    (
        Field("delivery_id", LONG),
        Field("file_name"),
        Field("arrived_at", TIMESTAMP_NTZ),
        Field("xml_text"),
    ),
)

# Deliveries as raw bytes. `load_no` identifies the load that ingests each one.
FEED_UPLOADS = Table(
    "feed_uploads",
    (
        Field("delivery_id", LONG),
        Field("file_name"),
        Field("arrived_at", TIMESTAMP_NTZ),
        Field("load_no", INTEGER),
        Field("content", BINARY),
    ),
)

# Upload notifications from the message queue. They may be duplicated, delayed or lost.
FILE_NOTICES = Table(
    "file_notices",
    (
        *make_fields(LONG, "notice_id", "delivery_id"),
        Field("file_path"),
        Field("sent_at", TIMESTAMP_NTZ),
    ),
)

# One row per status change of a load run.
RUN_LOG = Table(
    "run_log",
    (
        *make_fields(LONG, "entry_id", "audit_id", "delivery_id"),
        *make_fields(STRING, "run_status", "file_name", "error_text"),
        *make_fields(TIMESTAMP_NTZ, "logged_at", "file_tms"),
    ),
)

FEED_CODES = Table(
    "feed_codes",
    (
        Field("code_id", LONG),
        Field("code_type"),
        Field("source_id", INTEGER),
        *make_fields(STRING, "code_label", "code_note"),
    ),
)

# The next four tables are an export of an existing model.
STORED_KEYS = Table(
    "stored_keys",
    (Field("dim_key", LONG), *make_fields(STRING, "dim_name", "src_uid")),
    surrogate="dim_key",
)

STORED_EVENTS = Table(
    "stored_events",
    (
        *make_fields(
            LONG, "event_key", "type_key", "team_key", "player_key", "match_key"
        ),
        *make_fields(STRING, "e_uid", "event_id", "event_version", "period_id"),
        *make_fields(DECIMAL, "x", "y"),
        *make_fields(INTEGER, "outcome", "event_min", "event_sec"),
        *make_fields(TIMESTAMP_NTZ, "insert_tms", "update_tms"),
        *make_fields(LONG, "insert_audit_id", "update_audit_id"),
    ),
)

STORED_QUALIFIERS = Table(
    "stored_qualifiers",
    (
        *make_fields(LONG, "qualifier_key", "code_key", "event_key"),
        *make_fields(STRING, "q_uid", "qualifier_id", "q_value"),
        Field("insert_tms", TIMESTAMP_NTZ),
        Field("insert_audit_id", LONG),
    ),
)

STORED_LEDGER = Table(
    "orphan_ledger",
    make_fields(STRING, "pk_value", "ref_table", "ref_column", "raw_value"),
)
