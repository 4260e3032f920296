"""Declared schemas, enumerations and id columns of the state tables and request logs.

The state is never inferred: every reader applies these schemas so that a file written by another
tool with wider or narrower types is cast to the declared ones.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, TSN = T.StringType(), T.TimestampType(), T.TimestampNTZType()
I, L, B = T.IntegerType(), T.LongType(), T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SYNC_RUNS = _struct(
    ("id", S), ("dump_date", TSN), ("start_date", TSN), ("end_date", TSN), ("status", S),
    ("layer_id", I), ("is_full", B), ("total_files", I), ("geometry_type", S),
    ("base_sync_id", S), ("run_number", I), ("metadata", S),
)
SYNC_FILES = _struct(
    ("file_id", S), ("sync_id", S), ("start_date", TSN), ("end_date", TSN), ("status", S),
    ("total_entities", L),
)
SYNC_ENTITIES = _struct(
    ("entity_id", S), ("file_id", S), ("changeset_id", S), ("status", S), ("action", S),
    ("fail_reason", S),
)
CHANGESETS = _struct(("changeset_id", S), ("osm_id", L))
ENTITY_HISTORY = _struct(
    ("sync_id", S), ("base_sync_id", S), ("entity_id", S), ("file_id", S), ("changeset_id", S),
    ("status", S), ("action", S), ("fail_reason", S),
)
CLOSURE_REQUESTS = _struct(("kind", S), ("id", S), ("ts", TS))
SYNC_STATUS_LOG = _struct(("sync_id", S), ("status", S), ("changed_at", TS))
CLOSURE_LOG = _struct(("batch_id", L), ("committed_at", TS), ("kind", S), ("id", S))
API_REQUESTS = _struct(
    ("request_id", S), ("seq", L), ("received_at", TS), ("method", S), ("path", S), ("body", S),
)

# The five tables that make up one state snapshot, in dependency order.
STATE_TABLES = ("sync_runs", "sync_files", "sync_entities", "changesets", "entity_history")

SCHEMAS = {
    "sync_runs": SYNC_RUNS,
    "sync_files": SYNC_FILES,
    "sync_entities": SYNC_ENTITIES,
    "changesets": CHANGESETS,
    "entity_history": ENTITY_HISTORY,
    "closure_requests": CLOSURE_REQUESTS,
    "api_requests": API_REQUESTS,
    "sync_status_log": SYNC_STATUS_LOG,
    "closure_log": CLOSURE_LOG,
}

# uuid-valued columns: compared case-insensitively, so they are trimmed and lower-cased on read.
# Entity ids are case-sensitive text and are never touched.
UUID_COLUMNS = {
    "sync_runs": ("id", "base_sync_id"),
    "sync_files": ("file_id", "sync_id"),
    "sync_entities": ("file_id", "changeset_id"),
    "changesets": ("changeset_id",),
    "entity_history": ("sync_id", "base_sync_id", "file_id", "changeset_id"),
}

# Primary keys of the state tables.
KEYS = {
    "sync_runs": ("id",),
    "sync_files": ("file_id",),
    "sync_entities": ("entity_id", "file_id"),
    "changesets": ("changeset_id",),
    "entity_history": ("sync_id", "entity_id", "file_id"),
}

# Columns that may never be NULL.
REQUIRED = {
    "sync_runs": ("id", "dump_date", "start_date", "status", "layer_id", "is_full",
                  "geometry_type", "run_number"),
    "sync_files": ("file_id", "sync_id", "start_date", "status"),
    "sync_entities": ("entity_id", "file_id", "status"),
    "changesets": ("changeset_id",),
    "entity_history": ("sync_id", "entity_id", "file_id", "status"),
}

# Foreign keys: (table, column) -> (parent table, parent key column).
REFERENCES = (
    ("sync_runs", "base_sync_id", "sync_runs", "id"),
    ("sync_files", "sync_id", "sync_runs", "id"),
    ("sync_entities", "file_id", "sync_files", "file_id"),
    ("sync_entities", "changeset_id", "changesets", "changeset_id"),
    ("entity_history", "sync_id", "sync_runs", "id"),
    ("entity_history", "base_sync_id", "sync_runs", "id"),
    ("entity_history", "file_id", "sync_files", "file_id"),
    ("entity_history", "changeset_id", "changesets", "changeset_id"),
)

# Enumerations.
RUN_STATUSES = ("inprogress", "completed", "failed")
ENTITY_STATUSES = ("inprogress", "completed", "failed", "not_synced", "inrerun")
CLIENT_ENTITY_STATUSES = ("inprogress", "not_synced", "completed", "failed")
ACTIONS = ("create", "modify", "delete")
GEOMETRY_TYPES = ("point", "linestring", "polygon")
CLOSURE_KINDS = ("changeset", "file", "sync")

# An entity counts towards its file's total once it is finished.
FINISHED_ENTITY_STATUSES = ("completed", "not_synced")

MAX_FAIL_REASON = 500
