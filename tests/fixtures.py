"""Small hand-built snapshots for story tests. All ids and rows are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

from syncledger.schema import SCHEMAS, STATE_TABLES

T0 = datetime(2024, 1, 1)
NOW = datetime(2024, 6, 1, 12, 0)


def uid(prefix: int, n: int) -> str:
    """A made-up uuid whose first group encodes a kind and the rest a number."""
    return f"{prefix:08x}-0000-4000-8000-{n:012x}"


def ent(n: int) -> str:
    return "{" + uid(4, n) + "}"


def run(id_, status="inprogress", total=None, layer=1, geometry="polygon", full=False, base=None,
        run_number=0, metadata=None, dump=T0, start=T0, end=None):
    return (id_, dump, start, end, status, layer, full, total, geometry, base, run_number, metadata)


def file(id_, sync, status="inprogress", total=None, start=T0, end=None):
    return (id_, sync, start, end, status, total)


def entity(eid, fid, status="inprogress", changeset=None, action="create", reason=None):
    return (eid, fid, changeset, status, action, reason)


def write_state(spark, root: str, **tables) -> str:
    """Write the given rows (and empty tables for the rest) as a snapshot folder."""
    for name in STATE_TABLES + ("closure_requests", "api_requests"):
        rows = tables.get(name, [])
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def closure(kind: str, id_: str, minute: int = 0):
    return (kind, id_, datetime(2024, 5, 1, 0, minute))


def api(n, method, path, body):
    return (f"req-{n}", n, datetime(2024, 5, 1, 0, n), method, path, None if body is None else json.dumps(body))
