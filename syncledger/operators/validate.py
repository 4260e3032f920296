"""Request validation, duplicate keys inside bulk requests, and the state integrity audit.

Validation follows the API schema of each route and reports every problem, as sorted codes:
``json`` (body absent where needed, unparsable or of the wrong shape), ``route`` (unknown path
or malformed path id) and ``<camelField>:missing|type|enum|format|length|unknown``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncledger.functions.ids import is_entity_id, is_uuid, norm_uuid
from syncledger.functions.timefn import is_rfc3339
from syncledger.schema import (ACTIONS, CLIENT_ENTITY_STATUSES, GEOMETRY_TYPES, KEYS,
                               MAX_FAIL_REASON, REFERENCES, REQUIRED, RUN_STATUSES, STATE_TABLES)
from syncledger.session import few_or_all
from syncledger.sources.requests import (NO_BODY_ROUTES, UNKNOWN_ROUTE, parse_bodies,
                                         request_items, with_routes)

ROWS_PER_TASK = 500_000

# Field kinds of the API schema.
_SYNC_FIELDS = {"id": "uuid", "isFull": "bool", "startDate": "date", "dumpDate": "date",
                "endDate": "date", "status": "run_status", "layerId": "int", "totalFiles": "int",
                "geometryType": "geometry", "metadata": "object"}
_ENTITY_FIELDS = {"fileId": "uuid", "changesetId": "uuid", "status": "entity_status",
                  "action": "action", "failReason": "text"}
_FILE_FIELDS = {"fileId": "uuid", "syncId": "uuid", "totalEntities": "int", "startDate": "date",
                "endDate": "date", "status": "run_status"}

# route -> (fields, required fields, whether other fields are rejected)
ROUTE_SCHEMAS = {
    "POST /sync": ({**_SYNC_FIELDS, "baseSyncId": "uuid", "runNumber": "int"},
                   ("id", "startDate", "layerId", "isFull", "dumpDate", "geometryType"), False),
    "PATCH /sync/{id}": ({k: v for k, v in _SYNC_FIELDS.items() if k not in ("id", "isFull")}, (), True),
    "POST /sync/{id}/file": (_FILE_FIELDS, ("fileId", "startDate"), False),
    "POST /sync/{id}/file/_bulk": (_FILE_FIELDS, (), False),
    "PATCH /sync/{id}/file/{fileId}": ({"totalEntities": "int"}, ("totalEntities",), False),
    "POST /sync/{id}/rerun": ({"rerunId": "uuid", "startDate": "date", "shouldRerunNotSynced": "bool"},
                              ("rerunId", "startDate"), False),
    "POST /file/{id}/entity": ({"entityId": "entity_id", **_ENTITY_FIELDS},
                               ("entityId", "status", "action"), False),
    "POST /file/{id}/entity/_bulk": ({"entityId": "entity_id", **_ENTITY_FIELDS}, ("entityId",), False),
    "PATCH /file/{id}/entity/{entityId}": (_ENTITY_FIELDS, (), False),
    "PATCH /entity/_bulk": ({"entityId": "entity_id", **_ENTITY_FIELDS}, ("entityId", "fileId"), False),
    "POST /changeset": ({"changesetId": "uuid", "osmId": "int_or_null"}, ("changesetId",), False),
    "PATCH /changeset/{id}": ({"osmId": "int_or_null"}, (), False),
    "PATCH /changeset/{id}/entities": ({}, (), False),
}

# Path id formats per route: (first id, second id).
PATH_FORMATS = {
    "POST /sync": (None, None),
    "PATCH /sync/{id}": ("uuid", None),
    "POST /sync/{id}/file": ("uuid", None),
    "POST /sync/{id}/file/_bulk": ("uuid", None),
    "PATCH /sync/{id}/file/{fileId}": ("uuid", "uuid"),
    "POST /sync/{id}/rerun": ("uuid", None),
    "POST /file/{id}/entity": ("uuid", None),
    "POST /file/{id}/entity/_bulk": ("uuid", None),
    "PATCH /file/{id}/entity/{entityId}": ("uuid", "entity_id"),
    "PATCH /entity/_bulk": (None, None),
    "POST /changeset": (None, None),
    "PATCH /changeset/{id}": ("uuid", None),
    "PATCH /changeset/{id}/entities": ("uuid", None),
}

_ENUMS = {"run_status": RUN_STATUSES, "entity_status": CLIENT_ENTITY_STATUSES,
          "action": ACTIONS, "geometry": GEOMETRY_TYPES}


def _is_integer(t: Column) -> Column:
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(r"^DECIMAL\(\d+,0\)$")


def field_error(name: str, kind: str, required: bool) -> Column:
    """The first problem of one field of the item (as map ``obj``), as ``name:code``, or NULL."""
    obj = F.col("obj")
    present = F.coalesce(F.array_contains(F.map_keys(obj), name), F.lit(False))
    val = F.element_at(obj, F.lit(name))
    t = F.schema_of_variant(val)
    s = F.try_variant_get(val, "$", "string")
    if kind in ("int", "int_or_null"):
        type_ok = _is_integer(t) | (t == "VOID") if kind == "int_or_null" else _is_integer(t)
    elif kind == "bool":
        type_ok = t == "BOOLEAN"
    elif kind == "object":
        type_ok = t.startswith("OBJECT")
    else:
        type_ok = t == "STRING"
    code = F.when(~present, F.lit("missing") if required else F.lit(None)).when(~type_ok, "type")
    if kind in _ENUMS:
        code = code.when(~s.isin(*_ENUMS[kind]), "enum")
    elif kind == "uuid":
        code = code.when(~is_uuid(s), "format")
    elif kind == "entity_id":
        code = code.when(~is_entity_id(s), "format")
    elif kind == "date":
        code = code.when(~is_rfc3339(s), "format")
    elif kind == "text":
        code = code.when(F.char_length(s) > MAX_FAIL_REASON, "length")
    return F.when(code.isNotNull(), F.concat(F.lit(name + ":"), code))


def route_item_errors(route: str) -> Column:
    """Errors of one parsed item under the schema of ``route``; the item is in column ``obj``."""
    fields, required, closed = ROUTE_SCHEMAS[route]
    errs = [field_error(n, k, n in required) for n, k in fields.items()]
    arr = F.array_compact(F.array(*errs)) if errs else F.array().cast("array<string>")
    if closed:
        allowed = F.array(*[F.lit(n) for n in fields])
        unknown = F.transform(F.array_except(F.col("keys"), allowed), lambda k: F.concat(k, F.lit(":unknown")))
        arr = F.concat(arr, unknown)
    return arr


def item_errors(items: DataFrame) -> DataFrame:
    """``request_id, errs`` per item in one pass: the item is cast to a map once and only its
    route's checks apply."""
    ok = items.withColumn("obj", F.try_variant_get("item", "$", "map<string,variant>"))
    errs = F.lit(None).cast("array<string>")
    for route in ROUTE_SCHEMAS:
        errs = F.when(F.col("route") == route, route_item_errors(route)).otherwise(errs)
    errs = F.when(~F.col("parse_ok"), F.array(F.lit("json"))).otherwise(
        F.coalesce(errs, F.array().cast("array<string>")))
    return (ok.filter(F.col("parse_ok") | F.col("item_no").isNotNull())
            .select("request_id", errs.alias("errs")))


def _path_ok(fmt, raw: Column) -> Column:
    if fmt is None:
        return F.lit(True)
    return F.coalesce(is_uuid(raw) if fmt == "uuid" else is_entity_id(raw), F.lit(False))


def request_errors(log: DataFrame) -> DataFrame:
    """One row per distinct request with its route and the sorted list of schema errors."""
    items = request_items(log)
    per_item = (item_errors(items).groupBy("request_id")
                .agg(F.flatten(F.collect_list("errs")).alias("item_errs")))
    r = parse_bodies(with_routes(log))
    path_ok = F.lit(True)
    for route, (f1, f2) in PATH_FORMATS.items():
        path_ok = F.when(F.col("route") == route,
                         _path_ok(f1, F.col("raw_path_id")) & _path_ok(f2, F.col("raw_path_sub_id"))
                         ).otherwise(path_ok)
    route_err = F.when((F.col("route") == UNKNOWN_ROUTE) | ~path_ok, F.array(F.lit("route")))
    needs_body = (F.col("route") != UNKNOWN_ROUTE) & ~F.col("route").isin(*NO_BODY_ROUTES)
    json_err = F.when(needs_body & ~F.col("shape_ok"), F.array(F.lit("json")))
    out = r.join(per_item, "request_id", "left").withColumn(
        "errors", F.array_sort(F.array_distinct(F.concat(
            F.coalesce(route_err, F.array().cast("array<string>")),
            F.coalesce(json_err, F.array().cast("array<string>")),
            F.when(F.col("route") != UNKNOWN_ROUTE, F.coalesce("item_errs", F.array().cast("array<string>")))
            .otherwise(F.array().cast("array<string>"))))))
    return out.select("request_id", "seq", "route", (F.size("errors") == 0).alias("valid"), "errors")


def find_duplicate_request_keys(log: DataFrame) -> DataFrame:
    """Keys repeated inside one bulk body: file ids (lower-cased) or entity ids (exact)."""
    items = request_items(log).filter(F.col("parse_ok") & F.col("route").isin(
        "POST /sync/{id}/file/_bulk", "POST /file/{id}/entity/_bulk", "PATCH /entity/_bulk"))
    key = F.when(F.col("route") == "POST /sync/{id}/file/_bulk",
                 F.lower(F.try_variant_get("item", "$.fileId", "string"))
                 ).otherwise(F.try_variant_get("item", "$.entityId", "string"))
    return (items.withColumn("dup_key", key).filter(F.col("dup_key").isNotNull())
            .groupBy("request_id", "route", "dup_key").agg(F.count(F.lit(1)).cast("int").alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def row_key(name: str) -> Column:
    """The key of a state table's row as text, its parts joined by ``|``."""
    return F.concat_ws("|", *[F.coalesce(F.col(k), F.lit("")) for k in KEYS[name]])


def possible_repeats(rows: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` other rows may have too, and the rest, whose keys are surely their own.

    Only hashes of the keys are shuffled, and into more partitions the more rows there are, so that what a task holds
    does not grow with the table.
    """
    parts = rows.count() // ROWS_PER_TASK + 1
    hashed = rows.withColumn("key_hash", F.xxhash64(key))
    repeated = few_or_all(hashed.select("key_hash").repartition(parts, "key_hash").groupBy("key_hash").count().filter("count > 1").select("key_hash"))
    return tuple(hashed.join(repeated, "key_hash", how).drop("key_hash") for how in ("left_semi", "left_anti"))


def check_integrity(state) -> DataFrame:
    """Repeated keys, orphaned references and missing required values, one row per violation.

    ``key_value`` is the offending key (composite parts joined by ``|``); for a missing value it
    is the row's key. ``occurrences`` counts the rows involved.
    """
    out = []
    for name in STATE_TABLES:
        df = state.table(name)
        key = row_key(name)
        dup = (possible_repeats(df.select(*KEYS[name]), key)[0].groupBy(key.alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
               .filter(F.col("occurrences") > 1)
               .select(F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("check_name"),
                       "key_value", "occurrences"))
        out.append(dup)
        miss = [F.when(F.col(c).isNull(), F.lit(f"missing:{c}")) for c in REQUIRED[name]]
        m = (df.select(key.alias("key_value"), F.explode(F.array_compact(F.array(*miss))).alias("check_name"))
             .groupBy("check_name", "key_value").agg(F.count(F.lit(1)).alias("occurrences"))
             .select(F.lit(name).alias("table_name"), "check_name", "key_value", "occurrences"))
        out.append(m)
    for child, col, parent, pcol in REFERENCES:
        # Counted first, so that each id is looked up once however many rows refer to it.
        c = state.table(child).filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
        o = (c.join(state.table(parent).select(F.col(pcol).alias(col)), col, "left_anti").withColumnRenamed(col, "key_value")
             .select(F.lit(child).alias("table_name"), F.lit(f"orphan:{col}").alias("check_name"),
                     "key_value", "occurrences"))
        out.append(o)
    return reduce(DataFrame.unionByName, out)


# Per-route counts of requests, repeats, unparsable bodies and items.
API_REQUEST_SUMMARY_SQL = """
WITH d AS (SELECT request_id, any_value(method) AS method, any_value(path) AS path, any_value(body) AS body,
                  count(*) > 1 AS twice FROM api_requests GROUP BY 1),
r AS (SELECT *, CASE
  WHEN method = 'POST' AND regexp_matches(path, '^/sync$') THEN 'POST /sync'
  WHEN method = 'PATCH' AND regexp_matches(path, '^/sync/[^/]+$') THEN 'PATCH /sync/{id}'
  WHEN method = 'POST' AND regexp_matches(path, '^/sync/[^/]+/file$') THEN 'POST /sync/{id}/file'
  WHEN method = 'POST' AND regexp_matches(path, '^/sync/[^/]+/file/_bulk$') THEN 'POST /sync/{id}/file/_bulk'
  WHEN method = 'PATCH' AND regexp_matches(path, '^/sync/[^/]+/file/[^/]+$') THEN 'PATCH /sync/{id}/file/{fileId}'
  WHEN method = 'POST' AND regexp_matches(path, '^/sync/[^/]+/rerun$') THEN 'POST /sync/{id}/rerun'
  WHEN method = 'POST' AND regexp_matches(path, '^/file/[^/]+/entity$') THEN 'POST /file/{id}/entity'
  WHEN method = 'POST' AND regexp_matches(path, '^/file/[^/]+/entity/_bulk$') THEN 'POST /file/{id}/entity/_bulk'
  WHEN method = 'PATCH' AND regexp_matches(path, '^/file/[^/]+/entity/[^/]+$') THEN 'PATCH /file/{id}/entity/{entityId}'
  WHEN method = 'PATCH' AND regexp_matches(path, '^/entity/_bulk$') THEN 'PATCH /entity/_bulk'
  WHEN method = 'POST' AND regexp_matches(path, '^/changeset$') THEN 'POST /changeset'
  WHEN method = 'PATCH' AND regexp_matches(path, '^/changeset/[^/]+$') THEN 'PATCH /changeset/{id}'
  WHEN method = 'PATCH' AND regexp_matches(path, '^/changeset/[^/]+/entities$') THEN 'PATCH /changeset/{id}/entities'
  ELSE 'unknown' END AS route, try_cast(body AS JSON) AS j FROM d)
SELECT route, count(*) AS requests, count(*) FILTER (WHERE twice) AS logged_twice,
       count(*) FILTER (WHERE body IS NOT NULL AND j IS NULL) AS bad_json,
       sum(CASE WHEN json_type(j) = 'ARRAY' THEN json_array_length(j)
                WHEN json_type(j) = 'OBJECT' THEN 1 ELSE 0 END)::BIGINT AS items
FROM r GROUP BY 1
"""
