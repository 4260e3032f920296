"""The write-request log: routes, path ids and JSON bodies turned into typed request items.

Each log row is one HTTP write request. Bodies are parsed once into VARIANT values, so field
types survive (``"7"`` stays a string, ``7`` an integer). A bulk body yields one item per array
element; an object body one item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncledger.functions.ids import norm_uuid
from syncledger.functions.jsonfn import camel_to_snake, parse_json_strict
from syncledger.functions.timefn import parse_rfc3339

# The write routes: (method, route template, path pattern). Ids match any non-slash text; their
# format is checked by validation.
ROUTES = (
    ("POST", "POST /sync", r"^/sync$"),
    ("PATCH", "PATCH /sync/{id}", r"^/sync/([^/]+)$"),
    ("POST", "POST /sync/{id}/file", r"^/sync/([^/]+)/file$"),
    ("POST", "POST /sync/{id}/file/_bulk", r"^/sync/([^/]+)/file/_bulk$"),
    ("PATCH", "PATCH /sync/{id}/file/{fileId}", r"^/sync/([^/]+)/file/([^/]+)$"),
    ("POST", "POST /sync/{id}/rerun", r"^/sync/([^/]+)/rerun$"),
    ("POST", "POST /file/{id}/entity", r"^/file/([^/]+)/entity$"),
    ("POST", "POST /file/{id}/entity/_bulk", r"^/file/([^/]+)/entity/_bulk$"),
    ("PATCH", "PATCH /file/{id}/entity/{entityId}", r"^/file/([^/]+)/entity/([^/]+)$"),
    ("PATCH", "PATCH /entity/_bulk", r"^/entity/_bulk$"),
    ("POST", "POST /changeset", r"^/changeset$"),
    ("PATCH", "PATCH /changeset/{id}", r"^/changeset/([^/]+)$"),
    ("PATCH", "PATCH /changeset/{id}/entities", r"^/changeset/([^/]+)/entities$"),
)
UNKNOWN_ROUTE = "unknown"
BULK_ROUTES = ("POST /sync/{id}/file/_bulk", "POST /file/{id}/entity/_bulk", "PATCH /entity/_bulk")
NO_BODY_ROUTES = ("PATCH /changeset/{id}/entities",)
# Routes whose second path id is an entity id (case-sensitive) rather than a uuid.
ENTITY_SUB_ID_ROUTES = ("PATCH /file/{id}/entity/{entityId}",)

ITEM_COLUMNS = ("request_id", "seq", "route", "path_id", "path_sub_id", "item_no", "parse_ok", "set_fields")


def _route_expr(method: Column, path: Column):
    route = F.lit(UNKNOWN_ROUTE)
    first = F.lit(None).cast("string")
    second = F.lit(None).cast("string")
    for m, name, rx in reversed(ROUTES):
        hit = (method == m) & path.rlike(rx)
        route = F.when(hit, F.lit(name)).otherwise(route)
        if "(" in rx:
            first = F.when(hit, F.regexp_extract(path, rx, 1)).otherwise(first)
        if rx.count("(") > 1:
            second = F.when(hit, F.regexp_extract(path, rx, 2)).otherwise(second)
    return route, first, second


def with_routes(log: DataFrame) -> DataFrame:
    """One row per distinct request with its route template and raw path ids."""
    route, first, second = _route_expr(F.upper(F.col("method")), F.col("path"))
    return log.dropDuplicates(["request_id"]).withColumns(
        {"route": route, "raw_path_id": first, "raw_path_sub_id": second})


def on_route(log: DataFrame, route: str) -> DataFrame:
    """The log rows of one route as they are, so that a job for it shuffles and parses no other bodies."""
    return log.filter(_route_expr(F.upper(F.col("method")), F.col("path"))[0] == route)


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Adds the parsed body (``body_v``), its shape and whether the shape suits the route."""
    v = parse_json_strict("body")
    is_arr = F.try_variant_get(v, "$", "array<variant>").isNotNull()
    is_obj = F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
    shape = F.when(is_arr, "array").when(is_obj, "object")
    route = F.col("route")
    expected_ok = (F.when(route == UNKNOWN_ROUTE, shape.isNotNull())
                   .when(route.isin(*BULK_ROUTES), shape == "array")
                   .otherwise(shape == "object"))
    return requests.withColumns({
        "body_v": v,
        "bad_json": F.col("body").isNotNull() & v.isNull(),
        "shape": shape,
        "shape_ok": F.coalesce(expected_ok, F.lit(False)),
    })


def request_items(log: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Typed request items: one per array element, one per object body, one failed row otherwise.

    Columns: request_id, seq, received_at, route, path_id, path_sub_id, item_no, parse_ok,
    set_fields, keys (camelCase keys sent) and item (the item as a VARIANT). With ``keep_empty``
    an empty array gives one row without an item.
    """
    r = parse_bodies(with_routes(log))
    items = (F.when(F.col("shape_ok") & (F.col("shape") == "array"),
                    F.try_variant_get("body_v", "$", "array<variant>"))
             .when(F.col("shape_ok"), F.array(F.col("body_v")))
             .otherwise(F.array(F.lit(None).cast("variant"))))
    x = r.select("*", (F.posexplode_outer if keep_empty else F.posexplode)(items).alias("pos", "item"))
    obj = F.try_variant_get("item", "$", "map<string,variant>")
    keys = F.array_sort(F.map_keys(obj))
    ok = F.col("shape_ok") & obj.isNotNull()
    sub = F.when(F.col("route").isin(*ENTITY_SUB_ID_ROUTES), F.col("raw_path_sub_id")).otherwise(
        F.lower(F.col("raw_path_sub_id")))
    return x.select(
        "request_id", "seq", "received_at", "route",
        F.lower("raw_path_id").alias("path_id"), sub.alias("path_sub_id"),
        F.when(F.col("shape_ok"), F.col("pos")).cast("int").alias("item_no"),
        ok.alias("parse_ok"),
        F.when(ok, F.array_sort(F.transform(keys, camel_to_snake))).alias("set_fields"),
        F.when(ok, keys).alias("keys"),
        F.when(ok, F.col("item")).alias("item"),
        "raw_path_id", "raw_path_sub_id",
    )


def parsed_items(log: DataFrame) -> DataFrame:
    """The public columns of :func:`request_items`."""
    return request_items(log).select(*ITEM_COLUMNS)


def sent(name: str) -> Column:
    """True when the item sent the camelCase field ``name`` (even as JSON null)."""
    return F.coalesce(F.array_contains("keys", name), F.lit(False))


def field(name: str, type_name: str) -> Column:
    """An item field cast to ``type_name``; NULL when absent, JSON null or not castable."""
    return F.try_variant_get("item", f"$.{name}", type_name)


def uuid_field(name: str) -> Column:
    return norm_uuid(field(name, "string"))


def date_field(name: str) -> Column:
    return parse_rfc3339(field(name, "string"))


def json_field(name: str) -> Column:
    """An object-valued field as JSON text (sorted keys), or NULL."""
    v = F.try_variant_get("item", f"$.{name}", "variant")
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), F.to_json(v))


def item_json() -> Column:
    return F.to_json("item")


def api_request_summary(log: DataFrame) -> DataFrame:
    """Per route: distinct requests, requests logged twice, unparsable bodies and items carried."""
    twice = log.groupBy("request_id").agg((F.count(F.lit(1)) > 1).alias("twice"))
    r = parse_bodies(with_routes(log)).join(twice, "request_id")
    n_items = (F.when(F.col("shape") == "array",
                      F.size(F.try_variant_get("body_v", "$", "array<variant>")))
               .when(F.col("shape") == "object", 1).otherwise(0))
    return r.groupBy("route").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("twice"), 1)).alias("logged_twice"),
        F.count(F.when(F.col("bad_json"), 1)).alias("bad_json"),
        F.sum(n_items).cast("bigint").alias("items"),
    )
