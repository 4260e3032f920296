"""Registration of runs, files, entities and changesets from validated request items.

Checks apply in the API's order and the first failure is the outcome; a rejected request writes
nothing. Requests are answered as if applied one by one in ``seq`` order: where a request only
competes with others for one key, a per-key minimum decides; where it can collide on several
keys at once (bulk bodies, runs), :func:`resolve_claims` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncledger.llm.id_filter import split_by_ids
from syncledger.operators.sequence import resolve_claims
from syncledger.session import cut
from syncledger.sources.requests import date_field, field, json_field, sent, uuid_field


def _exists(df: DataFrame, key_cols, name: str) -> DataFrame:
    return df.select(*key_cols).distinct().withColumn(name, F.lit(True))


def _flag(c):
    return F.coalesce(F.col(c), F.lit(False))


# ---------------------------------------------------------------- runs

def sync_requests(items: DataFrame) -> DataFrame:
    """Typed POST /sync items."""
    return items.select(
        "request_id", "seq",
        uuid_field("id").alias("id"), date_field("dumpDate").alias("dump_date"),
        date_field("startDate").alias("start_date"), date_field("endDate").alias("end_date"),
        F.coalesce(field("status", "string"), F.lit("inprogress")).alias("status"),
        field("layerId", "int").alias("layer_id"), field("isFull", "boolean").alias("is_full"),
        field("totalFiles", "int").alias("total_files"), field("geometryType", "string").alias("geometry_type"),
        uuid_field("baseSyncId").alias("base_sync_id"),
        F.coalesce(field("runNumber", "int"), F.lit(0)).alias("run_number"),
        json_field("metadata").alias("metadata"),
    )


def _group_key(layer, geom):
    return F.concat_ws("|", layer.cast("string"), geom)


def register_syncs(runs: DataFrame, reqs: DataFrame):
    """Outcome per POST /sync request and the created run rows.

    Outcomes: SyncAlreadyExists, FullSyncAlreadyExists, SyncNotFound (unknown base) or created.
    """
    group = _group_key(F.col("layer_id"), F.col("geometry_type")).alias("key")
    claims = (reqs.select("request_id", "seq", F.lit("id").alias("claim"), F.col("id").alias("key"))
              .unionByName(reqs.filter("is_full").select("request_id", "seq", F.lit("full").alias("claim"), group)))
    needs = reqs.filter(F.col("base_sync_id").isNotNull()).select(
        "request_id", "seq", F.lit("id").alias("claim"), F.col("base_sync_id").alias("key"))
    taken = (runs.select(F.lit("id").alias("claim"), F.col("id").alias("key"))
             .unionByName(runs.filter("is_full").select(F.lit("full").alias("claim"), group)))
    res = resolve_claims(reqs.select("request_id", "seq", F.lit(True).alias("static_ok")),
                         claims, taken, ["id", "full"], needs)
    out = reqs.join(res.drop("seq"), "request_id")
    outcome = (F.when(F.col("conflict_id"), "SyncAlreadyExists")
               .when(F.col("conflict_full"), "FullSyncAlreadyExists")
               .when(F.col("missing"), "SyncNotFound")
               .otherwise("created"))
    out = out.withColumn("outcome", outcome)
    created = out.filter(F.col("outcome") == "created").select(*runs.columns)
    return out.select("request_id", "seq", F.col("id").alias("sync_id"), "outcome"), created


def full_sync_conflicts(runs: DataFrame, reqs: DataFrame) -> DataFrame:
    """Full-run requests with a free id that collide with an existing full run of their layer."""
    free = reqs.join(runs.select("id"), "id", "left_anti").filter("is_full")
    full = runs.filter("is_full").select("layer_id", "geometry_type", F.col("id").alias("rid"))
    return (free.join(full, ["layer_id", "geometry_type"])
            .groupBy("request_id", "layer_id", "geometry_type")
            .agg(F.array_sort(F.collect_set("rid")).alias("conflicting_ids")))


# ---------------------------------------------------------------- files

def file_requests(items: DataFrame) -> DataFrame:
    """Typed POST /sync/{id}/file (and bulk) items."""
    return items.select(
        "request_id", "seq", "item_no", F.col("path_id").alias("path_sync_id"),
        uuid_field("fileId").alias("file_id"), date_field("startDate").alias("start_date"),
        date_field("endDate").alias("end_date"),
        F.coalesce(field("status", "string"), F.lit("inprogress")).alias("status"),
        field("totalEntities", "bigint").alias("total_entities"),
    )


def register_files(runs: DataFrame, files: DataFrame, reqs: DataFrame, rerun_only: bool = False):
    """Single-file registration: outcome per request and the created file rows.

    A file sent to a rerun is attached to the rerun's base: an identical known file is
    'unchanged', a known file with another run or total is 'ConflictingRerunFile'. Otherwise a
    taken id is 'FileAlreadyExists'. The first creator of an id decides what later requests see.
    """
    run = runs.select(F.col("id").alias("path_sync_id"), F.lit(True).alias("run_found"),
                      F.col("base_sync_id").alias("path_base"))
    r = reqs.join(run, "path_sync_id", "left").withColumn("run_found", _flag("run_found"))
    if rerun_only:
        r = r.filter(F.col("run_found") & F.col("path_base").isNotNull())
    r = r.withColumn("target", F.coalesce("path_base", "path_sync_id"))
    stored = files.select("file_id", F.col("sync_id").alias("st_sync"), F.col("total_entities").alias("st_total"),
                          F.lit(True).alias("in_table")).dropDuplicates(["file_id"])
    r = r.join(stored, "file_id", "left").withColumn("in_table", _flag("in_table"))
    w = Window.partitionBy("file_id")
    creator = F.min_by(F.struct("seq", "target", "total_entities"),
                       F.when(F.col("run_found") & ~F.col("in_table"), F.col("seq"))).over(w)
    r = r.withColumn("cr", creator)
    before = F.col("cr.seq") < F.col("seq")
    ex_sync = F.when(F.col("in_table"), F.col("st_sync")).when(before, F.col("cr.target"))
    ex_total = F.when(F.col("in_table"), F.col("st_total")).when(before, F.col("cr.total_entities"))
    exists = F.col("in_table") | F.coalesce(before, F.lit(False))
    rerun = F.col("path_base").isNotNull()
    conflict = (ex_sync != F.col("path_base")) | ~ex_total.eqNullSafe(F.col("total_entities"))
    outcome = (F.when(~F.col("run_found"), "SyncNotFound")
               .when(rerun & exists & conflict, "ConflictingRerunFile")
               .when(rerun & exists, "unchanged")
               .when(rerun, "created")
               .when(exists, "FileAlreadyExists")
               .otherwise("created"))
    r = r.withColumn("outcome", outcome).withColumn(
        "sync_id", F.when(F.col("outcome") == "created", F.col("target"))
        .when(F.col("outcome") == "unchanged", ex_sync))
    created = r.filter(F.col("outcome") == "created").select(
        "file_id", "sync_id", "start_date", "end_date", "status", "total_entities")
    return r, created


def register_files_bulk(runs: DataFrame, files: DataFrame, reqs: DataFrame):
    """Bulk file registration, all or nothing per request, in ``seq`` order."""
    per = reqs.groupBy("request_id", "seq", "path_sync_id").agg(
        (F.count("file_id") > F.count_distinct("file_id")).alias("dup"),
        F.count("file_id").cast("int").alias("n"))
    run = runs.select(F.col("id").alias("path_sync_id"), F.lit(True).alias("run_found"))
    per = per.join(run, "path_sync_id", "left").withColumn("run_found", _flag("run_found"))
    per = per.withColumn("static_ok", ~F.col("dup") & F.col("run_found"))
    claims = reqs.filter(F.col("file_id").isNotNull()).select(
        "request_id", "seq", F.lit("file").alias("claim"), F.col("file_id").alias("key")).distinct()
    taken = files.select(F.lit("file").alias("claim"), F.col("file_id").alias("key"))
    res = resolve_claims(per.select("request_id", "seq", "static_ok"), claims, taken, ["file"])
    out = per.join(res.select("request_id", "accepted", "conflict_file"), "request_id")
    outcome = (F.when(F.col("dup"), "DuplicateFiles").when(~F.col("run_found"), "SyncNotFound")
               .when(F.col("conflict_file"), "FileAlreadyExists").otherwise("created"))
    out = out.withColumn("outcome", outcome).withColumn(
        "files", F.when(F.col("outcome") == "created", F.col("n")).otherwise(0).cast("int"))
    ok = out.filter(F.col("outcome") == "created").select("request_id")
    created = (reqs.filter(F.col("file_id").isNotNull()).join(ok, "request_id", "left_semi")
               .select("file_id", F.col("path_sync_id").alias("sync_id"), "start_date", "end_date", "status",
                       "total_entities"))
    return out.select("request_id", F.col("path_sync_id").alias("sync_id"), "outcome", "files"), created


# ---------------------------------------------------------------- entities

ENTITY_FIELDS = (("changesetId", "changeset_id"), ("status", "status"), ("action", "action"),
                 ("failReason", "fail_reason"))


def entity_requests(items: DataFrame, file_from_path: bool = True) -> DataFrame:
    """Typed entity items with which fields each one sent."""
    file_id = F.col("path_id") if file_from_path else uuid_field("fileId")
    cols = [
        "request_id", "seq", "item_no", file_id.alias("file_id"),
        F.coalesce("path_sub_id", field("entityId", "string")).alias("entity_id"),
        uuid_field("changesetId").alias("changeset_id"), field("status", "string").alias("status"),
        field("action", "string").alias("action"), field("failReason", "string").alias("fail_reason"),
    ]
    cols += [sent(camel).alias("sent_" + snake) for camel, snake in ENTITY_FIELDS]
    return items.select(*cols)


def _changeset_ok(reqs: DataFrame, changesets: DataFrame) -> DataFrame:
    cs = changesets.select("changeset_id", F.lit(True).alias("cs_found")).dropDuplicates(["changeset_id"])
    return (reqs.join(cs, "changeset_id", "left")
            .withColumn("cs_ok", F.col("changeset_id").isNull() | _flag("cs_found")).drop("cs_found"))


def _file_found(reqs: DataFrame, files: DataFrame) -> DataFrame:
    f = files.select("file_id", F.col("sync_id").alias("file_sync_id"), F.lit(True).alias("file_found")
                     ).dropDuplicates(["file_id"])
    return reqs.join(f, "file_id", "left").withColumn("file_found", _flag("file_found"))


def named_entities(entities: DataFrame, reqs: DataFrame) -> DataFrame:
    """The stored row of each entity that a request names; only these rows are shuffled, not the whole table."""
    keys = cut(reqs.select("file_id", "entity_id").distinct())
    likely, _ = split_by_ids(entities, ["file_id", "entity_id"], keys)
    return cut(likely.join(keys, ["file_id", "entity_id"], "left_semi").dropDuplicates(["file_id", "entity_id"]))


def _stored_keys(entities: DataFrame, reqs: DataFrame) -> DataFrame:
    return (named_entities(entities, reqs)
            .select("file_id", "entity_id", F.lit(True).alias("in_table"), F.col("status").alias("st_status"),
                    F.col("changeset_id").alias("st_changeset_id"), F.col("action").alias("st_action"),
                    F.col("fail_reason").alias("st_fail_reason")))


def register_entities(files: DataFrame, entities: DataFrame, changesets: DataFrame, reqs: DataFrame):
    """Single-entity registration: FileNotFound, EntityAlreadyExists, ChangesetNotFound or created."""
    r = _changeset_ok(_file_found(reqs, files), changesets)
    r = r.join(_stored_keys(entities, r), ["file_id", "entity_id"], "left").withColumn("in_table", _flag("in_table"))
    w = Window.partitionBy("file_id", "entity_id")
    first = F.min(F.when(F.col("file_found") & F.col("cs_ok") & ~F.col("in_table"), F.col("seq"))).over(w)
    r = r.withColumn("creator_seq", first)
    outcome = (F.when(~F.col("file_found"), "FileNotFound")
               .when(F.col("in_table") | F.coalesce(F.col("creator_seq") < F.col("seq"), F.lit(False)),
                     "EntityAlreadyExists")
               .when(~F.col("cs_ok"), "ChangesetNotFound").otherwise("created"))
    r = r.withColumn("outcome", outcome)
    created = r.filter(F.col("outcome") == "created").select(
        "entity_id", "file_id", "changeset_id", F.coalesce("status", F.lit("inprogress")).alias("status"),
        "action", "fail_reason")
    return r.select("request_id", "file_id", "entity_id", "outcome"), created


def register_entities_bulk(runs: DataFrame, files: DataFrame, entities: DataFrame, changesets: DataFrame,
                           reqs: DataFrame):
    """Bulk entity registration; files whose run has a rerun switch to the rerun upsert.

    Returns ``(outcomes, item_rows, inserted, upserted)``: ``item_rows`` marks every item of an
    upserting request as created or previously completed, ``inserted`` holds new rows of plain
    registrations and ``upserted`` the final rows of keys written by upserts.
    """
    r = _changeset_ok(_file_found(reqs, files), changesets)
    has_rerun = (runs.filter(F.col("base_sync_id").isNotNull())
                 .select(F.col("base_sync_id").alias("file_sync_id")).distinct().withColumn("rerun_mode", F.lit(True)))
    r = r.join(has_rerun, "file_sync_id", "left").withColumn("rerun_mode", _flag("rerun_mode"))
    per = r.groupBy("request_id", "seq", "file_id", "file_found", "rerun_mode").agg(
        (F.count("entity_id") > F.count_distinct("entity_id")).alias("dup"),
        F.min("cs_ok").alias("all_cs_ok"))
    per = per.withColumn("static_fail", F.when(~F.col("file_found"), "FileNotFound")
                         .when(F.col("dup"), "DuplicateEntity")
                         .when(~F.coalesce("all_cs_ok", F.lit(True)), "ChangesetNotFound"))
    r = r.join(per.select("request_id", "static_fail"), "request_id")
    stored = _stored_keys(entities, r)
    r = r.join(stored, ["file_id", "entity_id"], "left").withColumn("in_table", _flag("in_table"))

    # Plain mode: all or nothing against existing keys and earlier accepted requests.
    plain = per.filter(~F.col("rerun_mode"))
    plain_items = r.filter(~F.col("rerun_mode") & F.col("entity_id").isNotNull())
    claims = plain_items.select("request_id", "seq", F.lit("entity").alias("claim"),
                                F.concat_ws("|", "file_id", "entity_id").alias("key")).distinct()
    taken = plain_items.filter("in_table").select(F.lit("entity").alias("claim"),
                                                  F.concat_ws("|", "file_id", "entity_id").alias("key")).distinct()
    res = resolve_claims(plain.select("request_id", "seq", F.col("static_fail").isNull().alias("static_ok")),
                         claims, taken, ["entity"])
    plain_out = plain.join(res.select("request_id", "conflict_entity"), "request_id").withColumn(
        "outcome", F.coalesce(F.col("static_fail"),
                              F.when(F.col("conflict_entity"), F.lit("EntityAlreadyExists")).otherwise("created")))
    ok_plain = plain_out.filter(F.col("outcome") == "created").select("request_id")
    inserted = (plain_items.join(ok_plain, "request_id", "left_semi")
                .select("entity_id", "file_id", "changeset_id",
                        F.coalesce("status", F.lit("inprogress")).alias("status"), "action", "fail_reason"))

    # Rerun mode: per key, items create while the key is new or still inrerun.
    up = r.filter(F.col("rerun_mode") & F.col("static_fail").isNull() & F.col("entity_id").isNotNull())
    open_at_start = ~F.col("in_table") | (F.col("st_status") == "inrerun")
    closes = ~F.col("in_table") | F.col("sent_status")
    w = Window.partitionBy("file_id", "entity_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    up = up.withColumn("closed_before", F.coalesce(F.max(closes).over(w), F.lit(False)))
    up = up.withColumn("created", open_at_start & ~F.col("closed_before"))
    upserted = _fold_upserts(up.filter("created"))
    rerun_out = per.filter("rerun_mode").withColumn(
        "outcome", F.coalesce(F.col("static_fail"), F.lit("upserted")))
    lists = up.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("created"), F.col("entity_id")))).alias("created"),
        F.array_sort(F.collect_list(F.when(~F.col("created"), F.col("entity_id")))).alias("previously_completed"))
    empty = F.array().cast("array<string>")
    outcomes = (plain_out.select("request_id", "seq", "file_id", "outcome")
                .unionByName(rerun_out.select("request_id", "seq", "file_id", "outcome")))
    ids = r.groupBy("request_id").agg(F.array_sort(F.collect_list("entity_id")).alias("all_ids"))
    outcomes = outcomes.join(lists, "request_id", "left").join(ids, "request_id", "left").select(
        "request_id", "seq", "file_id", "outcome",
        F.when(F.col("outcome") == "upserted", F.coalesce("created", empty))
        .when(F.col("outcome") == "created", F.coalesce("all_ids", empty)).otherwise(empty).alias("created"),
        F.when(F.col("outcome") == "upserted", F.coalesce("previously_completed", empty))
        .otherwise(empty).alias("previously_completed"))
    return outcomes, up, inserted, upserted


def _fold_upserts(items: DataFrame) -> DataFrame:
    """Final row of each key written by upsert items: each sent field's last value, else stored."""
    aggs = [F.max(F.col("in_table")).alias("in_table")]
    for _, snake in ENTITY_FIELDS:
        aggs.append(F.max_by(F.struct(F.col(snake).alias("v")), F.when(F.col("sent_" + snake), F.col("seq")))
                    .alias("last_" + snake))
        aggs.append(F.max(F.col("sent_" + snake)).alias("any_" + snake))
        aggs.append(F.first("st_" + snake).alias("st_" + snake))
    g = items.groupBy("file_id", "entity_id").agg(*aggs)
    cols = []
    for _, snake in ENTITY_FIELDS:
        val = F.when(F.col("any_" + snake), F.col("last_" + snake + ".v")).otherwise(
            F.when(F.col("in_table"), F.col("st_" + snake)))
        if snake == "status":
            val = F.coalesce(val, F.lit("inprogress"))
        cols.append(val.alias(snake))
    return g.select("file_id", "entity_id", *cols)


# ---------------------------------------------------------------- changesets

def register_changesets(changesets: DataFrame, items: DataFrame):
    """POST /changeset: ChangesetAlreadyExists when the id exists or an earlier request took it."""
    r = items.select("request_id", "seq", uuid_field("changesetId").alias("changeset_id"),
                     field("osmId", "bigint").alias("osm_id"))
    r = r.join(_exists(changesets, ["changeset_id"], "in_table"), "changeset_id", "left")
    w = Window.partitionBy("changeset_id")
    r = r.withColumn("first_seq", F.min("seq").over(w))
    r = r.withColumn("outcome", F.when(_flag("in_table") | (F.col("first_seq") < F.col("seq")),
                                       "ChangesetAlreadyExists").otherwise("created"))
    created = r.filter(F.col("outcome") == "created").select("changeset_id", "osm_id")
    return r.select("request_id", "changeset_id", "outcome"), created

