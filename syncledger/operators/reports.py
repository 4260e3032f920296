"""Roll-ups and dashboards: progress, blockers, families, attempts and approximate sizes.

Entities are always reduced to one row per key, and then per file, before they meet the files
or runs tables, so the largest table is aggregated map-side and never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncledger.functions.text import normalize_reason
from syncledger.functions.timefn import ntz_micros
from syncledger.operators.lookup import last_reruns, latest_syncs
from syncledger.schema import FINISHED_ENTITY_STATUSES
from syncledger.session import cut


def entity_keys(entities: DataFrame, *extra: str) -> DataFrame:
    """One row per ``(file_id, entity_id)`` with ``extra`` columns (repeats are exact copies)."""
    if not extra:
        return entities.select("file_id", "entity_id").distinct()
    return entities.groupBy("file_id", "entity_id").agg(*[F.first(c).alias(c) for c in extra])


def file_counts(entities: DataFrame) -> DataFrame:
    """Per file: distinct entity keys, finished, failed and inrerun keys."""
    k = entity_keys(entities, "status")
    return k.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("entities"),
        F.count(F.when(F.col("status").isin(*FINISHED_ENTITY_STATUSES), 1)).alias("finished"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
        F.count(F.when(F.col("status") == "inrerun", 1)).alias("inrerun"),
    )


def sync_progress(runs: DataFrame, files: DataFrame, entities: DataFrame) -> DataFrame:
    """Per run: declared and present files, and entity counts by status, rolled up from files."""
    per_file = files.select("file_id", "sync_id", "status").join(file_counts(entities), "file_id", "left")
    per_run = per_file.groupBy("sync_id").agg(
        F.count(F.lit(1)).alias("files_present"),
        F.count(F.when(F.col("status") == "completed", 1)).alias("files_completed"),
        *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("entities", "finished", "failed", "inrerun")],
    )
    zero = F.lit(0).cast("bigint")
    out = runs.select("id", "status", "total_files").join(
        per_run.withColumnRenamed("sync_id", "id"), "id", "left")
    cols = ("files_present", "files_completed", "entities", "finished", "failed", "inrerun")
    out = out.withColumns({c: F.coalesce(F.col(c).cast("bigint"), zero) for c in cols})
    ready = (F.col("status") != "completed") & (F.col("total_files") == F.col("files_completed"))
    return out.select("id", "status", "total_files", *cols, F.coalesce(ready, F.lit(False)).alias("ready"))


def layer_status(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Per layer and geometry: runs, failed runs and the latest base run with its completed files."""
    counts = runs.groupBy("layer_id", "geometry_type").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed_runs"))
    latest = latest_syncs(runs).select("layer_id", "geometry_type", F.col("id").alias("latest_id"),
                                       F.col("status").alias("latest_status"))
    done = (files.filter(F.col("status") == "completed")
            .join(latest.select(F.col("latest_id").alias("sync_id")), "sync_id", "left_semi")
            .groupBy(F.col("sync_id").alias("latest_id")).agg(F.count(F.lit(1)).alias("n")))
    out = counts.join(latest, ["layer_id", "geometry_type"], "left").join(done, "latest_id", "left")
    return out.select("layer_id", "geometry_type", "runs", "failed_runs", "latest_id", "latest_status",
                      F.when(F.col("latest_id").isNotNull(), F.coalesce("n", F.lit(0)))
                      .cast("bigint").alias("latest_files_completed"))


def file_closure_blockers(files: DataFrame, entities: DataFrame) -> DataFrame:
    """For every file not yet completed: would a closure request close it, and if not, why."""
    open_files = files.filter(F.col("status") != "completed")
    counts = file_counts(entities.join(cut(open_files.select("file_id")), "file_id", "left_semi"))
    out = open_files.join(counts.select("file_id", "entities", "finished"), "file_id", "left").withColumns({
        "entities": F.coalesce("entities", F.lit(0)).cast("bigint"),
        "finished": F.coalesce("finished", F.lit(0)).cast("bigint"),
    })
    state = (F.when(F.col("total_entities").isNull(), "no_total")
             .when(F.col("finished") == F.col("total_entities"), "closable")
             .when(F.col("finished") > F.col("total_entities"), "over_count")
             .otherwise("waiting"))
    return out.select("file_id", "sync_id", "status", "total_entities", "entities", "finished",
                      state.alias("state"))


def rerun_family_summary(runs: DataFrame, history: DataFrame, files: DataFrame,
                         entities: DataFrame) -> DataFrame:
    """Per base run with reruns or history: family size, last status, archive size, inrerun keys."""
    bases = runs.filter(F.col("run_number") == 0).select("id", "status")
    fam = last_reruns(runs)
    h = (history.select(F.explode(F.array_distinct(F.array_compact(F.array("sync_id", "base_sync_id")))).alias("id"),
                        "entity_id")
         .groupBy("id").agg(F.count(F.lit(1)).alias("history_rows"),
                            F.count_distinct("entity_id").alias("history_entities")))
    inrerun = (entities.filter(F.col("status") == "inrerun").select("file_id", "entity_id").distinct()
               .groupBy("file_id").agg(F.count(F.lit(1)).alias("k"))
               .join(files.select("file_id", "sync_id"), "file_id")
               .groupBy(F.col("sync_id").alias("id")).agg(F.sum("k").alias("inrerun")))
    out = bases.join(fam, "id", "left").join(h, "id", "left")
    out = out.filter(F.col("rerun_count").isNotNull() | F.col("history_rows").isNotNull())
    out = out.join(inrerun, "id", "left")
    return out.select(
        F.col("id").alias("base_id"), "status",
        F.coalesce("rerun_count", F.lit(0)).cast("int").alias("reruns"),
        F.coalesce(F.col("last.status"), F.col("status")).alias("last_status"),
        F.coalesce("history_rows", F.lit(0)).cast("bigint").alias("history_rows"),
        F.coalesce("history_entities", F.lit(0)).cast("bigint").alias("history_entities"),
        F.coalesce("inrerun", F.lit(0)).cast("bigint").alias("inrerun"))


def entity_attempts(history: DataFrame, runs: DataFrame, entities: DataFrame) -> DataFrame:
    """Per archived entity: its statuses across failed runs in run order, then its current status."""
    h = (history.dropDuplicates(["sync_id", "entity_id", "file_id"])
         .join(runs.select(F.col("id").alias("sync_id"), "run_number"), "sync_id", "left"))
    order = F.struct(F.col("run_number").isNull().alias("unknown"), "run_number", "sync_id", "status")
    per = (h.groupBy("entity_id", "file_id")
           .agg(F.array_sort(F.collect_list(order)).alias("h"))
           .withColumn("history_statuses", F.transform("h", lambda x: x["status"])))
    cur = entity_keys(entities.join(cut(per.select("file_id", "entity_id")),
                                    ["file_id", "entity_id"], "left_semi"), "status")
    out = per.join(cur.withColumnRenamed("status", "current_status"), ["entity_id", "file_id"], "left")
    return out.select("entity_id", "file_id", "history_statuses", "current_status",
                      (F.size("history_statuses") + F.when(F.col("current_status").isNotNull(), 1)
                       .otherwise(0)).cast("int").alias("attempts"))


def changeset_summary(changesets: DataFrame, entities: DataFrame, files: DataFrame) -> DataFrame:
    """Per changeset: entity keys, files and runs it spans, and completed and failed keys."""
    k = (entities.filter(F.col("changeset_id").isNotNull())
         .groupBy("changeset_id", "file_id", "entity_id").agg(F.first("status").alias("status")))
    per_file = k.groupBy("changeset_id", "file_id").agg(
        F.count(F.lit(1)).alias("entities"),
        F.count(F.when(F.col("status") == "completed", 1)).alias("completed"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"))
    per_file = per_file.join(files.select("file_id", "sync_id"), "file_id", "left")
    per_cs = per_file.groupBy("changeset_id").agg(
        F.sum("entities").alias("entities"), F.count(F.lit(1)).alias("files"),
        F.count_distinct("sync_id").alias("runs"),
        F.sum("completed").alias("completed"), F.sum("failed").alias("failed"))
    out = changesets.join(per_cs, "changeset_id", "left")
    cols = ("entities", "files", "runs", "completed", "failed")
    return out.select("changeset_id", "osm_id",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def fail_reason_summary(entities: DataFrame, files: DataFrame, runs: DataFrame) -> DataFrame:
    """Failed entity keys per geometry type and normalised failure reason."""
    failed = (entities.filter(F.col("status") == "failed")
              .groupBy("file_id", "entity_id").agg(F.first("fail_reason").alias("fail_reason")))
    raw = failed.select("fail_reason").distinct()
    reasons = cut(raw.withColumn("reason", normalize_reason("fail_reason")))
    geo = files.select("file_id", "sync_id").join(
        runs.select(F.col("id").alias("sync_id"), "geometry_type"), "sync_id")
    j = (failed.join(reasons, failed["fail_reason"].eqNullSafe(reasons["fail_reason"]))
         .select("file_id", "entity_id", "reason")
         .groupBy("file_id", "reason").agg(F.count(F.lit(1)).alias("n"))
         .join(geo, "file_id", "left"))
    return j.groupBy("geometry_type", "reason").agg(
        F.sum("n").cast("bigint").alias("entities"), F.count(F.lit(1)).cast("bigint").alias("files"))


def approx_distinct_entities_per_layer(entities: DataFrame, files: DataFrame, runs: DataFrame,
                                       lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct entity ids per layer from mergeable HLL sketches built per file.

    Each file's ids are folded into one sketch where they are stored, so only sketches, not
    entity rows, travel to the join with files and runs. ``lg_config_k = 14`` gives about 0.8%
    relative standard error.
    """
    per_file = entities.groupBy("file_id").agg(F.hll_sketch_agg("entity_id", lg_config_k).alias("sk"))
    layer = files.select("file_id", "sync_id").join(runs.select(F.col("id").alias("sync_id"), "layer_id"),
                                                    "sync_id")
    return (per_file.join(layer, "file_id")
            .groupBy("layer_id").agg(F.hll_union_agg("sk", True).alias("sk"))
            .select("layer_id", F.hll_sketch_estimate("sk").cast("bigint").alias("distinct_entities")))


def approx_file_size_quantiles(files: DataFrame, entities: DataFrame, runs: DataFrame,
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of distinct entity keys per file, per geometry."""
    sizes = entity_keys(entities).groupBy("file_id").agg(F.count(F.lit(1)).alias("size"))
    f = (files.select("file_id", "sync_id")
         .join(runs.select(F.col("id").alias("sync_id"), "geometry_type"), "sync_id")
         .join(sizes, "file_id", "left")
         .withColumn("size", F.coalesce("size", F.lit(0)).cast("bigint")))
    q = F.percentile_approx("size", [0.5, 0.95], accuracy)
    return (f.groupBy("geometry_type").agg(F.count(F.lit(1)).alias("files"), q.alias("q"))
            .select("geometry_type", "files", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p95")))


def sync_duration_stats(runs: DataFrame) -> DataFrame:
    """Per layer and geometry: completed runs and their mean and longest duration in seconds."""
    secs = (ntz_micros(F.col("end_date")) - ntz_micros(F.col("start_date"))) / F.lit(1e6)
    return (runs.filter((F.col("status") == "completed") & F.col("end_date").isNotNull())
            .withColumn("secs", secs.cast("double"))
            .groupBy("layer_id", "geometry_type")
            .agg(F.count(F.lit(1)).alias("runs"), F.avg("secs").alias("mean_seconds"),
                 F.max("secs").alias("max_seconds")))


_STATE = """
WITH runs AS (SELECT * REPLACE (lower(trim(id)) AS id, lower(trim(base_sync_id)) AS base_sync_id) FROM sync_runs),
files AS (SELECT * REPLACE (lower(trim(file_id)) AS file_id, lower(trim(sync_id)) AS sync_id) FROM sync_files),
ent AS (SELECT DISTINCT entity_id, lower(trim(file_id)) AS file_id, lower(trim(changeset_id)) AS changeset_id,
               status, action, fail_reason FROM sync_entities),
hist AS (SELECT DISTINCT * REPLACE (lower(trim(sync_id)) AS sync_id, lower(trim(base_sync_id)) AS base_sync_id,
                lower(trim(file_id)) AS file_id, lower(trim(changeset_id)) AS changeset_id) FROM entity_history),
fc AS (SELECT file_id, count(*) AS entities,
              count(*) FILTER (WHERE status IN ('completed', 'not_synced')) AS finished,
              count(*) FILTER (WHERE status = 'failed') AS failed,
              count(*) FILTER (WHERE status = 'inrerun') AS inrerun FROM ent GROUP BY 1)
"""

# Per run: files present and completed, and entity counts by status.
SYNC_PROGRESS_SQL = _STATE + """,
pr AS (SELECT f.sync_id, count(*) AS fp, count(*) FILTER (WHERE f.status = 'completed') AS fcomp,
              sum(coalesce(fc.entities, 0)) AS e, sum(coalesce(fc.finished, 0)) AS fin,
              sum(coalesce(fc.failed, 0)) AS fl, sum(coalesce(fc.inrerun, 0)) AS ir
       FROM files f LEFT JOIN fc USING (file_id) GROUP BY 1)
SELECT r.id, r.status, r.total_files, coalesce(fp, 0), coalesce(fcomp, 0), coalesce(e, 0)::BIGINT,
       coalesce(fin, 0)::BIGINT, coalesce(fl, 0)::BIGINT, coalesce(ir, 0)::BIGINT,
       coalesce(r.status <> 'completed' AND r.total_files = coalesce(fcomp, 0), false)
FROM runs r LEFT JOIN pr ON pr.sync_id = r.id
"""

# Per layer and geometry: runs, failed runs, latest base run and its completed files.
LAYER_STATUS_SQL = _STATE + """,
fd AS (SELECT *, coalesce(json_extract(metadata, '$.isFixDiff')::VARCHAR = '"true"', false) AS fix_diff FROM runs),
latest AS (SELECT layer_id, geometry_type, id, status FROM fd
           WHERE run_number = 0 AND (NOT fix_diff OR status = 'failed')
           QUALIFY row_number() OVER (PARTITION BY layer_id, geometry_type
                                      ORDER BY dump_date DESC, start_date DESC, id) = 1),
c AS (SELECT layer_id, geometry_type, count(*) AS runs, count(*) FILTER (WHERE status = 'failed') AS failed_runs
      FROM runs GROUP BY 1, 2)
SELECT c.layer_id, c.geometry_type, c.runs, c.failed_runs, l.id, l.status,
       CASE WHEN l.id IS NOT NULL THEN
         (SELECT count(*) FROM files f WHERE f.sync_id = l.id AND f.status = 'completed') END
FROM c LEFT JOIN latest l USING (layer_id, geometry_type)
"""

# Every file not yet completed with whether closure would close it.
FILE_CLOSURE_BLOCKERS_SQL = _STATE + """
SELECT f.file_id, f.sync_id, f.status, f.total_entities, coalesce(fc.entities, 0), coalesce(fc.finished, 0),
       CASE WHEN f.total_entities IS NULL THEN 'no_total'
            WHEN coalesce(fc.finished, 0) = f.total_entities THEN 'closable'
            WHEN coalesce(fc.finished, 0) > f.total_entities THEN 'over_count' ELSE 'waiting' END
FROM files f LEFT JOIN fc USING (file_id) WHERE f.status <> 'completed'
"""

# Per base run with reruns or history: family and archive summary.
RERUN_FAMILY_SUMMARY_SQL = _STATE + """,
rr AS (SELECT base_sync_id AS id, count(*) AS n,
              arg_min(status, (-run_number, id)) AS last_status FROM runs
       WHERE base_sync_id IS NOT NULL GROUP BY 1),
h AS (SELECT x AS id, count(*) AS rows_, count(DISTINCT entity_id) AS ents FROM
        (SELECT unnest(list_distinct(list_filter([sync_id, base_sync_id], lambda v: v IS NOT NULL))) AS x, entity_id FROM hist)
      GROUP BY 1),
ir AS (SELECT f.sync_id AS id, sum(fc.inrerun) AS n FROM files f JOIN fc USING (file_id) GROUP BY 1)
SELECT b.id, b.status, coalesce(rr.n, 0)::INTEGER, coalesce(rr.last_status, b.status),
       coalesce(h.rows_, 0), coalesce(h.ents, 0), coalesce(ir.n, 0)::BIGINT
FROM runs b LEFT JOIN rr USING (id) LEFT JOIN h USING (id) LEFT JOIN ir USING (id)
WHERE b.run_number = 0 AND (rr.n IS NOT NULL OR h.rows_ IS NOT NULL)
"""

# Per archived entity: history statuses in run order, then its current status.
ENTITY_ATTEMPTS_SQL = _STATE + """,
hk AS (SELECT DISTINCT ON (sync_id, entity_id, file_id) * FROM hist),
l AS (SELECT h.entity_id, h.file_id,
             list(h.status ORDER BY r.run_number IS NULL, r.run_number, h.sync_id) AS st
      FROM hk h LEFT JOIN runs r ON r.id = h.sync_id GROUP BY 1, 2),
cur AS (SELECT DISTINCT entity_id, file_id, status FROM ent)
SELECT l.entity_id, l.file_id, l.st, cur.status,
       (len(l.st) + CASE WHEN cur.status IS NOT NULL THEN 1 ELSE 0 END)::INTEGER
FROM l LEFT JOIN cur USING (entity_id, file_id)
"""

# Per changeset: entities, files, runs, completed and failed keys.
CHANGESET_SUMMARY_SQL = _STATE + """,
k AS (SELECT DISTINCT changeset_id, file_id, entity_id, status FROM ent WHERE changeset_id IS NOT NULL),
s AS (SELECT k.changeset_id, count(*) AS e, count(DISTINCT k.file_id) AS f, count(DISTINCT fl.sync_id) AS r,
             count(*) FILTER (WHERE k.status = 'completed') AS c, count(*) FILTER (WHERE k.status = 'failed') AS x
      FROM k LEFT JOIN files fl USING (file_id) GROUP BY 1)
SELECT c.changeset_id, c.osm_id, coalesce(e, 0), coalesce(f, 0), coalesce(r, 0), coalesce(s.c, 0), coalesce(x, 0)
FROM (SELECT lower(trim(changeset_id)) AS changeset_id, osm_id FROM changesets) c LEFT JOIN s USING (changeset_id)
"""

# Completed runs' durations per layer and geometry.
SYNC_DURATION_STATS_SQL = """
SELECT layer_id, geometry_type, count(*) AS runs,
       avg(epoch_us(end_date) - epoch_us(start_date)) / 1e6 AS mean_seconds,
       max(epoch_us(end_date) - epoch_us(start_date)) / 1e6 AS max_seconds
FROM sync_runs WHERE status = 'completed' AND end_date IS NOT NULL GROUP BY 1, 2
"""
