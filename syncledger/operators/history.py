"""Reports on how runs, files and features came to their present state."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncledger.functions.ids import norm_uuid
from syncledger.functions.timefn import ntz_micros, utc_ntz
from syncledger.schema import FINISHED_ENTITY_STATUSES
from syncledger.session import cut


def rerun_family_timeline(runs: DataFrame, changes: DataFrame) -> DataFrame:
    """Per run: its family, when it failed last, and how long its family waited before it started."""
    failed = (changes.filter("status = 'failed'").groupBy(norm_uuid("sync_id").alias("id"))
              .agg(F.max("changed_at").alias("failed_at")))
    family = Window.partitionBy("base_id").orderBy("run_number", "start_date", "id")
    wait = (ntz_micros(F.col("start_date")) - F.unix_micros(F.lag("failed_at").over(family))) / F.lit(1_000_000.0)
    return (runs.distinct().withColumn("base_id", F.coalesce("base_sync_id", "id")).join(failed, "id", "left")
            .withColumn("wait_seconds", wait)
            .select("base_id", "id", "run_number", "status", "start_date", "end_date", "failed_at", "wait_seconds"))


RERUN_FAMILY_TIMELINE_SQL = """
WITH r AS (SELECT *, lower(trim(id)) AS rid, coalesce(lower(trim(base_sync_id)), lower(trim(id))) AS base_id FROM (SELECT DISTINCT * FROM sync_runs)),
f AS (SELECT lower(trim(sync_id)) AS rid, max(changed_at) AS failed_at FROM sync_status_log WHERE status = 'failed' GROUP BY 1)
SELECT base_id, rid AS id, run_number, status, start_date, end_date, failed_at,
       (epoch_us(start_date) - epoch_us(lag(failed_at) OVER (PARTITION BY base_id ORDER BY run_number, start_date, rid))) / 1e6 AS wait_seconds
FROM r LEFT JOIN f USING (rid)
"""


def run_states_by_day(runs: DataFrame, changes: DataFrame) -> DataFrame:
    """Runs of each geometry per state at the end of every day, and those that failed on it.

    A run's last state of a day holds until its next change, so it adds one to its state on the day of the change
    and takes one from it on the day of the next; running sums over the days give the counts.
    """
    geometry = runs.select("id", "geometry_type").distinct()
    known = changes.select(norm_uuid("sync_id").alias("id"), "status", "changed_at", utc_ntz(F.col("changed_at")).cast("date").alias("day")).join(geometry, "id")
    rank = F.when(F.col("status") == "completed", 2).when(F.col("status") == "failed", 1).otherwise(0)
    last = known.groupBy("id", "geometry_type", "day").agg(
        F.max_by("status", F.struct("changed_at", rank)).alias("status"), F.max((F.col("status") == "failed").cast("long")).alias("new"))
    before = F.lag("status").over(Window.partitionBy("id").orderBy("day"))
    states = ("inprogress", "completed", "failed")
    step = lambda s: F.sum((F.col("status") == s).cast("long") - F.coalesce((F.col("before") == s).cast("long"), F.lit(0))).alias(s)
    steps = last.withColumn("before", before).groupBy("day", "geometry_type").agg(*map(step, states), F.sum("new").alias("newly_failed"))
    first, latest = known.agg(F.min("day"), F.max("day")).first()
    days = F.sequence(F.lit(first), F.lit(latest)) if first else F.array().cast("array<date>")
    grid = geometry.select("geometry_type").distinct().select("geometry_type", F.explode(days).alias("day"))
    so_far = Window.partitionBy("geometry_type").orderBy("day")
    return grid.join(steps, ["day", "geometry_type"], "left").select(
        "day", "geometry_type", *[F.coalesce(F.sum(s).over(so_far), F.lit(0)).alias(s) for s in states],
        F.coalesce("newly_failed", F.lit(0)).alias("newly_failed"))


RUN_STATES_BY_DAY_SQL = """
WITH r AS (SELECT DISTINCT lower(trim(id)) AS id, geometry_type FROM sync_runs),
c AS (SELECT DISTINCT r.id, r.geometry_type, l.status, l.changed_at, l.changed_at::DATE AS day FROM sync_status_log l JOIN r ON lower(trim(l.sync_id)) = r.id),
d AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM c),
s AS (SELECT d.day, c.id, c.geometry_type,
             arg_max(c.status, epoch_us(c.changed_at) * 4 + CASE c.status WHEN 'completed' THEN 2 WHEN 'failed' THEN 1 ELSE 0 END) AS status,
             bool_or(c.status = 'failed' AND c.day = d.day) AS new
      FROM d JOIN c ON c.day <= d.day GROUP BY ALL)
SELECT d.day, g.geometry_type, count(*) FILTER (s.status = 'inprogress') AS inprogress, count(*) FILTER (s.status = 'completed') AS completed,
       count(*) FILTER (s.status = 'failed') AS failed, count(*) FILTER (s.new) AS newly_failed
FROM d CROSS JOIN (SELECT DISTINCT geometry_type FROM r) g LEFT JOIN s ON s.day = d.day AND s.geometry_type = g.geometry_type GROUP BY ALL
"""


def current_features(runs: DataFrame, files: DataFrame, entities: DataFrame) -> DataFrame:
    """Per layer, geometry and entity: its last completed write, and whether the feature still exists.

    Entities are joined to their files' runs by a small table of one row per file; the last write is a maximum,
    which tasks take before the shuffle.
    """
    home = files.select("file_id", "sync_id", F.col("start_date").alias("file_start")).distinct().join(
        runs.select(F.col("id").alias("sync_id"), "layer_id", "geometry_type", "dump_date", F.col("start_date").alias("run_start")).distinct(), "sync_id")
    writes = entities.filter("status = 'completed'").join(home, "file_id")
    # The smallest file id wins ties, so the maximum is taken first and the file id as a minimum within it.
    newest = F.struct(*[F.struct(F.col(c).isNull().cast("int").alias("none"), (-ntz_micros(F.col(c))).alias("at")).alias(c)
                        for c in ("dump_date", "run_start", "file_start")], "file_id", "sync_id", "action", "changeset_id")
    last = writes.groupBy("layer_id", "geometry_type", "entity_id").agg(F.min(newest).alias("w"))
    return last.select("layer_id", "geometry_type", "entity_id", (~F.col("w.action").eqNullSafe("delete")).alias("live"),
                       "w.action", "w.changeset_id", "w.file_id", "w.sync_id")


CURRENT_FEATURES_SQL = """
WITH w AS (SELECT r.layer_id, r.geometry_type, e.entity_id, e.action, lower(trim(e.changeset_id)) AS changeset_id,
                  lower(trim(f.file_id)) AS file_id, lower(trim(r.id)) AS sync_id,
                  row_number() OVER (PARTITION BY r.layer_id, r.geometry_type, e.entity_id
                                     ORDER BY r.dump_date DESC, r.start_date DESC, f.start_date DESC, lower(trim(f.file_id))) AS n
           FROM sync_entities e JOIN sync_files f ON lower(trim(e.file_id)) = lower(trim(f.file_id))
           JOIN sync_runs r ON lower(trim(f.sync_id)) = lower(trim(r.id)) WHERE e.status = 'completed')
SELECT layer_id, geometry_type, entity_id, action IS DISTINCT FROM 'delete' AS live, action, changeset_id, file_id, sync_id
FROM w WHERE n = 1
"""


def rerun_recovery(runs: DataFrame, history: DataFrame, entities: DataFrame) -> DataFrame:
    """Per archived run: the entities it left unfinished and what has become of them since."""
    history = history.distinct()
    unfinished = F.col("status").isin("inprogress", "failed")
    totals = history.groupBy("sync_id").agg(F.count("*").alias("archived"), F.count(F.when(unfinished, 1)).alias("unfinished"))
    now = entities.groupBy("entity_id", "file_id").agg(F.max(F.col("status").isin(*FINISHED_ENTITY_STATUSES)).alias("finished"))
    fate = history.filter(unfinished).select("sync_id", "entity_id", "file_id").join(now, ["entity_id", "file_id"], "left").groupBy("sync_id").agg(
        F.count(F.when(F.col("finished"), 1)).alias("finished_since"), F.count(F.when(~F.col("finished"), 1)).alias("still_open"),
        F.count(F.when(F.col("finished").isNull(), 1)).alias("gone"))
    about = runs.select(F.col("id").alias("sync_id"), "layer_id", "geometry_type", "run_number").distinct()
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return totals.join(fate, "sync_id", "left").join(about, "sync_id", "left").select(
        "sync_id", "layer_id", "geometry_type", "run_number", "archived", "unfinished", *map(zero, ("finished_since", "still_open", "gone")))


RERUN_RECOVERY_SQL = """
WITH h AS (SELECT DISTINCT lower(trim(sync_id)) AS sync_id, lower(trim(base_sync_id)) AS b, entity_id, lower(trim(file_id)) AS file_id,
                  lower(trim(changeset_id)) AS c, status, action, fail_reason FROM entity_history),
e AS (SELECT entity_id, lower(trim(file_id)) AS file_id, bool_or(status IN ('completed', 'not_synced')) AS done FROM sync_entities GROUP BY 1, 2),
j AS (SELECT h.sync_id, h.status IN ('inprogress', 'failed') AS open, e.done FROM h LEFT JOIN e USING (entity_id, file_id))
SELECT j.sync_id, r.layer_id, r.geometry_type, r.run_number, count(*) AS archived, count(*) FILTER (open) AS unfinished,
       count(*) FILTER (open AND done) AS finished_since, count(*) FILTER (open AND NOT done) AS still_open,
       count(*) FILTER (open AND done IS NULL) AS gone
FROM j LEFT JOIN (SELECT DISTINCT * FROM sync_runs) r ON lower(trim(r.id)) = j.sync_id GROUP BY ALL
"""


def _earliest(*requests: DataFrame) -> DataFrame:
    """The smallest ``ts`` of every id."""
    return reduce(DataFrame.unionByName, requests).groupBy("id").agg(F.min("ts").alias("ts"))


def closure_latency(closures: DataFrame, requests: DataFrame, entities: DataFrame, files: DataFrame, runs: DataFrame) -> DataFrame:
    """Per closed file and run: the first request that could close it, when it was closed, and the seconds between.

    A file can be closed by requests for itself or for a changeset of its entities, a run by requests for itself or its files, and
    a rerun also by all requests of its base run. Only the earliest request of an id can be the answer, so requests
    shrink to one row for each id before entities are joined. If even that one came after the closure, there is none.
    """
    asked = requests.select("kind", norm_uuid("id").alias("id"), "ts").filter("id IS NOT NULL").groupBy("kind", "id").agg(F.min("ts").alias("ts"))
    of_kind = lambda kind: asked.filter(F.col("kind") == kind).select("id", "ts")
    members = entities.filter("changeset_id IS NOT NULL").select("file_id", "changeset_id").distinct()
    through_changesets = members.join(of_kind("changeset").withColumnRenamed("id", "changeset_id"), "changeset_id").select(F.col("file_id").alias("id"), "ts")
    file_requests = cut(_earliest(of_kind("file"), through_changesets))
    through_files = files.select(F.col("file_id").alias("id"), "sync_id").distinct().join(file_requests, "id").select(F.col("sync_id").alias("id"), "ts")
    own = cut(_earliest(of_kind("sync"), through_files))
    bases = runs.filter("base_sync_id IS NOT NULL").select(F.col("id").alias("rerun"), F.col("base_sync_id").alias("id")).distinct()
    run_requests = _earliest(own, bases.join(own, "id").select(F.col("rerun").alias("id"), "ts"))
    first = file_requests.withColumn("kind", F.lit("file")).unionByName(run_requests.withColumn("kind", F.lit("sync")))
    closed = closures.groupBy("kind", norm_uuid("id").alias("id")).agg(F.min("committed_at").alias("closed_at"))
    in_time = F.when(F.col("ts") <= F.col("closed_at"), F.col("ts"))
    return closed.join(first, ["kind", "id"], "left").select(
        "kind", "id", in_time.alias("first_request_at"), "closed_at",
        ((F.unix_micros("closed_at") - F.unix_micros(in_time)) / F.lit(1_000_000.0)).alias("latency_seconds"))


CLOSURE_LATENCY_SQL = """
WITH q AS (SELECT kind, lower(trim(id)) AS id, ts FROM closure_requests WHERE trim(id) <> ''),
l AS (SELECT kind, lower(trim(id)) AS id, min(committed_at) AS closed_at FROM closure_log GROUP BY 1, 2),
f AS (SELECT id, ts FROM q WHERE kind = 'file'
      UNION SELECT lower(trim(e.file_id)), q.ts FROM sync_entities e JOIN q ON q.kind = 'changeset' AND q.id = lower(trim(e.changeset_id))),
s AS (SELECT id, ts FROM q WHERE kind = 'sync' UNION SELECT lower(trim(x.sync_id)), f.ts FROM sync_files x JOIN f ON f.id = lower(trim(x.file_id))),
a AS (SELECT 'file' AS kind, id, ts FROM f UNION SELECT 'sync', id, ts FROM s
      UNION SELECT 'sync', lower(trim(r.id)), s.ts FROM sync_runs r JOIN s ON s.id = lower(trim(r.base_sync_id)))
SELECT l.kind, l.id, min(a.ts) AS first_request_at, l.closed_at, (epoch_us(l.closed_at) - epoch_us(min(a.ts))) / 1e6 AS latency_seconds
FROM l LEFT JOIN a ON a.kind = l.kind AND a.id = l.id AND a.ts <= l.closed_at GROUP BY l.kind, l.id, l.closed_at
"""
