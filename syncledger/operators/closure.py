"""Closure: a parent completes when its declared total equals its count of finished children.

Requests name changesets, files or runs. A changeset request nominates the in-progress files
holding its entities; a file closes when ``total_entities`` equals its distinct finished
(completed or not_synced) entities; a newly closed file nominates its run; a run closes when
``total_files`` equals its completed files, and its in-progress reruns close when their own totals
equal that count. Equality only: a NULL total never closes, a total of 0 with no children does.

Entities are pre-aggregated per file before any join, so the large table is never shuffled by
run and a file holding a tenth of all rows is spread over tasks by entity id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncledger.functions.ids import norm_uuid
from syncledger.schema import FINISHED_ENTITY_STATUSES
from syncledger.session import cut
from syncledger.sources.state import State


def closure_jobs(requests: DataFrame) -> DataFrame:
    """Distinct ``(kind, id)`` jobs with their request counts and first and last request time.

    Ids are trimmed and lower-cased; NULL and empty ids are dropped. Unknown ids are kept: they
    are accepted and simply close nothing.
    """
    norm = requests.select("kind", norm_uuid("id").alias("id"), "ts").filter(F.col("id").isNotNull())
    return norm.groupBy("kind", "id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def requested(jobs: DataFrame, kind: str, as_name: str = "id") -> DataFrame:
    """Distinct ids of one kind of job, as a one-column frame."""
    return jobs.filter(F.col("kind") == kind).select(F.col("id").alias(as_name)).distinct()


def finished_per_file(entities: DataFrame, file_ids: DataFrame | None = None) -> DataFrame:
    """Distinct finished entity keys per file, optionally only for the files in ``file_ids``."""
    e = entities.filter(F.col("status").isin(*FINISHED_ENTITY_STATUSES)).select("file_id", "entity_id")
    if file_ids is not None:
        e = e.join(cut(file_ids.select("file_id").distinct()), "file_id", "left_semi")
    return e.groupBy("file_id").agg(F.count_distinct("entity_id").alias("finished"))


def changeset_files(state: State, jobs: DataFrame) -> DataFrame:
    """Distinct ``(changeset_id, file_id)`` of in-progress files holding a requested changeset."""
    cs = cut(requested(jobs, "changeset", "changeset_id"))
    pairs = (state.sync_entities.select("changeset_id", "file_id")
             .join(cs, "changeset_id", "left_semi").distinct())
    files = state.sync_files.filter(F.col("status") == "inprogress").select("file_id", "sync_id")
    return pairs.join(files, "file_id")


def files_by_changesets(state: State, jobs: DataFrame) -> DataFrame:
    """In-progress files nominated by changeset jobs, with how many requested changesets each holds."""
    return (changeset_files(state, jobs)
            .groupBy("file_id", "sync_id")
            .agg(F.count(F.lit(1)).cast("int").alias("changesets")))


def close_files(files: DataFrame, entities: DataFrame, candidates: DataFrame | None, now):
    """Close candidate files whose total equals their finished entities.

    ``candidates`` is a frame with a ``file_id`` column, or None for every file. Returns
    ``(new_files, closed)`` where ``closed`` has ``file_id, sync_id, finished``.
    """
    open_files = files.filter(F.col("status") != "completed")
    if candidates is not None:
        open_files = open_files.join(cut(candidates.select("file_id").distinct()),
                                     "file_id", "left_semi")
        counts = finished_per_file(entities, open_files)
    else:
        counts = finished_per_file(entities)
    closed = (open_files.select("file_id", "sync_id", "total_entities")
              .join(counts, "file_id", "left")
              .withColumn("finished", F.coalesce("finished", F.lit(0)).cast("bigint"))
              .filter(F.col("total_entities") == F.col("finished"))
              .select("file_id", "sync_id", "finished"))
    return mark_files_completed(files, closed, now), closed


def mark_files_completed(files: DataFrame, closed: DataFrame, now) -> DataFrame:
    """Rewrite ``files``: rows named in ``closed`` become completed with ``end_date = now``."""
    hit = closed.select("file_id", F.lit(True).alias("_hit")).distinct()
    out = files.join(hit, "file_id", "left")
    return out.withColumns({
        "status": F.when(F.col("_hit"), F.lit("completed")).otherwise(F.col("status")),
        "end_date": F.when(F.col("_hit"), F.lit(now).cast("timestamp_ntz")).otherwise(F.col("end_date")),
    }).select(*files.columns)


def completed_files_per_run(files: DataFrame, run_ids: DataFrame | None = None) -> DataFrame:
    """Completed files per run id, optionally only for the runs in ``run_ids`` (column ``id``)."""
    f = files.filter(F.col("status") == "completed").select("sync_id")
    if run_ids is not None:
        f = f.join(run_ids.select(F.col("id").alias("sync_id")), "sync_id", "left_semi")
    return f.groupBy("sync_id").agg(F.count(F.lit(1)).alias("n"))


def close_syncs(runs: DataFrame, files: DataFrame, run_ids: DataFrame | None, now):
    """Close requested runs and their in-progress reruns whose totals equal the run's completed files.

    ``run_ids`` has an ``id`` column, or is None for every base run. A requested run X counts its
    own files, never its base's. Returns ``(new_runs, closed)`` with ``id, requested_id,
    completed_files``; a run closed by two requests is reported once, preferring its own request.
    """
    if run_ids is None:
        targets = runs.filter(F.col("base_sync_id").isNull())
        counts = completed_files_per_run(files)
    else:
        ids = run_ids.select("id").distinct()
        targets = runs.join(ids, "id", "left_semi")
        counts = completed_files_per_run(files, ids)
    x = (targets.select("id", "status", "total_files")
         .join(counts.withColumnRenamed("sync_id", "id"), "id", "left")
         .withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint")))
    itself = (x.filter((F.col("status") != "completed") & (F.col("total_files") == F.col("n")))
              .select("id", F.col("id").alias("requested_id"), F.col("n").alias("completed_files")))
    reruns = (runs.filter((F.col("status") == "inprogress") & F.col("base_sync_id").isNotNull())
              .select("id", "base_sync_id", "total_files")
              .join(x.select(F.col("id").alias("base_sync_id"), "n"), "base_sync_id")
              .filter(F.col("total_files") == F.col("n"))
              .select("id", F.col("base_sync_id").alias("requested_id"), F.col("n").alias("completed_files")))
    both = itself.unionByName(reruns)
    w = Window.partitionBy("id").orderBy((F.col("requested_id") != F.col("id")).asc(), "requested_id")
    closed = both.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
    return mark_runs_completed(runs, closed, now), closed


def mark_runs_completed(runs: DataFrame, closed: DataFrame, now) -> DataFrame:
    """Rewrite ``runs``: rows named in ``closed`` become completed with ``end_date = now``."""
    hit = closed.select("id", F.lit(True).alias("_hit")).distinct()
    out = runs.join(hit, "id", "left")
    return out.withColumns({
        "status": F.when(F.col("_hit"), F.lit("completed")).otherwise(F.col("status")),
        "end_date": F.when(F.col("_hit"), F.lit(now).cast("timestamp_ntz")).otherwise(F.col("end_date")),
    }).select(*runs.columns)


def close_cascade(state: State, jobs: DataFrame, now):
    """Changesets nominate files, files close and nominate runs, runs close; all in one plan.

    Returns ``(new_state, closed_files, closed_runs, nominations)`` where ``nominations`` holds
    ``(changeset_id, file_id, sync_id)`` for every file a changeset job nominated.
    """
    nominations = changeset_files(state, jobs)
    candidates = (nominations.select("file_id")
                  .unionByName(requested(jobs, "file", "file_id")).distinct())
    new_files, closed_files = close_files(state.sync_files, state.sync_entities, candidates, now)
    closed_files = cut(closed_files)
    run_ids = (closed_files.select(F.col("sync_id").alias("id"))
               .unionByName(requested(jobs, "sync")).distinct())
    new_runs, closed_runs = close_syncs(state.sync_runs, new_files, run_ids, now)
    new_state = state.with_tables(sync_files=new_files, sync_runs=new_runs)
    return new_state, closed_files, closed_runs, nominations


def closed_rows(closed_files: DataFrame, closed_runs: DataFrame) -> DataFrame:
    """Closed files and runs as ``(kind, id)`` rows."""
    return (closed_files.select(F.lit("file").alias("kind"), F.col("file_id").alias("id"))
            .unionByName(closed_runs.select(F.lit("sync").alias("kind"), "id")))


def closure_report(jobs: DataFrame, closed_files: DataFrame, closed_runs: DataFrame,
                   nominations: DataFrame) -> DataFrame:
    """What each requested job closed and which follow-up jobs it produced.

    Changeset jobs close nothing themselves (NULL lists) and invoke the files they nominate; a
    file job lists itself and invokes its run when it closed; a run job lists the runs it
    closed. Lists are sorted; counts are their lengths.
    """
    j = jobs.select("kind", "id").distinct()
    empty = F.array().cast("array<string>")
    by_cs = (nominations.groupBy(F.col("changeset_id").alias("id"))
             .agg(F.array_sort(F.collect_set("file_id")).alias("cs_invoked"))
             .withColumn("kind", F.lit("changeset")))
    by_file = closed_files.select(F.lit("file").alias("kind"), F.col("file_id").alias("id"),
                                  F.col("sync_id").alias("file_sync"))
    by_run = (closed_runs.groupBy(F.col("requested_id").alias("id"))
              .agg(F.array_sort(F.collect_set("id")).alias("run_closed"))
              .withColumn("kind", F.lit("sync")))
    r = (j.join(by_cs, ["kind", "id"], "left")
         .join(by_file, ["kind", "id"], "left")
         .join(by_run, ["kind", "id"], "left")
         .withColumn("_fhit", F.col("file_sync").isNotNull()))
    is_cs, is_file = F.col("kind") == "changeset", F.col("kind") == "file"
    closed_ids = (F.when(is_cs, F.lit(None).cast("array<string>"))
                  .when(is_file, F.when(F.col("_fhit"), F.array(F.col("id"))).otherwise(empty))
                  .otherwise(F.coalesce("run_closed", empty)))
    invoked = (F.when(is_cs, F.coalesce("cs_invoked", empty))
               .when(is_file & F.col("_fhit"), F.array(F.col("file_sync")))
               .otherwise(empty))
    return r.select(
        "kind", "id",
        F.size(closed_ids).cast("int").alias("closed_count"),
        closed_ids.alias("closed_ids"),
        F.size(invoked).cast("int").alias("invoked_job_count"),
        invoked.alias("invoked_jobs"),
    ).withColumn("closed_count", F.when(F.col("closed_ids").isNull(), F.lit(None).cast("int"))
                 .otherwise(F.col("closed_count")))


def close_all_finished(state: State, now):
    """Treat every file and every base run as requested. Returns ``(new_state, closed_runs)``."""
    new_files, closed_files = close_files(state.sync_files, state.sync_entities, None, now)
    new_runs, closed = close_syncs(state.sync_runs, new_files, None, now)
    kind = state.sync_runs.select("id", F.col("base_sync_id").isNotNull().alias("is_rerun"))
    result = closed.join(kind, "id").select("id", "is_rerun", "completed_files")
    return state.with_tables(sync_files=new_files, sync_runs=new_runs), closed_files, result


_REQ = """
  WITH req AS (
    SELECT kind, lower(trim(id)) AS id, ts FROM closure_requests
    WHERE id IS NOT NULL AND trim(id) <> ''),
  jobs AS (SELECT DISTINCT kind, id FROM req),
  ent AS (SELECT DISTINCT entity_id, lower(trim(file_id)) AS file_id, lower(trim(changeset_id)) AS changeset_id,
                 status FROM sync_entities),
  files AS (SELECT lower(trim(file_id)) AS file_id, lower(trim(sync_id)) AS sync_id, status, total_entities
            FROM sync_files),
  runs AS (SELECT lower(trim(id)) AS id, lower(trim(base_sync_id)) AS base_sync_id, status, total_files
           FROM sync_runs),
  fin AS (SELECT file_id, count(DISTINCT entity_id) AS finished FROM ent
          WHERE status IN ('completed', 'not_synced') GROUP BY file_id)
"""

# Distinct (kind, id) closure jobs with request counts and first and last request time.
CLOSURE_REQUEST_BATCH_SQL = """
SELECT kind, lower(trim(id)) AS id, count(*) AS requests, min(ts) AS first_ts, max(ts) AS last_ts
FROM closure_requests WHERE id IS NOT NULL AND trim(id) <> '' GROUP BY 1, 2
"""

# In-progress files holding an entity of a requested changeset.
FILES_BY_CHANGESETS_SQL = _REQ + """
SELECT f.file_id, f.sync_id, count(DISTINCT e.changeset_id)::INTEGER AS changesets
FROM ent e JOIN jobs j ON j.kind = 'changeset' AND j.id = e.changeset_id
JOIN files f ON f.file_id = e.file_id AND f.status = 'inprogress'
GROUP BY 1, 2
"""

# Directly requested files whose total equals their finished entities.
CLOSE_FILES_SQL = _REQ + """
SELECT f.file_id, f.sync_id, coalesce(fin.finished, 0) AS finished
FROM files f JOIN (SELECT DISTINCT id FROM jobs WHERE kind = 'file') j ON j.id = f.file_id
LEFT JOIN fin ON fin.file_id = f.file_id
WHERE f.status <> 'completed' AND f.total_entities = coalesce(fin.finished, 0)
"""

# Requested runs and their in-progress reruns whose totals equal the run's completed files.
CLOSE_SYNCS_SQL = _REQ + """,
  x AS (SELECT r.id, r.status, r.total_files,
               (SELECT count(*) FROM files f WHERE f.sync_id = r.id AND f.status = 'completed') AS n
        FROM runs r WHERE r.id IN (SELECT id FROM jobs WHERE kind = 'sync')),
  c AS (SELECT id, id AS requested_id, n AS completed_files, 0 AS pref FROM x
        WHERE status <> 'completed' AND total_files = n
        UNION ALL
        SELECT r.id, x.id, x.n, 1 FROM runs r JOIN x ON r.base_sync_id = x.id
        WHERE r.status = 'inprogress' AND r.total_files = x.n)
SELECT id, requested_id, completed_files FROM c
QUALIFY row_number() OVER (PARTITION BY id ORDER BY pref, requested_id) = 1
"""

# Every newly closed file and run after the changeset -> file -> run cascade.
CLOSE_CASCADE_SQL = _REQ + """,
  nominated AS (SELECT DISTINCT f.file_id FROM ent e
                JOIN jobs j ON j.kind = 'changeset' AND j.id = e.changeset_id
                JOIN files f ON f.file_id = e.file_id AND f.status = 'inprogress'),
  cand AS (SELECT file_id FROM nominated UNION SELECT id FROM jobs WHERE kind = 'file'),
  closed_f AS (SELECT f.file_id, f.sync_id FROM files f JOIN cand USING (file_id)
               LEFT JOIN fin USING (file_id)
               WHERE f.status <> 'completed' AND f.total_entities = coalesce(fin.finished, 0)),
  files2 AS (SELECT f.file_id, f.sync_id,
                    CASE WHEN c.file_id IS NOT NULL THEN 'completed' ELSE f.status END AS status
             FROM files f LEFT JOIN closed_f c USING (file_id)),
  rq AS (SELECT sync_id AS id FROM closed_f UNION SELECT id FROM jobs WHERE kind = 'sync'),
  x AS (SELECT r.id, r.status, r.total_files,
               (SELECT count(*) FROM files2 f WHERE f.sync_id = r.id AND f.status = 'completed') AS n
        FROM runs r WHERE r.id IN (SELECT id FROM rq)),
  closed_r AS (SELECT id FROM x WHERE status <> 'completed' AND total_files = n
               UNION SELECT r.id FROM runs r JOIN x ON r.base_sync_id = x.id
               WHERE r.status = 'inprogress' AND r.total_files = x.n)
SELECT 'file' AS kind, file_id AS id FROM closed_f UNION ALL SELECT 'sync', id FROM closed_r
"""

# Every file and base run treated as requested: the runs that close now.
CLOSE_ALL_FINISHED_SQL = _REQ + """,
  closed_f AS (SELECT f.file_id FROM files f LEFT JOIN fin USING (file_id)
               WHERE f.status <> 'completed' AND f.total_entities = coalesce(fin.finished, 0)),
  files2 AS (SELECT f.sync_id, CASE WHEN c.file_id IS NOT NULL THEN 'completed' ELSE f.status END AS status
             FROM files f LEFT JOIN closed_f c USING (file_id)),
  n AS (SELECT sync_id, count(*) AS n FROM files2 WHERE status = 'completed' GROUP BY 1),
  x AS (SELECT r.id, r.status, r.total_files, coalesce(n.n, 0) AS n FROM runs r
        LEFT JOIN n ON n.sync_id = r.id WHERE r.base_sync_id IS NULL),
  c AS (SELECT id, n FROM x WHERE status <> 'completed' AND total_files = n
        UNION ALL SELECT r.id, x.n FROM runs r JOIN x ON r.base_sync_id = x.id
        WHERE r.status = 'inprogress' AND r.total_files = x.n)
SELECT DISTINCT c.id, r.base_sync_id IS NOT NULL AS is_rerun, c.n AS completed_files
FROM c JOIN runs r USING (id)
"""
