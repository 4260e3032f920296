"""Filters, lookups and top-1 per group over runs, files, entities and changesets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncledger.functions.jsonfn import fix_diff_kind, is_fix_diff, metadata_keys
from syncledger.functions.timefn import ntz_micros
from syncledger.session import cut


def filter_syncs(runs: DataFrame, statuses=None, layer_ids=None, geometry_types=None,
                 is_full=None, is_rerun=None) -> DataFrame:
    """Runs meeting every given filter; no filter returns every run.

    ``is_rerun`` tests ``run_number`` (true: > 0, false: = 0), never ``base_sync_id``.
    """
    cond = F.lit(True)
    if statuses is not None:
        cond &= F.col("status").isin(list(statuses))
    if layer_ids is not None:
        cond &= F.col("layer_id").isin(list(layer_ids))
    if geometry_types is not None:
        cond &= F.col("geometry_type").isin(list(geometry_types))
    if is_full is not None:
        cond &= F.col("is_full") == F.lit(bool(is_full))
    if is_rerun is not None:
        cond &= (F.col("run_number") > 0) if is_rerun else (F.col("run_number") == 0)
    return runs.filter(cond)


def latest_candidates(runs: DataFrame) -> DataFrame:
    """Base runs that may be the latest: not fix-diff, unless they failed."""
    return runs.filter((F.col("run_number") == 0)
                       & (~is_fix_diff("metadata") | (F.col("status") == "failed")))


def latest_syncs(runs: DataFrame) -> DataFrame:
    """Per (layer, geometry), the newest candidate by dump date, then start date, then smallest id.

    Written as a min over an ordering struct, so each task keeps one row per group before the
    shuffle however many runs a busy layer has.
    """
    order = F.struct(
        (-ntz_micros(F.col("dump_date"))).alias("d"),
        (-ntz_micros(F.col("start_date"))).alias("s"),
        F.col("id").alias("id"),
        F.col("dump_date").alias("dump_date"),
        F.col("start_date").alias("start_date"),
        F.col("status").alias("status"),
    )
    best = (latest_candidates(runs).groupBy("layer_id", "geometry_type")
            .agg(F.min(order).alias("b")))
    return best.select("layer_id", "geometry_type", "b.id", "b.dump_date", "b.start_date", "b.status")


def last_reruns(runs: DataFrame) -> DataFrame:
    """Per base id: rerun count and the rerun with the largest run_number (ties: smallest id)."""
    pick = F.struct((-F.col("run_number")).alias("k"), F.col("id").alias("id"),
                    F.col("run_number").alias("run_number"), F.col("status").alias("status"))
    return (runs.filter(F.col("base_sync_id").isNotNull())
            .groupBy(F.col("base_sync_id").alias("id"))
            .agg(F.count(F.lit(1)).cast("int").alias("rerun_count"), F.min(pick).alias("last")))


def syncs_with_last_rerun(runs: DataFrame) -> DataFrame:
    """Every run with its highest-numbered rerun, if it has one."""
    return (runs.select("id", "status").join(last_reruns(runs), "id", "left")
            .select("id", "status",
                    F.coalesce("rerun_count", F.lit(0)).cast("int").alias("rerun_count"),
                    F.col("last.id").alias("last_rerun_id"),
                    F.col("last.run_number").alias("last_run_number"),
                    F.col("last.status").alias("last_rerun_status")))


def find_syncs(runs: DataFrame, probes: DataFrame) -> DataFrame:
    """Runs equal to a probe row on every probe column, with the probe's columns kept."""
    return runs.join(probes, list(probes.columns), "inner")


def find_full_syncs(runs: DataFrame) -> DataFrame:
    """Each (layer, geometry) pair's full runs; ``full_runs`` above 1 shows a second full run."""
    probes = runs.select("layer_id", "geometry_type", F.lit(True).alias("is_full")).distinct()
    hits = find_syncs(runs, probes)
    counts = hits.groupBy("layer_id", "geometry_type").agg(F.count(F.lit(1)).cast("int").alias("full_runs"))
    return hits.join(counts, ["layer_id", "geometry_type"]).select(
        "layer_id", "geometry_type", "id", "status", "full_runs")


def resolve_closure_targets(state, jobs: DataFrame) -> DataFrame:
    """Each closure job's target looked up in the table of its kind, with found and status."""
    targets = (state.changesets.select(F.lit("changeset").alias("kind"), F.col("changeset_id").alias("id"),
                                       F.lit(None).cast("string").alias("status"))
               .unionByName(state.sync_files.select(F.lit("file").alias("kind"),
                                                    F.col("file_id").alias("id"), "status"))
               .unionByName(state.sync_runs.select(F.lit("sync").alias("kind"), "id", "status"))
               .join(jobs.select("kind", "id"), ["kind", "id"], "left_semi")
               .dropDuplicates(["kind", "id"])
               .withColumn("found", F.lit(True)))
    return (jobs.select("kind", "id", "requests").join(targets, ["kind", "id"], "left")
            .select("kind", "id", "requests", F.coalesce("found", F.lit(False)).alias("found"), "status"))


def entity_rows(entities: DataFrame, keys: DataFrame) -> DataFrame:
    """Stored entity rows for the ``(file_id, entity_id)`` keys given, exact repeats once."""
    return (entities.join(cut(keys.select("file_id", "entity_id").distinct()),
                          ["file_id", "entity_id"], "left_semi")
            .dropDuplicates(["file_id", "entity_id"]))


def lookup_entities(entities: DataFrame, probes: DataFrame) -> DataFrame:
    """Distinct ``(file_id, entity_id)`` probes with whether they exist and their stored values."""
    p = probes.select("file_id", "entity_id").distinct()
    found = entity_rows(entities, p).select("file_id", "entity_id", "status", "changeset_id",
                                            F.lit(True).alias("found"))
    return p.join(found, ["file_id", "entity_id"], "left").select(
        "file_id", "entity_id", F.coalesce("found", F.lit(False)).alias("found"), "status", "changeset_id")


def count_existing(entities: DataFrame, sent: DataFrame) -> DataFrame:
    """Per request: distinct sent ``(file_id, entity_id)`` keys and how many already exist.

    ``sent`` holds ``request_id, file_id, entity_id``.
    """
    keys = sent.select("request_id", "file_id", "entity_id").distinct()
    stored = entity_rows(entities, keys).select("file_id", "entity_id", "status")
    j = keys.join(stored, ["file_id", "entity_id"], "left")
    return j.groupBy("request_id", "file_id").agg(
        F.count(F.lit(1)).cast("int").alias("sent"),
        F.count("status").cast("int").alias("existing"),
        F.count(F.when(F.col("status") != "inrerun", 1)).cast("int").alias("existing_not_inrerun"),
    )


def classify_fix_diff(runs: DataFrame) -> DataFrame:
    """How each run's ``isFixDiff`` flag is written, and its number of metadata keys."""
    return runs.select("id", fix_diff_kind("metadata").alias("fix_diff"),
                       metadata_keys("metadata").cast("int").alias("metadata_keys"))


_RUNS = """
WITH runs AS (SELECT * REPLACE (lower(trim(id)) AS id, lower(trim(base_sync_id)) AS base_sync_id) FROM sync_runs),
fd AS (SELECT *, coalesce(json_extract(metadata, '$.isFixDiff')::VARCHAR = '"true"', false) AS fix_diff FROM runs)
"""

# Runs with no filter given: every run, columns unchanged.
FILTER_SYNCS_SQL = _RUNS + "SELECT * FROM runs"

# Newest base run per layer and geometry, skipping fix-diff runs unless they failed.
LATEST_SYNCS_SQL = _RUNS + """
SELECT layer_id, geometry_type, id, dump_date, start_date, status FROM fd
WHERE run_number = 0 AND (NOT fix_diff OR status = 'failed')
QUALIFY row_number() OVER (PARTITION BY layer_id, geometry_type
                           ORDER BY dump_date DESC, start_date DESC, id) = 1
"""

# Every run with its highest-numbered rerun.
SYNCS_WITH_LAST_RERUN_SQL = _RUNS + """,
last AS (SELECT base_sync_id, count(*) OVER (PARTITION BY base_sync_id) AS n, id, run_number, status
         FROM runs WHERE base_sync_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY base_sync_id ORDER BY run_number DESC, id) = 1)
SELECT r.id, r.status, coalesce(l.n, 0)::INTEGER, l.id, l.run_number, l.status
FROM runs r LEFT JOIN last l ON l.base_sync_id = r.id
"""

# Full runs of every layer and geometry pair, with the pair's count of full runs.
FIND_FULL_SYNCS_SQL = _RUNS + """
SELECT layer_id, geometry_type, id, status,
       (count(*) OVER (PARTITION BY layer_id, geometry_type))::INTEGER AS full_runs
FROM runs WHERE is_full
"""

# Closure request targets looked up in the table of their kind.
RESOLVE_CLOSURE_TARGETS_SQL = """
WITH j AS (SELECT kind, lower(trim(id)) AS id, count(*) AS requests FROM closure_requests
           WHERE id IS NOT NULL AND trim(id) <> '' GROUP BY 1, 2),
t AS (SELECT DISTINCT 'changeset' AS kind, lower(trim(changeset_id)) AS id, NULL::VARCHAR AS status FROM changesets
      UNION ALL SELECT 'file', lower(trim(file_id)), status FROM sync_files
      UNION ALL SELECT 'sync', lower(trim(id)), status FROM sync_runs)
SELECT j.kind, j.id, j.requests, t.kind IS NOT NULL AS found, t.status
FROM j LEFT JOIN t ON t.kind = j.kind AND t.id = j.id
"""

# How each run writes its isFixDiff flag.
CLASSIFY_FIX_DIFF_SQL = _RUNS + """
SELECT id,
  CASE WHEN metadata IS NULL OR json_extract(metadata, '$.isFixDiff') IS NULL THEN 'absent'
       WHEN json_extract(metadata, '$.isFixDiff')::VARCHAR = '"true"' THEN 'string_true'
       WHEN json_extract(metadata, '$.isFixDiff')::VARCHAR = 'true' THEN 'boolean_true'
       ELSE 'other' END AS fix_diff,
  coalesce(len(json_keys(metadata)), 0)::INTEGER AS metadata_keys
FROM runs
"""
