"""Write jobs: registrations, patches, reruns and purges from the request log.

Each job validates the requests of its route, writes the quarantined ones with their errors,
answers the valid ones in ``seq`` order, writes every table it changes into a new snapshot
folder and returns its result read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncledger.operators import patch as P
from syncledger.operators import register as R
from syncledger.operators import rerun as RR
from syncledger.operators.validate import request_errors
from syncledger.plans.common import job_dir, resolve_now, write_result
from syncledger.session import cut, stored
from syncledger.sources.requests import on_route, request_items
from syncledger.sources.state import read_api_requests, read_state, write_table


def _route_items(spark, data_dir, route, out):
    """Valid items of one route; the route's quarantined requests are written to ``out``."""
    log = on_route(read_api_requests(spark, data_dir), route)
    checked = cut(request_errors(log))
    write_result(checked.filter("NOT valid"), out, "quarantine")
    ok = checked.filter("valid").select("request_id")
    return request_items(log, keep_empty=True).join(ok, "request_id", "left_semi")


def register_syncs(spark: SparkSession, data_dir: str, out_dir=None) -> DataFrame:
    """POST /sync: register new runs; writes sync_runs with the created runs."""
    out = job_dir(spark, "register_syncs", out_dir)
    state = read_state(spark, data_dir)
    reqs = R.sync_requests(_route_items(spark, data_dir, "POST /sync", out))
    outcomes, created = R.register_syncs(state.sync_runs, reqs)
    res = write_result(outcomes, out)
    created = write_result(created, out, "created")
    write_table(state.sync_runs.unionByName(created), out, "sync_runs")
    return res.select("request_id", "seq", "sync_id", "outcome")


def full_sync_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-run requests that collide with an existing full run of their layer and geometry."""
    out = job_dir(spark, "full_sync_conflicts", None)
    state = read_state(spark, data_dir)
    reqs = R.sync_requests(_route_items(spark, data_dir, "POST /sync", out))
    return R.full_sync_conflicts(state.sync_runs, reqs)


def _files_job(spark, data_dir, out_dir, name, rerun_only):
    out = job_dir(spark, name, out_dir)
    state = read_state(spark, data_dir)
    reqs = R.file_requests(_route_items(spark, data_dir, "POST /sync/{id}/file", out))
    r, created = R.register_files(state.sync_runs, state.sync_files, reqs, rerun_only)
    res = write_result(r.select("request_id", "seq", "file_id", "sync_id", "outcome",
                                F.col("path_base").alias("base_sync_id")), out)
    created = write_result(created, out, "created")
    write_table(state.sync_files.unionByName(created), out, "sync_files")
    return res


def register_files(spark: SparkSession, data_dir: str, out_dir=None) -> DataFrame:
    """POST /sync/{id}/file: register single files; rerun files go to the base run."""
    return _files_job(spark, data_dir, out_dir, "register_files", False).select(
        "request_id", "file_id", "sync_id", "outcome")


def register_rerun_files(spark: SparkSession, data_dir: str, out_dir=None) -> DataFrame:
    """The rerun half of single-file registration."""
    return _files_job(spark, data_dir, out_dir, "register_rerun_files", True).select(
        "request_id", "file_id", "base_sync_id", "outcome")


def register_files_bulk(spark: SparkSession, data_dir: str, out_dir=None) -> DataFrame:
    """POST /sync/{id}/file/_bulk: all or nothing per request."""
    out = job_dir(spark, "register_files_bulk", out_dir)
    state = read_state(spark, data_dir)
    reqs = R.file_requests(_route_items(spark, data_dir, "POST /sync/{id}/file/_bulk", out))
    outcomes, created = R.register_files_bulk(state.sync_runs, state.sync_files, reqs)
    res = write_result(outcomes, out)
    created = write_result(created, out, "created")
    write_table(state.sync_files.unionByName(created), out, "sync_files")
    return res


def register_entities(spark: SparkSession, data_dir: str, out_dir=None) -> DataFrame:
    """POST /file/{id}/entity: register single entities."""
    out = job_dir(spark, "register_entities", out_dir)
    state = read_state(spark, data_dir)
    reqs = R.entity_requests(_route_items(spark, data_dir, "POST /file/{id}/entity", out))
    outcomes, created = R.register_entities(state.sync_files, state.sync_entities, state.changesets, reqs)
    res = write_result(outcomes, out)
    created = write_result(created, out, "created")
    write_table(state.sync_entities.unionByName(created), out, "sync_entities")
    return res


def _bulk_entities(spark, data_dir, out_dir, name):
    out = job_dir(spark, name, out_dir)
    state = read_state(spark, data_dir)
    reqs = stored(R.entity_requests(_route_items(spark, data_dir, "POST /file/{id}/entity/_bulk", out)), "requests")
    outcomes, _, inserted, upserted = R.register_entities_bulk(
        state.sync_runs, state.sync_files, state.sync_entities, state.changesets, reqs)
    res = write_result(outcomes, out)
    inserted = write_result(inserted, out, "inserted")
    upserted = write_result(upserted, out, "upserted")
    ents = P.apply_entity_rows(state.sync_entities, upserted)
    new_keys = upserted.join(R.named_entities(state.sync_entities, upserted).select("file_id", "entity_id"), ["file_id", "entity_id"], "left_anti")
    ents = ents.unionByName(inserted).unionByName(new_keys.select(*state.sync_entities.columns))
    write_table(ents, out, "sync_entities")
    return res, upserted


def register_entities_bulk(spark: SparkSession, data_dir: str, out_dir=None) -> DataFrame:
    """POST /file/{id}/entity/_bulk, with rerun upserts for files whose run has a rerun."""
    res, _ = _bulk_entities(spark, data_dir, out_dir, "register_entities_bulk")
    return res.select("request_id", "outcome", "created", "previously_completed")


def upsert_rerun_entities(spark: SparkSession, data_dir: str, out_dir=None) -> DataFrame:
    """Final stored rows of the keys that rerun-mode bulk registrations wrote."""
    _, upserted = _bulk_entities(spark, data_dir, out_dir, "upsert_rerun_entities")
    return upserted.select("file_id", "entity_id", "changeset_id", "status", "action", "fail_reason")


def register_changesets(spark: SparkSession, data_dir: str, out_dir=None) -> DataFrame:
    """POST /changeset: register changesets."""
    out = job_dir(spark, "register_changesets", out_dir)
    state = read_state(spark, data_dir)
    outcomes, created = R.register_changesets(state.changesets,
                                              _route_items(spark, data_dir, "POST /changeset", out))
    res = write_result(outcomes, out)
    created = write_result(created, out, "created")
    write_table(state.changesets.unionByName(created), out, "changesets")
    return res


# ---------------------------------------------------------------- patches

def _sync_patches(spark, data_dir, out_dir, name):
    out = job_dir(spark, name, out_dir)
    state = read_state(spark, data_dir)
    reqs = P.sync_patch_requests(_route_items(spark, data_dir, "PATCH /sync/{id}", out))
    outcomes, final = P.patch_syncs(state.sync_runs, reqs)
    write_result(outcomes, out, "outcomes")
    final = write_result(final, out)
    cols = [s for _, s, _ in P.SYNC_PATCH_FIELDS] + ["metadata"]
    write_table(P.apply_run_rows(state.sync_runs, final, cols), out, "sync_runs")
    return final


def patch_syncs(spark: SparkSession, data_dir: str, out_dir=None) -> DataFrame:
    """PATCH /sync/{id}: final rows of the patched runs."""
    return _sync_patches(spark, data_dir, out_dir, "patch_syncs").select(
        "id", "dump_date", "start_date", "end_date", "status", "layer_id", "total_files", "geometry_type", "metadata")


def merge_sync_metadata(spark: SparkSession, data_dir: str, out_dir=None) -> DataFrame:
    """Final metadata of every patched run after successive shallow merges."""
    return _sync_patches(spark, data_dir, out_dir, "merge_sync_metadata").select("id", "metadata")


def patch_files(spark: SparkSession, data_dir: str, out_dir=None) -> DataFrame:
    """PATCH /sync/{id}/file/{fileId}: new declared entity totals."""
    out = job_dir(spark, "patch_files", out_dir)
    state = read_state(spark, data_dir)
    outcomes, final = P.patch_files(state.sync_runs, state.sync_files,
                                    _route_items(spark, data_dir, "PATCH /sync/{id}/file/{fileId}", out))
    write_result(outcomes, out, "outcomes")
    final = write_result(final, out)
    write_table(P.apply_file_totals(state.sync_files, final), out, "sync_files")
    return final


def patch_entities(spark: SparkSession, data_dir: str, out_dir=None) -> DataFrame:
    """PATCH /file/{fileId}/entity/{entityId}: final rows of the patched entities."""
    out = job_dir(spark, "patch_entities", out_dir)
    state = read_state(spark, data_dir)
    reqs = stored(R.entity_requests(_route_items(spark, data_dir, "PATCH /file/{id}/entity/{entityId}", out)), "requests")
    outcomes, final = P.patch_entities(state.sync_files, state.sync_entities, state.changesets, reqs)
    write_result(outcomes, out, "outcomes")
    final = write_result(final, out)
    write_table(P.apply_entity_rows(state.sync_entities, final), out, "sync_entities")
    return final.select("file_id", "entity_id", "changeset_id", "status", "action", "fail_reason")


def patch_entities_bulk(spark: SparkSession, data_dir: str, out_dir=None) -> DataFrame:
    """PATCH /entity/_bulk: all or nothing per request."""
    out = job_dir(spark, "patch_entities_bulk", out_dir)
    state = read_state(spark, data_dir)
    reqs = stored(R.entity_requests(_route_items(spark, data_dir, "PATCH /entity/_bulk", out), file_from_path=False), "requests")
    outcomes, final = P.patch_entities_bulk(state.sync_entities, state.changesets, reqs)
    res = write_result(outcomes, out)
    final = write_result(final, out, "final")
    write_table(P.apply_entity_rows(state.sync_entities, final), out, "sync_entities")
    return res


def patch_changesets(spark: SparkSession, data_dir: str, out_dir=None) -> DataFrame:
    """PATCH /changeset/{id}: set or clear the upstream changeset number."""
    out = job_dir(spark, "patch_changesets", out_dir)
    state = read_state(spark, data_dir)
    outcomes, final = P.patch_changesets(state.changesets, _route_items(spark, data_dir, "PATCH /changeset/{id}", out))
    write_result(outcomes, out, "outcomes")
    final = write_result(final, out)
    write_table(P.apply_changeset_rows(state.changesets, final), out, "changesets")
    return final.select("changeset_id", "osm_id")


def complete_changeset_entities(spark: SparkSession, data_dir: str, out_dir=None) -> DataFrame:
    """PATCH /changeset/{id}/entities: complete every entity of the changeset."""
    out = job_dir(spark, "complete_changeset_entities", out_dir)
    state = read_state(spark, data_dir)
    outcomes, changed = P.complete_changeset_entities(
        state.changesets, state.sync_entities, _route_items(spark, data_dir, "PATCH /changeset/{id}/entities", out))
    write_result(outcomes, out, "outcomes")
    changed = write_result(changed, out)
    write_table(P.apply_completed(state.sync_entities, changed), out, "sync_entities")
    return changed


def purge_cascade(spark: SparkSession, data_dir: str, cutoff="2024-04-01 00:00:00", out_dir=None) -> DataFrame:
    """Delete runs started before ``cutoff`` with everything depending on them."""
    out = job_dir(spark, "purge_cascade", out_dir)
    new_state, counts = P.purge_cascade(read_state(spark, data_dir), cutoff)
    for name, df in new_state.items():
        write_table(df, out, name)
    return write_result(counts, out)


# ---------------------------------------------------------------- reruns

def _admission(spark, data_dir, out):
    state = read_state(spark, data_dir)
    reqs = cut(RR.rerun_requests(_route_items(spark, data_dir, "POST /sync/{id}/rerun", out)))
    asked = reqs.select(F.col("sync_id").alias("id"))
    closing = RR.rerun_candidates(state.sync_runs, state.sync_files, state.sync_entities, asked).filter("closes_instead")
    return state, write_result(RR.admit_reruns(state.sync_runs, reqs, closing), out, "admission")


def _rerun_step(spark, data_dir, out_dir, name, effect, tables, now):
    """One effect of the admitted reruns; writes ``tables`` changed by this effect alone."""
    now = resolve_now(now)
    out = job_dir(spark, name, out_dir)
    state, adm = _admission(spark, data_dir, out)
    fx = RR.rerun_effects(state, adm.filter(F.col("outcome") == "admitted"), now)
    result = write_result(fx[effect], out, effect)
    alone = {k: v if k == "go" else v.filter(F.lit(False)) for k, v in fx.items()} | {effect: result}
    for table in tables:
        write_table(RR.TABLES_AFTER[table](state, alone, now), out, table)
    return result


def admit_reruns(spark: SparkSession, data_dir: str, out_dir=None) -> DataFrame:
    """Admission decision for every rerun request."""
    out = job_dir(spark, "admit_reruns", out_dir)
    _, adm = _admission(spark, data_dir, out)
    return adm.select("request_id", "sync_id", "rerun_id", "outcome", "run_number", "flag")


def rerun_syncs(spark: SparkSession, data_dir: str, now=None, out_dir=None) -> DataFrame:
    """The whole rerun job; writes all five tables."""
    now = resolve_now(now)
    out = job_dir(spark, "rerun_syncs", out_dir)
    state, adm = _admission(spark, data_dir, out)
    fx = RR.rerun_effects(state, adm.filter(F.col("outcome") == "admitted"), now)
    fx = {k: v if k in ("admitted", "go") else write_result(v, out, k) for k, v in fx.items()}
    for table, after in RR.TABLES_AFTER.items():
        write_table(after(state, fx, now), out, table)
    write_table(state.changesets, out, "changesets")
    return write_result(RR.rerun_outcomes(adm, fx["closed"]), out, "outcomes")


def prune_empty_files(spark: SparkSession, data_dir: str, now=None, out_dir=None) -> DataFrame:
    """Files without entities deleted from the admitted bases; writes sync_files and entity_history without them."""
    return _rerun_step(spark, data_dir, out_dir, "prune_empty_files", "pruned", ["sync_files", "entity_history"], now)


def close_pruned_syncs(spark: SparkSession, data_dir: str, now=None, out_dir=None) -> DataFrame:
    """Admitted bases closed by pruning their empty files; writes sync_runs with them."""
    return _rerun_step(spark, data_dir, out_dir, "close_pruned_syncs", "closed", ["sync_runs"], now)


def archive_entities(spark: SparkSession, data_dir: str, now=None, out_dir=None) -> DataFrame:
    """History rows appended before the reset; writes entity_history with them."""
    return _rerun_step(spark, data_dir, out_dir, "archive_entities", "archive", ["entity_history"], now)


def reopen_files(spark: SparkSession, data_dir: str, now=None, out_dir=None) -> DataFrame:
    """Base files holding not_synced entities, reopened when the flag is on; writes sync_files with them."""
    return _rerun_step(spark, data_dir, out_dir, "reopen_files", "reopened", ["sync_files"], now)


def close_dangling_files(spark: SparkSession, data_dir: str, now=None, out_dir=None) -> DataFrame:
    """Finished in-progress base files closed when the flag is off; writes sync_files with them."""
    return _rerun_step(spark, data_dir, out_dir, "close_dangling_files", "dangling", ["sync_files"], now)


def reset_entities(spark: SparkSession, data_dir: str, now=None, out_dir=None) -> DataFrame:
    """Unfinished base entities marked inrerun; writes sync_entities with them."""
    return _rerun_step(spark, data_dir, out_dir, "reset_entities", "reset", ["sync_entities"], now)


def new_rerun_rows(spark: SparkSession, data_dir: str, now=None, out_dir=None) -> DataFrame:
    """The new rerun run rows; writes sync_runs with them."""
    return _rerun_step(spark, data_dir, out_dir, "new_rerun_rows", "new_runs", ["sync_runs"], now)


def rerun_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed base runs that may be rerun now."""
    s = read_state(spark, data_dir)
    return RR.rerun_candidates(s.sync_runs, s.sync_files, s.sync_entities)
