"""Closure jobs over a snapshot folder and its closure request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncledger.operators import closure as ops
from syncledger.plans.common import job_dir, resolve_now, write_result
from syncledger.sources.state import read_closure_requests, read_state, write_table


def _jobs(spark, data_dir):
    return ops.closure_jobs(read_closure_requests(spark, data_dir))


def closure_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closure requests collapsed to distinct (kind, id) jobs with repeat counts."""
    return _jobs(spark, data_dir)


def files_by_changesets(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-progress files that the requested changesets nominate for closure."""
    return ops.files_by_changesets(read_state(spark, data_dir), _jobs(spark, data_dir))


def close_files(spark: SparkSession, data_dir: str, now=None, out_dir=None) -> DataFrame:
    """Close directly requested files; writes the new ``sync_files``."""
    now, state, jobs = resolve_now(now), read_state(spark, data_dir), _jobs(spark, data_dir)
    out = job_dir(spark, "close_files", out_dir)
    _, closed = ops.close_files(state.sync_files, state.sync_entities,
                                ops.requested(jobs, "file", "file_id"), now)
    closed = write_result(closed, out)
    write_table(ops.mark_files_completed(state.sync_files, closed, now), out, "sync_files")
    return closed


def close_syncs(spark: SparkSession, data_dir: str, now=None, out_dir=None) -> DataFrame:
    """Close requested runs and their in-progress reruns; writes the new ``sync_runs``."""
    now, state, jobs = resolve_now(now), read_state(spark, data_dir), _jobs(spark, data_dir)
    out = job_dir(spark, "close_syncs", out_dir)
    _, closed = ops.close_syncs(state.sync_runs, state.sync_files, ops.requested(jobs, "sync"), now)
    closed = write_result(closed, out)
    write_table(ops.mark_runs_completed(state.sync_runs, closed, now), out, "sync_runs")
    return closed


def _cascade(spark, data_dir, now, out_dir, name):
    now, state, jobs = resolve_now(now), read_state(spark, data_dir), _jobs(spark, data_dir)
    out = job_dir(spark, name, out_dir)
    _, closed_files, closed_runs, nominations = ops.close_cascade(state, jobs, now)
    closed_files = write_result(closed_files, out, "closed_files")
    closed_runs = write_result(closed_runs, out, "closed_runs")
    write_table(ops.mark_files_completed(state.sync_files, closed_files, now), out, "sync_files")
    write_table(ops.mark_runs_completed(state.sync_runs, closed_runs, now), out, "sync_runs")
    report = write_result(ops.closure_report(jobs, closed_files, closed_runs, nominations), out, "report")
    return closed_files, closed_runs, report


def close_cascade(spark: SparkSession, data_dir: str, now=None, out_dir=None) -> DataFrame:
    """Run every closure request through changesets, files and runs; returns what closed."""
    closed_files, closed_runs, _ = _cascade(spark, data_dir, now, out_dir, "close_cascade")
    return ops.closed_rows(closed_files, closed_runs)


def closure_report(spark: SparkSession, data_dir: str, now=None, out_dir=None) -> DataFrame:
    """Per distinct closure job: what it closed and which follow-up jobs it produced."""
    return _cascade(spark, data_dir, now, out_dir, "closure_report")[2]


def close_all_finished(spark: SparkSession, data_dir: str, now=None, out_dir=None) -> DataFrame:
    """Treat every file and base run as requested and report the runs that are finished now."""
    now, state = resolve_now(now), read_state(spark, data_dir)
    out = job_dir(spark, "close_all_finished", out_dir)
    _, closed_files = ops.close_files(state.sync_files, state.sync_entities, None, now)
    closed_files = write_result(closed_files, out, "closed_files")
    files = write_table(ops.mark_files_completed(state.sync_files, closed_files, now), out, "sync_files")
    _, closed = ops.close_syncs(state.sync_runs, files, None, now)
    closed = write_result(closed, out, "closed_runs")
    write_table(ops.mark_runs_completed(state.sync_runs, closed, now), out, "sync_runs")
    kind = state.sync_runs.select("id", F.col("base_sync_id").isNotNull().alias("is_rerun"))
    return closed.join(kind, "id").select("id", "is_rerun", "completed_files")
