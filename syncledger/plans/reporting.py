"""Read-only jobs: lookups, filters and reports over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from syncledger.operators import closure as closure_ops
from syncledger.operators import history, lookup, reports
from syncledger.sources.state import read_closure_requests, read_raw, read_state


def filter_syncs(spark: SparkSession, data_dir: str, statuses=None, layer_ids=None,
                 geometry_types=None, is_full=None, is_rerun=None) -> DataFrame:
    """Runs matching the optional filters; none given returns every run."""
    return lookup.filter_syncs(read_state(spark, data_dir).sync_runs, statuses, layer_ids,
                               geometry_types, is_full, is_rerun)


def latest_syncs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest base run of every layer and geometry."""
    return lookup.latest_syncs(read_state(spark, data_dir).sync_runs)


def syncs_with_last_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run with its highest-numbered rerun."""
    return lookup.syncs_with_last_rerun(read_state(spark, data_dir).sync_runs)


def find_full_syncs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full runs of every layer and geometry pair."""
    return lookup.find_full_syncs(read_state(spark, data_dir).sync_runs)


def resolve_closure_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id named by closure requests, looked up in the table of its kind."""
    jobs = closure_ops.closure_jobs(read_closure_requests(spark, data_dir))
    return lookup.resolve_closure_targets(read_state(spark, data_dir), jobs)


def classify_fix_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each run's metadata writes its fix-diff flag."""
    return lookup.classify_fix_diff(read_state(spark, data_dir).sync_runs)


def sync_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion rolled up from entities to files to runs."""
    s = read_state(spark, data_dir)
    return reports.sync_progress(s.sync_runs, s.sync_files, s.sync_entities)


def layer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per layer and geometry: run counts and the latest base run's state."""
    s = read_state(spark, data_dir)
    return reports.layer_status(s.sync_runs, s.sync_files)


def file_closure_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each open file would or would not close on request."""
    s = read_state(spark, data_dir)
    return reports.file_closure_blockers(s.sync_files, s.sync_entities)


def rerun_family_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per base run with reruns or history: the family and its archive."""
    s = read_state(spark, data_dir)
    return reports.rerun_family_summary(s.sync_runs, s.entity_history, s.sync_files, s.sync_entities)


def entity_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archived entity: statuses across failed runs, then its current status."""
    s = read_state(spark, data_dir)
    return reports.entity_attempts(s.entity_history, s.sync_runs, s.sync_entities)


def changeset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per changeset: the entities, files and runs it spans."""
    s = read_state(spark, data_dir)
    return reports.changeset_summary(s.changesets, s.sync_entities, s.sync_files)


def fail_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed entities per geometry and normalised failure reason."""
    s = read_state(spark, data_dir)
    return reports.fail_reason_summary(s.sync_entities, s.sync_files, s.sync_runs)


def approx_distinct_entities_per_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct feature ids per layer."""
    s = read_state(spark, data_dir)
    return reports.approx_distinct_entities_per_layer(s.sync_entities, s.sync_files, s.sync_runs)


def approx_file_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of entities per file, per geometry."""
    s = read_state(spark, data_dir)
    return reports.approx_file_size_quantiles(s.sync_files, s.sync_entities, s.sync_runs)


def sync_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Durations of completed runs per layer and geometry."""
    return reports.sync_duration_stats(read_state(spark, data_dir).sync_runs)


def rerun_family_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run in the order of its family, with the wait since the failure before it."""
    return history.rerun_family_timeline(read_state(spark, data_dir).sync_runs, read_raw(spark, data_dir, "sync_status_log"))


def run_states_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many runs of each geometry were in each state at the end of every day."""
    return history.run_states_by_day(read_state(spark, data_dir).sync_runs, read_raw(spark, data_dir, "sync_status_log"))


def current_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last completed write of every feature of every layer."""
    state = read_state(spark, data_dir)
    return history.current_features(state.sync_runs, state.sync_files, state.sync_entities)


def rerun_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """What has become of the entities that failed runs left unfinished."""
    state = read_state(spark, data_dir)
    return history.rerun_recovery(state.sync_runs, state.entity_history, state.sync_entities)


def closure_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each closed file and run waited after the first request that could close it."""
    state = read_state(spark, data_dir)
    return history.closure_latency(read_raw(spark, data_dir, "closure_log"), read_closure_requests(spark, data_dir),
                                   state.sync_entities, state.sync_files, state.sync_runs)
