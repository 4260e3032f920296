"""Streaming jobs over the closure request log, run to completion with ``availableNow``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from syncledger.plans.common import job_dir
from syncledger.streaming.bursts import debounce, throttle
from syncledger.streaming.closure_stream import run_closure_stream
from syncledger.streaming.incremental import landed_requests


def throttle_closure_requests(spark: SparkSession, data_dir: str, ttl_seconds: float = 10.0, out_dir=None) -> DataFrame:
    """Keep the first request per id and drop repeats within ``ttl``; checkpointed stream."""
    out = job_dir(spark, "throttle_closure_requests", out_dir)
    return throttle(landed_requests(spark, data_dir, out), ttl_seconds).select("kind", "id", "ts", "dropped")


def debounce_closure_requests(spark: SparkSession, data_dir: str, gap_seconds: float = 60.0, out_dir=None) -> DataFrame:
    """One job per burst of repeated requests, with its repeat count; checkpointed stream."""
    out = job_dir(spark, "debounce_closure_requests", out_dir)
    return debounce(landed_requests(spark, data_dir, out), gap_seconds).select("kind", "id", "first_ts", "last_ts", "repeats")


def stream_closure(spark: SparkSession, data_dir: str, out_dir=None) -> DataFrame:
    """The closure cascade applied per micro-batch; returns every file and run it closed."""
    out = job_dir(spark, "stream_closure", out_dir)
    return run_closure_stream(spark, data_dir, out).select("kind", "id", "end_date")
