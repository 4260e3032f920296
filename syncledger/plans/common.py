"""Helpers shared by the jobs: result folders and the clock."""

from __future__ import annotations

from pyspark.sql import DataFrame

from syncledger.session import new_work_dir, utc_now


def job_dir(spark, name: str, out_dir: str | None) -> str:
    """The folder a job writes to: the caller's, or a fresh one under the checkpoint folder."""
    return out_dir.rstrip("/") if out_dir else new_work_dir(spark, name)


def write_result(df: DataFrame, out: str, name: str = "result") -> DataFrame:
    """Write a job's result table next to its state tables and read it back."""
    path = f"{out}/{name}.parquet"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def resolve_now(now):
    """The job's clock: the caller's ``now`` or the current UTC time, read once."""
    return now if now is not None else utc_now()
