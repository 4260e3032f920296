"""Continuous closure: each micro-batch of closure requests runs the closure cascade.

The state a batch reads is the one the previous committed batch wrote (or the initial snapshot),
and the batch writes its new ``sync_files`` and ``sync_runs``, the rows it closed and its report
into a folder named by its batch id, so a batch replayed after a restart produces the same
folder. No request is dropped as late: closure only ever closes, so the final set of closed
files and runs equals one cascade over all requests. A closed row's ``end_date`` is the latest
request time of its micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncledger.functions.timefn import utc_ntz
from syncledger.operators import closure as ops
from syncledger.sources.state import read_state, read_table
from syncledger.streaming.incremental import list_batches, read_stream


class ClosureBatches:
    """foreachBatch handler applying the closure cascade to each micro-batch."""

    def __init__(self, initial_dir: str, out_dir: str):
        self.initial, self.out = initial_dir.rstrip("/"), out_dir.rstrip("/")

    def _state(self, spark, batch_id):
        state = read_state(spark, self.initial)
        done = [b for b in list_batches(spark, self.out) if b < batch_id]
        if done:
            prev = f"{self.out}/batch={done[-1]}"
            state = state.with_tables(sync_files=read_table(spark, prev, "sync_files"),
                                      sync_runs=read_table(spark, prev, "sync_runs"))
        return state

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{self.out}/batch={batch_id}"
        now = batch.agg(F.max(utc_ntz(F.col("ts")))).first()[0]
        state = self._state(spark, batch_id)
        jobs = ops.closure_jobs(batch)
        _, closed_files, closed_runs, nominations = ops.close_cascade(state, jobs, now)
        closed_files.write.mode("overwrite").parquet(f"{folder}/closed_files.parquet")
        closed_runs.write.mode("overwrite").parquet(f"{folder}/closed_runs.parquet")
        cf = spark.read.parquet(f"{folder}/closed_files.parquet")
        cr = spark.read.parquet(f"{folder}/closed_runs.parquet")
        for name, df in (("sync_files", ops.mark_files_completed(state.sync_files, cf, now)),
                         ("sync_runs", ops.mark_runs_completed(state.sync_runs, cr, now))):
            df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        ops.closure_report(jobs, cf, cr, nominations).write.mode("overwrite").parquet(f"{folder}/report.parquet")
        (ops.closed_rows(cf, cr).withColumn("end_date", F.lit(now).cast("timestamp_ntz"))
         .write.mode("overwrite").parquet(f"{folder}/closed.parquet"))
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(f"{folder}/meta")

    def closed(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(*[f"{self.out}/batch={b}/closed.parquet" for b in list_batches(spark, self.out)])


def run_closure_stream(spark: SparkSession, data_dir: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Apply closure to the request files of ``data_dir`` as an ``availableNow`` stream."""
    handler = ClosureBatches(data_dir, f"{out_dir}/batches")
    q = (read_stream(spark, data_dir, max_files).writeStream.foreachBatch(handler)
         .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return handler.closed(spark)


