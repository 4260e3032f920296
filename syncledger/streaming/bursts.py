"""Throttle and debounce of repeated closure requests, exact and splittable by time.

Both work per ``(kind, id)`` in time order. The gap to the previous request is found with a
window per key *and hour bucket*, plus a tiny per-bucket summary for the first row of each
bucket, so a key holding a third of all requests is still spread over many tasks. Rows more than
``gap`` apart start a new burst (debounce); rows more than ``ttl`` after the previous one are
always kept and start a new independent segment (throttle).

Inside a segment each kept request decides on those after it. An id that is asked for without a pause
has one endless segment, so this chain is followed hour by hour: every hour first works out where the
chain would leave it for each request at which it could enter. These short summaries are linked in order of time,
and then every hour marks its own kept requests.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncledger.functions.ids import norm_uuid

BUCKET_SECONDS = 3600
HOUR = ["kind", "id", "seg", "b"]
NEVER = -(1 << 62)  # microseconds, before all requests


def clean_requests(requests: DataFrame) -> DataFrame:
    """Exact repeated rows once, ids trimmed and lower-cased, NULL or empty ids dropped."""
    return (requests.select("kind", "id", "ts").dropDuplicates()
            .select("kind", norm_uuid("id").alias("id"), "ts").filter(F.col("id").isNotNull()))


def _micros(ts):
    return F.unix_micros(ts)


def with_previous(df: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Adds ``prev_us``: microseconds of the key's previous request (NULL for its first)."""
    us = _micros(F.col("ts"))
    d = df.withColumn("us", us).withColumn("b", F.floor(F.col("us") / F.lit(bucket_seconds * 1_000_000)))
    w = Window.partitionBy("kind", "id", "b").orderBy("us")
    d = d.withColumn("prev_in", F.lag("us").over(w))
    summary = d.groupBy("kind", "id", "b").agg(F.max("us").alias("mx"))
    ws = Window.partitionBy("kind", "id").orderBy("b")
    summary = summary.withColumn("prev_bucket_max", F.lag("mx").over(ws)).drop("mx")
    return d.join(summary, ["kind", "id", "b"]).withColumn(
        "prev_us", F.coalesce("prev_in", "prev_bucket_max")).drop("prev_in", "prev_bucket_max")


def number_segments(df: DataFrame, starts) -> DataFrame:
    """Adds ``seg``: running count of ``starts`` per key in time order, split by hour bucket."""
    d = df.withColumn("_s", F.when(starts, 1).otherwise(0))
    w = Window.partitionBy("kind", "id", "b").orderBy("us").rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_in", F.sum("_s").over(w))
    per_bucket = d.groupBy("kind", "id", "b").agg(F.sum("_s").alias("_n"))
    wb = Window.partitionBy("kind", "id").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_before", F.coalesce(F.sum("_n").over(wb), F.lit(0))).drop("_n")
    return d.join(per_bucket, ["kind", "id", "b"]).withColumn("seg", F.col("_before") + F.col("_in")).drop(
        "_s", "_in", "_before")


def debounce(clean: DataFrame, gap_seconds: float = 60.0) -> DataFrame:
    """One row per burst: a new burst starts when a request is more than ``gap`` after the last."""
    d = with_previous(clean)
    starts = F.col("prev_us").isNull() | ((F.col("us") - F.col("prev_us")) > F.lit(int(gap_seconds * 1_000_000)))
    d = number_segments(d, starts)
    return d.groupBy("kind", "id", "seg").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        (F.count(F.lit(1)) - 1).cast("int").alias("repeats")).drop("seg")


def ways_through(us: np.ndarray, ttl_us: int, hour_us: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the chain of kept requests leaves an hour: ``leaves[i]`` if it enters at or before ``enters[i]``.

    ``us`` are the hour's distinct times in order. A request kept before the hour blocks its first ``ttl`` at most, so the
    chain enters in that time or at the first request after it. Entries with the same way out are joined.
    """
    at = np.arange(len(us))
    following = np.searchsorted(us, us + ttl_us, "right")
    last = np.where(following == len(us), at, np.minimum(following, len(us) - 1))
    while (last[last] != last).any():
        last = last[last]
    enters = us[:np.searchsorted(us, hour_us + ttl_us, "right") + 1]
    leaves = us[last[:len(enters)]]
    ends = np.append(leaves[1:] != leaves[:-1], True)
    return enters[ends], leaves[ends]


def _summarise_hour(ttl_us: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def summarise(key, rows):
        enters, leaves = ways_through(np.sort(rows["us"].to_numpy()), ttl_us, key[-1] * BUCKET_SECONDS * 1_000_000)
        return pd.DataFrame([[*key, enters, leaves]], columns=[*HOUR, "enters", "leaves"])
    return summarise


def _link_hours(ttl_us: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def link(hours):
        hours, kept, before = hours.sort_values("b"), NEVER, []
        for enters, leaves in zip(hours["enters"], hours["leaves"]):
            before.append(kept)
            way = np.searchsorted(enters, kept + ttl_us, "right")
            kept = leaves[way] if way < len(enters) else kept
        return hours[HOUR].assign(kept_before=np.array(before, np.int64))
    return link


def _absorb(ttl_us: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Rows per kept request; those at the start of an hour may belong to one of an earlier hour."""
    def absorb(key, rows):
        rows = rows.sort_values("us")
        us, kept, starts = rows["us"].to_numpy(), [rows["kept_before"].iloc[0]], [0]
        i = np.searchsorted(us, kept[0] + ttl_us, "right")
        while i < len(us):
            kept.append(us[i])
            starts.append(i)
            i = np.searchsorted(us, us[i] + ttl_us, "right")
        n = np.diff(np.append(0, rows["n"].to_numpy().cumsum())[[*starts, len(us)]])
        return pd.DataFrame({"kind": key[0], "id": key[1], "us": kept, "n": n})[n > 0]
    return absorb


def throttle(clean: DataFrame, ttl_seconds: float = 10.0) -> DataFrame:
    """Kept requests: a request is kept unless a kept request of its key lies in [ts - ttl, ts).

    Requests at the same instant keep one. ``dropped`` counts the requests each kept one absorbed.
    No task needs more of an id than one hour of its requests, or one summary for each hour.
    """
    ttl_us = int(ttl_seconds * 1_000_000)
    d = with_previous(clean.groupBy("kind", "id", "ts").agg(F.count("*").alias("n")))
    starts = F.col("prev_us").isNull() | ((F.col("us") - F.col("prev_us")) > F.lit(ttl_us))
    d = number_segments(d, starts).select(*HOUR, "us", "n")
    segment = Window.partitionBy("kind", "id", "seg")
    hours = d.groupBy(*HOUR).agg(F.count("*").alias("size")).select(
        *HOUR, F.sum("size").over(segment).alias("size"), F.count("*").over(segment).alias("hours"))
    d = d.join(hours, HOUR)
    # Most segments hold one request, which is simply kept, and most others lie within an hour.
    single = d.filter("size = 1").select("kind", "id", "us", "n")
    several = d.filter("size > 1").select(*HOUR, "us", "n", "hours")
    key = "kind string, id string, seg long, b long"
    ways = several.filter("hours > 1").groupBy(*HOUR).applyInPandas(_summarise_hour(ttl_us), f"{key}, enters array<long>, leaves array<long>")
    linked = ways.groupBy("kind", "id", "seg").applyInPandas(_link_hours(ttl_us), f"{key}, kept_before long")
    entered = several.join(linked, HOUR, "left").withColumn("kept_before", F.coalesce("kept_before", F.lit(NEVER)))
    absorbed = entered.groupBy(*HOUR).applyInPandas(_absorb(ttl_us), "kind string, id string, us long, n long")
    return single.unionByName(absorbed).groupBy("kind", "id", "us").agg(F.sum("n").alias("n")).select(
        "kind", "id", F.timestamp_micros("us").alias("ts"), (F.col("n") - 1).cast("int").alias("dropped"))


# Bursts of repeated requests, oracle for debounce: gaps larger than 60 seconds split bursts.
DEBOUNCE_SQL = """
WITH c AS (SELECT DISTINCT kind, id, ts FROM closure_requests),
n AS (SELECT kind, lower(trim(id)) AS id, ts FROM c WHERE id IS NOT NULL AND trim(id) <> ''),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY kind, id ORDER BY ts) IS NULL
                      OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY kind, id ORDER BY ts)) > 60000000
                     THEN 1 ELSE 0 END AS s FROM n),
b AS (SELECT *, sum(s) OVER (PARTITION BY kind, id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS burst FROM g)
SELECT kind, id, min(ts) AS first_ts, max(ts) AS last_ts, (count(*) - 1)::INTEGER AS repeats
FROM b GROUP BY kind, id, burst
"""
