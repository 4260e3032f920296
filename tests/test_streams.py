"""Throttle against a brute-force replay; streams equal their batch results."""

import random
from datetime import datetime, timedelta

import pytest

from syncledger.plans import streams
from syncledger.schema import CLOSURE_REQUESTS
from syncledger.streaming import bursts
from tests.fixtures import uid

A, B = uid(3, 1), uid(3, 2)


def brute_throttle(rows, ttl):
    """Replay by time: keep a request unless a kept one of its key lies in [ts - ttl, ts)."""
    seen, out = set(), {}
    norm = sorted({(k, i.strip().lower(), t) for k, i, t in set(rows) if i and i.strip()}, key=lambda r: r[2])
    counts = {}
    for k, i, t in set(rows):
        if i and i.strip():
            counts[(k, i.strip().lower(), t)] = counts.get((k, i.strip().lower(), t), 0) + 1
    kept = {}
    for k, i, t in norm:
        last = kept.get((k, i))
        if last is not None and t - last <= ttl:
            continue
        kept[(k, i)] = t
        out[(k, i, t)] = 0
        seen.add((k, i, t))
    for k, i, t in norm:
        ks = [x for x in out if x[0] == k and x[1] == i and x[2] <= t]
        owner = max(ks, key=lambda x: x[2])
        out[owner] += counts[(k, i, t)] - (1 if owner == (k, i, t) else 0)
    return sorted((k, i, t, n) for (k, i, t), n in out.items())


def test_throttle_matches_brute_force(spark):
    t0 = datetime(2024, 1, 1)
    # Made-up requests: bursts, ties, a late row, a padded upper-case id, exact repeats, an empty id.
    rows = [("file", A, t0), ("file", A, t0 + timedelta(seconds=3)), ("file", A, t0 + timedelta(seconds=3)),
            ("file", A.upper() + " ", t0 + timedelta(seconds=9)), ("file", A, t0 + timedelta(seconds=10)),
            ("file", A, t0 + timedelta(seconds=15)), ("file", A, t0 + timedelta(seconds=21)),
            ("file", A, t0 + timedelta(seconds=21)), ("file", B, t0 + timedelta(hours=1, seconds=-2)),
            ("file", B, t0 + timedelta(hours=1, seconds=5)), ("file", B, t0 + timedelta(seconds=1)),
            ("sync", A, t0), ("file", "  ", t0)]
    df = spark.createDataFrame(rows, CLOSURE_REQUESTS)
    got = sorted((r.kind, r.id, r.ts, r.dropped) for r in bursts.throttle(bursts.clean_requests(df), 10).collect())
    assert got == brute_throttle(rows, timedelta(seconds=10))


@pytest.mark.parametrize("ttl", [10, 5000])
def test_throttle_of_ids_without_a_pause(spark, ttl):
    """Made-up requests over three hours: one id at random times, one every three seconds, so that every entry has its own way out."""
    t0, r = datetime(2024, 1, 1, 0, 30), random.Random(5)
    rows = [("file", A, t0 + timedelta(seconds=r.randrange(10_800))) for _ in range(4000)]
    rows += [("file", B, t0 + timedelta(seconds=s)) for s in range(0, 10_800, 3)]
    df = spark.createDataFrame(rows, CLOSURE_REQUESTS)
    got = sorted((r.kind, r.id, r.ts, r.dropped) for r in bursts.throttle(bursts.clean_requests(df), ttl).collect())
    assert got == brute_throttle(rows, timedelta(seconds=ttl))


def test_streams_equal_batch(spark, data_root):
    d = f"{data_root}/sf0.001"
    from syncledger.sources.state import read_closure_requests
    clean = bursts.clean_requests(read_closure_requests(spark, d))
    batch = sorted(tuple(r) for r in bursts.throttle(clean, 10).collect())
    stream = sorted(tuple(r) for r in streams.throttle_closure_requests(spark, d).collect())
    assert stream == batch
    batch = sorted(tuple(r) for r in bursts.debounce(clean, 60).collect())
    stream = sorted(tuple(r) for r in streams.debounce_closure_requests(spark, d).collect())
    assert stream == batch


def test_stream_closure_equals_one_cascade(spark, data_root):
    from syncledger.plans import closure
    d = f"{data_root}/sf0.01"
    once = sorted(tuple(r) for r in closure.close_cascade(spark, d).collect())
    streamed = sorted((r.kind, r.id) for r in streams.stream_closure(spark, d).collect())
    assert streamed == once


def test_streams_survive_restarts_and_very_late_requests(spark, workdir):
    t0 = datetime(2024, 3, 1)
    at = lambda *seconds: [("file", A, t0 + timedelta(seconds=s)) for s in seconds]
    parts = [at(0, 50, 400), at(365 * 86400), at(100, 410, 410, 365 * 86400 + 10)]
    seen = []
    for part in parts:
        seen += part
        spark.createDataFrame(part, CLOSURE_REQUESTS).coalesce(1).write.mode("append").parquet(f"{workdir}/closure_requests.parquet")
        clean = bursts.clean_requests(spark.createDataFrame(seen, CLOSURE_REQUESTS).dropDuplicates())
        for run, batch in ((streams.debounce_closure_requests, bursts.debounce(clean, 60)), (streams.throttle_closure_requests, bursts.throttle(clean, 10))):
            for _ in range(2):  # the second run finds no new file
                got = run(spark, workdir, out_dir=f"{workdir}/{run.__name__}")
                assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))
