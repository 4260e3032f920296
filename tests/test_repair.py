"""Snapshot repair against a plain fixpoint, and chains of base runs. All rows are made up for the test."""

import random

import pytest

from syncledger.operators import repair
from syncledger.operators.chains import leading_to_a_hit
from syncledger.plans import writes
from syncledger.schema import KEYS, REFERENCES, STATE_TABLES
from syncledger.sources.state import read_state
from tests.fixtures import T0, ent, entity, file, run, uid, write_state


def plain_repair(tables):
    """Drop rows one pass after another until every reference of a row that is left holds."""
    rows = {t: {tuple(r.asDict().items()) for r in tables[t]} for t in STATE_TABLES}
    key = lambda t, r: "|".join(dict(r)[k] or "" for k in KEYS[t])
    twice = {t: {r for r in rows[t] if sum(key(t, r) == key(t, o) for o in rows[t]) > 1} if len(rows[t]) < 300 else set() for t in STATE_TABLES}
    for t in STATE_TABLES:
        if len(rows[t]) >= 300:
            seen = {}
            for r in rows[t]:
                seen.setdefault(key(t, r), []).append(r)
            twice[t] = {r for same in seen.values() if len(same) > 1 for r in same}
    kept = {t: rows[t] - twice[t] for t in STATE_TABLES}
    while True:
        there = {(t, k): {dict(r)[k] for r in kept[t]} for _, _, t, k in REFERENCES}
        orphan = lambda t, r: {f"orphan:{c}" for child, c, p, k in REFERENCES if child == t and dict(r)[c] and dict(r)[c] not in there[p, k]}
        left = {t: {r for r in kept[t] if not orphan(t, r)} for t in STATE_TABLES}
        if left == kept:
            break
        kept = left
    report = {}
    for t in STATE_TABLES:
        for r in rows[t] - kept[t]:
            reasons, n = report.get((t, key(t, r)), (set(), 0))
            report[t, key(t, r)] = (reasons | orphan(t, r) | ({"duplicate_key"} if r in twice[t] else set()), n + 1)
    return kept, {(t, k, tuple(sorted(reasons)), n) for (t, k), (reasons, n) in report.items()}


def test_long_chains_take_few_rounds(spark, workdir):
    nodes = [(str(i), str(i + 1), i == 999) for i in range(1000)] + [("x", "y", False), ("y", "x", False), ("z", "gone", False)]
    got = leading_to_a_hit(spark.createDataFrame(nodes, "id string, next string, hit boolean")).collect()
    assert {r.id for r in got} == {str(i) for i in range(1000)}
    late = T0.replace(year=2025)
    root = write_state(spark, f"{workdir}/s", sync_runs=[run(uid(1, 0))] + [run(uid(1, i), base=uid(1, i - 1), start=late) for i in range(1, 40)] + [run(uid(2, 0), start=late)],
                       sync_files=[file(uid(3, 1), uid(1, 39)), file(uid(3, 2), uid(2, 0))])
    counts = {r.table_name: (r.rows_removed, r.rows_left) for r in writes.purge_cascade(spark, root, out_dir=f"{workdir}/o").collect()}
    assert counts["sync_runs"] == (40, 1) and counts["sync_files"] == (1, 1)


def test_tables_are_judged_without_shuffling_them(spark, workdir, capsys):
    root = write_state(spark, f"{workdir}/s", sync_runs=[run(uid(1, 0))], sync_files=[file(uid(3, 0), uid(1, 0))],
                       sync_entities=[entity(ent(i), uid(3, i % 2)) for i in range(6)] + [entity(ent(0), uid(3, 0), "failed")])
    rows = repair.judge_rows(read_state(spark, root))["sync_entities"]
    rows.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert sorted((r.entity_id, r.reasons) for r in rows.collect() if r.reasons) == (
        [(ent(0), ["duplicate_key"])] * 2 + [(ent(i), ["orphan:file_id"]) for i in (1, 3, 5)])
