"""Rules that are easy to get wrong: JSON flag types, merges, validation codes, approximations."""

import json

import duckdb
from pyspark.sql import functions as F

from syncledger.functions.jsonfn import fix_diff_kind, is_fix_diff, merge_json_objects, parse_json_strict
from syncledger.functions.text import normalize_reason_text
from syncledger.operators.validate import request_errors
from syncledger.plans import reporting
from syncledger.schema import API_REQUESTS


def test_only_the_string_true_marks_fix_diff(spark):
    rows = [('{"isFixDiff":"true"}',), ('{"isFixDiff":true}',), ('{"isFixDiff":"TRUE"}',), ('{"isFixDiff":null}',),
            ('{"a":{"isFixDiff":"true"}}',), (None,), ("{}",)]
    df = spark.createDataFrame(rows, "m string").select(fix_diff_kind("m").alias("k"), is_fix_diff("m").alias("f"))
    got = [(r.k, r.f) for r in df.collect()]
    assert got == [("string_true", True), ("boolean_true", False), ("other", False), ("other", False),
                   ("absent", False), ("absent", False), ("absent", False)]


def test_shallow_merge_keeps_types_and_nulls(spark):
    df = spark.createDataFrame([(None, '{"a": 1}'), ('{"a": {"x": 1}, "b": "true"}', '{"a": null, "c": true}')],
                               "stored string, patch string")
    out = df.select(merge_json_objects("stored", F.try_variant_get(F.parse_json("patch"), "$", "map<string,variant>"))
                    .alias("m")).collect()
    assert json.loads(out[0].m) == {"a": 1}
    assert json.loads(out[1].m) == {"a": None, "b": "true", "c": True}


def test_strict_json_rejects_trailing_text(spark):
    df = spark.createDataFrame([('{"a":1}',), ('{"a":1} trailing',), ('[1,2]',), ('[1,',)], "b string")
    assert [r.ok for r in df.select(parse_json_strict("b").isNotNull().alias("ok")).collect()] == [
        True, False, True, False]


def test_validation_codes(spark):
    # Made-up requests for the test, each breaking the schema in one way.
    u = "0a000000-0000-4000-8000-000000000001"
    rows = [
        ("r1", 1, None, "POST", "/sync", '{"id": "%s", "startDate": "2024", "layerId": "7", "isFull": true,'
                                         ' "dumpDate": "2024-01-01T00:00:00Z", "geometryType": "cube"}' % u),
        ("r2", 2, None, "PATCH", f"/sync/{u}", '{"runNumber": 3, "status": "completed"}'),
        ("r3", 3, None, "POST", f"/file/{u}/entity/_bulk", '[{"entityId": "%s", "status": "inrerun"}]' % u),
        ("r4", 4, None, "POST", f"/file/{u}/entity", '{"entityId": "{%s}", "status": "failed", "action": "create",'
                                                     ' "failReason": "%s"}' % (u, "x" * 501)),
        ("r5", 5, None, "PATCH", "/sync/not-a-uuid/file/" + u, '{"totalEntities": 1}'),
        ("r6", 6, None, "POST", "/changeset", "not json"),
        ("r7", 7, None, "DELETE", "/sync", None),
        ("r8", 8, None, "POST", "/changeset", '{"changesetId": "%s", "osmId": null}' % u),
    ]
    log = spark.createDataFrame(rows, API_REQUESTS)
    got = {r.request_id: r.errors for r in request_errors(log).collect()}
    assert got["r1"] == ["geometryType:enum", "layerId:type", "startDate:format"]
    assert got["r2"] == ["runNumber:unknown"]
    assert got["r3"] == ["entityId:format", "status:enum"]
    assert got["r4"] == ["failReason:length"]
    assert got["r5"] == ["route"]
    assert got["r6"] == ["json"]
    assert got["r7"] == ["route"]
    assert got["r8"] == []


def test_reason_normalisation():
    assert normalize_reason_text("  Topology   Error ") == "topology error"
    assert normalize_reason_text("  ") == "(none)"
    assert normalize_reason_text(None) == "(none)"
    assert normalize_reason_text("Café") == "café"


def test_approx_distinct_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {r.layer_id: r.distinct_entities for r in reporting.approx_distinct_entities_per_layer(spark, d).collect()}
    exact = dict(duckdb.sql(f"""
        SELECT r.layer_id, count(DISTINCT e.entity_id) FROM '{d}/sync_entities.parquet' e
        JOIN '{d}/sync_files.parquet' f ON lower(trim(f.file_id)) = lower(trim(e.file_id))
        JOIN '{d}/sync_runs.parquet' r ON lower(trim(r.id)) = lower(trim(f.sync_id)) GROUP BY 1""").fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_file_size_quantiles_close_to_exact(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {r.geometry_type: r for r in reporting.approx_file_size_quantiles(spark, d).collect()}
    sizes = duckdb.sql(f"""
        WITH s AS (SELECT lower(trim(file_id)) f, count(DISTINCT entity_id) n FROM '{d}/sync_entities.parquet' GROUP BY 1)
        SELECT r.geometry_type, coalesce(s.n, 0) FROM '{d}/sync_files.parquet' f
        JOIN '{d}/sync_runs.parquet' r ON lower(trim(r.id)) = lower(trim(f.sync_id))
        LEFT JOIN s ON s.f = lower(trim(f.file_id))""").fetchall()
    for geo, row in got.items():
        vals = sorted(n for g, n in sizes if g == geo)
        assert row.files == len(vals)
        for q, v in ((0.5, row.p50), (0.95, row.p95)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * len(vals)
            assert lo - 0.01 * len(vals) <= target <= hi + 0.01 * len(vals)
