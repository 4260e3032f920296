"""Rerun, upsert and patch stories built by hand. All ids, bodies and times are made up for the tests."""

import json
from datetime import datetime
from syncledger.plans import writes
from syncledger.sources.state import read_table
from tests.fixtures import NOW, api, ent, entity, file, run, uid, write_state

S, R1, F1, F2 = uid(1, 1), uid(2, 1), uid(3, 1), uid(3, 2)


def test_rerun_closes_instead_when_pruning_finishes_the_base(spark, workdir):
    root = write_state(spark, f"{workdir}/s", sync_runs=[run(S, "failed", total=1)],
                       sync_files=[file(F1, S, "completed", total=1), file(F2, S, total=3)],
                       sync_entities=[entity(ent(1), F1, "completed")],
                       api_requests=[api(1, "POST", f"/sync/{S}/rerun",
                                         {"rerunId": R1, "startDate": "2024-05-02T00:00:00Z"})])
    out = f"{workdir}/o"
    got = [(r.outcome) for r in writes.rerun_syncs(spark, root, now=NOW, out_dir=out).collect()]
    assert got == ["closed"]
    runs = {r.id: r.status for r in read_table(spark, out, "sync_runs").collect()}
    assert runs == {S: "completed"}
    assert [r.file_id for r in read_table(spark, out, "sync_files").collect()] == [F1]
    assert read_table(spark, out, "entity_history").count() == 0


def test_rerun_archives_resets_and_creates_the_run(spark, workdir):
    e1, e2, e3 = ent(1), ent(2), ent(3)
    root = write_state(
        spark, f"{workdir}/s", sync_runs=[run(S, "failed", total=2, metadata='{"k": "v"}')],
        sync_files=[file(F1, S, "failed", total=3), file(F2, S, total=1)],
        sync_entities=[entity(e1, F1, "completed"), entity(e2, F1, "failed", reason="boom"),
                       entity(e3, F1, "not_synced"), entity(ent(4), F2, "inprogress")],
        api_requests=[api(1, "POST", f"/sync/{S.upper()}/rerun",
                          {"rerunId": R1, "startDate": "2024-05-02T02:00:00+02:00", "shouldRerunNotSynced": True}),
                      api(2, "POST", f"/sync/{S}/rerun", {"rerunId": uid(2, 9), "startDate": "2024-05-03T00:00:00Z"}),
                      api(3, "POST", f"/sync/{uid(1, 7)}/rerun", {"rerunId": R1, "startDate": "2024-05-03T00:00:00Z"})])
    out = f"{workdir}/o"
    got = {r.request_id: r.outcome for r in writes.rerun_syncs(spark, root, now=NOW, out_dir=out).collect()}
    assert got == {"req-1": "created", "req-2": "InvalidSyncForRerun", "req-3": "RerunAlreadyExists"}
    hist = {(r.sync_id, r.base_sync_id, r.entity_id, r.status) for r in read_table(spark, out, "entity_history").collect()}
    assert hist == {(S, None, e1, "completed"), (S, None, e2, "failed"), (S, None, e3, "not_synced"),
                    (S, None, ent(4), "inprogress")}
    ents = {r.entity_id: (r.status, r.fail_reason) for r in read_table(spark, out, "sync_entities").collect()}
    assert ents == {e1: ("completed", None), e2: ("inrerun", None), e3: ("inrerun", None), ent(4): ("inrerun", None)}
    files = {r.file_id: r.status for r in read_table(spark, out, "sync_files").collect()}
    assert files == {F1: "inprogress", F2: "inprogress"}
    runs = {r.id: (r.status, r.base_sync_id, r.run_number, r.start_date, r.metadata)
            for r in read_table(spark, out, "sync_runs").collect()}
    assert runs[R1] == ("inprogress", S, 1, datetime(2024, 5, 2), '{"k": "v"}')


def test_bulk_upsert_on_a_run_with_a_rerun(spark, workdir):
    root = write_state(
        spark, f"{workdir}/s", sync_runs=[run(S, "failed", total=1), run(R1, base=S, run_number=1, total=1)],
        sync_files=[file(F1, S, total=2)], sync_entities=[entity(ent(1), F1, "inrerun", action=None)],
        api_requests=[api(1, "POST", f"/file/{F1}/entity/_bulk", [{"entityId": ent(1)}]),
                      api(2, "POST", f"/file/{F1}/entity/_bulk",
                          [{"entityId": ent(1), "status": "completed"}, {"entityId": ent(2), "status": "completed"}]),
                      api(3, "POST", f"/file/{F1}/entity/_bulk", [{"entityId": ent(2), "status": "failed"}])])
    res = {r.request_id: (r.outcome, r.created, r.previously_completed)
           for r in writes.register_entities_bulk(spark, root, out_dir=f"{workdir}/o").collect()}
    assert res == {"req-1": ("upserted", [ent(1)], []), "req-2": ("upserted", [ent(1), ent(2)], []),
                   "req-3": ("upserted", [], [ent(2)])}
    final = {r.entity_id: r.status for r in read_table(spark, f"{workdir}/o", "sync_entities").collect()}
    assert final == {ent(1): "completed", ent(2): "completed"}


def test_sync_patches_merge_metadata_in_order(spark, workdir):
    root = write_state(
        spark, f"{workdir}/s", sync_runs=[run(S, total=1)],
        api_requests=[api(1, "PATCH", f"/sync/{S}", {"metadata": {"a": {"x": 1}, "b": "true"}}),
                      api(2, "PATCH", f"/sync/{S}", {"metadata": {"a": 2}, "status": "failed"}),
                      api(3, "PATCH", f"/sync/{uid(1, 5)}", {"status": "completed"}),
                      api(4, "PATCH", f"/sync/{S}", {"totalFiles": 4})])
    rows = writes.patch_syncs(spark, root, out_dir=f"{workdir}/o").collect()
    assert len(rows) == 1 and (rows[0].status, rows[0].total_files) == ("failed", 4)
    assert json.loads(rows[0].metadata) == {"a": 2, "b": "true"}


def test_registrations_in_seq_order(spark, workdir):
    root = write_state(
        spark, f"{workdir}/s", sync_runs=[run(S, total=1, full=True, layer=5, geometry="point")],
        api_requests=[api(1, "POST", "/sync", {"id": R1, "startDate": "2024-05-01T00:00:00Z", "layerId": 5,
                                               "isFull": True, "dumpDate": "2024-05-01T00:00:00Z",
                                               "geometryType": "point"}),
                      api(2, "POST", "/sync", {"id": R1, "startDate": "2024-05-01T00:00:00Z", "layerId": 6,
                                               "isFull": False, "dumpDate": "2024-05-01T00:00:00Z",
                                               "geometryType": "point"}),
                      api(3, "POST", "/sync", {"id": uid(2, 3), "startDate": "2024-05-01T00:00:00Z", "layerId": 6,
                                               "isFull": False, "dumpDate": "2024-05-01T00:00:00Z",
                                               "geometryType": "point", "baseSyncId": R1}),
                      api(4, "POST", "/sync", {"id": uid(2, 4), "startDate": "2024-05-01T00:00:00Z", "layerId": 6,
                                               "isFull": False, "dumpDate": "2024-05-01T00:00:00Z",
                                               "geometryType": "point", "baseSyncId": uid(2, 9)})])
    got = {r.request_id: r.outcome for r in writes.register_syncs(spark, root, out_dir=f"{workdir}/o").collect()}
    assert got == {"req-1": "FullSyncAlreadyExists", "req-2": "created", "req-3": "created", "req-4": "SyncNotFound"}


def test_a_rerun_that_only_closes_its_base_leaves_its_id_free(spark, workdir):
    other = uid(1, 2)
    rerun = {"rerunId": R1, "startDate": "2024-05-02T00:00:00Z"}
    root = write_state(
        spark, f"{workdir}/s", sync_runs=[run(S, "failed", total=1), run(other, "failed", total=9)],
        sync_files=[file(F1, S, "completed", total=1), file(F2, S, total=3), file(uid(3, 3), other), file(uid(3, 4), other)],
        sync_entities=[entity(ent(1), F1, "completed"), entity(ent(2), uid(3, 3), "failed")],
        # Completed history of a file that pruning deletes must not keep the entity out of the archive.
        entity_history=[(other, None, ent(2), uid(3, 4), None, "completed", "create", None)],
        api_requests=[api(1, "POST", f"/sync/{S}/rerun", rerun), api(2, "POST", f"/sync/{other}/rerun", rerun),
                      api(3, "POST", f"/sync/{other}/rerun", rerun)])
    out = f"{workdir}/o"
    got = {r.request_id: r.outcome for r in writes.rerun_syncs(spark, root, now=NOW, out_dir=out).collect()}
    assert got == {"req-1": "closed", "req-2": "created", "req-3": "RerunAlreadyExists"}
    assert [(r.entity_id, r.file_id, r.status) for r in read_table(spark, out, "entity_history").collect()] == [(ent(2), uid(3, 3), "failed")]


def test_empty_bulk_bodies_and_ids_from_the_path(spark, workdir):
    root = write_state(
        spark, f"{workdir}/s", sync_runs=[run(S, total=1)], sync_files=[file(F1, S, total=2)],
        sync_entities=[entity(ent(1), F1), entity(ent(2), F1)],
        api_requests=[api(1, "POST", f"/sync/{S}/file/_bulk", []), api(2, "POST", f"/file/{F1}/entity/_bulk", []),
                      api(3, "POST", f"/file/{F1}/entity/_bulk", []), api(4, "PATCH", "/entity/_bulk", []),
                      api(5, "PATCH", f"/file/{F1}/entity/{ent(1)}", {"entityId": ent(2), "status": "completed"})])
    assert [tuple(r) for r in writes.register_files_bulk(spark, root, out_dir=f"{workdir}/a").collect()] == [("req-1", S, "created", 0)]
    rows = writes.register_entities_bulk(spark, root, out_dir=f"{workdir}/b").collect()
    assert sorted((r.request_id, r.outcome, r.created) for r in rows) == [("req-2", "created", []), ("req-3", "created", [])]
    assert read_table(spark, f"{workdir}/b", "sync_entities").count() == 2
    assert [tuple(r) for r in writes.patch_entities_bulk(spark, root, out_dir=f"{workdir}/c").collect()] == [("req-4", "patched", 0)]
    writes.patch_entities(spark, root, out_dir=f"{workdir}/d").collect()
    assert {r.entity_id: r.status for r in read_table(spark, f"{workdir}/d", "sync_entities").collect()} == {ent(1): "completed", ent(2): "inprogress"}
