"""Every job over one small snapshot and request log, with each outcome worked out by hand. All ids, bodies and times are made up for the tests."""

import json
import tempfile
from datetime import datetime

import pytest

from syncledger.plans import reporting, writes
from syncledger.sources.requests import on_route
from syncledger.sources.state import read_api_requests, read_table
from tests.fixtures import NOW, api, ent, entity, file, run, uid, write_state

S, OTHER, OLD, OLD_RERUN, RERUN = (uid(0xAB, n) for n in range(1, 6))
F1, F2, F3, EMPTY, NEW1, NEW2, NEW3, NEW4, NEW5 = (uid(0xFB, n) for n in range(1, 10))
C1, C2, C3, C4 = (uid(0xCB, n) for n in range(1, 5))
NOWHERE, LETTERS = uid(0xDB, 1), "{" + uid(0xEB, 1) + "}"
DAY = "2024-05-01T00:00:00Z"


def new_file(file_id, total=None):
    return {"fileId": file_id, "startDate": DAY} | ({} if total is None else {"totalEntities": total})


def new_entity(entity_id, **more):
    return {"entityId": entity_id, "status": "completed", "action": "create", **more}


def new_run(id_, full=True, layer=5):
    return {"id": id_, "startDate": DAY, "dumpDate": DAY, "layerId": layer, "isFull": full, "geometryType": "point"}


LOG = [
    api(1, "POST", f"/sync/{S}/file", new_file(NEW1)), api(2, "POST", f"/sync/{S}/file", new_file(NEW1)),
    api(3, "POST", f"/sync/{RERUN.upper()}/file", new_file(F1, 3)), api(4, "POST", f"/sync/{RERUN}/file", new_file(F1, 4)),
    api(5, "POST", f"/sync/{RERUN}/file", new_file(NEW2)), api(6, "POST", f"/sync/{RERUN}/file", new_file(NEW2.upper())),
    api(7, "POST", f"/sync/{RERUN}/file", new_file(F2, 1)), api(8, "POST", f"/sync/{NOWHERE}/file", new_file(NEW3)),
    api(11, "POST", f"/sync/{RERUN}/file/_bulk", [new_file(NEW3), new_file(NEW4)]),
    api(12, "POST", f"/sync/{S}/file/_bulk", [new_file(NEW5), new_file(NEW5.upper())]),
    api(13, "POST", f"/sync/{NOWHERE}/file/_bulk", [new_file(NEW5)]), api(14, "POST", f"/sync/{S}/file/_bulk", [new_file(NEW5), new_file(NEW3)]),
    api(15, "POST", f"/sync/{S}/file/_bulk", [new_file(NEW5)]),
    api(21, "POST", f"/file/{F1}/entity", new_entity(ent(5))), api(22, "POST", f"/file/{F1}/entity", new_entity(ent(5))),
    api(23, "POST", f"/file/{F1}/entity", new_entity(ent(3))), api(24, "POST", f"/file/{NOWHERE}/entity", new_entity(ent(5))),
    api(25, "POST", f"/file/{F1}/entity", new_entity(ent(6), changesetId=C3)),
    api(26, "POST", f"/file/{F1.upper()}/entity", new_entity(ent(6), changesetId=C1.upper())),
    api(31, "POST", f"/file/{F1}/entity/_bulk", [new_entity(ent(n)) for n in (1, 3, 7, 1)]),
    api(41, "PATCH", "/entity/_bulk", [{"entityId": ent(1), "fileId": F1.upper()}, {"entityId": ent(1), "fileId": F2}]),
    api(42, "PATCH", f"/file/{F1}/entity/{LETTERS.upper()}", {"status": "completed"}),
    api(43, "POST", "/changeset", {"changesetId": C1.upper()}), api(44, "POST", "/changeset", {"changesetId": C3, "osmId": 5}),
    api(45, "POST", "/changeset", {"changesetId": C3}), api(46, "POST", "/changeset", {"changesetId": C4}),
    api(47, "PATCH", f"/changeset/{C1}", {"osmId": 9}), api(48, "PATCH", f"/changeset/{C1.upper()}", {"osmId": None}),
    api(49, "PATCH", f"/changeset/{C2}", {"osmId": 8}), api(50, "PATCH", f"/changeset/{NOWHERE}", {"osmId": 9}),
    api(51, "PATCH", f"/changeset/{C1}/entities", None),
    api(52, "PATCH", f"/sync/{S}/file/{F1}", {"totalEntities": 8}), api(53, "PATCH", f"/sync/{OTHER}/file/{F1.upper()}", {"totalEntities": 9}),
    api(54, "PATCH", f"/sync/{NOWHERE}/file/{F1}", {"totalEntities": 7}), api(55, "PATCH", f"/sync/{S}/file/{NOWHERE}", {"totalEntities": 7}),
    api(56, "POST", "/sync", new_run(uid(0xAB, 9))), api(57, "POST", "/sync", new_run(uid(0xAB, 8), full=False)),
    api(58, "POST", "/sync", new_run(uid(0xAB, 7), layer=6)), api(59, "POST", "/sync", new_run(S))]


@pytest.fixture(scope="module")
def root(spark):
    return write_state(
        spark, tempfile.mkdtemp(prefix="syncledger-jobs-") + "/state",
        sync_runs=[run(S, "failed", total=2, layer=5, geometry="point", full=True, metadata='{"a": {"b": "true"}, "n": 1.5}'),
                   run(RERUN, base=S, run_number=1, layer=5, geometry="point"),
                   run(OTHER, "failed", total=1, layer=5, geometry="point", full=True),
                   run(OLD, "completed", start=datetime(2023, 1, 1), end=datetime(2023, 1, 2, 3, 4, 5, 678000)), run(OLD_RERUN, base=OLD, run_number=1)],
        sync_files=[file(F1, S, total=3), file(F2, OTHER, "completed", total=1), file(EMPTY, OTHER, total=2), file(F3, OLD)],
        sync_entities=[entity(ent(1), F1, "completed", C1), entity(ent(2), F1, "failed", C1, reason=" Boom \t X"), entity(ent(3), F1, "inrerun"),
                       entity(LETTERS, F1), entity(ent(1), F2, "failed", reason="boom x"), entity(ent(4), F3, "failed")],
        changesets=[(C1, 7), (C1.upper() + " ", 7), (C2, None)],
        entity_history=[(OLD, None, ent(4), F3, None, "failed", "create", None), (S, None, ent(1), F1, None, "failed", "create", None)],
        api_requests=[*LOG, LOG[0]])


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def by_request(*outcomes):
    return sorted(((f"req-{n}", *rest) for n, *rest in outcomes), key=str)


def test_single_files(spark, root, workdir):
    rerun = [(3, F1, S, "unchanged"), (5, NEW2, S, "created"), (6, NEW2, S, "unchanged")]
    assert rows(writes.register_files(spark, root, out_dir=workdir)) == by_request(
        (1, NEW1, S, "created"), (2, NEW1, None, "FileAlreadyExists"), *rerun, (4, F1, None, "ConflictingRerunFile"),
        (7, F2, None, "ConflictingRerunFile"), (8, NEW3, None, "SyncNotFound"))
    files = {r.file_id: (r.sync_id, r.status) for r in read_table(spark, workdir, "sync_files").collect()}
    assert files == {F1: (S, "inprogress"), F2: (OTHER, "completed"), EMPTY: (OTHER, "inprogress"), F3: (OLD, "inprogress"),
                     NEW1: (S, "inprogress"), NEW2: (S, "inprogress")}
    assert rows(writes.register_rerun_files(spark, root)) == by_request(*rerun, (4, F1, S, "ConflictingRerunFile"), (7, F2, S, "ConflictingRerunFile"))


def test_lists_of_files(spark, root, workdir):
    got = writes.register_files_bulk(spark, root, out_dir=workdir)
    assert rows(got.select("request_id", "outcome", "files")) == by_request(
        (11, "created", 2), (12, "DuplicateFiles", 0), (13, "SyncNotFound", 0), (14, "FileAlreadyExists", 0), (15, "created", 1))
    files = {r.file_id: r.sync_id for r in read_table(spark, workdir, "sync_files").collect()}
    assert len(files) == 7 and (files[NEW3], files[NEW4], files[NEW5]) == (RERUN, RERUN, S)


def test_single_entities(spark, root, workdir):
    assert rows(writes.register_entities(spark, root, out_dir=workdir)) == by_request(
        (21, F1, ent(5), "created"), (22, F1, ent(5), "EntityAlreadyExists"), (23, F1, ent(3), "EntityAlreadyExists"),
        (24, NOWHERE, ent(5), "FileNotFound"), (25, F1, ent(6), "ChangesetNotFound"), (26, F1, ent(6), "created"))
    stored = {(r.entity_id, r.file_id): (r.status, r.changeset_id) for r in read_table(spark, workdir, "sync_entities").collect()}
    assert len(stored) == 8 and stored[ent(6), F1] == ("completed", C1) and stored[ent(3), F1] == ("inrerun", None)


def test_changesets(spark, root, workdir):
    assert rows(writes.register_changesets(spark, root, out_dir=f"{workdir}/a")) == by_request(
        (43, C1, "ChangesetAlreadyExists"), (44, C3, "created"), (45, C3, "ChangesetAlreadyExists"), (46, C4, "created"))
    assert set(rows(read_table(spark, f"{workdir}/a", "changesets"))) == {(C1, 7), (C2, None), (C3, 5), (C4, None)}
    assert rows(writes.patch_changesets(spark, root, out_dir=f"{workdir}/b")) == [(C1, None), (C2, 8)]
    assert set(rows(read_table(spark, f"{workdir}/b", "changesets"))) == {(C1, None), (C2, 8)}
    changed = writes.complete_changeset_entities(spark, root, out_dir=f"{workdir}/c").collect()
    assert {(r.entity_id, r.file_id) for r in changed} == {(ent(1), F1), (ent(2), F1)}
    stored = {(r.entity_id, r.file_id): r.status for r in read_table(spark, f"{workdir}/c", "sync_entities").collect()}
    assert stored[ent(2), F1] == "completed" and stored[ent(1), F2] == "failed" and len(stored) == 6


def test_file_totals(spark, root, workdir):
    assert rows(writes.patch_files(spark, root, out_dir=workdir)) == [(F1, 9, 2)]
    assert {r.file_id: r.total_entities for r in read_table(spark, workdir, "sync_files").collect()} == {F1: 9, F2: 1, EMPTY: 2, F3: None}


def test_full_runs_that_collide(spark, root):
    assert rows(writes.full_sync_conflicts(spark, root)) == [("req-56", 5, "point", [S, OTHER])]


def test_purge_takes_reruns_and_what_depends_on_them(spark, root, workdir):
    assert rows(writes.purge_cascade(spark, root, "2024-01-01 00:00:00", workdir)) == [
        ("changesets", 0, 3), ("entity_history", 1, 1), ("sync_entities", 1, 5), ("sync_files", 1, 3), ("sync_runs", 2, 3)]
    assert {r.id for r in read_table(spark, workdir, "sync_runs").collect()} == {S, RERUN, OTHER}


def test_filters(spark, root):
    ids = lambda **given: {r.id for r in reporting.filter_syncs(spark, root, **given).collect()}
    assert ids(statuses=["failed"], is_full=True) == {S, OTHER}
    assert ids(layer_ids=[5], is_rerun=True) == {RERUN}
    assert ids(geometry_types=["polygon"], is_rerun=False) == {OLD}
    assert ids(is_full=False) == {RERUN, OLD, OLD_RERUN} and ids(statuses=[]) == set()


def test_reports_on_failures(spark, root):
    assert rows(reporting.fail_reason_summary(spark, root)) == [("point", "boom x", 2, 2), ("polygon", "(none)", 1, 1)]
    assert rows(writes.rerun_candidates(spark, root)) == [(OTHER, 5, "point", 0, 1, True)]


def test_finished_files_close_before_a_rerun(spark, workdir):
    root = write_state(
        spark, f"{workdir}/s", sync_runs=[run(S, "failed", total=9)], sync_files=[file(F1, S, total=2), file(F2, S, total=2), file(F3, S, total=1)],
        sync_entities=[entity(ent(1), F1, "completed"), entity(ent(2), F1, "not_synced"), entity(ent(3), F2, "completed"), entity(ent(4), F2, "failed"),
                       entity(ent(5), F3, "completed"), entity(ent(6), F3, "completed")],
        api_requests=[api(1, "POST", f"/sync/{S}/rerun", {"rerunId": RERUN, "startDate": DAY, "shouldRerunNotSynced": False})])
    assert rows(writes.close_dangling_files(spark, root, now=NOW, out_dir=f"{workdir}/o")) == [(F1, 2)]
    files = {r.file_id: (r.status, r.end_date) for r in read_table(spark, f"{workdir}/o", "sync_files").collect()}
    assert files == {F1: ("completed", NOW), F2: ("inprogress", None), F3: ("inprogress", None)}


def test_each_step_of_a_rerun_writes_its_own_change(spark, workdir):
    root = write_state(
        spark, f"{workdir}/s", sync_runs=[run(S, "failed", total=9), run(OTHER, "failed", total=1)],
        sync_files=[file(F1, S, "completed"), file(EMPTY, S), file(F2, OTHER, "completed"), file(F3, OTHER)],
        sync_entities=[entity(ent(1), F1, "not_synced"), entity(ent(2), F1, "completed"), entity(ent(3), F2, "completed")],
        api_requests=[api(n, "POST", f"/sync/{base}/rerun", {"rerunId": uid(0xAB, 20 + n), "startDate": DAY, "shouldRerunNotSynced": True}) for n, base in enumerate((S, OTHER))])
    step = lambda job: rows(getattr(writes, job)(spark, root, now=NOW, out_dir=f"{workdir}/{job}"))
    table = lambda job, name, *columns: set(rows(read_table(spark, f"{workdir}/{job}", name).select(*columns)))
    assert {r[0] for r in step("prune_empty_files")} == {EMPTY, F3}
    assert table("prune_empty_files", "sync_files", "file_id", "status") == {(F1, "completed"), (F2, "completed")}
    assert {r[0] for r in step("close_pruned_syncs")} == {OTHER}
    assert table("close_pruned_syncs", "sync_runs", "id", "status") == {(S, "failed"), (OTHER, "completed")}
    assert step("reopen_files") == [(F1, "completed")]
    assert table("reopen_files", "sync_files", "file_id", "status") == {(F1, "inprogress"), (F2, "completed"), (EMPTY, "inprogress"), (F3, "inprogress")}
    assert step("reset_entities") == [(ent(1), F1, "not_synced")]
    assert table("reset_entities", "sync_entities", "entity_id", "status") == {(ent(1), "inrerun"), (ent(2), "completed"), (ent(3), "completed")}
    assert {r[0] for r in step("new_rerun_rows")} == {uid(0xAB, 20)}
    assert table("new_rerun_rows", "sync_runs", "id", "status") == {(S, "failed"), (OTHER, "failed"), (uid(0xAB, 20), "inprogress")}


def test_jobs_for_a_route_read_only_its_requests(spark):
    log = [api(1, "POST", f"/file/{F1}/entity/_bulk", []), api(2, "post", f"/file/{F1}/entity/_bulk", None), api(3, "POST", f"/file/{F1}/entity", {}),
           api(4, "PATCH", "/entity/_bulk", []), api(5, "GET", "/elsewhere", None), api(1, "POST", f"/file/{F1}/entity/_bulk", [])]
    root = write_state(spark, tempfile.mkdtemp(prefix="syncledger-case-") + "/s", api_requests=log)
    requests_of = lambda route: sorted(r.seq for r in on_route(read_api_requests(spark, root), route).collect())
    assert requests_of("POST /file/{id}/entity/_bulk") == [1, 1, 2] and requests_of("PATCH /entity/_bulk") == [4]
