"""Closure stories: changesets nominate files, files close on equality, runs follow."""

from syncledger.plans import closure as jobs
from syncledger.sources.state import read_table
from tests.fixtures import NOW, closure, ent, entity, file, run, uid, write_state

S, F1, F2, C1, C2 = uid(1, 1), uid(3, 1), uid(3, 2), uid(5, 1), uid(5, 2)


def _cascade(spark, root, out):
    got = jobs.close_cascade(spark, root, now=NOW, out_dir=out)
    return sorted((r.kind, r.id) for r in got.collect())


def test_changeset_story_closes_file_then_run(spark, workdir):
    # Run total 2; f1 wants 2 entities, f2 wants 4; entities alternate between two changesets.
    ents = [entity(ent(1), F1, "completed", C1), entity(ent(2), F1, "completed", C2),
            entity(ent(3), F2, "completed", C1), entity(ent(4), F2, "completed", C2),
            entity(ent(5), F2, "completed", C1), entity(ent(6), F2, "inprogress")]
    root = write_state(spark, f"{workdir}/s", sync_runs=[run(S, total=2)],
                       sync_files=[file(F1, S, total=2), file(F2, S, total=4)], sync_entities=ents,
                       changesets=[(C1, None), (C2, None)],
                       closure_requests=[closure("changeset", C1.upper() + "  ")])
    assert _cascade(spark, root, f"{workdir}/o1") == [("file", F1)]
    files = read_table(spark, f"{workdir}/o1", "sync_files")
    assert {r.file_id: (r.status, r.end_date) for r in files.collect()}[F1] == ("completed", NOW)


def test_over_count_and_null_totals_never_close(spark, workdir):
    root = write_state(spark, f"{workdir}/s", sync_runs=[run(S, total=1)],
                       sync_files=[file(F1, S, total=1), file(F2, S, total=None)],
                       sync_entities=[entity(ent(1), F1, "completed"), entity(ent(2), F1, "completed"),
                                      entity(ent(3), F2, "completed")],
                       closure_requests=[closure("file", F1), closure("file", F2), closure("sync", S)])
    assert _cascade(spark, root, f"{workdir}/o") == []


def test_zero_total_without_entities_closes_and_repeats_count_once(spark, workdir):
    root = write_state(spark, f"{workdir}/s", sync_runs=[run(S, total=2)],
                       sync_files=[file(F1, S, total=0), file(F2, S, total=1)],
                       sync_entities=[entity(ent(1), F2, "completed"), entity(ent(1), F2, "completed")],
                       closure_requests=[closure("file", F1), closure("file", F2), closure("file", None)])
    assert _cascade(spark, root, f"{workdir}/o") == [("file", F1), ("file", F2), ("sync", S)]


def test_rerun_closes_with_its_base_on_its_own_total(spark, workdir):
    r1, r2 = uid(2, 1), uid(2, 2)
    root = write_state(spark, f"{workdir}/s",
                       sync_runs=[run(S, "failed", total=1), run(r1, "inprogress", total=1, base=S, run_number=1),
                                  run(r2, "failed", total=1, base=S, run_number=2)],
                       sync_files=[file(F1, S, total=1)], sync_entities=[entity(ent(1), F1, "completed")],
                       closure_requests=[closure("file", F1)])
    assert _cascade(spark, root, f"{workdir}/o") == sorted([("file", F1), ("sync", r1), ("sync", S)])


def test_cascade_is_idempotent(spark, workdir):
    root = write_state(spark, f"{workdir}/s", sync_runs=[run(S, total=1)], sync_files=[file(F1, S, total=1)],
                       sync_entities=[entity(ent(1), F1, "completed")],
                       closure_requests=[closure("file", F1), closure("sync", S)])
    assert len(_cascade(spark, root, f"{workdir}/o")) == 2
    again = f"{workdir}/o"
    import shutil
    for t in ("sync_entities", "changesets", "entity_history", "closure_requests"):
        shutil.copytree(f"{root}/{t}.parquet", f"{again}/{t}.parquet")
    assert _cascade(spark, again, f"{workdir}/o2") == []


def test_closure_report_lists(spark, workdir):
    root = write_state(spark, f"{workdir}/s", sync_runs=[run(S, total=1)], sync_files=[file(F1, S, total=1)],
                       sync_entities=[entity(ent(1), F1, "completed", C1)], changesets=[(C1, 7)],
                       closure_requests=[closure("changeset", C1), closure("file", F1), closure("sync", S)])
    rep = {(r.kind, r.id): r for r in jobs.closure_report(spark, root, now=NOW, out_dir=f"{workdir}/o").collect()}
    assert rep[("changeset", C1)].closed_ids is None and rep[("changeset", C1)].invoked_jobs == [F1]
    assert rep[("file", F1)].closed_ids == [F1] and rep[("file", F1)].invoked_jobs == [S]
    assert rep[("sync", S)].closed_count == 1 and rep[("sync", S)].invoked_job_count == 0
