"""The write API in plain Python, one request after another on dictionaries: what the distributed replay must equal."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

RUN = "id dump_date start_date end_date status layer_id is_full total_files geometry_type base_sync_id run_number metadata".split()
SYNC, FILE, CHANGESET = (re.compile(f"^/{name}/([^/]+)(/.*)?$") for name in ("sync", "file", "changeset"))


def when(text):
    return text and datetime.fromisoformat(text.upper().replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)


def low(text):
    return text and text.lower()


class PlainState:
    """Five tables as dictionaries of rows by key (history is a list)."""

    def __init__(self, rows, now):
        self.runs = {r["id"]: r for r in rows["sync_runs"]}
        self.files = {r["file_id"]: r for r in rows["sync_files"]}
        self.entities = {(r["file_id"], r["entity_id"]): r for r in rows["sync_entities"]}
        self.changesets = {r["changeset_id"]: r for r in rows["changesets"]}
        self.history, self.now = list(rows["entity_history"]), now

    def apply(self, method, path, body):
        body = json.loads(body) if body else None
        if path == "/sync":
            return self.post_run(body)
        if path == "/entity/_bulk":
            return self.patch_entities([(low(e.get("fileId")), e["entityId"], e) for e in body], bulk=True)
        if path == "/changeset":
            return self.post_changeset(body)
        if match := CHANGESET.match(path):
            return self.patch_changeset(low(match[1]), body, bool(match[2]))
        if match := FILE.match(path):
            file_id, rest = low(match[1]), match[2]
            if method == "PATCH":
                return self.patch_entities([(file_id, rest.split("/")[2], body)], bulk=False)
            return self.post_entities(file_id, body) if rest.endswith("_bulk") else self.post_entity(file_id, body)
        run_id, rest = low(SYNC.match(path)[1]), SYNC.match(path)[2]
        if rest == "/rerun":
            return self.rerun(run_id, low(body["rerunId"]), when(body["startDate"]), bool(body.get("shouldRerunNotSynced")))
        if rest and method == "PATCH":
            return self.patch_file(run_id, low(rest.split("/")[2]), body)
        if rest:
            return self.post_files(run_id, body) if rest.endswith("_bulk") else self.post_file(run_id, body)
        return self.patch_run(run_id, body)

    def post_run(self, b):
        base = low(b.get("baseSyncId"))
        if low(b["id"]) in self.runs:
            return "SyncAlreadyExists"
        if b["isFull"] and any(r["is_full"] and (r["layer_id"], r["geometry_type"]) == (b["layerId"], b["geometryType"]) for r in self.runs.values()):
            return "FullSyncAlreadyExists"
        if base and base not in self.runs:
            return "SyncNotFound"
        meta = b.get("metadata")
        self.runs[low(b["id"])] = dict(zip(RUN, [
            low(b["id"]), when(b["dumpDate"]), when(b["startDate"]), when(b.get("endDate")), b.get("status") or "inprogress", b["layerId"], b["isFull"],
            b.get("totalFiles"), b["geometryType"], base, b.get("runNumber") or 0, json.dumps(meta) if isinstance(meta, dict) else None]))
        return "created"

    def patch_run(self, run_id, b):
        if run_id not in self.runs:
            return "SyncNotFound"
        names = {"startDate": "start_date", "dumpDate": "dump_date", "endDate": "end_date", "status": "status", "layerId": "layer_id",
                 "totalFiles": "total_files", "geometryType": "geometry_type"}
        row = self.runs[run_id]
        row |= {names[k]: when(v) if k.endswith("Date") else v for k, v in b.items() if k in names}
        row["metadata"] = json.dumps(json.loads(row["metadata"] or "{}") | (b.get("metadata") or {}))
        return "patched"

    def add_file(self, run_id, b):
        self.files[low(b["fileId"])] = {"file_id": low(b["fileId"]), "sync_id": run_id, "start_date": when(b.get("startDate")), "end_date": when(b.get("endDate")),
                                        "status": b.get("status") or "inprogress", "total_entities": b.get("totalEntities")}

    def post_file(self, run_id, b):
        if run_id not in self.runs:
            return "SyncNotFound"
        base, known = self.runs[run_id]["base_sync_id"], self.files.get(low(b["fileId"]))
        if known:
            same = (known["sync_id"], known["total_entities"]) == (base, b.get("totalEntities"))
            return "FileAlreadyExists" if not base else "unchanged" if same else "ConflictingRerunFile"
        self.add_file(base or run_id, b)
        return "created"

    def post_files(self, run_id, bodies):
        ids = [low(b.get("fileId")) for b in bodies if b.get("fileId")]
        if len(ids) > len(set(ids)):
            return "DuplicateFiles"
        if run_id not in self.runs:
            return "SyncNotFound"
        if any(i in self.files for i in ids):
            return "FileAlreadyExists"
        for b in bodies:
            if b.get("fileId"):
                self.add_file(run_id, b)
        return "created"

    def patch_file(self, run_id, file_id, b):
        if run_id not in self.runs:
            return "SyncNotFound"
        if file_id not in self.files:
            return "FileNotFound"
        self.files[file_id]["total_entities"] = b["totalEntities"]
        return "patched"

    def unknown_changeset(self, bodies):
        return any(b.get("changesetId") and low(b["changesetId"]) not in self.changesets for b in bodies)

    def write(self, file_id, entity_id, b):
        row = self.entities.setdefault((file_id, entity_id), {"file_id": file_id, "entity_id": entity_id, "changeset_id": None, "status": "inprogress",
                                                              "action": None, "fail_reason": None})
        names = {"changesetId": "changeset_id", "status": "status", "action": "action", "failReason": "fail_reason"}
        row |= {names[k]: low(v) if k == "changesetId" else v for k, v in b.items() if k in names}

    def post_entity(self, file_id, b):
        if file_id not in self.files:
            return "FileNotFound"
        if (file_id, b["entityId"]) in self.entities:
            return "EntityAlreadyExists"
        if self.unknown_changeset([b]):
            return "ChangesetNotFound"
        self.write(file_id, b["entityId"], b)
        return "created"

    def post_entities(self, file_id, bodies):
        if file_id not in self.files:
            return "FileNotFound"
        keys = [(file_id, b["entityId"]) for b in bodies]
        if len(keys) > len(set(keys)):
            return "DuplicateEntity"
        if self.unknown_changeset(bodies):
            return "ChangesetNotFound"
        rerun = any(r["base_sync_id"] == self.files[file_id]["sync_id"] for r in self.runs.values())
        if not rerun and any(k in self.entities for k in keys):
            return "EntityAlreadyExists"
        for key, b in zip(keys, bodies):
            if key not in self.entities or self.entities[key]["status"] == "inrerun":
                self.write(*key, b)
        return "upserted" if rerun else "created"

    def patch_entities(self, items, bulk):
        if not bulk and items[0][0] not in self.files:
            return "FileNotFound"
        if len(items) > len({e for _, e, _ in items}):
            return "DuplicateEntity"
        if any((f, e) not in self.entities for f, e, _ in items):
            return "EntityNotFound"
        if self.unknown_changeset([b for _, _, b in items]):
            return "ChangesetNotFound"
        for item in items:
            self.write(*item)
        return "patched"

    def post_changeset(self, b):
        if low(b["changesetId"]) in self.changesets:
            return "ChangesetAlreadyExists"
        self.changesets[low(b["changesetId"])] = {"changeset_id": low(b["changesetId"]), "osm_id": b.get("osmId")}
        return "created"

    def patch_changeset(self, changeset_id, b, complete):
        if changeset_id not in self.changesets:
            return "ChangesetNotFound"
        if not complete:
            self.changesets[changeset_id] |= {"osm_id": b["osmId"]} if "osmId" in b else {}
            return "patched"
        for row in self.entities.values():
            if row["changeset_id"] == changeset_id:
                row["status"] = "completed"
        return "completed"

    def rerun(self, base, new, start, flag):
        if new in self.runs:
            return "RerunAlreadyExists"
        if base not in self.runs:
            return "SyncNotFound"
        run = self.runs[base]
        last = min((r for r in self.runs.values() if r["base_sync_id"] == base), key=lambda r: (-r["run_number"], r["id"]), default=None)
        if run["status"] != "failed" or run["run_number"] != 0 or (last and last["status"] != "failed"):
            return "InvalidSyncForRerun"
        filled = {f for f, _ in self.entities}
        empty = {i for i, f in self.files.items() if f["sync_id"] == base and i not in filled}
        self.files = {i: f for i, f in self.files.items() if i not in empty}
        self.history = [h for h in self.history if h["file_id"] not in empty]
        files = [f for f in self.files.values() if f["sync_id"] == base]
        if empty and run["total_files"] == sum(f["status"] == "completed" for f in files):
            run |= {"status": "completed", "end_date": self.now}
            return "closed"
        entities = [e for e in self.entities.values() if e["file_id"] in {f["file_id"] for f in files}]
        archived = {h["entity_id"] for h in self.history if h["status"] == "completed" and base in (h["sync_id"], h["base_sync_id"])}
        failed = last["id"] if last else base
        self.history += [dict(e, sync_id=failed, base_sync_id=base if last else None) for e in entities if e["status"] != "inrerun" and e["entity_id"] not in archived]
        for f in files:
            own = [e["status"] for e in entities if e["file_id"] == f["file_id"]]
            if flag and "not_synced" in own:
                f["status"] = "inprogress"
            elif not flag and f["status"] == "inprogress" and f["total_entities"] == sum(s in ("completed", "not_synced") for s in own):
                f |= {"status": "completed", "end_date": self.now}
        for e in entities:
            if e["status"] in ("inprogress", "failed") or flag and e["status"] == "not_synced":
                e |= {"status": "inrerun", "changeset_id": None, "action": None, "fail_reason": None}
        self.runs[new] = run | {"id": new, "start_date": start, "end_date": None, "status": "inprogress", "base_sync_id": base,
                                "run_number": (last["run_number"] if last else 0) + 1}
        return "created"

    def tables(self):
        return {"sync_runs": self.runs.values(), "sync_files": self.files.values(), "sync_entities": self.entities.values(),
                "changesets": self.changesets.values(), "entity_history": self.history}
