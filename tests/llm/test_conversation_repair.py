"""Conversation repair against a plain search over whole audits. All chat turns here are made up for the test."""

import hashlib
import random

from syncledger.llm import conversation_repair as repair

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
TURNS = "conv_id long, turn long, role string, text string, cost int, audit string"


def cheapest(turns):
    """Cost, audit and lines by trying every edit of every turn and keeping the least (cost, audit) per last role."""
    def offer(found, last, cost, audit, lines):
        if last not in found or (cost, audit) < found[last][:2]:
            found[last] = (cost, audit, lines)

    def inserted(found):
        for _ in range(3):
            for last, (cost, audit, lines) in list(found.items()):
                for new, name in (("u", "user:"), ("a", "assistant:")):
                    if new in NEXT[last]:
                        offer(found, new, cost + 5, audit + "I", lines + [name])
        return found

    found, seen = inserted({"": (0, "", [])}), set()
    for role, text in turns:
        blank, again = not text.strip(" \t\n"), (role, text) in seen
        seen.add((role, text))
        extra, after = 0 if text.strip(" \t\n")[-1:] in ".!?" else 5, {}
        for last, (cost, audit, lines) in found.items():
            offer(after, last, cost + 2, audit + "D", lines)
            for new, name in (("s", "system"), ("u", "user"), ("a", "assistant")):
                if new in NEXT[last] and not blank and not again:
                    if role[:1] == new:
                        offer(after, new, cost + extra, audit + "K", lines + [f"{role}:{text}"])
                    if new != "s":
                        offer(after, new, cost + extra + 1, audit + "R", lines + [f"{name}:{text}"])
        found = inserted(after)
    return min((found[last] for last in ("", "a") if last in found), key=lambda f: f[:2])


def repairs_of(spark, rows):
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], TURNS)
    planned = repair.plan_repairs(turns)
    digests = {r.conv: r.repaired_sha256 for r in repair.conversation_digests(repair.repaired_turns(turns, planned)).collect()}
    return {r.conv_id: (r, digests.get(r.conv, hashlib.sha256(b"").hexdigest())) for r in planned.collect()}


def test_repairs_equal_a_plain_search(spark):
    r = random.Random(3)
    words = ["Yes.", "No!", "Why?", "and then", "", " \n", "Long. " * 3000]
    conversations = {c: [(r.choice(["system", "user", "assistant", "tool", ""]), r.choice(words)) for _ in range(r.randint(1, 9))]
                     for c in range(150)}
    conversations[900] = [(r.choice(["user", "assistant"]), f"Turn {i}" + r.choice([".", ".", "", "?"])) for i in range(700)]
    got = repairs_of(spark, [(c, i, *t) for c, turns in conversations.items() for i, t in enumerate(turns)])
    for c, turns in conversations.items():
        cost, audit, lines = cheapest(turns)
        row, digest = got[c]
        assert (row.cost, row.audit, digest) == (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_faults_gaps_and_nulls(spark):
    got = repairs_of(spark, [
        (1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (1, 5, "assistant", "Hello"), (1, None, None, "x."),
        (2, None, "user", None), (None, 1, "user", "A?"), (None, 2, "assistant", "B.")])
    faults = {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for c, (r, _) in got.items()}
    assert faults == {1: (2, 0, 1, 1, 2, 6, "RRDD"), 2: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}
    assert got[None][1] == hashlib.sha256(b"user:A?\nassistant:B.").hexdigest()


def test_no_conversations(spark):
    assert repair.plan_repairs(spark.createDataFrame([], TURNS)).count() == 0
