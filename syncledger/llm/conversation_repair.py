"""Repair of damaged conversations: the cheapest edits that restore an order of roles.

A repaired conversation is an optional system turn, then pairs of a user and an assistant turn; or nothing. The edits
and their costs: keep a turn (0), give it another role (1), delete it (2), insert an empty turn (5). A blank turn and one
that repeats an earlier turn must go, and a turn kept although it breaks off costs 5 more.

All edits of a conversation form an acyclic graph of (turn, role order so far). A path's weight is one
integer: its high digits are the cost, the low ones the initials of its edits (the audit), the first edit in the highest
place and zeros after the last. The smallest integer is thus the cheapest repair and, of equally cheap ones, the one whose audit
comes first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from syncledger.llm.columns import WHITE_SPACE, id_key, packed, text_or_empty, without_white_space
from syncledger.session import stored

RELABEL, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5  # costs; keeping a turn is free
LETTERS = " DIKR"  # a letter's place is its digit: delete, insert, keep, give another role
DIGIT = 3  # bits
STRETCH = 128  # turns whose edits share one integer
NEVER = 1 << 60

# What may follow: nothing yet, a system turn, a user turn, an assistant turn. A repair may end in the first and last.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
NEEDED = ("u", "u", "a", "u")  # the role that an inserted or relabelled turn takes
FULL_NAME = {"u": "user", "a": "assistant"}


@lru_cache(1 << 16)
def _stretch_edits(turns: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """Cost and audit of the best edits of a stretch from each state, given what the rest costs from each state.

    What follows the stretch can be told by its cost alone: edits that leave a state by different ways have
    different initials, so equally cheap paths differ in the letter where they part.
    """
    turns = [turns[i:i + 2] for i in range(0, len(turns), 2)]
    width = DIGIT * (3 * len(turns) + 2)  # no more than two insertions are of use between two turns
    first_digit = width - DIGIT
    low = (1 << width) - 1

    def edge(letter: str, cost: int, rest: int) -> int:
        return (((rest >> width) + cost) << width) + (LETTERS.index(letter) << first_digit) + ((rest & low) >> DIGIT)

    def with_insertions(here: list[int]) -> list[int]:
        for _ in range(2):
            here = [min(here[q], edge("I", INSERT, here[FOLLOWS[q][NEEDED[q]]])) for q in range(4)]
        return here

    best = with_insertions([cost << width for cost in after])
    for role, fault in reversed(turns):
        here = []
        for q in range(4):
            ways = [edge("D", DELETE, best[q])]
            if fault not in "bd":
                extra = BROKEN_OFF if fault == "t" else 0
                ways.append(edge("R", RELABEL + extra, best[FOLLOWS[q][NEEDED[q]]]))
                if role in FOLLOWS[q]:
                    ways.append(edge("K", extra, best[FOLLOWS[q][role]]))
            here.append(min(ways))
        best = with_insertions(here)
    audits = []
    for value in best:
        digits = [(value >> shift) & 7 for shift in range(first_digit, -1, -DIGIT)]
        audits.append("".join(LETTERS[d] for d in digits if d))
    return tuple(min(value >> width, NEVER) for value in best), tuple(audits)


def cheapest_edits(turns: str) -> tuple[int, str, list[tuple[int, str]]]:
    """Cost, audit and the turns that result, for a conversation written as two letters a turn.

    The first letter is the role's initial (``s``, ``u``, ``a`` or another), the second the fault: ``b`` blank, ``d`` duplicate,
    ``t`` breaks off, ``-`` none. A resulting turn is its place in the conversation (-1 if inserted) and its new
    role (empty if it keeps its own).
    """
    ends, audits = (0, NEVER, NEVER, 0), []
    step = 2 * STRETCH
    for start in reversed(range(0, len(turns), step)):
        ends, options = _stretch_edits(turns[start:start + step], ends)
        audits.append(options)
    state, audit, place, result = START, [], 0, []
    for options in reversed(audits):
        audit.append(options[state])
        for letter in options[state]:
            role = turns[2 * place] if letter == "K" else NEEDED[state]
            if letter != "D":
                result.append((-1 if letter == "I" else place, "" if letter == "K" else FULL_NAME[role]))
                state = FOLLOWS[state][role]
            place += letter != "I"
    return ends[START], "".join(audit), result


def _fault(text: Column) -> Column:
    last = F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))
    return F.when(without_white_space(text) == "", "b").when(last.isin(".", "!", "?"), "-").otherwise("t")


def _initial(role: Column) -> Column:
    first = F.left(role, F.lit(1))
    return F.when(first.isin("s", "u", "a"), first).otherwise("x")


def _in_order(turns: DataFrame) -> DataFrame:
    """Every turn without its text, with ``at`` ascending in the order of conversations and turns.

    Sorted by ranges, so a conversation of any length is spread over tasks.
    """
    row = packed(turns).select(id_key("row.conv_id").alias("conv"), F.col("row.conv_id").alias("conv_id"), F.col("row.turn").alias("turn"),
                               text_or_empty("row.role").alias("role"), text_or_empty("row.text").alias("text"))
    keyed = row.select("conv", "conv_id", "turn", "role", F.left("text", F.lit(64)).alias("opening"), _digest().alias("digest"),
                       _initial(F.col("role")).alias("initial"), _fault(F.col("text")).alias("fault"),
                       F.monotonically_increasing_id().alias("copy"))
    order = ["conv", F.col("turn").asc_nulls_first(), "role", "opening", "digest", "copy"]
    return stored(keyed.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv", "conv_id", "turn", "initial", "fault", "digest", F.monotonically_increasing_id().alias("at")), "turns")


def _digest() -> Column:
    return F.unhex(F.sha2(F.concat_ws("\0", "role", "text"), 256))


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs, audits, illegal, places, roles = [], [], [], [], []
        for turns in batch.column("turns").to_pylist():
            cost, audit, result = cheapest_edits(turns)
            initials = turns[::2]
            costs.append(cost)
            audits.append(audit)
            illegal.append(sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])))
            places.append([p for p, _ in result])
            roles.append([r for _, r in result])
        kept = batch.drop_columns(["turns"])
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, pa.array(costs, pa.int64()), pa.array(audits, pa.string()), pa.array(illegal, pa.int64()),
             pa.array(places, pa.list_(pa.int32())), pa.array(roles, pa.list_(pa.string()))],
            [*kept.schema.names, "cost", "audit", "illegal", "places", "roles"])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (conv_id, turn, role, text), and its cheapest repair.

    Returns conv, conv_id, gaps (turn numbers missing between the lowest and the highest), blank, duplicate, truncated (turns by their
    first fault), illegal (neighbours whose roles do not follow each other), cost, audit, and the resulting turns
    as digests, places and roles. Texts never come together here: a turn is two letters and a digest.

    Turns are taken by number, NULL first, those with the same number by role and text. A NULL role or text is empty,
    a NULL conv_id is a conversation of its own. No rows give no rows.
    """
    rows = _in_order(turns)
    firsts = rows.filter("fault != 'b'").groupBy("conv", "digest").agg(F.min("at").alias("first_at"))
    repeated = F.col("first_at").isNull() & (F.col("fault") != "b")
    marked = rows.join(firsts.select("first_at"), F.col("at") == F.col("first_at"), "left").withColumn(
        "fault", F.when(repeated, "d").otherwise(F.col("fault")))
    count = lambda fault: F.count_if(F.col("fault") == fault)
    whole = marked.groupBy("conv").agg(
        F.first("conv_id").alias("conv_id"), count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"),
        (F.max("turn") - F.min("turn") + 1).alias("span"),
        F.array_sort(F.collect_list(F.struct("at", F.concat("initial", "fault").alias("code"), "digest", "turn"))).alias("rows"))
    numbers = F.size(F.array_distinct(F.filter(F.col("rows.turn"), lambda t: t.isNotNull())))
    asked = whole.select("conv", "conv_id", F.coalesce(F.col("span") - numbers, F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate",
                         "truncated", F.array_join("rows.code", "").alias("turns"), F.col("rows.digest").alias("digests"))
    added = StructType.fromDDL("cost long, audit string, illegal long, places array<int>, roles array<string>")
    return stored(asked.mapInArrow(_plan, StructType(asked.drop("turns").schema.fields + added.fields)), "repairs")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv, place (from 0), role, text; an inserted text is empty.

    A repair keeps no turn twice, so role and text name a turn within its conversation.
    """
    digest = F.when(F.col("from") >= 0, F.get("digests", F.col("from")))
    new = repairs.select("conv", "digests", "roles", F.posexplode("places").alias("place", "from")).select(
        "conv", "place", digest.alias("digest"), F.get("roles", F.col("place")).alias("new_role"))
    texts = packed(turns).select(id_key("row.conv_id").alias("conv"), text_or_empty("row.role").alias("role"),
                                 text_or_empty("row.text").alias("text")).withColumn("digest", _digest())
    one_each = texts.groupBy("conv", "digest").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    return new.join(one_each, ["conv", "digest"], "left").select(
        "conv", "place", F.when(F.col("new_role") != "", F.col("new_role")).otherwise(F.col("role")).alias("role"), text_or_empty("text").alias("text"))


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib

    conv, digest = None, None
    for batch in batches:
        done = []
        for key, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "role", "text"))):
            if key != conv:
                if digest:
                    done.append((conv, digest.hexdigest()))
                conv, digest = key, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["conv", "repaired_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([conv]), pa.array([digest.hexdigest()])], ["conv", "repaired_sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv and the SHA-256 of its ``role:text`` lines. A digest needs them in sequence, so they are streamed, not held."""
    return repaired.repartition("conv").sortWithinPartitions("conv", "place").select("conv", "role", "text").mapInArrow(
        _hash_lines, "conv string, repaired_sha256 string")
