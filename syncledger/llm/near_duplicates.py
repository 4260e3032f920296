"""Near duplicates by BagMinHash signatures, bands and exact multiset overlap.

A text is the multiset of its five-word shingles. Its signature has one register per hash
function, and two registers agree with a probability equal to the weighted Jaccard similarity of
the texts. Following BagMinHash, every shingle carries Poisson processes over its discretised
weight: one for the weight from 0 to 1, one for 1 to 2, one for 2 to 4 and so on. Each point of a
process has a time, a register and a level of weight, and it counts for a text if the shingle
occurs there more often than that level. A register keeps the earliest point that counts. When the
last register of a text fills can be foretold from its weight, so only points up to that time are
generated: about as many for a long text as for a short one.

Texts whose signatures agree on a whole band meet in a bucket. Buckets can be as large as the
largest group of copies, so members are not paired with each other. All are first compared with one leader, the
member that meets the most others and so probably the origin of the copies; pairs are verified on the exact shingle counts.

Two members that are not both linked to the leader can only be alike if they differ from it in the same way: by enough of the
same added or missing shingles. How many follows exactly from their sizes and distances. So the rest is a join on shared
differences, and as they must share many, each member offers only its first few in a fixed order, rare ones (added shingles)
before common ones. No link within a bucket is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncledger.llm.columns import id_key, one_of_each, packed, text_or_empty
from syncledger.llm.components import connected_components
from syncledger.llm.id_filter import probably_among
from syncledger.llm.text_arrays import mix64, shingle_hashes, slices, span_hashes, text_bytes, word_spans
from syncledger.session import stored

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 48, 8  # a pair at 0.8 shares a band with probability 0.9998, one at 0.4 with 0.03
HASH_BITS = np.uint64(48)  # the rest of 64 bits numbers the texts of a slice
LINKING = 0.1  # leaders go on as long as they link this share of what is left


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def shingle_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order, their counts, and the text of each."""
    data, offsets = text_bytes(texts)
    starts, ends, first_word = word_spans(data, offsets)
    hashes, text = shingle_hashes(span_hashes(data, starts, ends), first_word, WORDS)
    keys = np.sort((text.astype(np.uint64) << HASH_BITS) | (hashes >> (np.uint64(64) - HASH_BITS)))
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    distinct = keys[at]
    return (distinct & np.uint64(2**48 - 1), np.diff(np.append(at, len(keys))), (distinct >> HASH_BITS).astype(np.int64))


def bag_signatures(hashes: np.ndarray, counts: np.ndarray, text: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """The BagMinHash registers of each text: the time of the earliest point, which identifies it.

    A text without shingles has infinite times.
    """
    best = np.full(n_texts * size, np.inf)
    weight = np.bincount(text, counts, n_texts)
    unfilled, margin = weight > 0, 2.0
    while unfilled.any():
        # By this time a register is still empty with probability exp(-margin) / size.
        until = (np.log(size) + margin) / np.maximum(weight, 1)
        live = unfilled[text]
        level, low, high = 0, 0, 1
        while len(on := np.flatnonzero(live & (counts > low))):
            seed = mix64(hashes[on] + np.uint64((level + 1) * 0xD6E8FEB86659FD93 % 2**64))
            time = np.zeros(len(on))
            while len(on):
                seed = mix64(seed + np.uint64(0x9E3779B97F4A7C15))
                time = time - np.log(_uniform(seed)) / (size * (high - low))
                early = time <= until[text[on]]
                on, seed, time = on[early], seed[early], time[early]
                draw = mix64(seed ^ np.uint64(0xA0761D6478BD642F))
                counted = low + np.floor((high - low) * _uniform(draw)) < counts[on]
                register = text[on] * size + (mix64(draw) % np.uint64(size)).astype(np.int64)
                np.minimum.at(best, register[counted], time[counted])
            level, low, high = level + 1, high, 2 * high
        unfilled &= np.isinf(best.reshape(n_texts, size)).any(1)
        margin *= 2
    return best.reshape(n_texts, size)


def _list_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)), pa.array(values))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its number of shingles and the keys of its bands; a text without words has none."""
    for batch in batches:
        for part in slices(batch, "text"):
            n = part.num_rows
            hashes, counts, text = shingle_counts(part.column("text"))
            times = bag_signatures(hashes, counts, text, n, BANDS * ROWS)
            some = np.isfinite(times[:, 0])
            registers = times[some].view(np.uint64).reshape(-1, ROWS)
            keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), int(some.sum()))
            for i in range(ROWS):
                keys = mix64(keys * np.uint64(31) + registers[:, i])
            rest, size = part.drop_columns(["text"]), np.bincount(text, counts, n).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(size), _list_column(keys.view(np.int64), some * BANDS)],
                                             [*rest.schema.names, "size", "bands"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its distinct shingles, in order, and their counts."""
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, counts, text = shingle_counts(part.column("text"))
            lengths = np.bincount(text, minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column("node"), _list_column(hashes.view(np.int64), lengths),
                                              _list_column(counts.astype(np.int32), lengths)], ["node", "shingles", "counts"])


def bag_similarity(a: np.ndarray, na: np.ndarray, b: np.ndarray, nb: np.ndarray) -> float:
    """Weighted Jaccard similarity of two multisets, given as distinct elements and their counts."""
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = np.minimum(na[i], nb[j]).sum()
    return float(shared / max(1, na.sum() + nb.sum() - shared))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bags = [batch.column(c) for c in ("sa", "ca", "sb", "cb")]
        alike = [bag_similarity(*(x[i].values.to_numpy() for x in bags)) for i in range(batch.num_rows)]
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(alike, pa.float64())], ["a", "b", "similarity"])


def compared(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The pairs (a, b) with the similarity of their multisets."""
    one = bags.select(F.col("node").alias("a"), F.col("shingles").alias("sa"), F.col("counts").alias("ca"))
    two = bags.select(F.col("node").alias("b"), F.col("shingles").alias("sb"), F.col("counts").alias("cb"))
    joined = pairs.join(one, "a").join(two, "b").select("a", "b", "sa", "ca", "sb", "cb")
    return joined.mapInArrow(_compared, "a long, b long, similarity double")


def _unsettled(members: DataFrame) -> DataFrame:
    """The members of those buckets that hold more than one group."""
    mixed = members.groupBy("bucket").agg(F.min("group").alias("g1"), F.max("group").alias("g2")).filter("g1 != g2")
    return members.join(mixed.select("bucket"), "bucket", "left_semi")


def first_differences(a: np.ndarray, na: np.ndarray, b: np.ndarray, nb: np.ndarray) -> tuple[np.ndarray, int]:
    """What a text (a, na) must offer of its differences from its leader (b, nb), and how many it has.

    A text of size n with x differences is alike another (m, y) if and only if they share at least (x + y) / 2 - (n + m) / 18 of
    them, for a similarity of 0.8. The least that this can be for any partner leaves the first x - least + 1.
    """
    shingles = np.union1d(a, b)
    own, leaders = np.zeros((2, len(shingles)), np.int64)
    own[np.searchsorted(shingles, a)], leaders[np.searchsorted(shingles, b)] = na, nb
    differences = []
    for more, fewer, seed in ((own, leaders, 1), (leaders, own, 2)):
        extra = np.maximum(more - fewer, 0)
        occurrence = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + np.repeat(fewer, extra)
        differences.append(np.sort(mix64(np.repeat(shingles, extra).view(np.uint64) * np.uint64(31) + (occurrence * 2 + seed).astype(np.uint64))))
    n, m, x = int(na.sum()), int(nb.sum()), sum(map(len, differences))
    allowed = (1 - SIMILARITY) / (1 + SIMILARITY)  # differences per shingle of two texts that are just alike
    if x > allowed * (n + m):
        least = x - allowed * (n + n / SIMILARITY)
    else:  # linked to the leader, so only a text that is not can add a link
        least = (x + allowed * (m - n)) / 2
    return np.concatenate(differences)[:x - max(1, int(np.ceil(least - 1e-6))) + 1], x


def _offered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bags = [batch.column(c) for c in ("sa", "ca", "sb", "cb")]
        found = [first_differences(*(x[i].values.to_numpy() for x in bags)) for i in range(batch.num_rows)]
        lists = _list_column(np.concatenate([f for f, _ in found]).view(np.int64) if found else np.zeros(0, np.int64), np.array([len(f) for f, _ in found], np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), lists, pa.array([x for _, x in found], pa.int64())],
                                         ["node", "leader", "offered", "differences"])


def pairs_by_differences(members: DataFrame, bags: DataFrame) -> DataFrame:
    """Pairs (a, b) of different groups that may be alike, for ``members`` (node, leader, size, group) with a common leader."""
    leaders = members.select("leader").distinct().join(bags.select(F.col("node").alias("leader"), F.col("shingles").alias("sb"), F.col("counts").alias("cb"),
                                                                   F.aggregate("counts", F.lit(0).cast("long"), lambda t, c: t + c).alias("leader_size")), "leader")
    rows = members.join(bags, "node").join(leaders, "leader").select(
        F.col("node").alias("a"), F.col("leader").alias("b"), F.col("shingles").alias("sa"), F.col("counts").alias("ca"), "sb", "cb")
    offered = rows.mapInArrow(_offered, "node long, leader long, offered array<long>, differences long")
    allowed = (1 - SIMILARITY) / (1 + SIMILARITY)
    sized = members.join(leaders.select("leader", "leader_size"), "leader")
    one = stored(offered.join(sized, ["node", "leader"]).select(
        "node", "leader", "size", "group", "differences", (F.col("differences") > allowed * (F.col("size") + F.col("leader_size"))).alias("apart"),
        F.posexplode("offered").alias("place", "difference")), "near-differences")
    # A difference that only one text has joins nothing.
    other = one.select("leader", "difference", *[F.col(c).alias("other_" + c) for c in ("node", "size", "group", "differences", "apart", "place")])
    needed = (F.col("differences") + F.col("other_differences") - allowed * (F.col("size") + F.col("other_size"))) / 2 - 1e-6
    left = F.least(F.col("differences") - F.col("place"), F.col("other_differences") - F.col("other_place"))
    may = (F.col("apart") & (~F.col("other_apart") | (F.col("node") < F.col("other_node"))) & (F.col("group") != F.col("other_group")) & (left >= needed)
           & (F.least("size", "other_size") >= SIMILARITY * F.greatest("size", "other_size")))
    same = (F.col("o.leader") == F.col("t.leader")) & (F.col("o.difference") == F.col("t.difference"))
    return one.alias("o").join(other.alias("t"), same & may).select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct()


def group_similar(members: DataFrame, bags: DataFrame) -> DataFrame:
    """The groups (node, component) that verified links make of nodes sharing buckets.

    ``members`` has bucket, node, its size in shingles and meets, the number of others that it meets in all its
    buckets. Leaders are compared with all of their bucket and then leave it. Texts copied from a changed copy have an origin
    of their own; further leaders find these, for as long as they link a good part of what is left.
    """
    links = members.sparkSession.createDataFrame([], "a long, b long")
    groups = members.sparkSession.createDataFrame([], "node long, component long")
    members = stored(_unsettled(members.withColumns({"group": F.col("node"), "linked": F.lit(False), "leader": F.lit(None).cast("long")})), "near-members")
    waiting = members.count()
    while waiting:
        lead = F.struct("linked", (-F.col("meets")).alias("m"), "node", "group", "size")
        heads = stored(members.groupBy("bucket").agg(F.min(lead).alias("head")), "near-heads")
        possible = (F.col("group") != F.col("head.group")) & (F.least("size", "head.size") >= SIMILARITY * F.greatest("size", "head.size"))
        ends = [F.least("node", "head.node").alias("a"), F.greatest("node", "head.node").alias("b")]
        found = stored(compared(members.join(heads, "bucket").filter(possible).select(*ends).distinct(), bags), "near-pairs")
        links = links.unionByName(found.filter(F.col("similarity") >= SIMILARITY).select("a", "b"))
        groups = connected_components(links)
        left = members.join(heads, "bucket").filter("node != head.node").select(
            "bucket", "node", "size", "meets", F.coalesce("leader", "head.node").alias("leader")).join(groups, "node", "left").select(
                "bucket", "node", "size", "meets", "leader", F.coalesce("component", "node").alias("group"), F.col("component").isNotNull().alias("linked"))
        members, before = stored(_unsettled(left), "near-members"), waiting
        waiting = members.count()
        if before - waiting < LINKING * before:
            break
    if waiting:
        # Buckets with the same leader are one group here, and a group needs two texts beside its leader.
        rest = members.select("node", "leader", "size", "group").distinct()
        found = stored(compared(pairs_by_differences(stored(rest, "near-rest"), bags), bags), "near-pairs")
        groups = connected_components(links.unionByName(found.filter(F.col("similarity") >= SIMILARITY).select("a", "b")))
    return groups


def _content(docs: DataFrame) -> DataFrame:
    text = text_or_empty(F.col("row.text"))
    return packed(docs).select("row", F.col("row.doc_id").alias("doc_id"), F.unhex(F.md5(text)).alias("content"), text.alias("text"))


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id, class_size, stays, content.

    Documents of a class are connected by pairs whose multisets of five-word shingles have a weighted
    Jaccard similarity of 0.8 or more. Words are runs of characters other than ASCII white space.
    A text of one to four words is a single shingle; a text without words, or NULL, is only like
    texts that are equal to it (NULL equals the empty text). ``class_id`` is the smallest doc_id of the class, NULL if
    all are. The row with that id stays; rows that repeat it with the same text all say so. An empty
    table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = _content(docs).select("doc_id", "content", F.monotonically_increasing_id().alias("node"), "text").mapInArrow(
        _signed, f"doc_id {kind}, content binary, node long, size long, bands array<long>")
    signed = stored(signed, "near-signatures")
    # Exact copies have one signature, so one of them stands for all.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "node")).alias("first")
    texts = stored(signed.groupBy("content").agg(first, F.count("*").alias("copies")).select(
        "content", "copies", F.col("first.doc_id").alias("doc_id"), F.col("first.node").alias("node")), "near-texts")
    entries = signed.join(texts.select("node"), "node", "left_semi").select("node", "size", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = stored(entries.join(shared, "bucket"), "near-entries")
    meets = members.groupBy("node").agg(F.sum("n").alias("meets"))
    wanted = texts.join(meets, "node").select("node", "content", F.col("doc_id").alias("wanted_id"))
    # Most texts share no band; they are left out before the shuffle.
    name = lambda doc_id: F.xxhash64("content", id_key(doc_id))
    likely = probably_among(_content(docs).select("doc_id", "content", "text").withColumn("name", name("doc_id")), "name", wanted.select(name("wanted_id").alias("name")))
    rows = likely.drop("name").join(wanted, "content").filter(F.col("doc_id").eqNullSafe(F.col("wanted_id")))
    bags = stored(one_of_each(rows.select("node", "text"), "node").mapInArrow(
        _counted, "node long, shingles array<long>, counts array<int>"), "near-bags")
    groups = group_similar(members.join(meets, "node").select("bucket", "node", "size", "meets"), bags)
    grouped = texts.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    classes = grouped.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "node")).alias("first"), F.sum("copies").alias("class_size"))
    by_text = grouped.join(classes, "component").select(
        "content", F.col("first.doc_id").alias("class_id"), "class_size", (F.col("first.node") == F.col("node")).alias("leads"))
    return signed.join(by_text, "content").select(
        "doc_id", "class_id", "class_size", (F.col("leads") & F.col("doc_id").eqNullSafe(F.col("class_id"))).alias("stays"), "content")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of near duplicates, the one with the smallest doc_id."""
    stays = find_near_duplicates(docs).filter("stays").select("content", id_key("doc_id").alias("doc_key")).distinct()
    rows = _content(docs).select("row", "content", id_key("doc_id").alias("doc_key")).join(stays, ["content", "doc_key"])
    return one_of_each(rows, "content", "doc_key").select("row.*")
