"""Ranked lexical search: the documents that score highest for each of a set of items.

Documents become posting lists of the terms asked for. Over each list of impacts lies a sparse table that gives
the highest impact in any range at once. A search starts with the interval of all documents and always goes on
with the most promising intervals: it scores the document with the highest single impact, and splits the
interval there. The highest impacts of all terms within an interval add up to a bound on every score in
it, so an interval that cannot reach the best documents found so far is left unread.

Each task searches the documents it holds for every item; only its best ones are shuffled. Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from syncledger.llm.columns import packed
from syncledger.llm.text_arrays import slices, span_hashes, text_bytes, word_spans
from syncledger.session import stored

ITEM_BYTES = 16 << 20  # of item texts searched for at once
GROUP_DOCUMENTS = 10_000  # searched together
GROUP_POSTINGS = 4_000_000
AT_ONCE = 128  # intervals split in one numpy step
LENGTH_WEIGHT = 75  # per cent of a document's length that lowers its scores
NO_ID = 1 << 63  # stands for a NULL doc_id and sorts after every other

INDEX = "doc_ids array<long>, lengths array<int>, filled long, words long, terms array<int>, found array<int>, documents array<int>, times array<int>"


def _folding() -> np.ndarray:
    """Bytes of terms, with A to Z in lower case; every other byte becomes a blank."""
    b = np.arange(256, dtype=np.uint8)
    letter = ((b | 32) >= 97) & ((b | 32) <= 122) & (b < 128)
    return np.where(letter, b | 32, np.where(((b >= 48) & (b <= 57)) | (b >= 128), b, 32)).astype(np.uint8)


_FOLD = _folding()


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts in order, and for each text the number of terms before it (and in all)."""
    data, offsets = text_bytes(texts)
    data = _FOLD[data]
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(data, starts, ends), first


def index_documents(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Posting lists of ``terms`` (sorted hashes) over every whole text of ``docs``, in rows of a few megabytes of text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = term_hashes(part.column("text"))
                n, lengths = part.num_rows, np.diff(first)
                at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                asked = terms[at] == hashes
                keys, times = np.unique(at[asked] * n + np.repeat(np.arange(n), lengths)[asked], return_counts=True)
                found, postings = np.unique(keys // n, return_counts=True)
                lists = [lengths, found, postings, keys % n, times]
                lengths, found, postings, documents, times = ([x.astype(np.int32)] for x in lists)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())), pa.array(lengths, pa.list_(pa.int32())),
                     pa.array([int((lengths[0] > 0).sum())]), pa.array([int(first[-1])]),
                     *(pa.array(x, pa.list_(pa.int32())) for x in (found, postings, documents, times))],
                    ["doc_ids", "lengths", "filled", "words", "terms", "found", "documents", "times"])

    texts = packed(docs).select(F.col("row.doc_id").cast("long").alias("doc_id"), F.col("row.text").alias("text"))
    return stored(texts.mapInArrow(run, INDEX), "postings")


class PostingLists:
    """Impacts of terms in a group of documents, with range-maximum tables."""

    def __init__(self, term: np.ndarray, document: np.ndarray, impact: np.ndarray, size: int):
        order = np.argsort(term.astype(np.int64) * size + document, kind="stable")
        self.size, self.impact = size, impact[order]
        self.keys = (term.astype(np.int64) * size + document)[order]
        # Row k of the table holds the place of the highest of the 2^k impacts from each place on.
        longest = int(np.bincount(term).max()) if len(term) else 1
        self.highest = np.zeros((longest.bit_length(), len(term)), np.int32)
        self.highest[0] = np.arange(len(term))
        for k in range(1, len(self.highest)):
            half = 1 << (k - 1)
            left, right = self.highest[k - 1, :-half], self.highest[k - 1, half:]
            self.highest[k, :len(left)] = np.where(self.impact[left] >= self.impact[right], left, right)

    def bounds(self, low: np.ndarray, high: np.ndarray, repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For intervals (rows) given as ranges of each term's list (columns): the sum of the terms' highest
        impacts, and the document with the highest of them."""
        there = high > low
        k = np.where(there, np.frexp(np.maximum(high - low, 1))[1] - 1, 0)
        left = self.highest[k, np.minimum(low, len(self.impact) - 1)]
        right = self.highest[k, np.maximum(high - (1 << k), 0)]
        best = np.where(self.impact[left] >= self.impact[right], left, right)
        impacts = np.where(there, self.impact[best] * repeats, 0)
        return impacts.sum(1), self.keys[best[np.arange(len(best)), impacts.argmax(1)]] % self.size

    def search(self, terms: np.ndarray, repeats: np.ndarray, ids: list[int], best: list[tuple[int, int]], most: int) -> None:
        """Bring ``best``, a heap of (score, -id), up to date with these documents."""
        low, high = (np.searchsorted(self.keys, (terms + i) * self.size) for i in (0, 1))
        held = high > low
        terms, repeats, low, high = terms[held], repeats[held], low[held][None], high[held][None]
        if not len(terms):
            return
        bound, peak = self.bounds(low, high, repeats)
        while True:
            open_ = bound >= (best[0][0] if len(best) == most else 1)
            low, high, bound, peak = low[open_], high[open_], bound[open_], peak[open_]
            if not len(bound):
                return
            first = np.argpartition(-bound, AT_ONCE)[:AT_ONCE] if len(bound) > AT_ONCE else np.arange(len(bound))
            later = np.ones(len(bound), bool)
            later[first] = False
            start, end, document = low[first], high[first], peak[first]
            wanted = terms * self.size + document[:, None]
            place = np.searchsorted(self.keys, wanted)
            inside = np.minimum(place, len(self.keys) - 1)
            there = self.keys[inside] == wanted
            for score, d in zip((np.where(there, self.impact[inside], 0) * repeats).sum(1).tolist(), document.tolist()):
                entry = (score, -ids[d])
                if score > 0 and len(best) < most:
                    heapq.heappush(best, entry)
                elif score > 0 and entry > best[0]:
                    heapq.heapreplace(best, entry)
            new_low, new_high = np.concatenate([start, place + there]), np.concatenate([place, end])
            new_bound, new_peak = self.bounds(new_low, new_high, repeats)
            low, high = np.concatenate([low[later], new_low]), np.concatenate([high[later], new_high])
            bound, peak = np.concatenate([bound[later], new_bound]), np.concatenate([peak[later], new_peak])


def _rank_block(docs: DataFrame, block: DataFrame, most: int) -> DataFrame:
    items = block.collect()
    hashes, first = term_hashes(pa.array([i.text for i in items], pa.string()))
    terms = np.unique(hashes)
    asked = [np.unique(np.searchsorted(terms, hashes[a:b]), return_counts=True) for a, b in zip(first, first[1:])]
    index = index_documents(docs, terms if len(terms) else np.zeros(1, np.uint64))
    total = index.agg(F.sum("filled").alias("filled"), F.sum("words").alias("words")).first()
    n_documents, n_words = total.filled or 0, total.words or 0
    weight = np.zeros(len(terms) + 1, np.int64)
    holding = index.select(F.explode(F.arrays_zip("terms", "found")).alias("t")).groupBy("t.terms").agg(F.sum("t.found").alias("n"))
    for term, n in holding.collect():  # at most one row for each term asked for
        weight[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in asked]
        ids, group, postings = [], [], 0

        def search_group() -> None:
            term, document, impact = (np.concatenate(x) for x in zip(*group))
            lists = PostingLists(term, document, impact, len(ids))
            for (wanted, repeats), found in zip(asked, best):
                lists.search(wanted, repeats, ids, found, most)

        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].values for name in ("doc_ids", "lengths", "terms", "found", "documents", "times")}
                lengths, found, document, times = (row[c].to_numpy().astype(np.int64) for c in ("lengths", "found", "documents", "times"))
                term = np.repeat(row["terms"].to_numpy().astype(np.int64), found)
                damping = 100 - LENGTH_WEIGHT + (LENGTH_WEIGHT * lengths * n_documents) // max(n_words, 1)
                impact = weight[term] * ((1_000_000_000 * times) // (1000 * times + 8 * damping[document]))
                group.append((term, document + len(ids), impact))
                ids += [NO_ID if d is None else d for d in row["doc_ids"].to_pylist()]
                postings += len(term)
                if len(ids) >= GROUP_DOCUMENTS or postings >= GROUP_POSTINGS:
                    search_group()
                    ids, group, postings = [], [], 0
        if ids:
            search_group()
        rows = [(item, None if i == -NO_ID else -i, score) for item, found in enumerate(best) for score, i in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)], ["item", "doc_id", "score"])

    found = index.mapInArrow(run, "item long, doc_id long, score long")
    highest = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(highest)).filter(F.col("rank") <= most)
    names = docs.sparkSession.createDataFrame([(n, i.item_id) for n, i in enumerate(items)],
                                              StructType([StructField("item", LongType()), block.schema["item_id"]]))
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` highest-scoring of all ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, for scores above 0; of equal scores the smaller doc_id ranks first, NULL last.
    Terms are runs of letters, digits and characters beyond ASCII; only A to Z are folded. A NULL text has none.
    Rows of ``docs`` repeated whole are documents of their own; items repeated whole are ranked once. Items are taken in
    blocks of bounded size, each against every document.
    """
    asked = packed(items).select(F.col("row.item_id").alias("item_id"), F.col("row.text").alias("text")).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // ITEM_BYTES
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    parts = [_rank_block(docs, asked.filter(block == b), most) for b in range(blocks)]
    ranked = parts[0]
    for part in parts[1:]:
        ranked = ranked.unionByName(part)
    return ranked
