"""Choosing documents like a target set by importance resampling.

Two generative models of hashed words and word pairs are counted: one of the target texts, one of all
texts. The ratio of the probabilities that they give a document is its importance weight. Documents are drawn
without replacement in proportion to their weights by the Gumbel trick: add Gumbel noise to
every log weight and keep the k largest sums. The k-th largest is found from histograms over
ever smaller ranges, so nothing is sorted or gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncledger.llm.columns import packed
from syncledger.llm.id_filter import probably_among
from syncledger.llm.text_arrays import shingle_hashes, slices, span_hashes, text_bytes, word_spans
from syncledger.session import stored

BUCKETS = 10_000
FINE = 1_000_000  # steps of a draw's value per unit


def hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and of every pair of neighbouring words, and the text of each."""
    data, offsets = text_bytes(texts)
    starts, ends, first_word = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    parts = [shingle_hashes(words, first_word, n) for n in (1, 2)]
    return (np.concatenate([h % np.uint64(BUCKETS) for h, _ in parts]).astype(np.int64), np.concatenate([t for _, t in parts]))


def count_ngrams(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(hashed_ngrams(part.column("text"))[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS, np.int64)
    out[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return out


def kth_largest(values: DataFrame, k: int) -> int | None:
    """The k-th largest of the integers in the column ``value``; None if there are fewer."""
    low, high, n = values.agg(F.min("value"), F.max("value"), F.count("value")).first()
    if n < k or k < 1:
        return None
    while low < high:
        width = -(-(high - low + 1) // 4096)
        place = F.floor((F.col("value") - F.lit(low)) / F.lit(width)).cast("long")
        counts = values.filter(F.col("value").between(low, high)).groupBy(place.alias("place")).count().collect()
        for place, count in sorted(counts, reverse=True):
            if count >= k:
                low, high = low + place * width, min(high, low + (place + 1) * width - 1)
                break
            k -= count
    return low


def resample(docs: DataFrame, target: DataFrame, share: float) -> DataFrame:
    """doc_id, log_weight and kept: ``share`` of all documents, drawn by their likeness to the target.

    ``target`` has the doc_id of texts to resemble. Every text counts for the model of all texts. NULL texts and
    texts without words have log weight 0. Rows that repeat doc_id and text share their draw, so they are kept or
    left together. Without target texts all weights are 0 and the draw is uniform; an empty table gives no rows.
    """
    texts = packed(docs).select(F.col("row.doc_id").alias("doc_id"), F.col("row.text").alias("text"))
    ids = target.select("doc_id").distinct()
    wanted = count_ngrams(probably_among(texts, "doc_id", ids).join(ids, "doc_id", "left_semi")) + 1.0
    everything = count_ngrams(texts) + 1.0
    ratio = np.log(wanted / wanted.sum()) - np.log(everything / everything.sum())
    if wanted.max() == 1:
        ratio[:] = 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                bucket, text = hashed_ngrams(part.column("text"))
                weight = np.bincount(text, ratio[bucket], part.num_rows).astype(np.float64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("hash"), pa.array(weight)], ["doc_id", "hash", "log_weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    uniform = (F.shiftrightunsigned("hash", 11) + 0.5) * F.lit(2.0**-53)
    drawn = texts.withColumn("hash", F.xxhash64("doc_id", "text")).mapInArrow(run, f"doc_id {kind}, hash long, log_weight double")
    drawn = stored(drawn.select("doc_id", "log_weight", F.floor((F.col("log_weight") - F.log(-F.log(uniform))) * FINE).alias("value")), "resampling")
    least = kth_largest(drawn, round(share * drawn.count()))
    return drawn.select("doc_id", "log_weight", (F.col("value") >= F.lit(least)).alias("kept") if least is not None else F.lit(False).alias("kept"))
