"""Toxicity by comparing two Kneser-Ney language models, one of toxic and one of ordinary texts.

The models predict each letter of a word from the four before it, so they also know inflected and
compound forms that training never held. Each class counts its own five-letter sequences. What a
class has not seen is left to a backoff shared by both, a Kneser-Ney model of all training texts
together. For a rare expression both models then agree, and it says nothing either way.

All labelled training texts are counted, as a Spark aggregation over distinct words. Scoring needs
the log-likelihood ratio per sequence only. Every task holds the ratios of all sequences; if there are
too many for that, the words of the texts are joined with them instead. A text's score follows
from the ratio per word over the whole text and over its few worst words, through a logistic
curve fitted on training texts that the models have not counted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncledger.llm.columns import packed
from syncledger.llm.id_filter import probably_among
from syncledger.llm.text_arrays import mix64, slices
from syncledger.session import stored

ORDER = 5
DISCOUNT = 0.75
CLASS_DISCOUNT = 2.0  # what one or two texts of a class hold is no trait of the class
HELD_SEQUENCES = 8 << 20  # most that every task holds, at 12 bytes each
WORST = 3  # words
CALIBRATION_ROWS = 40_000  # about the most training texts that the logistic curve is fitted on
START, STOP = "\x02", "\x03"
WORD = re.compile(r"[^\W\d_]+")
CACHED_WORDS = 200_000


def sequence_keys(points: np.ndarray) -> np.ndarray:
    """A 64-bit key for each row of code points."""
    key = np.full(len(points), points.shape[1], np.uint64)
    for column in points.T:
        key = mix64(key * np.uint64(31) + column.astype(np.uint64))
    return key


def count_words(labelled: DataFrame) -> DataFrame:
    """word, ordinary, toxic: how many texts of either class hold each word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                counts = (Counter(), Counter())
                for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
                    counts[toxic].update(set(WORD.findall((text or "").lower())))
                words = list(counts[0] | counts[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in counts)],
                    ["word", "ordinary", "toxic"])

    counted = labelled.select("text", F.col("toxic").cast("boolean").alias("toxic")).mapInArrow(run, "word string, ordinary long, toxic long")
    return counted.groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def shared_model(sequences: DataFrame) -> DataFrame:
    """sequence and p, the Kneser-Ney probability of its last letter after the others in all texts.

    ``sequences`` has sequence and n. Shorter sequences are counted by the distinct letters in front of them.
    """
    levels = [sequences.select("sequence", "n")]
    for _ in range(ORDER - 1):
        levels.append(levels[-1].groupBy(F.expr("substr(sequence, 2)").alias("sequence")).agg(F.count("*").alias("n")))
    total = levels[-1].agg(F.sum("n")).first()[0] or 1
    p = levels[-1].select("sequence", (F.col("n") / F.lit(total)).alias("p"))
    for level in reversed(levels[:-1]):
        rows = level.withColumns({"history": F.expr("left(sequence, length(sequence) - 1)"), "suffix": F.expr("substr(sequence, 2)")})
        history = rows.groupBy("history").agg(F.sum("n").alias("of"), F.count("*").alias("kinds"))
        shorter = p.select(F.col("sequence").alias("suffix"), F.col("p").alias("lower"))
        p = rows.join(history, "history").join(shorter, "suffix").select(
            "sequence", ((F.col("n") - DISCOUNT + DISCOUNT * F.col("kinds") * F.col("lower")) / F.col("of")).alias("p"))
    return p


def letter_sequences() -> Column:
    """A row for each letter of the column word and for its end, with the letters before it."""
    padded = F.concat(F.lit(START * (ORDER - 1)), "word", F.lit(STOP))
    return F.explode(F.transform(F.sequence(F.lit(1), F.length("word") + 1), lambda i: F.substr(padded, i, F.lit(ORDER))))


def log_ratios(words: DataFrame) -> DataFrame:
    """sequence and ratio: how much more likely its last letter is in toxic texts, as a logarithm.

    A sequence of five letters has the ratio of the two models. One of four is a history, with the ratio
    for letters that neither class has seen after it; there the shared backoff cancels out.
    """
    sequences = stored(words.select(letter_sequences().alias("sequence"), "ordinary", "toxic").groupBy("sequence").agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")), "letter-sequences")
    rows = sequences.withColumn("history", F.expr(f"left(sequence, {ORDER - 1})"))
    classes = ("ordinary", "toxic")
    history = stored(rows.groupBy("history").agg(
        *[F.sum(c).alias(f"{c}_of") for c in classes], *[F.sum(F.least(F.col(c), F.lit(CLASS_DISCOUNT))).alias(f"{c}_spared") for c in classes]), "letter-histories")
    spared = lambda c: F.when(F.col(f"{c}_of") > 0, F.col(f"{c}_spared") / F.greatest(f"{c}_of", F.lit(1))).otherwise(1.0)
    seen = lambda c: F.greatest(F.col(c) - CLASS_DISCOUNT, F.lit(0.0)) / F.greatest(f"{c}_of", F.lit(1)) + spared(c) * F.col("p")
    backoff = shared_model(sequences.withColumn("n", F.col("ordinary") + F.col("toxic")))
    full = rows.join(history, "history").join(backoff, "sequence").select(
        "sequence", F.log(seen("toxic") / seen("ordinary")).alias("ratio"))
    return full.unionByName(history.select(F.col("history").alias("sequence"), F.log(spared("toxic") / spared("ordinary")).alias("ratio")))


class RatioTable:
    """Log-likelihood ratios of letter sequences, found by the 64-bit keys of the sequences."""

    def __init__(self, keys: np.ndarray, ratios: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.ratios = keys[order], ratios[order]

    @classmethod
    def of(cls, ratios: DataFrame) -> "RatioTable":
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = np.zeros(batch.num_rows, np.uint64)
                texts = batch.column("sequence").to_pylist()
                for size in (ORDER - 1, ORDER):
                    at = [i for i, t in enumerate(texts) if len(t) == size]
                    points = np.frombuffer("".join(texts[i] for i in at).encode("utf-32-le"), np.uint32).reshape(-1, size)
                    keys[at] = sequence_keys(points)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column("ratio")], ["key", "ratio"])

        table = ratios.select("sequence", F.col("ratio").cast("float")).mapInArrow(run, "key long, ratio float").toArrow()
        return cls(table.column("key").to_numpy().view(np.uint64), table.column("ratio").to_numpy())

    def find(self, keys: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
        if not len(self.keys):
            return np.broadcast_to(otherwise, len(keys))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ratios[at], otherwise)

    def words(self, words: list[str]) -> np.ndarray:
        """The summed ratio of each word's letters."""
        points = np.frombuffer("".join(START * (ORDER - 1) + w + STOP for w in words).encode("utf-32-le"), np.uint32)
        lengths = np.array([len(w) + 1 for w in words])
        word = np.repeat(np.arange(len(words)), lengths)
        at = np.arange(len(word)) + word * (ORDER - 1)
        grams = points[at[:, None] + np.arange(ORDER)]
        unseen = self.find(sequence_keys(grams[:, :-1]), 0.0)
        return np.bincount(word, self.find(sequence_keys(grams), unseen), len(words))


def text_features(words: list[list[str]], ratio_of: dict[str, float]) -> np.ndarray:
    """Per text the mean ratio of its words, and the mean of its WORST highest ones."""
    out = np.zeros((len(words), 2))
    for i, text in enumerate(words):
        if text:
            ratios = np.fromiter(map(ratio_of.__getitem__, text), np.float64, len(text))
            worst = np.partition(ratios, -WORST)[-WORST:] if len(ratios) > WORST else ratios
            out[i] = ratios.mean(), worst.sum() / WORST
    return out


def measure(docs: DataFrame, table: RatioTable) -> DataFrame:
    """``docs`` with its text replaced by the features ``whole`` and ``worst``."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                words = [WORD.findall((t or "").lower()) for t in part.column("text").to_pylist()]
                new = list(set().union(*words) - known.keys())
                if new:
                    known.update(zip(new, shared.value.words(new).tolist()))
                features = text_features(words, known)
                if len(known) > CACHED_WORDS:
                    known = {}
                rest = part.drop_columns(["text"])
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(features[:, 0]), pa.array(features[:, 1])], [*rest.schema.names, "whole", "worst"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(run, f"{kept}, whole double, worst double")


def measure_by_join(docs: DataFrame, ratios: DataFrame) -> DataFrame:
    """The same as ``measure``, for any number of ratios: joined with the distinct words, and these with the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                counts = [Counter(WORD.findall((t or "").lower())) or {None: 0} for t in part.column("text").to_pylist()]
                rows = part.drop_columns(["text"]).take(pa.array(np.repeat(np.arange(len(counts)), [len(c) for c in counts])))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array([w for c in counts for w in c], pa.string()), pa.array([n for c in counts for n in c.values()], pa.int64())],
                    [*rows.schema.names, "word", "n"])

    others = [f for f in docs.schema if f.name != "text"]
    kept = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in others)
    held = stored(docs.withColumn("text_row", F.monotonically_increasing_id()).mapInArrow(run, f"{kept}text_row long, word string, n long"), "toxicity-text-words")
    letters = held.select("word").dropna().distinct().select("word", letter_sequences().alias("sequence")).withColumn("history", F.expr(f"left(sequence, {ORDER - 1})"))
    unseen = ratios.select(F.col("sequence").alias("history"), F.col("ratio").alias("unseen"))
    words = letters.join(ratios, "sequence", "left").join(unseen, "history", "left").groupBy("word").agg(
        F.sum(F.coalesce("ratio", "unseen", F.lit(0.0))).alias("ratio"))
    highest = F.sort_array(F.flatten(F.collect_list(F.array_repeat("ratio", F.least("n", F.lit(WORST)).cast("int")))), asc=False)
    return held.join(words, "word", "left").groupBy("text_row").agg(
        *[F.any_value(f.name).alias(f.name) for f in others],
        F.coalesce(F.try_divide(F.sum(F.col("n") * F.col("ratio")), F.sum("n")), F.lit(0.0)).alias("whole"),
        (F.aggregate(F.slice(highest, 1, WORST), F.lit(0.0).cast("double"), lambda a, b: a + b) / WORST).alias("worst")).drop("text_row")


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights, the last one constant, of a logistic curve fitted by Newton steps."""
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), x.T @ (y - p) - penalty * w)
        w = w + step * min(1.0, 5 / np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return w


def score(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """doc_id and score, between 0 and 1, of every document: the higher, the likelier it is toxic.

    ``labels`` gives ``toxic`` (1 or 0) for some ``doc_id``; the models learn from those documents for
    whose doc_id ``learn_from``, a condition on the column doc_id, holds. Contradicting labels count as toxic and
    NULL labels are left out. NULL and empty texts, and texts without letters, are scored on having no
    evidence. If the labels hold only one class, every score is the share of toxic labels, 0 without
    labels. Repeated rows are scored alike; an empty table gives no rows.
    """
    texts = packed(docs).select(F.col("row.doc_id").alias("doc_id"), F.col("row.text").alias("text"))
    known = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).filter(learn_from)
    labelled = stored(probably_among(texts.filter(learn_from), "doc_id", known).join(known, "doc_id"), "toxicity-training")
    calibrating = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    classes = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if classes[1] in (0, classes[0]):
        return texts.select("doc_id", F.lit(float(classes[1] > 0)).alias("score"))
    ratios = stored(log_ratios(stored(count_words(labelled.filter(~calibrating)), "toxicity-words")), "toxicity-ratios")
    few = ratios.count() <= HELD_SEQUENCES
    features, table = (measure, RatioTable.of(ratios)) if few else (measure_by_join, ratios)
    # A document's hash decides on it, so no task gathers the sample; only two numbers of each text reach the driver.
    held_back = labelled.filter(calibrating)
    share = min(1.0, CALIBRATION_ROWS / max(1, held_back.count()))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) < int(share * (1 << 20))
    sample = features(held_back.filter(drawn), table).select("whole", "worst", "toxic").toPandas().sort_values(["whole", "worst", "toxic"])
    w = fit_logistic(sample[["whole", "worst"]].to_numpy(), sample["toxic"].to_numpy(np.float64)).tolist()
    return features(texts, table).select("doc_id", (1 / (1 + F.exp(-(w[0] * F.col("whole") + w[1] * F.col("worst") + w[2])))).alias("score"))
