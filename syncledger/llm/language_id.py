"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in windows, once in each direction, and gives every byte
position a probability for each language. A document's probabilities are the means over all its positions. It is
trained in numpy by backpropagation through time, on a sample of labelled documents of bounded
size; prediction reads every whole text. Thousands of windows go through the network side by side,
so each step is a few operations on large arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncledger.llm.columns import packed, text_or_empty
from syncledger.llm.text_arrays import slices, text_bytes

UNITS = 8
WINDOW = 128  # bytes
SIDE_BY_SIDE = 4096  # windows
DOCUMENTS_PER_LANGUAGE = 600  # most documents of a language that the network is trained on
STRETCH = 20_000  # characters of a longer text, from a place its hash decides, that the network is trained on
TRAINING_STEPS, BATCH, TRAINED_WINDOW = 700, 256, 64


def fold_case(data: np.ndarray) -> np.ndarray:
    """The bytes with basic and Latin-1 capitals in lower case."""
    upper = (data >= 65) & (data <= 90)
    upper[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    return data + upper.astype(np.uint8) * np.uint8(32)


class GatedLayer:
    """One direction of the network. Arrays hold a column per window."""

    def __init__(self, random: np.random.Generator, languages: int):
        self.byte = random.normal(0, 0.3, (3 * UNITS, 256)).astype(np.float32)
        self.state = random.normal(0, 0.3, (3 * UNITS, UNITS)).astype(np.float32)
        self.out = random.normal(0, 0.3, (languages, UNITS)).astype(np.float32)

    def step(self, bytes_: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """Update and reset gate, candidate, its recurrent part, and the next state."""
        n = 2 * UNITS
        a, g = self.byte.take(bytes_, axis=1), self.state @ h
        gates = a[:n]
        gates += g[:n]
        gates *= 0.5
        np.tanh(gates, gates)
        gates *= 0.5
        gates += 0.5
        candidate = gates[UNITS:] * g[n:]
        candidate += a[n:]
        np.tanh(candidate, candidate)
        new = h - candidate
        new *= gates[:UNITS]
        new += candidate
        return gates[:UNITS], gates[UNITS:], candidate, g[n:], new

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """(step, language, window) scores of windows of bytes (step, window)."""
        h = np.zeros((UNITS, windows.shape[1]), np.float32)
        out = np.empty((len(windows), len(self.out), windows.shape[1]), np.float32)
        for t, bytes_ in enumerate(windows):
            h = self.step(bytes_, h)[-1]
            np.matmul(self.out, h, out=out[t])
        return out

    def trace(self, windows: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """What each step computed, with the state before it, for ``gradients``."""
        h, steps = np.zeros((UNITS, windows.shape[1]), np.float32), []
        for bytes_ in windows:
            steps.append((h, *self.step(bytes_, h)))
            h = steps[-1][-1]
        return steps

    def gradients(self, windows: np.ndarray, steps: list[tuple[np.ndarray, ...]], errors: np.ndarray) -> list[np.ndarray]:
        """Gradients of byte, state and out by backpropagation through all steps."""
        d_state, d_out = np.zeros_like(self.state), np.zeros_like(self.out)
        d_inputs = np.empty((len(windows), 3 * UNITS, windows.shape[1]), np.float32)
        d_h = np.zeros_like(steps[0][0])
        for t in range(len(windows) - 1, -1, -1):
            before, update, reset, candidate, recurrent, after = steps[t]
            d_out += errors[t] @ after.T
            d_h = d_h + self.out.T @ errors[t]
            d_candidate = d_h * (1 - update) * (1 - candidate**2)
            d_update = d_h * (before - candidate) * update * (1 - update)
            d_reset = d_candidate * recurrent * reset * (1 - reset)
            d_inputs[t] = np.concatenate([d_update, d_reset, d_candidate])
            d_recurrent = np.concatenate([d_update, d_reset, d_candidate * reset])
            d_state += d_recurrent @ before.T
            d_h = d_h * update + self.state.T @ d_recurrent
        flat = windows.ravel()
        d_byte = np.stack([np.bincount(flat, d_inputs[:, i].ravel(), 256) for i in range(3 * UNITS)]).astype(np.float32)
        return [d_byte, d_state, d_out]


def _probabilities(scores: np.ndarray) -> np.ndarray:
    scores -= scores.max(1, keepdims=True)
    np.exp(scores, scores)
    scores /= scores.sum(1, keepdims=True)
    return scores


class LanguageNetwork:
    """Both directions and the languages they tell apart."""

    def __init__(self, languages: list[str], seed: int = 7):
        self.languages = languages
        self.random = np.random.default_rng(seed)
        self.layers = [GatedLayer(self.random, len(languages)) for _ in range(2)]

    def train(self, texts: list[bytes], labels: list[int], steps: int = TRAINING_STEPS) -> None:
        """Fit random windows of the texts, every language equally often, by Adam."""
        data = [np.append(fold_case(np.frombuffer(t, np.uint8)), np.zeros(TRAINED_WINDOW, np.uint8)) for t in texts]
        labels = np.array(labels)
        groups = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        weights = [w for layer in self.layers for w in (layer.byte, layer.state, layer.out)]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        for step in range(1, steps + 1):
            of = self.random.integers(0, len(groups), BATCH)
            chosen = [data[self.random.choice(groups[k])] for k in of]
            starts = [self.random.integers(0, max(1, len(d) - 2 * TRAINED_WINDOW + 1)) for d in chosen]
            windows = np.stack([d[s:s + TRAINED_WINDOW] for d, s in zip(chosen, starts)], 1)
            traces = [self.layers[0].trace(windows), self.layers[1].trace(windows[::-1])]
            outputs = [np.stack([layer.out @ s[-1] for s in trace]) for layer, trace in zip(self.layers, traces)]
            errors = _probabilities(outputs[0] + outputs[1][::-1])
            errors[:, of, np.arange(BATCH)] -= 1
            errors *= (windows > 0)[:, None] / np.float32(max(1, (windows > 0).sum()))
            gradients = self.layers[0].gradients(windows, traces[0], errors) + self.layers[1].gradients(windows[::-1], traces[1], errors[::-1])
            size = np.sqrt(sum(float((g**2).sum()) for g in gradients))
            rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
            for w, g, (m, v) in zip(weights, gradients, moments):
                g = g / max(1.0, size)
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probabilities (text, language) of texts laid end to end; 0 for an empty text."""
        data, sizes = np.append(fold_case(data), np.zeros(WINDOW, np.uint8)), np.diff(offsets)
        per_text = -(-sizes // WINDOW)
        text = np.repeat(np.arange(len(sizes)), per_text)
        at = (np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)) * WINDOW
        starts, lengths = offsets[:-1][text] + at, np.minimum(sizes[text] - at, WINDOW)
        total = np.zeros((len(sizes), len(self.languages)))
        steps = np.arange(WINDOW)[:, None]
        for i in range(0, len(text), SIDE_BY_SIDE):
            part = slice(i, i + SIDE_BY_SIDE)
            inside = steps < lengths[part]
            windows = np.where(inside, data[starts[part] + steps], 0)
            scores = self.layers[0].scores(windows)
            scores += self.layers[1].scores(windows[::-1])[::-1]
            sums = np.einsum("tlw,tw->lw", _probabilities(scores), inside.astype(np.float32))
            for k in range(len(self.languages)):
                total[:, k] += np.bincount(text[part], sums[k], len(sizes))
        return total / np.maximum(sizes, 1)[:, None]


def train_network(docs: DataFrame, learn_from: Column) -> LanguageNetwork | None:
    """A network for the languages of the documents that meet ``learn_from``; None if there are none."""
    rows = packed(docs).select(F.col("row.doc_id").alias("doc_id"), F.col("row.text").alias("text"), F.col("row.lang").alias("lang"))
    known = rows.filter(learn_from & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # The network has an output for each language, so their counts fit the driver; texts are drawn where they lie.
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    n = F.create_map(*[F.lit(x) for pair in counts.items() for x in pair])[F.col("lang")]
    # A document's hash decides on it, so the same documents are drawn in every run.
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < F.lit(float(DOCUMENTS_PER_LANGUAGE << 20)) / n
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - STRETCH + 1, F.lit(1))).cast("int") + 1
    sample = known.filter(drawn).select("lang", F.substr("text", start, F.lit(STRETCH)).alias("text")).toPandas().sort_values(["lang", "text"])
    if sample.empty:
        return None
    languages = sorted(set(sample["lang"]))
    network = LanguageNetwork(languages)
    if len(languages) > 1:
        network.train([t.encode() for t in sample["text"]], [languages.index(x) for x in sample["lang"]])
    return network


def identify(docs: DataFrame, learn_from: Column) -> DataFrame:
    """doc_id, lang_pred and score, the mean probability of that language, for every document.

    The network learns from text and lang of the documents for which ``learn_from``, a condition on the column
    doc_id, holds. A text that is NULL or has no letter is ``und`` with score 0, as is every text if no language
    can be learned. Repeated rows are labelled alike; an empty table gives no rows.
    """
    rows = packed(docs).select(F.col("row.doc_id").alias("doc_id"), text_or_empty("row.text").alias("text"))
    rows = rows.select("doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).otherwise("").alias("text"))
    network = train_network(docs, learn_from)
    if network is None:
        return rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        names = np.array([*network.languages, "und"], object)
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                p = network.predict(data, offsets)
                best = np.where(np.diff(offsets) > 0, p.argmax(1), len(network.languages))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(np.minimum(p.max(1), 1.0))],
                                                 ["doc_id", "lang_pred", "score"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
