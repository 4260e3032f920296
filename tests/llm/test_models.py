import random

import numpy as np
from pyspark.sql import functions as F

from syncledger.llm import language_id, quality_resampling, toxicity
from tests.llm.corpus import ODD, documents, sentence

LABELS = "doc_id long, toxic int"


def test_toxic_forms_are_told_apart_on_held_out_texts(spark):
    # Made-up insults share a stem that ordinary words lack.
    r = random.Random(1)
    rows, labels = [], []
    for i in range(900):
        toxic = i % 5 == 0
        words = sentence(i, 60).split()
        for _ in range(3 if toxic else 0):
            words[r.randrange(60)] = "grzb" + r.choice(["a", "olu", "ime", "", "doki"])
        rows.append((100 + i, " ".join(words)))
        labels.append((100 + i, int(toxic)))
    docs = documents(spark, rows + ODD)
    scores = toxicity.score(docs, spark.createDataFrame(labels + [(1, None), (100, 0)], LABELS), F.col("doc_id") % 4 != 2).collect()
    assert len(scores) == docs.count() and all(0 <= s.score <= 1 for s in scores)
    held_out = [(s.score >= 0.3) == bool(dict(labels)[s.doc_id]) for s in scores if s.doc_id and s.doc_id >= 100 and s.doc_id % 4 == 2]
    assert np.mean(held_out) > 0.97
    assert {s.score for s in toxicity.score(docs, spark.createDataFrame([], LABELS), F.lit(True)).collect()} == {0.0}


def test_every_letter_sequence_counts(spark):
    letters = [chr(c) for c in (*range(0x4E00, 0x9FA5), *range(0xAC00, 0xD7A3))]
    ratios = spark.createDataFrame([(toxicity.START * 4 + c, 1.0) for c in letters] + [(toxicity.START * 3 + "a", 0.5)], "sequence string, ratio double")
    table = toxicity.RatioTable.of(ratios)
    assert (table.words(letters) == 1).all()
    docs = documents(spark, ODD + [(20, f"{letters[0]} {letters[1]} b a a a, {letters[0]}"), (21, "ab")]).select("doc_id", "text")
    held, joined = (sorted(((r.doc_id or 0, r.whole, r.worst) for r in m.collect())) for m in (toxicity.measure(docs, table), toxicity.measure_by_join(docs, ratios)))
    assert len(held) == docs.count() and np.allclose(held, joined)
    assert np.allclose(held[-2:], [(20, 4.5 / 7, 1), (21, 0.5, 0.5 / 3)])


def test_languages_are_told_apart_on_held_out_texts(spark):
    # Two made-up languages that differ in their syllables.
    rows = [(i, sentence(i, 30) if i % 2 else sentence(i, 30).translate(str.maketrans("bdk", "ščř")), ["zz", "aa"][i % 2]) for i in range(10, 310)]
    docs = documents(spark, [(i, t, lang, "s") for i, t, lang in rows] + ODD + [(9, "12 345 !?")])
    got = language_id.identify(docs, F.col("doc_id") % 3 != 0).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    truth = {i: lang for i, _, lang in rows}
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in got if r.doc_id in truth and r.doc_id % 3 == 0]) > 0.97
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {1, 2, 3, 7, 9}
    assert language_id.identify(docs.limit(0), F.lit(True)).count() == 0


def test_gradients_equal_differences():
    random_ = np.random.default_rng(1)
    layer = language_id.GatedLayer(random_, 2)
    layer.byte, layer.state, layer.out = (w.astype(np.float64) for w in (layer.byte, layer.state, layer.out))
    windows, weights = random_.integers(1, 9, (6, 3)).astype(np.uint8), random_.normal(size=(6, 2, 3))
    loss = lambda: sum((weights[t] * (layer.out @ step[-1])).sum() for t, step in enumerate(layer.trace(windows)))
    for w, gradient in zip((layer.byte, layer.state, layer.out), layer.gradients(windows, layer.trace(windows), weights)):
        at = np.unravel_index(np.abs(gradient).argmax(), w.shape)
        before, w[at] = w[at], w[at] + 1e-3
        high, w[at] = loss(), before - 1e-3
        assert np.isclose((high - loss()) / 2e-3, gradient[at], rtol=1e-2)
        w[at] = before


def test_resampling_prefers_what_is_like_the_target(spark):
    rows = [(i, sentence(i, 40) if i % 4 else " ".join(f"#{i * k % 50}" for k in range(40))) for i in range(10, 410)]
    docs = documents(spark, rows + ODD[:-1])
    target = spark.createDataFrame([(i,) for i in range(10, 110) if i % 4], "doc_id long")
    got = quality_resampling.resample(docs, target, 0.7).collect()
    assert len(got) == docs.count() and abs(sum(r.kept for r in got) - 0.7 * len(got)) <= 1
    # Nearly three quarters are like the target, so the draw can do without the others.
    assert sum(r.kept for r in got if r.doc_id and r.doc_id >= 10 and r.doc_id % 4 == 0) <= 6
    assert quality_resampling.resample(docs.limit(0), target, 0.7).count() == 0


def test_kth_largest(spark):
    values = [random.Random(2).randint(-10**12, 10**12) for _ in range(500)] + [5, 5, 5]
    frame = spark.createDataFrame([(v,) for v in values], "value long")
    for k in (1, 77, 250, 251, 252, 253, 503):
        assert quality_resampling.kth_largest(frame, k) == sorted(values, reverse=True)[k - 1]
    assert quality_resampling.kth_largest(frame, 504) is None
