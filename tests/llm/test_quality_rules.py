import math
import re
from collections import Counter

from pyspark.sql import functions as F

from syncledger.llm import quality_rules as rules
from tests.llm.corpus import ODD, documents, sentence

LABELS = "doc_id long, quality int"


def brute_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_brute_force(spark):
    texts = [r[1] for r in ODD] + ["a b c a b c", "a a a a", "x\ny\nx\n \n\nx", "#a *b\v|c <d> a b", sentence(1, 300) + "\n" + sentence(1, 80)]
    rows = documents(spark, list(enumerate(texts))).select("text", rules.text_measures(F.col("text")).alias("m")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row.m) == brute_measures(row.text)


def test_binomial_cdf_is_exact(spark):
    cases = [(k, n) for n in (1, 10, 500, 3000) for k in (0, 1, 4, 13) if k < 0.005 * n]
    got = spark.createDataFrame(cases, "k long, n long").select("k", "n", rules.binomial_cdf(F.col("k"), F.col("n"), 0.005).alias("p")).collect()
    for k, n, p in got:
        exact = sum(math.comb(n, i) * 0.005**i * 0.995 ** (n - i) for i in range(k + 1))
        assert math.isclose(p, exact, rel_tol=1e-6)


def test_cutoffs_keep_their_promise_and_need_proof(spark):
    # 20,000 good texts of which 10 look bad, and 500 bad ones; a second stratum has too few labels.
    good = [("a", True, 0.9 if i < 10 else 0.01, 0.0, 0.0) for i in range(20_000)]
    bad = [("a", False, 0.5, 0.0, 0.0)] * 500 + [("b", True, 0.0, 0.0, 0.0)] * 50 + [("b", False, 0.9, 0.9, 0.9)] * 50
    labelled = spark.createDataFrame(good + bad, "stratum string, good boolean, symbol_share double, repeated_line_share double, repeated_word_share double")
    cutoffs = {(r.stratum, r.rule): r for r in rules.certified_cutoffs(labelled).collect()}
    assert all(stratum == "a" for stratum, _ in cutoffs)
    symbols = cutoffs["a", "symbol_share"]
    assert 0.01 < symbols.cutoff < 0.5 and symbols.false_rejections == 10 and symbols.n_good == 20_000


def test_few_labels_suffice_and_small_languages_share_theirs(spark):
    # Made-up junk: one word in three is a symbol. Of the languages only "aa" has labels enough of its own.
    junk = " ".join(f"{w} #" if i % 3 else w for i, w in enumerate(sentence(9, 60).split()))
    langs = ["aa"] * 1900 + ["bb"] * 300
    rows = [(i, sentence(i, 60), lang, "s") for i, lang in enumerate(langs)]
    rows += [(5000 + i, junk, lang, "s") for i, lang in enumerate(["aa", "bb"] * 20 + ["cc", None])]
    labels = [(i, int(i < 5000)) for i, *_ in rows if i < 5040]
    judged = rules.judge(documents(spark, rows), spark.createDataFrame(labels, LABELS)).select("row.doc_id", "base_failed", "kept").collect()
    assert len(judged) == len(rows) and not any(r.base_failed for r in judged if r.doc_id >= 5000)
    assert not any(r.kept for r in judged if r.doc_id >= 5000)
    assert all(r.kept or r.base_failed for r in judged if r.doc_id < 5000)


def test_odd_rows_and_missing_labels(spark):
    docs = documents(spark, ODD + [(20, sentence(3, 60)), (21, sentence(4, 49))])
    judged = rules.judge(docs, spark.createDataFrame([], LABELS))
    assert judged.count() == len(ODD) + 2
    assert [r.doc_id for r in judged.filter("kept").select("row.doc_id").collect()] == [20]
    assert judged.select("row.*").columns == docs.columns
    assert rules.judge(docs.limit(0), spark.createDataFrame([(1, 1), (1, None)], LABELS)).count() == 0
