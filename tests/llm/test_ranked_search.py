import math
import random
import re

from syncledger.llm import ranked_search
from tests.llm.corpus import ODD, documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs, items, most=10):
    """Every document scored for every item."""
    held = [terms(text) for _, text in docs]
    n, words = sum(map(bool, held)), sum(map(len, held))
    frequency = {}
    for t in held:
        for term in set(t):
            frequency[term] = frequency.get(term, 0) + 1
    out = []
    for item, text in items:
        scores = []
        for (doc_id, _), t in zip(docs, held):
            m = 25 + 75 * len(t) * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[q] + 1))) * (10**9 * t.count(q) // (1000 * t.count(q) + 8 * m))
                        for q in terms(text) if q in t)
            scores += [(-score, math.inf if doc_id is None else doc_id)] if score else []
        out += [(item, rank, None if i == math.inf else i, -s) for rank, (s, i) in enumerate(sorted(scores)[:most], 1)]
    return out


def test_ranking_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "AT_ONCE", 4)
    r = random.Random(7)
    word = lambda: r.choice(["Éa", "été", "日本", "x1", "THE", "the", "of"] + [f"w{int(r.paretovariate(0.6)) % 300}" for _ in range(9)])
    text = lambda n: "".join(word() + r.choice([" ", "-", "\x00", "_", ". "]) for _ in range(n))
    docs = [(i, text(r.randint(0, 60))) for i in range(700)] + [(i, t) for i, t, *_ in ODD]
    docs += [(i + 2000, docs[i][1]) for i in range(40)]
    items = [(i, text(r.randint(1, 30))) for i in range(25)] + [(90, None), (91, "..."), (92, "unseen long Long"), (93, docs[5][1])]
    got = ranked_search.rank_documents(documents(spark, docs), spark.createDataFrame(items + items[:2], "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=lambda x: x[:2]) == ranked(docs, items)


def test_items_in_blocks_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 12)
    docs, items = [(1, "a b c"), (2, "c d"), (3, "b")], [(1, "a b"), (2, "d c"), (3, "b"), (4, "c")]
    item_rows = spark.createDataFrame(items, "item_id long, text string")
    got = ranked_search.rank_documents(documents(spark, docs), item_rows)
    assert sorted(map(tuple, got.collect())) == ranked(docs, items)
    assert ranked_search.rank_documents(documents(spark, docs).limit(0), item_rows).count() == 0
    assert ranked_search.rank_documents(documents(spark, docs), item_rows.limit(0)).count() == 0
