import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from syncledger.llm import exact_duplicates as exact
from syncledger.llm import near_duplicates as near
from syncledger.llm.components import connected_components
from syncledger.session import new_work_dir
from tests.llm.corpus import ODD, documents, sentence


def bare(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_exact_groups_equal_brute_force(spark):
    rows = ODD + [(30, "o ne"), (31, "on e "), (9, "o ne")]
    docs = documents(spark, rows)
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[bare(text)].append((-len(text or ""), doc_id is None, doc_id or 0))
    expected = Counter()
    for text, members in groups.items():
        _, no_id, keep = min(members)
        for _, none, doc_id in members:
            expected[(None if none else doc_id, None if no_id else keep, len(members), hashlib.sha256(text.encode()).hexdigest())] += 1
    got = exact.find_duplicates(docs)[0].collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups)
    kept = exact.drop_duplicates(docs)
    assert kept.columns == docs.columns and sorted(bare(r.text) for r in kept.collect()) == sorted(groups)
    assert exact.find_duplicates(docs.limit(0))[0].count() == 0


def test_a_row_repeated_many_times_keeps_one(spark):
    rows = documents(spark, [(1, "one two")] * 24_000 + [(2, "onetwo")])
    found = exact.find_duplicates(rows)[0]
    assert [tuple(r) for r in found.groupBy("doc_id", "keep_id", "group_size", "kept").count().orderBy("doc_id", "kept").collect()] == [
        (1, 1, 24_001, False, 23_999), (1, 1, 24_001, True, 1), (2, 1, 24_001, False, 1)]


def test_exact_index_goes_on_from_its_state(spark):
    index = exact.DuplicateIndex(spark, new_work_dir(spark, "test-index"))
    kind = "digest string, n_chars long, doc_id long, locator long"
    index.add(spark.createDataFrame([("a", 3, 5, 0), ("b", 3, 6, 1)], kind))
    index.add(spark.createDataFrame([("a", 4, 7, 2)], kind))
    groups = {r.digest: (r.group_size, r.keep_id) for r in index.groups().collect()}
    assert groups == {"a": (2, 7), "b": (1, 6)}


def test_later_runs_know_the_texts_of_earlier_ones(spark, monkeypatch):
    folder = new_work_dir(spark, "test-index")
    kept = lambda rows: sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact.find_duplicates(documents(spark, rows), folder)[0].collect())
    assert kept([(1, "one two")]) == [(1, 1, 1, True)]
    assert kept([(2, "one two")]) == [(2, 1, 2, False)]
    assert kept([(1, "one two")]) == [(1, 1, 3, False)]
    monkeypatch.setattr(exact, "digest", lambda text: F.sha2(F.lit("one" + "two"), 256))
    with pytest.raises(ValueError, match="share a SHA-256 digest"):
        kept([(3, "another")])


def edited(text, *at):
    words = text.split()
    for i in at:
        words[i] = f"new{i}"
    return " ".join(words)


def test_near_classes(spark):
    a, b = sentence(1, 200), sentence(2, 200)
    rows = [(10, a), (11, edited(a, 50)), (12, edited(a, 150)), (13, a), (14, b), (15, edited(b, *range(0, 200, 9))), (16, "one two"), (17, "one two")]
    rows += [(100 + i, edited(b, i)) for i in range(60)]
    docs = documents(spark, rows + [(1, None), (2, ""), (None, sentence(5, 30)), (20, sentence(6, 30)), (20, sentence(6, 30))])
    got = near.find_near_duplicates(docs).collect()
    assert len(got) == docs.count()
    of = {r.doc_id: r.class_id for r in got}
    assert of[10] == of[11] == of[12] == of[13] == 10
    assert {of[100 + i] for i in range(60)} == {14} and of[15] == 15
    assert of[16] == of[17] == 16 and of[1] == of[2] == 1 and of[None] is None and of[20] == 20
    kept = near.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 10, 14, 15, 16, 20]
    assert near.find_near_duplicates(docs.limit(0)).count() == 0


def test_registers_agree_as_often_as_the_multisets_are_alike():
    a = sentence(7, 400) + " " + " ".join([sentence(8, 40)] * 5)
    b = edited(a, *range(10, 600, 60))
    hashes, counts, text = near.shingle_counts(pa.array([a, b, "", None]))
    bags = [Counter(zip(*(t.split()[i:] for i in range(5)))) for t in (a, b)]
    alike = (bags[0] & bags[1]).total() / (bags[0] | bags[1]).total()
    registers = near.bag_signatures(hashes, counts, text, 4, 8000)
    assert abs((registers[0] == registers[1]).mean() - alike) < 0.02
    assert np.isinf(registers[2:]).all()
    parts = [x for i in (0, 1) for x in (hashes[text == i], counts[text == i])]
    assert near.bag_similarity(*parts) == alike


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (300, 201)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {201: 201, 300: 201}


def bag(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def alike(a, b):
    return (a & b).total() / (a | b).total() >= 0.8


def test_near_classes_equal_all_pairs(spark):
    """Copies of copies, cuts of cuts and repeated parts, many of them just below or above the limit from the origin."""
    r, origin = random.Random(9), sentence(41, 120).split()
    texts = [origin]
    for i in range(170):
        words = list(r.choice(texts[:40]) if i % 3 else origin)
        for _ in range(r.choice([1, 2, 4, 7])):
            at, n = r.randrange(max(1, len(words) - 12)), r.randint(1, 11)
            words[at:at + n] = r.choice([[], [f"new{r.randrange(400)}"], words[at:at + n] * 2])
        texts.append(words)
    texts = [" ".join(t) for t in texts]
    bags, root = list(map(bag, texts)), list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if root[i] != root[j] and alike(bags[i], bags[j]):
                root = [min(root[i], root[j]) if x in (root[i], root[j]) else x for x in root]
    got = {r.doc_id: r.class_id for r in near.find_near_duplicates(documents(spark, list(enumerate(texts)))).collect()}
    assert 5 < len(set(root)) < 140 and [got[i] for i in range(len(texts))] == root


def test_alike_texts_offer_a_common_difference():
    r, n = random.Random(2), 0
    for _ in range(4000):
        leader = Counter({i: r.randint(1, 2) for i in range(r.randint(5, 30))})
        one = Counter({i: max(0, c + r.choice([0, 0, 0, 0, -1, 1])) for i, c in leader.items()}) + Counter(r.choices(range(40), k=r.randrange(6)))
        two = Counter({i: max(0, c + r.choice([0] * 9 + [-1, 1])) for i, c in one.items()})
        one, two = +one, +two
        if one and two and alike(one, two) and not (alike(one, leader) and alike(two, leader)):
            arrays = [(np.array(sorted(b), np.int64), np.array([b[k] for k in sorted(b)])) for b in (one, two, leader)]
            offers = [set(near.first_differences(*arrays[i], *arrays[2])[0].tolist()) for i in (0, 1)]
            assert offers[0] & offers[1]
            n += 1
    assert n > 300
