import os

import numpy as np
import pytest

from syncledger.llm import piece_tokens, source_mixing as mixing
from tests.llm.corpus import ODD, documents, sentence


def fill(sizes, weights=(5, 2, 1), most=3):
    """Targets by handing the excess of capped sources round until none is above its cap."""
    weight = {s: weights[i % 3] for i, s in enumerate(sizes)}
    free, target, left = set(sizes), {}, sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > most * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= over
    return target


def test_targets_equal_repeated_sharing(spark):
    sizes = {"a": 10, "b": 900, "c": 0, "d": 35, "e": 400, "f": 7000}
    got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: pytest.approx(r.target) for r in got} == fill(sizes)


def test_mix_meets_its_targets(spark):
    docs = documents(spark, [(i, sentence(i, 5 + i % 20), "en", "abc"[i % 7 % 3]) for i in range(3000)] + ODD[:-1])
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count() and all(r.taken <= 3 * r["size"] for r in rows)
    assert mixing.mix(docs).exceptAll(spark.createDataFrame(rows, mixing.mix(docs).schema)).count() == 0
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own)
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(mixing.size_in_words(mixed.text).alias("n")).groupBy().sum("n").first()[0] == sum(r.taken for r in rows)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_a_larger_budget_keeps_what_a_smaller_one_took(spark):
    docs = documents(spark, [(i, sentence(i, 20), "en", "ab"[i % 2]) for i in range(600)])
    taken = [{r.doc_id for r in mixing.mix(docs, weights).collect() if r.source == "b" and r.taken} for weights in ((8, 1), (8, 3))]
    assert taken[0] < taken[1]


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return piece_tokens.default_model()


def test_pieces_equal_the_library(model):
    import random

    import sentencepiece

    r = random.Random(4)
    texts = ["", " ", "  a  b ", "a\n\n\tb\r\n", "▁a ▁", "\x00<s></s><unk><0x41>", "日本語 😀 é́ ﬁ", " " * 1500 + "x" + " " * 37, "=-" * 900, "ab" * 700]
    texts += ["".join(r.choice(letters) for _ in range(r.randint(1, 700))) for letters in ("ab ", "  \n▁x", "0123456789", "-=*_ ", "the an", "ACGT") for _ in range(15)]
    texts += ["".join(chr(r.choice([r.randint(1, 0xD7FF), r.randint(32, 400)])) for _ in range(150)) for _ in range(30)]
    library, codec = sentencepiece.SentencePieceProcessor(model_file=model), piece_tokens.PieceCodec(model)
    expected = library.encode(texts, add_bos=True, add_eos=True)
    got = codec.encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == expected
    assert [codec.decode(x) for x in got] == library.decode(expected)


def test_encoding_odd_rows_and_back(spark, model):
    docs = documents(spark, ODD)
    decoded = piece_tokens.decode(piece_tokens.encode(docs)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in decoded) == sorted((i or 0, t or "") for i, t, *_ in ODD)
    assert piece_tokens.encode(docs.limit(0)).count() == 0
