"""Small made-up tables for the corpus tests."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, copy int, digest string, node string"


def sentence(seed: int, n: int) -> str:
    """Invented words; a seed always gives the same text."""
    r = random.Random(seed)
    return " ".join("".join(r.choice(["ba", "do", "ki", "lu", "me", "po"]) for _ in range(r.randint(1, 4))) for _ in range(n))


def documents(spark, rows):
    """doc_id, text, lang and source from tuples; the other columns have names that operators use themselves."""
    rows = [(*r, *["en", "s"][len(r) - 2:]) for r in rows]
    return spark.createDataFrame([(i, t, lang, source, 7, "x", "y") for i, t, lang, source in rows], DOCS)


ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "one"), (5, "one"), (None, "two words"), (6, "é 日本 😀"), (7, None, None, None),
       (8, "long " * 30_000)]
